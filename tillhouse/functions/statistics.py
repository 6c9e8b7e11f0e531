"""Variance and correlation aggregates that handle constant input exactly.

Merging partial moments leaves a floating-point error of about 1e-30 even if all values are equal,
which would produce an arbitrary z-score or correlation for zero-variance input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column


def variance(value: ColumnOrName) -> Column:
    """Return the sample variance: null for n < 2, exactly 0 for constant input."""
    return F.var_samp(value) * _has_variation(value).cast("int")


def stddev(value: ColumnOrName) -> Column:
    """Return the sample standard deviation: null for n < 2, exactly 0 for constant input."""
    return F.sqrt(variance(value))


def correlation(col1: ColumnOrName, col2: ColumnOrName) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant."""
    col1, col2 = as_column(col1), as_column(col2)
    both_present = col1.isNotNull() & col2.isNotNull()
    both_vary = _has_variation(F.when(both_present, col1)) & _has_variation(
        F.when(both_present, col2)
    )
    denominator = F.sqrt(F.regr_sxx(col1, col2) * F.regr_syy(col1, col2))
    co_moment = F.regr_sxy(col1, col2)
    return F.when(
        both_vary, F.try_divide(co_moment, F.greatest(denominator, F.abs(co_moment)))
    )


def _has_variation(value: ColumnOrName) -> Column:
    return F.min(value) < F.max(value)
