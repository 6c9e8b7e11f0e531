"""Money arithmetic.

Amounts are stored as doubles but summed and rounded with decimal semantics, so totals do not
depend on task completion order and half a cent always rounds away from zero. Amounts that would
overflow fall back to double arithmetic instead of failing the job.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column, quoted

# 12 integer digits and 15 fractional digits. Multiplying by an int is still exact.
DECIMAL_TYPE = "decimal(27,15)"
_TOTAL_TYPE = "decimal(30,9)"


def exact(amount: ColumnOrName) -> Column:
    """Cast an amount to decimal, returning null on overflow."""
    return as_column(amount).try_cast(DECIMAL_TYPE)


def compute_as_decimal(func: Callable[..., Column], *amounts: ColumnOrName) -> Column:
    """Apply ``func`` to the amounts as decimals, falling back to doubles if any overflows."""
    return F.coalesce(func(*map(exact, amounts)), func(*map(as_column, amounts)))


def total(amount: str = "total_amount") -> Column:
    """Return an aggregate expression for the sum of an amount column, as a double.

    Whole units and micros (millionths) are summed separately as integers. This is exact, several
    times cheaper than casting every row to decimal, and safe for trillions of rows. Rare amounts
    of a billion or more, or with over six decimal places, are added as doubles in a third sum.
    """
    col_sql = quoted(amount)
    is_exact = f"abs({col_sql}) < 1e9 AND rint({col_sql} * 1e6) / 1e6 = {col_sql}"
    units = f"sum(if({is_exact}, bigint(rint({col_sql})), 0))"
    micros = (
        f"sum(if({is_exact}, bigint(rint(({col_sql} - rint({col_sql})) * 1e6)), 0))"
    )
    return F.expr(
        f"double({units} + {micros} * 0.000001) + sum(if({is_exact}, 0, {col_sql}))"
    )


def mean(amount: str = "total_amount") -> Column:
    """Return an aggregate expression for the unrounded mean of an amount column."""
    return ratio(total(amount), F.count(amount))


def rounded_mean(amount: str = "total_amount") -> Column:
    """Return an aggregate expression for the mean of an amount column, rounded to cents."""
    return rounded_ratio(total(amount), F.count(amount))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the unrounded percentage, or null if ``whole`` is 0."""
    return ratio(as_column(part) * 100, whole)


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two counts or amounts, rounding to two decimal places; null on division by zero.

    Decimal division applies its own rounding, which can turn 0.00499... into a tie. Truncating
    the quotient to three places preserves the deciding digit and avoids double rounding.
    """
    dividend, divisor = (
        as_column(col).try_cast(_TOTAL_TYPE) for col in (numerator, denominator)
    )
    thousandths = F.call_function("div", dividend * 1000, divisor)
    approx_ratio = ratio(numerator, denominator)
    in_range = dividend.isNotNull() & (divisor != 0) & (F.abs(approx_ratio) < 1e12)
    return F.when(in_range, F.round(thousandths, -1) / 1000).otherwise(
        F.round(approx_ratio, 2)
    )


def rounded_percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return a percentage of counts or amounts rounded to two places, or null if ``whole`` is 0."""
    decimal_pct = rounded_ratio(as_column(part).try_cast(_TOTAL_TYPE) * 100, whole)
    return F.coalesce(decimal_pct, F.round(100 * ratio(part, whole), 2))
