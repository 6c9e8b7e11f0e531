"""Labeled numeric bins: revenue categories, order sizes and discount tiers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Bins:
    """Numeric bins defined by n ascending ``edges`` and labeled with n + 1 ``names``.

    A value equal to an edge falls in the upper bin, unless ``edge_in_lower`` is set.
    """

    edges: tuple[float, ...]
    names: tuple[str, ...]
    edge_in_lower: bool = False

    def __post_init__(self) -> None:
        if not self.edges or len(self.names) != len(self.edges) + 1:
            raise ValueError(
                "bands need at least one edge, and one more name than edges"
            )
        if list(self.edges) != sorted(set(self.edges)):
            raise ValueError(f"band edges must ascend: {self.edges}")

    def of(self, value: ColumnOrName) -> Column:
        """Return the label of the bin containing ``value``, or null for null input."""
        value = as_column(value)
        label = F.when(value.isNull(), None)
        for edge, name in zip(self.edges, self.names):
            label = label.when(
                value <= edge if self.edge_in_lower else value < edge, name
            )
        return label.otherwise(self.names[-1])


REVENUE_CATEGORIES = Bins((50, 200, 500), ("low", "medium", "high", "premium"))
BASIC_REVENUE_CATEGORIES = Bins((100, 500), ("low", "medium", "high"))
ORDER_SIZES = Bins((1, 3, 5), ("single", "small", "medium", "bulk"), edge_in_lower=True)
DISCOUNT_TIERS = Bins(
    (0, 10, 20), ("none", "low", "medium", "high"), edge_in_lower=True
)


def translate(value: ColumnOrName, mapping: Mapping[str | int, str | int]) -> Column:
    """Look up a value in a small static mapping, returning null if it is not found."""
    if not mapping:
        return F.lit(None)
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), as_column(value))
