"""Equal-width binning in which bin assignment is always consistent with the reported bin edges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default number of histogram bins.
DEFAULT_BINS = 30


@dataclass(frozen=True)
class EqualWidthBins:
    """``count`` bins from ``low`` to ``high``. Each includes its lower edge; the last also includes its upper edge."""

    low: float
    high: float
    count: int = DEFAULT_BINS

    @classmethod
    def spanning(
        cls, min_value: float, max_value: float, count: int = DEFAULT_BINS
    ) -> EqualWidthBins:
        """Create bins covering a column's range, padded by 0.5 on each side if the column is constant."""
        margin = 0.5 if min_value == max_value else 0.0
        return cls(min_value - margin, max_value + margin, count)

    @property
    def width(self) -> float:
        return (self.high - self.low) / self.count

    @property
    def edges(self) -> list[float]:
        return [i * self.width + self.low for i in range(self.count)] + [self.high]

    def index(self, value: Column) -> Column:
        """Return the zero-based bin index. Out-of-range values are clamped to the nearest bin; nulls are preserved.

        Floating-point division can put a value on or near an edge in the wrong bin, so it is used only to find the
        nearest edge. A direct comparison with that edge then determines the bin.
        """
        nearest_edge = F.rint(F.try_divide(value - self.low, F.lit(self.width)))
        inner_edge = F.greatest(
            F.least(nearest_edge, F.lit(self.count - 1.0)), F.lit(1.0)
        )
        is_below = value < inner_edge * self.width + self.low
        return inner_edge.cast("int") - is_below.cast("int")

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError(f"a histogram needs at least 2 bins, not {self.count}")
