"""Incremental refitting of a linear price model as sales arrive, without rereading earlier sales."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.models.planes import (
    accumulate_moments,
    compute_plane_moments,
    solve_planes,
)
from pricewright.storage.location import Location
from pricewright.storage.versions import VersionedFolder
from pricewright.streaming.sinks import publish_snapshots


@dataclass(frozen=True)
class IncrementalLinearFit:
    """Publishes, after every micro-batch, the least-squares fit on all sales up to the end of each year.

    The only state is one row of moments per year, so late-arriving sales need no special handling. ``slopes`` maps
    the two features to their coefficient names. Sales with a missing date, price or feature are skipped.
    """

    slopes: Mapping[str, str]
    target: str
    sold_on: str
    output: VersionedFolder

    def start(self, sales: DataFrame, every: str | None = None) -> StreamingQuery:
        dated_sales = sales.filter(F.col(self.sold_on).isNotNull()).withColumn(
            "sale_year", F.year(self.sold_on)
        )
        yearly_moments = compute_plane_moments(
            dated_sales, ["sale_year"], tuple(self.slopes), self.target
        )
        return publish_snapshots(
            yearly_moments, self.output, self._write_coefficients, every
        )

    def read(self) -> DataFrame:
        """Return ``(sale_year, n, intercept, <two slopes>)``."""
        return self.output.read("coefficients")

    def _write_coefficients(self, yearly_moments: DataFrame, version: Location) -> None:
        fits = solve_planes(
            accumulate_moments(yearly_moments, "sale_year"),
            ["sale_year"],
            tuple(self.slopes.values()),
        )
        (version / "coefficients").write_table(fits)
