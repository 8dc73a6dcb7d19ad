"""Median imputation and z-score standardization of numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricewright.errors import DataError
from pricewright.functions.columns import lookup_by_group, quoted
from pricewright.functions.numeric import as_number
from pricewright.operators.quantiles import summarize
from pricewright.operators.reshape import create_local_dataframe
from pricewright.spec import scaled_name
from pricewright.storage.location import Location


def compute_scaler_stats(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return ``(*by, feature, n_rows, n_filled, median, mean, scale)`` for each column after median imputation.

    ``scale`` is the population standard deviation, or 1 for a constant column. All missing values are imputed with
    the same value, so these statistics are derived from the raw ones without another scan. A group with no values
    gets null statistics.
    """
    summary_df = summarize(df, columns, by, weight=weight).selectExpr(
        "*",
        "n + n_missing AS n_rows",
        "try_divide(n_missing, n + n_missing) AS gap_share",
    )
    variance_sql = "try_divide(squares + n * gap_share * pow(median - mean, 2), n_rows)"
    return summary_df.selectExpr(
        *map(quoted, by),
        "feature",
        "n_rows",
        "n_missing AS n_filled",
        "median",
        "mean + gap_share * (median - mean) AS mean",
        f"IF({variance_sql} = 0, 1, sqrt({variance_sql})) AS scale",
    )


@dataclass(frozen=True)
class ColumnScalerStats:
    """Fitted imputation and scaling statistics for one numeric column."""

    n_filled: int
    median: float
    mean: float
    scale: float


@dataclass(frozen=True)
class Scaler:
    """Fitted statistics by column and group. Without a ``by`` column, the only group key is ``None``."""

    scales: Mapping[str, Mapping[object, ColumnScalerStats]]
    by: str | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], by: str | None = None
    ) -> Scaler:
        """Fit on all rows, or separately for each value of a low-cardinality ``by`` column, such as fold or year.

        An ungrouped fit raises ``DataError`` if a column has no values. In a grouped fit, that group's output is null.
        """
        stats_rows = (
            compute_scaler_stats(df, columns, [by] if by else []).collect()
            if columns
            else []
        )
        return cls.of_statistics(stats_rows, columns, by)

    @classmethod
    def of_statistics(
        cls, stats_rows: Sequence[Row], columns: Sequence[str], by: str | None = None
    ) -> Scaler:
        """Build a scaler from precomputed rows with the output schema of ``compute_scaler_stats``."""
        scales: dict[str, dict[object, ColumnScalerStats]] = {
            name: {} for name in columns
        }
        for row in stats_rows:
            if row.median is not None:
                stats = ColumnScalerStats(row.n_filled, row.median, row.mean, row.scale)
                scales[row.feature][row[by] if by else None] = stats
        empty_columns = [name for name in columns if not scales[name]]
        if empty_columns and not by:
            raise DataError(f"no values to fit in {', '.join(empty_columns)}")
        return cls(scales, by)

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return ``(feature, n_filled, median, mean, scale)`` for an ungrouped fit."""
        rows = [(name, *astuple(groups[None])) for name, groups in self.scales.items()]
        return create_local_dataframe(
            spark,
            rows,
            "feature string, n_filled long, median double, mean double, scale double",
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Cast each column to double, impute missing values, and add the per-row imputed count as ``n_filled``."""
        n_missing = sum(
            (as_number(name).isNull().cast("int") for name in self.scales), F.lit(0)
        )
        return df.withColumns(
            {"n_filled": n_missing} | {name: self._filled(name) for name in self.scales}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the z-score of each imputed column as ``<name>_scaled``."""
        return df.withColumns(
            {
                scaled_name(name): (self._filled(name) - self._fitted(name, "mean"))
                / self._fitted(name, "scale")
                for name in self.scales
            }
        )

    def save(self, location: Location) -> None:
        columns = {
            name: [[group, asdict(stats)] for group, stats in groups.items()]
            for name, groups in self.scales.items()
        }
        (location / "scaler.json").write_json({"by": self.by, "columns": columns})

    @classmethod
    def load(cls, location: Location) -> Scaler:
        saved = (location / "scaler.json").read_json()
        scales = {
            name: {group: ColumnScalerStats(**stats) for group, stats in groups}
            for name, groups in saved["columns"].items()
        }
        return cls(scales, saved["by"])

    def _filled(self, name: str) -> Column:
        return F.coalesce(as_number(name), self._fitted(name, "median"))

    def _fitted(self, name: str, statistic: str) -> Column:
        value_by_group = {
            group: getattr(stats, statistic)
            for group, stats in self.scales[name].items()
        }
        return lookup_by_group(self.by, value_by_group, "double")
