"""Mode imputation and ordinal encoding of categorical columns, with zero-based codes in code-point order.

The dictionary is a DataFrame rather than an in-memory list, so columns can have any cardinality. The codes carry no
categorical metadata, so models treat them as numeric features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import as_category, column, lookup_by_group
from pricewright.operators.lookup import LookupTable, try_collect_as_literal
from pricewright.operators.profile import UNKNOWN_CATEGORY, compute_modes, value_counts
from pricewright.operators.ranking import with_sorted_position
from pricewright.operators.reshape import create_local_dataframe
from pricewright.session import materialize_shuffles
from pricewright.spec import encoded_name
from pricewright.storage.location import Location

_DICTIONARY_SCHEMA = "feature string, category string, n long, code long"


def fill_with_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute each column's nulls with its mode, and add ``n_filled``, the number of imputed values in each row."""
    fill_values = {
        mode.feature: mode.mode_value for mode in compute_modes(df, columns).collect()
    }
    null_count = sum((column(name).isNull().cast("int") for name in columns), F.lit(0))
    imputed_cols = {
        name: F.coalesce(as_category(name), F.lit(fill_values[name]))
        for name in columns
    }
    return df.withColumns({"n_filled": null_count} | imputed_cols)


class CategorySummary(NamedTuple):
    """The fitted cardinality, mode and mode code of one categorical column."""

    n_classes: int = 1
    mode: str = UNKNOWN_CATEGORY
    mode_code: int = 0


@dataclass(frozen=True)
class CategoryEncoder:
    """A fitted ordinal encoder with summaries by column and group. Without ``by``, the only group is ``None``."""

    dictionary: LookupTable
    classes: Mapping[str, Mapping[object, CategorySummary]]
    by: str | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], by: str | None = None
    ) -> CategoryEncoder:
        """Fit on all rows, or per value of the low-cardinality column ``by``, such as a fold or year."""
        if not columns:
            return cls(
                LookupTable(
                    create_local_dataframe(df.sparkSession, [], _DICTIONARY_SCHEMA),
                    True,
                ),
                {},
                by,
            )
        return cls.of_counts(value_counts(df, columns, [by] if by else []), columns, by)

    @classmethod
    def of_counts(
        cls, counts_df: DataFrame, columns: Sequence[str], by: str | None = None
    ) -> CategoryEncoder:
        """Fit on precomputed counts with the schema returned by ``value_counts``."""
        keys = [by, "feature"] if by else ["feature"]
        dictionary = _index_categories(counts_df, keys)
        mode = F.min_by(F.struct("category", "code"), F.struct(-F.col("n"), "code"))
        dictionary_df = (
            dictionary.rows.coalesce(1)
            if dictionary.rows.isLocal()
            else dictionary.rows
        )
        summaries: dict[str, dict[object, CategorySummary]] = {
            name: {} for name in columns
        }
        for row in (
            dictionary_df.groupBy(*keys)
            .agg(F.count("*").alias("n_classes"), mode.alias("mode"))
            .collect()
        ):
            summaries[row.feature][row[by] if by else None] = CategorySummary(
                row.n_classes, *row.mode
            )
        return cls(dictionary, summaries, by)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<name>_encoded`` for each column, and ``has_unseen``.

        Null and unseen categories are encoded as the mode; ``has_unseen`` flags rows with an unseen category.
        """
        df = df.withColumn("has_unseen", F.lit(False))
        for name, code_lookup in self._codes.items():
            joined_df = code_lookup.join(
                df.withColumn("_category", as_category(name)),
                [*self._groups, "_category"],
            )
            df = joined_df.withColumns(
                {
                    encoded_name(name): F.coalesce("_code", self._mode_code(name)),
                    "has_unseen": F.expr(
                        "has_unseen OR (_category IS NOT NULL AND _code IS NULL)"
                    ),
                }
            ).drop("_category", "_code")
        return df

    def code_table(self) -> DataFrame:
        """Return ``(feature, category, code, n_classes)`` if ungrouped. All-null columns get one placeholder class."""
        if self.by:
            raise ValueError(
                "a grouped encoder has no single code table; read its dictionary instead"
            )
        placeholders_df = create_local_dataframe(
            self.dictionary.rows.sparkSession,
            [
                (name, UNKNOWN_CATEGORY, 0, 0)
                for name, groups in self.classes.items()
                if not groups
            ],
            _DICTIONARY_SCHEMA,
        )
        cardinalities = {
            name: groups.get(None, CategorySummary()).n_classes
            for name, groups in self.classes.items()
        }
        return self.dictionary.rows.unionByName(placeholders_df).select(
            "feature",
            "category",
            "code",
            lookup_by_group("feature", cardinalities, "long").alias("n_classes"),
        )

    def save(self, location: Location) -> None:
        (location / "dictionary").write_table(self.dictionary.rows.hint("rebalance"))
        summaries = {
            name: [[group, summary._asdict()] for group, summary in groups.items()]
            for name, groups in self.classes.items()
        }
        schema = self.dictionary.rows.schema.toDDL()
        (location / "encoder.json").write_json(
            {"by": self.by, "columns": summaries, "dictionary": schema}
        )

    @classmethod
    def load(cls, location: Location) -> CategoryEncoder:
        metadata = (location / "encoder.json").read_json()
        dictionary = LookupTable.measured(
            (location / "dictionary").read_table(metadata["dictionary"])
        )
        summaries = {
            name: {group: CategorySummary(**fields) for group, fields in groups}
            for name, groups in metadata["columns"].items()
        }
        return cls(dictionary, summaries, metadata["by"])

    @property
    def _groups(self) -> list[str]:
        return [self.by] if self.by else []

    @cached_property
    def _codes(self) -> dict[str, LookupTable]:
        """One lookup table per column, so a high-cardinality column does not prevent broadcasting the others."""
        lookup_cols = [
            *self._groups,
            F.col("category").alias("_category"),
            F.col("code").alias("_code"),
        ]
        return {
            name: self.dictionary.narrow(F.col("feature") == name, *lookup_cols)
            for name in self.classes
        }

    def _mode_code(self, name: str) -> Column:
        code_by_group = {
            group: summary.mode_code for group, summary in self.classes[name].items()
        }
        return F.coalesce(
            lookup_by_group(self.by, code_by_group, "long"),
            F.lit(CategorySummary().mode_code),
        )


def _index_categories(counts_df: DataFrame, keys: Sequence[str]) -> LookupTable:
    """Assign category codes in a single task if the table is small, or with a distributed sort otherwise."""
    code = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("category")).cast("long")
        - 1
    )
    counts_df = materialize_shuffles(counts_df)
    local_df = try_collect_as_literal(
        counts_df, finish=lambda df: df.withColumn("code", code)
    )
    if local_df is not None:
        return LookupTable(local_df, is_small=True)
    return LookupTable.measured(
        with_sorted_position(counts_df, keys, ["category"], "code")
    )
