"""Column role classification by data type, and feature selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from pricewright.errors import DataError
from pricewright.operators.reshape import create_local_dataframe
from pricewright.spec import DatasetRules, FeatureSpec

COLUMN_LIST_SCHEMA = "column_no int, column_name string, data_type string"


def column_role(rules: DatasetRules) -> Column:
    """Map ``column_name`` and ``data_type`` to ``target``, ``id``, ``continuous``, ``categorical`` or ``ignored``."""
    name = F.col("column_name")
    data_type = F.col("data_type")
    return (
        F.when(name == rules.target, "target")
        .when(name == rules.id_column, "id")
        .when(data_type.isin("long", "double"), "continuous")
        .when(data_type == "string", "categorical")
        .otherwise("ignored")
    )


def classify_columns(df: DataFrame, rules: DatasetRules = DatasetRules()) -> DataFrame:
    """Return ``(column_no, column_name, data_type, column_role)`` for each column of a typed table.

    All numeric types are treated as continuous.
    """
    columns = [
        (column_no, field.name, _type_name(field.dataType))
        for column_no, field in enumerate(df.schema, start=1)
    ]
    return create_local_dataframe(
        df.sparkSession, columns, COLUMN_LIST_SCHEMA
    ).withColumn("column_role", column_role(rules))


def select_features_per_dataset(
    columns_df: DataFrame, rules: DatasetRules = DatasetRules(), by: Sequence[str] = ()
) -> DataFrame:
    """Select each dataset's features from its classified columns: preferred names first, then in column order.

    Returns ``by``, ``continuous_<n>`` and ``categorical_<n>`` (null where a role has too few columns), and a
    ``usable`` flag. Duplicate column names are deduplicated, keeping the first occurrence.
    """
    deduplicated_df = columns_df.groupBy(*by, "column_name").agg(
        F.min("column_no").alias("first_no"),
        F.min_by("column_role", "column_no").alias("role"),
    )
    feature_exprs = {}
    for role, preferred in (
        ("continuous", rules.preferred_continuous),
        ("categorical", rules.preferred_categorical),
    ):
        priority = F.array_position(
            F.array(*map(F.lit, preferred), "column_name"), F.col("column_name")
        )
        candidate = F.when(
            F.col("role") == role, F.struct(priority, "first_no", "column_name")
        )
        sorted_names = F.sort_array(F.collect_list(candidate))["column_name"]
        feature_exprs |= {
            f"{role}_{i + 1}": F.get(sorted_names, i)
            for i in range(rules.features_per_role)
        }
    selected_df = deduplicated_df.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in feature_exprs.items())
    )
    return selected_df.withColumn(
        "usable", F.size(F.array_compact(F.array(*feature_exprs))) == len(feature_exprs)
    )


def select_features(
    df: DataFrame, rules: DatasetRules = DatasetRules(), key: str | None = None
) -> FeatureSpec:
    """Build the feature spec for a typed table, keyed by ``key`` or, by default, the ID column.

    Raises ``DataError`` if the target is not numeric or either role has too few columns.
    """
    if rules.target not in df.columns or not isinstance(
        df.schema[rules.target].dataType, NumericType
    ):
        raise DataError(f"the target {rules.target} must be a numeric column")
    *names, usable = select_features_per_dataset(
        classify_columns(df, rules).coalesce(1), rules
    ).first()
    n_per_role = rules.features_per_role
    if not usable:
        raise DataError(
            f"{n_per_role} continuous and {n_per_role} categorical features are needed, but only found {names}"
        )
    return FeatureSpec(
        tuple(names[:n_per_role]),
        tuple(names[n_per_role:]),
        rules.target,
        key or rules.id_column,
    )


def _type_name(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "long" if isinstance(data_type, IntegralType) else "double"
    return data_type.typeName()
