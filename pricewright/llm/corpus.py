"""Shared DataFrame helpers for corpus operators: selecting input columns and applying keep/drop decisions."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.errors import DataError
from pricewright.operators.lookup import LookupTable
from pricewright.storage.location import materialize

T = TypeVar("T")

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def rename_by_position(df: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """Rename columns by position to avoid name collisions. Return the DataFrame and the new columns for ``names``."""
    if missing := [name for name in names if name not in df.columns]:
        raise DataError(f"the table has no column {', '.join(missing)}")
    renamed_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    return renamed_df, [F.col(f"_{df.columns.index(name)}") for name in names]


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already configures a limit.

    Spark's default suits short rows. With full documents it costs each task hundreds of megabytes of off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * 1024 * 1024)


def select_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Select ``(doc_id, text)`` for every row, replacing null text with an empty string."""
    limit_arrow_batches(docs.sparkSession)
    renamed_df, (doc_id, text) = rename_by_position(docs, id_col, text_col)
    return renamed_df.select(
        doc_id.cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )


def select_texts_with_hash(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``(doc_id, text, text_hash)`` for every row."""
    return select_texts(docs, id_col, text_col).withColumn(
        "text_hash", F.xxhash64("text")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def assign_fold(doc_id: Column, n_folds: int = 5) -> Column:
    """Assign a deterministic, zero-based fold by hashing the document id. Null ids get -1 (no fold)."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % n_folds, F.lit(-1)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element of a higher-order function inside ``func``.
    """
    return F.transform(F.array(value), func)[0]


def filter_kept_documents(
    docs: DataFrame, decisions_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Filter ``docs`` to the rows marked as kept, preserving all columns.

    ``decisions_df`` has ``DOCUMENT_KEY`` and ``kept`` for each row of ``docs``. At most one row is kept per id and
    text. Only dropped or duplicated keys are joined to the documents, so texts are not shuffled when that set is small.
    """
    per_doc_df = decisions_df.groupBy(*DOCUMENT_KEY).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    drop_or_dedup = LookupTable.measured(
        materialize(per_doc_df.filter("NOT kept OR n_rows > 1").drop("n_rows"))
    )
    renamed_df, (doc_id, text) = rename_by_position(docs, id_col, text_col)
    keyed_df = renamed_df.withColumns(
        {"doc_id": doc_id.cast("long"), "text_hash": F.xxhash64(sanitize_text(text))}
    )
    joined_df = drop_or_dedup.join(keyed_df, DOCUMENT_KEY)
    result_df = joined_df.filter("kept IS NULL")
    if not drop_or_dedup.rows.filter("kept").isEmpty():
        result_df = result_df.unionByName(
            joined_df.filter("kept").dropDuplicates(DOCUMENT_KEY)
        )
    return result_df.select(*renamed_df.columns).toDF(*docs.columns)


def compute_shard_count(
    df: DataFrame, n_rows: int, max_shard_rows: int, min_shard_rows: int
) -> int:
    """Return a shard count that limits each shard to about ``max_shard_rows`` rows.

    The count is raised towards the number of shuffle partitions as long as each shard keeps ``min_shard_rows`` rows.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        -(-n_rows // max_shard_rows),
        min(shuffle_partitions, n_rows // min_shard_rows),
    )


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for tasks that calls ``factory`` once per Python worker.

    The value is cached in a broadcast variable, which workers retain between tasks.
    """
    worker_cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not worker_cache.value:
            worker_cache.value.append(factory())
        return worker_cache.value[0]

    return get_or_create
