"""Corpus pipeline: toxicity filtering, exact deduplication, near deduplication, then packing into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
``pricewright.llm.queries``. The three filters return a subset of the input rows with all columns preserved, regardless
of their names. In every stage, null text is treated as empty, long text is never truncated, nulls in other columns are
passed through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.llm import queries
from pricewright.llm.exact_dedup import drop_exact_duplicates
from pricewright.llm.near_dedup import drop_near_duplicates
from pricewright.llm.packing import pack_pieces
from pricewright.llm.toxicity import drop_toxic
from pricewright.storage.location import new_scratch_location, scratch_scope, temporary


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity classifier trained on the labelled documents in ``sf_dir``.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        docs,
        queries.train_toxicity_model(spark, sf_dir),
        threshold=queries.TOXICITY_THRESHOLD,
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Identical rows collapse to one."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster. Identical rows collapse to one."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its sequence position and token ids. Reads only the id and text columns."""
    packed_df = pack_pieces(
        queries.tokenize_with_checksums(docs), capacity=queries.SEQUENCE_TOKENS
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage.

    Intermediate outputs are deleted; only the final output is retained.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    with temporary(spark, "corpus-stages") as staging_dir:
        outputs = [
            *(staging_dir / name for name, _ in STAGES[:-1]),
            new_scratch_location(spark, "corpus"),
        ]
        for (_, stage), output in zip(STAGES, outputs):
            with scratch_scope(spark):
                docs = output.write_table(stage(spark, docs, sf_dir))
    return docs
