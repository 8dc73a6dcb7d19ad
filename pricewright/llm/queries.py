"""Queries that run the corpus operators with production settings against a directory of Parquet tables.

Each query takes ``(spark, data_dir)``. The directory contains ``<table>.parquet`` for ``documents (doc_id, text)``,
``labels (doc_id, toxic)``, ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``. The ``TOKENIZER_DIR``
environment variable points to the directory of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.corpus import (
    DOCUMENT_KEY,
    ascii_lower,
    assign_fold,
    select_texts_with_hash,
)
from pricewright.llm.exact_dedup import find_exact_duplicates
from pricewright.llm.language_model import fit_language_model, score_texts
from pricewright.llm.licenses import scan_licenses
from pricewright.llm.line_dedup import dedup_lines
from pricewright.llm.near_dedup import find_near_duplicates
from pricewright.llm.packing import pack_pieces
from pricewright.llm.sentence_piece import encode_pieces
from pricewright.llm.site_templates import extract_main_text
from pricewright.llm.token_pieces import tokenize_into_pieces
from pricewright.llm.top_k import quantise, top_inner_products
from pricewright.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pricewright.operators.lookup import salted_join

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.5
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"

_TOXICITY_TEST_FOLD = 0
_LANGUAGE_MODEL_TEST_FOLD = 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str) -> str:
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out one of five folds for testing."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        assign_fold(F.col("doc_id")) != _TOXICITY_TEST_FOLD
    )
    return fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def tokenize_with_checksums(docs_df: DataFrame) -> DataFrame:
    """Tokenize documents into pieces and add a CRC-32 checksum of each piece's token ids."""
    pieces_df = tokenize_into_pieces(
        docs_df,
        get_tokenizer_path(BYTE_PAIR_TOKENIZER),
        end_id=EOS_TOKEN_ID,
        capacity=SEQUENCE_TOKENS,
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's article as plain text, with its character count."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license detected in each document, if any, and its match score."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate cluster."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    clustered_df = find_near_duplicates(
        docs_df, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return clustered_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on four of five folds and a unigram baseline."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = assign_fold(F.col("doc_id")) == _LANGUAGE_MODEL_TEST_FOLD
    model = fit_language_model(docs_df.filter(~is_held_out))
    return score_texts(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by ASCII-lowercased text and return each one with its group's largest id and text SHA-256."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    digest = F.sha2(ascii_lower(F.col("text")), 256).alias("text_sha256")
    digests_df = (
        select_texts_with_hash(docs_df, "doc_id", "text")
        .select(*DOCUMENT_KEY, digest)
        .distinct()
    )
    return salted_join(
        find_exact_duplicates(docs_df, keep="largest"), digests_df, DOCUMENT_KEY
    ).drop("text_hash")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's sequence id and offset."""
    pieces_df = tokenize_with_checksums(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces_df.drop("ids"), capacity=SEQUENCE_TOKENS)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count and decoded text."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    encoded_df = encode_pieces(
        docs_df, get_tokenizer_path(SENTENCE_PIECE_MODEL), with_decoded=True
    )
    return encoded_df.select("doc_id", "ids", F.size("ids").alias("n_ids"), "decoded")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and whether it was held out of training."""
    scored_df = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id",
        (assign_fold(F.col("doc_id")) == _TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantised inner product for each embedding whose id is a multiple of 50."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(
        vectors_df, vectors_df.filter(F.col("vec_id") % 50 == 0), 5
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of three or more consecutive lines that already appeared earlier in the corpus."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"), window=3)
