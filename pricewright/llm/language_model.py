"""Score texts with a log-bilinear language model trained on the corpus, and with a unigram baseline.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Spark counts every training
token in a table of unbounded size. A token's weight is its count plus a pseudocount of 0.5 (additive smoothing).

The network has a bounded set of symbols. Each frequent token has a dedicated symbol. All other tokens share one symbol
per suffix bucket and split its probability in proportion to their weights. Each shared symbol reserves one extra
pseudocount for tokens unseen in training, so the probabilities sum to 1.

Training uses iterative parameter mixing (McDonald et al., 2010). In each pass, every task trains a local copy on its
partition and Spark averages the copies. Each pass uses a disjoint shard of the documents, so each token is seen once.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import (
    sizes_to_offsets,
    get_text_buffers,
    cut,
    slice_batches,
    split_words,
)
from pricewright.llm.corpus import select_texts
from pricewright.llm.log_bilinear import LogBilinear
from pricewright.operators.lookup import salted_join
from pricewright.operators.reshape import repartition_if_small
from pricewright.storage.location import materialize

PSEUDO_COUNT = 0.5

_NUM_SUFFIX_BUCKETS = 1021
_MAX_VOCAB_TOKEN_BYTES = 64
_SLICE_BYTES = 4 * 1024 * 1024
_TOKEN_COUNTS_SCHEMA = "token string, ending short, count long"
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_listed long, listed_weight double, fit double, rare array<string>"


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens with their counts and symbols, each suffix bucket's symbol, and total symbol weights."""

    listed: pa.Array
    counts: np.ndarray
    symbol_of_listed: np.ndarray
    symbol_of_ending: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        top_tokens: pa.Array,
        counts: np.ndarray,
        suffix_weights: np.ndarray,
        own_symbols: int,
    ) -> Vocabulary:
        """Build a vocabulary from tokens sorted by descending count and the total token weight per suffix bucket."""
        suffixes = _hash_suffixes(top_tokens)
        dedicated_weights = counts[:own_symbols] + PSEUDO_COUNT
        shared_weights = (
            suffix_weights
            - np.bincount(
                suffixes[:own_symbols], dedicated_weights, _NUM_SUFFIX_BUCKETS
            )
            + PSEUDO_COUNT
        )
        weights = np.concatenate([dedicated_weights, shared_weights])
        order = np.argsort(-weights, kind="stable")
        dedicated_symbols, suffix_symbols = np.split(
            np.argsort(order).astype(np.int32), [len(dedicated_weights)]
        )
        token_symbols = np.concatenate(
            [dedicated_symbols, suffix_symbols[suffixes[own_symbols:]]]
        )
        return cls(top_tokens, counts, token_symbols, suffix_symbols, weights[order])

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in ``listed`` (-1 if absent) and its symbol."""
        indices = pc.index_in(tokens, value_set=self.listed).fill_null(-1).to_numpy()
        symbols = np.append(self.symbol_of_listed, np.int32(0))[indices]
        symbols[indices < 0] = self.symbol_of_ending[
            _hash_suffixes(tokens.filter(indices < 0))
        ]
        return indices, symbols


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` is the materialized ``(token, count)`` table of all ``n_tokens`` training tokens."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    vocabulary: Vocabulary
    network: LogBilinear


def fit_language_model(
    docs: DataFrame,
    *,
    context_size: int = 3,
    dimensions: int = 16,
    own_symbols: int = 15_000,
    listed_tokens: int = 200_000,
    passes: int = 3,
    learning_rate: float = 0.15,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Fit a language model on every token in ``docs``.

    The ``own_symbols`` most frequent tokens get dedicated embeddings. Counts for the ``listed_tokens`` most frequent
    are shipped with each task, which keeps them out of the join in ``score_texts`` without affecting results. Only
    tokens of up to 64 bytes are eligible for either. A null or empty text yields just the end token, and duplicate rows
    are counted each time. With empty input, every token is unknown. The counts are exact, but the network also depends
    on how the input is partitioned.
    """
    texts_df = select_texts(docs, id_col, text_col)
    partial_counts_df = (
        repartition_if_small(texts_df)
        .select("text")
        .mapInArrow(_count_tokens, _TOKEN_COUNTS_SCHEMA)
    )
    counts_df = materialize(
        partial_counts_df.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )
    log2_bucket = F.floor(F.log2("count")).alias("octave")
    histogram_df = (
        counts_df.groupBy("ending", log2_bucket)
        .agg(F.min("count"), F.sum("count"), F.count("*"))
        .drop("octave")
    )
    suffixes, min_counts, n_tokens, n_distinct = (
        column.to_numpy() for column in histogram_df.toArrow().columns
    )
    # Most tokens are too rare for the vocabulary, so filter on a minimum count before the top-k.
    vocab_size = max(listed_tokens, own_symbols)
    descending_order = np.argsort(-min_counts)
    count_cutoff = min_counts[descending_order][
        np.cumsum(n_distinct[descending_order]) >= vocab_size
    ].max(initial=0)
    candidates_df = counts_df.filter(
        (F.col("count") >= int(count_cutoff))
        & (F.octet_length("token") <= _MAX_VOCAB_TOKEN_BYTES)
    )
    top_tokens = (
        candidates_df.orderBy(F.desc("count"), "token").limit(vocab_size).toArrow()
    )
    suffix_weights = np.bincount(
        suffixes, n_tokens + PSEUDO_COUNT * n_distinct, _NUM_SUFFIX_BUCKETS
    )
    vocabulary = Vocabulary.of(
        top_tokens["token"].combine_chunks(),
        top_tokens["count"].to_numpy(),
        suffix_weights,
        own_symbols,
    )

    network = LogBilinear(vocabulary.weights, context_size, dimensions, seed)
    for pass_index in range(passes):
        shard_df = texts_df.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == pass_index
        )
        network = _train_epoch(
            network,
            vocabulary,
            shard_df.select("text"),
            learning_rate,
            [seed, pass_index],
        )
    return LanguageModel(
        counts_df.drop("ending"),
        int(n_tokens.sum()),
        int(n_distinct.sum()),
        vocabulary,
        network,
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for every row.

    ``score`` is the log10 probability of the whole text under the model. ``base_score`` is the same under a unigram
    model with the same weights and a single unknown token. ``n_known`` counts the tokens seen in training. A null or
    empty text yields just the end token. Rows are scored independently, even if their ids are null or duplicated. Other
    columns are ignored, and empty input returns no rows.
    """
    vocabulary = model.vocabulary
    network = model.network

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_partial_scores(batch, vocabulary, network)
            for batch in slice_batches(batches, "text", _SLICE_BYTES)
        )

    scored_df = repartition_if_small(select_texts(docs, id_col, text_col)).mapInArrow(
        score_partition, _PARTIAL_SCORES_SCHEMA
    )
    partial_scores_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )
    # Salt the join: an out-of-vocabulary token can still be a hot key if it is too long or was rare in training.
    rare_weights_df = (
        salted_join(
            partial_scores_df.select("row", F.explode("rare").alias("token")),
            model.counts,
            ["token"],
            "inner",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + PSEUDO_COUNT)).alias("rare_weight"),
        )
    )
    n_known = F.col("n_listed") + F.coalesce("n_rare", F.lit(0))
    unknown_log_weight = (F.col("n_tokens") - n_known) * math.log10(PSEUDO_COUNT)
    log_weight = (
        F.col("listed_weight")
        + F.coalesce("rare_weight", F.lit(0.0))
        + unknown_log_weight
    )
    total_weight = model.n_tokens + PSEUDO_COUNT * (model.n_distinct + 1)
    return partial_scores_df.join(rare_weights_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_weight - F.col("n_tokens") * math.log10(total_weight)).alias("base_score"),
        (log_weight + F.col("fit")).alias("score"),
        F.pow(10, -(log_weight + F.col("fit")) / F.col("n_tokens")).alias("perplexity"),
    )


def _tokenize(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and per-text offsets. The end token is the empty string, since no word is empty."""
    words, offsets = split_words(batch["text"])
    data, byte_offsets = get_text_buffers(words)
    tokens = cut(
        data,
        np.insert(byte_offsets, offsets[1:], byte_offsets[offsets[1:]]),
        pa.string(),
    )
    return tokens, offsets + np.arange(len(offsets))


def _hash_suffixes(tokens: pa.Array) -> np.ndarray:
    """Bucket each token by its last three bytes, which are a strong signal of its language and part of speech."""
    data, offsets = get_text_buffers(tokens)
    hashes = np.zeros(len(tokens), np.int64)
    for offset_from_end in (1, 2, 3):
        is_long_enough = np.diff(offsets) >= offset_from_end
        hashes[is_long_enough] = (
            hashes[is_long_enough] * 256
            + data[offsets[1:][is_long_enough] - offset_from_end]
        )
    return (hashes % _NUM_SUFFIX_BUCKETS).astype(np.int16)


def _build_contexts(
    symbols: np.ndarray, offsets: np.ndarray, network: LogBilinear
) -> np.ndarray:
    """Return the preceding symbols of each token within the same text, nearest first."""
    contexts = np.empty((len(symbols), network.context_size), np.int32)
    shifted = symbols
    for position in range(network.context_size):
        shifted = np.roll(shifted, 1)
        shifted[offsets[:-1]] = network.n_symbols
        contexts[:, position] = shifted
    return contexts


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", 2 * _SLICE_BYTES):
        tokens, counts = pc.value_counts(_tokenize(batch)[0]).flatten()
        yield pa.record_batch(
            {"token": tokens, "ending": _hash_suffixes(tokens), "count": counts}
        )


def _train_epoch(
    network: LogBilinear,
    vocabulary: Vocabulary,
    texts_df: DataFrame,
    learning_rate: float,
    seed: list[int],
) -> LogBilinear:
    """Return the network after one pass, averaging each parameter row across tasks weighted by squared gradient."""
    component_cols = [
        f"component_{position}" for position in range(network.table.shape[1])
    ]

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network = copy.deepcopy(network)
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            tokens, offsets = _tokenize(batch)
            _, symbols = vocabulary.look_up(tokens)
            local_network.train(
                _build_contexts(symbols, offsets, local_network),
                symbols,
                learning_rate,
                rng,
            )
        squared_grads = local_network.squares - network.squares
        updated_rows = np.flatnonzero(squared_grads > 0)
        yield pa.record_batch(
            {
                "row": updated_rows,
                "seen": squared_grads[updated_rows],
                **dict(zip(component_cols, local_network.table[updated_rows].T)),
            }
        )

    schema = ", ".join(
        ["row long", *(f"{name} float" for name in ["seen", *component_cols])]
    )
    weighted_averages = [
        F.expr(f"sum({name} * seen) / sum(seen)") for name in component_cols
    ]
    averaged_params = (
        texts_df.mapInArrow(train_partition, schema)
        .groupBy("row")
        .agg(F.avg("seen"), *weighted_averages)
        .toArrow()
    )
    updated_rows, squared_grads, *components = (
        column.to_numpy() for column in averaged_params.columns
    )
    updated_network = copy.deepcopy(network)
    updated_network.table[updated_rows] = np.column_stack(components)
    updated_network.squares[updated_rows] += squared_grads
    return updated_network


def _compute_partial_scores(
    batch: pa.RecordBatch, vocabulary: Vocabulary, network: LogBilinear
) -> pa.RecordBatch:
    """Return one ``_PARTIAL_SCORES_SCHEMA`` row per text.

    A text's final score is ``fit`` plus the log weights of all its tokens, both in-vocabulary and ``rare``.
    """
    tokens, offsets = _tokenize(batch)
    vocab_indices, symbols = vocabulary.look_up(tokens)
    log_ratios = (
        network.log_probabilities(_build_contexts(symbols, offsets, network), symbols)
        - np.log(vocabulary.weights)[symbols]
    )
    log_weights = np.append(np.log10(vocabulary.counts + PSEUDO_COUNT), 0.0)
    rare_offsets = sizes_to_offsets(vocab_indices < 0)[offsets]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_listed": np.diff(offsets - rare_offsets),
            "listed_weight": np.add.reduceat(log_weights[vocab_indices], offsets[:-1]),
            "fit": np.add.reduceat(log_ratios, offsets[:-1]) / math.log(10),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, tokens.filter(vocab_indices < 0)
            ),
        }
    )
