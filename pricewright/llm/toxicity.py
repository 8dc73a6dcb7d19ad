"""A toxicity classifier with counterfactual regularisation (Garg et al., 2019).

In labelled data, some identity terms appear mostly in abusive text, so a naive classifier learns to flag any mention of
them. To reduce this bias, each labelled sentence that mentions an identity group is paired with a counterfactual about
another group, and the loss penalises the squared difference between the two logits.

The model is a logistic regression with non-negative weights, so adding benign text cannot lower a toxicity score.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import sizes_to_offsets, slice_batches, iter_text_ranges
from pricewright.llm.corpus import (
    rename_by_position,
    limit_arrow_batches,
    sanitize_text,
    select_texts,
)
from pricewright.llm.identity_terms import IDENTITY_TERMS, IdentitySwapper
from pricewright.llm.word_features import WordFeaturizer
from pricewright.operators.lookup import LookupTable
from pricewright.operators.reshape import repartition_if_small
from pricewright.storage.location import Location, staged

_LOG = logging.getLogger(__name__)

# G-test significance threshold. About one feature in 30,000 exceeds it by chance.
_MIN_G_STATISTIC = 16.0
_NON_TOXIC_LOGIT = -14.0
_TRAINING_STEPS = 500
_SPARSE_ROW_SCHEMA = "array<struct<place smallint, times int>>"
_EXAMPLES_SCHEMA = (
    f"toxic boolean, features {_SPARSE_ROW_SCHEMA}, change {_SPARSE_ROW_SCHEMA}"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression: the selected feature keys, their weights, and the intercept (``base``)."""

    keys: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty text is scored from the intercept alone."""
        keys = self.keys
        weights = self.weights
        intercept = self.base

        def compute_logits(texts: pa.Array) -> np.ndarray:
            text_idx, feature_idx = WordFeaturizer(texts).features_among(keys)
            return intercept + np.bincount(text_idx, weights[feature_idx], len(texts))

        @F.arrow_udf("double")
        def toxicity(batch: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    np.concatenate(
                        [
                            compute_logits(batch[row_range])
                            for row_range in iter_text_ranges(batch)
                        ]
                    )
                )
            )

        return toxicity(sanitize_text(text))

    def save(self, location: Location) -> None:
        location.write_json(
            {
                "keys": self.keys.tolist(),
                "weights": self.weights.tolist(),
                "base": self.base,
            }
        )

    @classmethod
    def load(cls, location: Location) -> ToxicityModel:
        params = location.read_json()
        return cls(
            np.array(params["keys"], np.int64),
            np.array(params["weights"], float),
            params["base"],
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    sparsity: float = 2.0,
    max_rows: int = 50_000,
    max_features: int = 2_048,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a classifier on the documents that ``labels`` marks as 1 (toxic) or 0 (non-toxic).

    Up to ``max_rows`` labelled documents are sampled by id hash and used without truncation. Spark counts their
    features and selects the ``max_features`` most strongly associated with toxicity. The weights are then fitted on the
    driver, using a matrix whose size is bounded by these two parameters. ``counterfactual_weight`` scales the penalty
    on the squared logit difference between a text's sentences and their counterfactuals. ``sparsity`` is the L1 penalty
    for a feature at the significance threshold; the penalty is inversely proportional to the feature's G statistic.

    Labels with a null id, a null value or no matching document are ignored. Conflicting labels resolve to toxic, and
    documents that share an id share its label. If there are no toxic examples, a warning is logged and the returned
    model flags nothing.
    """
    if not 0 < max_features < 2**15:
        raise ValueError("max_features must be between 1 and 32767")
    renamed_df, (doc_id, label) = rename_by_position(labels, id_col, label_col)
    labels_df = (
        renamed_df.select(
            doc_id.cast("long").alias("doc_id"),
            (label.try_cast("int") == 1).alias("toxic"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.bool_or("toxic").alias("toxic"))
    )
    texts_df = select_texts(docs, id_col, text_col)
    labels_df = (
        labels_df.join(texts_df.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    with staged(labels_df) as sample_df:
        examples_df = (
            LookupTable.measured(sample_df)
            .join(repartition_if_small(texts_df), ["doc_id"], "inner")
            .select("text", "toxic")
        )
        keys, g_statistics = _select_features(examples_df, max_features)
        training_data = (
            _aggregate_examples(examples_df, keys, IdentitySwapper(identity_terms))
            .limit(max_rows)
            .toArrow()
        )
    if not any(training_data["toxic"].to_pylist()):
        _LOG.warning(
            "no labelled document is toxic, so the classifier will flag nothing"
        )
        return ToxicityModel(keys[:0], np.zeros(0), _NON_TOXIC_LOGIT)
    weights, intercept = _fit_weights(
        training_data, sparsity * _MIN_G_STATISTIC / g_statistics, counterfactual_weight
    )
    return ToxicityModel(keys[weights > 0], weights[weights > 0], intercept)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, score)`` for each row without a shuffle. Scores range from 0 to 1.

    Long text is not truncated, and null or empty text gets the model's base rate. Rows are scored independently, so
    document ids may be null or duplicated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return repartition_if_small(select_texts(docs, id_col, text_col)).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    limit_arrow_batches(docs.sparkSession)
    renamed_df, (text,) = rename_by_position(docs, text_col)
    return renamed_df.filter(model.score(text) < threshold).toDF(*docs.columns)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _select_features(
    examples_df: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and G statistics of features significantly more frequent in toxic texts, highest G first."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 1024 * 1024):
            keys, text_idx, feature_idx = WordFeaturizer(batch["text"]).all_features()
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
            toxic_counts, clean_counts = (
                np.bincount(feature_idx[mask], minlength=len(keys))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"key": keys, "toxic": toxic_counts, "clean": clean_counts}
            )

    def log_likelihood(a: Column, b: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (a + b))).otherwise(0.0)
            for count in (a, b)
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).cast("double").alias(name)
        for name in ("toxic", "clean")
    ]
    with staged(
        examples_df.mapInArrow(count_features, "key long, toxic long, clean long")
        .groupBy("key")
        .agg(*sum_exprs)
    ) as counts_df:
        n_toxic, n_clean = counts_df.agg(*sum_exprs).first()
        alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
            n_toxic - toxic, n_clean - clean
        )
        g_statistic = 2 * (
            alt_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_clean))
        )
        top_features = (
            counts_df.filter(
                (toxic * n_clean > clean * n_toxic) & (g_statistic >= _MIN_G_STATISTIC)
            )
            .select("key", g_statistic.alias("association"))
            .orderBy(F.desc("association"), "key")
            .take(max_features)
        )
    return np.array([row.key for row in top_features], np.int64), np.array(
        [row.association for row in top_features]
    )


def _aggregate_examples(
    examples_df: DataFrame, keys: np.ndarray, swapper: IdentitySwapper
) -> DataFrame:
    """Featurise the examples and return the distinct ``_EXAMPLES_SCHEMA`` rows, each with its ``count``.

    Features are identified by their index in ``keys``. ``change`` is the difference in feature counts after swapping
    identity terms.
    """

    def build_sparse_rows(
        n_texts: int, *signed_featurizers: tuple[int, WordFeaturizer]
    ) -> pa.Array:
        matches = [
            (sign, *featurizer.features_among(keys))
            for sign, featurizer in signed_featurizers
        ]
        packed_indices, inverse = np.unique(
            np.concatenate(
                [text_idx << 16 | feature_idx for _, text_idx, feature_idx in matches]
            ),
            return_inverse=True,
        )
        counts = np.bincount(
            inverse,
            np.concatenate(
                [np.full(len(text_idx), sign) for sign, text_idx, _ in matches]
            ),
        )
        text_idx, feature_idx = np.divmod(packed_indices[counts != 0], 1 << 16)
        entries = [feature_idx.astype(np.int16), counts[counts != 0].astype(np.int32)]
        offsets = sizes_to_offsets(np.bincount(text_idx, minlength=n_texts))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(entries, ["place", "times"])
        )

    def featurise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            featurizer = WordFeaturizer(batch["text"])
            pairs = [("", "")] * batch.num_rows
            for row_idx in featurizer.texts_with(swapper.terms).tolist():
                pairs[row_idx] = swapper.counterfactual(batch["text"][row_idx].as_py())
            original, swapped = (
                WordFeaturizer(pa.array(texts, pa.string())) for texts in zip(*pairs)
            )
            features = build_sparse_rows(len(pairs), (1, featurizer))
            deltas = build_sparse_rows(len(pairs), (1, swapped), (-1, original))
            yield pa.record_batch(
                {"toxic": batch["toxic"], "features": features, "change": deltas}
            )

    features_df = examples_df.mapInArrow(featurise_batches, _EXAMPLES_SCHEMA)
    return (
        features_df.groupBy(*features_df.columns)
        .count()
        .orderBy(F.xxhash64(*features_df.columns))
    )


class _FeatureCounts:
    """A sparse matrix of feature counts in COO format, built from a ``_SPARSE_ROW_SCHEMA`` column."""

    def __init__(self, sparse_rows: pa.ChunkedArray, n_features: int) -> None:
        combined = sparse_rows.combine_chunks()
        self._row = combined.value_parent_indices().to_numpy()
        self._feature, self._count = (
            field.to_numpy() for field in combined.flatten().flatten()
        )
        self._shape = len(combined), n_features

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._row, self._count * weights[self._feature], self._shape[0]
        )

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._feature, self._count * row_values[self._row], self._shape[1]
        )


def _fit_weights(
    training_data: pa.Table, l1_penalties: np.ndarray, counterfactual_weight: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept with projected Adam. The objective, log loss plus both penalties, is convex."""
    features, deltas = (
        _FeatureCounts(training_data[name], len(l1_penalties))
        for name in ("features", "change")
    )
    is_toxic = training_data["toxic"].to_numpy()
    sample_weights = training_data["count"].to_numpy()

    def compute_gradient(weights: np.ndarray, intercept: float) -> np.ndarray:
        residuals = sample_weights * (
            _sigmoid(intercept + features.times(weights)) - is_toxic
        )
        counterfactual_grad = deltas.transposed_times(
            2 * counterfactual_weight * sample_weights * deltas.times(weights)
        )
        return np.append(
            features.transposed_times(residuals) + counterfactual_grad + l1_penalties,
            residuals.sum(),
        )

    params, first_moment, second_moment = np.zeros((3, len(l1_penalties) + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-12)
        )
        params -= 0.1 * (1 - step / _TRAINING_STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
