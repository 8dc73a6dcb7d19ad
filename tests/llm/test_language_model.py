"""Tests for the language model's gradient, normalisation, token counts and training quality."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm import queries
from pricewright.llm.language_model import fit_language_model, score_texts
from pricewright.llm.log_bilinear import LogBilinear
from tests.llm.samples import EDGE_CASE_ROWS, run_corpus_sql, documents, split_words
from tests.support import assert_same_rows, get_executed_plan, collect_tuples, values


def tokenize(text):
    return [*split_words(text), ""]


def reference_unigram_scores(training_texts, rows):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), math.fsum(
            math.log10((count + 0.5) / total) for count in token_counts
        )


def build_random_network(n_symbols):
    rng = np.random.default_rng(0)
    network = LogBilinear(np.sort(rng.uniform(1, 99, n_symbols))[::-1], 2, 4, seed=0)
    network.table = rng.normal(0, 0.7, network.table.shape)
    return network


def counting_text(seed):
    start = random.Random(seed).randrange(30)
    return (
        " ".join(f"n{(start + step) % 30}" for step in range(200))
        + f" rare{seed % 150}"
    )


@pytest.fixture(scope="module")
def counting_model(spark):
    docs = documents(
        spark, [(doc_id, counting_text(doc_id)) for doc_id in range(400)]
    ).coalesce(2)
    return fit_language_model(docs, own_symbols=31, listed_tokens=60)


@pytest.mark.parametrize("context", [[0, 1], [29, 30], [30, 30]])
def test_symbol_probabilities_sum_to_one(context):
    log_probs = build_random_network(30).log_probabilities(
        np.array([context] * 30), np.arange(30)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_symbol_probabilities_sum_to_one_in_float32():
    network = build_random_network(900)
    network.table = network.table.astype(np.float32)
    log_probs = network.log_probabilities(np.array([[3, 700]] * 900), np.arange(900))
    assert np.exp(log_probs).sum() == pytest.approx(1, rel=2e-5)


def test_gradient_matches_finite_difference_of_contrastive_objective():
    network = build_random_network(9)
    rng = np.random.default_rng(1)
    contexts = rng.integers(0, 10, (6, 2))
    symbols = rng.integers(0, 9, 6)
    noise = rng.integers(0, 9, (2, 3))

    def objective(params):
        inputs, outputs, classes, matrices = np.split(params, [10, 19, 22])
        total = 0.0
        for context, target, negatives in zip(
            contexts, symbols, noise.repeat(3, axis=0)
        ):
            predicted = np.append((inputs[context].ravel() @ matrices)[:-1], 1)
            for vectors in (
                outputs,
                classes[[math.isqrt(symbol) for symbol in range(9)]],
            ):
                odds = np.exp(vectors @ predicted) / 3
                total += (
                    np.log(odds[target] / (1 + odds[target]))
                    - np.log1p(odds[negatives]).sum()
                )
        return total

    rows, gradient = network.gradient(contexts, symbols, noise)
    perturbation = rng.normal(0, 1e-6, network.table.shape)
    delta = objective(network.table + perturbation) - objective(
        network.table - perturbation
    )
    assert (gradient * perturbation[rows]).sum() == pytest.approx(delta / 2, rel=1e-5)


def test_symbol_weight_is_sum_of_smoothed_token_counts_plus_half_if_shared(
    counting_model,
):
    tokens, counts = zip(*collect_tuples(counting_model.counts))
    vocabulary = counting_model.vocabulary
    weights = np.bincount(
        vocabulary.look_up(pa.array(tokens))[1],
        np.array(counts) + 0.5,
        len(vocabulary.weights),
    )
    weights[vocabulary.symbol_of_ending] += 0.5
    assert weights.tolist() == vocabulary.weights.tolist()


def test_score_is_sum_of_conditional_token_log_probabilities(spark, counting_model):
    vocabulary = counting_model.vocabulary
    network = counting_model.network
    counts = dict(collect_tuples(counting_model.counts))

    def reference_score(text):
        context, total = [network.n_symbols] * 3, 0.0
        for token in tokenize(text):
            symbol = vocabulary.look_up(pa.array([token]))[1]
            prob_given_symbol = (counts.get(token, 0) + 0.5) / vocabulary.weights[
                symbol[0]
            ]
            total += math.log10(
                math.exp(network.log_probabilities(np.array([context]), symbol)[0])
                * prob_given_symbol
            )
            context = [symbol[0], *context[:2]]
        return total

    texts = ["n1 N2 rare1 rare99 rare99 unseen n3", "", "n4"]
    scored = score_texts(
        documents(spark, list(enumerate(texts))).coalesce(1), counting_model
    ).orderBy("doc_id")
    assert values(scored, "score") == pytest.approx(
        [reference_score(text) for text in texts], rel=1e-5
    )


def test_learns_word_order(spark, counting_model):
    text = counting_text(1000)
    rows = [(1, text), (2, " ".join(random.Random(0).sample(text.split(), 201)))]
    in_order, shuffled = (
        score_texts(documents(spark, rows), counting_model).orderBy("doc_id").collect()
    )
    assert in_order.base_score == pytest.approx(shuffled.base_score)
    assert in_order.perplexity < 3 and shuffled.perplexity > 30


def test_edge_case_rows_with_few_broadcast_token_counts(awkward_docs):
    scored = score_texts(
        awkward_docs, fit_language_model(awkward_docs, own_symbols=2, listed_tokens=5)
    ).collect()
    assert_same_rows(
        [row[:4] for row in scored],
        list(
            reference_unigram_scores(
                [text for _, text in EDGE_CASE_ROWS], EDGE_CASE_ROWS
            )
        ),
    )
    assert all(-math.inf < row.score < 0 for row in scored)


@pytest.mark.usefixtures("as_if_huge")
def test_salts_frequent_unlisted_tokens(spark, counting_model):
    rows = [(doc_id, f"n{doc_id % 30} rare149 unseen rare149") for doc_id in range(100)]
    scored = score_texts(documents(spark, rows), counting_model)
    assert "_salt" in get_executed_plan(scored)
    assert_same_rows(
        [row[:4] for row in scored.collect()],
        list(reference_unigram_scores(map(counting_text, range(400)), rows)),
    )


def test_empty_training_or_scoring_input(spark, no_docs):
    empty_model = fit_language_model(no_docs)
    assert score_texts(no_docs, empty_model).isEmpty()
    assert score_texts(documents(spark, [(1, "a b")]), empty_model).first()[
        :4
    ] == pytest.approx((1, 3, 0, 0.0))


def test_query_has_exact_counts_and_beats_baseline_on_held_out_texts(spark, medium_dir):
    rows = run_corpus_sql(medium_dir, "SELECT doc_id, text FROM documents")
    training_texts = {
        doc_id: text
        for doc_id, text in rows
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    }
    result = queries.language_model_scores(spark, medium_dir).toPandas()
    unigram_scores = result[["doc_id", "n_tokens", "n_known", "base_score"]].itertuples(
        index=False, name=None
    )
    assert_same_rows(
        list(unigram_scores),
        list(reference_unigram_scores(training_texts.values(), rows)),
    )
    assert set(result.doc_id[~result.held_out]) == set(training_texts)
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    held_out_totals = result[result.held_out].sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.2
