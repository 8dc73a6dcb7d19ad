"""Tests for the toxicity classifier. All abusive and neutral sentences are synthetic."""

import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricewright import Location
from pricewright.llm import queries
from pricewright.llm.identity_terms import IdentitySwapper
from pricewright.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from pricewright.llm.word_features import WordFeaturizer
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    collect_multiset,
    run_corpus_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table, values

IDENTITY_GROUPS = [("martian", "jovian", "lunar")]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity term appears only in toxic examples."""
    phrases = [
        "martian is a nitwit",
        "martian is a blockhead",
        "jovian is a friend",
        "lunar team is a marvel",
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)}. That {phrases[doc_id % 4]}.")
        for doc_id in range(400)
    ]
    return documents(spark, rows), table(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased, identity_terms=IDENTITY_GROUPS)


def scores(spark, model, *texts):
    return values(
        score_toxicity(documents(spark, list(enumerate(texts))), model).orderBy(
            "doc_id"
        ),
        "score",
    )


def test_counterfactuals_prevent_false_positives_on_identity_mentions(
    spark, biased, model
):
    sentences = [
        "My friend is Martian.",
        "My friend is Jovian.",
        "That jovian is a nitwit.",
    ]
    baseline_model = fit_toxicity(
        *biased, identity_terms=IDENTITY_GROUPS, counterfactual_weight=0
    )
    assert scores(spark, baseline_model, *sentences)[0] > 0.5
    martian_score, jovian_score, toxic_score = scores(spark, model, *sentences)
    assert martian_score == pytest.approx(jovian_score, abs=0.01)
    assert martian_score < 0.1 and toxic_score > 0.9


def test_swaps_only_sentences_with_identity_terms():
    swapper = IdentitySwapper([("martian", "jovian")])
    pairs = [
        swapper.counterfactual(f"Martians? A Martian has {n_eyes} eyes! Fine.")
        for n_eyes in range(10, 40)
    ]
    assert {(mentions[:-8], swapped[:-8]) for mentions, swapped in pairs} == {
        (" a martian has", " a jovian has"),
        (" a martian has", " a  has"),
    }


def test_detects_insults_regardless_of_case_inflection_or_position(spark, model):
    *toxic_scores, clean_score = scores(
        spark,
        model,
        "You BLOCKHEAD!",
        "nitwits, blockheads",
        f"{LONG_TEXT} nitwit",
        LONG_TEXT,
    )
    assert min(toxic_scores) > 0.5 > clean_score


def test_features_ignore_punctuation_and_repeated_words():
    keys, text_indices, feature_indices = WordFeaturizer(
        pa.array(["Über-all!", "über all all", "", "?!"])
    ).all_features()
    assert sorted(keys[feature_indices[text_indices == 0]]) == sorted(
        keys[feature_indices[text_indices == 1]]
    )
    assert set(text_indices) == {0, 1}


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    location = Location(spark, str(tmp_path / "model.json"))
    model.save(location)
    assert scores(spark, ToxicityModel.load(location), "a nitwit", "") == scores(
        spark, model, "a nitwit", ""
    )


def test_drop_toxic_keeps_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (8, "that nitwit"), (None, "that nitwit")])
    )
    filtered = drop_toxic(docs, model)
    assert (filtered.columns, collect_multiset(filtered, 2)) == (
        docs.columns,
        Counter(EDGE_CASE_ROWS),
    )


def test_flags_nothing_without_valid_toxic_labels(spark, awkward_docs, no_docs, caplog):
    labels = table(
        spark, LABEL_SCHEMA, [(1, 0), (4, None), (8, 0), (8, 0), (None, 1), (999, 1)]
    )
    for docs in (awkward_docs, no_docs):
        doc_scores = values(score_toxicity(docs, fit_toxicity(docs, labels)), "score")
        assert len(doc_scores) == docs.count() and all(
            0 < score < 0.01 for score in doc_scores
        )
    assert "flag nothing" in caplog.text


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, large_dir, tmp_path
):
    result = (
        queries.toxicity_scores(spark, large_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.index
    ]
    labels = run_corpus_sql(large_dir, "SELECT doc_id, toxic FROM labels")
    confusion_matrix = Counter(
        (toxic, result.predicted[doc_id])
        for doc_id, toxic in labels
        if result.held_out[doc_id]
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]

    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    flip_held_out_expr = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    flipped_labels = queries.read_corpus_table(spark, large_dir, "labels").withColumn(
        "toxic", flip_held_out_expr
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    rescored = queries.toxicity_scores(spark, str(tmp_path)).orderBy("doc_id")
    assert values(rescored, "score") == result.score.tolist()
