"""Tests for the corpus pipeline, using synthetic documents with known expected outcomes."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_ROWS, collect_multiset, generate_text
from tests.support import losing_the_executor, table, collect_tuples

CLEAN, TOXIC = range(60), range(100, 130)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: generate_text(doc_id, 3000 if doc_id == 2 else 200) for doc_id in CLEAN
    }
    texts |= {doc_id: f"{generate_text(doc_id, 200)} nitwit" for doc_id in TOXIC}
    texts |= {200: texts[1].upper(), 201: f"{texts[2]} more", 202: f"{texts[3]} nitwit"}
    rows = [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()]
    docs = table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC]]
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def packed(spark, corpus_dir):
    return corpus_pipeline.run(spark, corpus_dir)


def test_removes_toxic_and_duplicate_documents_and_packs_the_rest(packed):
    assert set(collect_tuples(packed.select("doc_id"))) == {
        (doc_id,) for doc_id in {*CLEAN, 200} - {1}
    }


def test_output_is_unchanged_under_repeated_executor_loss(spark, corpus_dir, packed):
    with losing_the_executor(spark, every_seconds=0.4):
        assert collect_multiset(
            corpus_pipeline.run(spark, corpus_dir), 5
        ) == collect_multiset(packed, 5)


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [("toxicity", 15), ("exact_dedup", 12), ("simhash_near_dedup", 10)],
)
def test_filter_stage_does_not_modify_edge_case_rows(
    spark, corpus_dir, awkward_docs, name, n_kept
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, awkward_docs, corpus_dir)
    rows = collect_multiset(filtered_df, 2)
    assert (filtered_df.dtypes, rows.total()) == (awkward_docs.dtypes, n_kept)
    assert rows <= Counter(EDGE_CASE_ROWS)


def test_packs_all_edge_case_rows(spark, corpus_dir, awkward_docs):
    first_pieces = corpus_pipeline.pack_sequences(
        spark, awkward_docs, corpus_dir
    ).filter("piece = 0")
    assert collect_multiset(first_pieces, 1) == Counter(
        row[:1] for row in EDGE_CASE_ROWS
    )


def test_empty_input_returns_empty_output_and_cleans_up_scratch_data(
    spark, no_docs, tmp_path
):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "doc_id long, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(shared_dir.iterdir())
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert len(set(shared_dir.iterdir()) - paths_before) == 1
