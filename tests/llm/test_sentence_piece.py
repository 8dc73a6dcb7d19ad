"""Test the Viterbi encoder and the decoder against the SentencePiece library."""

import random
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pricewright.llm import queries
from pricewright.llm.batches import ID_LIST_TYPE, CachedWordEncoder
from pricewright.llm.sentence_piece import PieceModel, decode_pieces, encode_pieces
from tests.llm.samples import EDGE_CASE_ROWS, collect_multiset, run_corpus_sql
from tests.support import table, values

TEXTS_STRATEGY = st.lists(
    st.one_of(st.text(), st.text("  aeinst=-.é梦🦩\n▁")), max_size=8
)


@pytest.fixture(scope="module")
def model_path():
    return queries.get_tokenizer_path(queries.SENTENCE_PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel(Path(model_path).read_bytes())


def build_unigram_model_file(scores):
    """Serialise a unigram model as a SentencePiece protobuf: the unknown piece followed by the normal pieces."""
    pieces = [
        ("<unk>", 0.0, 2),
        *((piece, score, 1) for piece, score in scores.items()),
    ]
    messages = [
        b"\x0a%c%s\x15%s\x18%c"
        % (len(p.encode()), p.encode(), struct.pack("<f", s), piece_type)
        for p, s, piece_type in pieces
    ]
    return b"".join(b"\x0a%c%s" % (len(message), message) for message in messages)


@given(TEXTS_STRATEGY)
@settings(max_examples=300, deadline=None)
def test_bpe_model_matches_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("crossing", [[], ["a▁b", "c▁"]])
def test_unigram_model_matches_sentencepiece(crossing):
    rng = random.Random(8)
    multi_char_pieces = sorted(
        {
            rng.choice("▁abc") + "".join(rng.choices("abc", k=rng.randint(1, 3)))
            for _ in range(50)
        }
    )
    scores = {
        piece: -rng.uniform(1, 9)
        for piece in [*"▁abc", "zc", *crossing, *multi_char_pieces]
    }
    model_proto = build_unigram_model_file(scores)
    piece_model = PieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = ["".join(rng.choices("aabbcc z", k=size % 30)) for size in range(600)]
    ids = piece_model.encode(pa.array(texts))
    # Compare sorted ids: permutations of the same pieces tie on score, and SentencePiece breaks ties by rounding error.
    assert [sorted(text_ids) for text_ids in ids.to_pylist()] == [
        sorted(text_ids) for text_ids in reference.encode(texts)
    ]
    assert piece_model.decode(ids).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]


def test_cache_eviction_does_not_change_results():
    encoder = CachedWordEncoder(
        lambda data, _: np.flatnonzero(data == 32),
        lambda words: pa.array(
            [[*word.encode()] for word in words.to_pylist()], ID_LIST_TYPE
        ),
        capacity=3,
    )
    for text in ["a b c d e f g", "g f x a", "", "a b c y z"] * 2:
        assert encoder.encode(pa.array([text]))[0].tolist() == list(text.encode())


def test_edge_case_rows_round_trip(awkward_docs, model_path):
    decoded = decode_pieces(encode_pieces(awkward_docs, model_path), model_path)
    assert collect_multiset(decoded) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_decodes_null_control_and_invalid_ids(spark, model_path, library):
    word_ids = library.encode("word")
    utf8_lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, 10**6],
        [*word_ids, utf8_lead_byte_id],
    ]
    decoded = decode_pieces(
        table(spark, "doc_id long, ids array<int>", list(enumerate(id_lists))),
        model_path,
    )
    assert values(decoded.orderBy("doc_id"), "text") == [
        "",
        "",
        "word",
        "word ⁇  ⁇ ",
        "word�",
    ]


def test_empty_input(no_docs, model_path):
    assert decode_pieces(encode_pieces(no_docs, model_path), model_path).isEmpty()


def test_query_matches_sentencepiece(spark, medium_dir, library):
    texts = dict(
        run_corpus_sql(medium_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    )
    result = {
        row.doc_id: (row.ids, row.decoded)
        for row in queries.sentence_piece_ids(spark, medium_dir).collect()
    }
    assert result == {
        doc_id: (library.encode(text), text) for doc_id, text in texts.items()
    }
