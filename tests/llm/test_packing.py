"""Test token pieces against direct tokenizer output, and sequence packing against its heuristic and lower bound."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pricewright import DataError
from pricewright.llm import queries
from pricewright.llm.packing import SumOfSquaresPacker, pack_pieces, assemble_sequences
from pricewright.llm.token_pieces import tokenize_into_pieces
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_multiset,
    run_corpus_sql,
    documents,
)
from tests.support import table


def reference_token_chunks(rows, capacity, tokenizer_name=queries.BYTE_PAIR_TOKENIZER):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def validate_and_count_sequences(packed_rows, capacity):
    pieces_by_sequence = defaultdict(list)
    for row in packed_rows:
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length))
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert sum(lengths) <= capacity
    return len(pieces_by_sequence)


@pytest.mark.parametrize("name", [queries.BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(4)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "　",
        "\x1c",
        "'s",
        "'",
        "the",
        "Été",
        "12",
        "…",
        "🙂",
    ]
    rows = [
        (doc_id, "".join(rng.choices([*fragments, "<|endoftext|>"], k=doc_id % 25)))
        for doc_id in range(1500)
    ]
    result = tokenize_into_pieces(
        documents(spark, rows), queries.get_tokenizer_path(name), end_id=2, capacity=8
    )
    assert collect_multiset(result) == Counter(reference_token_chunks(rows, 8, name))


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(
    spark, tmp_path, monkeypatch
):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.BYTE_PAIR_TOKENIZER)
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    rows = list(enumerate(["one two three", " one two", None, "Été  deux\n", "two"]))
    result = tokenize_into_pieces(
        documents(spark, rows).coalesce(1),
        queries.get_tokenizer_path("spaced.json"),
        end_id=2,
    )
    assert collect_multiset(result) == Counter(
        reference_token_chunks(rows, 1024, "spaced.json")
    )


def test_placement_minimises_sum_of_squares():
    rng = random.Random(5)
    packer = SumOfSquaresPacker(20)
    gaps = []

    def placement_cost(sequence, length):
        remaining_gaps = [gap - length * (i == sequence) for i, gap in enumerate(gaps)]
        return sum(count**2 for gap, count in Counter(remaining_gaps).items() if gap)

    for length in rng.choices(range(3, 18), k=400):
        costs = {
            i: placement_cost(i, length) for i, gap in enumerate(gaps) if gap >= length
        }
        sequence, offset = packer.place(length)
        if costs:
            assert costs[sequence] == min(costs.values())
        else:
            gaps.append(20)
        assert offset == 20 - gaps[sequence]
        gaps[sequence] -= length


def test_shards_and_full_length_pieces_get_distinct_sequence_ids(spark):
    lengths = random.Random(6).choices([*range(1, 65), *[20] * 32], k=3000)
    pieces = table(
        spark,
        "shard string, length int, offset string",
        [("kept", length, "stale") for length in lengths],
    )
    packed_rows = pack_pieces(pieces, capacity=64, shard_pieces=700).collect()
    assert Counter(row[:2] for row in packed_rows) == Counter(
        ("kept", length) for length in lengths
    )
    assert validate_and_count_sequences(packed_rows, 64) <= 1.04 * sum(lengths) / 64


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(DataError):
        pack_pieces(table(spark, "length int", [length]), capacity=64)


def test_edge_case_rows_round_trip_through_sequences(awkward_docs):
    packed = pack_pieces(queries.tokenize_with_checksums(awkward_docs))
    unpacked = Counter(
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 1024]
        )
    )
    assert unpacked == Counter(
        (piece[0], piece[4]) for piece in reference_token_chunks(EDGE_CASE_ROWS, 1024)
    )


def test_empty_input(no_docs):
    assert pack_pieces(queries.tokenize_with_checksums(no_docs)).isEmpty()


def test_query_sequence_count_is_near_lower_bound(spark, medium_dir):
    packed_rows = queries.packed_pieces(spark, medium_dir).collect()
    expected = reference_token_chunks(
        run_corpus_sql(medium_dir, "SELECT doc_id, text FROM documents"), 1024
    )
    assert Counter(row[:5] for row in packed_rows) == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert validate_and_count_sequences(packed_rows, 1024) <= 1.01 * math.ceil(
        sum(row.length for row in packed_rows) / 1024
    )
