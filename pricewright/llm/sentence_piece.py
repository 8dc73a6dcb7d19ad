"""SentencePiece encoding with a single-pass Viterbi search, and the corresponding decoding.

An Aho-Corasick automaton built from the vocabulary scans each word once. At each position, its output links yield every
piece that ends there, and each match relaxes the best score for that position. The ``sentencepiece`` library only
supplies the vocabulary and the normaliser.

For a unigram model, the highest-scoring path is the encoding. BPE scores are merge ranks and are not additive, so the
search is constrained instead: two pieces may be adjacent only if running BPE on their concatenation yields the same
pair. Exactly one path satisfies this constraint, and it equals the BPE encoding of the whole text. For both model
types, the token ids match the library's output.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from pricewright.llm.batches import (
    ID_LIST_TYPE,
    CachedWordEncoder,
    sizes_to_offsets,
    slice_batches,
)
from pricewright.llm.corpus import rename_by_position, cache_per_worker, select_texts
from pricewright.operators.reshape import repartition_if_small

_SPACE_MARK = "▁"
# Subtracted from the lowest piece score to get the score of an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 500_000
_DECODE_BATCH_SIZE = 256


class PieceModel:
    """A SentencePiece model loaded from serialised bytes. Pieces are stored with space markers replaced by spaces."""

    def __init__(self, model_file: bytes) -> None:
        processor = self._library = sentencepiece.SentencePieceProcessor(
            model_proto=model_file
        )
        ids = range(processor.get_piece_size())
        self._pieces = [
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in ids
        ]
        self._byte_ids = {
            int(self._pieces[piece_id][1:-1], 16): piece_id
            for piece_id in ids
            if processor.is_byte(piece_id)
        }
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        self._scores = {
            self._pieces[piece_id]: processor.get_score(piece_id)
            for piece_id in normal_ids
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece_id in normal_ids:
            piece = self._pieces[piece_id]
            self._automaton.add_word(piece, (piece_id, len(piece), self._scores[piece]))
        self._automaton.make_automaton()

        self._is_bpe = not _is_unigram_model(processor)
        self._may_follow: dict[int, bool] = {}
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        self._surfaces = pa.array([*map(self._surface, ids)], pa.binary())
        can_split_words = not any(" " in piece.lstrip(" ") for piece in self._scores)
        find_split_points = (
            _find_word_starts if can_split_words else lambda data, offsets: offsets
        )
        self._encoder = CachedWordEncoder(find_split_points, self._best_paths)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = [
            self._library.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        ids, offsets = self._encoder.encode(pa.array(normalised, pa.string()))
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where(
                (ids >= 0) & (ids < len(self._pieces)), ids, self._library.unk_id()
            )
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces), b""
        ).to_pylist()
        dummy_prefix = " " * self._adds_space
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(dummy_prefix)
                for text in joined
            ],
            pa.string(),
        )

    def _surface(self, piece_id: int) -> bytes:
        if self._library.is_byte(piece_id):
            return bytes([int(self._pieces[piece_id][1:-1], 16)])
        if self._library.is_control(piece_id) or self._library.is_unknown(piece_id):
            return self._library.decode([piece_id]).encode()
        return self._pieces[piece_id].encode()

    def _best_paths(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [self._best_path(word) for word in words.to_pylist()], ID_LIST_TYPE
        )

    def _best_path(self, word: str) -> list[int]:
        """Return a word's token ids. ``last_ids[i]`` is the last piece on the best path to ``i``, or -1 if none."""
        best_scores = [0.0] + [-math.inf] * len(word)
        last_ids = [-1] * (len(word) + 1)
        is_bpe = self._is_bpe
        pair_cache = self._may_follow
        n_pieces = len(self._pieces)
        for pos, (piece_id, length, score) in self._matches(word):
            end = pos + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                prev_id = last_ids[end - length]
                if is_bpe and prev_id >= 0 and piece_id >= 0:
                    is_valid_pair = pair_cache.get(prev_id * n_pieces + piece_id)
                    if not (
                        self._stay_apart(prev_id, piece_id)
                        if is_valid_pair is None
                        else is_valid_pair
                    ):
                        continue
                best_scores[end], last_ids[end] = path_score, piece_id

        reversed_ids, end, unk_id = [], len(word), self._library.unk_id()
        while end:
            piece_id = last_ids[end]
            if piece_id >= 0:
                reversed_ids.append(piece_id)
            elif self._byte_ids:
                reversed_ids += [
                    self._byte_ids[byte] for byte in reversed(word[end - 1].encode())
                ]
            elif reversed_ids[-1:] != [unk_id]:
                reversed_ids.append(unk_id)
            end -= len(self._pieces[piece_id]) if piece_id >= 0 else 1
        return reversed_ids[::-1]

    def _matches(self, word: str) -> Iterable[tuple[int, tuple[int, int, float]]]:
        """Return piece matches ordered by end position, with a placeholder for each out-of-vocabulary character."""
        matches = self._automaton.iter(word)
        if self._scores.keys() >= set(word):
            return matches
        oov_matches = [
            (pos, (-1, 1, self._unknown_score))
            for pos, char in enumerate(word)
            if char not in self._scores
        ]
        return sorted([*matches, *oov_matches], key=lambda match: match[0])

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Check whether running BPE on the concatenation of two pieces yields the same pair, and cache the result."""
        scores = self._scores
        left_piece = self._pieces[left_id]
        right_piece = self._pieces[right_id]
        symbols = [*left_piece, *right_piece]
        n_left = len(left_piece)
        ranks = [scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])]
        while (best_rank := max(ranks)) > -math.inf and (
            pos := ranks.index(best_rank)
        ) != n_left - 1:
            symbols[pos] += symbols.pop(pos + 1)
            n_left -= pos < n_left
            del ranks[pos]
            for i in range(max(pos - 1, 0), min(pos + 1, len(ranks))):
                ranks[i] = scores.get(symbols[i] + symbols[i + 1], -math.inf)
        if len(self._may_follow) >= _PAIR_CACHE_SIZE:
            self._may_follow.clear()
        is_valid_pair = self._may_follow[left_id * len(self._pieces) + right_id] = (
            best_rank == -math.inf and len(symbols) == 2
        )
        return is_valid_pair


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each row as ``(doc_id, ids)`` without a shuffle. ``with_decoded`` adds the decoded text as ``decoded``.

    ``model_path`` only needs to exist on the driver. Out-of-vocabulary characters use byte fallback if the model has
    byte pieces, and the unknown id otherwise. Null or empty text yields no ids, and long text is not truncated. Ties
    between paths are broken in favour of the longer final piece. Rows are encoded independently, so document ids may be
    null or duplicated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    get_model = cache_per_worker(
        docs.sparkSession, partial(PieceModel, Path(model_path).read_bytes())
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 4 * 1024 * 1024):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_model().encode(batch["text"])}
            )
            yield (
                encoded.append_column("decoded", get_model().decode(encoded["ids"]))
                if with_decoded
                else encoded
            )

    schema = "doc_id long, ids array<int>" + ", decoded string" * with_decoded
    return repartition_if_small(select_texts(docs, id_col, text_col)).mapInArrow(
        encode_batches, schema
    )


def decode_pieces(
    df: DataFrame, model_path: str, *, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Decode each row to ``(doc_id, text)``. This is the inverse of ``encode_pieces``, up to text normalisation.

    A null or empty id list decodes to an empty string. Control ids are skipped, null or out-of-range ids decode as the
    unknown piece, and invalid UTF-8 bytes become replacement characters.
    """
    get_model = cache_per_worker(
        df.sparkSession, partial(PieceModel, Path(model_path).read_bytes())
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODE_BATCH_SIZE):
                chunk = batch.slice(start, _DECODE_BATCH_SIZE)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": get_model().decode(chunk["ids"]),
                    }
                )

    renamed_df, (doc_id, ids) = rename_by_position(df, id_col, ids_col)
    encoded_df = renamed_df.select(
        doc_id.cast("long").alias("doc_id"), ids.cast("array<int>").alias("ids")
    )
    return encoded_df.mapInArrow(decode_batches, "doc_id long, text string")


def _is_unigram_model(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by attempting n-best encoding, which no other model type supports."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=1))
    except RuntimeError:
        return False


def _find_word_starts(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    is_space = data == ord(" ")
    return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
