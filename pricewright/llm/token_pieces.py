"""Document tokenization, with the token ids split into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pricewright.llm.batches import (
    ID_LIST_TYPE,
    CachedWordEncoder,
    sizes_to_offsets,
    get_text_buffers,
    cut,
    get_parent_indices,
    slice_batches,
)
from pricewright.llm.corpus import cache_per_worker, select_texts
from pricewright.operators.reshape import repartition_if_small

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_SPACE = ord(" ")
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_RUN = 64


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and return ``PIECES_SCHEMA`` rows with ids as little-endian uint32.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to exist on the driver. A document is split only if
    it exceeds ``capacity`` tokens, in which case every piece except the first is full. ``start`` is the piece's token
    offset within the document. Null or empty text yields only the end token. Rows are encoded independently, so
    document ids may be null or duplicated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    opens_word = _build_word_start_mask(json.loads(tokenizer_json))
    get_encoder = cache_per_worker(
        docs.sparkSession,
        lambda: CachedWordEncoder(
            partial(_find_split_points, opens_word),
            _RunEncoder(tokenizer_json, opens_word),
        ),
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids, offsets = get_encoder().encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4")
            yield _pieces(batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity)

    return repartition_if_small(select_texts(docs, id_col, text_col)).mapInArrow(
        tokenize_batches, PIECES_SCHEMA
    )


def _build_word_start_mask(tokenizer_config: dict) -> np.ndarray:
    """Return a mask of the byte values for which a preceding space always starts a token, regardless of context.

    The byte-level pre-tokenizer always splits before a space followed by a non-whitespace character. This is only used
    when the tokens also reproduce the text byte for byte. For any other tokenizer the mask is all false, so texts are
    encoded without splitting.
    """
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    model = tokenizer_config["model"]
    added_tokens = tokenizer_config.get("added_tokens") or []
    opens_word = np.zeros(256, bool)
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            tokenizer_config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and "merges" in model
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    ):
        opens_word[_SPACE + 1 :] = True
        opens_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token["content"].encode()[0] for token in added_tokens),
            ]
        ] = False
    return opens_word


def _find_split_points(
    opens_word: np.ndarray, data: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    space_positions = np.flatnonzero(data[:-1] == _SPACE)
    return space_positions[
        opens_word[data[space_positions + 1]]
        & ~np.isin(space_positions + 1, text_bounds, kind="table")
    ]


class _RunEncoder:
    """Encodes each word to token ids. Words are concatenated into runs, which tokenize nearly twice as fast."""

    def __init__(self, tokenizer_json: str, opens_word: np.ndarray) -> None:
        # Spark already runs one task per core, and each tokenizer thread would keep a cache that is never freed.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._opens_word = opens_word
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(added_token.content.encode())
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)

    def __call__(self, words: pa.Array) -> pa.Array:
        data, word_offsets = get_text_buffers(words)
        continues_run = np.isin(
            word_offsets, _find_split_points(self._opens_word, data, word_offsets)
        )
        continues_run[::_WORDS_PER_RUN] = False
        runs = cut(data, word_offsets[~continues_run], pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        run_ids = pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
        if not continues_run.any():
            return run_ids
        token_offsets = sizes_to_offsets(self._token_bytes[run_ids.values.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), run_ids.values
        )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, n_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = sizes_to_offsets(-(-n_tokens // capacity))
    doc_idx = get_parent_indices(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    first_lengths = ((n_tokens - 1) % capacity + 1)[doc_idx]
    lengths = np.where(piece_idx == 0, first_lengths, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": np.where(
                piece_idx == 0, 0, first_lengths + (piece_idx - 1) * capacity
            ),
            "length": lengths,
            "ids": cut(token_ids, 4 * sizes_to_offsets(lengths), pa.binary()),
        }
    )
