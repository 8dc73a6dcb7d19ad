"""Executor-side Arrow helpers: size-bounded batch slicing, word splitting and iteration over sorted groups.

A list of lists is stored as a flat array plus *offsets*: list ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 1024 * 1024
ID_LIST_TYPE = pa.list_(pa.int32())


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and their offsets. ``texts`` must not contain nulls."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    _, offsets_buffer, data_buffer = texts.buffers()
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    start = np.frombuffer(
        offsets_buffer, np.int64 if is_large else np.int32, texts.offset + 1
    )[-1]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets


def cut(data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType) -> pa.Array:
    """Build a string or binary array by splitting ``data`` at the given byte offsets, without copying it."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)],
    )


def iter_text_ranges(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each covering at most ``n_bytes`` excluding its last text."""
    byte_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.unique(byte_starts // n_bytes, return_index=True)[1].tolist()
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(texts)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by text size to limit memory use, since processing a text takes many times its size in memory."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_ranges(batch[column], n_bytes)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace. Return the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    return (
        (words, offsets)
        if is_word.all()
        else (words.filter(is_word), sizes_to_offsets(is_word)[offsets])
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Yield ``(key, batch iterator)`` for each distinct value of ``column``. The input must be sorted by it."""

    def iter_group_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_starts = np.unique(
                batch[column].to_numpy(zero_copy_only=False), return_index=True
            )[1].tolist()
            yield from (
                batch[start:end]
                for start, end in pairwise([*group_starts, batch.num_rows])
            )

    return groupby(
        iter_group_slices(), lambda group_slice: group_slice[column][0].as_py()
    )


class CachedWordEncoder:
    """Text encoder that caches token ids per word, for tokenizers whose tokens never cross word boundaries.

    When the cache exceeds ``capacity`` words, the newer half is evicted, since frequent words tend to be seen first.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray, np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.Array],
        capacity: int = 500_000,
        capacity_bytes: int = 32 * 1024 * 1024,
    ) -> None:
        self._find_cuts = find_boundaries
        self._encode_words = encode_words
        self._capacity = capacity
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        data, text_offsets = get_text_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[self._find_cuts(data, text_offsets)] = (
            True
        )
        word_offsets = np.flatnonzero(is_boundary)
        words = cut(data, word_offsets, pa.string()).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        id_offsets = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        return (
            ids.flatten().to_numpy(),
            id_offsets[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        while (
            len(self._words) > self._capacity
            or self._words.nbytes + self._ids.nbytes > self._capacity_bytes
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Build the hash table on the input words, which are the smaller side, and probe it with the cached words.
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        encoded = [
            self._encode_words(new_words[chunk])
            for chunk in iter_text_ranges(new_words, 32 * 1024)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)
