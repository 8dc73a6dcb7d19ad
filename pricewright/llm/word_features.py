"""Word, prefix and suffix features for text classification.

Affixes generalize to inflections and compounds not seen in training. A feature is counted once per distinct token in
a text for each of that token's words that has it. Each feature is a 64-bit key: either a word hash or the bytes of an
affix, tagged with the feature type.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricewright.llm.batches import (
    sizes_to_offsets,
    get_text_buffers,
    get_parent_indices,
    split_words,
)

_PREFIX_BYTES = (3, 4, 5, 6, 7)
_SUFFIX_BYTES = (5, 7)
_IS_WORD = np.uint64(1 << 63)
_IS_SUFFIX = np.uint64(1 << 62)


class WordFeaturizer:
    """Tokenizes texts into lowercase words. Each distinct token is normalized and featurized only once."""

    def __init__(self, texts: pa.Array) -> None:
        tokens, token_offsets = split_words(texts)
        tokens = tokens.dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+", " "
        )
        self._words, word_offsets = split_words(normalized)
        self._token_of_word = get_parent_indices(word_offsets)
        self._n_tokens = len(tokens.dictionary)
        self._text = get_parent_indices(token_offsets)
        self._token = tokens.indices.to_numpy()

    def texts_with(self, words: list[str]) -> np.ndarray:
        """Return the indices of the texts that contain any of ``words``."""
        is_match = pc.is_in(
            self._words, value_set=pa.array(words, pa.string())
        ).to_numpy(zero_copy_only=False)
        return np.unique(
            self._text[np.isin(self._token, self._token_of_word[is_match])]
        )

    def all_features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct feature keys, and ``(text index, key index)`` for each feature occurrence."""
        word_ids, feature_keys = self._keys()
        encoded_keys = pa.array(feature_keys).dictionary_encode()
        return encoded_keys.dictionary.to_numpy(), *self._per_text(
            word_ids, encoded_keys.indices.to_numpy()
        )

    def features_among(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(text index, vocabulary index)`` for each occurrence of a key in ``vocabulary``, sorted by text."""
        word_ids, feature_keys = self._keys()
        feature_ids = (
            pc.index_in(feature_keys, value_set=pa.array(vocabulary, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        return self._per_text(word_ids[feature_ids >= 0], feature_ids[feature_ids >= 0])

    def _keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(word index, feature key)`` for every feature of every word."""
        word_bytes = self._words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_id_chunks = [np.arange(len(word_bytes))]
        key_chunks = [
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
            )
            | _IS_WORD
        ]
        data, offsets = get_text_buffers(self._words)
        byte_windows = np.ndarray(
            len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
        )
        for n_bytes in sorted({*_PREFIX_BYTES, *_SUFFIX_BYTES}):
            word_ids = np.flatnonzero(np.diff(offsets) >= n_bytes)
            mask = np.uint64(256**n_bytes - 1)
            if n_bytes in _PREFIX_BYTES:
                word_id_chunks.append(word_ids)
                key_chunks.append(byte_windows[offsets[word_ids]] & mask)
            if n_bytes in _SUFFIX_BYTES:
                word_id_chunks.append(word_ids)
                key_chunks.append(
                    byte_windows[offsets[word_ids + 1] - n_bytes] & mask | _IS_SUFFIX
                )
        return np.concatenate(word_id_chunks), np.concatenate(key_chunks).view(np.int64)

    def _per_text(
        self, word_ids: np.ndarray, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        token_ids = self._token_of_word[word_ids]
        counts = np.bincount(token_ids, minlength=self._n_tokens)
        token_features = pa.LargeListArray.from_arrays(
            sizes_to_offsets(counts), feature_ids[np.argsort(token_ids, kind="stable")]
        )
        has_features = counts[self._token] > 0
        packed_pairs = np.sort(
            self._text[has_features] << 32 | self._token[has_features]
        )
        text_ids, token_ids = np.divmod(
            packed_pairs[np.diff(packed_pairs, prepend=-1) != 0], 1 << 32
        )
        return (
            np.repeat(text_ids, counts[token_ids]),
            token_features.take(token_ids).flatten().to_numpy(),
        )
