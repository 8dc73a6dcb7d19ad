"""Deduplicate sequences of lines across a corpus, keeping the first occurrence.

Every sliding window of consecutive lines is hashed. A single aggregation finds the first occurrence of each duplicate
window, and the lines covered by later occurrences are merged into spans and removed. Duplicate detection uses only
hashes and line numbers; the result is joined back to the texts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.corpus import DOCUMENT_KEY, select_texts_with_hash, bind_once
from pricewright.operators.lookup import LookupTable
from pricewright.storage.location import materialize, staged

# Two hashes form a 128-bit key. With 64 bits, collisions would cause false duplicates at a few billion windows.
_WINDOW_KEY = ["hash_a", "hash_b"]


def dedup_lines(
    docs: DataFrame, *, window: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``(doc_id, text, n_lines, n_removed, removed_spans)`` for every row, with duplicate lines removed.

    Lines are split on line feeds and compared exactly. Occurrences of a window are ordered by id, then by line number,
    so duplicates within a document are removed too. ``removed_spans`` lists zero-based, end-exclusive ``(start, end)``
    line ranges. Whitespace-only windows never count as duplicates, texts shorter than one window are unchanged, and a
    null text becomes an empty string. Null ids sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text are treated as one document and each get the same result. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one line")
    texts_df = select_texts_with_hash(docs, id_col, text_col)
    with staged(_hash_line_windows(texts_df, window)) as windows_df:
        occurrence = F.struct(F.isnull("doc_id").alias("no_id"), *DOCUMENT_KEY, "line")
        window_counts_df = windows_df.groupBy(*_WINDOW_KEY).agg(
            F.min(occurrence).alias("first"), F.count("*").alias("n")
        )
        with staged(window_counts_df.filter("n > 1").drop("n")) as duplicate_keys_df:
            duplicates_df = (
                LookupTable.measured(duplicate_keys_df)
                .join(windows_df, _WINDOW_KEY, "inner")
                .filter(occurrence != F.col("first"))
            )
            duplicate_starts_df = materialize(
                duplicates_df.groupBy(*DOCUMENT_KEY).agg(
                    F.sort_array(F.collect_set("line")).alias("starts")
                )
            )

    spans = bind_once(
        F.coalesce("starts", F.array().cast("array<int>")),
        lambda starts: _merge_spans(starts, window),
    )
    n_removed = F.aggregate(
        "removed_spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return (
        LookupTable.measured(duplicate_starts_df)
        .join(texts_df, DOCUMENT_KEY)
        .select(
            "doc_id", F.split("text", "\n").alias("lines"), spans.alias("removed_spans")
        )
        .select(
            "doc_id",
            _remove_spans(F.col("lines"), F.col("removed_spans")).alias("text"),
            F.size("lines").alias("n_lines"),
            n_removed.alias("n_removed"),
            "removed_spans",
        )
    )


def _hash_line_windows(texts_df: DataFrame, window: int) -> DataFrame:
    """Return ``(*DOCUMENT_KEY, line, *_WINDOW_KEY)`` for every window that contains non-whitespace text."""

    def hash_windows(lines: Column) -> Column:
        def hash_window(_: Column, start: Column) -> Column:
            window_lines = F.slice(lines, start + 1, window)
            is_valid = (start + window <= F.size(lines)) & F.exists(
                window_lines, lambda line: line.rlike(r"\S")
            )
            hashes = [
                F.xxhash64(F.lit(name), window_lines).alias(name)
                for name in _WINDOW_KEY
            ]
            return F.when(is_valid, F.struct(start.alias("line"), *hashes))

        return F.array_compact(F.transform(lines, hash_window))

    return texts_df.select(
        *DOCUMENT_KEY, F.inline(bind_once(F.split("text", "\n"), hash_windows))
    )


def _merge_spans(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into spans, given their start lines in ascending order."""
    first_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(start - F.get(starts, i - 1) > window, F.lit(True)),
    )
    last_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(F.get(starts, i + 1) - start > window, F.lit(True)),
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(
            first.alias("start"), (last + window).alias("end")
        ),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    gap_starts = F.array_prepend(spans.end, 0)
    gap_ends = F.array_append(spans.start, F.size(lines))
    retained_segments = F.zip_with(
        gap_starts, gap_ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.array_join(F.flatten(retained_segments), "\n")
