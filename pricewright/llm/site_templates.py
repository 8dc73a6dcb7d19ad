"""Main text extraction from web pages using site-level template removal.

The first pass hashes the DOM subtrees of every page. Spark then counts the pages per host that contain each hash, and a
second pass removes the recurring subtrees. The aggregation shuffles only hashes and groups by both host and subtree, so
large hosts do not cause partition skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import slice_batches
from pricewright.llm.corpus import (
    rename_by_position,
    limit_arrow_batches,
    sanitize_text,
)
from pricewright.llm.html_tree import Page
from pricewright.llm.main_text import extract_article_text
from pricewright.operators.lookup import LookupTable
from pricewright.operators.reshape import repartition_if_small
from pricewright.storage.location import materialize, staged

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if the URL has no host."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))


def extract_main_text(
    pages: DataFrame,
    *,
    recurring_pages: int = 3,
    common_share: float = 0.1,
    sitewide_pages: int = 5,
    sitewide_share: float = 0.8,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Extract each page's article as ``(page_id, url, text)``, with HTML entities decoded and whitespace collapsed.

    A subtree is recurring if it appears on at least ``recurring_pages`` distinct pages of its host. A recurring subtree
    is sitewide if it appears on at least ``sitewide_pages`` pages and at least ``sitewide_share`` of the host's pages,
    and rare if it appears on less than ``common_share`` of them. See ``extract_article_text`` for how each category is
    handled. Identical pages are deduplicated before counting, so a repeatedly crawled page is not mistaken for a
    template.

    Null or empty HTML and boilerplate-only pages yield an empty string. Pages without a host have no template, so only
    boilerplate identified by their markup is removed. Page ids are passed through and may be null or duplicated. Long
    pages are not truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    limit_arrow_batches(pages.sparkSession)
    renamed_df, (page_id, url, html) = rename_by_position(
        pages, id_col, url_col, html_col
    )
    pages_df = (
        repartition_if_small(
            renamed_df.select(
                page_id.alias("page_id"),
                url.alias("url"),
                sanitize_text(html).alias("html"),
            )
        )
        .withColumn("host", extract_host(F.col("url")))
        .withColumn("page_key", F.xxhash64("host", "html"))
    )
    hashes_df = (
        pages_df.filter(F.col("host").isNotNull())
        .select(F.xxhash64("host").alias("site"), "page_key", "html")
        .mapInArrow(_hash_subtrees, "site long, page_key long, subtrees array<long>")
        .distinct()
    )
    with staged(hashes_df) as staged_hashes_df:
        occurrences_df = staged_hashes_df.select(
            "site", "page_key", F.explode("subtrees").alias("subtree")
        )
        counts_df = (
            occurrences_df.groupBy("site", "subtree")
            .count()
            .filter(F.col("count") >= recurring_pages)
        )
        page_count_lookup = LookupTable.of(
            staged_hashes_df.groupBy("site").agg(F.count("*").alias("site_pages"))
        )
        with staged(counts_df) as recurring_df:
            is_sitewide = F.col("count") >= F.greatest(
                F.lit(sitewide_pages), F.col("site_pages") * sitewide_share
            )
            is_rare = F.col("count") / F.col("site_pages") < common_share
            template_df = page_count_lookup.join(recurring_df, ["site"]).select(
                "site",
                "subtree",
                is_sitewide.alias("is_sitewide"),
                is_rare.alias("is_rare"),
            )
            page_templates_df = materialize(
                LookupTable.measured(template_df)
                .join(occurrences_df, ["site", "subtree"], "inner")
                .groupBy("page_key")
                .agg(
                    F.collect_list("subtree").alias("recurring"),
                    F.collect_list(
                        F.when(F.col("is_sitewide"), F.col("subtree"))
                    ).alias("sitewide"),
                    F.collect_list(F.when(F.col("is_rare"), F.col("subtree"))).alias(
                        "rare"
                    ),
                )
            )
    annotated_df = (
        LookupTable.measured(page_templates_df)
        .join(pages_df, ["page_key"])
        .drop("host", "page_key")
    )
    return annotated_df.mapInArrow(
        _extract_text_batches,
        pages_df.select("page_id", "url", F.col("html").alias("text")).schema,
    )


def _hash_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        pages = map(Page, batch["html"].to_pylist())
        digests = [
            sorted({element.digest for element in page.elements if element.has_text})
            for page in pages
        ]
        yield batch.drop_columns("html").append_column(
            "subtrees", pa.array(digests, pa.list_(pa.int64()))
        )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        columns = (
            batch[name].to_pylist()
            for name in ("html", "recurring", "sitewide", "rare")
        )
        texts = [
            extract_article_text(
                Page(html), *(set(hashes or ()) for hashes in hash_lists)
            )
            for html, *hash_lists in zip(*columns)
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
