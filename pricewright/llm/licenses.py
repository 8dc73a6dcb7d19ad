"""Detect licenses by the Dice coefficient of word bigrams, using only built-in expressions and no shuffle.

For sets A and B the coefficient is ``2 |A ∩ B| / (|A| + |B|)``. To reach threshold ``t`` against a template B, a passage
must share at least ``t / (2 - t) * |B|`` bigrams with it and contain at most ``(2 - t) / t * |B|``. The lower bound is
first applied to the whole document, which prunes all candidate templates for most documents. Both bounds are then
checked for each passage before it is intersected with a template, and a sliding window is only extracted if it contains
enough of the template's bigrams. This pruning introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import array_literal
from pricewright.llm.corpus import bind_once, select_texts
from pricewright.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from pricewright.operators.reshape import create_local_dataframe, repartition_if_small

_TEMPLATE_SCHEMA = "struct<license string, bigrams array<string>, length int, least double, most double>"
# Floating-point tolerance, so that a passage exactly on a size bound is not pruned by rounding error.
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    *,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, license, dice, matches)`` per row: the best license and all that reach the threshold.

    Texts are normalized to lowercase alphanumeric words, so layout, punctuation and comment markers are ignored. Each
    template is compared with the whole text, with each line, and with a template-length sliding window starting at
    every word and truncated at the end of the text, so a notice is found in a text of any length. ``matches`` holds the
    best ``(license, dice)`` per license, sorted by descending score and then by name. If nothing matches, as with a
    null or empty text, ``matches`` is empty and ``license`` and ``dice`` are null. Rows are scanned independently, even
    if their ids are null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    prepared_templates = _prepare_templates(docs.sparkSession, templates, threshold)
    # Bigrams contain only letters, digits and a space, so they need no escaping. Spark turns the IN list into a hash set.
    vocabulary_sql = ", ".join(
        sorted(
            {
                f"'{bigram}'"
                for template in prepared_templates
                for bigram in template["bigrams"]
            }
        )
    )
    shared_bigrams = F.expr(
        f"array_distinct(filter(bigrams, bigram -> bigram IN ({vocabulary_sql})))"
    )
    positions = F.expr(
        f"array_compact(transform(bigrams, (bigram, i) -> IF(bigram IN ({vocabulary_sql}), i + 1, NULL)))"
    )
    candidates = bind_once(
        shared_bigrams,
        lambda shared: _filter_candidate_templates(
            shared, array_literal(prepared_templates, _TEMPLATE_SCHEMA)
        ),
    )
    best_match = F.get("matches", 0)
    return (
        repartition_if_small(select_texts(docs, id_col, text_col))
        .withColumn("bigrams", _bigrams(F.col("text")))
        .withColumn("candidates", candidates)
        .withColumn(
            "matches",
            _matches(
                F.col("text"),
                F.col("bigrams"),
                positions,
                F.col("candidates"),
                threshold,
            ),
        )
        .select(
            "doc_id",
            best_match.license.alias("license"),
            best_match.dice.alias("dice"),
            "matches",
        )
    )


def _bigrams(text: Column) -> Column:
    """Return the word bigrams of the normalized text, in order and including duplicates."""

    def pair_adjacent_words(words: Column) -> Column:
        n_pairs = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(
            F.slice(words, 1, n_pairs),
            F.slice(words, 2, n_pairs),
            lambda a, b: F.concat(a, F.lit(" "), b),
        )

    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return bind_once(
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0),
        pair_adjacent_words,
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], threshold: float
) -> list[dict[str, object]]:
    """Compute each template's bigrams and size bounds, using the same normalization as for documents."""
    templates_df = create_local_dataframe(
        spark, templates, "license string, text string"
    )
    rows = templates_df.select("license", _bigrams(F.col("text"))).collect()
    if not rows or not all(bigrams for _, bigrams in rows):
        raise ValueError(
            "there must be a template, and each must have at least two words"
        )
    min_overlap_ratio = threshold / (2 - threshold)
    return [
        {
            "license": name,
            "bigrams": sorted(set(bigrams)),
            "length": len(bigrams),
            "least": len(set(bigrams)) * min_overlap_ratio - _EPSILON,
            "most": len(set(bigrams)) / min_overlap_ratio + _EPSILON,
        }
        for name, bigrams in rows
    ]


def _filter_candidate_templates(shared_bigrams: Column, templates: Column) -> Column:
    """Keep the templates that meet the minimum overlap, given the bigrams a document shares with any template."""
    return F.filter(
        templates,
        lambda template: (F.size(shared_bigrams) >= template.least)
        & (
            F.size(F.array_intersect(template.bigrams, shared_bigrams))
            >= template.least
        ),
    )


def _matches(
    text: Column,
    bigrams: Column,
    positions: Column,
    candidates: Column,
    threshold: float,
) -> Column:
    def rank_candidates(document: Column) -> Column:
        def score_template(template: Column) -> Column:
            window_scores = _score_sliding_windows(bigrams, document.places, template)
            scores = F.concat(
                F.transform(
                    document.passages,
                    lambda passage: _dice_coefficient(passage, template),
                ),
                window_scores,
            )
            return F.struct(
                (-F.array_max(scores)).alias("order"), template.license.alias("license")
            )

        return F.sort_array(
            F.filter(
                F.transform(candidates, score_template),
                lambda match: -match.order >= threshold,
            )
        )

    def deduplicate_by_license(ranked: Column) -> Column:
        best_matches = F.filter(
            ranked,
            lambda match, i: F.array_position(ranked.license, match.license) == i + 1,
        )
        return F.transform(
            best_matches,
            lambda match: F.struct(
                match.license.alias("license"), (-match.order).alias("dice")
            ),
        )

    line_bigrams = F.transform(
        F.split(text, "\n"), lambda line: F.array_distinct(_bigrams(line))
    )
    passages = F.concat(F.array(F.array_distinct(bigrams)), line_bigrams)
    document_features = F.when(
        F.size(candidates) > 0,
        F.struct(passages.alias("passages"), positions.alias("places")),
    )
    return bind_once(
        bind_once(document_features, rank_candidates), deduplicate_by_license
    )


def _score_sliding_windows(
    bigrams: Column, positions: Column, template: Column
) -> Column:
    """Return the Dice coefficient of each template-length window that could reach the threshold.

    ``positions`` holds the ascending, 1-based positions of the bigrams that occur in any template.
    """

    def score_window(start: Column) -> Column:
        return bind_once(
            F.array_distinct(F.slice(bigrams, start, template.length)),
            lambda window: _dice_coefficient(window, template),
        )

    hit_positions = F.filter(
        positions,
        lambda position: F.array_contains(
            template.bigrams, F.element_at(bigrams, position)
        ),
    )
    return F.transform(
        bind_once(hit_positions, lambda hits: _starts(hits, template)), score_window
    )


def _starts(hits: Column, template: Column) -> Column:
    """Return the start of every window containing at least ``template.least`` hits (positions of template bigrams).

    Duplicate bigrams count as separate hits, so a window's hit count is an upper bound on its overlap with the template.
    """
    min_hits = F.greatest(F.ceil(template.least), F.lit(1)).cast("int")

    def get_starts_for_first_hit(hit: Column, i: Column) -> Column:
        earliest_start = F.get(hits, i + min_hits - 1) - template.length + 1
        after_previous_hit = F.coalesce(F.get(hits, i - 1), F.lit(0)) + 1
        return F.when(
            earliest_start <= hit,
            F.sequence(F.greatest(earliest_start, after_previous_hit), hit),
        )

    return F.flatten(F.array_compact(F.transform(hits, get_starts_for_first_hit)))


def _dice_coefficient(passage: Column, template: Column) -> Column:
    """Return the Dice coefficient of a bigram set and a template, or null if the set is outside the size bounds."""
    overlap = F.size(F.array_intersect(passage, template.bigrams))
    size = F.size(passage)
    return F.when(
        size.between(template.least, template.most),
        2 * overlap / (size + F.size(template.bigrams)),
    )
