"""Detect license texts and notices in documents using only Spark SQL functions.

Candidate passages are a document's full text, paragraphs, lines, sentences, and spans of consecutive
sentences that overlap the templates. Spans match a license regardless of line wrapping, and are also
split at template openings to separate adjacent licenses. Each passage is normalized for case,
punctuation, spelling variants and copyright statements, converted to a set of word bigrams, and
compared with the templates using the Dice coefficient, 2|A∩B| / (|A| + |B|).

Two lossless filters keep this cheap. Length filtering compares a passage only with templates of similar
size, since a coefficient of t requires an overlap of at least t / (2 - t) of the larger set. Prefix
filtering skips passage extraction for texts missing more of each template's bigrams than a match allows.
"""

import json
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.llm.columns import with_struct_fields, bind, sanitize_text
from ledgerhound.llm.license_templates import LicenseTemplate, build_default_templates

MIN_DICE = 0.8
# Maps spelling variants found in licenses to a canonical form.
SPELLING_REPLACEMENTS = {
    "licence": "license",
    "non-commercial": "noncommercial",
    "https:": "http:",
}

_COPYRIGHT_PATTERN = r"copyright (?:\(c\) |© )?\d{4}[^\n.]*"
_PARAGRAPH_END_PATTERN = r"\n[^\n\p{L}\p{N}]*\n"
_SENTENCE_END_PATTERN = r"\n|[.!?] "
_WORD_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{N}]++"
# A sentence extends a span if at least this fraction of its bigrams occur in the templates; set low to allow for names.
_MIN_KNOWN_BIGRAM_RATIO = 0.4
_OPENING_WORDS = 4
_TEMPLATES_SCHEMA = (
    "array<struct<license: string, category: string, bigrams: array<bigint>>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add the best match's ``license``, ``category``, ``dice`` and ``passage``, and all ``licenses`` found.

    Each passage matches its most similar template if the score is at least ``min_dice``. Ties are broken
    by longest template, then license name. Unmatched texts, including null or empty ones, get nulls and
    an empty list. Every row, including duplicates, is scanned in full without a shuffle.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    prepared = _prepare_templates(
        documents.sparkSession, templates or build_default_templates()
    )
    prefix_bigrams = sorted(
        {
            bigram
            for template in prepared
            for bigram in _select_prefix_bigrams(template["bigrams"], min_dice)
        }
    )
    templates_col = F.from_json(F.lit(json.dumps(prepared)), _TEMPLATES_SCHEMA)
    vocabulary = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )
    opening_patterns = sorted(
        {template["opening"] for template in prepared if template["bigrams"]}
    )

    def can_meet_threshold(smaller: Column, larger: Column) -> Column:
        return 2 * smaller / F.greatest(smaller + larger, F.lit(1)) >= min_dice

    def find_best_match(passage: Column) -> Column:
        def match_templates(passage_size: Column, shared_bigrams: Column) -> Column:
            def passes_length_filter(template: Column) -> Column:
                sizes = passage_size, F.size(template["bigrams"])
                return can_meet_threshold(F.least(*sizes), F.greatest(*sizes))

            def score_template(template: Column) -> Column:
                template_size = F.size(template["bigrams"])
                dice = (
                    2
                    * F.size(F.array_intersect(shared_bigrams, template["bigrams"]))
                    / (passage_size + template_size)
                )
                labels = (
                    template[name].alias(name) for name in ("license", "category")
                )
                return F.struct(
                    (-dice).alias("minus_dice"),
                    (-template_size).alias("minus_size"),
                    *labels,
                    passage.alias("text"),
                )

            best_match = F.array_min(
                F.transform(
                    F.filter(templates_col, passes_length_filter), score_template
                )
            )
            return F.when(
                can_meet_threshold(F.size(shared_bigrams), passage_size), best_match
            )

        def match_bigrams(bigrams: Column) -> Column:
            shared_bigrams = F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
            return bind(
                shared_bigrams, lambda shared: match_templates(F.size(bigrams), shared)
            )

        return bind(_extract_distinct_bigrams(passage), match_bigrams)

    def summarize_matches(matches: Column) -> Column:
        best = F.array_min(matches)
        return F.struct(
            best["license"].alias("license"),
            best["category"].alias("category"),
            (-best["minus_dice"]).alias("dice"),
            best["text"].alias("passage"),
            F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
        )

    def get_candidate_passages(text: Column) -> Column:
        may_match = F.exists(
            _hash_bigrams(_tokenize(text)), lambda bigram: bigram.isin(prefix_bigrams)
        )
        return F.when(
            may_match, _extract_passages(text, vocabulary, opening_patterns)
        ).otherwise(F.array())

    best_matches = F.transform(
        bind(_normalize(sanitize_text()), get_candidate_passages), find_best_match
    )
    return with_struct_fields(
        documents,
        bind(
            F.filter(best_matches, lambda match: -match["minus_dice"] >= min_dice),
            summarize_matches,
        ),
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Compute each template's opening pattern and bigrams, using the same preprocessing as for documents.

    Bigrams are sorted longest first, as a proxy for rarity.
    """
    templates_df = spark.createDataFrame(
        pa.Table.from_pylist([template._asdict() for template in templates])
    )
    tokens = _tokenize(_normalize(F.col("text")))
    prepared = []
    for license, category, words, hashes in templates_df.select(
        "license", "category", tokens, _hash_bigrams(tokens)
    ).collect():
        lengths = {
            bigram: len(first + second)
            for bigram, (first, second) in zip(hashes, pairwise(words))
        }
        bigrams = sorted(lengths, key=lengths.get, reverse=True)
        opening_pattern = _WORD_SEPARATOR_PATTERN.join(words[:_OPENING_WORDS])
        prepared.append(
            {
                "license": license,
                "category": category,
                "bigrams": bigrams,
                "opening": opening_pattern,
            }
        )
    return prepared


def _select_prefix_bigrams(bigrams: list[int], min_dice: float) -> list[int]:
    """Return a prefix of a template's bigrams long enough that every match contains at least one of them."""
    size = len(bigrams)
    return [
        bigram
        for missed, bigram in enumerate(bigrams)
        if 2 * (size - missed) / (2 * size - missed) >= min_dice
    ]


def _normalize(text: Column) -> Column:
    text = F.regexp_replace(F.lower(text), _COPYRIGHT_PATTERN, "")
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def _extract_passages(
    text: Column, vocabulary: list[int], opening_patterns: list[str]
) -> Column:
    paragraphs, lines, sentences = (
        F.split(text, sep)
        for sep in (_PARAGRAPH_END_PATTERN, "\n", _SENTENCE_END_PATTERN)
    )
    spans = _extract_candidate_spans(sentences, vocabulary, opening_patterns)
    return F.array_distinct(
        F.concat(F.array(text), paragraphs, lines, sentences, spans)
    )


def _extract_candidate_spans(
    sentences: Column, vocabulary: list[int], opening_patterns: list[str]
) -> Column:
    """Return spans of sentences with enough ``vocabulary`` bigrams, both whole and split before ``opening_patterns``.

    Blank lines and single words do not end a span.
    """

    def has_enough_overlap(bigrams: Column) -> Column:
        return F.size(
            F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        ) >= _MIN_KNOWN_BIGRAM_RATIO * F.size(bigrams)

    def split_spans(text: Column) -> Column:
        return F.concat(
            F.split(text, "\n"), F.split(text, f"\n| (?={'|'.join(opening_patterns)})")
        )

    masked = F.transform(
        sentences,
        lambda s: F.when(
            bind(_extract_distinct_bigrams(s), has_enough_overlap), s
        ).otherwise("\n"),
    )
    return F.transform(
        bind(F.array_join(masked, " "), split_spans), lambda span: F.trim(span)
    )


def _tokenize(passage: Column) -> Column:
    return F.array_remove(F.split(passage, _WORD_SEPARATOR_PATTERN), "")


def _hash_bigrams(words: Column) -> Column:
    """Hash each pair of adjacent words, preserving order."""

    def hash_pairs(tokens: Column) -> Column:
        return F.slice(
            F.transform(tokens, lambda word, i: F.xxhash64(word, F.get(tokens, i - 1))),
            2,
            F.size(tokens),
        )

    return bind(words, hash_pairs)


def _extract_distinct_bigrams(passage: Column) -> Column:
    return F.array_distinct(_hash_bigrams(_tokenize(passage)))
