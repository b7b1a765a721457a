"""Quality filters that compare document histograms with per-language references, using only Spark SQL functions.

Prose in a given language has a typical distribution of character classes and common words. All-caps
text, symbol-heavy text, tables and keyword lists deviate from it, as measured by the Jensen-Shannon
distance (0 to 1). The references are fitted on the corpus itself, assuming that most of it is prose.
"""

from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.llm.columns import (
    WORD_PATTERN,
    with_struct_fields,
    bind,
    split_words,
    total,
    unpack_row,
    sanitize_text,
)
from ledgerhound.operators.joins import join_lookup
from ledgerhound.workspace import materialize

SYMBOLS = "#*$%&|<>"
# Character classes counted in addition to lowercase or caseless letters, whitespace and "other".
TRACKED_CHAR_CLASSES = (r"\p{Lu}", r"\p{N}", r"""\p{Pd}\p{Pi}\p{Pf}.,;:?¿'"()。、，""")

_PLAIN_CHAR_CLASS = r"\p{Ll}\p{Lo}\p{Lm}\p{Lt}\p{M}\x20\x09-\x0D"
_NUM_CHAR_CLASSES = len(TRACKED_CHAR_CLASSES) + 3
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    Short texts deviate from the reference through sampling noise, so histograms with fewer than
    ``min_chars`` characters or ``min_tokens`` words are not checked. Otherwise the squared threshold is
    increased by ``chance * bins / observations``, which exceeds the divergence expected from noise.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_class_distance: float = 0.17
    max_word_distance: float = 0.3
    min_chars: int = 80
    min_tokens: int = 40
    chance: float = 0.25


@dataclass(frozen=True)
class References:
    """Reference histograms by ``lang``, and the character class distribution across all languages."""

    by_language: DataFrame
    overall_classes: list[float] | None

    @classmethod
    def fit(
        cls, documents: DataFrame, num_common_words: int = 24, min_documents: int = 10
    ) -> "References":
        """Fit on ``text`` and ``lang`` of all rows. A language needs ``min_documents`` texts containing a word.

        Each character class uses its median proportion across documents, which is robust to outliers. The
        word histogram has a bin for each of the top ``num_common_words`` words (ties broken alphabetically)
        and one for all other words.
        """
        texts = documents.select("lang", sanitize_text().alias("text")).filter(
            F.col("text").rlike(WORD_PATTERN)
        )
        shares = with_struct_fields(
            texts,
            F.struct(
                _normalize_counts(_count_char_classes(F.col("text"))).alias("shares")
            ),
        )
        # Round so that the exact median only has to track about a thousand distinct values.
        medians = F.array(
            *(
                F.median(F.round(1000 * F.get("shares", i)))
                for i in range(_NUM_CHAR_CLASSES)
            )
        )
        classes = shares.rollup("lang").agg(
            _normalize_counts(medians).alias("class_shares"),
            F.count("*").alias("documents"),
            F.grouping_id().alias("pooled"),
        )
        classes = materialize(classes.filter(F.col("documents") >= min_documents))

        tokens = texts.filter("lang IS NOT NULL").select(
            "lang", F.explode(_tokenize(F.col("text"))).alias("word")
        )
        counts = materialize(tokens.groupBy("lang", "word").count())
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("count"), "word")
        )
        top = counts.withColumn("rank", rank).filter(F.col("rank") <= num_common_words)
        top = top.groupBy("lang").agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top")
        )
        words = top.join(
            counts.groupBy("lang").agg(F.sum("count").alias("tokens")), "lang"
        ).select(
            "lang",
            F.array_join("top.word", ",").alias("common_words"),
            _normalize_counts(
                _append_other_count(F.col("top.count"), F.col("tokens"))
            ).alias("word_shares"),
        )
        languages = (
            classes.filter("lang IS NOT NULL")
            .select("lang", "class_shares")
            .join(words, "lang", "left")
        )
        overall = classes.filter("pooled = 1").first()
        return cls(materialize(languages), overall and overall.class_shares)


def evaluate_quality(
    documents: DataFrame, references: References, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the :func:`compute_text_stats` counts, ``base_failed``, ``kept``, ``class_distance`` and ``word_distance``.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. It is
    kept if it passes them and neither distance exceeds its threshold. A language without a reference,
    including null, falls back to the overall character class distribution and has no word distance.
    Every row, including duplicates, is evaluated independently on its full text.
    """
    df = documents.select(
        F.struct("*").alias("row"), "lang", sanitize_text().alias("text")
    )
    df = with_struct_fields(
        join_lookup(df, references.by_language, "lang", "left"),
        compute_text_stats(F.col("text"), rules),
    )
    histograms = _count_char_classes(F.col("text")).alias(
        "classes"
    ), _count_common_words(F.col("text")).alias("words")
    df = with_struct_fields(df, F.struct(*histograms))

    class_shares = F.coalesce(
        "class_shares", F.lit(references.overall_classes).cast("array<double>")
    )
    class_distance = jensen_shannon_distance(
        _normalize_counts(F.col("classes")), class_shares
    )
    word_distance = jensen_shannon_distance(
        _normalize_counts(F.col("words")), F.col("word_shares")
    )
    df = with_struct_fields(
        df,
        F.struct(
            class_distance.alias("class_distance"), word_distance.alias("word_distance")
        ),
    )

    def exceeds_threshold(
        distance_col: str, counts_col: str, threshold: float, min_observations: int
    ) -> Column:
        observations = total(F.col(counts_col))
        adjusted_threshold = F.sqrt(
            threshold**2 + F.try_divide(rules.chance * F.size(counts_col), observations)
        )
        return F.coalesce(
            (observations >= min_observations)
            & (F.col(distance_col) > adjusted_threshold),
            F.lit(False),
        )

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    is_char_outlier = exceeds_threshold(
        "class_distance", "classes", rules.max_class_distance, rules.min_chars
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", "words", rules.max_word_distance, rules.min_tokens
    )
    evaluated = df.select(
        *("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~(base_failed | is_char_outlier | is_word_outlier)).alias("kept"),
        *("class_distance", "word_distance"),
    )
    return unpack_row(evaluated)


def filter_by_quality(
    documents: DataFrame, references: References, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    packed = documents.select(F.struct("*").alias("document"), "lang", "text")
    return (
        evaluate_quality(packed, references, rules).filter("kept").select("document.*")
    )


def compute_text_stats(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of counts: words, code points in words, symbols, duplicate lines and repeated words.

    A line is a duplicate if it contains a word and equals an earlier line. A word is repeated if it is
    part of an n-gram of ``repeat_window`` words that occurs more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(words: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_characters(
                text, "".join(f"\\{symbol}" for symbol in SYMBOLS)
            ),
            "n_dup_lines": bind(
                lines,
                lambda text_lines: F.size(text_lines)
                - F.size(F.array_distinct(text_lines)),
            ),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    return bind(split_words(text), build_stats)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays, or null if either is null."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    divergence = total(
        F.zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2),
        "double",
    )
    return F.sqrt(F.abs(divergence))


def _count_repeated_words(words: Column, n: int) -> Column:
    def get_ngram(start: Column) -> Column:
        return F.concat_ws(" ", *(F.get(words, start + offset) for offset in range(n)))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(ngrams, i - 1)["words"], F.get(ngrams, i + 1)["words"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(n))
            )
        )

    starts = F.sequence(F.lit(0), F.size(words) - n)
    ngrams = F.sort_array(
        F.transform(
            starts, lambda i: F.struct(get_ngram(i).alias("words"), i.alias("start"))
        )
    )
    # Most texts have no repeated n-grams, which a hash check detects at a third of the cost of comparing words.
    may_repeat = (F.size(words) > n) & (
        F.size(F.array_distinct(_hash_word_ngrams(words, n))) < F.size(words)
    )
    return F.when(
        may_repeat, bind(bind(ngrams, find_duplicate_starts), count_covered_words)
    ).otherwise(0)


def _hash_word_ngrams(words: Column, max_n: int) -> Column:
    """Hash the n-gram starting at each word, where n is the largest power of two not exceeding ``max_n``."""
    if max_n < 2:
        return words
    half = 1 << max_n.bit_length() - 2

    def combine_hashes(hashes: Column) -> Column:
        return F.zip_with(
            hashes,
            F.slice(hashes, half + 1, F.size(hashes)),
            lambda left, right: F.xxhash64(left, right),
        )

    return bind(_hash_word_ngrams(words, half), combine_hashes)


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _count_char_classes(text: Column) -> Column:
    """Count whitespace, plain letters, each tracked character class and all other characters.

    Only a number's first digit counts as numeric, so a few long numbers do not make prose look like a table.
    """

    def count_classes(collapsed_text: Column) -> Column:
        n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        n_whitespace = n_spaces + _count_characters(collapsed_text, r"\x09-\x0D")

        def build_histogram(non_plain: Column) -> Column:
            plain_counts = _append_other_count(
                F.array(n_whitespace), F.length(text) - F.length(non_plain)
            )
            tracked_counts = F.array(
                *(
                    _count_characters(non_plain, char_class)
                    for char_class in TRACKED_CHAR_CLASSES
                )
            )
            return F.concat(
                plain_counts, _append_other_count(tracked_counts, F.length(non_plain))
            )

        return bind(
            F.regexp_replace(collapsed_text, rf"[{_PLAIN_CHAR_CLASS}]+|(?<=\d)\d+", ""),
            build_histogram,
        )

    # An explicit set of ASCII characters is matched by table lookup, several times faster than Unicode classes.
    return bind(F.regexp_replace(text, f"[{ascii_lowercase} ]+", " "), count_classes)


def _tokenize(text: Column) -> Column:
    """Split text into lowercase tokens of consecutive letters."""
    return F.array_remove(F.split(F.lower(text), _NON_LETTER_PATTERN), "")


def _count_common_words(text: Column) -> Column:
    """Count each of the row's ``common_words`` and all other words; null if ``common_words`` is null."""
    ranks = F.sequence(F.lit(1), F.size(F.split("common_words", ",")))

    def count_by_rank(matches: Column) -> Column:
        return F.transform(
            ranks, lambda rank: F.size(matches) - F.size(F.array_remove(matches, rank))
        )

    def build_histogram(token_ranks: Column) -> Column:
        return _append_other_count(
            bind(F.array_remove(token_ranks, 0), count_by_rank), F.size(token_ranks)
        )

    token_ranks = F.transform(
        _tokenize(text), lambda token: F.find_in_set(token, F.col("common_words"))
    )
    return F.when(F.isnotnull("common_words"), bind(token_ranks, build_histogram))


def _append_other_count(counts: Column, total_count: Column) -> Column:
    return bind(
        counts.cast("array<long>"),
        lambda values: F.array_append(values, total_count - total(values)),
    )


def _normalize_counts(counts: Column) -> Column:
    """Divide counts by their sum, or return null if the sum is 0."""

    def normalize(values: Column) -> Column:
        return bind(
            total(values, "double"),
            lambda denom: F.when(denom > 0, F.transform(values, lambda v: v / denom)),
        )

    return bind(counts, normalize)
