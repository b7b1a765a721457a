"""Sample sources to match target mixture weights, measured in words.

Each source's documents are ordered by a seeded hash, and a running total of their word counts is computed.
The mix takes as many full passes (epochs) over a source as fit in its word budget, then fills the rest
with a partial epoch in hash order. No source is ever sorted or aggregated in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    split_words,
    sanitize_text,
)
from ledgerhound.operators.joins import join_lookup
from ledgerhound.operators.ranking import add_running_totals
from ledgerhound.rules import DEFAULT_SEED
from ledgerhound.workspace import materialize


@dataclass(frozen=True)
class Mixture:
    """Configuration for allocating ``scale`` times the corpus word count across sources by weight.

    ``weights`` is either a mapping by source, where unlisted sources get weight 0, or a sequence assigned
    round-robin to sources in code point order, nulls last. Each source is capped at ``max_epochs`` times
    its size; any shortfall is redistributed to the other sources, up to their own caps.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    scale: float = 1.0
    max_epochs: int = 1
    seed: int = DEFAULT_SEED

    def weight(self, source: Column, rank: Column) -> Column:
        """Return the weight of ``source``, given its zero-based ``rank`` in code point order."""
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        return F.get(
            F.lit([float(weight) for weight in self.weights]),
            (rank % len(self.weights)).cast("int"),
        )


def plan_mix(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, per-source ``source_size`` and ``target``, ``taken`` and ``source``.

    ``taken`` counts sampled words across all epochs and sums to the source's rounded target. Null text
    has zero words, and a null source forms its own group. Rows with null IDs and duplicate rows all count;
    if the budget cutoff falls among duplicates, each contributes an equal, rounded share.
    """
    sizes_df = materialize(
        documents.select("doc_id", "source", *_build_sampling_columns(mixture))
    )
    joined_df = join_lookup(sizes_df, _find_budget_cutoffs(sizes_df, mixture), "origin")
    remainder_sql = "CASE WHEN key < last_key THEN size WHEN key = last_key THEN least(size, last_words) ELSE 0 END"
    return joined_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"epochs * size + {remainder_sql} AS taken",
        "source",
    )


def mix_documents(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, emitting each row once per zero-based ``epoch`` that samples it.

    The row at the budget cutoff is truncated to fit, and rows without words are dropped. Only word
    counts are shuffled: each text is checked against its source's cutoff within its own partition.
    """
    cutoffs_df = _find_budget_cutoffs(
        materialize(documents.select(*_build_sampling_columns(mixture))), mixture
    )
    non_empty_df = documents.drop("epoch").filter(sanitize_text().rlike(WORD_PATTERN))
    joined_df = join_lookup(
        non_empty_df.select(
            F.struct("*").alias("row"), *_build_sampling_columns(mixture)
        ),
        cutoffs_df,
        "origin",
    )
    num_epochs_sql = "int(epochs) + if(key <= last_key, 1, 0)"
    exploded_df = joined_df.selectExpr(
        "*", f"posexplode(array_repeat(true, {num_epochs_sql})) AS (epoch, is_taken)"
    )
    text = sanitize_text("row.text")
    needs_truncation = F.expr("epoch = epochs AND key = last_key") & (
        F.col("last_words") < F.size(split_words(text))
    )
    spaced_words = F.regexp_extract_all(
        text, F.lit(f"{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
    )
    truncated_text = F.array_join(
        F.slice(spaced_words, 1, F.col("last_words").cast("int")), ""
    )
    row = F.col("row").withField(
        "text", F.when(needs_truncation, truncated_text).otherwise(F.col("row.text"))
    )
    return exploded_df.select(row.alias("row"), "epoch").select("row.*", "epoch")


def _build_sampling_columns(mixture: Mixture) -> list[Column]:
    """Build ``origin`` (a null-safe source key that sorts nulls last), a hash ``key`` and ``size`` in words."""
    return [
        F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("origin"),
        F.xxhash64(F.lit(mixture.seed), "doc_id", "text").alias("key"),
        F.size(split_words(sanitize_text())).cast("long").alias("size"),
    ]


def _find_budget_cutoffs(sizes_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's full ``epochs``, its partial epoch's ``last_key``, and that row's ``last_words`` limit."""
    sources_df = _compute_source_targets(sizes_df, mixture).selectExpr(
        *("origin", "source_size", "target"),
        "bigint(round(target)) AS budget",
        "budget div greatest(source_size, 1) AS epochs",
        "running_size - source_size + budget - epochs * source_size AS stop",
    )
    sources_df = materialize(sources_df)
    key_sizes_df = sizes_df.groupBy("origin", "key").agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    running_totals_df = add_running_totals(
        key_sizes_df, ["origin", "key"], {"size": F.col("size")}
    )
    cutoffs_df = join_lookup(
        running_totals_df, sources_df.select("origin", "stop"), "origin"
    )
    cutoffs_df = cutoffs_df.filter(
        "stop > running_size - size AND stop <= running_size"
    ).selectExpr(
        "origin",
        "key AS last_key",
        "ceil((stop - running_size + size) / copies) AS last_words",
    )
    return materialize(sources_df.join(cutoffs_df, "origin", "left"))


def _compute_source_targets(sizes_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's size, inclusive ``running_size`` and ``target`` word count."""
    sources_df = sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources_df = add_running_totals(
        sources_df, ["origin"], {"size": F.col("source_size"), "sources": F.lit(1)}
    )
    source = F.when(F.col("origin") != "1", F.substr("origin", F.lit(2)))
    sources_df = materialize(
        sources_df.withColumn(
            "weight", mixture.weight(source, F.col("running_sources") - 1)
        )
    )

    weight = F.col("weight")
    cap = F.col("source_size") * mixture.max_epochs
    words_per_weight = 0.0
    # Water-filling: words per unit of weight only increase, and each increase can cap more sources.
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_budget = mixture.scale * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_words_per_weight,) = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", F.least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = next_words_per_weight
