"""Estimate the log-odds that an HTML block is content from its text and structural features.

Text feature weights are learned by logistic regression on labels derived from markup: blocks inside
an article are content, and blocks inside footers, ads and similar elements are boilerplate. Markup
feature weights are fixed, because learning them from markup-derived labels would leak the target.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.chance import uniform
from ledgerhound.llm.columns import sanitize_text
from ledgerhound.llm.html_blocks import extract_blocks
from ledgerhound.rules import DEFAULT_SEED

# HTML elements that contain prose.
PROSE_TAGS = ("p", "blockquote", "pre", "h1", "h2", "h3", "h4", "h5", "h6")
# Boilerplate notice phrases. Those also common in prose only match at the start or after a separator.
NOTICE_PATTERN = (
    r"(?i)©|\b(uses? cookies|accept (all )?cookies|our (newsletter|privacy policy|terms of))\b"
    r"|(^|[.!|·•] )(advertisement|sponsored|share this|follow us|(proudly )?powered by|leave a (comment|reply)"
    r"|privacy policy|terms of (use|service))\b"
)

_MAX_NOTICE_CHARS = 300
# Clamp the text score so it cannot by itself exclude an article's table cell or include a long comment.
_LEAST_WORDING_ODDS = -1.1
_MOST_WORDING_ODDS = 2.0
_MAX_FIT_ITERATIONS = 2_000


@dataclass(frozen=True)
class BlockClassifier:
    """Content classifier. ``wording`` holds the weights for intercept, log length, sentence ending and commas."""

    wording: tuple[float, ...] = (0.0, 0.8, 0.5, 0.0)

    @classmethod
    def fit(
        cls, pages: DataFrame, sample_pages: int = 2_000, seed: int = DEFAULT_SEED
    ) -> "BlockClassifier":
        """Fit on the full ``html`` of up to ``sample_pages`` pages, sampled by hashing ``page_id`` and ``html``.

        Pages are weighted equally regardless of length, and duplicate rows count separately. Null,
        empty and unlabelled pages are ignored; if none remain, the default weights are used.
        """
        hashed = pages.select(
            uniform(F.lit(seed), "page_id", "html").alias("draw"), "html"
        )
        sample = (
            hashed.filter(F.col("draw") * pages.count() < 2 * sample_pages)
            .orderBy("draw")
            .limit(sample_pages)
        )
        labelled = sample.select(
            F.filter(extract_blocks(sanitize_text("html")), _has_markup_label).alias(
                "blocks"
            )
        )
        blocks = labelled.select(
            F.explode("blocks").alias("block"), F.size("blocks").alias("of_page")
        )
        # Rounding leaves fewer than 1,000 distinct examples to collect.
        features = F.array(
            *(F.round(feature, 1) for feature in _build_text_features(F.col("block")))
        )
        examples = (
            blocks.groupBy(features, ~F.col("block.in_margin"))
            .agg(F.sum(1 / F.col("of_page")))
            .collect()
        )
        if not examples:
            return cls()
        return cls(
            _fit_logistic(
                *map(np.array, zip(*sorted(examples))), prior=np.array(cls.wording)
            )
        )

    def odds(self, block: Column) -> Column:
        """Return the content log-odds for a block struct from :func:`extract_blocks`."""
        text_score = sum(
            weight * x
            for weight, x in zip(self.wording, _build_text_features(block), strict=True)
        )
        is_prose = block["tag"].isin(*PROSE_TAGS)
        weighted_features = (
            (-4.0, F.lit(1)),
            (
                1.0,
                F.least(
                    F.greatest(text_score, F.lit(_LEAST_WORDING_ODDS)),
                    F.lit(_MOST_WORDING_ODDS),
                ),
            ),
            (0.7, is_prose),
            (1.5, block["tag"] == "h1"),
            (F.when(is_prose, -3.0).otherwise(-8.0), block["link_share"] ** 2),
            (-12.0, block["in_margin"]),
            (1.0, block["in_article"]),
            (5.2, block["in_core"]),
            (
                -5.0,
                (F.length(block["text"]) <= _MAX_NOTICE_CHARS)
                & block["text"].rlike(NOTICE_PATTERN),
            ),
        )
        return sum(weight * value.cast("double") for weight, value in weighted_features)


def _has_markup_label(block: Column) -> Column:
    """Check whether markup provides a label. Excludes link-heavy blocks, which are detected separately."""
    return (block["in_margin"] | (block["in_article"] & block["in_core"])) & (
        block["link_share"] < 0.5
    )


def _build_text_features(block: Column) -> list[Column]:
    text = block["text"]
    features = (
        F.lit(1),
        F.least(F.log(F.length(text) / 60 + 0.2), F.lit(2.0)),
        F.right(text, F.lit(1)).isin(*".!?:。"),
        F.least(F.regexp_count(text, F.lit("[,，、]")), F.lit(4)) / 4,
    )
    return [feature.cast("double") for feature in features]


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit MAP logistic regression weights under a unit-variance Gaussian prior with mean ``prior``.

    Updates use a fixed bound on the Hessian (Böhning and Lindsay, 1988) to avoid overshooting.
    """
    hessian_bound = (features.T * counts) @ features / 4 + np.eye(len(prior))
    weights = prior
    for _ in range(_MAX_FIT_ITERATIONS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        step = np.linalg.solve(
            hessian_bound,
            features.T @ (counts * (labels - probabilities)) - (weights - prior),
        )
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.round(3).tolist())
