"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each block of a page is a graph node. The classifier's log-odds give the cost of mislabelling the
block, which becomes its edge capacity to the source or sink. Edges also connect consecutive blocks
and similar siblings, with higher capacities for blocks that are closer in the DOM tree. This keeps a
one-word paragraph with its article and drops a text-heavy ad with the surrounding boilerplate.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.llm.block_classifier import BlockClassifier
from ledgerhound.llm.columns import unpack_row, sanitize_text
from ledgerhound.llm.html_blocks import extract_blocks
from ledgerhound.llm.min_cut import find_min_cut

# Cut costs for adjacent siblings and for similar, non-adjacent siblings.
ADJACENCY_WEIGHT = 1.5
SIBLING_WEIGHT = 1.0
# Adjacency cost multiplier at markup boundaries, such as around an ad within the article.
BOUNDARY_FACTOR = 0.25

# Scale log-odds to integer capacities so the flow computation is exact.
_CAPACITY_SCALE = 100


def label_blocks(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add ``blocks``: the page's blocks in order, each with its features and ``is_content``.

    Ties between labellings resolve to boilerplate.
    """

    @F.arrow_udf("array<boolean>")
    def min_cut_udf(
        terminals: pa.Array, adjacency: pa.Array, siblings: pa.Array
    ) -> pa.Array:
        graphs = zip(
            *(column.to_pylist() for column in (terminals, adjacency, siblings))
        )
        return pa.array(
            [find_min_cut(nodes, _build_edges(*edges)) for nodes, *edges in graphs],
            pa.list_(pa.bool_()),
        )

    def compute_capacities(cost_fn: Callable[..., Column]) -> Column:
        return F.transform(
            F.transform("blocks", cost_fn),
            lambda cost: F.round(_CAPACITY_SCALE * cost).cast("int"),
        )

    def compute_adjacency_cost(block: Column, index: Column) -> Column:
        is_boundary = block["in_margin"] != F.get("blocks", index - 1)["in_margin"]
        proximity = (2 / F.greatest(block["distance"], F.lit(2))) ** 2
        return (
            ADJACENCY_WEIGHT
            * proximity
            * F.when(is_boundary, BOUNDARY_FACTOR).otherwise(1)
        )

    parsed = pages.select(
        F.struct("*").alias("row"),
        extract_blocks(sanitize_text("html")).alias("blocks"),
    )
    terminals = compute_capacities(classifier.odds)
    adjacency = compute_capacities(compute_adjacency_cost)
    graphs = parsed.select(
        "*",
        F.inline(
            F.array(
                F.struct(terminals.alias("terminals"), adjacency.alias("adjacency"))
            )
        ),
    )
    labelled = graphs.withColumn(
        "labels", min_cut_udf("terminals", "adjacency", "blocks.twin")
    )
    blocks = F.zip_with(
        "blocks", "labels", lambda block, label: block.withField("is_content", label)
    )
    return unpack_row(labelled.select("row", blocks.alias("blocks")))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add ``text``, the content blocks of the full ``html`` joined by newlines, and its length ``n_chars``.

    Pages that are null, empty or have no content produce an empty string. Rows, including duplicates,
    are processed independently without a shuffle. Existing columns with these names are replaced.
    """
    labelled = label_blocks(
        pages.select(F.struct("*").alias("page"), "html"), classifier
    )
    text = F.array_join(
        F.filter("blocks", lambda block: block["is_content"])["text"], "\n"
    )
    extracted = labelled.select(F.col("page").alias("row"), text.alias("text"))
    return unpack_row(extracted.withColumn("n_chars", F.length("text").cast("long")))


def _build_edges(
    adjacency: list[int], siblings: list[int | None]
) -> list[tuple[int, int, int]]:
    sibling_capacity = round(_CAPACITY_SCALE * SIBLING_WEIGHT)
    edges = [(i - 1, i, capacity) for i, capacity in enumerate(adjacency) if i]
    return edges + [
        (sibling, i, sibling_capacity)
        for i, sibling in enumerate(siblings)
        if sibling not in (None, i - 1)
    ]
