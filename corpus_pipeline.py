"""Convert raw documents into a tokenized training mixture: ``python corpus_pipeline.py TABLES OUTPUT``.

Each stage reads the full output of the previous stage from Parquet. All but the last return the
columns of the documents table and pass through any extra columns, regardless of their names.
Every stage accepts texts of any length and returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.llm.batches import use_small_batches
from ledgerhound.llm.corpus import read_documents
from ledgerhound.llm.language import LanguageModel, filter_identified_languages
from ledgerhound.llm.mixing import mix_documents
from ledgerhound.llm.near_duplicates import drop_near_duplicates
from ledgerhound.llm.quality import References, filter_by_quality
from ledgerhound.llm.queries import TRAINING_MIXTURE
from ledgerhound.llm.tokenization import encode, load_model
from ledgerhound.session import build_session
from ledgerhound.workspace import run_materialized_steps


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language and drop documents that match no corpus language.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are
    classified but not used for training; if ``lang`` is always null, all rows are kept. Ties resolve
    to the first language in sorted order. Duplicate rows are preserved.
    """
    use_small_batches(spark)
    return filter_identified_languages(docs, LanguageModel.fit(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or atypical of prose in their language.

    Null and empty texts are dropped. Rows with a null ``lang`` are checked against the characters of
    all languages combined. Thresholds are inclusive, and duplicate rows get the same result.
    """
    return filter_by_quality(docs, References.fit(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate clusters of documents linked by sharing 80% of their five-word shingles.

    Each cluster keeps one row with the smallest id, even if that row is duplicated. Rows with no
    words or a null id are never matched and are always kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source up to its word budget, emitting a document once per epoch that includes it.

    Null and empty texts are dropped, and a null ``source`` is treated as its own source. Duplicate
    rows count separately. The text that crosses a budget is truncated, and ``n_chars`` is recomputed.
    """
    mixed_df = mix_documents(
        docs.select("doc_id", "source", "text", F.struct("*").alias("row")),
        TRAINING_MIXTURE,
    )
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return mixed_df.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` ending in EOS, with the token count in ``n_tokens``.

    Returns one row per input row, including duplicates, with its ``doc_id``, ``lang`` and ``source``
    even if they are null. Null and empty texts produce only the EOS token.
    """
    use_small_batches(spark)
    ids = encode(F.col("text"), load_model(spark), add_eos=True)
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return run_materialized_steps(read_documents(spark, sf_dir), steps)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet table for the result")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
