"""Queries that run the corpus operators on a directory of tables. Each takes ``(spark, data_dir)``.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function provides a DuckDB
reference query that is not designed to scale. The tests compare the two results.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.llm.block_classifier import BlockClassifier
from ledgerhound.llm.columns import WORD_PATTERN
from ledgerhound.llm.corpus import read_documents, read_embeddings, read_pages
from ledgerhound.llm.extraction import extract_main_text
from ledgerhound.llm.language import LanguageModel
from ledgerhound.llm.licenses import scan_licenses
from ledgerhound.llm.mixing import Mixture, plan_mix
from ledgerhound.llm.multi_index import MultiIndex
from ledgerhound.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from ledgerhound.llm.quality import References, evaluate_quality
from ledgerhound.llm.sharding import assign_shards
from ledgerhound.llm.tokenization import decode, encode, load_model
from ledgerhound.llm.warc import parse_page_id, read_warc, write_warc
from ledgerhound.workspace import scratch_path

TRAINING_MIXTURE = Mixture(weights=(3, 1, 2), scale=1.5, max_epochs=2)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, and summarize the records read back."""
    archive_dir = scratch_path(spark, "warc")
    write_warc(read_pages(spark, data_dir), archive_dir)
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    payload_size = F.when(
        is_revisit, F.col("http_headers")["content-length"].cast("long")
    ).otherwise(F.length("payload"))
    header_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, archive_dir).select(
        parse_page_id(headers["warc-record-id"]).alias("page_id"),
        payload_size.alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(F.col("payload_digest"))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


ARCHIVED_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 160, 5)],
                       '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with an EOS token and decode it. Return the token count and hashes of the ids and text."""
    model = load_model(spark)
    encoded_df = read_documents(spark, data_dir).select(
        "doc_id", encode(F.col("text"), model, add_eos=True).alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 over four-word shingles."""
    return group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(one) AS component_id, doc_id = component_id AS kept
FROM reached GROUP BY doc_id"""


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, keeping identical texts in the same shard."""
    return assign_shards(read_documents(spark, data_dir), 16).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vectors by inner product for each vector whose id is divisible by 20."""
    embeddings_df = read_embeddings(spark, data_dir)
    return MultiIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 20 = 0"), neighbours=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return plan_mix(read_documents(spark, data_dir), TRAINING_MIXTURE)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, distances from its language's references, and quality filter result."""
    documents_df = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return evaluate_quality(documents_df, References.fit(documents_df)).drop(
        "text", "lang"
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, if any."""
    return scan_licenses(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% of documents that are not ``held_out``."""
    documents_df = read_documents(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    model = LanguageModel.fit(documents_df.filter(~is_held_out))
    return model.identify(
        documents_df.select("doc_id", is_held_out.alias("held_out"), "text")
    ).drop("text")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using a block classifier fitted on the same pages."""
    pages_df = read_pages(spark, data_dir)
    return extract_main_text(pages_df, BlockClassifier.fit(pages_df)).select(
        "page_id", "url", "text", "n_chars"
    )
