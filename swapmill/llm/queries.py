"""Predefined queries, each applying one corpus operator to a full table as it runs in production.

Each query takes a Spark session and the directory containing the ``documents``, ``pages`` and
``benchmark`` tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapmill.functions.columns import create_literal_df
from swapmill.llm import (
    byte_bpe,
    decontamination,
    licenses,
    line_chunks,
    near_duplicates,
    pseudonyms,
    quality,
    repeated_spans,
    token_files,
    url_filter,
)
from swapmill.llm.tokenizing import resolve_tokenizer_path
from swapmill.scratch import new_scratch_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_SETTING = "spark.swapmill.pseudonym.secret"
_DEMO_SECRET = "public and for trials only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask and outcome under the standard policy."""
    evaluated_df = quality.apply_policy(
        quality.build_metrics_table(read_table(spark, data_dir, "documents"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality.BASE_POLICY.keeps(F.col("failures"))).alias("base_failed")
    return evaluated_df.select(
        "doc_id", *metric_cols, base_failed, "kept", "failures", "rejected_by"
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words whose outcome depends on each quality rule under each policy."""
    return quality.compute_ablations(
        quality.build_metrics_table(read_table(spark, data_dir, "documents"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 0.85."""
    config = near_duplicates.NearDuplicateConfig(similarity=0.85)
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents"), config
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and return each document with a checksum."""
    documents = read_table(spark, data_dir, "documents")
    output_path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        documents,
        output_path,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
    )
    tokens_df = token_files.read_token_files(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the line chunks that appear earlier in the corpus."""
    return line_chunks.remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning digests of the token ids and the decoded bytes."""
    tokenizer = byte_bpe.load_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))
    encoded = tokenizer.encode(
        read_table(spark, data_dir, "documents"), ["packed_ids", "decoded_bytes"]
    )
    return encoded.selectExpr(
        "doc_id",
        "octet_length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licence and the supporting evidence."""
    licenses_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.withColumn("licenses", F.array_join("licenses", ","))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL with the rule that applies to it. Pages matching no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning counts and a digest of the rest."""
    return repeated_spans.remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, and report the item with the highest coverage."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(documents, benchmark)


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymised, along with the kinds of PII found.

    The key is derived from the ``spark.swapmill.pseudonym.secret`` config. If it is unset, a public
    demo secret is used, which lets anyone recover the original values.
    """
    key = hashlib.sha256(
        spark.conf.get(PSEUDONYM_SECRET_SETTING, _DEMO_SECRET).encode()
    ).digest()
    pseudonymised_df = pseudonyms.pseudonymise(
        read_table(spark, data_dir, "documents"), key
    )
    kinds_expr = "array_join(sort_array(array_distinct(replaced.kind)), ',') AS kinds"
    return pseudonymised_df.selectExpr("doc_id", "text", "n_replaced", kinds_expr)
