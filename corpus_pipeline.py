"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Every stage takes a SparkSession, the previous stage's output, and the input table directory. All but
the last return rows with the ``documents`` schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapmill.llm import (
    byte_bpe,
    decontamination,
    line_chunks,
    near_duplicates,
    quality,
)
from swapmill.llm.queries import BYTE_RANKS_FILE, read_table
from swapmill.llm.runtime import checkpoint
from swapmill.llm.tokenizing import resolve_tokenizer_path
from swapmill.session import start_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the standard quality policy. Null, empty and very short texts are dropped."""
    return quality.filter_by_policy(docs, quality.STANDARD_POLICY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that appear earlier in the corpus, and recompute ``n_chars``.

    A document is dropped only if this leaves it with no words. Null and empty texts pass through unchanged.
    """
    deduplicated = line_chunks.deduplicate_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity threshold 0.8). Blank texts are kept."""
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.NearDuplicateConfig(similarity=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Blank texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, token count, ``token_ids`` and the SHA-256 of the decoded tokens.

    The digest matches that of the input text, with null text treated as empty.
    """
    tokenizer = byte_bpe.load_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))
    return tokenizer.encode(docs, ["token_ids", "decoded_bytes"]).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each intermediate result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args(argv)
    run(start_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
