"""Bitmap pre-filter that keeps most non-matching documents out of a join's shuffle.

Candidate and verdict tables usually cover a small fraction of the corpus but quickly grow too large
to broadcast, and a plain join would then shuffle every text. A bitmap of their hashed ids (a
single-hash Bloom filter) has a bounded size, so it can still be broadcast to select the documents
that need to be shuffled.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill import scratch
from swapmill.llm.runtime import (
    checkpoint,
    checkpoint_and_count,
    make_unique_column_name,
)

# Spark bitmaps are 4 KB each, so the broadcast never exceeds 64 MB.
PAGE_BITS = 1 << 15
MAX_PAGES = 1 << 14

# The false positive rate is about 1 / BITS_PER_ID until the bitmap reaches its maximum size.
BITS_PER_ID = 64


def split_by_candidate_ids(
    documents: DataFrame, candidate_ids: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` may be in ``candidate_ids`` and all others.

    ``candidate_ids`` is a checkpointed DataFrame with ``count`` rows. Each document appears in exactly
    one output with all its columns, and ids are matched null-safely. The first output may contain
    false positives, so it still needs the join. It receives all rows if ``candidate_ids`` is small
    enough to broadcast or large enough to saturate the bitmap.
    """
    if not scratch.MAX_BROADCAST_ROWS < count <= MAX_PAGES * PAGE_BITS:
        return documents, documents.where(F.lit(False))
    num_pages = min(ceil(count * BITS_PER_ID / PAGE_BITS), MAX_PAGES)
    position_expr = f"pmod(xxhash64(bigint(doc_id)), {num_pages * PAGE_BITS})"
    page_expr = f"({position_expr} DIV {PAGE_BITS})"
    bit_expr = f"({position_expr} % {PAGE_BITS})"
    # Repartition before aggregating; otherwise every task would shuffle a full bitmap.
    bit_positions = candidate_ids.selectExpr(
        f"{page_expr} AS page", f"{bit_expr} AS bit"
    ).repartition("page")
    bitmap = checkpoint(
        bit_positions.groupBy("page").agg(F.bitmap_construct_agg("bit").alias("marks"))
    )

    page_col, bitmap_col = (
        make_unique_column_name(documents, name) for name in bitmap.columns
    )
    joined = documents.join(
        F.broadcast(bitmap.toDF(page_col, bitmap_col)),
        F.expr(f"{page_col} = {page_expr}"),
        "left",
    )
    byte_expr = (
        f"int(conv(hex(substring({bitmap_col}, {bit_expr} DIV 8 + 1, 1)), 16, 10))"
    )
    is_candidate = F.expr(f"getbit({byte_expr}, {bit_expr} % 8) <=> 1")
    return joined.where(is_candidate).drop(page_col, bitmap_col), joined.where(
        ~is_candidate
    ).drop(page_col, bitmap_col)


def exclude_doc_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving column order."""
    excluded_ids, count = checkpoint_and_count(excluded.select("doc_id"))
    candidates, non_candidates = split_by_candidate_ids(documents, excluded_ids, count)
    id_col = make_unique_column_name(documents, "unwanted_id")
    lookup = scratch.broadcast_if_small(excluded_ids.toDF(id_col), count)
    return candidates.join(lookup, F.expr(f"doc_id <=> {id_col}"), "left_anti").union(
        non_candidates
    )
