"""Classify addresses as contracts or externally owned accounts (EOAs) by their bytecode."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.schemas import CONTRACT, EOA

# An account with at most this many bytes of code is classified as an EOA.
MAX_PLAIN_CODE_BYTES = 2


def with_audit_timestamps(labels: DataFrame, run_time: datetime) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to ``run_time`` on new labels."""
    return labels.withColumns(
        {"created_at": F.lit(run_time), "updated_at": F.lit(run_time)}
    )


def contract_candidates(swaps: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``address`` and swap count (``swaps``) of each sender that needs a bytecode lookup.

    Candidates are unlabelled senders and those labelled as non-contracts, since an account can
    gain code later. A null ``is_contract`` on an existing label is intentional and left unchanged.
    """
    senders = swaps.groupBy(F.expr("sender AS address")).agg(
        F.expr("count(*) AS swaps")
    )
    return senders.join(
        labels.where("is_contract IS NOT FALSE"), "address", "left_anti"
    )


def with_current_label(addresses: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ``address`` with the label fields an update carries over and a ``had_label`` flag."""
    current = labels.selectExpr(
        "address", "label", "flow_source", "created_at", "true AS had_label"
    )
    return (
        addresses.select("address")
        .join(current, "address", "left")
        .fillna(False, "had_label")
    )


def select_stalest_candidates(
    candidates: DataFrame, labels: DataFrame, run_time: datetime, limit: int
) -> DataFrame:
    """Return up to ``limit`` candidates: unlabelled ones first, then the least recently updated."""
    with_updated_at = candidates.join(
        labels.select("address", "updated_at"), "address", "left"
    )
    updated_this_run = F.col("updated_at").eqNullSafe(run_time)
    return with_updated_at.orderBy(updated_this_run, "updated_at", "address").limit(
        limit
    )


def code_sizes(lookups: DataFrame) -> DataFrame:
    """The size of the code in each successful lookup. A failed lookup says nothing."""
    successful = lookups.where("code IS NOT NULL")
    return successful.selectExpr(
        "address", "fetched_at", "octet_length(code) AS code_bytes"
    )


def latest_code_sizes(sizes: DataFrame) -> DataFrame:
    """Return the latest bytecode size for each address, breaking ties by the largest size."""
    latest = sizes.groupBy("address").agg(
        F.expr("max(struct(fetched_at, code_bytes)) AS latest")
    )
    return latest.select("address", "latest.*")


def classify_code(
    sizes: DataFrame, max_eoa_bytes: int = MAX_PLAIN_CODE_BYTES
) -> DataFrame:
    """Derive ``is_contract`` and ``flow_source`` for each address from its bytecode size."""
    flagged = sizes.selectExpr(
        "address", f"code_bytes > {max_eoa_bytes} AS is_contract"
    )
    flow_source_expr = f"IF(is_contract, '{CONTRACT}', '{EOA}')"
    return flagged.withColumn("flow_source", F.expr(flow_source_expr))


def build_label_updates(
    candidates: DataFrame, classifications: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the label row to upsert for each classified candidate.

    ``candidates`` must include the current label fields. A contract classification overwrites any
    existing ``flow_source``, while an EOA classification only fills a null one.
    """
    classified = candidates.withColumnRenamed("flow_source", "curated").join(
        classifications, "address"
    )
    return classified.withColumn("updated_at", F.lit(run_time)).selectExpr(
        "address",
        "label",
        "IF(is_contract, flow_source, coalesce(curated, flow_source)) AS flow_source",
        "is_contract",
        "IF(had_label, created_at, updated_at) AS created_at",
        "updated_at",
    )


def named_addresses(labels: DataFrame) -> DataFrame:
    """Return the ``address`` and ``label`` of each address with a non-empty label."""
    return labels.where("label <> ''").select("address", "label")
