"""Gas usage and gas price from landed receipt and transaction lookups.

A parsed response (a row of ``answers``) has receipt fields (``receipt_at``, ``gas_used``),
transaction fields (``transaction_at``, ``gas_price``) or both. Partial and complete responses can
be merged in any order, so the nightly backfill and the streaming job share these transformations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.functions.documents import with_json_object

RECEIPT_FIELDS = "gasUsed bigint"
TRANSACTION_FIELDS = "gasPrice bigint, error string"


def transactions_without_gas(swaps: DataFrame, gas: DataFrame) -> DataFrame:
    """Return the swap transactions that have no gas record, with their swap count in ``swaps``."""
    transactions = swaps.groupBy("tx_hash").agg(F.expr("count(*) AS swaps"))
    return transactions.join(gas, "tx_hash", "left_anti")


def parse_successful_lookups(receipts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Parse each successful lookup into one row, skipping errors and malformed response bodies."""
    parsed_receipts = (
        with_json_object(receipts, "answer", "body", RECEIPT_FIELDS)
        .where("answer.gasUsed IS NOT NULL")
        .selectExpr("tx_hash", "fetched_at AS receipt_at", "answer.gasUsed AS gas_used")
    )
    parsed_transactions = (
        with_json_object(transactions, "answer", "body", TRANSACTION_FIELDS)
        .where("answer IS NOT NULL AND answer.error IS NULL")
        .selectExpr(
            "tx_hash", "fetched_at AS transaction_at", "answer.gasPrice AS gas_price"
        )
    )
    return parsed_receipts.unionByName(parsed_transactions, allowMissingColumns=True)


def first_answers(answers: DataFrame) -> DataFrame:
    """Return the earliest receipt response and transaction response for each transaction.

    Ties are broken by the smallest non-null gas value.
    """
    earliest = answers.groupBy("tx_hash").agg(
        F.expr(
            "min(struct(receipt_at, gas_used)) FILTER (WHERE receipt_at IS NOT NULL) AS receipt"
        ),
        F.expr(
            "min(struct(transaction_at, gas_price IS NULL AS unpriced, gas_price))"
            " FILTER (WHERE transaction_at IS NOT NULL) AS tx"
        ),
    )
    return earliest.select("tx_hash", "receipt.*", "tx.transaction_at", "tx.gas_price")


def merge_gas_lookups(answers: DataFrame) -> DataFrame:
    """Return gas data for transactions with both responses; ``completed_at`` is the later fetch time."""
    return answers.where(
        "receipt_at IS NOT NULL AND transaction_at IS NOT NULL"
    ).selectExpr(
        "tx_hash",
        "gas_used",
        "gas_price",
        "greatest(receipt_at, transaction_at) AS completed_at",
    )


def extract_gas(receipts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return gas data for every transaction for which both lookups succeeded at least once."""
    return merge_gas_lookups(
        first_answers(parse_successful_lookups(receipts, transactions))
    )
