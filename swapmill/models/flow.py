"""Predict each sender's flow source from its trading behavior."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.models.training import (
    IS_TEST,
    IS_TRAIN,
    SEED,
    ModelResult,
    repartition_deterministically,
    log_and_build_result,
    subset,
)
from swapmill.schemas import AGGREGATOR, CONTRACT, EOA
from swapmill.scratch import checkpoint_and_count

FLOW_SOURCES = [EOA, CONTRACT, AGGREGATOR]

# Features are aggregated over one row per (sender, signer) pair, including null signers.
_FEATURES = {
    "swaps": "sum(swaps)",
    "signers": "count(origin)",
    "self_signed": "coalesce(max(int(sender = origin)), 0.5)",
    "top_signer_share": "max(IF(origin IS NULL, 0, swaps)) / sum(swaps)",
}


def classify_senders(swaps: DataFrame, labels: DataFrame) -> ModelResult:
    """Return each sender's ``predicted_flow`` and ``confidence`` from a shallow decision tree.

    The metrics are the test accuracy for each flow source.
    """
    known_labels = labels.where(F.col("flow_source").isin(FLOW_SOURCES))
    senders, train_count = checkpoint_and_count(
        swaps.groupBy("sender", "origin")
        .agg(F.expr("count(*) AS swaps"))
        .groupBy("sender")
        .agg(*[F.expr(f"double({expr}) AS {name}") for name, expr in _FEATURES.items()])
        .join(
            known_labels.selectExpr("address AS sender", "flow_source AS known_flow"),
            "sender",
            "left",
        )
        .withColumn("subset", subset("sender", "known_flow", unknown="unlabelled")),
        IS_TRAIN,
    )
    scored = _with_probabilities(senders, train_count).withColumn(
        "confidence", F.array_max("chances")
    )
    predicted_flow = F.element_at(
        F.lit(FLOW_SOURCES), F.expr("int(array_position(chances, confidence))")
    )
    predictions = scored.select(
        "sender",
        "subset",
        "known_flow",
        predicted_flow.alias("predicted_flow"),
        "confidence",
    )
    accuracy = F.expr("avg(int(predicted_flow = known_flow))")
    accuracy_by_flow = (
        predictions.where(IS_TEST).groupBy("known_flow").agg(accuracy).collect()
    )
    return log_and_build_result(
        "flow model",
        predictions,
        {f"{flow} accuracy": acc for flow, acc in accuracy_by_flow},
    )


def _with_probabilities(senders: DataFrame, train_count: int) -> DataFrame:
    """Add ``chances``, the probability of each flow source (uniform if there is no training data)."""
    if not train_count:
        return senders.withColumn(
            "chances", F.lit([1 / len(FLOW_SOURCES)] * len(FLOW_SOURCES))
        )
    features_df = senders.withColumn("features", array_to_vector(F.array(*_FEATURES)))
    label = F.array_position(F.lit(FLOW_SOURCES), F.col("known_flow")) - 1
    train_df = repartition_deterministically(
        features_df.where(IS_TRAIN), train_count, "sender"
    ).withColumn("label", label)
    model = DecisionTreeClassifier(maxDepth=3, maxBins=64, seed=SEED).fit(train_df)
    return model.transform(features_df).withColumn(
        "chances", vector_to_array("probability")
    )
