"""Estimate a transaction's gas usage from its swaps when the receipt is missing."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapmill.models.training import (
    IS_TEST,
    IS_TRAIN,
    ModelResult,
    log_and_build_result,
    subset,
)
from swapmill.operators.enrich import with_labels
from swapmill.schemas import AGGREGATOR
from swapmill.scratch import checkpoint, checkpoint_and_count

# Intrinsic gas cost of every transaction, and the lower bound for predictions.
BASE_GAS = 21_000.0

# Gas is additive over a transaction's operations, so the features count those operations.
_FEATURES = {
    "legs": "count(*)",
    "hooked_legs": "count(hooks)",
    "unlisted_legs": "count_if(is_target IS NULL)",
    "through_contract": "max(int(coalesce(sender <> origin, is_contract)))",
    "through_aggregator": f"max(int(flow_source = '{AGGREGATOR}'))",
}


def predict_gas(
    swaps: DataFrame, gas: DataFrame, pools: DataFrame, labels: DataFrame
) -> ModelResult:
    """Return ``predicted_gas`` for every swap transaction using linear regression.

    The metrics are the test mean absolute error of the model and of a median baseline.
    """
    legs = with_labels(swaps, labels, "sender").join(
        pools.select("pool_address", "hooks", "is_target"), "pool_address", "left"
    )
    transactions, train_count = checkpoint_and_count(
        legs.groupBy("tx_hash")
        .agg(*[F.expr(f"double({expr}) AS {name}") for name, expr in _FEATURES.items()])
        .join(
            gas.where("gas_used > 0").select("tx_hash", "gas_used"), "tx_hash", "left"
        )
        .withColumn("subset", subset("tx_hash", "gas_used", unknown="missing")),
        IS_TRAIN,
    )
    train_df = transactions.where(IS_TRAIN)
    predicted_gas = _fit_linear_model(train_df) if train_count else F.lit(BASE_GAS)
    predictions = transactions.select(
        "tx_hash", "subset", "gas_used", predicted_gas.alias("predicted_gas")
    )
    median = train_df.agg(F.percentile_approx("gas_used", 0.5)).scalar()
    errors = (
        predictions.where(IS_TEST)
        .withColumn("median", median)
        .selectExpr(
            "count(*) AS test_rows",
            "avg(abs(gas_used - predicted_gas)) AS test_error",
            "avg(abs(gas_used - median)) AS baseline_error",
        )
    )
    return log_and_build_result("gas model", predictions, errors.first().asDict())


def _fit_linear_model(train_df: DataFrame) -> Column:
    """Fit a weighted least squares model and return its prediction as a column expression.

    Transactions with identical features are first aggregated to their geometric mean gas. This
    leaves few rows to fit and limits the influence of outliers that did much more than swap.
    """
    feature_groups = train_df.groupBy(*_FEATURES).agg(
        F.expr("exp(avg(ln(gas_used))) AS label"),
        F.expr("count(*) / pow(legs, 2) AS weight"),
    )
    features_df = checkpoint(feature_groups).withColumn(
        "features", array_to_vector(F.array(*_FEATURES))
    )
    model = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight").fit(
        features_df
    )
    terms = [
        F.col(name) * float(coef) for name, coef in zip(_FEATURES, model.coefficients)
    ]
    return F.greatest(F.rint(sum(terms, F.lit(model.intercept))), F.lit(BASE_GAS))
