"""Cluster signers into segments by the frequency and breadth of their trading."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.models.training import SEED, repartition_deterministically
from swapmill.operators.swaps import with_block_date
from swapmill.schemas import Field, TableSpec
from swapmill.scratch import checkpoint, checkpoint_and_count
from swapmill.store import Store

NUM_SEGMENTS = 5

_FEATURES = {
    "swaps": "count(*)",
    "pool_count": "count(DISTINCT pool_address)",
    "senders": "count(DISTINCT sender)",
    "active_days": "count(DISTINCT block_date)",
}

SEGMENT_PROFILES = TableSpec(
    "segment_profiles",
    (
        Field("segment", "int", required=True),
        Field("signers", "bigint", required=True),
        *(Field(f"mean_log_{name}", "double", required=True) for name in _FEATURES),
    ),
    key=("segment",),
)


def segment_signers(
    store: Store, swaps: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each signer's activity features and ``segment``, using k-means on the log features.

    Many signers have identical features, so the model is fitted on the distinct points, weighted
    by signer count. Each segment's size and centroid are written to the store.
    """
    signers = checkpoint(
        with_block_date(swaps.where("origin IS NOT NULL"))
        .groupBy("origin")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in _FEATURES.items()])
    )
    points, point_count = checkpoint_and_count(signers.groupBy(*_FEATURES).count())
    if point_count > 1:
        features = array_to_vector(F.array([F.log(name) for name in _FEATURES]))
        train_df = repartition_deterministically(
            points, point_count, *_FEATURES
        ).withColumn("features", features)
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=100,
            seed=SEED,
        )
        segmented = kmeans.fit(train_df).transform(
            signers.withColumn("features", features)
        )
    else:
        segmented = signers.withColumn("segment", F.lit(0))
    means = [F.expr(f"avg(ln({name})) AS mean_log_{name}") for name in _FEATURES]
    profiles = segmented.groupBy("segment").agg(F.expr("count(*) AS signers"), *means)
    store.table(SEGMENT_PROFILES).replace(profiles)
    return segmented.select("origin", *_FEATURES, "segment")
