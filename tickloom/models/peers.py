"""Cluster symbols into peer groups by activity, volume per tick and volatility."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
)

from tickloom.operators.returns import MIN_OBSERVATIONS, clipped_returns
from tickloom.plans.scratch import materialize

FEATURE_COLUMNS = ("log_ticks", "log_volume", "log_move")

# A feature with a standard deviation this small is constant apart from rounding error.
_CONSTANT_TOLERANCE = 1e-12


def symbol_features(ticks: DataFrame) -> DataFrame:
    """Compute log-scaled tick count, mean tick volume and mean absolute return for symbols with enough returns."""
    activity = ticks.groupBy("symbol").agg(
        log(count("*")).alias("log_ticks"),
        log1p(avg(greatest("volume", lit(0)))).alias("log_volume"),
    )
    return_stats = (
        clipped_returns(ticks)
        .groupBy("symbol")
        .agg(
            count("*").alias("returns"),
            log1p(100 * avg(F.abs("return_pct"))).alias("log_move"),
        )
    )
    return activity.join(
        return_stats.where(col("returns") >= MIN_OBSERVATIONS), "symbol"
    ).select("symbol", *FEATURE_COLUMNS)


def peer_groups(features: DataFrame, num_clusters: int = 4, seed: int = 1) -> DataFrame:
    """Assign a `cluster_id` by running k-means on the standardized features."""
    features = materialize(features)
    stats = features.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).collect()[0]
    if not any(stddev and stddev > _CONSTANT_TOLERANCE for _, stddev in stats):
        return features.withColumn("cluster_id", lit(0))
    standardized = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats, strict=True)
        if stddev > _CONSTANT_TOLERANCE
    ]
    vectors = features.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    ).fit(vectors)
    return model.transform(vectors).drop("features")
