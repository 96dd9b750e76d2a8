"""Detect bars that are outliers in their symbol's joint distribution of range and volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    covar_samp,
    explode,
    greatest,
    lit,
    log1p,
    var_samp,
)

from tickloom.functions.time import bucket_index
from tickloom.operators import bars
from tickloom.plans.frames import join_null_safe
from tickloom.plans.timeline import slice_span

MIN_BARS = 20

# Added to both variances to keep the covariance matrix invertible for symbols with constant bars.
RIDGE = 0.001

# The 99th percentile of the chi-squared distribution with two degrees of freedom.
THRESHOLD = 9.21


def anomaly_scores(ticks: DataFrame) -> DataFrame:
    """Score each momentum bar by its squared Mahalanobis distance from the symbol's mean log range and log volume."""
    features = bars.aggregate(
        ticks,
        bars.momentum_bars.width,
        lambda bar: {
            "log_range": log1p(100 * bar.volatility_pct),
            "log_volume": log1p(greatest(bar.volume, lit(0))),
        },
    )
    # Replicate each symbol's statistics per time slice so that no single task joins the symbol's entire history.
    features = features.withColumn(
        "slice", bucket_index("ts", slice_span(ticks.sparkSession))
    )
    symbol_stats = features.groupBy("symbol").agg(
        collect_set("slice").alias("slice"),
        count("*").alias("bars"),
        avg("log_range").alias("mean_range"),
        avg("log_volume").alias("mean_volume"),
        (var_samp("log_range") + RIDGE).alias("range_variance"),
        (var_samp("log_volume") + RIDGE).alias("volume_variance"),
        covar_samp("log_range", "log_volume").alias("covariance"),
    )
    x = col("log_range") - col("mean_range")
    y = col("log_volume") - col("mean_volume")
    xx, yy, xy = map(col, ("range_variance", "volume_variance", "covariance"))
    score = (yy * x * x - 2 * xy * x * y + xx * y * y) / (xx * yy - xy * xy)
    replicated_stats = symbol_stats.where(col("bars") >= MIN_BARS).withColumn(
        "slice", explode("slice")
    )
    return (
        join_null_safe(features, replicated_stats, ["symbol", "slice"])
        .select("ts", "symbol", "log_range", "log_volume", score.alias("score"))
        .withColumn("anomalous", col("score") > THRESHOLD)
    )
