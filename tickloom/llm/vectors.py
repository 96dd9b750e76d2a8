"""Helpers for reading embedding tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return `id`, `vector` and `dim` for rows with a non-null id and a finite, nonzero vector without nulls."""
    vectors = df.select(
        df[id_col].cast("long").alias("id"), df[vector_col].alias("vector")
    )
    # Spark sorts NaN above infinity, so one comparison rules out both.
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    is_nonzero = exists("vector", lambda component: component != 0)
    return vectors.where(col("id").isNotNull() & is_finite & is_nonzero).withColumn(
        "dim", size("vector")
    )
