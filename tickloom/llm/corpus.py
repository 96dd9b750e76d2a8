"""Corpus directory helpers and settings shared by the built-in reports and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.llm import quality
from tickloom.llm.columns import assign_fold
from tickloom.llm.kernels.semantic import KnnClassifier

SOURCE_WEIGHTS = 5, 2, 1
MAX_EPOCHS = 3

SURROGATE_KEY_CONF = "spark.tickloom.surrogates.secret"
DEFAULT_SURROGATE_KEY = "tickloom"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, data_dir: str) -> KnnClassifier | None:
    """Train a quality classifier on the corpus labels, holding out fold 0 for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.train(docs, labels.where(assign_fold(col("doc_id")) != 0))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for generating surrogates. The default is public, so set one before sharing results."""
    return spark.conf.get(SURROGATE_KEY_CONF, DEFAULT_SURROGATE_KEY)
