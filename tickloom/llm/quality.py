"""A k-nearest-neighbours classifier for document quality.

Labelled texts are embedded in a latent semantic space and broadcast. Each task multiplies batches of its document
vectors by all labelled vectors, so scoring is exact and needs no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit

from tickloom.llm.columns import (
    PassthroughColumns,
    bounded_sample,
    broadcast_model,
    make_chunked_udf,
    text_bytes,
)
from tickloom.llm.kernels.arrays import to_matrix
from tickloom.llm.kernels.semantic import KnnClassifier, term_counts
from tickloom.plans.frames import evaluate_once

THRESHOLD = 0.3
NEUTRAL_SCORE = 0.5


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 4096,
    dimensions: int = 48,
    neighbours: int = 9,
) -> KnnClassifier | None:
    """Fit a classifier on up to `max_examples` documents labelled 0 or 1, sampled by id hash.

    The limit bounds the data collected and broadcast: one fixed-size vector per example. Null ids and other labels are
    ignored. Duplicate ids are merged into one example, using the maximum text and the mean label. Returns None if
    there are no examples.
    """
    texts = docs.select(
        docs[id_col].alias("id"), text_bytes(docs[text_col]).alias("text")
    )
    valid_labels = labels.select(
        labels[id_col].alias("id"), labels[label_col].alias("label")
    ).where(col("label").isin(0, 1))
    doc_labels = (
        valid_labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts, "id", "left_semi")
    )
    sampled = texts.join(
        broadcast(bounded_sample(doc_labels, col("id"), max_examples)), "id"
    )

    def count_terms(chunk: pa.Array) -> pa.Array:
        return pa.array(map(term_counts, chunk.to_pylist()), pa.list_(pa.float32()))

    counts = make_chunked_udf(count_terms, "array<float>")(F.max("text")).alias(
        "counts"
    )
    examples = sampled.groupBy("draw", "label").agg(counts).toArrow().sort_by("draw")
    if not len(examples):
        return None
    return KnnClassifier.fit(
        to_matrix(examples["counts"], np.float32),
        examples["label"].to_numpy(),
        dimensions,
        neighbours,
    )


def _score_documents(
    docs: DataFrame, model: KnnClassifier | None, text_col: str
) -> tuple[PassthroughColumns, DataFrame]:
    passthrough = PassthroughColumns(docs, text=text_bytes(docs[text_col]))
    if model is None:
        return passthrough, passthrough.rows.withColumn("score", lit(NEUTRAL_SCORE))
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array(
            model_broadcast.value.scores(
                np.stack([term_counts(text) for text in chunk.to_pylist()])
            )
        )

    return passthrough, passthrough.rows.withColumn(
        "score", evaluate_once(make_chunked_udf(score_chunk, "double")(col("text")))
    )


def score(
    docs: DataFrame, model: KnnClassifier | None, *, text_col: str = "text"
) -> DataFrame:
    """Add a `score` column in [0, 1]: the similarity-weighted fraction of nearest neighbours labelled 1.

    Scores depend only on the full text, with null treated as empty. Without a model, every score is 0.5. All rows
    (including duplicates) and columns are preserved, except that an existing `score` column is overwritten.
    """
    passthrough, scored = _score_documents(docs, model, text_col)
    return passthrough.restore(scored, score=col("score"))


def filter_by_quality(
    docs: DataFrame,
    model: KnnClassifier | None,
    threshold: float = THRESHOLD,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with a quality score of at least `threshold`, leaving their columns unchanged."""
    passthrough, scored = _score_documents(docs, model, text_col)
    return passthrough.restore(scored.where(col("score") >= threshold))
