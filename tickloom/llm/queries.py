"""Predefined reports over a corpus directory. Each takes `(spark, data_dir)` and scans its input tables in full.

The directory contains `documents`, `labels`, `embeddings` and `pages`, each stored as `NAME.parquet`. Where a result
or some of its columns can be expressed in SQL, `sql/` contains the equivalent DuckDB query.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
)

from tickloom.llm import bpe, extraction, language_model, licenses, mixing, quality
from tickloom.llm.columns import assign_fold
from tickloom.llm.corpus import (
    MAX_EPOCHS,
    SOURCE_WEIGHTS,
    train_quality_model,
    read_table,
    get_surrogate_key,
)
from tickloom.llm.embedding_dedup import find_near_duplicate_vectors
from tickloom.llm.jaccard import jaccard_join
from tickloom.llm.license_templates import COMMON_NAMES
from tickloom.llm.neighbours import nearest_neighbours
from tickloom.llm.pii.replacement import replace_personal_data
from tickloom.llm.subwords import SubwordVocabulary


def duckdb_sql(name: str) -> str:
    """Load the named DuckDB query from `sql/`."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    ).drop("n_rows")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, with distance as `score`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 100 == 0), k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        (assign_fold(col("doc_id")) == 0).alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster, link count and keep flag, using a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), bpe.load_encoding()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences and best match score. `base` metrics cover only the three most common names."""
    base = F.filter("licenses", lambda match: match.template < len(COMMON_NAMES))
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base).cast("long").alias("n_base"),
        array_min(base.start).alias("first_word"),
        array_max(base.start).alias("last_word"),
        licenses.format_labels(base).alias("base_labels"),
        licenses.format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a lattice model and a word baseline trained on an 80% split."""
    held_out = (assign_fold(col("doc_id")) == 1).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out, "text")
    model = language_model.train(docs.where(~col("held_out")), SubwordVocabulary.load())
    return language_model.score(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("word_score").alias("base_score"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a reweighted corpus of the same size."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a random field model trained on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extraction.extract_main_text(pages, extraction.train_on_markup(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced, along with the kind and text of each surrogate."""
    docs = read_table(spark, data_dir, "documents")
    replaced = replace_personal_data(
        docs, get_surrogate_key(spark), report_col="surrogates"
    )
    return replaced.select(
        "doc_id",
        "text",
        size("surrogates").cast("long").alias("n_replaced"),
        "surrogates",
    )
