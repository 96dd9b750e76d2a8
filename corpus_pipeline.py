"""Turn raw documents into training tokens: filter, deduplicate, replace PII, mix sources and tokenize.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. All stages except the last preserve
their input columns, including extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tickloom.llm import bpe, corpus, mixing, quality
from tickloom.llm.columns import text_bytes
from tickloom.llm.jaccard import drop_near_duplicates
from tickloom.llm.pii.replacement import replace_personal_data
from tickloom.plans.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in `sf_dir`.

    Null text is scored as empty, duplicate rows get the same prediction, and rows scoring exactly at the threshold
    are kept. If no document is labelled, all rows are kept.
    """
    return quality.filter_by_quality(docs, corpus.train_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows that share an id are reduced to one. Rows with a null id or no words are not clustered and are kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def scrub(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars`. All rows are kept, and null text stays null."""
    return replace_personal_data(docs, corpus.get_surrogate_key(spark)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source has its target share of the input word count.

    Upsampled rows keep their `doc_id`. Null is treated as its own source, and null text counts as zero words.
    """
    return mixing.mix(
        docs,
        mixing.assign_cyclic_weights(docs, corpus.SOURCE_WEIGHTS),
        max_epochs=corpus.MAX_EPOCHS,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trip`, which flags whether the ids decode to the text.

    Null text yields no tokens, and duplicate rows are encoded independently. Existing columns with the output names
    are overwritten, and any `decoded` column is dropped.
    """
    encoded_df = bpe.round_trip(docs, bpe.load_encoding())
    is_lossless = col("decoded") == text_bytes(col("text"))
    result_df = encoded_df.withColumns(
        {"n_tokens": size("token_ids").cast("long"), "round_trip": is_lossless}
    )
    return result_df.drop("text", "decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("pii_surrogates", scrub),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output as Parquet under the shared checkpoint directory."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
