"""Score documents by their likelihood under a subword lattice model.

Texts are lower-cased (A to Z only), split on ASCII whitespace and terminated with an end token. Each segmentation of a
token is weighted by an existing vocabulary's scores, and the forward algorithm sums over them. Pieces never cross word
boundaries, so a document's marginal probability is the product of its token probabilities. Training keeps the set of
pieces fixed: it counts the corpus's tokens and moves the piece weights towards their expected counts.

The most frequent tokens are broadcast and scored map-side. Only the remaining tokens are joined with the counts, which
avoids hot keys in the join and co-locates identical words, so that their lattice is built once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from tickloom.llm.columns import PassthroughColumns, make_chunked_udf, text_bytes
from tickloom.llm.kernels.arrays import to_list_array
from tickloom.llm.subwords import END, SubwordVocabulary
from tickloom.plans.scratch import materialize, scratch_tables

# These two limits cap the broadcast size.
MAX_FREQUENT_TOKENS = 200_000
MAX_FREQUENT_TOKEN_BYTES = 64

SMOOTHING = 0.5

_TEXT_BATCH_SIZE = 1024
_TOKEN_BATCH_SIZE = 16_384
_SUM_COLUMNS = "n_known", "word_score", "score"


@dataclass(frozen=True)
class LanguageModel:
    """A weighted subword vocabulary, the training `count` of each `token`, and total and distinct token counts."""

    subwords: SubwordVocabulary
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words followed by one end token per text, along with the index of each token's text."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = word_lists.flatten().view(pa.binary())
    non_empty = pc.greater(pc.binary_length(words), 0)
    doc_idx = np.append(
        word_lists.value_parent_indices().filter(non_empty), np.arange(len(texts))
    )
    return (
        pa.concat_arrays([words.filter(non_empty), pa.repeat(END, len(texts))]),
        doc_idx,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TEXT_BATCH_SIZE):
            tokens, _ = _tokenize(batch["text"].slice(start, _TEXT_BATCH_SIZE))
            yield pa.record_batch(
                pc.value_counts(tokens).flatten(), names=["token", "count"]
            )


def _compute_expected_counts(
    counts: DataFrame, subwords: SubwordVocabulary
) -> np.ndarray:
    """Return each piece's expected count over all tokens. Only one sum per piece is collected to the driver."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros_like(subwords.log_weights)
        for batch in batches:
            partial_counts += subwords.expected_uses(
                batch["token"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(partial_counts),
                "uses": partial_counts[partial_counts != 0],
            }
        )

    totals = (
        counts.mapInArrow(aggregate_partition, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(subwords.log_weights)
    )


def train(
    docs: DataFrame,
    subwords: SubwordVocabulary,
    *,
    text_col: str = "text",
    passes: int = 1,
    prior_count: float = 10_000,
) -> LanguageModel:
    """Count tokens across all rows and adapt the piece weights with `passes` iterations of expectation maximisation.

    The vocabulary's scores act as a prior worth `prior_count` observed pieces; with zero passes they are unchanged.
    A null text yields only an end token, and duplicate rows are counted each time.
    """
    texts = docs.select(text_bytes(docs[text_col]).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token binary, count long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
    adapted_vocab = subwords
    for _ in range(passes):
        adapted_vocab = subwords.adapted(
            _compute_expected_counts(counts, adapted_vocab), prior_count
        )
    return LanguageModel(adapted_vocab, counts, n_tokens or 0, n_distinct)


def _with_score_terms(tokens: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each `token`'s contribution to the document-level sums, given its training `count`."""
    count = coalesce("count", lit(0))
    log_prob_udf = make_chunked_udf(
        model.subwords.log10_probabilities, "double", _TOKEN_BATCH_SIZE
    )
    return tokens.withColumns(
        {
            "n_known": (count > 0).cast("double"),
            "word_score": log10(
                (count + SMOOTHING)
                / (model.n_tokens + SMOOTHING * (model.n_distinct + 1))
            ),
            "score": log_prob_udf(col("token")),
        }
    )


def _sum_frequent_tokens(text: Column, model: LanguageModel, limit: int) -> Column:
    """Return a text's `n_tokens`, its sums over the top `limit` training tokens, and its remaining `rare` tokens."""
    short_tokens = model.counts.where(length("token") <= MAX_FREQUENT_TOKEN_BYTES)
    # Materialize first: a Python UDF directly above the limit would prevent Spark from planning it as a top-k.
    top_tokens = _with_score_terms(
        materialize(short_tokens.orderBy(desc("count"), "token").limit(limit)), model
    )
    lookup_bc = model.counts.sparkSession.sparkContext.broadcast(
        top_tokens.toArrow().combine_chunks()
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens, doc_idx = _tokenize(texts)
        lookup_idx = (
            pc.index_in(tokens, lookup_bc.value["token"]).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(lookup_idx >= 0)
        misses = np.flatnonzero(lookup_idx < 0)
        sums = [
            np.bincount(
                doc_idx[hits],
                lookup_bc.value[name].to_numpy()[lookup_idx[hits]],
                len(texts),
            ).astype(float)
            for name in _SUM_COLUMNS
        ]
        misses = misses[np.argsort(doc_idx[misses], kind="stable")]
        rare = to_list_array(
            tokens.take(misses), np.bincount(doc_idx[misses], minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [np.bincount(doc_idx), *sums, rare], ["n_tokens", *_SUM_COLUMNS, "rare"]
        )

    return_type = "struct<n_tokens: long, n_known: double, word_score: double, score: double, rare: array<binary>>"
    return make_chunked_udf(score_batch, return_type, _TEXT_BATCH_SIZE)(text)


def score(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    frequent_tokens: int = MAX_FREQUENT_TOKENS,
) -> DataFrame:
    """Replace the text column with `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities.

    `score` is the full text's marginal probability under the lattice. `word_score` is a word-level unigram baseline
    with add-0.5 smoothing and one unknown token. `frequent_tokens` caps the broadcast size without affecting results.

    A null or blank text yields only an end token. Every row is scored, including duplicates. Other columns are
    preserved unless they share a name with an output column. A model trained on no data uses the vocabulary's weights.
    """
    passthrough = PassthroughColumns(
        docs, without=text_col, text=text_bytes(docs[text_col])
    )
    with scratch_tables(docs.sparkSession, "language-model") as store:
        partial_scores = passthrough.rows.withColumn(
            "partial", _sum_frequent_tokens(col("text"), model, frequent_tokens)
        )
        df = store(
            partial_scores.select(
                *passthrough.names,
                "partial",
                monotonically_increasing_id().alias("row"),
            )
        )
        rare = df.select("row", explode("partial.rare").alias("token")).join(
            model.counts, "token", "left"
        )
        rare_sums = (
            _with_score_terms(rare, model)
            .groupBy("row")
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )
        sums = {
            name: col("partial")[name] + coalesce(name, lit(0)) for name in _SUM_COLUMNS
        }
        sums["n_known"] = sums["n_known"].cast("long")
        return materialize(
            passthrough.restore(
                df.join(rare_sums, "row", "left"),
                n_tokens=col("partial.n_tokens"),
                **sums,
            )
        )
