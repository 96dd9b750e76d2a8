"""Mix sources to target weights using capped water-filling.

The budget is allocated to sources in proportion to their weights. A source that reaches the epoch limit is capped, and
the excess is redistributed until no source exceeds its cap. Each document is then repeated once per full epoch of its
source, and the remaining fractional epoch is sampled in a seeded order.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    replace,
    row_number,
    shiftright,
    size,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.columns import PassthroughColumns, null_to_empty, split_at_spaces
from tickloom.plans.frames import join_null_safe
from tickloom.plans.scratch import materialize
from tickloom.settings import shuffle_partitions


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")),
        "\t\n\v\f\r",
        null_to_empty(text),
    )
    return size(split_at_spaces(normalized)).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], *, source_col: str = "source"
) -> DataFrame:
    """Assign each source a `weight` round-robin from `cycle`, with sources sorted by code point and nulls last."""
    sorted_sources = (
        docs.select(docs[source_col].alias("source"))
        .distinct()
        .orderBy(asc_nulls_last("source"))
    )
    sources = materialize(sorted_sources.withColumn("part", spark_partition_id()))
    counts = dict(sources.groupBy("part").count().collect())
    partition_offsets = list(
        accumulate((counts.get(i, 0) for i in range(max(counts, default=0))), initial=0)
    )
    local_idx = (
        row_number().over(Window.partitionBy("part").orderBy(asc_nulls_last("source")))
        - 1
    )
    weight_idx = ((lit(partition_offsets)[col("part")] + local_idx) % len(cycle)).cast(
        "int"
    )
    weights = lit([float(weight) for weight in cycle])
    return sources.select(
        col("source").alias(source_col), weights[weight_idx].alias("weight")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float, cap: Column) -> float:
    """Solve for the words per unit of weight that use the full budget, subject to each source's cap.

    The value only increases, and every iteration but the last caps another source. Returns infinity if all are capped.
    """
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        if not uncapped_weight:
            return float("inf")
        next_estimate = (budget - (capped_words or 0)) / uncapped_weight
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Return the `source_size` and `target` word counts for each `source`."""
    sizes = strata.groupBy("source").agg(F.sum("words").alias("source_size"))
    valid_weights = weights.where((col("weight") > 0) & (col("weight") < float("inf")))
    weighted_sources = join_null_safe(
        sizes,
        valid_weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    )
    sources = materialize(weighted_sources)
    cap = float(max_epochs) * col("source_size")
    words_per_weight = _solve_words_per_weight(
        sources, budget * (sources.agg(F.sum("source_size")).first()[0] or 0), cap
    )
    target = when(col("weight").isNull(), 0.0).otherwise(
        least(cap, words_per_weight * col("weight"))
    )
    return sources.select("source", "source_size", target.alias("target"))


def _build_sampling_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[PassthroughColumns, DataFrame]:
    """Compute `copies` per document. Sources are split into hash ranges (strata) to keep window partitions small."""
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    sample_key = xxhash64(lit(seed), docs[id_col], docs[text_col])
    passthrough = PassthroughColumns(
        docs, source=docs[source_col], size=word_count(docs[text_col]), draw=sample_key
    )
    stratum_bits = shuffle_partitions(docs.sparkSession).bit_length() + 2
    df = passthrough.rows.withColumn("stratum", shiftright("draw", 64 - stratum_bits))

    strata = materialize(
        df.groupBy("source", "stratum").agg(F.sum("size").alias("words"))
    )
    source_weights = weights.select(
        weights[source_col].alias("source"), col("weight").cast("double")
    )
    stratum_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("stratum")
    ) - col("words")
    targets = join_null_safe(
        strata,
        _compute_source_targets(strata, source_weights, budget, max_epochs),
        ["source"],
    )
    docs_with_offsets = join_null_safe(
        df, targets.withColumn("offset", stratum_offset), ["source", "stratum"]
    )

    running_window = (
        Window.partitionBy("source", "stratum")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = col("offset") + F.sum("size").over(running_window) - col("size") / 2
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    in_partial_epoch = midpoint < col("target") - full_epochs * col("source_size")
    return passthrough, docs_with_offsets.withColumn(
        "copies", (full_epochs + in_partial_epoch.cast("int")).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    **options,
) -> DataFrame:
    """Add each row's word count (`size`), its source's `source_size` and `target`, and the number of `copies` to emit.

    `weights` must contain the source column and `weight`. Targets sum to `budget` times the total word count, or as
    close as `max_epochs` allows. Each source's output is within half a document of its target, and no document is
    sampled more than `ceil(max_epochs)` times. The options are `seed`, `id_col`, `text_col` and `source_col`. The mix
    is deterministic for a given seed, regardless of input partitioning.

    Null is treated as a regular source. Null and blank texts have size 0, and a source with no words or no positive
    weight is not sampled. If a source has multiple weights, the largest is used. Each row is a separate document, even
    if it is a duplicate or has no id. Existing columns with the output names are overwritten; others pass through.
    Empty input produces an empty result.
    """
    passthrough, plan = _build_sampling_plan(
        docs, weights, budget, max_epochs, **options
    )
    return passthrough.restore(
        plan,
        **{name: col(name) for name in ("size", "source_size", "target", "copies")},
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    **options,
) -> DataFrame:
    """Emit each row unchanged, repeated by the number of `copies` that `plan_mix` assigns to it."""
    passthrough, plan = _build_sampling_plan(
        docs, weights, budget, max_epochs, **options
    )
    return passthrough.restore(
        plan.withColumn("copy", explode(array_repeat(lit(0), col("copies"))))
    )
