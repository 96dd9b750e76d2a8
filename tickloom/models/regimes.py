"""Volatility regime detection using per-symbol models instead of fixed thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    percentile,
    size,
    when,
)

from tickloom.functions.numeric import percent
from tickloom.kernels import markov
from tickloom.kernels.adapters import make_cogroup_udf, make_group_udf
from tickloom.operators import bars
from tickloom.plans.frames import stack
from tickloom.plans.scratch import materialize
from tickloom.plans.slices import IS_SPLIT, SLICE
from tickloom.plans.timeline import Timeline
from tickloom.schemas import to_ddl

REGIMES = ("calm", "normal", "turbulent")
MIN_SCALE = 0.05

_SLICE_KEY = ("symbol", SLICE)


def _init_slice_models(range_bars: DataFrame) -> DataFrame:
    """Build each slice's initial model, with its symbol's `centre`, `scale` and single-slice flag (`alone`)."""
    # Rounding bounds the number of distinct values that an exact percentile has to count.
    quantiles = percentile(F.round("observed", 3), [0.16, 0.5, 0.84])
    symbol_stats = range_bars.groupBy("symbol").agg(
        quantiles.alias("quantiles"), collect_set(SLICE).alias("slices")
    )
    lower, median, upper = (col("quantiles")[i] for i in range(3))
    return symbol_stats.select(
        col("symbol").alias("symbol"),
        explode("slices").alias(SLICE),
        (size("slices") == 1).alias("alone"),
        coalesce(median, lit(float("nan"))).alias("centre"),
        greatest((upper - lower) / 2, lit(MIN_SCALE)).alias("scale"),
        lit(markov.HiddenMarkovModel().pack()).alias("model"),
        lit(False).alias("converged"),
        *(
            lit(markov.UNIFORM_WEIGHTS.tolist()).alias(name)
            for name in ("before", "after", "passage", "counts")
        ),
    )


def _fit_multi_slice_models(
    range_bars: DataFrame, slice_models: DataFrame
) -> DataFrame:
    """Fit multi-slice symbols with one pass over their bars per iteration. Single-slice symbols are fitted later."""
    schema = slice_models.schema
    slices = range_bars.where(IS_SPLIT).groupBy(*_SLICE_KEY)
    multi_slice_models = slice_models.where("NOT alone")
    for _ in range(markov.MAX_ITERATIONS):
        pending = multi_slice_models.where("NOT converged")
        if pending.isEmpty():
            break
        summaries = slices.cogroup(pending.groupBy(*_SLICE_KEY)).applyInArrow(
            make_cogroup_udf(markov.summarize), schema
        )
        updated_models = summaries.groupBy("symbol").applyInArrow(
            make_group_udf(markov.combine, SLICE), schema
        )
        multi_slice_models = materialize(
            stack([updated_models, multi_slice_models.where("converged")])
        )
    return stack([slice_models.where("alone"), multi_slice_models])


def volatility_regimes(ticks: DataFrame) -> DataFrame:
    """Label every risk bar `calm`, `normal` or `turbulent` with a hidden Markov model of its log range.

    One model is fitted to each symbol's full history, and `converged` reports whether the fit converged. Labels depend
    on later bars, so they suit historical analysis rather than live alerts. `volatility_pct` uses only positive prices;
    for a bar with fewer than two it is null, and the regime is inferred from adjacent bars. `regime_volatility_pct` is
    the typical range of the symbol's bars in that regime.
    """
    cleaned_ticks = ticks.withColumn("price", when(col("price") > 0, col("price")))
    range_bars = bars.aggregate(
        cleaned_ticks,
        bars.risk_bars.width,
        lambda bar: {
            "volatility_pct": when(count("price") > 1, percent(bar.range, avg("price")))
        },
    )
    observations = materialize(
        range_bars.withColumn("observed", log1p(100 * col("volatility_pct")))
    )
    range_bars = Timeline.of_events(observations, ["ts"]).frame
    schema = f"{to_ddl(dict(range_bars.dtypes))}, state bigint, probability double, mean double, converged boolean"
    return (
        range_bars.groupBy(*_SLICE_KEY)
        .cogroup(
            _fit_multi_slice_models(
                range_bars, materialize(_init_slice_models(range_bars))
            ).groupBy(*_SLICE_KEY)
        )
        .applyInArrow(make_cogroup_udf(markov.label), schema)
        .select(
            "ts",
            "symbol",
            "volatility_pct",
            lit(list(REGIMES))[col("state")].alias("regime"),
            col("probability").alias("regime_probability"),
            (expm1("mean") / 100).alias("regime_volatility_pct"),
            "converged",
        )
    )
