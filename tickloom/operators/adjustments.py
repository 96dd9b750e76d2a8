"""Back-adjust price bars for splits and dividends, so that returns do not jump on the effective date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnotnull, lag, last, max_by, product, when

from tickloom.functions.numeric import pct_change, ratio
from tickloom.functions.time import trading_day
from tickloom.operators.bars import BAR_KEY
from tickloom.plans.frames import stack
from tickloom.plans.timeline import Timeline

ADJUSTED_PRICES = {
    "adj_open": "open_price",
    "adj_high": "high_price",
    "adj_low": "low_price",
    "adj_close": "current_price",
}


def daily_adjustment_factors(
    bars: DataFrame, actions: DataFrame, as_of: date
) -> DataFrame:
    """Compute `price_factor` and `volume_factor` per symbol and `day` from later corporate actions up to `as_of`.

    A split divides prices by its ratio, and a dividend scales them by (close - dividend) / close, using the previous
    close. Non-positive split ratios and dividends not strictly between 0 and that close are ignored.
    """
    closes = bars.groupBy("symbol", trading_day("ts").alias("day")).agg(
        max_by("current_price", "ts").alias("close")
    )
    effective_actions = (
        actions.where(col("effective_date") <= as_of)
        .distinct()
        .withColumnRenamed("effective_date", "day")
    )
    # Each window partition has one row per day and one per action. Actions sort before the same day's close.
    sort_keys = col("day"), isnotnull("close"), col("action_id")
    asc_window = Window.partitionBy("symbol").orderBy(*sort_keys)
    desc_window = Window.partitionBy("symbol").orderBy(
        *(key.desc() for key in sort_keys)
    )

    close = col("last_close")
    dividend = col("dividend")
    split_factor = when(
        col("split_ratio") > 0, col("split_ratio").cast("double")
    ).otherwise(1.0)
    dividend_factor = when(
        (dividend > 0) & (dividend < close), ratio(close - dividend, close)
    ).otherwise(1.0)
    factors = {
        "price_factor": dividend_factor / split_factor,
        "volume_factor": split_factor,
    }
    return (
        stack([closes, effective_actions])
        .withColumn("last_close", last("close", ignorenulls=True).over(asc_window))
        .withColumns(
            {
                name: product(factor).over(desc_window)
                for name, factor in factors.items()
            }
        )
        .where(isnotnull("close"))
        .select("symbol", "day", *factors)
    )


def adjust_bars(bars: DataFrame, actions: DataFrame, as_of: date) -> DataFrame:
    """Back-adjust price bars to `as_of`, keeping the unadjusted close and adding bar-over-bar returns."""
    bars_with_factors = bars.withColumn("day", trading_day("ts")).join(
        daily_adjustment_factors(bars, actions, as_of), ["symbol", "day"]
    )
    adjusted = bars_with_factors.select(
        *BAR_KEY,
        "current_price",
        "price_factor",
        "volume_factor",
        *(
            (col(price) * col("price_factor")).alias(name)
            for name, price in ADJUSTED_PRICES.items()
        ),
        (col("volume_10sec") * col("volume_factor")).alias("adj_volume"),
    )
    returns = Timeline.of_bars(adjusted).neighbours(
        lambda window: {
            "return_pct": pct_change("adj_close", lag("adj_close").over(window))
        },
        before=1,
    )
    return returns.rows
