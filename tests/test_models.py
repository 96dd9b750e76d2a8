"""Tests for the models against exact linear algebra, synthetic data with known structure and held-out data."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.compare import assert_same_rows, run_reference_query, values
from tests.rows import START, make_tick, ticks
from tickloom import settings
from tickloom.models import comovement, factors, forecasts, peers, regimes
from tickloom.operators.bars import risk_bars
from tickloom.operators.returns import clipped_returns
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.plans.tiles import CHUNK_ROWS, SeriesMatrix
from tickloom.queries import models
from tickloom.sources.inputs import TICKS

HOLDOUT_START = models.HELD_OUT_FROM


@pytest.fixture(params=["hostile", "sf0.01", "sf0.1"])
def data_dir(request, hostile, data_root):
    return hostile if request.param == "hostile" else data_root / request.param


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def priced_ticks(data_dir) -> pd.DataFrame:
    ticks_pdf = (
        run_reference_query("priced_ticks", data_dir)
        .select(["symbol", "ts", "seq", "price", "volume"])
        .to_pandas()
    )
    return ticks_pdf.assign(
        price=ticks_pdf.price.astype(float), ts=ticks_pdf.ts.dt.tz_convert("UTC")
    ).sort_values(["ts", "seq"])


def with_next_bucket_value(bars: pd.Series, bucket_seconds: int) -> pd.DataFrame:
    """Return each bar's `value` with the next bucket's value as `following` (NaN if that bucket has no bar)."""
    current_bars = bars.rename("value").reset_index()
    next_bars = current_bars.assign(
        ts=current_bars.ts - timedelta(seconds=bucket_seconds)
    ).rename(columns={"value": "following"})
    return current_bars.merge(next_bars, how="left")


def test_direction_forecasts_beat_chance_on_the_held_out_day(spark, data_dir):
    ticks_pdf = priced_ticks(data_dir)
    bars = with_next_bucket_value(
        ticks_pdf.groupby(["symbol", ticks_pdf.ts.dt.floor("10s")]).price.last(), 10
    )
    result = as_pandas(models.next_bar_direction(spark, str(data_dir))).merge(
        bars[bars.ts >= HOLDOUT_START], how="outer"
    )
    assert result.up_probability.between(0, 1).all() and result.value.notna().all()
    assert (result.went_up.isna() == result.following.isna()).all()

    labelled = result.dropna()
    training = bars[bars.ts < HOLDOUT_START].dropna()
    went_up = labelled.following > labelled.value
    assert (labelled.went_up == went_up).all()
    base_rate = (training.following > training.value).mean()
    relative_brier_score = ((labelled.up_probability - went_up) ** 2).mean() / (
        (base_rate - went_up) ** 2
    ).mean()
    if len(labelled) >= 500:
        assert relative_brier_score <= 1.03
    if len(labelled) >= 5000:
        assert relative_brier_score < 1
        roc_auc = (
            labelled.up_probability.rank()[went_up].mean() - (went_up.sum() + 1) / 2
        ) / (~went_up).sum()
        assert roc_auc >= 0.55


def test_volatility_forecasts_beat_both_naive_baselines_on_the_held_out_day(
    spark, data_dir
):
    ticks_pdf = priced_ticks(data_dir)
    prices = ticks_pdf.groupby(["symbol", ticks_pdf.ts.dt.floor("20s")]).price
    bars = with_next_bucket_value(
        (100 * (prices.max() - prices.min()) / prices.mean()).clip(upper=2), 20
    )
    result = as_pandas(models.volatility_forecast(spark, str(data_dir))).merge(
        bars[bars.ts >= HOLDOUT_START], how="outer"
    )
    assert result.forecast_pct.between(0, 2).all()
    np.testing.assert_allclose(result.volatility_pct, result.value, atol=1e-9)
    np.testing.assert_allclose(result.next_volatility_pct, result.following, atol=1e-9)

    labelled = result.dropna()
    if len(labelled) >= 500:
        mse = ((labelled.forecast_pct - labelled.following) ** 2).mean()
        assert mse <= 0.85 * ((labelled.value - labelled.following) ** 2).mean()
        assert (
            mse
            < (
                (bars[bars.ts < HOLDOUT_START].following.mean() - labelled.following)
                ** 2
            ).mean()
        )


@pytest.mark.parametrize(
    "forecaster",
    [forecasts.DIRECTION, forecasts.VOLATILITY],
    ids=lambda forecaster: forecaster.outcome,
)
def test_future_data_does_not_leak_into_features_or_training(
    spark, hostile, tmp_path, forecaster
):
    ticks_df = filter_priced_ticks(TICKS.read(spark, str(hostile)))
    predictions = []
    for name, input_df in (
        ("all", ticks_df),
        ("past", ticks_df.where(col("ts") < HOLDOUT_START)),
    ):
        examples = forecaster.examples(input_df)
        forecaster.train(examples, HOLDOUT_START, str(tmp_path / name))
        scored_df = forecaster.score(
            examples.where(col("ts") < HOLDOUT_START), str(tmp_path / name)
        )
        predictions.append(scored_df.drop(forecaster.outcome))
    assert_same_rows(*predictions)


def test_peer_groups_are_converged_k_means_clusters_of_expected_features(
    spark, data_dir
):
    ticks_pdf = priced_ticks(data_dir)
    returns = run_reference_query("adjacent_returns", data_dir).to_pandas()
    abs_returns = returns.r.abs().groupby(returns.symbol)
    volumes = ticks_pdf.volume.clip(lower=0).groupby(ticks_pdf.symbol)
    expected_features = pd.concat(
        [
            np.log(volumes.size()),
            np.log1p(volumes.mean()),
            np.log1p(100 * abs_returns.mean()),
        ],
        axis=1,
    )
    result = (
        as_pandas(models.symbol_clusters(spark, str(data_dir)))
        .set_index("symbol")
        .sort_index()
    )
    assert list(result.index) == sorted(
        abs_returns.size().index[abs_returns.size() >= 10]
    )
    np.testing.assert_allclose(
        result[list(peers.FEATURE_COLUMNS)], expected_features.loc[result.index]
    )

    scaled_features = result[list(peers.FEATURE_COLUMNS)].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    centroids = scaled_features.groupby(result.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert set(centroids.index) <= {0, 1, 2, 3}
    assert (
        centroids.index[squared_distances.argmin(axis=1)] == result.cluster_id
    ).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= 0.6 * scaled_features.size


def test_symbols_with_identical_features_form_one_peer_group(spark):
    features_df = spark.createDataFrame(
        [(symbol, 1.0, 2.0, 3.0) for symbol in "AB"], ["symbol", *peers.FEATURE_COLUMNS]
    )
    assert values(peers.peer_groups(features_df), "cluster_id", order="symbol") == [
        0,
        0,
    ]


def assert_near_optimal_factors(result, matrix: pd.DataFrame) -> None:
    loadings = as_pandas(result).pivot(
        index="symbol", columns="factor_no", values="loading"
    )
    assert sorted(loadings.index) == sorted(matrix.columns)
    np.testing.assert_allclose(
        loadings.T @ loadings, np.eye(min(3, len(loadings))), atol=1e-6
    )
    assert (loadings.sum() >= -1e-9).all()
    optimal_sum_of_squares = np.cumsum(np.linalg.svd(matrix, compute_uv=False)[:3] ** 2)
    assert (
        ((matrix @ loadings) ** 2).sum().cumsum() >= 0.99 * optimal_sum_of_squares
    ).all()


def test_factors_are_near_optimal_compared_with_exact_svd(spark, data_root):
    data_dir = data_root / "sf0.01"
    reference_returns = (
        run_reference_query("adjacent_returns", data_dir)
        .to_pandas()
        .pivot(index="bucket", columns="symbol", values="r")
    )
    matrix = comovement.return_matrix(
        clipped_returns(filter_priced_ticks(TICKS.read(spark, str(data_dir)))),
        block_symbols=16,
    )
    result = factors.risk_factors(matrix)
    assert_near_optimal_factors(
        result, reference_returns.dropna(axis=1, thresh=10).fillna(0)
    )


@pytest.mark.parametrize(
    "weights",
    [[1.0, -2.0], [0.0] * 4, [1.0] * 12],
    ids=["two symbols", "flat", "rank one"],
)
def test_factors_of_degenerate_returns_are_still_orthonormal(spark, weights):
    reference_returns = pd.DataFrame(
        np.outer(np.sin(np.arange(12)), weights)
    ).add_prefix("S")
    rows = [
        (int(row), symbol, float(value))
        for (row, symbol), value in reference_returns.stack().items()
    ]
    matrix = SeriesMatrix.of(
        spark.createDataFrame(rows, "row bigint, symbol string, value double"), 10
    )
    assert_near_optimal_factors(factors.risk_factors(matrix), reference_returns)


def test_risk_factors_raise_when_not_converged(spark):
    entries = spark.range(40).selectExpr(
        "id DIV 2 AS row", "string(id % 2) AS symbol", "sin(id) AS value"
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        factors.risk_factors(SeriesMatrix.of(entries, 10), max_passes=1)


def test_comovement_groups_are_independent_of_block_size(spark, data_root):
    data_dir = data_root / "sf0.1"
    ticks_df = filter_priced_ticks(TICKS.read(spark, str(data_dir)))
    matrix = comovement.return_matrix(clipped_returns(ticks_df), block_symbols=20)
    expected = run_reference_query("comovement_groups", data_dir)
    assert max(expected["group_size"].to_pylist()) > 2
    assert_same_rows(
        comovement.comovement_groups(ticks_df.select("symbol").distinct(), matrix),
        expected,
    )


def test_constant_series_and_short_overlaps_are_not_grouped(spark):
    sine_wave = np.sin(np.arange(40)).tolist()
    series = {
        "A": enumerate(sine_wave[:20]),
        "B": enumerate(sine_wave[10:30], 10),
        "C": enumerate(sine_wave[21:], 21),
        "FLAT1": enumerate([0.1] * 40),
        "FLAT2": enumerate([0.3] * 40),
    }
    rows = [
        (row, symbol, value)
        for symbol, points in series.items()
        for row, value in points
    ]
    entries = spark.createDataFrame(rows, "row bigint, symbol string, value double")
    groups = comovement.comovement_groups(
        entries.select("symbol").distinct(), SeriesMatrix.of(entries, 10)
    )
    assert values(groups, "group_symbol", order="symbol") == [
        "A",
        "A",
        "C",
        "FLAT1",
        "FLAT2",
    ]


def make_three_cluster_matrix(spark, stretches: int) -> SeriesMatrix:
    """Build a matrix of 12 series in blocks of eight, where every third series follows the same sine wave.

    Each series has five values in each of `stretches` row chunks.
    """
    entries = spark.range(12 * 5 * stretches).selectExpr(
        f"id DIV 60 * {CHUNK_ROWS} + id DIV 12 % 5 AS row",
        "char(65 + id % 12) AS symbol",
        "sin(id DIV 12 * (1 + id % 3)) AS value",
    )
    return SeriesMatrix.of(entries, 10, block_symbols=8)


def get_partition_sizes(matrix: SeriesMatrix) -> list[int]:
    def count_partial_sum_bytes(partials: pa.Table) -> pa.Table:
        return pa.table({"size": [sum(map(len, partials["sums"].to_pylist()))]})

    sizes_df = matrix.tiles().applyInArrow(count_partial_sum_bytes, "size bigint")
    return [
        size for _, size in sizes_df.groupBy(spark_partition_id()).sum("size").collect()
    ]


def test_partial_sums_per_task_do_not_exceed_one_tile(spark):
    matrix = make_three_cluster_matrix(spark, stretches=16)
    tile_bytes = 6 * 8 * 8 * 8
    assert get_partition_sizes(matrix) == [tile_bytes] * 3
    assert get_partition_sizes(replace(matrix, width=4)) == [tile_bytes // 4] * 6
    assert (
        get_partition_sizes(replace(matrix, width=4, task_entries=160))
        == [tile_bytes // 4] * 18
    )


@pytest.mark.parametrize("task_entries", [1, 200])
def test_comovement_groups_are_independent_of_tile_partitioning(spark, task_entries):
    matrix = replace(
        make_three_cluster_matrix(spark, stretches=12), task_entries=task_entries
    )
    groups = comovement.comovement_groups(matrix.symbols.select("symbol"), matrix)
    assert (
        values(groups, "group_symbol", "group_size", order="symbol")
        == [("A", 4), ("B", 4), ("C", 4)] * 4
    )


def test_recovers_known_regimes_relative_to_each_symbols_volatility(spark):
    rng = np.random.default_rng(4)
    true_regimes = np.repeat([1, 0, 2, 1, 0, 2], 60)
    rows = [make_tick(1, 0, symbol="QUIET"), make_tick(1500, 1000, symbol="QUIET")]
    for symbol, base_spread in (("QUIET", 0.05), ("WILD", 0.5)):
        for i, spread in enumerate(
            base_spread * 2.0**true_regimes * rng.lognormal(0, 0.35, len(true_regimes))
        ):
            rows += [
                make_tick(20 * i, 100, symbol=symbol),
                make_tick(20 * i + 1, 100 + spread, symbol=symbol),
            ]
    result = as_pandas(regimes.volatility_regimes(ticks(spark, rows))).sort_values("ts")
    for _, symbol_pdf in result.groupby("symbol"):
        assert (
            symbol_pdf.regime == np.array(regimes.REGIMES)[true_regimes]
        ).mean() > 0.95
        assert (
            symbol_pdf.groupby("regime")
            .regime_volatility_pct.first()[list(regimes.REGIMES)]
            .is_monotonic_increasing
        )


def test_regimes_are_independent_of_calendar_and_slice_boundaries(spark):
    spreads = np.repeat([0.05, 1.0], 150) * np.random.default_rng(1).lognormal(
        0, 0.2, 300
    )
    start_offset = (
        datetime(2026, 1, 1, 5, tzinfo=UTC) - START
    ).total_seconds() - 20 * 150
    rows = [
        make_tick(start_offset + 20 * i + side, 100 + side * spread)
        for i, spread in enumerate(spreads)
        for side in (0, 1)
    ]
    unsliced_df = regimes.volatility_regimes(ticks(spark, rows))
    assert (
        values(unsliced_df, "regime", "converged")
        == [("calm", True)] * 150 + [("turbulent", True)] * 150
    )
    with settings.overridden(spark, {settings.SLICE_ROWS: 40}):
        assert_same_rows(regimes.volatility_regimes(ticks(spark, rows)), unsliced_df)


def test_every_risk_bar_is_assigned_a_regime(spark, hostile):
    result = models.volatility_regimes(spark, str(hostile))
    labelled = result.where(
        col("regime").isin(*regimes.REGIMES)
        & col("regime_probability").between(1 / 3, 1)
    )
    assert_same_rows(
        labelled.select("ts", "symbol"),
        risk_bars(TICKS.read(spark, str(hostile))).select("ts", "symbol"),
    )
