"""Tests for the NumPy kernels against reference loops, with the input split at arbitrary points."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.kernels import markov
from tickloom.kernels.recurrences import (
    ExponentialMovingAverage,
    FillNumber,
    Macd,
    Throttle,
)

SPLIT_POINTS = st.lists(st.integers(0, 60), max_size=12)
HYPOTHESIS_SETTINGS = settings(max_examples=400, deadline=None, database=None)


def apply_in_slices(recurrence, series: np.ndarray, split_points: list[int]) -> list:
    """Apply a recurrence to each slice in order, propagating state only through slice summaries."""
    state, results = None, []
    for series_slice in np.split(series, sorted(split_points)):
        if len(series_slice):
            results += recurrence.apply(state, series_slice).to_pylist()
            state = recurrence.advance(state, recurrence.summarize(series_slice))
    return results


def test_dropped_rows_do_not_reset_the_throttle_interval():
    times = np.array([0, 600, 1200, 1800, 2100, 2200], "datetime64[ms]")
    assert apply_in_slices(Throttle("ts", 10**6), times, []) == [
        True,
        False,
        True,
        False,
        False,
        True,
    ]


def test_throttle_requires_positive_interval():
    with pytest.raises(ValueError, match="positive"):
        Throttle("ts", 0)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.integers(-50, 50), max_size=60).map(sorted),
    st.integers(1, 30),
    SPLIT_POINTS,
)
def test_throttle(times, interval, split_points):
    expected, next_allowed = [], -np.inf
    for time in times:
        expected.append(time >= next_allowed)
        next_allowed = time + interval if time >= next_allowed else next_allowed
    assert (
        apply_in_slices(
            Throttle("ts", interval), np.array(times, "datetime64[us]"), split_points
        )
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.integers(1, 12) | st.just(2**62), max_size=60),
    st.integers(1, 40),
    SPLIT_POINTS,
)
def test_fill_numbers(sizes, capacity, split_points):
    expected, fill_number, running_size = [], 1, 0
    for size in sizes:
        expected.append(fill_number)
        fill_number, running_size = (
            (fill_number + 1, 0)
            if running_size + size >= capacity
            else (fill_number, running_size + size)
        )
    assert (
        apply_in_slices(
            FillNumber("size", capacity), np.array(sizes, np.int64), split_points
        )
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.floats(0.01, 5000), min_size=1, max_size=60), SPLIT_POINTS)
def test_macd(prices, split_points):
    expected = []
    fast = prices[0]
    slow = prices[0]
    signal = 0.0
    for price in prices:
        previous_histogram = fast - slow - signal
        fast = fast + (price - fast) * 2 / 13
        slow = slow + (price - slow) * 2 / 27
        signal += (fast - slow - signal) * 2 / 10
        expected.append([fast, slow, signal, previous_histogram])
    actual = [
        list(row.values())
        for row in apply_in_slices(
            Macd("close", 12, 26, 9), np.array(prices), split_points
        )
    ]
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-10)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.floats(0, 5000), min_size=1, max_size=60),
    st.integers(1, 30),
    SPLIT_POINTS,
)
def test_exponential_moving_average(series, span, split_points):
    expected = list(
        itertools.accumulate(
            series, lambda mean, value: mean + (value - mean) * 2 / (span + 1)
        )
    )
    actual = apply_in_slices(
        ExponentialMovingAverage("gain", span), np.array(series), split_points
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-10)


def test_slice_summary_is_much_smaller_than_input():
    times = np.sort(
        np.random.default_rng(0).integers(0, 600 * 10**6, 500_000)
    ).astype("datetime64[us]")
    assert len(Throttle("ts", 10**6).summarize(times)) < 500


@pytest.mark.parametrize("length", [1, 2, 3, 6, 7])
def test_forward_backward_matches_brute_force_path_enumeration(length):
    rng = np.random.default_rng(length)
    likelihoods = rng.uniform(0.01, 1, (length, 3))
    transitions = rng.dirichlet([1, 1, 1], 3)
    state_weights = np.zeros((length, 3))
    transition_weights = np.zeros((3, 3))
    for path in map(np.array, itertools.product(range(3), repeat=length)):
        weight = (
            likelihoods[np.arange(length), path].prod()
            * transitions[path[:-1], path[1:]].prod()
        )
        state_weights[np.arange(length), path] += weight
        np.add.at(transition_weights, (path[:-1], path[1:]), weight)
    probabilities, transition_counts = markov.forward_backward(
        likelihoods.T, transitions
    )
    np.testing.assert_allclose(probabilities.T, state_weights / state_weights[0].sum())
    np.testing.assert_allclose(
        transition_counts, transition_weights / state_weights[0].sum()
    )


@pytest.mark.parametrize(
    "series", [[1.0], [np.nan], [2.0] * 50, [np.nan, 1.0, np.nan, 900.0]]
)
def test_degenerate_series_converge_with_normalized_posteriors(series):
    model, converged = markov.fit(np.array(series))
    probabilities, _ = model.posterior(
        np.array(series), markov.UNIFORM_WEIGHTS, markov.UNIFORM_WEIGHTS
    )
    assert converged
    np.testing.assert_allclose(probabilities.sum(axis=0), np.ones(len(series)))
