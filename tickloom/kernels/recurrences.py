"""Row-by-row recurrences, formulated so that the slices of a time series can be processed in parallel."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
)


class Recurrence(Protocol):
    """A recurrence over one column. Its state is a short vector, or None at the start of a series."""

    column: str
    state_type: DataType
    result_type: DataType

    def summarize(self, values: np.ndarray) -> np.ndarray:
        """Summarize how a slice transforms any initial state."""

    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        """Return the state after a slice, using its summary instead of its rows."""

    def apply(self, state: np.ndarray | None, values: np.ndarray) -> pa.Array:
        """Compute one result per row of a slice."""


@dataclass(frozen=True)
class SlicedScan:
    """The three grouped stages of `Timeline.scan`. The last column in `groups` is the slice number."""

    rules: Mapping[str, Recurrence]
    groups: Sequence[str]
    order: Sequence[str]

    def summarize(self, rows: pa.Table) -> pa.Table:
        """Reduce one slice to one row of summaries."""
        rows = self._sorted(rows)
        summary = rows.select(self.groups).slice(0, 1)
        for name, rule in self.rules.items():
            summary = summary.append_column(
                name, pa.array([rule.summarize(rows[rule.column].to_numpy())])
            )
        return summary

    def chain(self, summaries: pa.Table) -> pa.Table:
        """Compute the initial state of each slice from one key's summaries."""
        summaries = summaries.sort_by(self.groups[-1])
        initial_states = summaries.select(self.groups)
        for name, rule in self.rules.items():
            states = [None]
            for summary in summaries[name][:-1]:
                states.append(rule.advance(states[-1], summary.values.to_numpy()))
            initial_states = initial_states.append_column(
                name, pa.array(states, summaries[name].type)
            )
        return initial_states

    def finish(
        self, rows: pa.Table, initial_states: pa.Table | None = None
    ) -> pa.Table:
        """Append each recurrence's result column to one slice."""
        rows = self._sorted(rows)
        for name, rule in self.rules.items():
            state = (
                initial_states[name][0].values.to_numpy()
                if initial_states and initial_states[name][0].is_valid
                else None
            )
            rows = rows.append_column(
                name, rule.apply(state, rows[rule.column].to_numpy())
            )
        return rows

    def _sorted(self, rows: pa.Table) -> pa.Table:
        return rows.sort_by([(column, "ascending") for column in self.order])


@dataclass(frozen=True)
class _MinGapRecurrence:
    """Select the first row, then each row positioned at least `gap` after the last selected row.

    The state is (next eligible position, number of rows selected). Selection can only resume within one gap
    of a slice's start, and that entry point determines every later selection, so the slice's summary is a small
    lookup table from entry position to exit state.
    """

    column: str
    gap: int
    state_type = LongType()

    def __post_init__(self) -> None:
        if self.gap <= 0:
            raise ValueError("the spacing must be positive")

    def positions(self, values: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the ascending positions of a slice's rows, and the origin of the next slice's positions."""
        raise NotImplementedError

    def summarize(self, values: np.ndarray) -> np.ndarray:
        positions, next_origin = self.positions(values)
        positions = positions[np.append(True, np.diff(positions) > 0)]
        next_idx = np.searchsorted(positions, positions + self.gap)
        num_entries = min(next_idx[0] + 1, len(positions))

        # Pointer doubling finds the end of every selection chain in O(log n) passes.
        hops = (next_idx < len(positions)).astype(np.int64)
        last_idx = np.where(hops > 0, next_idx, np.arange(len(positions)))
        while hops[last_idx[:num_entries]].any():
            hops = hops + hops[last_idx]
            last_idx = last_idx[last_idx]

        lookup = np.stack(
            [
                positions[:num_entries],
                positions[last_idx[:num_entries]] + self.gap,
                hops[:num_entries] + 1,
            ]
        )
        is_run_end = np.append(np.diff(lookup[1:]).any(axis=0), True)
        return np.append(next_origin, lookup[:, is_run_end])

    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        entry_positions, exit_positions, counts = summary[1:].reshape(3, -1)
        next_eligible, num_selected = (
            (entry_positions[0], 0) if state is None else state
        )
        entry_idx = np.searchsorted(entry_positions, next_eligible)
        if entry_idx < len(entry_positions):
            next_eligible = exit_positions[entry_idx]
            num_selected = num_selected + counts[entry_idx]
        return np.array([next_eligible - summary[0], num_selected])

    def picks(self, state: np.ndarray | None, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the selected rows in a slice."""
        positions, _ = self.positions(values)
        next_idx = np.searchsorted(positions, positions + self.gap)
        is_selected = np.zeros(len(positions), dtype=bool)
        row_idx = 0 if state is None else np.searchsorted(positions, state[0])
        while row_idx < len(positions):
            is_selected[row_idx] = True
            row_idx = next_idx[row_idx]
        return is_selected


class Throttle(_MinGapRecurrence):
    """Flag the rows that pass a throttle of `gap` microseconds on a timestamp column."""

    result_type = BooleanType()

    def positions(self, values: np.ndarray) -> tuple[np.ndarray, int]:
        return values.astype("datetime64[us]").astype(np.int64), 0

    def apply(self, state: np.ndarray | None, values: np.ndarray) -> pa.Array:
        return pa.array(self.picks(state, values))


class FillNumber(_MinGapRecurrence):
    """Assign each row a 1-based group number, closing a group once its cumulative size reaches `gap`."""

    result_type = LongType()

    def positions(self, values: np.ndarray) -> tuple[np.ndarray, int]:
        # Cap sizes at the gap to avoid overflow in the cumulative sum. Any excess is discarded anyway.
        sizes = np.minimum(values.astype(np.int64), self.gap)
        running_totals = np.cumsum(sizes)
        return running_totals - sizes, running_totals[-1]

    def apply(self, state: np.ndarray | None, values: np.ndarray) -> pa.Array:
        return pa.array(
            np.cumsum(self.picks(state, values)) + (0 if state is None else state[1])
        )


@dataclass(frozen=True)
class ExponentialMovingAverage:
    """An exponential moving average (EMA) seeded with the first value, with smoothing factor 2 / (`span` + 1).

    The recurrence is linear, so a slice is summarized by its local EMA, computed with no prior state. Any other
    initial state adds a correction term that decays with every row.
    """

    column: str
    span: int
    state_type = result_type = DoubleType()

    def summarize(self, values: np.ndarray) -> np.ndarray:
        return np.array(
            [len(values), values[0], _compute_ema(values, values[0], self.span)[-1]]
        )

    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        count = summary[0]
        first_value = summary[1]
        local_state = summary[2:]
        return (
            local_state
            if state is None
            else local_state
            + (1 - 2 / (self.span + 1)) ** count * (state - first_value)
        )

    def apply(self, state: np.ndarray | None, values: np.ndarray) -> pa.Array:
        return pa.array(
            _compute_ema(values, values[0] if state is None else state[0], self.span)
        )


@dataclass(frozen=True)
class Macd:
    """The MACD components: a fast EMA, a slow EMA, and the signal line, which is the EMA of their difference.

    The state holds those three values. Slices are summarized as for a single EMA, except that the initial state
    decays through a matrix. `previous_gap` is the previous row's MACD histogram value, fast - slow - signal.
    """

    column: str
    fast: int
    slow: int
    signal: int
    state_type = DoubleType()
    result_type = StructType(
        [
            StructField(name, DoubleType())
            for name in ("fast", "slow", "signal", "previous_gap")
        ]
    )

    def summarize(self, values: np.ndarray) -> np.ndarray:
        return np.array(
            [len(values), values[0], *(line[-1] for line in self._lines(None, values))]
        )

    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        count = int(summary[0])
        first_value = summary[1]
        local_state = summary[2:]
        if state is None:
            return local_state
        fast, slow, signal = (
            1 - 2 / (span + 1) for span in (self.fast, self.slow, self.signal)
        )
        decay = np.array(
            [
                [fast, 0, 0],
                [0, slow, 0],
                [(1 - signal) * fast, (signal - 1) * slow, signal],
            ]
        )
        return local_state + np.linalg.matrix_power(decay, count) @ (
            state - [first_value, first_value, 0]
        )

    def apply(self, state: np.ndarray | None, values: np.ndarray) -> pa.Array:
        fast, slow, signal = self._lines(state, values)
        histogram = np.append(
            0.0 if state is None else state[0] - state[1] - state[2],
            fast - slow - signal,
        )
        return pa.StructArray.from_arrays(
            [fast, slow, signal, histogram[:-1]], self.result_type.names
        )

    def _lines(self, state: np.ndarray | None, values: np.ndarray) -> list[np.ndarray]:
        initial_state = (values[0], values[0], 0.0) if state is None else state
        fast = _compute_ema(values, initial_state[0], self.fast)
        slow = _compute_ema(values, initial_state[1], self.slow)
        return [fast, slow, _compute_ema(fast - slow, initial_state[2], self.signal)]


def _compute_ema(values: np.ndarray, initial_value: float, span: int) -> np.ndarray:
    return (
        pd.Series(np.append(initial_value, values))
        .ewm(span=span, adjust=False)
        .mean()
        .to_numpy()[1:]
    )
