"""Skew-resistant window computations over each key's full history.

`Window.partitionBy("symbol")` sorts all of a symbol's rows in a single task. A `Timeline` range-partitions each
key into consecutive slices, processes them independently, and propagates only a small summary of each slice
across slice boundaries. The results match those of a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    any_value,
    call_function,
    col,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StructField, StructType

from tickloom import settings
from tickloom.functions.numeric import as_column
from tickloom.functions.time import (
    Period,
    bucket_index,
    shift_timestamp,
    get_time_range,
)
from tickloom.kernels import recurrences
from tickloom.kernels.adapters import make_cogroup_udf, make_group_udf
from tickloom.plans.frames import alias_columns, stack
from tickloom.plans.scratch import materialize
from tickloom.plans.slices import (
    IS_SPLIT,
    SLICE,
    assign_slices,
    has_duplicate_split_points,
    find_split_points,
)

WEEK_SECONDS = 7 * 24 * 3600

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def slice_span(spark: SparkSession) -> timedelta:
    """Return the duration of a slice of bars. The default of one week holds up to 60,480 ten-second bars per symbol."""
    return timedelta(
        seconds=settings.positive_int(spark, settings.SLICE_SECONDS, WEEK_SECONDS)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of the non-null values from a key's first row through the current row."""

    function: Literal["sum", "min", "max", "first", "last"]
    value: Column | str

    def of_group(self, column: str, order: Column) -> Column:
        """Build the aggregate expression for an unordered group of rows."""
        if self.function in ("first", "last"):
            agg_func = min_by if self.function == "first" else max_by
            return agg_func(column, when(col(column).isNotNull(), order))
        return self.of_frame(column)

    def of_frame(self, column: str) -> Column:
        """Build the aggregate expression for an ordered window frame."""
        ignore_nulls = [lit(True)] if self.function in ("first", "last") else []
        return call_function(self.function, col(column), *ignore_nulls)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and sorted by `order`. The `order` columns must not be null.

    `has_cuts` is false when every key is known to fit in one slice, so no cross-slice merge is needed.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @classmethod
    def of_bars(
        cls,
        bars: DataFrame,
        keys: Sequence[str] = ("symbol",),
        order: Sequence[str] = ("ts",),
    ) -> Self:
        """Build a timeline of time-bucketed rows, few per bucket. Slices are fixed intervals, so no data is scanned."""
        slice_columns = {
            SLICE: bucket_index(order[0], slice_span(bars.sparkSession)),
            IS_SPLIT: lit(True),
        }
        return cls(bars.withColumns(slice_columns), keys, order, has_cuts=True)

    @classmethod
    def of_events(
        cls,
        events: DataFrame,
        order: Sequence[str],
        keys: Sequence[str] = ("symbol",),
        copies_count: bool = True,
    ) -> Self:
        """Build a timeline of raw, possibly skewed events, sampling the data to detect and split hot keys.

        Duplicates on `keys` and `order` always land in the same slice. If they do not affect the result, pass
        `copies_count=False` so that heavily duplicated input is first deduplicated with a map-side aggregation.
        """
        split_points = find_split_points(events, keys, order)
        if split_points is None:
            return cls.of_short_histories(events, keys, order)
        if not copies_count and has_duplicate_split_points(split_points):
            events = events.dropDuplicates([*keys, *order])
        return cls(
            assign_slices(events, keys, order, split_points), keys, order, has_cuts=True
        )

    @classmethod
    def of_short_histories(
        cls,
        rows: DataFrame,
        keys: Sequence[str] = ("symbol",),
        order: Sequence[str] = ("ts",),
    ) -> Self:
        """Build a timeline with one slice per key, for input whose row count per key is already bounded."""
        return cls(
            rows.withColumns({SLICE: lit(0), IS_SPLIT: lit(False)}),
            keys,
            order,
            has_cuts=False,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding the internal slice columns."""
        return self.frame.drop(SLICE, IS_SPLIT)

    @property
    def _groups(self) -> list[str]:
        return [*self.keys, SLICE] if self.has_cuts else [*self.keys]

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._groups).orderBy(*self.order)

    def split(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of unsplit keys and the rows of split keys. The latter is None if no key was split."""
        if not self.has_cuts:
            return self.rows, None
        unsplit, split = (
            self.frame.where(col(IS_SPLIT) == flag).drop(SLICE, IS_SPLIT)
            for flag in (False, True)
        )
        return unsplit, split

    def distinct(self) -> Self:
        """Deduplicate rows within each slice, reusing the shuffle that the next step requires."""
        return replace(self, frame=self.frame.repartition(*self._groups).distinct())

    def materialized(self) -> Self:
        """Checkpoint an expensive input if `running` or `scan` would otherwise compute it twice."""
        return replace(self, frame=materialize(self.frame)) if self.has_cuts else self

    def neighbours(
        self, columns: WindowColumns, before: int = 0, after: int = 0
    ) -> Self:
        """Add new window columns that depend on at most `before` preceding and `after` following rows.

        Interior rows are computed within their slice. The few rows near a slice boundary are recomputed over
        only the key's boundary rows, which include every row their window can reach, regardless of time gaps.
        Both passes reuse the same shuffle.
        """
        window = self._within_slice
        if not self.has_cuts:
            return replace(self, frame=self.frame.withColumns(dict(columns(window))))

        position = row_number().over(window)

        def is_near_boundary(head: int, tail: int) -> Column:
            in_head = position <= head
            return col(IS_SPLIT) & (
                in_head | lead(SLICE, tail).over(window).isNull() if tail else in_head
            )

        margin = before + after
        crosses_slice = is_near_boundary(before, after)
        interior = self.frame.withColumns(
            {"_exposed": crosses_slice, **columns(window)}
        ).where(~col("_exposed"))
        flagged = self.frame.withColumns(
            {
                "_exposed": crosses_slice,
                "_end": is_near_boundary(margin, margin),
                "_position": position,
            }
        )
        across_slices = Window.partitionBy(*self.keys).orderBy(SLICE, "_position")
        recomputed = (
            flagged.where("_end")
            .withColumns(dict(columns(across_slices)))
            .where("_exposed")
        )
        return replace(
            self,
            frame=interior.unionByName(recomputed.drop("_end", "_position")).drop(
                "_exposed"
            ),
        )

    def running(self, **aggregates: RunningAggregate) -> Self:
        """Add cumulative aggregates over each key's full history.

        Each slice starts with a seed row holding the aggregates of all earlier slices. Seeds come from a map-side
        aggregation, which reads the input a second time.
        """
        values = self.frame.withColumns(
            {name: as_column(agg.value) for name, agg in aggregates.items()}
        )

        def accumulate(
            rows: DataFrame, window: WindowSpec, frame_end: int
        ) -> DataFrame:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return rows.withColumns(
                {
                    name: agg.of_frame(name).over(frame)
                    for name, agg in aggregates.items()
                }
            )

        if not self.has_cuts:
            return replace(self, frame=accumulate(values, self._within_slice, 0))
        # Pass the other numeric columns through so both reads need the same columns and can reuse the input's shuffle.
        others = values.drop(*self._groups, *self.order).schema
        passthrough = {
            field.name: any_value(field.name)
            for field in others
            if isinstance(field.dataType, NumericType)
        }
        summaries = {
            name: agg.of_group(name, struct(*self.order))
            for name, agg in aggregates.items()
        }
        slice_totals = (
            values.where(IS_SPLIT)
            .groupBy(*self._groups)
            .agg(*alias_columns(passthrough | summaries))
        )
        seeds = accumulate(
            slice_totals, Window.partitionBy(*self.keys).orderBy(SLICE), -1
        )
        # Seed rows have null order columns, so they sort first and can be filtered out afterwards.
        seeded = accumulate(stack([values, seeds]), self._within_slice, 0)
        return replace(self, frame=seeded.where(col(self.order[0]).isNotNull()))

    def scan(self, **rules: recurrences.Recurrence) -> Self:
        """Add recurrence columns, where each value depends on the previous result. Windows cannot express these.

        Each slice is reduced to a state transition, the transitions are composed per key, and each slice is
        then evaluated from its initial state.
        """
        group_cols = self._groups
        output_schema = _extend_schema(
            self.frame, {name: rule.result_type for name, rule in rules.items()}
        )
        kernel = recurrences.SlicedScan(rules, group_cols, self.order)
        slices = self.frame.groupBy(*group_cols)
        if not self.has_cuts:
            return replace(
                self,
                frame=slices.applyInArrow(make_group_udf(kernel.finish), output_schema),
            )

        state_schema = _extend_schema(
            self.frame.select(*group_cols),
            {name: ArrayType(rule.state_type) for name, rule in rules.items()},
        )
        input_cols = dict.fromkeys(
            [*group_cols, *self.order, *(rule.column for rule in rules.values())]
        )
        states = (
            self.frame.where(IS_SPLIT)
            .select(*input_cols)
            .groupBy(*group_cols)
            .applyInArrow(make_group_udf(kernel.summarize), state_schema)
            .groupBy(*self.keys)
            .applyInArrow(make_group_udf(kernel.chain), state_schema)
        )
        with_state = slices.cogroup(states.groupBy(*group_cols))
        return replace(
            self,
            frame=with_state.applyInArrow(
                make_cogroup_udf(kernel.finish), output_schema
            ),
        )


Layout = Callable[..., Timeline]


def layout_for_period(spark: SparkSession, period: Period | None) -> Layout:
    """Choose the `Timeline` factory for a period's bars, skipping cross-slice passes if it fits in one slice."""
    fits_one_slice = period is None or period.end - period.start <= slice_span(spark)
    return Timeline.of_short_histories if fits_one_slice else Timeline.of_bars


def layout_for_ticks(ticks: DataFrame) -> Layout:
    """Choose the `Timeline` factory for bars built from `ticks`, using one scan of their timestamps."""
    return layout_for_period(ticks.sparkSession, get_time_range(ticks, "ts"))


def with_bounded_window_columns(
    bars: DataFrame,
    columns: WindowColumns,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> DataFrame:
    """Add per-symbol window columns that depend only on bars within a fixed time range of each row.

    Bars near a slice boundary are replicated into the adjacent slice, so a single pass is enough.
    """
    span = slice_span(bars.sparkSession)
    slice_ids = sequence(
        bucket_index(shift_timestamp("ts", -after), span),
        bucket_index(shift_timestamp("ts", before), span),
    )
    return (
        bars.withColumn(SLICE, explode(slice_ids))
        .withColumns(dict(columns(Window.partitionBy("symbol", SLICE).orderBy("ts"))))
        .where(col(SLICE) == bucket_index("ts", span))
        .drop(SLICE)
    )


def _extend_schema(rows: DataFrame, new_fields: Mapping[str, DataType]) -> StructType:
    return StructType(
        [
            *rows.schema,
            *(StructField(name, data_type) for name, data_type in new_fields.items()),
        ]
    )
