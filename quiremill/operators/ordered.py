"""Skew-resistant window functions over a key's full history.

A plain window partitioned by key sends a hot key to a single task. Here each key's rows are split into
consecutive slices, usually time ranges. The window runs within each slice. A second window over one summary
row per slice computes the contribution of the other slices, which is joined back on key and slice.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quiremill.functions.times import MICROS_PER_SECOND, period_number

PERIOD_SECONDS = 300
TASK_ROWS = 200_000

_SAMPLE_ROWS = 2_000
_BURST_SAMPLE_ROWS = 20


def time_slices(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Return the slice index of each log row. `order_by` is a timestamp column followed by integer tiebreakers.

    A slice covers five minutes, so a year of one key's events spans about 100,000 slices. A burst is a period
    with at least 1% of the log and more rows than one task should handle. Bursts are split further at boundaries
    from a bounded sample, even if all their rows share a timestamp. Sampling only affects load balancing: any
    boundaries give the same results.
    """
    return _slice_index(_sample_bursts(df, order_by), order_by)


def slice_and_deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate a log and add a `slice` column. Rows that match on the last `order_by` column are duplicates.

    Duplicates are adjacent within their slice, so dropping them shares a shuffle with the downstream windows.
    An upfront `distinct` is used only when a row is so heavily duplicated that it appears twice in the sample.
    """
    boundaries = _sample_bursts(df, order_by)
    sliced = df.withColumn("slice", _slice_index(boundaries, order_by))
    if len(set(boundaries)) < len(boundaries):
        return sliced.distinct()
    previous_id = F.lag(order_by[-1]).over(
        Window.partitionBy("slice", *keys).orderBy(*order_by)
    )
    return (
        sliced.withColumn("_is_copy", previous_id.eqNullSafe(F.col(order_by[-1])))
        .filter("not _is_copy")
        .drop("_is_copy")
    )


def _sort_key(order_by: Sequence[str]) -> Column:
    return F.array(F.unix_micros(order_by[0]), *order_by[1:])


def _period_index(position: tuple) -> int:
    return position[0] // (PERIOD_SECONDS * MICROS_PER_SECOND)


def _sample_bursts(df: DataFrame, order_by: Sequence[str]) -> list[tuple]:
    """Sample about 2,000 rows, regardless of log size, and return the sort keys that fall within bursts."""
    row_count = df.count()
    if row_count <= TASK_ROWS:
        return []
    fraction = min(1.0, _SAMPLE_ROWS / row_count)
    sample = [
        tuple(position)
        for (position,) in df.sample(fraction, seed=0)
        .select(_sort_key(order_by))
        .collect()
    ]
    period_counts = Counter(map(_period_index, sample))
    return [
        position
        for position in sample
        if period_counts[_period_index(position)]
        >= max(_BURST_SAMPLE_ROWS, TASK_ROWS * fraction)
    ]


def _slice_index(boundaries: list[tuple], order_by: Sequence[str]) -> Column:
    period = period_number(order_by[0], PERIOD_SECONDS)
    if not boundaries:
        return period
    in_burst = period.isin(set(map(_period_index, boundaries)))
    return period * (len(boundaries) + 1) + F.when(
        in_burst, _bisect_right(boundaries, _sort_key(order_by))
    ).otherwise(0)


def _bisect_right(boundaries: list[tuple], position: Column) -> Column:
    """Count the boundaries at or before `position` using binary search."""
    sorted_boundaries = F.sort_array(
        F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    )
    steps = F.lit([2**bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_boundaries, index + step - 1) <= position, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into the three operations needed to evaluate it over slices."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    """The window function, applied both to a slice's rows and to the per-slice summaries."""
    summarize: Callable[[Column, Column], Column]
    """Aggregates a slice's values, given their sort keys."""
    combine: Callable[[Column, Column], Column]
    """Merges the within-slice result with the cross-slice result."""


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the key's preceding rows, or 0 if there are none."""
    return WindowMeasure(
        value,
        over=lambda values, window: F.coalesce(
            F.sum(values).over(preceding_frame(window)), F.lit(0)
        ),
        summarize=lambda values, position: F.sum(values),
        combine=lambda within_slice, cross_slice: within_slice + cross_slice,
    )


def last_before(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value among the key's preceding rows."""
    return WindowMeasure(
        value,
        over=lambda values, window: F.last(values, ignorenulls=True).over(
            preceding_frame(window)
        ),
        summarize=lambda values, position: F.max_by(
            values, F.when(values.isNotNull(), position)
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> WindowMeasure:
    """Return a measure for the value in the key's next row, or null for the last row. `value` must be non-null."""
    return WindowMeasure(
        value,
        over=lambda values, window: F.lead(values).over(window),
        summarize=F.min_by,
        combine=F.coalesce,
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_col: Column,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed as a window partitioned by `keys` and sorted by `order_by`.

    `slice_col` must be non-decreasing in that order, and neither it nor the keys may be null. The input is read
    twice, so materialize it first if it is expensive to compute.
    """
    sliced = df.withColumn("_slice", slice_col)
    # The slice comes first because sorting on a number is cheaper than on keys that share long prefixes.
    within_slice_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")

    summaries = sliced.groupBy("_slice", *keys).agg(
        *[
            measure.summarize(measure.value, F.struct(*order_by)).alias(name)
            for name, measure in measures.items()
        ]
    )
    cross_slice_results = summaries.select(
        *keys,
        "_slice",
        *[
            measure.over(F.col(name), cross_slice_window).alias(f"_others_{name}")
            for name, measure in measures.items()
        ],
    )
    within_slice_results = sliced.withColumns(
        {
            name: measure.over(measure.value, within_slice_window)
            for name, measure in measures.items()
        }
    )
    return within_slice_results.join(
        cross_slice_results, ["_slice", *keys], "left"
    ).select(
        *df.columns,
        *[
            measure.combine(F.col(name), F.col(f"_others_{name}")).alias(name)
            for name, measure in measures.items()
        ],
    )
