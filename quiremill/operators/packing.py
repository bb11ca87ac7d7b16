"""Exact sequential bin packing, parallelized even within a single `lane` (the grouping key).

Each bin boundary depends on the previous one, so a running sum is not enough. To avoid processing a whole lane
in one task, lanes are split into slices of consecutive items. Earlier slices only affect which of a slice's
first few items starts a new bin, so each slice is summarized as a `Transfer` that holds the outcome for each
case. Composing the transfers, as a tree reduction if there are many, gives each slice's initial open bin. All
slices are then packed in parallel.

Pass keys and sizes only, and join the result back to any payloads.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from quiremill.session import materialize

SLICE_ITEMS = 500_000
FAN_IN = 64

_OPEN_BIN_COLUMNS = ("open_bin", "open_size", "open_items")
_PLACEMENT_COLUMNS = ("bin_no", "running_size", "slot")
_TRANSFER_SCHEMA = "lane string, slice bigint, items bigint, total bigint, head array<bigint>, exits array<bigint>"
_SLICE_STATE_SCHEMA = (
    "lane string, slice bigint, open_bin bigint, open_size bigint, open_items bigint"
)


@dataclass(frozen=True)
class CloseAtLimit:
    """Packing rule that closes a bin after adding the item that reaches or exceeds the size limit."""

    limit: int

    def taken(
        self, prefix_sums: np.ndarray, bin_size: np.ndarray, item_count: np.ndarray
    ) -> np.ndarray:
        """Return how many more items the bin accepts, given the prefix sums of their sizes (starting at 0)."""
        return np.searchsorted(prefix_sums, self.limit - bin_size, "left")


@dataclass(frozen=True)
class StayWithinLimits:
    """Packing rule that starts a new bin when adding an item would exceed either limit."""

    limit: int
    max_items: int

    def taken(
        self, prefix_sums: np.ndarray, bin_size: np.ndarray, item_count: np.ndarray
    ) -> np.ndarray:
        """Return how many more items the bin accepts, given the prefix sums of their sizes (starting at 0)."""
        fit_count = np.minimum(
            np.searchsorted(prefix_sums, self.limit - bin_size, "right") - 1,
            self.max_items - item_count,
        )
        return np.maximum(fit_count, np.maximum(1 - item_count, 0))


PackingRule = CloseAtLimit | StayWithinLimits


def _prefix_sums(sizes: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes.to_numpy(), dtype=np.int64)])


def _next_bin_starts(rule: PackingRule, prefix_sums: np.ndarray) -> np.ndarray:
    """Return, for a bin starting at each item, the index at which the next bin starts."""
    return rule.taken(prefix_sums, -prefix_sums[:-1], -np.arange(len(prefix_sums) - 1))


@dataclass(frozen=True)
class Transfer:
    """The state transition that a run of items applies to any open bin. Its size is bounded by the items per bin."""

    rule: PackingRule
    items: int
    total: int
    head: np.ndarray
    """Prefix sums of the sizes of the leading items that an open bin could still accept."""
    exits: np.ndarray
    """For each item that could start the first new bin: bins opened, and the last bin's size and item count."""

    @classmethod
    def of_items(cls, rule: PackingRule, prefix_sums: np.ndarray) -> Transfer:
        item_count = len(prefix_sums) - 1
        head_length = rule.taken(prefix_sums, 0, 0) + 1
        next_starts = _next_bin_starts(rule, prefix_sums)
        last_starts = np.arange(min(head_length, item_count))
        bin_counts = np.ones_like(last_starts)
        while (has_next := next_starts[last_starts] < item_count).any():
            last_starts = np.where(has_next, next_starts[last_starts], last_starts)
            bin_counts += has_next
        return cls(
            rule,
            item_count,
            prefix_sums[-1],
            prefix_sums[:head_length],
            np.stack(
                [
                    bin_counts,
                    prefix_sums[-1] - prefix_sums[last_starts],
                    item_count - last_starts,
                ],
                1,
            ),
        )

    @classmethod
    def from_table(cls, rule: PackingRule, table: pa.Table) -> list[Transfer]:
        return [
            cls(
                rule,
                items.as_py(),
                total.as_py(),
                head.values.to_numpy(),
                exits.values.to_numpy().reshape(-1, 3),
            )
            for items, total, head, exits in zip(
                table["items"], table["total"], table["head"], table["exits"]
            )
        ]

    def to_table(self, lane: pa.Scalar, slice_no: pa.Scalar) -> pa.Table:
        row = {
            "lane": lane,
            "slice": slice_no,
            "items": self.items,
            "total": self.total,
        }
        return pa.Table.from_pylist(
            [row | {"head": self.head, "exits": self.exits.ravel()}]
        )

    def apply(self, open_bins: np.ndarray) -> np.ndarray:
        """Apply this transition to each open bin, represented as a row of (bin number, size, item count)."""
        accepted_counts = self.rule.taken(self.head, open_bins[:, 1], open_bins[:, 2])
        updated_bins = open_bins + [0, self.total, self.items]
        is_closed = accepted_counts < self.items
        updated_bins[is_closed] = self.exits[accepted_counts[is_closed]] + open_bins[
            is_closed
        ] * [1, 0, 0]
        return updated_bins

    def then(self, other: Transfer) -> Transfer:
        head, exits = self.head, other.apply(self.exits)
        if len(head) > self.items:
            head = np.concatenate([head, self.total + other.head[1:]])
            exits = np.concatenate([exits, other.exits])
        head_length = self.rule.taken(head, 0, 0) + 1
        return Transfer(
            self.rule,
            self.items + other.items,
            self.total + other.total,
            head[:head_length],
            exits[:head_length],
        )


def _read_open_bin(table: pa.Table) -> list[int]:
    return [table[name][0].as_py() or 0 for name in _OPEN_BIN_COLUMNS]


def _with_initial_bins(df: DataFrame, open_bins: DataFrame | None) -> DataFrame:
    if open_bins is None:
        return df.withColumns({name: F.lit(0) for name in _OPEN_BIN_COLUMNS})
    return df.join(open_bins, "lane", "left")


def _compute_slice_states(
    transfers: DataFrame,
    num_slices: int,
    rule: PackingRule,
    open_bins: DataFrame | None,
    fan_in: int,
) -> DataFrame:
    """Compute the open bin at the start of each slice. Each task handles at most `fan_in` transfers at a time."""

    def compose_transfers(key: tuple, group: pa.Table) -> pa.Table:
        return reduce(
            Transfer.then, Transfer.from_table(rule, group.sort_by("slice"))
        ).to_table(*key)

    def propagate_states(group: pa.Table) -> pa.Table:
        group = group.sort_by("slice")
        states = [np.array([_read_open_bin(group)])]
        for transfer in Transfer.from_table(rule, group)[:-1]:
            states.append(transfer.apply(states[-1]))
        state_columns = dict(zip(_OPEN_BIN_COLUMNS, np.concatenate(states).T))
        return pa.table(
            {"lane": group["lane"], "slice": group["slice"], **state_columns}
        )

    grouped = transfers.withColumn("parent", F.floor(F.col("slice") / fan_in))
    if num_slices <= fan_in:
        grouped = _with_initial_bins(grouped, open_bins)
    else:
        grouped = materialize(grouped, "packing-transfers")
        parent_transfers = grouped.groupBy("lane", "parent").applyInArrow(
            compose_transfers, _TRANSFER_SCHEMA
        )
        parent_states = _compute_slice_states(
            parent_transfers, math.ceil(num_slices / fan_in), rule, open_bins, fan_in
        )
        grouped = grouped.join(
            parent_states.withColumnRenamed("slice", "parent"), ["lane", "parent"]
        )
    return grouped.groupBy("lane", "parent").applyInArrow(
        propagate_states, _SLICE_STATE_SCHEMA
    )


def pack_bins(
    items: DataFrame,
    order_by: Sequence[str],
    size_col: str,
    rule: PackingRule,
    open_bins: DataFrame | None = None,
    slice_items: int = SLICE_ITEMS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Pack the items of each `lane` into bins sequentially, sorted by `order_by`, which must have no ties.

    Adds `bin_no` (zero-based per lane), `running_size` (the bin's size including this item) and `slot` (zero-based
    per bin). Pass the output of `get_last_bins` as `open_bins` to resume from an earlier call.
    """
    items = materialize(items, "packing-items")
    columns = items.columns
    schema = StructType(
        [*items.schema, *[StructField(name, LongType()) for name in _PLACEMENT_COLUMNS]]
    )
    arrow_schema = to_arrow_schema(schema)
    sort_keys = [(name, "ascending") for name in order_by]

    def summarize_slice(key: tuple, group: pa.Table) -> pa.Table:
        return Transfer.of_items(
            rule, _prefix_sums(group.sort_by(sort_keys)[size_col])
        ).to_table(*key)

    def assign_bins(group: pa.Table) -> pa.Table:
        initial_bin, initial_size, initial_count = _read_open_bin(group)
        group = group.select(columns).sort_by(sort_keys)
        prefix_sums = _prefix_sums(group[size_col])
        next_starts = _next_bin_starts(rule, prefix_sums)
        bin_starts = [-initial_count]
        size_offsets = [-initial_size]
        start = rule.taken(prefix_sums, initial_size, initial_count)
        while start < len(group):
            bin_starts.append(start)
            size_offsets.append(prefix_sums[start])
            start = next_starts[start]
        row_indices = np.arange(len(group))
        bin_indices = np.searchsorted(bin_starts, row_indices, "right") - 1
        placement_columns = (
            initial_bin + bin_indices,
            prefix_sums[1:] - np.take(size_offsets, bin_indices),
            row_indices - np.take(bin_starts, bin_indices),
        )
        return pa.table([*group.columns, *placement_columns], schema=arrow_schema)

    num_slices = math.ceil(items.count() / slice_items)
    if num_slices <= 1:
        sliced = _with_initial_bins(items.withColumn("slice", F.lit(0)), open_bins)
    else:
        # Range boundaries are sampled, so materialize the slices to keep them stable across both passes and retries.
        partitioned = items.repartitionByRange(num_slices, "lane", *order_by)
        sliced = materialize(
            partitioned.withColumn("slice", F.spark_partition_id().cast("long")),
            "packing-slices",
        )
        transfers = sliced.groupBy("lane", "slice").applyInArrow(
            summarize_slice, _TRANSFER_SCHEMA
        )
        sliced = sliced.join(
            _compute_slice_states(transfers, num_slices, rule, open_bins, fan_in),
            ["lane", "slice"],
            "left",
        )

    return sliced.groupBy("lane", "slice").applyInArrow(assign_bins, schema)


def get_last_bins(packed: DataFrame) -> DataFrame:
    """Return each lane's last bin in the format that `pack_bins` expects for `open_bins`."""
    last_item = F.max(F.struct("bin_no", "slot", "running_size"))
    return packed.groupBy("lane").agg(
        last_item["bin_no"].alias("open_bin"),
        last_item["running_size"].alias("open_size"),
        (last_item["slot"] + 1).alias("open_items"),
    )
