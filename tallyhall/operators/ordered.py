"""Running totals, row numbers and ranks over groups that are too large for one task.

A window function processes each group in a single task. Here rows are range-partitioned by group and
sort keys into blocks of similar size, so a skewed group spans many blocks. Windows then run within each
block, and the results are combined with aggregates carried over from the group's other blocks.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    get,
    greatest,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    try_add,
    try_sum,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhall.scratch import materialize, spool
from tallyhall.session import get_shuffle_partitions

Order = Sequence[Column | str]

# Sampling one row in this many is enough to detect groups that are too large for one task.
SAMPLE_MODULUS = 64

_BLOCK = "_block"
_TASK = "_task"


class Scan(NamedTuple):
    """A window aggregate, with a function that merges its block-local result and the carry from other blocks."""

    value: Column
    aggregate: Callable[[Column], Column]
    join_parts: Callable[[Column, Column], Column]
    whole_group: bool = False
    subgroup: tuple[str, ...] = ()
    last_row: int = Window.currentRow

    def before(self) -> Self:
        """Return a copy of this running scan that excludes the current row; null on a group's first row."""
        return self._replace(last_row=-1)

    def within(self, *columns: str) -> Self:
        """Return a copy of this scan further partitioned by `columns`, which must be a prefix of the sort order."""
        return self._replace(subgroup=columns)


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum, including the current row."""
    return Scan(
        value,
        try_sum,
        lambda local, carry: coalesce(try_add(local, carry), local, carry),
    )


def running_count() -> Scan:
    """Build a scan for the one-based row number within each group."""
    return running_sum(lit(1))


def running_max(value: Column) -> Scan:
    """Build a scan for the cumulative maximum, including the current row."""
    return Scan(value, F.max, greatest)


def group_sum(value: Column) -> Scan:
    """Build a scan that adds the group total to every row."""
    return Scan(
        value, try_sum, lambda local, carry: coalesce(carry, local), whole_group=True
    )


@dataclass(frozen=True)
class SortedBlocks:
    """A table split into contiguous blocks by group and sort keys. The `task` column assigns blocks to partitions."""

    blocks: DataFrame
    block_count: int
    groups: Sequence[str]
    order: Order
    task: str = _BLOCK
    partitioned_by_block: bool = False

    @property
    def rows(self) -> DataFrame:
        """The table with any scan results, without the internal block and task columns."""
        return self.blocks.drop(_BLOCK, self.task)

    def scan(self, **scans: Scan) -> Self:
        """Add a column for each scan. Chained calls can reference the added columns."""
        local_aggs = {name: self._own(scan) for name, scan in scans.items()}
        if self.block_count <= 1:
            return replace(self, blocks=self.blocks.withColumns(local_aggs))

        df = (
            self.blocks
            if self.partitioned_by_block
            else self.blocks.repartitionById(self.block_count, self.task)
        )
        for subgroup in sorted({scan.subgroup for scan in scans.values()}):
            subgroup_scans = {
                name: scan for name, scan in scans.items() if scan.subgroup == subgroup
            }
            df = self._join_carried(df, [*self.groups, *subgroup], subgroup_scans)
        merged = [
            scan.join_parts(col(name), col(f"_carried_{name}")).alias(name)
            for name, scan in scans.items()
        ]
        scanned = df.withColumns(local_aggs).select(*self.blocks.columns, *merged)
        return replace(self, blocks=scanned, partitioned_by_block=True)

    def _own(self, scan: Scan) -> Column:
        """Build the block-local window expression, over one group's rows within one block."""
        block_window = Window.partitionBy(
            *self.groups, *sorted({_BLOCK, self.task}), *scan.subgroup
        )
        running_window = block_window.orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, scan.last_row
        )
        return scan.aggregate(scan.value).over(
            block_window if scan.whole_group else running_window
        )

    def _join_carried(
        self, df: DataFrame, group_cols: Sequence[str], scans: dict[str, Scan]
    ) -> DataFrame:
        """For groups that span blocks, join the aggregates of preceding blocks (all blocks for whole-group scans)."""
        aliases = {key: f"_piece_{key}" for key in (*group_cols, _BLOCK)}
        group_window = Window.partitionBy(*group_cols)
        preceding = group_window.orderBy(_BLOCK).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_exprs = [
            scan.aggregate(col(name))
            .over(group_window if scan.whole_group else preceding)
            .alias(f"_carried_{name}")
            for name, scan in scans.items()
        ]
        carry_df = (
            self.blocks.filter(col(_BLOCK).isNotNull())
            .groupBy(*aliases)
            .agg(
                *[
                    scan.aggregate(scan.value).alias(name)
                    for name, scan in scans.items()
                ]
            )
            .select(
                *aliases, *carry_exprs, count("*").over(group_window).alias("_pieces")
            )
            .filter(col("_pieces") > 1)
            .withColumnsRenamed(aliases)
        )
        join_condition = reduce(
            operator.and_,
            [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()],
        )
        # Safe to broadcast: only a block's first and last groups can span blocks, giving at most two rows per block.
        return df.join(broadcast(carry_df), join_condition, "left").drop(
            "_pieces", *aliases.values()
        )


def sort_into_blocks(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> SortedBlocks:
    """Range-partition a table into blocks for scans.

    The group and sort keys together should uniquely identify a row. Empty `group_cols` means a single group.
    Spark resamples the range boundaries for every plan, so the block assignment is materialized.
    """
    blocks = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _BLOCK, spark_partition_id()
        )
    )
    return SortedBlocks(blocks, blocks.rdd.getNumPartitions(), group_cols, order_by)


def split_into_blocks(
    df: DataFrame, group_cols: Sequence[str], order_col: str, *tie_breakers: str
) -> SortedBlocks:
    """Assign blocks like `sort_into_blocks`, but without its shuffle, for one ascending, non-null sort column.

    Rows are only shuffled for the scan's window. `df` is read several times and should be materialized.
    """
    sample = df.filter(pmod(xxhash64(order_col), lit(SAMPLE_MODULUS)) == 0)
    blocks = _split_at_sample_quantiles(df, sample, group_cols, order_col)
    return SortedBlocks(
        blocks, _task_count(df), group_cols, [order_col, *tie_breakers], _TASK
    )


def _task_count(df: DataFrame) -> int:
    return max(get_shuffle_partitions(df.sparkSession), 2)


def _split_at_sample_quantiles(
    df: DataFrame, sample: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Assign block IDs within groups that contain a sample quantile. Other rows get a null block ID.

    A group's blocks are assigned to tasks round-robin, since hashing would put several in the same task.
    """
    num_partitions = _task_count(df)
    quantiles = (
        materialize(sample.select(*group_cols, order_col))
        .repartitionByRange(num_partitions, *group_cols, order_col)
        .groupBy(spark_partition_id())
        .agg(F.min(struct(*group_cols, order_col)).alias("row"))
        .select("row.*")
    )
    bounds = quantiles.groupBy(*group_cols).agg(
        sort_array(collect_list(order_col)).alias("_cuts")
    )
    bounds = spool(
        bounds.withColumnsRenamed({name: f"_cut_{name}" for name in group_cols})
    )
    same_group = [col(name).eqNullSafe(col(f"_cut_{name}")) for name in group_cols]
    # Broadcast the boundaries (one per partition), then binary search each row's group boundaries for its block.
    blocks = df.join(broadcast(bounds), same_group, "left").withColumn(
        _BLOCK, when(col("_cuts").isNotNull(), 0)
    )
    for step in (2**power for power in reversed(range(num_partitions.bit_length()))):
        reaches_bound = get("_cuts", col(_BLOCK) + step - 1) <= col(order_col)
        blocks = blocks.withColumn(
            _BLOCK, col(_BLOCK) + when(reaches_bound, step).otherwise(0)
        )
    task_id = pmod(
        F.hash(*group_cols).cast("long") + zeroifnull(_BLOCK), lit(num_partitions)
    ).cast("int")
    return blocks.drop(*bounds.columns).withColumn(_TASK, task_id)


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a one-based row number within each group. The sort order must have no ties."""
    return (
        sort_into_blocks(df, group_cols, order_by)
        .scan(**{output_col: running_count()})
        .rows
    )


def add_group_rank_stats(
    df: DataFrame, group_cols: Sequence[str], score_col: str, id_col: str
) -> DataFrame:
    """Add rank statistics for each row's score within its group.

    Adds `higher`, the count of rows with a greater score; `equal`, the count with the same score, including
    the row itself; `group_size`; and `top_score`. A secondary sort on `id_col` lets a long run of
    tied scores span blocks. Columns that the caller drops are not computed.
    """
    row_count = group_sum(lit(1))
    ranked = sort_into_blocks(
        df, group_cols, [desc_nulls_last(score_col), id_col]
    ).scan(
        _number=running_count(),
        _number_in_tie=running_count().within(score_col),
        equal=row_count.within(score_col),
        group_size=row_count,
        top_score=running_max(col(score_col)),
    )
    higher_count = col("_number") - col("_number_in_tie")
    return ranked.rows.select(
        *df.columns, higher_count.alias("higher"), "equal", "group_size", "top_score"
    )


def running_sum_and_peak(
    df: DataFrame, sample: DataFrame, group_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Add each group's running sum of `value_col` as `total`, and the running maximum of that sum as `peak`.

    `df` is computed, shuffled and materialized once. Its `sample` determines which groups are split into
    blocks and at what boundaries; it does not affect the result. Only each block's sum and local peak
    need to be carried over to later blocks.
    """
    block_window = Window.partitionBy(group_col, _BLOCK, _TASK).orderBy(order_col)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    blocks = _split_at_sample_quantiles(
        df, sample, [group_col], order_col
    ).repartitionById(_task_count(df), _TASK)
    blocks = blocks.withColumn("total", try_sum(value_col).over(running_window))
    blocks = spool(blocks.withColumn("peak", F.max("total").over(running_window)))

    preceding = (
        Window.partitionBy(group_col)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        blocks.filter(col(_BLOCK).isNotNull())
        .groupBy(group_col, _BLOCK)
        .agg(try_sum(value_col).alias("total"), F.max("peak").alias("peak"))
        .withColumn("_total_before", zeroifnull(try_sum("total").over(preceding)))
        .withColumn(
            "_peak_before", F.max(try_add("peak", "_total_before")).over(preceding)
        )
        .select(
            struct(group_col, _BLOCK).alias("_piece"), "_total_before", "_peak_before"
        )
    )
    total, peak = (
        try_add(name, zeroifnull("_total_before")) for name in ("total", "peak")
    )
    # Safe to broadcast: at most two rows per block boundary. The struct join key also matches null groups.
    joined = blocks.join(
        broadcast(carry_df), struct(group_col, _BLOCK) == col("_piece"), "left"
    )
    return joined.select(
        *df.columns, total.alias("total"), greatest(peak, "_peak_before").alias("peak")
    )
