"""Window functions over groups that are too large for one task.

A standard window sends each group to a single task. Here the rows are first range-partitioned into
evenly sized, ordered slices, so a large group spans many tasks. Each function is evaluated within a
slice and then combined with a carry value from the group's other slices:

    sliced_df = slice_groups(orders, ["buyer"], ["time", "order_id"])
    apply_window_functions(sliced_df, ["buyer"], cumulative_spend=running_sum(F.col("amount")))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.numbers import coalesce_zero
from tillbook.storage.scratch import checkpoint

SLICE_COLUMN = "_slice"
ROW = "_row"
# Constant grouping column, used when the caller passes no group columns.
_WHOLE = "_whole"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps for evaluation over slices.

    `within` computes the result within one slice, and `summary` is the slice's partial aggregate.
    `across` merges the other slices' partial aggregates into a carry value, which is null if there
    is nothing to carry. `combine` applies that carry value to the per-slice result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def slice_groups(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Range-partition into slices by `group_cols` and `order_cols`, adding `_slice` and `_row`.

    Rows that tie on all these columns share a slice, so `order_cols` should be nearly unique. The
    range boundaries are sampled; checkpointing keeps them stable for all downstream reads.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    position_cols = {
        SLICE_COLUMN: F.spark_partition_id(),
        ROW: F.monotonically_increasing_id(),
    }
    if not group_cols:
        position_cols[_WHOLE] = F.lit(True)
    return checkpoint(sorted_df.withColumns(position_cols))


def apply_window_functions(
    sliced_df: DataFrame, group_cols: Sequence[str], **functions: SlicedWindowFunction
) -> DataFrame:
    """Add one column per function to the output of `slice_groups`, or to a subset of its rows.

    Only the first and last group of a slice can extend into another slice, so the broadcast table
    of carry values has at most two rows per slice, regardless of the number of rows and groups.
    """
    group_cols = group_cols or [_WHOLE]
    carry_names = {name: f"_carry_{name}" for name in functions}
    join_key = F.struct(*group_cols, SLICE_COLUMN).alias("_place")
    group_window = Window.partitionBy(*group_cols)
    carry_df = (
        sliced_df.groupBy(*group_cols, SLICE_COLUMN)
        .agg(*(function.summary.alias(name) for name, function in functions.items()))
        .select(
            join_key,
            *(
                function.across(F.col(name), group_window).alias(carry_names[name])
                for name, function in functions.items()
            ),
        )
        .dropna(how="all", subset=list(carry_names.values()))
    )
    slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN)
    result_cols = {
        name: function.combine(function.within(slice_window), F.col(carry_names[name]))
        for name, function in functions.items()
    }
    joined_df = sliced_df.select("*", join_key).join(
        F.broadcast(carry_df), "_place", "left"
    )
    return joined_df.withColumns(result_cols).drop("_place", *carry_names.values())


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative sum of a non-null value within the group, including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(
            _cumulative_window(window, F.col(ROW), 0)
        ),
        summary=F.sum(value),
        across=lambda sums, window: F.sum(sums).over(
            _cumulative_window(window, F.col(SLICE_COLUMN), -1)
        ),
        combine=_add_carry,
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Compute the sum of a non-null value over the whole group."""
    return SlicedWindowFunction(
        within=F.sum(value).over,
        summary=F.sum(value),
        across=lambda sums, window: F.nullifzero(F.sum(sums).over(window) - sums),
        combine=_add_carry,
    )


def previous_non_null(value: Column) -> SlicedWindowFunction:
    """Find the nearest non-null value among the group's preceding rows."""
    return _nearest_non_null(value, F.col(ROW), F.col(SLICE_COLUMN))


def next_non_null(value: Column) -> SlicedWindowFunction:
    """Find the nearest non-null value among the group's following rows."""
    return _nearest_non_null(value, -F.col(ROW), -F.col(SLICE_COLUMN))


def _nearest_non_null(
    value: Column, row_order: Column, slice_order: Column
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, row_order, -1)
        ),
        summary=F.max_by(value, F.when(value.isNotNull(), row_order)),
        across=lambda last_values, window: F.last(last_values, ignorenulls=True).over(
            _cumulative_window(window, slice_order, -1)
        ),
        combine=F.coalesce,
    )


def _cumulative_window(
    window: WindowSpec, order_col: Column, frame_end: int
) -> WindowSpec:
    return window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, frame_end)


def _add_carry(result: Column, carry: Column) -> Column:
    return result + coalesce_zero(carry)
