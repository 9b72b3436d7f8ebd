"""Exact ranks without moving all values to one task, unlike `percentile` or a global `rank`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.scaling.windows import (
    group_sum,
    apply_window_functions,
    running_sum,
    slice_groups,
)


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with that value's rank within the group.

    `below` counts the group's rows with a lower value, `through` counts those with a lower or
    equal value, and `size` is the group's total row count.
    """
    tie_count = F.col("_ties")
    value_counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_ties"))
    sliced_df = slice_groups(value_counts, group_cols, [value_col])
    ranked_df = apply_window_functions(
        sliced_df, group_cols, through=running_sum(tie_count), size=group_sum(tie_count)
    )
    count_below = (F.col("through") - tie_count).alias("below")
    return ranked_df.select(*group_cols, value_col, count_below, "through", "size")
