"""Pairwise row comparison within groups that are too large for one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.scaling.joins import skew_join


def tile(df: DataFrame, group_col: str, id_col: str, slice_rows: int) -> DataFrame:
    """Replicate each group's rows across tiles so that each pair is compared in exactly one tile.

    A group is hash-partitioned into slices of about `slice_rows` rows on `id_col`, which should be
    unique within the group, and each pair of slices forms a tile. Adds `tile`, the tile's id within
    the group, and `side`. Compare rows on side 0 with each other, and rows on side -1 with those on
    side 1. A group that fits in one slice forms a single tile, and its rows are not replicated.
    """
    slice_counts = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / slice_rows).alias("_slices")
    )
    num_slices = F.coalesce("_slices", F.lit(1))
    row_slice = F.pmod(F.xxhash64(id_col), num_slices)
    other_slice = F.col("_other_slice")
    return (
        skew_join(df, slice_counts.filter(F.col("_slices") > 1), group_col, "left")
        .withColumn("_other_slice", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .withColumn(
            "tile",
            F.least(row_slice, other_slice) * num_slices
            + F.greatest(row_slice, other_slice),
        )
        .withColumn("side", F.signum(row_slice - other_slice).cast("byte"))
        .drop("_slices", "_other_slice")
    )
