"""Normalize bronze table columns to match the silver schema."""

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import WHITE_SPACE, strip
from tillbook.sources.deliveries import EXTRA_FIELDS


def drop_metadata(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the columns whose names start with an underscore, except those in `keep`."""
    return rows.drop(
        *(name for name in rows.columns if name.startswith("_") and name not in keep)
    )


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Strip and lowercase column names, prefixing `source_` on a name collision."""
    names = list(rows.columns)
    for index, raw_name in enumerate(names):
        other_names = names[:index] + names[index + 1 :]
        names[index] = _resolve_name_collision(
            raw_name.strip(WHITE_SPACE).lower(), other_names
        )
    return rows.toDF(*names)


def normalize_column_name(raw_name: Column) -> Column:
    """Return the silver name of a source column, or null for metadata, which silver excludes."""
    return F.when(~raw_name.startswith("_"), F.lower(strip(raw_name)))


def flatten_extra_fields(
    bronze: DataFrame, reserved_names: Collection[str] = ()
) -> DataFrame:
    """Flatten the `extra_fields` map of delivered records into one column per normalized name.

    Names that collide with an existing column or with `reserved_names` (used by later steps) are
    prefixed with `source_`. If a record populates several keys that normalize to the same name,
    the key that is most frequent in the feed takes precedence.
    """
    if EXTRA_FIELDS not in bronze.columns:
        return bronze
    extra_fields = F.col(EXTRA_FIELDS)
    key_counts = (
        bronze.select(F.explode(F.map_keys(extra_fields)).alias("spelling"))
        .groupBy("spelling")
        .count()
        .withColumn("name", normalize_column_name(F.col("spelling")))
        .dropna(subset=["name"])
    )
    values_by_name = defaultdict(list)
    for row in sorted(
        key_counts.collect(), key=lambda row: (row.name, -row["count"], row.spelling)
    ):
        values_by_name[row.name].append(
            F.try_element_at(extra_fields, F.lit(row.spelling))
        )
    used_names = {*bronze.columns, *reserved_names}
    columns = {}
    for name, values in values_by_name.items():
        non_empty_values = (F.nullif(value, F.lit("")) for value in values)
        used_names.add(unique_name := _resolve_name_collision(name, used_names))
        columns[unique_name] = (
            F.coalesce(*non_empty_values, *values) if len(values) > 1 else values[0]
        )
    return bronze.withColumns(columns).drop(EXTRA_FIELDS)


def _resolve_name_collision(name: str, used_names: Collection[str]) -> str:
    while not name or name in used_names:
        name = f"source_{name}"
    return name
