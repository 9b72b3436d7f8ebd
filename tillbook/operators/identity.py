"""Customer identity resolution and fuzzy duplicate detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import MOBILE_DIGITS, local_number
from tillbook.operators.cleaning import standard_customer_fields
from tillbook.scaling.components import connected_components
from tillbook.scaling.joins import skew_join, union_all
from tillbook.scaling.similarity import close_text_pairs
from tillbook.storage.scratch import checkpoint

CUSTOMERS_PER_SLICE = 256


def find_fuzzy_duplicates(
    customers: DataFrame, slice_size: int = CUSTOMERS_PER_SLICE
) -> DataFrame:
    """Find pairs of cleaned customers with the same local number and names within edit distance 2.

    Distinct names are matched first and then expanded to customer pairs. To handle skew, customers
    sharing a number and name are hashed into slices, and each slice pair is expanded independently.
    """
    candidates = customers.select(
        "customer_id",
        local_number(F.col("mobile_number")).alias("local_number"),
        F.lower("customer_name").alias("name"),
    )
    candidates = checkpoint(
        candidates.filter(F.col("local_number").isNotNull() & (F.col("name") != ""))
    )
    candidates = candidates.withColumn("spelling", F.struct("local_number", "name"))
    slice_counts = candidates.groupBy("spelling").agg(
        F.ceil(F.count("*") / slice_size).alias("slices")
    )
    slice_id = F.pmod(F.xxhash64("customer_id"), "slices").alias("slice")
    customer_slices = skew_join(candidates, slice_counts, "spelling").select(
        "customer_id", F.struct("spelling", slice_id)
    )

    slice_pairs = close_text_pairs(candidates, "local_number", "name")
    for side in "ab":
        match_key = F.struct("local_number", F.col(f"text_{side}").alias("name"))
        slice_pairs = (
            slice_pairs.withColumn("spelling", match_key)
            .join(slice_counts, "spelling")
            .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
            .withColumn(f"slice_{side}", F.struct("spelling", "slice"))
            .drop("slices")
        )
    slice_pairs = slice_pairs.select("slice_a", "slice_b", "local_number", "edits")
    slice_pairs = checkpoint(
        slice_pairs.withColumn("tile", F.monotonically_increasing_id())
    )
    # Set the partition count explicitly, or AQE would coalesce these small inputs into one task.
    num_partitions = int(
        customers.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left, right = (
        skew_join(
            customer_slices.toDF(side, f"slice_{side}"), slice_pairs, f"slice_{side}"
        )
        .repartition(num_partitions, "tile")
        .hint("merge")
        for side in "ab"
    )
    return (
        left.join(right.select("tile", "b"), "tile")
        .filter((F.col("edits") > 0) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("customer_id_a"),
            F.greatest("a", "b").alias("customer_id_b"),
            "local_number",
            F.col("edits").alias("name_distance"),
        )
    )


def resolve_identities(*raw_tables: DataFrame) -> DataFrame:
    """Group raw customer IDs that are transitively connected by shared ten-digit mobile numbers.

    Each ID is linked only to the lowest ID sharing its number, which yields the same connected
    components as linking every pair.
    """
    fields = standard_customer_fields()
    mobile = fields["mobile_number"]
    records = union_all(
        raw.select("customer_id", "mobile_number") for raw in raw_tables
    ).select(
        fields["customer_id"].alias("node"),
        F.when(F.length(mobile) == MOBILE_DIGITS, mobile).alias("number"),
    )
    id_mobile_pairs = checkpoint(records.filter(F.col("node") != "").distinct())
    with_mobile = id_mobile_pairs.filter(F.col("number").isNotNull())
    min_id_per_mobile = with_mobile.groupBy("number").agg(
        F.min("node").alias("first_holder")
    )
    edges = skew_join(with_mobile, min_id_per_mobile, "number").select(
        "node", "first_holder"
    )
    components = connected_components(edges.toDF("a", "b"))

    # Attribute each mobile number to its lowest ID so that it counts exactly once per group.
    mobile_counts = (
        min_id_per_mobile.select(F.col("first_holder").alias("node"), "number")
        .unionByName(id_mobile_pairs.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.count("number").alias("numbers"))
    )
    members = mobile_counts.join(components, "node", "left")
    members = checkpoint(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("numbers").alias("group_mobiles"),
    )
    return skew_join(members, groups, "component").select(
        F.col("node").alias("customer_id"), "group_id", "group_size", "group_mobiles"
    )
