"""Buyer segmentation by clustering on spend, order count and customer lifetime."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.storage.scratch import checkpoint

BEHAVIOR_FEATURES = ("total_spent", "order_count", "customer_lifetime_days")


def behavior_clusters(
    lifetime_df: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster `customer_lifetime` rows with k-means, numbering clusters from 0 by ascending spend.

    The features span orders of magnitude, so they are log-transformed and standardized.
    """
    buyers = checkpoint(lifetime_df.select("mobile_number", *BEHAVIOR_FEATURES))
    log_features = [F.log1p(F.col(name).cast("double")) for name in BEHAVIOR_FEATURES]
    moments = buyers.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return buyers.withColumn("cluster", F.lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]
    features_df = buyers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit(features_df)
    predictions = model.transform(features_df)
    cluster_spend = (
        predictions.groupBy("prediction")
        .agg(F.avg(scaled_features[0]).alias("spend"))
        .collect()
    )
    clusters_by_spend = [
        row.prediction for row in sorted(cluster_spend, key=lambda row: row.spend)
    ]
    label = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return predictions.select(*buyers.columns, label.cast("int").alias("cluster"))
