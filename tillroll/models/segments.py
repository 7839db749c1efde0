"""Customer segmentation by recency, activity and volume."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log1p, stddev_pop

from tillroll.models.fitting import with_cluster
from tillroll.operators.admission import aggregate_purchases
from tillroll.plans.customers.scoring import with_recency
from tillroll.sources.tables import read_table

_FEATURES = ("recency_days", "line_count", "units_bought")


def segment_customers(lines: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster customers with k-means on the three log-transformed, standardized features.

    Without the log transform, a few high-volume resellers would each form their own cluster.
    """
    customers = with_recency(
        aggregate_purchases(lines, units="units")
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_day"),
            F.sum("lines").alias("line_count"),
            F.sum("units").alias("units_bought"),
        )
    )
    log_features = [log1p(name) for name in _FEATURES]
    feature_stats = customers.agg(
        *[array(avg(x), stddev_pop(x)) for x in log_features]
    ).first()
    scaled_features = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_features, feature_stats)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    clustered = with_cluster(features_df, num_segments)
    return clustered.select("customer_id", *_FEATURES, col("cluster").alias("segment"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments for targeted marketing."""
    return segment_customers(read_table(spark, data_dir, "invoice_lines"))
