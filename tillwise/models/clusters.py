"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.customers.segments import compute_lifetime_values
from tillwise.functions.times import utc_day
from tillwise.parallel import run_in_parallel
from tillwise.sales.orders import read_completed_orders
from tillwise.sources.scratch import materialize_with_metrics
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLUSTER_MODEL = "customer_cluster_model"
CLUSTER_CENTRES = "customer_cluster_centres"

RFM_COLUMNS = ["recency_days", "frequency", "spend"]

# A single initialisation can waste a whole cluster on one outlier, so keep the best of several runs.
_NUM_INITS = 3

# A standard deviation below this is floating-point noise from a constant feature.
_MIN_STDDEV = 1e-12


def compute_rfm(completed_orders: DataFrame) -> DataFrame:
    """Compute RFM metrics per buyer with a dated order. Recency is in days before the shop's latest order."""
    last_day = F.unix_date(utc_day("last_purchase_date"))
    lifetime_values, metrics = materialize_with_metrics(
        compute_lifetime_values(completed_orders.dropna(subset=["order_time"])),
        day=F.max(last_day),
    )
    return lifetime_values.select(
        "user_id",
        (F.lit(metrics["day"] or 0) - last_day).alias("recency_days"),
        F.col("total_purchases").alias("frequency"),
        F.col("total_spent").cast("double").alias("spend"),
    )


def _standardised_features(buyers: DataFrame) -> Column:
    """Build the standardised RFM vector. The log transform keeps a few huge accounts from dominating the clusters."""
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    stats = buyers.agg(
        *[F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features]
    ).first()
    scaled = [
        (value - mean) / std if std > _MIN_STDDEV else F.lit(0.0)
        for value, (mean, std) in zip(log_features, stats)
    ]
    return array_to_vector(F.array(*scaled))


def cluster_buyers(
    warehouse: Warehouse, buyers: DataFrame, clusters: int, seed: int
) -> DataFrame:
    """Assign each buyer a ``cluster``, and save the model with a profile of every cluster."""
    if buyers.isEmpty():
        return buyers.withColumn("cluster", F.lit(0))
    features_df = buyers.withColumn("features", _standardised_features(buyers))
    kmeans = KMeans(k=clusters, maxIter=100, tol=0.005, predictionCol="cluster")
    fit_tasks = [
        partial(kmeans.fit, features_df, {kmeans.seed: seed + run})
        for run in range(_NUM_INITS)
    ]
    model = min(
        run_in_parallel(warehouse.spark, *fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    if model.summary.numIter >= kmeans.getMaxIter():
        log.warning(
            "The clusters had not converged after %d iterations", kmeans.getMaxIter()
        )
    warehouse.write_model(CLUSTER_MODEL, model)

    assignments = model.transform(features_df).drop("features")
    centres = F.lit([centre.tolist() for centre in model.clusterCenters()])
    profiles = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"),
        *[F.avg(name).alias(f"mean_{name}") for name in RFM_COLUMNS],
    )
    warehouse.write(
        CLUSTER_CENTRES, profiles.withColumn("centre", F.get(centres, "cluster"))
    )
    return assignments


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Segment customers by clustering, since fixed percentile thresholds would separate similar buyers.

    Returns every buyer with a dated order, with their RFM metrics and cluster.
    """
    buyers = compute_rfm(read_completed_orders(spark, data_dir))
    return cluster_buyers(Warehouse(spark, output_dir), buyers, clusters, seed)
