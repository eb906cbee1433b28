"""One row per customer, and clusters of similar customers.

Exports repeat customers and may contradict themselves.  The master table keeps
what a customer's rows agree on and names the columns in which they differ, so
that later jobs count and train on each customer once.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import features as fe
from tablewise.operators import models as mo
from tablewise.plans.customers import with_derived
from tablewise.session import new_output_dir
from tablewise.sources.tables import CUSTOMER_FILE_SCHEMA, read_table

KEY = "customer_id"
MASTER_COLUMNS = [*CUSTOMER_FILE_SCHEMA.names[1:], "ave_month_spend", "bike_buyer"]
CLUSTER_FEATURES = ["age", "log_income", "number_cars_owned", "number_children_at_home", "total_children"]
CLUSTERS, CLUSTER_SEED = 5, 42


def merge_customers(shoppers: DataFrame, spend: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row per customer of ``shoppers`` with both labels.

    A column holds the value that all rows of the customer share, missing ones
    aside, and NULL if there is none or if they differ; ``conflicts`` names the
    columns that differ.  NaN is a missing value.  The three tables are stacked
    and grouped once, so each row is shuffled a single time.
    """
    rows = shoppers.withColumn("_listed", F.lit(True)).unionByName(spend, allowMissingColumns=True) \
        .unionByName(buyers, allowMissingColumns=True).withColumn("ave_month_spend", F.nanvl("ave_month_spend", F.lit(None).cast("double")))
    merged = rows.groupBy(KEY).agg(F.max("_listed").alias("_listed"), *[
        F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in MASTER_COLUMNS]).where("_listed")
    differs = [F.when(F.col(c)["low"] != F.col(c)["high"], F.lit(c)) for c in sorted(MASTER_COLUMNS)]
    return merged.select(KEY, *[F.when(F.col(c)["low"] == F.col(c)["high"], F.col(c)["low"]).alias(c) for c in MASTER_COLUMNS],
                         F.array_compact(F.array(*differs)).alias("conflicts"))


def run_customer_master(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Job: write and return the master table."""
    merge_customers(*[read_table(spark, data_dir, name) for name in ("shoppers", "month_spend", "bike_buyer")]) \
        .write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_customer_master(spark, data_dir, new_output_dir(spark, "customer_master"))


# ---------------------------------------------------------------- clusters

def assign_clusters(spark: SparkSession, customers: DataFrame, model_dir: str) -> DataFrame:
    """Add ``cluster`` (from 1) to rows with the cluster features, by the
    clusters saved in ``model_dir``; NULL where a feature is missing."""
    return mo.nearest_cluster(customers, fe.load_spec(spark, f"{model_dir}/spec"), KMeansModel.load(f"{model_dir}/clusters"), "cluster")


def run_customer_clusters(spark: SparkSession, data_dir: str, output_dir: str, clusters: int = CLUSTERS) -> DataFrame:
    """Job: group customers by age, family, cars and income.

    Written are the master table, the fitted clusters (``model``), the cluster
    of each customer, and a profile of each cluster: size, mean features, mean
    spend and share of buyers.  Spend and purchases never shape the clusters.
    """
    customers = with_derived(run_customer_master(spark, data_dir, f"{output_dir}/master")) \
        .select(KEY, *CLUSTER_FEATURES, "ave_month_spend", "bike_buyer")
    complete = customers.dropna(subset=CLUSTER_FEATURES)
    if complete.isEmpty():
        assigned = customers.withColumn("cluster", F.lit(None).cast("int"))
    else:
        spec = fe.FeatureSpec([], {}, CLUSTER_FEATURES, *fe.fit_standardizer(complete, CLUSTER_FEATURES))
        fe.save_spec(spark, spec, f"{output_dir}/model/spec")
        mo.fit_clusters(complete, spec, clusters, CLUSTER_SEED).write().overwrite().save(f"{output_dir}/model/clusters")
        assigned = assign_clusters(spark, customers, f"{output_dir}/model")
    assigned.write.mode("overwrite").parquet(f"{output_dir}/customers")
    assigned = spark.read.parquet(f"{output_dir}/customers")
    assigned.where("cluster IS NOT NULL").groupBy("cluster").agg(
        F.count("*").alias("n_customers"), *[F.avg(c).alias(f"mean_{c}") for c in CLUSTER_FEATURES],
        F.avg("ave_month_spend").alias("mean_spend"), F.avg("bike_buyer").alias("buyer_share")) \
        .write.mode("overwrite").parquet(f"{output_dir}/profiles")
    return assigned.select(KEY, "cluster")


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_customer_clusters(spark, data_dir, new_output_dir(spark, "customer_clusters"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_MASTER_SQL = f"""
WITH labels AS (
  SELECT customer_id, ave_month_spend, NULL::INTEGER AS bike_buyer FROM month_spend WHERE NOT isnan(ave_month_spend)
  UNION ALL SELECT customer_id, NULL, bike_buyer FROM bike_buyer
), label_sets AS (
  SELECT customer_id, {", ".join(f"list(DISTINCT {c}) FILTER ({c} IS NOT NULL) AS {c}" for c in MASTER_COLUMNS[-2:])}
  FROM labels GROUP BY customer_id
), customer_sets AS (
  SELECT customer_id, {", ".join(f"list(DISTINCT {c}) FILTER ({c} IS NOT NULL) AS {c}" for c in MASTER_COLUMNS[:-2])}
  FROM shoppers GROUP BY customer_id
)
SELECT customer_id, {", ".join(f"CASE WHEN len({c}) = 1 THEN {c}[1] END AS {c}" for c in MASTER_COLUMNS)},
       list_filter([{", ".join(f"CASE WHEN len({c}) > 1 THEN '{c}' END" for c in sorted(MASTER_COLUMNS))}],
                   lambda name: name IS NOT NULL) AS conflicts
FROM customer_sets LEFT JOIN label_sets USING (customer_id)
"""
