"""The master table on made-up rows, and the clusters on the customer tables."""

import numpy as np
import pytest

from tablewise.plans import master
from tablewise.sources.tables import BIKE_BUYER_SCHEMA, CUSTOMER_FILE_SCHEMA, MONTH_SPEND_SCHEMA


def customers(spark, *rows):
    return spark.createDataFrame([tuple(row.get(name) for name in CUSTOMER_FILE_SCHEMA.names) for row in rows], CUSTOMER_FILE_SCHEMA)


def test_rows_of_a_customer_are_merged(spark):
    # Made-up customers: 1 agrees with itself, 2 does not, 3 has no labels, 9 is not in the customer file.
    shoppers = customers(spark, {"customer_id": 1, "city": "Lund"}, {"customer_id": 1, "suffix": ""}, {"customer_id": 2, "city": "Umeå"},
                         {"customer_id": 2, "city": "umeå", "total_children": 0}, {"customer_id": 3})
    spend = spark.createDataFrame([(1, 5.0), (1, float("nan")), (2, None), (9, 1.0)], MONTH_SPEND_SCHEMA)
    buyers = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (2, 1)], BIKE_BUYER_SCHEMA)
    once = master.merge_customers(shoppers, spend, buyers)
    rows = {r.customer_id: r for r in once.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert (rows[1].city, rows[1].suffix, rows[1].ave_month_spend, rows[1].bike_buyer, rows[1].conflicts) == ("Lund", "", 5.0, 1, [])
    assert (rows[2].city, rows[2].total_children, rows[2].ave_month_spend, rows[2].bike_buyer) == (None, 0, None, None)
    assert rows[2].conflicts == ["bike_buyer", "city"]
    assert rows[3].conflicts == [] and rows[3].bike_buyer is None
    twice = master.merge_customers(*[df.union(df) for df in (shoppers, spend, buyers)])
    assert sorted(twice.collect()) == sorted(once.collect())


def test_clusters_separate_customers(spark, data_root, tmp_path):
    out = f"{tmp_path}/out"
    found = {r.customer_id: r.cluster for r in master.run_customer_clusters(spark, f"{data_root}/sf0.1", out).collect()}
    rows = spark.read.parquet(f"{out}/customers").toPandas()
    features = rows[master.CLUSTER_FEATURES].astype(float)
    assert (rows.cluster.isna() == features.isna().any(axis=1)).all()
    assert len(found) == len(rows) == spark.read.parquet(f"{out}/master").count()
    rows, features = rows[rows.cluster.notna()], features[rows.cluster.notna()]
    z = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    cluster = rows.cluster.to_numpy().astype(int)
    assert sorted(set(cluster)) == [1, 2, 3, 4, 5]
    centres = np.stack([z[cluster == c].mean(axis=0) for c in range(1, 6)])
    distance = ((z[:, None] - centres) ** 2).sum(axis=2)
    assert distance[np.arange(len(z)), cluster - 1].sum() <= 0.51 * (z ** 2).sum()
    assert (distance.argmin(axis=1) + 1 != cluster).mean() <= 0.01
    profiles = spark.read.parquet(f"{out}/profiles").toPandas().set_index("cluster")
    assert profiles.n_customers.to_dict() == {c: int((cluster == c).sum()) for c in range(1, 6)}
    assert profiles.buyer_share[1] == pytest.approx(rows[cluster == 1].bike_buyer.mean())


def test_customers_without_features_have_no_cluster(spark, tmp_path):
    for name, schema in (("shoppers", CUSTOMER_FILE_SCHEMA), ("month_spend", MONTH_SPEND_SCHEMA), ("bike_buyer", BIKE_BUYER_SCHEMA)):
        rows = customers(spark, {"customer_id": 1}) if name == "shoppers" else spark.createDataFrame([], schema)
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in master.run_customer_clusters(spark, str(tmp_path), f"{tmp_path}/out").collect()] == [(1, None)]
