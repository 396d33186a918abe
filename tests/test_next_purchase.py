"""Predictions of who buys again: figures by hand, held-out accuracy, and the stored model."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from shelfwise.operators import next_purchase
from shelfwise.plans import jobs, queries
from tests.conftest import sf_dir

LAST = date(2026, 6, 30)


def tables(spark, bought: dict[int | None, list[int]], registered: list[int]):
    """Customers, and purchases made the given numbers of days before the last day."""
    rows = [(c, 1, LAST - timedelta(days=d)) for c, ago in bought.items() for d in ago]
    return spark.createDataFrame([(c,) for c in registered], "customer_id long"), spark.createDataFrame(rows, "customer_id long, product_id long, purchase_date date")


def test_activity_by_hand(spark):
    customers, purchases = tables(spark, {1: [40, 40, 35, 3], 2: [29], 3: [100], None: [0], 9: [50]}, [1, 2, 3, 4])
    rows = next_purchase.activity(customers, purchases, [0, 30], 30).select("customer_id", "back", "since_last", "since_first", "total", "dates", "last_15", "last_30", "bought_next")
    assert sorted(map(tuple, rows.collect())) == [
        (1, 0, 3, 40, 4, 3, 1, 1, False), (1, 30, 5, 10, 3, 2, 3, 3, True), (2, 0, 29, 29, 1, 1, 0, 1, False), (3, 0, 100, 100, 1, 1, 0, 0, False), (3, 30, 70, 70, 1, 1, 0, 0, False)
    ]


def test_few_or_uniform_examples(spark):
    customers, purchases = tables(spark, {1: [0], 2: [1]}, [1, 2, 3])
    _, current = next_purchase.learn_and_predict(customers, purchases)
    assert sorted(map(tuple, current.collect())) == [(1, 0.5), (2, 0.5)]
    assert next_purchase.predict_and_prove(customers, purchases)[1].count() == 0
    customers, purchases = tables(spark, {c: [0, 40, 80] for c in range(8)}, list(range(8)))
    _, proof = next_purchase.predict_and_prove(customers, purchases)
    assert all(r.bought and 0.8 < r.probability < 1 for r in proof.collect())
    assert next_purchase.predict_and_prove(customers, purchases.limit(0))[1].count() == 0


def test_predictions_beat_the_share_of_buyers(spark, data_root, tmp_path):
    src = queries.Sources(spark, sf_dir(data_root, "sf0.01"))
    target = str(tmp_path)
    proof = jobs.next_purchase_job(src.customers, src.purchases, target)
    b = F.col("bought").cast("double")
    n, share, error = proof.agg(F.count_distinct("customer_id"), F.avg(b), F.avg((F.col("probability") - b) ** 2)).first()
    assert n == proof.count() and n >= 1000
    assert error <= 0.9 * share * (1 - share)
    # the stored weights give the stored predictions again
    weights = spark.read.parquet(f"{target}/next_purchase_model.parquet")
    again = next_purchase.activity(src.customers, src.purchases, [0], 30).select("customer_id", next_purchase.buy_probability(weights).alias("again"))
    stored = spark.read.parquet(f"{target}/next_purchase.parquet")
    assert stored.count() == again.count() == src.purchases.join(src.customers, "customer_id").select("customer_id").distinct().count()
    assert stored.join(again, "customer_id").filter(F.abs(F.col("probability") - F.col("again")) < 1e-12).count() == stored.count()
