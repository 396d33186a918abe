"""Generated data: sizes, ranges, valid keys and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators import normalize as nz
from shelfwise.operators import synthetic
from shelfwise.plans.queries import Sources
from tests.conftest import sf_dir

AS_OF = dt.date(2024, 6, 30)


def test_products_and_customers(spark):
    products = synthetic.generate_products(spark, 50, seed=1)
    customers = synthetic.generate_customers(spark, 500, seed=1, as_of=AS_OF)
    p = products.agg(F.count("*"), F.min("price"), F.max("price"), F.countDistinct("category")).first()
    assert p[0] == 50 and p[1] >= 10 and p[2] <= 500 and p[3] <= len(synthetic.DEFAULT_CATEGORIES)
    c = customers.agg(F.count("*"), F.min("signup_date"), F.max("signup_date"), F.countDistinct("city")).first()
    assert c[0] == 500 and c[1] >= AS_OF - dt.timedelta(days=364) and c[2] <= AS_OF and c[3] <= 6


def test_purchases_follow_their_inputs(spark):
    products = synthetic.generate_products(spark, 50, seed=1)
    customers = synthetic.generate_customers(spark, 500, seed=1, as_of=AS_OF)
    purchases = synthetic.generate_purchases(customers, products, n=10_000, seed=3, as_of=AS_OF)
    stats = purchases.agg(
        F.count("*"), F.countDistinct("purchase_id"), F.min("purchase_date"), F.max("purchase_date"), F.min("quantity"), F.max("quantity")
    ).first()
    assert stats[0] == stats[1] == 10_000
    assert stats[2] >= AS_OF - dt.timedelta(days=179) and stats[3] <= AS_OF
    assert (stats[4], stats[5]) == (1, 5)
    joined = purchases.join(products, "product_id")
    assert joined.count() == 10_000
    assert joined.filter(F.col("unit_price") != F.col("price")).count() == 0
    assert purchases.join(customers, "customer_id", "left_anti").count() == 0
    # Roughly uniform: every product drawn, none far from 200 draws.
    counts = [r[1] for r in purchases.groupBy("product_id").count().collect()]
    assert len(counts) == 50 and min(counts) > 120 and max(counts) < 280


def test_same_rows_whatever_the_partitioning(spark, data_root):
    src = Sources(spark, sf_dir(data_root, "sf0.001"))
    a = synthetic.generate_purchases(src.customers, src.products, n=2000, seed=5, as_of=AS_OF)
    b = synthetic.generate_purchases(src.customers.repartition(7), src.products.repartition(3), n=2000, seed=5, as_of=AS_OF)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.join(nz.normalize_customers(src.raw["customers"]), "customer_id", "left_anti").count() == 0
