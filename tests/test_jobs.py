"""Jobs that write: warehouse build, report suite, CSV export, segmentation."""

from __future__ import annotations

import glob
import os
import tempfile

from shelfwise.operators import normalize as nz
from shelfwise.operators import recommend as rec
from shelfwise.plans import jobs
from tests.conftest import assert_same_rows, spark_frame
from tests.fixture import CUSTOMERS, PRODUCTS, PURCHASES, Fixture


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="shelfwise-job-test-")


def test_build_warehouse_writes_eight_tables_and_reruns_the_same(spark):
    fx = Fixture(spark, purchases=PURCHASES + [PURCHASES[0]])
    target = _fresh()
    first = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse(spark, fx.raw, target).collect()}
    assert first == {
        "customers": 5,
        "products": 6,
        "customer_product_matrix": 9,
        "customer_spend": 4,
        "customer_purchase_counts": 4,
        "customer_top_products": 8,
        "enriched_purchases": 10,
        "product_popularity": 5,
    }
    stored = spark.read.parquet(os.path.join(target, "enriched_purchases.parquet"))
    assert "index" not in stored.columns
    again = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse(spark, fx.raw, target).collect()}
    assert again == first


def test_build_warehouse_without_purchases(spark):
    fx = Fixture(spark, purchases=[])
    counts = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse(spark, fx.raw, _fresh()).collect()}
    assert counts["customers"] == 5 and counts["products"] == 6
    assert all(counts[name] == 0 for name in counts if name not in ("customers", "products"))


def test_export_round_trip_keeps_awkward_text(spark):
    # Product names made up for the test: commas, quotes, line breaks, edge spaces, empty text.
    awkward = [
        (0, 'Lamp, "deluxe"', "Home", 49.99),
        (1, " Ball ", "Sports", 50.00),
        (2, "Novel\nsecond line", "Books", 149.99),
        (3, "", "Home", 150.00),
        (4, "Lamp", None, 20.00),
        (5, "Kite", "Toys", None),
    ]
    fx = Fixture(spark, products=awkward)
    folder = _fresh()
    path, back = jobs.recommendation_export(spark, fx.raw, fx.members, folder, stamp="20240131_235959")
    assert path.endswith("recommendations_20240131_235959")
    parts = glob.glob(os.path.join(path, "part-*"))
    assert parts and all(open(p, encoding="utf-8").readline().startswith("customer_id,rank,product_id") for p in parts)
    assert any('" Ball "' in open(p, encoding="utf-8").read() for p in parts)
    expected = rec.recommend(fx.customers, fx.members, fx.products, fx.purchases)
    assert_same_rows(spark_frame(back), spark_frame(expected))


def test_fresh_segments_feed_recommendations(spark):
    fx = Fixture(spark)
    recs = jobs.recommend_with_fresh_segments(spark, fx.raw, _fresh(), k=2, n_init=2)
    rows = recs.collect()
    bought = {(p[1], p[2]) for p in PURCHASES}
    assert not any((r["customer_id"], r["product_id"]) in bought for r in rows)
    per_customer = {}
    for r in rows:
        per_customer.setdefault(r["customer_id"], []).append(r)
    for cid, items in per_customer.items():
        assert sorted(r["rank"] for r in items) == list(range(1, len(items) + 1))
        assert len({r["method"] for r in items}) == 1
        assert len({r["product_id"] for r in items}) == len(items) <= 5
    assert per_customer[5][0]["method"] == "global"


def test_missing_segment_table_means_global_only(spark, tmp_path):
    fx = Fixture(spark, segments=None)
    members = spark.createDataFrame([], "customer_id bigint, segment int")
    got = rec.recommend(fx.customers, members, fx.products, fx.purchases)
    assert {r["method"] for r in got.collect()} == {"global"}
    assert nz.normalize_customers(fx.raw_customers).count() == len(CUSTOMERS)
    assert len(PRODUCTS) == 6


def test_read_warehouse_skips_missing_tables(spark):
    from shelfwise.sources.tables import read_warehouse

    fx = Fixture(spark)
    target = _fresh()
    jobs.build_warehouse(spark, fx.raw, target)
    tables = read_warehouse(spark, target, ["customer_spend", "customer_segments"])
    assert list(tables) == ["customer_spend"]
    assert tables["customer_spend"].count() == 4


def test_sql_over_warehouse_with_parameters(spark):
    from shelfwise.plans.sql import run_sql, warehouse_views

    fx = Fixture(spark)
    query = "SELECT customer_id, total_spend FROM customer_spend WHERE total_spend > :floor"
    got = run_sql(spark, warehouse_views(fx.raw), query, {"floor": 500}).collect()
    assert sorted(r["customer_id"] for r in got) == [2, 3]


def test_wide_matrix_zero_fills(spark):
    from shelfwise.operators import warehouse

    fx = Fixture(spark)
    wide = warehouse.customer_product_matrix_wide(warehouse.customer_product_matrix(fx.purchases), [0, 3, 5])
    rows = {r["customer_id"]: (r["0"], r["3"], r["5"]) for r in wide.collect()}
    assert rows == {1: (2.5, 0.0, 0.0), 2: (1.0, 1.0, 0.0), 3: (0.0, 5.0, 0.0), 4: (0.0, 1.0, 0.0)}
