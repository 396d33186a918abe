"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from shelfwise.operators import customers as cust
from shelfwise.operators import recommend as rec
from shelfwise.operators import cohorts, next_purchase, warehouse
from shelfwise.plans.queries import Sources, sales_cube
from tests.conftest import assert_same_rows, sf_dir, spark_frame


@pytest.fixture(scope="module")
def src(spark, data_root):
    return Sources(spark, sf_dir(data_root, "sf0.001"))


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommendations_form_no_customer_catalog_product(src):
    plan = _plan(rec.recommend(src.customers, src.segments, src.products, src.purchases))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert operator not in plan, operator


def test_recommendations_deal_customers_over_as_many_tasks_as_their_number_needs(src, monkeypatch):
    def recommended():
        return rec.recommend(src.customers, src.segments, src.products, src.purchases)

    expected = spark_frame(recommended())
    pairs = src.purchases.select("customer_id", "product_id").distinct().count()
    monkeypatch.setattr(rec, "ROWS_PER_PARTITION", 100)
    monkeypatch.setattr(rec, "FEW_TARGETS", 0)
    spread = recommended()
    tasks = (5 * src.customers.count() + pairs) // 100 + 1
    by_customer = [line for line in _shuffles(spread) if "hashpartitioning(customer_id" in line]
    assert by_customer and all(f", {tasks})" in line for line in by_customer)
    assert_same_rows(spark_frame(spread), expected)


def _shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.split("\n") if "Exchange" in line and "Broadcast" not in line]


def test_sales_cube_repeats_no_purchases(spark, data_root):
    assert "Expand" not in _plan(sales_cube(spark, sf_dir(data_root, "sf0.001")))


def test_snapshots_shuffle_purchases_before_repeating_them(src):
    shuffles = _shuffles(cohorts.customer_snapshots(src.purchases))
    assert shuffles and not any("snapshot_date" in line and "product_id" in line for line in shuffles)


def test_latest_purchases_limited_before_shuffle(src):
    plan = cust.purchase_history(src.purchases, src.products)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(src):
    df = warehouse.customer_purchase_counts(src.purchases)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "purchases.parquet" in line][0]
    assert "ReadSchema: struct<purchase_id:bigint,customer_id:bigint>" in scan


def test_name_lookups_filter_before_removing_copies(src):
    profiles = cust.customer_lookup_by_name(src.customers, src.raw["purchases"], "Ana")
    plan = profiles._jdf.queryExecution().optimizedPlan().toString()
    copies_removed = plan.index("Aggregate [purchase_id")
    assert copies_removed < plan.index("LeftSemi")


def test_customer_activity_is_not_shuffled_once_for_every_cut(src):
    shuffles = _shuffles(next_purchase.activity(src.customers, src.purchases, [0, 30, 60], 30))
    assert shuffles and not any("back" in line for line in shuffles)
