"""Warehouse versions: published whole, readable side by side, and compared."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from shelfwise.plans import jobs
from shelfwise.sources import versions
from shelfwise.sources.export import export_csv
from tests.fixture import Fixture


def test_readers_see_whole_versions_and_can_go_back(spark, tmp_path):
    base = str(tmp_path)
    with pytest.raises(ValueError):
        versions.read_version(spark, base, ["customers"])
    fx = Fixture(spark)
    first, counts = jobs.publish_warehouse(spark, fx.raw, base)
    assert {r.table_name for r in counts.collect()} == set(jobs.WAREHOUSE_TABLES)
    # a build that stops after its first tables is not published
    _, folder = versions.new_version(base)
    fx.customers.limit(1).write.parquet(f"{folder}/customers.parquet")
    assert versions.current_version(spark, base) == first
    second, _ = jobs.publish_warehouse(spark, {**fx.raw, "purchases": fx.raw["purchases"].limit(0)}, base)
    assert versions.read_version(spark, base, ["enriched_purchases"])["enriched_purchases"].count() == 0
    assert versions.read_version(spark, base, ["enriched_purchases"], first)["enriched_purchases"].count() > 0
    versions.publish(spark, base, first)
    assert versions.current_version(spark, base) == first
    assert [r.version for r in versions.published(spark, base).orderBy("entry").collect()] == [first, second, first]


def test_changes_between_versions(spark):
    before = spark.createDataFrame([(1, "a", None), (2, None, 1), (3, "c", 3), (4, "d", 4)], "id long, name string, n int")
    after = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "c", None), (5, "e", 5)], "id long, name string, n int")
    assert tuple(versions.changed_rows(before, after, ["id"]).first()) == (4, 4, 2)


def test_comparison_covers_all_tables(spark, data_root, tmp_path):
    from shelfwise.plans.queries import Sources

    raw = Sources(spark, os.path.join(data_root, "sf0.001")).raw
    rows = {r.table_name: r for r in jobs.warehouse_versions(spark, raw, str(tmp_path)).collect()}
    purchases = raw["purchases"].dropDuplicates(["purchase_id"])
    known = purchases.filter("unix_seconds(recorded_at) < 1780272000").count()
    assert datetime.fromtimestamp(1780272000, timezone.utc) == jobs.SNAPSHOT_CUTOFF
    assert tuple(rows["enriched_purchases"])[1:] == (known, purchases.count(), 0)
    assert rows["customers"].changed == rows["products"].changed == 0
    assert set(rows) == set(jobs.WAREHOUSE_TABLES) and rows["customer_spend"].changed > 0


def test_both_versions_come_from_one_reading_of_the_log(spark, tmp_path):
    fx = Fixture(spark)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    purchases = fx.raw["purchases"].mapInArrow(counted, fx.raw["purchases"].schema)
    jobs.warehouse_versions(spark, {**fx.raw, "purchases": purchases}, str(tmp_path)).collect()
    assert read.value == fx.raw["purchases"].count()


def test_an_empty_export_has_its_header(spark, tmp_path):
    path = export_csv(spark.createDataFrame([], "id long, name string"), str(tmp_path), "none")
    assert [r.value for r in spark.read.text(path).collect()] == ["id,name"]
