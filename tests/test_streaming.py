"""Incremental jobs over a purchase log split into several files.

The log of the smallest data folder is cut into four files in stored order,
with copies of early purchases appended to a later file. The stream is run
over the first two files, then again after the other two arrive (a restart
that resumes from the checkpoint). The stored results must equal the batch
operators over the whole log.
"""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from shelfwise.operators import recommend, warehouse
from shelfwise.plans import jobs
from shelfwise.streaming import incremental as inc
from shelfwise.streaming.store import LatestTable, SumTable, runs
from tests.conftest import assert_same_rows, spark_frame

KEY_VALUE = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])


def _write_parts(folder: str, table: pa.Table, parts: int) -> list[str]:
    size = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        piece = table.slice(i * size, size)
        if i == parts - 1:
            piece = pa.concat_tables([piece, table.slice(0, 25)])  # copies of early purchases arriving late
        paths.append(os.path.join(folder, f"purchases_{i:03d}.parquet"))
        pq.write_table(piece, paths[-1])
    return paths


def _check(actual, expected):
    assert_same_rows(spark_frame(actual), spark_frame(expected.select(*actual.columns)))


def test_replayed_batch_leaves_same_tables(spark):
    from tests.fixture import Fixture

    fx = Fixture(spark)
    base = tempfile.mkdtemp(prefix="shelfwise-replay-test-")
    counts = inc.CustomerCounts(spark, base)
    first, second = fx.purchases.filter("purchase_id <= 5"), fx.purchases.filter("purchase_id > 5")
    counts.merge(first, 0)
    counts.merge(second, 1)
    once = spark_frame(counts.result(1))
    counts.merge(second, 1)  # the same batch replayed after a stop
    assert_same_rows(spark_frame(counts.result(1)), once)
    assert_same_rows(once, spark_frame(warehouse.customer_purchase_counts(fx.purchases)))


def test_purchase_delivered_many_times_counts_once(spark):
    from datetime import datetime

    folder = tempfile.mkdtemp(prefix="shelfwise-copies-test-")
    base = tempfile.mkdtemp(prefix="shelfwise-copies-job-")
    row = {"purchase_id": 1, "customer_id": 7, "product_id": 3, "purchase_date": "2024-01-01", "quantity": 2, "unit_price": 10.0, "recorded_at": datetime(2024, 1, 1)}
    other = {**row, "purchase_id": 2, "product_id": 4}
    for i in range(3):
        rows = [row] * 400 + ([other] if i == 2 else [])
        table = pa.Table.from_pylist(rows, schema=pa.schema([
            ("purchase_id", pa.int64()), ("customer_id", pa.int64()), ("product_id", pa.int64()), ("purchase_date", pa.string()),
            ("quantity", pa.int64()), ("unit_price", pa.float64()), ("recorded_at", pa.timestamp("us", tz="UTC")),
        ]))
        pq.write_table(table, os.path.join(folder, f"purchases_{i:03d}.parquet"))
        time.sleep(0.05)
    counts = inc.CustomerCounts(spark, base)
    spend = inc.CustomerSpend(spark, base)
    stream = inc.purchase_stream(spark, folder, file_glob="purchases_*.parquet", max_files_per_trigger=1)
    last = inc.run_incremental(spark, stream, base, inc.combine(counts, spend))
    assert [tuple(r) for r in counts.result(last).collect()] == [(7, 2)]
    assert str(spend.result(last).first()["total_spend"]) == "40.00"


def test_runs_cover_all_batches_in_few_pieces():
    for fanout in (2, 3, 8):
        for batches in range(200):
            found = runs(batches, fanout)
            covered = [b for first, size in found for b in range(first, first + size)]
            assert covered == list(range(batches))
            sizes = [size for _, size in found]
            assert all(sizes.count(size) < fanout for size in sizes)


def test_stored_tables_after_many_batches(spark):
    """Merged runs, replays and earlier versions give what plain dictionaries give."""
    base = tempfile.mkdtemp(prefix="shelfwise-runs-test-")
    sums = SumTable(spark, f"{base}/sums", KEY_VALUE, ["k"], fanout=3)
    latest = LatestTable(spark, f"{base}/latest", KEY_VALUE, ["k"], fanout=3)
    totals, newest, history = {}, {}, []
    for batch in range(10):
        rows = [(k, 10 * batch + (k or 0)) for k in (batch % 4, 7, None)] if batch != 5 else []
        delta = spark.createDataFrame(rows, "k long, v long")
        for _ in range(2 if batch in (2, 8) else 1):  # batches 2 and 8 merge runs and are replayed
            sums.append(batch, delta)
            latest.append(batch, delta.filter("k is not null"))
        for k, v in rows:
            totals[k] = totals.get(k, 0) + v
            if k is not None:
                newest[k] = v
        history.append((dict(totals), dict(newest)))
    for batch in (0, 2, 7, 8, 9):
        assert {r.k: r.v for r in sums.at(batch).collect()} == history[batch][0]
        assert {r.k: r.v for r in latest.at(batch).collect()} == history[batch][1]
    chosen = spark.createDataFrame([(7,)], "k long")
    assert [tuple(r) for r in sums.at(9, only=chosen).collect()] == [(7, totals[7])]
    assert sums.at(None).count() == latest.at(-1).count() == 0


def test_small_batch_writes_only_its_own_sums(spark):
    base = tempfile.mkdtemp(prefix="shelfwise-small-batch-test-")
    table = SumTable(spark, base, KEY_VALUE, ["k"])
    table.append(0, spark.range(50_000).selectExpr("id as k", "id as v"))
    before = set(os.listdir(base))
    table.append(1, spark.createDataFrame([(3, 1)], "k long, v long"))
    added = set(os.listdir(base)) - before
    assert added == {"run-1-1"} and spark.read.parquet(os.path.join(base, "run-1-1")).count() == 1


def test_a_first_batch_looks_up_no_customers(spark, tmp_path):
    table = inc.ProductMatrix(spark, str(tmp_path))
    for batch, customers in enumerate([(1, 2), (2,)]):
        rows = spark.createDataFrame([(c, 10, 2) for c in customers], "customer_id long, product_id long, quantity long")
        table.merge(rows, batch)
        found = table.touched(batch, rows.select("customer_id"))
        assert sorted(r.customer_id for r in found.collect()) == list(customers)
        assert ("Join" in found._jdf.queryExecution().executedPlan().toString()) == (batch > 0)
