"""Tables stored as one file or as a folder of part files give the same results."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest

from shelfwise.operators import approx, warehouse
from shelfwise.plans import queries, streaming_jobs
from shelfwise.session import ensure_checkpoint_dir


@pytest.fixture(scope="module")
def folder_form(spark, data_root, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("parts"))
    for name in ("customers", "products", "segment_assignments"):
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), target)
    spark.read.parquet(os.path.join(data_root, "sf0.001", "purchases.parquet")).repartition(5).write.parquet(f"{target}/purchases.parquet")
    return target


@pytest.mark.parametrize("name", ["customer_spend", "product_popularity", "customer_purchase_counts"])
def test_streams_read_a_folder_of_part_files(spark, folder_form, name):
    streamed = getattr(streaming_jobs, f"streaming_{name}")(spark, folder_form)
    batch = getattr(queries, name)(spark, folder_form)
    assert sorted(streamed.collect()) == sorted(batch.select(*streamed.columns).collect())


def test_wide_matrix_keeps_every_buyer(spark):
    matrix = spark.createDataFrame([(1, 7, 2.0), (2, 8, 3.0)], "customer_id long, product_id long, mean_quantity double")
    assert sorted(map(tuple, warehouse.customer_product_matrix_wide(matrix, [7]).collect())) == [(1, 2.0), (2, 0.0)]


def test_pairs_with_exact_ties_are_found(spark):
    bought = [(c, p, f"{c}{p}") for c in range(3) for p in range(4)]
    purchases = spark.createDataFrame([(int(i), c, p) for c, p, i in bought], "purchase_id long, customer_id long, product_id long")
    products = spark.createDataFrame([(p,) for p in range(4)], "product_id long")
    assert approx.approx_co_purchased_pairs(purchases, products, n=10).count() == 6


def test_a_cluster_needs_shared_storage():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(Session())
