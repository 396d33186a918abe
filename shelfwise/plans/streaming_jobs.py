"""Streaming jobs over a folder of source tables.

Each function reads ``data_dir/purchases.parquet`` as a stream (static
customers, products and segment table beside it), processes everything
available, and returns the stored result table. Progress and stored tables
live in one folder per job and input, so calling a job again resumes where
the last call stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.queries import Sources, job_folder, stored_segment_model
from shelfwise.streaming import incremental as inc


def _base(spark: SparkSession, data_dir: str, name: str) -> str:
    return job_folder(spark, data_dir, f"streaming_{name}")


def _run(spark: SparkSession, data_dir: str, name: str, *mergers) -> int | None:
    return inc.run_incremental(spark, inc.purchase_stream(spark, data_dir), _base(spark, data_dir, name), inc.combine(*mergers))


def streaming_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per product kept current from the stream, with attributes."""
    src = Sources(spark, data_dir)
    merger = inc.ProductCounts(spark, _base(spark, data_dir, "product_popularity"))
    return merger.result(_run(spark, data_dir, "product_popularity", merger), src.products)


def streaming_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend per customer kept current from the stream."""
    merger = inc.CustomerSpend(spark, _base(spark, data_dir, "customer_spend"))
    return merger.result(_run(spark, data_dir, "customer_spend", merger))


def streaming_customer_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase count per customer kept current from the stream."""
    merger = inc.CustomerCounts(spark, _base(spark, data_dir, "customer_purchase_counts"))
    return merger.result(_run(spark, data_dir, "customer_purchase_counts", merger))


def streaming_customer_product_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quantity per customer and product kept current from the stream."""
    merger = inc.ProductMatrix(spark, _base(spark, data_dir, "customer_product_matrix"))
    return merger.result(_run(spark, data_dir, "customer_product_matrix", merger))


def streaming_customer_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's three most bought products kept current from the stream."""
    merger = inc.TopProducts(spark, _base(spark, data_dir, "customer_top_products"))
    return merger.result(_run(spark, data_dir, "customer_top_products", merger))


def streaming_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's twenty latest purchases kept current from the stream."""
    src = Sources(spark, data_dir)
    merger = inc.PurchaseHistory(spark, _base(spark, data_dir, "purchase_history"), src.products)
    return merger.result(_run(spark, data_dir, "purchase_history", merger))


def streaming_segment_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ranking within each segment kept current from the stream."""
    src = Sources(spark, data_dir)
    merger = inc.SegmentRanking(spark, _base(spark, data_dir, "segment_product_ranking"), src.segments, src.products)
    return merger.result(_run(spark, data_dir, "segment_product_ranking", merger))


def streaming_co_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-purchase scores of catalog pairs kept current from the stream."""
    src = Sources(spark, data_dir)
    merger = inc.CoPurchaseScores(spark, _base(spark, data_dir, "co_purchase_scores"), src.products)
    return merger.result(_run(spark, data_dir, "co_purchase_scores", merger))


def streaming_apply_segment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers' segments from the stored segmentation model, kept current from the stream."""
    model = stored_segment_model(spark, data_dir)
    merger = inc.SegmentLabels(spark, _base(spark, data_dir, "apply_segment_model"), model.scaler, model.centers)
    return merger.result(_run(spark, data_dir, "apply_segment_model", merger))


def streaming_purchase_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, duplicate-free clean purchases landed from the stream; orphans quarantined."""
    src = Sources(spark, data_dir)
    merger = inc.PurchaseIngest(spark, _base(spark, data_dir, "purchase_ingest"), src.customers, src.products)
    return merger.result(_run(spark, data_dir, "purchase_ingest", merger))


def streaming_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five warehouse aggregates kept current from the stream; returns customer spend.

    The stored tables (customer totals, per-pair totals, product counts and
    customers' top products) live under this job's folder.
    """
    base = _base(spark, data_dir, "warehouse_refresh")
    merger = inc.WarehouseAggregates(spark, base)
    return merger.customer_spend(_run(spark, data_dir, "warehouse_refresh", merger))
