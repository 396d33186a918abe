"""Ad-hoc Spark SQL over the warehouse tables, registered as views by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import normalize as nz
from shelfwise.operators import warehouse


def warehouse_views(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight warehouse tables derived lazily from raw source tables."""
    customers = nz.normalize_customers(raw["customers"])
    products = nz.normalize_products(raw["products"])
    purchases = nz.normalize_purchases(raw["purchases"])
    return {
        "customers": customers,
        "products": products,
        "customer_product_matrix": warehouse.customer_product_matrix(purchases),
        "customer_spend": warehouse.customer_spend(purchases),
        "customer_purchase_counts": warehouse.customer_purchase_counts(purchases),
        "customer_top_products": warehouse.customer_top_products(purchases),
        "enriched_purchases": warehouse.enriched_purchases(purchases, products),
        "product_popularity": warehouse.product_popularity(purchases, products),
    }


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], query: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Register ``tables`` as temporary views and run ``query`` (Spark SQL, named ``:param`` args)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args) if args else None)
