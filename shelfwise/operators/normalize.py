"""Typing and de-duplication of the raw source tables.

The purchase log may deliver a purchase more than once; rows that share a
``purchase_id`` are identical copies and collapse to one. De-duplication
shuffles on ``purchase_id``, a uniformly spread key, so it is safe even when a
single customer holds a large share of the rows. Typing happens before the
shuffle so that every aggregation buffer is fixed-width (hash aggregation,
no sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import money, parse_date


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Customer register with ``signup_date`` parsed; text kept exactly as stored."""
    return customers.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "name",
        "email",
        "city",
        parse_date("signup_date").alias("signup_date"),
    )


def normalize_products(products: DataFrame) -> DataFrame:
    """Product catalog with ``price`` as ``decimal(18,2)``; text kept exactly as stored."""
    return products.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        "product_name",
        "category",
        money("price").alias("price"),
    )


def type_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase rows typed (date parsed, money exact) without removing copies."""
    return purchases.select(
        F.col("purchase_id").cast("bigint").alias("purchase_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        parse_date("purchase_date").alias("purchase_date"),
        F.col("quantity").cast("bigint").alias("quantity"),
        money("unit_price").alias("unit_price"),
        F.col("recorded_at"),
    )


def normalize_purchases(purchases: DataFrame) -> DataFrame:
    """Typed purchase log with one row per ``purchase_id``.

    Orphans (unknown customer or product) and guest purchases (null customer)
    are kept unchanged; they are handled by each consumer.
    """
    return type_purchases(purchases).dropDuplicates(["purchase_id"])


def segment_members(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """``(customer_id, segment)`` for registered customers with a non-null segment."""
    return (
        segments.filter(F.col("segment").isNotNull())
        .select(F.col("customer_id").cast("bigint").alias("customer_id"), F.col("segment").cast("int").alias("segment"))
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )


TYPED_SOURCES_SQL = """
WITH typed_customers AS (
    SELECT CAST(customer_id AS BIGINT) AS customer_id, name, email, city,
           CAST(signup_date AS DATE) AS signup_date
    FROM customers
), typed_products AS (
    SELECT CAST(product_id AS BIGINT) AS product_id, product_name, category,
           CAST(price AS DECIMAL(18,2)) AS price
    FROM products
), typed_purchases AS (
    SELECT DISTINCT CAST(purchase_id AS BIGINT) AS purchase_id, CAST(customer_id AS BIGINT) AS customer_id,
           CAST(product_id AS BIGINT) AS product_id, CAST(purchase_date AS DATE) AS purchase_date,
           CAST(quantity AS BIGINT) AS quantity, CAST(unit_price AS DECIMAL(18,2)) AS unit_price, recorded_at
    FROM purchases
), typed_segments AS (
    SELECT s.customer_id, s.segment
    FROM segment_assignments s
    WHERE s.segment IS NOT NULL AND s.customer_id IN (SELECT customer_id FROM customers)
)
"""
"""DuckDB preamble typing the raw tables (registered under their own names)
the same way the normalisation functions do; copies collapse by DISTINCT."""

NORMALIZE_CUSTOMERS_SQL = TYPED_SOURCES_SQL + "SELECT * FROM typed_customers"
"""Typed customer register."""

NORMALIZE_PRODUCTS_SQL = TYPED_SOURCES_SQL + "SELECT * FROM typed_products"
"""Typed product catalog."""

NORMALIZE_PURCHASES_SQL = TYPED_SOURCES_SQL + "SELECT * FROM typed_purchases"
"""Typed purchase log, one row per purchase_id."""
