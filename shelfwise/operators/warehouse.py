"""Warehouse tables derived from the typed, de-duplicated purchase log.

Every function here takes purchases as produced by
:func:`shelfwise.operators.normalize.normalize_purchases` (one row per
purchase) and returns one warehouse table. Per-customer aggregates are
partial-aggregated on the map side before the shuffle on ``customer_id``, so a
customer holding a large share of the log sends one partial row per task, not
its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import line_total
from shelfwise.functions.ranking import top_n_per_group
from shelfwise.operators.normalize import TYPED_SOURCES_SQL
from shelfwise.schemas import TOTAL


def buyer_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases that carry a customer id (guest checkouts removed)."""
    return purchases.filter(F.col("customer_id").isNotNull())


def customer_product_matrix(purchases: DataFrame) -> DataFrame:
    """Mean quantity per (customer, product) pair with a purchase, in long form.

    Pairs without a purchase have no row and stand for 0. Ids unknown to the
    register or catalog are kept.
    """
    return bought_products(purchases).drop("times_bought")


def bought_products(purchases: DataFrame) -> DataFrame:
    """``mean_quantity`` and ``times_bought`` per (customer, product) for buying customers."""
    return (
        buyer_purchases(purchases)
        .groupBy("customer_id", "product_id")
        .agg(F.avg(F.col("quantity").cast("double")).alias("mean_quantity"), F.count(F.lit(1)).alias("times_bought"))
    )


def customer_product_matrix_wide(matrix: DataFrame, items: Sequence[int]) -> DataFrame:
    """The long matrix pivoted to one column per product in ``items``, zero-filled.

    ``items`` is required: a pivot that discovers its own values would need one
    column per catalog product. Column names are the product ids as text.
    A buyer of none of ``items`` has a row of zeros.
    """
    items = [int(i) for i in items]
    cells = [F.coalesce(F.max(F.when(F.col("product_id") == i, F.col("mean_quantity"))), F.lit(0.0)).alias(str(i)) for i in items]
    return matrix.groupBy("customer_id").agg(*cells) if cells else matrix.select("customer_id").distinct()


def enriched_purchases(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Every purchase with ``line_total`` and the product's name, category and price.

    Purchases of unknown products keep their row with null attributes.
    """
    catalog = products.select("product_id", "product_name", "category", "price")
    return purchases.withColumn("line_total", line_total()).join(catalog, "product_id", "left").select(
        "purchase_id",
        "customer_id",
        "product_id",
        "purchase_date",
        "quantity",
        "unit_price",
        "recorded_at",
        "line_total",
        "product_name",
        "category",
        "price",
    )


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Exact total of ``quantity * unit_price`` per buying customer; null prices add nothing."""
    return (
        buyer_purchases(purchases)
        .groupBy("customer_id")
        .agg(F.coalesce(F.sum(line_total()), F.lit(0).cast(TOTAL)).cast(TOTAL).alias("total_spend"))
    )


def customer_purchase_counts(purchases: DataFrame) -> DataFrame:
    """Number of purchases per buying customer (quantity plays no part)."""
    return buyer_purchases(purchases).groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchase_count"))


def customer_activity(purchases: DataFrame) -> DataFrame:
    """Spend and purchase count per buying customer in one aggregation."""
    return (
        buyer_purchases(purchases)
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum(line_total()), F.lit(0).cast(TOTAL)).cast(TOTAL).alias("total_spend"),
            F.count(F.lit(1)).alias("purchase_count"),
        )
    )


def pair_counts(purchases: DataFrame) -> DataFrame:
    """``times_bought``: purchases per (customer, product) for buying customers."""
    return buyer_purchases(purchases).groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("times_bought"))


def customer_top_products(purchases: DataFrame, n: int = 3) -> DataFrame:
    """Each customer's ``n`` most bought products; ties go to the lower product id."""
    return most_bought(pair_counts(purchases), n)


def most_bought(pairs: DataFrame, n: int = 3) -> DataFrame:
    """:func:`customer_top_products` from ``times_bought`` per customer and product."""
    ranked = top_n_per_group(pairs, ["customer_id"], [F.desc("times_bought"), F.asc("product_id")], n)
    return ranked.select("customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "times_bought")


def product_counts(purchases: DataFrame) -> DataFrame:
    """Purchases per product over all purchases, guest checkouts included."""
    return purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("purchase_count"))


def product_popularity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases per sold product with catalog attributes (null for unknown products)."""
    catalog = products.select("product_id", "product_name", "category", "price")
    return product_counts(purchases).join(catalog, "product_id", "left").select(
        "product_id", "purchase_count", "product_name", "category", "price"
    )


CUSTOMER_PRODUCT_MATRIX_SQL = TYPED_SOURCES_SQL + """
SELECT customer_id, product_id, avg(CAST(quantity AS DOUBLE)) AS mean_quantity
FROM typed_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id, product_id
"""
"""Mean quantity per customer and product."""

ENRICHED_PURCHASES_SQL = TYPED_SOURCES_SQL + """
SELECT u.purchase_id, u.customer_id, u.product_id, u.purchase_date, u.quantity, u.unit_price, u.recorded_at,
       CAST(u.quantity * u.unit_price AS DECIMAL(38,2)) AS line_total, p.product_name, p.category, p.price
FROM typed_purchases u LEFT JOIN typed_products p ON u.product_id = p.product_id
"""
"""Purchases with line total and product attributes."""

CUSTOMER_SPEND_SQL = TYPED_SOURCES_SQL + """
SELECT customer_id, CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS total_spend
FROM typed_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
"""Total spend per buying customer."""

CUSTOMER_PURCHASE_COUNTS_SQL = TYPED_SOURCES_SQL + """
SELECT customer_id, count(*) AS purchase_count
FROM typed_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
"""Purchase count per buying customer."""

CUSTOMER_TOP_PRODUCTS_SQL = TYPED_SOURCES_SQL + """
SELECT customer_id, rank, product_id, times_bought FROM (
    SELECT customer_id, product_id, count(*) AS times_bought,
           CAST(row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank
    FROM typed_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id, product_id
) WHERE rank <= 3
"""
"""Each customer's three most bought products."""

PRODUCT_POPULARITY_SQL = TYPED_SOURCES_SQL + """
SELECT c.product_id, c.purchase_count, p.product_name, p.category, p.price
FROM (SELECT product_id, count(*) AS purchase_count FROM typed_purchases GROUP BY product_id) c
LEFT JOIN typed_products p ON c.product_id = p.product_id
"""
"""Purchase count per sold product with attributes."""
