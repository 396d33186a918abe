"""Checks on the raw and derived tables: shapes, dirt and orphans.

These jobs look at the log before or after loading: how many rows are
copies, how many name unknown customers or products, how many arrived after
their purchase date. Joins against the register are sort-merge joins on
``customer_id``; adaptive execution splits the partition of a customer that
holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import utc_day
from shelfwise.functions.joins import join_bounded
from shelfwise.functions.stash import stash
from shelfwise.operators.normalize import TYPED_SOURCES_SQL, normalize_purchases


def table_summary(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: name, stored row count (copies included) and column names in order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("columns"),
        )
        for name, df in tables.items()
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint, columns array<string>")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


TABLE_SUMMARY_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count,
       ['customer_id', 'name', 'email', 'city', 'signup_date'] AS columns FROM customers
UNION ALL
SELECT 'products', count(*), ['product_id', 'product_name', 'category', 'price'] FROM products
UNION ALL
SELECT 'purchases', count(*),
       ['purchase_id', 'customer_id', 'product_id', 'purchase_date', 'quantity', 'unit_price', 'recorded_at'] FROM purchases
UNION ALL
SELECT 'segment_assignments', count(*), ['customer_id', 'segment'] FROM segment_assignments
"""
"""Row count and columns of the four source tables."""


def warehouse_diagnostics(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """One row of shape checks: buyers, bought products, matrix cells and the top product.

    All figures come from one stored table of purchase counts per customer and
    product, so the log is aggregated once. Guest purchases count towards the top
    product only; its ties go to the lower id.
    """
    pairs = stash(purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n")), "bought-pairs")
    cells = pairs.filter(F.col("customer_id").isNotNull()).agg(
        F.count_distinct("customer_id").alias("buyers"),
        F.count_distinct("product_id").alias("bought_products"),
        F.count(F.lit(1)).alias("matrix_cells"),
    )
    counts = pairs.groupBy("product_id").agg(F.sum("n").alias("n")).join(products.select("product_id"), "product_id")
    top = counts.agg(F.min(F.struct((-F.col("n")).alias("less"), "product_id")).alias("top"))
    return cells.select(
        "*",
        top.select("top.product_id").scalar().alias("top_product_id"),
        (-top.select("top.less").scalar()).alias("top_purchase_count"),
    )


WAREHOUSE_DIAGNOSTICS_SQL = TYPED_SOURCES_SQL + """
, buyers AS (SELECT * FROM typed_purchases WHERE customer_id IS NOT NULL)
, top AS (
    SELECT p.product_id, count(*) AS n
    FROM typed_purchases u JOIN typed_products p ON u.product_id = p.product_id
    GROUP BY p.product_id ORDER BY n DESC, p.product_id LIMIT 1
)
SELECT (SELECT count(DISTINCT customer_id) FROM buyers) AS buyers,
       (SELECT count(DISTINCT product_id) FROM buyers) AS bought_products,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, product_id FROM buyers)) AS matrix_cells,
       (SELECT product_id FROM top) AS top_product_id,
       (SELECT n FROM top) AS top_purchase_count
"""
"""Shape checks after a warehouse build."""


def unknown_ids(purchases: DataFrame, register: DataFrame, key: str) -> DataFrame:
    """Distinct non-null ``key`` values of ``purchases`` absent from ``register``.

    The purchase side is reduced to distinct ids before the anti join, so a
    hot id is one row, not a hot partition.
    """
    used = purchases.select(key).filter(F.col(key).isNotNull()).distinct()
    return used.join(register.select(key), key, "left_anti")


def _flag_orphans(purchases: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Typed purchases with ``_unknown_customer`` and ``_unknown_product`` flags.

    Unknown ids are found first (few, by nature) and joined back with a
    broadcast after a size check, so purchases are never shuffled by customer.
    """
    bad_customers = unknown_ids(purchases, customers, "customer_id").withColumn("_unknown_customer", F.lit(True))
    bad_products = unknown_ids(purchases, products, "product_id").withColumn("_unknown_product", F.lit(True))
    flagged = join_bounded(purchases, bad_customers, "customer_id", "left")
    flagged = join_bounded(flagged, bad_products, "product_id", "left")
    return flagged.withColumn("_unknown_customer", F.coalesce("_unknown_customer", F.lit(False))).withColumn(
        "_unknown_product", F.coalesce("_unknown_product", F.lit(False))
    )


QUALITY_CHECKS = ("rows", "purchases", "repeated_copies", "null_customer", "unknown_customer", "unknown_product", "null_unit_price", "late")
"""Names of the purchase-log checks, in report order."""


def purchase_quality_report(raw_purchases: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of stored rows, purchases, copies, guest, orphan, unpriced and late purchases.

    ``late`` means the UTC date of ``recorded_at`` is after ``purchase_date``.
    Every check is listed, with 0 when nothing matches. The log is
    de-duplicated and aggregated once, per (customer, product) with the
    counts every check needs, and stored; orphan counts then join
    per-customer and per-product sums with the register and catalog, so no
    join sees more than one row per id.
    """
    typed = normalize_purchases(raw_purchases)
    stored_rows = raw_purchases.select(F.count(F.lit(1))).scalar()
    pairs = stash(
        typed.groupBy("customer_id", "product_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("unit_price").isNull()).alias("n_unpriced"),
            F.count_if(utc_day("recorded_at") > F.unix_date("purchase_date")).alias("n_late"),
        ),
        "quality_pairs",
    )
    per_customer = pairs.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.sum("n").alias("n"))
    unknown_customer = per_customer.join(customers.select("customer_id"), "customer_id", "left_anti").select(F.sum("n")).scalar()
    per_product = pairs.groupBy("product_id").agg(F.sum("n").alias("n"))
    unknown_product = per_product.join(products.select("product_id"), "product_id", "left_anti").select(F.sum("n")).scalar()
    counts = pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("n"))), F.lit(0)).alias("null_customer"),
        F.coalesce(F.sum("n_unpriced"), F.lit(0)).alias("null_unit_price"),
        F.coalesce(F.sum("n_late"), F.lit(0)).alias("late"),
    ).select(
        stored_rows.alias("rows"),
        "purchases",
        (stored_rows - F.col("purchases")).alias("repeated_copies"),
        "null_customer",
        F.coalesce(unknown_customer, F.lit(0)).alias("unknown_customer"),
        F.coalesce(unknown_product, F.lit(0)).alias("unknown_product"),
        "null_unit_price",
        "late",
    )
    return counts.unpivot([], list(QUALITY_CHECKS), "check", "row_count").select("check", F.col("row_count").cast("bigint"))


PURCHASE_QUALITY_REPORT_SQL = TYPED_SOURCES_SQL + """
, flagged AS (
    SELECT u.*,
           u.customer_id IS NOT NULL AND u.customer_id NOT IN (SELECT customer_id FROM typed_customers) AS unknown_customer,
           u.product_id NOT IN (SELECT product_id FROM typed_products) AS unknown_product
    FROM typed_purchases u
), counts AS (
    SELECT (SELECT count(*) FROM purchases) AS rows, count(*) AS purchases,
           count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
           count(*) FILTER (WHERE unknown_customer) AS unknown_customer,
           count(*) FILTER (WHERE unknown_product) AS unknown_product,
           count(*) FILTER (WHERE unit_price IS NULL) AS null_unit_price,
           count(*) FILTER (WHERE epoch_us(recorded_at) // 86400000000 > (purchase_date - DATE '1970-01-01')) AS late
    FROM flagged
)
SELECT 'rows' AS "check", CAST(rows AS BIGINT) AS row_count FROM counts
UNION ALL SELECT 'purchases', purchases FROM counts
UNION ALL SELECT 'repeated_copies', rows - purchases FROM counts
UNION ALL SELECT 'null_customer', null_customer FROM counts
UNION ALL SELECT 'unknown_customer', unknown_customer FROM counts
UNION ALL SELECT 'unknown_product', unknown_product FROM counts
UNION ALL SELECT 'null_unit_price', null_unit_price FROM counts
UNION ALL SELECT 'late', late FROM counts
"""
"""Counts of copies, guest, orphan, unpriced and late purchases."""


def orphan_purchases(purchases: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases whose product, or non-null customer, is unknown, with the reason.

    A guest purchase (null customer) alone is not an orphan. Rows are judged one
    by one, so copies may be removed from the result instead of the whole log.
    """
    flagged = _flag_orphans(purchases, customers, products).filter(F.col("_unknown_customer") | F.col("_unknown_product"))
    reason = (
        F.when(F.col("_unknown_customer") & F.col("_unknown_product"), "unknown_both")
        .when(F.col("_unknown_product"), "unknown_product")
        .otherwise("unknown_customer")
    )
    return flagged.select(
        "purchase_id", "customer_id", "product_id", "purchase_date", "quantity", "unit_price", "recorded_at", reason.alias("reason")
    )


def clean_purchases(purchases: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases that are not orphans (guest purchases included)."""
    flagged = _flag_orphans(purchases, customers, products).filter(~F.col("_unknown_customer") & ~F.col("_unknown_product"))
    return flagged.select("purchase_id", "customer_id", "product_id", "purchase_date", "quantity", "unit_price", "recorded_at")


ORPHAN_PURCHASES_SQL = TYPED_SOURCES_SQL + """
, flagged AS (
    SELECT u.*,
           u.customer_id IS NOT NULL AND u.customer_id NOT IN (SELECT customer_id FROM typed_customers) AS uc,
           u.product_id NOT IN (SELECT product_id FROM typed_products) AS up
    FROM typed_purchases u
)
SELECT purchase_id, customer_id, product_id, purchase_date, quantity, unit_price, recorded_at,
       CASE WHEN uc AND up THEN 'unknown_both' WHEN up THEN 'unknown_product' ELSE 'unknown_customer' END AS reason
FROM flagged WHERE uc OR up
"""
"""Orphan purchases with the reason."""

CLEAN_PURCHASES_SQL = TYPED_SOURCES_SQL + """
SELECT * FROM typed_purchases u
WHERE u.product_id IN (SELECT product_id FROM typed_products)
AND (u.customer_id IS NULL OR u.customer_id IN (SELECT customer_id FROM typed_customers))
"""
"""Purchases that are not orphans, guest purchases included."""
