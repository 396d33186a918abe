"""Per-customer views, computed for every customer at once.

Each view covers all customers (or a set of target customers chosen by exact
name), so a dashboard or export reads one precomputed table instead of
issuing queries per customer. Name lookups compare names exactly: case,
spaces and Unicode composition matter, and every namesake is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import line_total
from shelfwise.functions.ranking import top_n_per_group
from shelfwise.operators.normalize import TYPED_SOURCES_SQL, normalize_purchases
from shelfwise.operators.warehouse import buyer_purchases, customer_activity
from shelfwise.schemas import TOTAL


def customers_named(customers: DataFrame, name_query: str) -> DataFrame:
    """Customers whose name equals ``name_query`` exactly."""
    return customers.filter(F.col("name") == F.lit(name_query))


def purchases_of(targets: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Typed purchases of a few customers.

    The stored log is cut down to the targets before copies are removed, so the
    rest of it is read but never shuffled.
    """
    return normalize_purchases(raw_purchases.join(targets.select("customer_id"), "customer_id", "left_semi"))


def customer_profiles(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Contact details, total spend and purchase count of every registered customer.

    Customers without purchases get 0 for both; purchases by unknown ids add
    no row.
    """
    activity = customer_activity(purchases)
    return customers.select("customer_id", "name", "email", "city").join(activity, "customer_id", "left").select(
        "customer_id",
        "name",
        "email",
        "city",
        F.coalesce("total_spend", F.lit(0).cast(TOTAL)).cast(TOTAL).alias("total_spend"),
        F.coalesce("purchase_count", F.lit(0)).cast("bigint").alias("purchase_count"),
    )


def customer_lookup_by_name(customers: DataFrame, raw_purchases: DataFrame, name_query: str) -> DataFrame:
    """Profiles of every customer named exactly ``name_query``, from the log as stored."""
    targets = customers_named(customers, name_query)
    return customer_profiles(targets, purchases_of(targets, raw_purchases))


_PROFILES_SQL = """
, activity AS (
    SELECT customer_id, CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS total_spend,
           count(*) AS purchase_count
    FROM typed_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
), profiles AS (
    SELECT c.customer_id, c.name, c.email, c.city,
           CAST(coalesce(a.total_spend, 0) AS DECIMAL(38,2)) AS total_spend,
           CAST(coalesce(a.purchase_count, 0) AS BIGINT) AS purchase_count
    FROM typed_customers c LEFT JOIN activity a ON c.customer_id = a.customer_id
)
"""

_MOST_COMMON_NAME_SQL = "(SELECT name FROM customers GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)"

CUSTOMER_PROFILES_SQL = TYPED_SOURCES_SQL + _PROFILES_SQL + "SELECT * FROM profiles"
"""Profile of every registered customer."""

CUSTOMER_LOOKUP_BY_NAME_SQL = TYPED_SOURCES_SQL + _PROFILES_SQL + f"SELECT * FROM profiles WHERE name = {_MOST_COMMON_NAME_SQL}"
"""Profiles of the customers sharing the most common name."""


def purchase_history(purchases: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """Each buying customer's ``n`` latest purchases (date, then purchase id, descending).

    The limit is applied per map task before the shuffle on ``customer_id``
    and product attributes are joined to the ``n`` kept rows only.
    """
    latest = top_n_per_group(buyer_purchases(purchases), ["customer_id"], [F.desc("purchase_date"), F.desc("purchase_id")], n)
    catalog = products.select("product_id", "product_name", "category")
    return latest.join(catalog, "product_id", "left").select(
        "customer_id",
        F.col("rank").cast("int").alias("rank"),
        "purchase_id",
        "purchase_date",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "unit_price",
        line_total().alias("line_total"),
    )


def purchase_history_for_name(customers: DataFrame, products: DataFrame, raw_purchases: DataFrame, name_query: str, n: int = 20) -> DataFrame:
    """:func:`purchase_history` of the customers named exactly ``name_query``, from the log as stored."""
    return purchase_history(purchases_of(customers_named(customers, name_query), raw_purchases), products, n)


_HISTORY_SQL = """
, history AS (
    SELECT u.customer_id,
           CAST(row_number() OVER (PARTITION BY u.customer_id ORDER BY u.purchase_date DESC, u.purchase_id DESC) AS INTEGER) AS rank,
           u.purchase_id, u.purchase_date, u.product_id, p.product_name, p.category, u.quantity, u.unit_price,
           CAST(u.quantity * u.unit_price AS DECIMAL(38,2)) AS line_total
    FROM typed_purchases u LEFT JOIN typed_products p ON u.product_id = p.product_id
    WHERE u.customer_id IS NOT NULL
)
"""

PURCHASE_HISTORY_SQL = TYPED_SOURCES_SQL + _HISTORY_SQL + "SELECT * FROM history WHERE rank <= 20"
"""Twenty latest purchases of each buying customer."""

PURCHASE_HISTORY_FOR_NAME_SQL = TYPED_SOURCES_SQL + _HISTORY_SQL + f"""
SELECT * FROM history WHERE rank <= 20
AND customer_id IN (SELECT customer_id FROM typed_customers WHERE name = {_MOST_COMMON_NAME_SQL})
"""
"""Twenty latest purchases of the customers sharing the most common name."""


def unpurchased_products(targets: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every (target, catalog product) pair the target never bought.

    The result is targets x catalog minus bought pairs, which is the size of
    the answer itself; the planner broadcasts whichever side its size
    statistics show to be smaller (normally the catalog) and streams the
    other.
    """
    target_ids = targets.select("customer_id")
    bought = purchases.join(target_ids, "customer_id", "left_semi").select("customer_id", "product_id").distinct()
    candidates = target_ids.crossJoin(products.select("product_id"))
    return candidates.join(bought, ["customer_id", "product_id"], "left_anti").select("customer_id", "product_id")


def unpurchased_products_by_name(customers: DataFrame, products: DataFrame, raw_purchases: DataFrame, name_query: str) -> DataFrame:
    """Catalog products never bought by the customers named exactly ``name_query``.

    Copies in the log do not change what was bought, so it is used as stored.
    """
    return unpurchased_products(customers_named(customers, name_query), products, raw_purchases)


UNPURCHASED_PRODUCTS_BY_NAME_SQL = TYPED_SOURCES_SQL + f"""
SELECT c.customer_id, p.product_id
FROM typed_customers c, typed_products p
WHERE c.name = {_MOST_COMMON_NAME_SQL}
AND NOT EXISTS (SELECT 1 FROM typed_purchases u WHERE u.customer_id = c.customer_id AND u.product_id = p.product_id)
"""
"""Unbought catalog products of the customers sharing the most common name."""
