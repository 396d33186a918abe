"""Customer behaviour over time: retention, scores, snapshots, reminders, and sales at every level."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import MICROS_PER_DAY, line_total
from shelfwise.functions.ranking import running_total
from shelfwise.functions.stash import stash
from shelfwise.operators.normalize import TYPED_SOURCES_SQL
from shelfwise.operators.warehouse import buyer_purchases, customer_activity
from shelfwise.schemas import TOTAL


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month return in every later month, and their spend.

    Every month up to the latest purchase has a row, also those without
    activity. Purchases are summed per customer and month first, so what is
    shuffled by customer does not depend on how often anyone bought.
    """
    bought = buyer_purchases(purchases)
    monthly = bought.groupBy("customer_id", F.trunc("purchase_date", "month").alias("month")).agg(F.sum(line_total()).alias("spend"))
    dated = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (_month_number(F.col("month")) - _month_number(F.col("cohort_month"))).alias("months_since")
    active = dated.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spend").alias("revenue"))
    last = bought.agg(F.max("purchase_date").alias("last"))
    months = F.sequence(F.lit(0), _month_number(F.col("last")) - _month_number(F.col("cohort_month")))
    grid = (
        active.filter("months_since = 0")
        .select("cohort_month", F.col("active_customers").alias("cohort_size"))
        .join(F.broadcast(last))
        .select("cohort_month", "cohort_size", F.explode(months).alias("months_since"))
    )
    returned = F.coalesce("active_customers", F.lit(0))
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        returned.cast("bigint").alias("active_customers"),
        (returned / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast(TOTAL).alias("revenue"),
    )


COHORT_RETENTION_SQL = TYPED_SOURCES_SQL + """
, bought AS (
    SELECT customer_id, date_trunc('month', purchase_date)::DATE AS month, quantity * unit_price AS spend
    FROM typed_purchases WHERE customer_id IS NOT NULL
), firsts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id)
, sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
, grid AS (
    SELECT cohort_month, cohort_size, unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM bought)) + 1)) AS months_since
    FROM sizes
), active AS (
    SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
           count(DISTINCT b.customer_id) AS active_customers, sum(spend) AS revenue
    FROM bought b JOIN firsts f ON b.customer_id = f.customer_id GROUP BY ALL
)
SELECT g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, g.cohort_size,
       coalesce(a.active_customers, 0) AS active_customers, coalesce(a.active_customers, 0) / g.cohort_size AS retention,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM grid g LEFT JOIN active a ON g.cohort_month = a.cohort_month AND g.months_since = a.months_since
"""
"""Retention and revenue per cohort and month."""


def customer_rfm(purchases: DataFrame) -> DataFrame:
    """Every buyer scored 1 to 5 on recency, number of purchases and spend.

    Recency counts from the latest purchase of all, guests included. A score is 1
    plus the fifths of all buyers that are strictly worse. So it depends on four
    values only, which are found from the number of buyers of each distinct value;
    the buyers themselves are never sorted. Equal values get equal scores, so a score
    may have no buyers.
    """
    latest = purchases.agg(F.max("purchase_date").alias("_latest"))
    recent = buyer_purchases(purchases).groupBy("customer_id").agg(F.max("purchase_date").alias("_last"))
    buyers = (
        customer_activity(purchases)
        .join(recent, "customer_id")
        .join(F.broadcast(latest))
        .select("customer_id", F.date_diff("_latest", "_last").alias("recency_days"), "purchase_count", "total_spend")
    )
    buyers = stash(buyers, "buyers")
    n = buyers.count()
    # each measure as a number that rises with the buyer's worth
    worth = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("purchase_count"), "spend_score": F.col("total_spend")}
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("measure"), value.cast(TOTAL).alias("value")) for i, value in enumerate(worth.values())]))
    values = buyers.select(each.alias("m")).groupBy("m.measure", "m.value").agg(F.count(F.lit(1)).alias("n"))
    summed = running_total(values, ["measure", "value"], "n")
    reached = 5 * (F.col("total") - F.col("measure") * n)  # the measures before have n buyers each
    limits = [F.min(F.when((F.col("measure") == i) & (reached >= fifth * n), F.col("value"))) for i in range(len(worth)) for fifth in range(1, 5)]
    found = list(summed.agg(*limits).first())
    scores = []
    for i, (name, value) in enumerate(worth.items()):
        above = [F.when(value > F.lit(limit).cast(TOTAL), 1).otherwise(0) for limit in found[4 * i : 4 * i + 4]]
        scores.append((1 + above[0] + above[1] + above[2] + above[3]).cast("int").alias(name))
    return buyers.select("customer_id", "recency_days", "purchase_count", "total_spend", *scores)


CUSTOMER_RFM_SQL = TYPED_SOURCES_SQL + """
, buyers AS (
    SELECT customer_id, CAST((SELECT max(purchase_date) FROM typed_purchases) - max(purchase_date) AS INTEGER) AS recency_days,
           count(*) AS purchase_count, CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS total_spend
    FROM typed_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchase_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM buyers
"""
"""Recency, frequency and spend scores of every buyer."""


FIRST_DAYS = tuple(date(2026, month, 1) for month in range(2, 8))

PRODUCT_PARTS = 4
"""Tasks that share the purchases of one customer in :func:`customer_snapshots`."""


def customer_snapshots(purchases: DataFrame, snapshot_dates: Sequence[date] = FIRST_DAYS) -> DataFrame:
    """Each buyer's figures at past dates, from the purchases recorded before them.

    A purchase counts from the first snapshot after 00:00 UTC of which it was already
    recorded, whenever it was made; so later records never change a snapshot. A product
    counts with its first recorded purchase. Purchases are repeated for each date after
    they are shuffled; a customer's are dealt to a few tasks, so none gets them all.
    """
    days = F.array(*[F.lit(d) for d in snapshot_dates])
    known = F.filter(days, lambda day: F.unix_micros("recorded_at") < F.unix_date(day).cast("bigint") * MICROS_PER_DAY)
    bought = buyer_purchases(purchases).filter(F.size(known) > 0).withColumn("_part", F.pmod(F.xxhash64("product_id"), F.lit(PRODUCT_PARTS)))
    dealt = bought.select("customer_id", "_part", "product_id", "purchase_date", "recorded_at", line_total().alias("spend")).repartition("customer_id", "_part")
    place = F.row_number().over(Window.partitionBy("customer_id", "_part", "product_id").orderBy("recorded_at"))
    seen = dealt.withColumn("_new_product", place == 1).withColumn("snapshot_date", F.explode(known))
    recent = F.col("purchase_date").between(F.date_sub("snapshot_date", 30), F.date_sub("snapshot_date", 1))
    return seen.groupBy("snapshot_date", "customer_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.count_if("_new_product").alias("product_count"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(TOTAL).alias("total_spend"),
        F.max("purchase_date").alias("last_purchase_date"),
        F.count_if(recent).alias("recent_count"),
    )


CUSTOMER_SNAPSHOTS_SQL = TYPED_SOURCES_SQL + """
, days AS (SELECT unnest(generate_series(DATE '2026-02-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS snapshot_date)
SELECT snapshot_date, customer_id, count(*) AS purchase_count, count(DISTINCT product_id) AS product_count,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS total_spend, max(purchase_date) AS last_purchase_date,
       count(*) FILTER (purchase_date >= snapshot_date - 30 AND purchase_date < snapshot_date) AS recent_count
FROM typed_purchases p JOIN days d ON p.recorded_at < d.snapshot_date::TIMESTAMP
WHERE customer_id IS NOT NULL GROUP BY snapshot_date, customer_id
"""
"""Figures known about each buyer at the start of every month."""


def buy_again_reminders(customers: DataFrame, products: DataFrame, purchases: DataFrame, min_dates: int = 3, days_ahead: int = 30) -> DataFrame:
    """Products that customers buy regularly and whose next purchase falls due soon.

    A product bought on ``min_dates`` days or more is due again after the mean gap
    between them, rounded up. It is listed if that lies within ``days_ahead`` days
    after the latest purchase of all.
    """
    latest = purchases.agg(F.max("purchase_date").alias("_latest"))
    dates = buyer_purchases(purchases).select("customer_id", "product_id", "purchase_date").distinct()
    regular = dates.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("date_count"), F.min("purchase_date").alias("_first"), F.max("purchase_date").alias("last_purchase_date")
    )
    gap = F.date_diff("last_purchase_date", "_first") / (F.col("date_count") - 1)
    due = regular.filter(F.col("date_count") >= min_dates).withColumn("usual_gap_days", gap)
    due = due.withColumn("due_date", F.date_add("last_purchase_date", F.ceil("usual_gap_days").cast("int")))
    soon = due.join(F.broadcast(latest)).filter(F.date_diff("due_date", "_latest").between(1, days_ahead))
    listed = soon.join(products.select("product_id"), "product_id", "left_semi").join(customers.select("customer_id"), "customer_id", "left_semi")
    return listed.select("customer_id", "product_id", "date_count", "last_purchase_date", "usual_gap_days", "due_date")


BUY_AGAIN_REMINDERS_SQL = TYPED_SOURCES_SQL + """
, regular AS (
    SELECT customer_id, product_id, count(DISTINCT purchase_date) AS date_count, max(purchase_date) AS last_purchase_date,
           (max(purchase_date) - min(purchase_date)) / (count(DISTINCT purchase_date) - 1) AS usual_gap_days
    FROM typed_purchases WHERE customer_id IN (SELECT customer_id FROM customers) AND product_id IN (SELECT product_id FROM products)
    GROUP BY customer_id, product_id HAVING count(DISTINCT purchase_date) >= 3
), due AS (SELECT *, last_purchase_date + CAST(ceil(usual_gap_days) AS INTEGER) AS due_date FROM regular)
SELECT * FROM due
WHERE due_date - (SELECT max(purchase_date) FROM typed_purchases) BETWEEN 1 AND 30
"""
"""Regular purchases that fall due within 30 days."""


LEVELS = {"month": "all_months", "category": "all_categories", "city": "all_cities"}
"""Columns of the sales cube, each with the flag that tells it is totalled."""


TOTALLED = tuple(product((False, True), repeat=len(LEVELS)))
"""Which of the columns are totalled at each of the eight levels."""


def _level(cell: Callable[[str], Column], totals: Sequence[bool]) -> Column:
    """Flags, month, category and city of ``cell`` at one level."""
    flags = [F.lit(total).alias(flag) for flag, total in zip(LEVELS.values(), totals)]
    return F.struct(*flags, *[F.when(F.lit(not total), cell(c)).alias(c) for c, total in zip(LEVELS, totals)])


def _at(totals: Sequence[bool]) -> Callable[[Column], Column]:
    return lambda cell: _level(cell.getField, totals)


def _distinct_per_level(sold: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct values of ``key`` at every level.

    The cells of each value are made distinct and gathered: a value has few, however
    many its purchases. Its levels then follow from its own row.
    """
    cells = sold.filter(F.col(key).isNotNull()).select(key, *LEVELS).distinct().repartition(key)
    gathered = cells.groupBy(key).agg(F.collect_list(F.struct(*LEVELS)).alias("_cells"))
    levels = [F.array_distinct(F.transform("_cells", _at(totals))) for totals in TOTALLED]
    found = gathered.select(F.explode(F.flatten(F.array(*levels))).alias("_level")).select("_level.*")
    return found.groupBy(*LEVELS.values(), *LEVELS).agg(F.count(F.lit(1)).alias(name))


def sales_cube(purchases: DataFrame, products: DataFrame, customers: DataFrame, baskets: DataFrame) -> DataFrame:
    """Purchases, orders, buyers and revenue by month, category and city, and for every total.

    A flag tells a totalled column (null) from an unknown category or city (null as
    well). Orders and buyers count once in each row, so totals can be lower than the
    sum of their parts. Only cells, not purchases, are repeated for the totals.
    """
    sold = (
        purchases.join(products.select("product_id", "category"), "product_id", "left")
        .join(customers.select("customer_id", "city"), "customer_id", "left")
        .join(baskets.select("purchase_id", "basket_id").distinct(), "purchase_id", "left")
        .select(F.trunc("purchase_date", "month").alias("month"), "category", "city", "customer_id", "basket_id", line_total().alias("spend"))
    )
    sold = stash(sold, "sold")
    cells = sold.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("purchase_count"), F.sum("spend").alias("revenue"))
    sales = cells.select(F.explode(F.array(*[_level(F.col, totals) for totals in TOTALLED])).alias("_level"), "purchase_count", "revenue").select("_level.*", "purchase_count", "revenue")
    counted = [_distinct_per_level(sold, "basket_id", "order_count"), _distinct_per_level(sold, "customer_id", "buyer_count")]
    for rows in counted:  # figures of one level and cell come together again in the sums below
        sales = sales.unionByName(rows, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("purchase_count", "order_count", "buyer_count")]
    return sales.groupBy(*LEVELS.values(), *LEVELS).agg(*counts, F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue"))


SALES_CUBE_SQL = TYPED_SOURCES_SQL + """
, sold AS (
    SELECT date_trunc('month', purchase_date)::DATE AS month, category, city, p.customer_id, basket_id, quantity * unit_price AS spend
    FROM typed_purchases p LEFT JOIN typed_products USING (product_id) LEFT JOIN typed_customers c ON p.customer_id = c.customer_id
    LEFT JOIN (SELECT DISTINCT purchase_id, basket_id FROM purchase_baskets) b ON p.purchase_id = b.purchase_id
)
SELECT grouping(month) = 1 AS all_months, grouping(category) = 1 AS all_categories, grouping(city) = 1 AS all_cities, month, category, city,
       count(*) AS purchase_count, count(DISTINCT basket_id) AS order_count, count(DISTINCT customer_id) AS buyer_count,
       CAST(coalesce(sum(spend), 0) AS DECIMAL(38,2)) AS revenue
FROM sold GROUP BY CUBE (month, category, city) HAVING count(*) > 0
"""
"""Sales at every level of month, category and city."""
