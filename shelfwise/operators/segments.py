"""Profiles of customer segments taken from a segment table.

A segment table maps ``customer_id`` to an integer ``segment``; it may come
from :mod:`shelfwise.operators.segmentation` or from an earlier run. Members
of a segment are registered customers holding that non-null label (see
:func:`shelfwise.operators.normalize.segment_members`). There are few
segments and many customers, so per-segment figures are attached back to
customers with a broadcast of the per-segment table after checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.joins import join_bounded
from shelfwise.functions.stash import stash
from shelfwise.functions.ranking import top_n_per_group
from shelfwise.operators.customers import _PROFILES_SQL, customer_profiles
from shelfwise.operators.normalize import TYPED_SOURCES_SQL
from shelfwise.operators.warehouse import customer_spend


def _segment_stats(members: DataFrame, spend: DataFrame) -> DataFrame:
    joined = members.join(spend, "customer_id", "left")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.when(F.count("total_spend") > 0, F.sum("total_spend").cast("double") / F.count("total_spend")).alias("mean_spend"),
    )


def segment_profiles(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Members and mean spend per segment; the mean covers members with a purchase."""
    return _segment_stats(members, customer_spend(purchases)).select(
        F.col("segment").cast("int").alias("segment"), "customer_count", "mean_spend"
    )


SEGMENT_PROFILES_SQL = TYPED_SOURCES_SQL + """
, spend AS (
    SELECT customer_id, CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS total_spend
    FROM typed_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(s.segment AS INTEGER) AS segment, count(*) AS customer_count,
       CASE WHEN count(p.total_spend) > 0 THEN CAST(sum(p.total_spend) AS DOUBLE) / count(p.total_spend) END AS mean_spend
FROM typed_segments s LEFT JOIN spend p ON s.customer_id = p.customer_id
GROUP BY s.segment
"""
"""Size and mean spend of each segment."""


def segment_top_cities(members: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most common non-null cities among each segment's members.

    Ties go to the city first in code-point order.
    """
    located = members.join(customers.select("customer_id", "city"), "customer_id").filter(F.col("city").isNotNull())
    counts = located.groupBy("segment", "city").agg(F.count(F.lit(1)).alias("customer_count"))
    top = top_n_per_group(counts, ["segment"], [F.desc("customer_count"), F.asc("city")], n)
    return top.select(F.col("segment").cast("int").alias("segment"), F.col("rank").cast("int").alias("rank"), "city", "customer_count")


SEGMENT_TOP_CITIES_SQL = TYPED_SOURCES_SQL + """
SELECT segment, rank, city, customer_count FROM (
    SELECT CAST(s.segment AS INTEGER) AS segment, c.city, count(*) AS customer_count,
           CAST(row_number() OVER (PARTITION BY s.segment ORDER BY count(*) DESC, c.city) AS INTEGER) AS rank
    FROM typed_segments s JOIN typed_customers c ON s.customer_id = c.customer_id
    WHERE c.city IS NOT NULL
    GROUP BY s.segment, c.city
) WHERE rank <= 3
"""
"""Three most common cities per segment."""


def customer_overview(customers: DataFrame, purchases: DataFrame, members: DataFrame | None) -> DataFrame:
    """Profile of every customer with segment, segment size and segment mean spend.

    Customers without a segment get nulls for the three segment columns. The
    profiles are stored once and feed both the per-segment figures and the
    rows, so the purchase log is aggregated once.
    """
    profiles = stash(customer_profiles(customers, purchases), "profiles")
    if members is None:
        return profiles.select(
            "*",
            F.lit(None).cast("int").alias("segment"),
            F.lit(None).cast("bigint").alias("segment_size"),
            F.lit(None).cast("double").alias("segment_mean_spend"),
        )
    labelled = profiles.join(members, "customer_id", "left")
    stats = _segment_stats(
        members, profiles.filter(F.col("purchase_count") > 0).select("customer_id", "total_spend")
    ).select("segment", F.col("customer_count").alias("segment_size"), F.col("mean_spend").alias("segment_mean_spend"))
    return join_bounded(labelled, stats, "segment", "left").select(
        "customer_id",
        "name",
        "email",
        "city",
        "total_spend",
        "purchase_count",
        F.col("segment").cast("int").alias("segment"),
        "segment_size",
        "segment_mean_spend",
    )


CUSTOMER_OVERVIEW_SQL = TYPED_SOURCES_SQL + _PROFILES_SQL + """
, stats AS (
    SELECT s.segment, count(*) AS segment_size,
           CASE WHEN count(a.total_spend) > 0 THEN CAST(sum(a.total_spend) AS DOUBLE) / count(a.total_spend) END AS segment_mean_spend
    FROM typed_segments s LEFT JOIN activity a ON s.customer_id = a.customer_id
    GROUP BY s.segment
)
SELECT p.customer_id, p.name, p.email, p.city, p.total_spend, p.purchase_count,
       CAST(s.segment AS INTEGER) AS segment, st.segment_size, st.segment_mean_spend
FROM profiles p LEFT JOIN typed_segments s ON p.customer_id = s.customer_id
LEFT JOIN stats st ON s.segment = st.segment
"""
"""Every customer's profile with segment figures."""
