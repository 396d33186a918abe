"""Product recommendations for every customer.

Two methods, as a dashboard would offer them one customer at a time:

* ``global``: the most purchased catalog products overall that the customer
  has never bought (unsold products qualify, at score 0);
* ``segment``: the products most purchased within the customer's segment that
  the customer has never bought (only products the segment bought qualify).

Both are computed for all customers in one plan without forming customers x
catalog. Products are ranked once per method (per segment for the segment
method). A customer who has bought ``d`` distinct ranked products finds the
first ``n`` unbought ones among ranks ``1..n + d``. So the ranks of what a
customer bought are gathered in one list, and only the first ``n`` ranks that
are missing from it are joined to the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.joins import join_bounded
from shelfwise.functions.ranking import global_rank, top_n_per_group
from shelfwise.functions.stash import stash
from shelfwise.operators.normalize import TYPED_SOURCES_SQL
from shelfwise.schemas import RECOMMENDATION_COLUMNS

GLOBAL = "global"
SEGMENT = "segment"

ROWS_PER_PARTITION = 250_000
"""Bought pairs and recommendations that a task holds, on average, however many customers there are."""
FEW_TARGETS = 10_000
"""Up to so many targets, the purchases of others are left out before any shuffle."""


def purchase_pairs(purchases: DataFrame) -> DataFrame:
    """Purchases per (customer, product), guest purchases as a null customer, stored once.

    Every figure the recommendations need (popularity, bought pairs, segment
    counts) derives from this table, which has one row per distinct pair
    instead of one per purchase; it is computed with a map-side combine and
    written to the checkpoint folder so the purchase log is read and
    de-duplicated once per run.
    """
    return stash(purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("times_bought")), "pairs")


def catalog_popularity(products: DataFrame, pairs: DataFrame) -> DataFrame:
    """Purchases of every catalog product over all purchases; 0 when never sold."""
    counts = pairs.groupBy("product_id").agg(F.sum("times_bought").alias("purchase_count"))
    return products.select("product_id").join(counts, "product_id", "left").select(
        "product_id", F.coalesce("purchase_count", F.lit(0)).cast("bigint").alias("popularity")
    )


def _global_ranking(products: DataFrame, pairs: DataFrame) -> DataFrame:
    ranked = global_rank(catalog_popularity(products, pairs), [F.desc("popularity"), F.asc("product_id")])
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), "product_id", "popularity")


def global_product_ranking(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """The whole catalog ranked 1..N by popularity, then lower product id."""
    counts = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("times_bought"))
    return _global_ranking(products, counts)


GLOBAL_PRODUCT_RANKING_SQL = TYPED_SOURCES_SQL + """
, pop AS (
    SELECT p.product_id, count(u.purchase_id) AS popularity
    FROM typed_products p LEFT JOIN typed_purchases u ON u.product_id = p.product_id
    GROUP BY p.product_id
)
SELECT row_number() OVER (ORDER BY popularity DESC, product_id) AS rank, product_id, popularity FROM pop
"""
"""Whole catalog ranked by purchases."""


def _bought(pairs: DataFrame, products: DataFrame) -> DataFrame:
    return pairs.filter(F.col("customer_id").isNotNull()).join(products.select("product_id"), "product_id", "left_semi")


def bought_catalog_pairs(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (customer, catalog product) pairs bought, with purchase counts."""
    return _bought(purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("times_bought")), products)


def _segment_ranking(members: DataFrame, products: DataFrame, pairs: DataFrame) -> DataFrame:
    seg_counts = (
        _bought(pairs, products)
        .join(members, "customer_id")
        .groupBy("segment", "product_id")
        .agg(F.sum("times_bought").cast("bigint").alias("seg_count"))
    )
    ranked = global_rank(seg_counts, [F.desc("seg_count"), F.asc("product_id")], group_cols=["segment"])
    return ranked.select(F.col("segment").cast("int").alias("segment"), F.col("rank").cast("int").alias("rank"), "product_id", "seg_count")


def segment_product_ranking(members: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Catalog products bought by each segment's members, ranked by purchases within the segment.

    Purchases are first reduced to one row per (customer, product) so that the
    join with the segment table sees at most one row per product for any
    customer, however many purchases that customer made.
    """
    return _segment_ranking(members, products, purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("times_bought")))


SEGMENT_PRODUCT_RANKING_SQL = TYPED_SOURCES_SQL + """
SELECT CAST(s.segment AS INTEGER) AS segment,
       CAST(row_number() OVER (PARTITION BY s.segment ORDER BY count(*) DESC, u.product_id) AS INTEGER) AS rank,
       u.product_id, count(*) AS seg_count
FROM typed_purchases u
JOIN typed_segments s ON u.customer_id = s.customer_id
JOIN typed_products p ON u.product_id = p.product_id
GROUP BY s.segment, u.product_id
"""
"""Catalog products ranked by purchases within each segment."""


def _spread(targets: DataFrame, pairs: DataFrame, n: int) -> tuple[int, bool]:
    """Partitions for customers with what they bought and get recommended, and whether the targets are few."""
    wanted = targets.count()
    few = wanted <= FEW_TARGETS
    return (n * wanted + (0 if few else pairs.count())) // ROWS_PER_PARTITION + 1, few


def _first_unbought(targets: DataFrame, ranking: DataFrame, bought: DataFrame, group_cols: list[str], n: int, spread: tuple[int, bool], method: str) -> DataFrame:
    """First ``n`` ranked products per target that the target has not bought.

    ``targets`` holds ``customer_id`` plus ``group_cols``; ``ranking`` holds
    ``group_cols``, ``rank``, ``product_id`` and ``score``. It is read from a
    stored ranking and broadcast after a size check. Customers and their bought
    products are dealt over as many partitions as their number needs, so a task's
    memory does not grow with the input.
    """
    partitions, few = spread
    if few:
        bought = bought.join(F.broadcast(targets.select("customer_id")), "customer_id", "left_semi")
    owned = targets.repartition(partitions, "customer_id").join(bought.select("customer_id", "product_id").repartition(partitions, "customer_id"), "customer_id", "left")
    narrow = ranking.select(*group_cols, F.col("rank").cast("int").alias("_candidate_rank"), "product_id", "score")
    ranked = join_bounded(owned, narrow.drop("score"), [*group_cols, "product_id"], "left", store=False)
    lists = ranked.groupBy("customer_id", *group_cols).agg(F.collect_list("_candidate_rank").alias("_owned"))  # nulls are not collected
    missing = F.slice(F.array_except(F.sequence(F.lit(1), F.size("_owned") + n), "_owned"), 1, n)
    candidates = join_bounded(lists.select("customer_id", *group_cols, F.explode(missing).alias("_candidate_rank")), narrow, [*group_cols, "_candidate_rank"], store=False)
    first = top_n_per_group(candidates, ["customer_id"], [F.asc("_candidate_rank")], n)
    return first.select("customer_id", F.col("rank").cast("int").alias("rank"), "product_id", F.col("score").cast("bigint").alias("score"), F.lit(method).alias("method"))


def _described(recommended: DataFrame, products: DataFrame) -> DataFrame:
    """Recommendations with the products' attributes."""
    attributes = products.select("product_id", "product_name", "category", "price")
    return join_bounded(recommended, attributes, "product_id", store=False).select(*RECOMMENDATION_COLUMNS)


def _popular(targets: DataFrame, products: DataFrame, pairs: DataFrame, n: int, spread: tuple[int, bool]) -> DataFrame:
    ranking = _global_ranking(products, pairs).withColumnRenamed("popularity", "score")
    return _first_unbought(targets.select("customer_id"), ranking, _bought(pairs, products), [], n, spread, GLOBAL)


def _by_segment(targets: DataFrame, members: DataFrame, products: DataFrame, pairs: DataFrame, n: int, spread: tuple[int, bool]) -> DataFrame:
    ranking = _segment_ranking(members, products, pairs).withColumnRenamed("seg_count", "score")
    segmented = targets.select("customer_id").join(members.select("customer_id", "segment"), "customer_id")
    return _first_unbought(segmented, ranking, _bought(pairs, products), ["segment"], n, spread, SEGMENT)


def recommend_popular(targets: DataFrame, products: DataFrame, purchases: DataFrame, n: int = 5) -> DataFrame:
    """For each target customer, the ``n`` most purchased catalog products never bought by them.

    Popularity counts all purchases, whatever the targets.
    """
    pairs = purchase_pairs(purchases)
    return _described(_popular(targets, products, pairs, n, _spread(targets, pairs, n)), products)


def recommend_by_segment(targets: DataFrame, members: DataFrame, products: DataFrame, purchases: DataFrame, n: int = 5) -> DataFrame:
    """For each segmented target, the ``n`` unbought products most purchased within its segment.

    Segment counts use all members' purchases, the target's own included.
    Fewer than ``n`` rows are not topped up.
    """
    pairs = purchase_pairs(purchases)
    return _described(_by_segment(targets, members, products, pairs, n, _spread(targets, pairs, n)), products)


def _preferred(seg: DataFrame, glob: DataFrame, partitions: int) -> DataFrame:
    """Each customer's segment rows if there are any, else the global ones.

    The window sees at most ``2 n`` rows per customer.
    """
    both = seg.unionByName(glob).repartition(partitions, "customer_id").withColumn("_prefer", F.when(F.col("method") == SEGMENT, 0).otherwise(1))
    chosen = both.withColumn("_best", F.min("_prefer").over(Window.partitionBy("customer_id")))
    return chosen.filter(F.col("_prefer") == F.col("_best")).drop("_prefer", "_best")


def recommend(targets: DataFrame, members: DataFrame | None, products: DataFrame, purchases: DataFrame, n: int = 5) -> DataFrame:
    """Segment recommendations where a customer has any, otherwise global ones.

    The choice is all or nothing per customer. Both methods are computed in
    one plan from one stored pair table.
    """
    pairs = purchase_pairs(purchases)
    spread = _spread(targets, pairs, n)
    recommended = _popular(targets, products, pairs, n, spread)
    if members is not None:
        recommended = _preferred(_by_segment(targets, members, products, pairs, n, spread), recommended, spread[0])
    return _described(recommended, products)


def recommend_each_way(targets: DataFrame, members: DataFrame, products: DataFrame, purchases: DataFrame, n: int = 5) -> dict[str, DataFrame]:
    """The rows of every recommender by its name, from one pass over the purchases."""
    pairs = purchase_pairs(purchases)
    spread = _spread(targets, pairs, n)
    glob = stash(_described(_popular(targets, products, pairs, n, spread), products), "popular")
    seg = stash(_described(_by_segment(targets, members, products, pairs, n, spread), products), "by-segment")
    return {"recommend": _preferred(seg, glob, spread[0]), "recommend_popular": glob, "recommend_by_segment": seg}


def recommendation_coverage(customers: DataFrame, members: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Per segment (null for customers without one): customers, and how many get segment, global or no recommendations.

    ``recommendations`` is the output of :func:`recommend`, whose method is
    one per customer; it is reduced to one row per customer (at most ``n``
    rows each, combined on the map side) before joining the register.
    """
    methods = recommendations.groupBy("customer_id").agg(F.min("method").alias("method"))
    per_customer = customers.select("customer_id").join(members, "customer_id", "left").join(methods, "customer_id", "left")
    return per_customer.groupBy(F.col("segment").cast("int").alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("method") == SEGMENT).alias("segment_method"),
        F.count_if(F.col("method") == GLOBAL).alias("global_method"),
        F.count_if(F.col("method").isNull()).alias("no_recommendation"),
    )


_RECOMMEND_SQL = """
, bought AS (SELECT DISTINCT customer_id, product_id FROM typed_purchases WHERE customer_id IS NOT NULL)
, pop AS (
    SELECT p.product_id, p.product_name, p.category, p.price, count(u.purchase_id) AS score
    FROM typed_products p LEFT JOIN typed_purchases u ON u.product_id = p.product_id
    GROUP BY p.product_id, p.product_name, p.category, p.price
), global_recs AS (
    SELECT * FROM (
        SELECT c.customer_id,
               CAST(row_number() OVER (PARTITION BY c.customer_id ORDER BY pop.score DESC, pop.product_id) AS INTEGER) AS rank,
               pop.product_id, pop.product_name, pop.category, pop.price, CAST(pop.score AS BIGINT) AS score,
               'global' AS method
        FROM typed_customers c CROSS JOIN pop
        WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = c.customer_id AND b.product_id = pop.product_id)
    ) WHERE rank <= 5
), seg_counts AS (
    SELECT s.segment, u.product_id, count(*) AS score
    FROM typed_purchases u JOIN typed_segments s ON u.customer_id = s.customer_id
    JOIN typed_products p ON u.product_id = p.product_id
    GROUP BY s.segment, u.product_id
), segment_recs AS (
    SELECT * FROM (
        SELECT s.customer_id,
               CAST(row_number() OVER (PARTITION BY s.customer_id ORDER BY sc.score DESC, sc.product_id) AS INTEGER) AS rank,
               sc.product_id, p.product_name, p.category, p.price, CAST(sc.score AS BIGINT) AS score,
               'segment' AS method
        FROM typed_segments s JOIN seg_counts sc ON s.segment = sc.segment
        JOIN typed_products p ON p.product_id = sc.product_id
        WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = s.customer_id AND b.product_id = sc.product_id)
    ) WHERE rank <= 5
), recs AS (
    SELECT * FROM segment_recs
    UNION ALL
    SELECT * FROM global_recs g WHERE g.customer_id NOT IN (SELECT customer_id FROM segment_recs)
)
"""

RECOMMEND_POPULAR_SQL = TYPED_SOURCES_SQL + _RECOMMEND_SQL + "SELECT * FROM global_recs"
"""Five most popular unbought catalog products per customer."""

RECOMMEND_BY_SEGMENT_SQL = TYPED_SOURCES_SQL + _RECOMMEND_SQL + "SELECT * FROM segment_recs"
"""Five most purchased unbought products within each segmented customer's segment."""

RECOMMEND_SQL = TYPED_SOURCES_SQL + _RECOMMEND_SQL + "SELECT * FROM recs"
"""Segment recommendations with global fallback, per customer."""

RECOMMEND_FOR_NAME_SQL = TYPED_SOURCES_SQL + _RECOMMEND_SQL + """
SELECT * FROM recs WHERE customer_id IN (
    SELECT customer_id FROM typed_customers
    WHERE name = (SELECT name FROM customers GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)
)
"""
"""Recommendations of the customers sharing the most common name."""

RECOMMENDATION_COVERAGE_SQL = TYPED_SOURCES_SQL + _RECOMMEND_SQL + """
, methods AS (SELECT customer_id, min(method) AS method FROM recs GROUP BY customer_id)
SELECT CAST(s.segment AS INTEGER) AS segment, count(*) AS customers,
       count(*) FILTER (WHERE m.method = 'segment') AS segment_method,
       count(*) FILTER (WHERE m.method = 'global') AS global_method,
       count(*) FILTER (WHERE m.method IS NULL) AS no_recommendation
FROM typed_customers c
LEFT JOIN typed_segments s ON c.customer_id = s.customer_id
LEFT JOIN methods m ON c.customer_id = m.customer_id
GROUP BY s.segment
"""
"""How many customers of each segment get segment, global or no recommendations."""
