"""Approximate top-n summaries that bound memory or skip work.

``approx_top_products`` uses Spark's frequent-items sketch. With ``4 / e``
counters its error stays below ``e N``, whatever the catalog size, and sketches
of all partitions merge within that bound.

``approx_co_purchased_pairs`` avoids scoring pairs that cannot reach the top
``n``. A lower bound ``L`` on the n-th score comes from the exact scores of
pairs among the most popular products; by Cauchy-Schwarz a pair's score is at
most ``|a| |b|`` (norms of the products' per-customer count vectors), so only
products with ``|a| * max|b| >= L`` are paired. Surviving pairs are scored exactly, so estimates
have zero error and no customer is dropped or capped.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.stash import stash
from shelfwise.operators.recommend import bought_catalog_pairs
from shelfwise.operators.reports import DEFAULT_PAIR_BLOCK, pair_scores


def approx_top_products(purchases: DataFrame, products: DataFrame, n: int = 10, error: float = 0.001) -> DataFrame:
    """The ``n`` catalog products with the highest estimated purchase counts.

    Each estimate lies within ``error * N`` of the true count, ``N`` being the
    number of purchases of catalog products.
    """
    counters = max(n, math.ceil(4 / error))
    catalog_buys = purchases.select("product_id").join(products.select("product_id"), "product_id", "left_semi")
    found = catalog_buys.agg(F.expr(f"approx_top_k(product_id, {counters}, {counters})").alias("top")).select(F.inline("top"))
    order = [F.desc("count"), F.asc("item")]
    return found.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("item").alias("product_id"),
        F.col("count").cast("bigint").alias("estimate"),
    )


def approx_co_purchased_pairs(purchases: DataFrame, products: DataFrame, n: int = 10, seed_products: int = 64, block_size: int = DEFAULT_PAIR_BLOCK) -> DataFrame:
    """The ``n`` highest co-purchase pairs, scoring only pairs that can reach the top ``n``."""
    times = stash(bought_catalog_pairs(purchases, products), "times")
    norms = times.groupBy("product_id").agg(
        F.sum(F.col("times_bought") * F.col("times_bought")).cast("decimal(19,0)").alias("_norm2"),
        F.sum("times_bought").alias("_popularity"),
    )
    norms = stash(norms, "norms")
    popular = norms.orderBy(F.desc("_popularity"), F.asc("product_id")).limit(seed_products).select("product_id")
    seed_scores = pair_scores(times.join(F.broadcast(popular), "product_id", "left_semi"), block_size)
    bound = (
        seed_scores.orderBy(F.desc("score"))
        .limit(n)
        .agg(F.when(F.count(F.lit(1)) >= n, F.min("score")).otherwise(F.lit(1)))
        .first()[0]
    )
    # a score is at most the product of both norms; squares are whole numbers, so ties survive
    top_norm2 = norms.agg(F.max("_norm2")).first()[0] or Decimal(0)
    keep = norms.filter(F.col("_norm2") * F.lit(top_norm2) >= F.lit(Decimal(int(bound)) ** 2)).select("product_id")
    scores = pair_scores(times.join(keep, "product_id", "left_semi"), block_size)
    top = scores.orderBy(F.desc("score"), F.asc("product_a"), F.asc("product_b")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("score"), F.asc("product_a"), F.asc("product_b"))).cast("int").alias("rank"),
        "product_a",
        "product_b",
        F.col("score").cast("double").alias("estimate"),
    )
