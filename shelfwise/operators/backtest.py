"""Replay recommendations on past purchases and measure what customers went on to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.stash import stash
from shelfwise.operators.recommend import recommend_each_way


def split_by_date(purchases: DataFrame, test_days: int) -> tuple[DataFrame, DataFrame]:
    """Purchases before the last ``test_days`` days, and those within them."""
    latest = purchases.agg(F.max("purchase_date").alias("_latest"))
    dated = purchases.join(F.broadcast(latest)).withColumn("_test", F.col("purchase_date") > F.date_sub("_latest", test_days)).drop("_latest")
    return dated.filter("not _test").drop("_test"), dated.filter("_test").drop("_test")


def recommendation_backtest(customers: DataFrame, members: DataFrame, products: DataFrame, purchases: DataFrame, n: int = 5, test_days: int = 30) -> DataFrame:
    """Hit rate, precision and recall of each recommender on the latest purchases.

    Recommendations are made from earlier purchases only. A hit is a
    recommended product that the customer bought for the first time in the
    test days. Ratios are null where there is nothing to divide by.
    """
    history, test = split_by_date(stash(purchases.select("customer_id", "product_id", "purchase_date"), "dated-purchases"), test_days)
    pair = ["customer_id", "product_id"]
    new = test.select(*pair).distinct().join(history.select(*pair), pair, "left_anti")
    new = new.join(products.select("product_id"), "product_id", "left_semi").join(customers.select("customer_id"), "customer_id", "left_semi")
    new = stash(new.select(*pair), "new-purchases")
    targets = stash(new.select("customer_id").distinct(), "test-customers")
    totals = new.agg(F.count(F.lit(1)).alias("new_purchases"), F.count_distinct("customer_id").alias("test_customers"))
    found = None
    for name, rows in recommend_each_way(targets, members, products, history, n).items():
        judged = rows.select(*pair).join(new.withColumn("_hit", F.lit(True)), pair, "left")
        figures = judged.agg(
            F.count(F.lit(1)).alias("recommendations"),
            F.count("_hit").alias("hits"),
            F.count_distinct(F.when(F.col("_hit"), F.col("customer_id"))).alias("_customers_hit"),
        ).select(F.lit(name).alias("recommender"), "*")
        found = figures if found is None else found.unionByName(figures)
    return found.join(F.broadcast(totals)).select(
        "recommender",
        "test_customers",
        "recommendations",
        "hits",
        F.try_divide("_customers_hit", "test_customers").alias("hit_rate"),
        F.try_divide("hits", "recommendations").alias("precision"),
        F.try_divide("hits", "new_purchases").alias("recall"),
    )
