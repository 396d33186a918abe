"""Association rules between products of one order."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.stash import stash


def bought_together_rules(baskets: DataFrame, purchases: DataFrame, products: DataFrame, min_support: float = 0.0005, min_confidence: float = 0.1) -> DataFrame:
    """Rules from products in a basket to a further one: ``antecedent``, ``consequent`` and their figures.

    A basket is the set of catalog products of its purchases; repeated rows,
    quantities and purchases missing from the log change nothing. Support is
    the share of all baskets with a product that hold the whole rule. FP-growth
    counts product sets of any size, whole baskets included.
    """
    bought = purchases.select("purchase_id", "product_id").join(products.select("product_id"), "product_id", "left_semi")
    items = baskets.join(bought, "purchase_id").groupBy("basket_id").agg(F.collect_set("product_id").alias("items"))
    items = stash(items.select("items"), "baskets")
    total = items.count()
    # the bound is lowered by a rounding error, then applied exactly below
    model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=min_confidence).fit(items)
    count = F.round(F.col("support") * total).cast("bigint")
    found = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"), count.alias("basket_count"), "confidence", "lift"
    )
    support = F.col("basket_count") / F.lit(total)
    return found.withColumn("support", support).filter(F.col("support") >= min_support).select(
        "antecedent", "consequent", "basket_count", "support", "confidence", "lift"
    )
