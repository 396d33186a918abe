"""How likely each customer is to buy again soon, learnt from their earlier months.

The log is cut at several past days. What a customer had done by such a day, and
whether they bought in the days after it, is one example for a logistic regression.
The model is a short table of weights, so it is stored, reloaded and applied like
any other table.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.stash import stash
from shelfwise.operators.backtest import split_by_date
from shelfwise.operators.warehouse import buyer_purchases

WINDOWS = (15, 30, 60, 90, 180, 365)
"""Days before the cut in which purchases are counted."""

INTERCEPT = "intercept"


def activity(customers: DataFrame, purchases: DataFrame, back: list[int], days: int) -> DataFrame:
    """What registered buyers had done by past days: ``customer_id``, ``back``, figures, ``bought_next``.

    ``back`` counts days from the latest purchase of all. A row exists if the customer
    had bought by then; ``bought_next`` tells whether they did in the ``days`` after.
    Purchases are summed per customer and date, then brought together by customer, before
    they are repeated for the cuts: the repeated rows are never shuffled.
    """
    latest = purchases.agg(F.max("purchase_date").alias("_latest"))
    dates = buyer_purchases(purchases).groupBy("customer_id", "purchase_date").agg(F.count(F.lit(1)).alias("n"))
    dates = dates.repartition("customer_id").join(customers.select("customer_id"), "customer_id", "left_semi").join(F.broadcast(latest))
    cuts = dates.select("customer_id", "n", F.datediff("_latest", "purchase_date").alias("_ago"), F.explode(F.array(*[F.lit(b) for b in back])).alias("back"))
    ago = F.col("_ago") - F.col("back")  # days before the cut; negative after it
    past = ago >= 0
    return (
        cuts.filter(ago >= -days)
        .groupBy("customer_id", "back")
        .agg(
            F.min(F.when(past, ago)).alias("since_last"),
            F.max(F.when(past, ago)).alias("since_first"),
            F.sum(F.when(past, F.col("n"))).alias("total"),
            F.count_if(past).alias("dates"),
            *[F.coalesce(F.sum(F.when(ago.between(0, w - 1), F.col("n"))), F.lit(0)).alias(f"last_{w}") for w in WINDOWS],
            (F.count_if(~past) > 0).alias("bought_next"),
        )
        .filter("total is not null")
    )


def features() -> dict[str, Column]:
    """Inputs of the model by name, from the columns of :func:`activity`."""
    counts = {f"log_{c}": F.log1p(c) for c in ("since_last", "since_first", "total", "dates", *[f"last_{w}" for w in WINDOWS])}
    # how overdue a customer is, measured by their own usual gap between purchases
    overdue = F.col("since_last") * F.col("dates") / (F.col("since_first") + 1)
    return {**counts, "log_overdue": F.log1p(overdue), "log_rate": F.log(F.col("dates") / (F.col("since_first") + 30))}


def fit_next_purchase(examples: DataFrame) -> DataFrame:
    """Weights of the model as a table: ``feature``, ``weight``.

    If the examples are none or all alike, only the intercept differs from 0: the
    share of buyers, with one made-up example of each kind added.
    """
    spark = examples.sparkSession
    names = list(features())
    n, bought = examples.agg(F.count(F.lit(1)), F.count_if("bought_next")).first()
    if bought in (0, n):
        share = (bought + 1) / (n + 2)
        return spark.range(1).select(F.lit(INTERCEPT).alias("feature"), F.log(F.lit(share / (1 - share))).alias("weight"))
    inputs = examples.select(F.col("bought_next").cast("double").alias("label"), *[c.alias(name) for name, c in features().items()])
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(inputs).select("label", "features")
    model = LogisticRegression(regParam=1e-4, maxIter=100).fit(vectors)
    weights = [*zip(names, map(float, model.coefficients), strict=True), (INTERCEPT, float(model.intercept))]
    return spark.createDataFrame(weights, "feature string, weight double")


def buy_probability(weights: DataFrame) -> Column:
    """The model's probability, over the columns of :func:`activity`."""
    weight = {r["feature"]: r["weight"] for r in weights.collect()}  # one row per feature
    score = F.lit(weight.pop(INTERCEPT))
    inputs = features()
    for name, w in weight.items():
        score = score + F.lit(w) * inputs[name]
    return 1 / (1 + F.exp(-score))


def learn_and_predict(customers: DataFrame, purchases: DataFrame, days: int = 30, periods: int = 3) -> tuple[DataFrame, DataFrame]:
    """Weights learnt from the latest ``periods`` spans of ``days``, and what they predict for the next.

    The second table has ``customer_id`` and ``probability`` for every registered
    customer who ever bought.
    """
    cuts = [days * k for k in range(periods + 1)]
    known = stash(activity(customers, purchases, cuts, days), "customer-activity")
    weights = fit_next_purchase(known.filter("back > 0"))
    return weights, known.filter("back = 0").select("customer_id", buy_probability(weights).alias("probability"))


def predict_and_prove(customers: DataFrame, purchases: DataFrame, test_days: int = 30) -> tuple[DataFrame, DataFrame]:
    """Weights learnt without the latest ``test_days``, and predictions beside what happened in them.

    The second table has ``customer_id``, ``probability`` and ``bought``. Purchases are
    read several times, so they should be stored.
    """
    history, test = split_by_date(purchases, test_days)
    weights, predicted = learn_and_predict(customers, history, test_days)
    buyers = test.select("customer_id").distinct().withColumn("bought", F.lit(True))
    return weights, predicted.join(buyers, "customer_id", "left").select("customer_id", "probability", F.coalesce("bought", F.lit(False)).alias("bought"))
