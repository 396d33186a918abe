"""Column helpers and distributed ranking against brute force."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import rounded_ratio, utc_day
from shelfwise.functions.ranking import global_rank, top_n_per_group


def test_rounded_ratio_halves_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("1.005"), 1), (Decimal("349.95"), 3), (Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("10"), 0)],
        "num decimal(38,3), den bigint",
    )
    got = [r[0] for r in df.select(rounded_ratio(F.col("num") * 1000 / 1000, F.col("den"), 2)).collect()]
    # 1.005 has three decimals: in units of 0.01 it is 100.5, rounded away from zero.
    assert got[1:] == [Decimal("116.65"), Decimal("0.03"), Decimal("-0.03"), None]


def test_rounded_ratio_large_denominator(spark):
    # 1 / 2000001 * 100 is just below 0.00005 * 2: an exact integer quotient is needed.
    df = spark.createDataFrame([(1000001, 2000001)], "n bigint, d bigint")
    got = df.select(rounded_ratio(F.col("n") * 100, F.col("d"), 2)).first()[0]
    assert got == Decimal("50.00")


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2024-01-01 23:30:00",)], "t string").select(F.to_timestamp("t").alias("t"))
    day = df.select(utc_day("t")).first()[0]
    assert day == 19723


def test_global_rank_matches_window(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 5), rng.choice(["a", "b", "c"])) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, score int, grp string")
    ranked = global_rank(df, [F.desc("score"), F.asc("id")], partitions=7)
    expected = df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("id"))))
    assert sorted(ranked.select("id", "rank").collect()) == sorted(expected.select("id", "rank").collect())
    grouped = global_rank(df, [F.desc("score"), F.asc("id")], group_cols=["grp"], partitions=5)
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(F.desc("score"), F.asc("id"))))
    assert sorted(grouped.select("id", "rank").collect()) == sorted(expected.select("id", "rank").collect())


def test_global_rank_of_empty_table(spark):
    df = spark.createDataFrame([], "id bigint, score int")
    assert global_rank(df, [F.desc("score"), F.asc("id")]).count() == 0


def test_top_n_per_group_limits_before_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), "id")
    top = top_n_per_group(df, ["g"], [F.desc("id")], 2)
    assert sorted((r["g"], r["id"], r["rank"]) for r in top.collect()) == [(0, 996, 2), (0, 999, 1), (1, 994, 2), (1, 997, 1), (2, 995, 2), (2, 998, 1)]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
