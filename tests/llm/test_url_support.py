"""Mined URL rules keep their support as labels grow."""

from pyspark.sql import functions as F

from shelfwise.llm import url_rules


def test_a_small_bad_host_is_found_among_many_labels(spark):
    n = 40_000
    host = F.when(F.col("id") < 25, "bad.example").otherwise(F.concat(F.lit("h"), F.col("id") % 50, F.lit(".example")))
    # the bad pages share a long query, whose tokens alone have a million combinations
    query = F.when(F.col("id") < 25, "?" + "&".join(f"k{i}=1" for i in range(20))).otherwise("")
    pages = spark.range(n).select(F.col("id").alias("page_id"), F.concat(F.lit("http://"), host, F.lit("/"), F.col("id"), query).alias("url"))
    labels = spark.range(n).select(F.col("id").alias("page_id"), (F.col("id") < 25).alias("bad"))
    blocked = url_rules.filter_urls(pages, labels).filter("verdict = 'block'")
    assert {r.page_id for r in blocked.collect()} == set(range(25))


def test_many_sure_tokens_have_no_combinations(spark):
    # each bad page has about half of thirty keys, in its own selection
    keys = F.array_join(F.transform(F.filter(F.sequence(F.lit(0), F.lit(29)), lambda k: F.xxhash64("id", k) % 2 == 0), lambda k: F.concat(F.lit("k"), k, F.lit("=1"))), "&")
    url = F.concat(F.lit("http://h.example/"), F.col("id"), F.when(F.col("id") < 300, F.concat(F.lit("?"), keys)).otherwise("?page=1"))
    pages = spark.range(1000).select(F.col("id").alias("page_id"), url.alias("url"))
    labels = spark.range(1000).select(F.col("id").alias("page_id"), (F.col("id") < 300).alias("bad"))
    blocked = url_rules.filter_urls(pages, labels).filter("verdict = 'block'")
    assert {r.page_id for r in blocked.collect()} == set(range(300))
