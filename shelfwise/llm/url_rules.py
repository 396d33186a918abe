"""URL filtering by given host rules and by mined association rules.

Given rules decide first: the longest that fits a URL's host and path. For the
rest, FP-growth mines combinations of URL tokens among pages labelled bad, which
are then counted over all labelled pages. Rules of enough support and confidence are indexed by their rarest token;
a page looks up its tokens there and is blocked if it holds all of a rule's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from shelfwise.llm.storage import stash


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BAD = "label=bad"

HOST_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
"""Host and start of the path, with the verdict. A rule covers all subdomains."""


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def host_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, decision in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + start)
        name = F.when(fits, rule).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct tokens of a URL, marked by the part they stand in."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    parts = [
        F.transform(F.split(host, r"[.:-]"), lambda t: F.concat(F.lit("host="), t)),
        F.transform(F.split(path, r"[/._-]"), lambda t: F.concat(F.lit("path="), t)),
        F.transform(F.split(F.coalesce(query, F.lit("")), r"&"), lambda t: F.concat(F.lit("query="), t)),
    ]
    return F.filter(F.array_distinct(F.concat(*parts)), lambda t: ~t.endswith("="))


def mine_rules(labelled: DataFrame, min_confidence: float = 0.8, min_pages: int = 20) -> DataFrame:
    """Token combinations that mark bad pages: ``rule_tokens``, ``confidence``, ``index_token``.

    ``labelled`` has ``tokens`` and ``bad`` (boolean; null rows are left out). A
    combination must occur in ``min_pages`` bad pages, however many are labelled.
    Tokens that always occur together are mined as one, or a long URL repeated
    would have a combination for each of its subsets. ``rule_tokens`` is therefore
    an array of arrays: a page fits if it has a token of each. There is one row for
    every token of the rarest array, by which pages look rules up. Tokens that mark
    bad pages on their own become rules at once and are left out of the mining:
    longer rules with them would block nothing more, and their number doubles with
    every such token.
    """
    pages = labelled.filter("bad is not null").select(F.monotonically_increasing_id().alias("page"), "bad", "tokens")
    pages = stash(pages.select("page", "bad", F.explode("tokens").alias("token")), "labelled-tokens")
    tokens = pages.groupBy("token").agg(F.count_if("bad").alias("n_bad"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("page")).alias("places"))
    together = tokens.filter(F.col("n_bad") >= min_pages).groupBy("n_bad", "n", "places").agg(F.sort_array(F.collect_list("token")).alias("same"))
    groups = stash(together.select(F.col("same")[0].alias("item"), "same", "n_bad", (F.col("n") - F.col("n_bad")).alias("n_good")), "url-token-groups")
    alone = F.col("n_bad") >= F.lit(min_confidence) * (F.col("n_bad") + F.col("n_good"))
    single = groups.filter(alone).select(F.array("same").alias("rule_tokens"), (F.col("n_bad") / (F.col("n_bad") + F.col("n_good"))).alias("confidence"), F.explode("same").alias("index_token"))
    groups = groups.filter(~alone)
    baskets = stash(pages.join(groups.select("item", F.col("item").alias("token")), "token").groupBy("page", "bad").agg(F.collect_list("item").alias("items")), "baskets")
    bad = baskets.filter("bad")
    n = bad.count()
    if n < min_pages:
        return single
    # half a page less, so that rounding can't raise the count that is asked for
    sets = FPGrowth(itemsCol="items", minSupport=(min_pages - 0.5) / n).fit(bad).freqItemsets
    sets = stash(sets.select(F.xxhash64(F.array_sort("items")).alias("id"), "items", "freq"), "bad-token-sets")
    each = sets.select("id", "freq", F.explode("items").alias("item")).join(groups, "item")
    rules = each.groupBy("id", "freq").agg(F.collect_list("item").alias("items"), F.collect_list("same").alias("rule_tokens"), F.min_by(F.struct("item", "same"), F.struct("n_good", "item")).alias("rarest"))
    rules = stash(rules, "url-rule-candidates")
    good = baskets.filter(~F.col("bad")).select("items", F.explode("items").alias("item"))
    held = good.join(rules.select("id", F.col("items").alias("needed"), F.col("rarest.item").alias("item")), "item").filter(F.size(F.array_except("needed", "items")) == 0)
    counted = rules.join(held.groupBy("id").agg(F.count(F.lit(1)).alias("n_good")), "id", "left")
    confidence = F.col("freq") / (F.col("freq") + F.coalesce("n_good", F.lit(0)))
    # a rule that contains a shorter one blocks nothing more, but is harmless
    sure = counted.select("rule_tokens", confidence.alias("confidence"), "rarest").filter(F.col("confidence") >= min_confidence)
    return stash(single.union(sure.select("rule_tokens", "confidence", F.explode("rarest.same").alias("index_token"))), "url-rules")


def filter_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]] = HOST_RULES) -> DataFrame:
    """Judge every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined`` (confidence).

    ``labels`` has ``page_id`` and ``bad``. One row per input row; equal URLs are
    judged once. A page that no rule of either kind fits is allowed.
    """
    host, path = split_url(F.col("url"))
    name, verdict = host_rule(F.col("host"), F.col("path"), rules)
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parts = parts.select("*", name.alias("rule"), verdict.alias("given"))
    tokens = url_tokens(F.col("host"), F.col("path"), F.col("url"))
    flagged = labels.groupBy("page_id").agg(F.max("bad").alias("bad"))
    mined = mine_rules(parts.join(flagged, "page_id").select(tokens.alias("tokens"), "bad"))
    undecided = parts.filter("given is null").select("url", tokens.alias("tokens")).distinct()
    looked_up = undecided.select("url", "tokens", F.explode("tokens").alias("index_token")).join(mined, "index_token")
    hits = looked_up.filter(F.forall("rule_tokens", lambda same: F.arrays_overlap(same, "tokens"))).groupBy("url").agg(F.max("confidence").alias("mined"))
    decided = F.coalesce("given", F.when(F.col("mined").isNotNull(), "block").otherwise("allow"))
    return parts.join(hits, "url", "left").select("page_id", "host", "path", "rule", decided.alias("verdict"), F.when(F.col("given").isNull(), F.col("mined")).alias("mined"))
