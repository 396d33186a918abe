"""Secret scanning over versioned files, with a ledger of what has been scanned.

Every version of a file is addressed by the SHA-256 of its content. The ledger
holds one row per scanned pair of content and rule version. A run scans only
pairs that the ledger lacks and joins findings back to every path that ever held
the content, so copies and unchanged files cost a hash, not a scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import spans as sp
from shelfwise.llm.storage import shuffles_removed, stash
from shelfwise.sources.tables import is_missing

LEDGER = f"blob string, rule string, spans array<{sp.SPAN}>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``min_length`` drop out."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, "AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, "[0-9a-f]{24,}"),
)
"""Assigned credentials, cloud access keys and long hexadecimal strings. The last
two state their length in the pattern: a run that is too short contains no run
that is long enough."""

RULES = (
    *BASE_RULES,
    Rule("private_key", 1, r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z0-9 ]{0,40}PRIVATE KEY-----)?"),
    Rule("provider_token", 1, r"(?<![A-Za-z0-9_-])(?:gh[opsur]_[A-Za-z0-9]{36,}+|glpat-[A-Za-z0-9_-]{20,}+|xox[abeoprs]-[A-Za-z0-9-]{10,}+|sk_live_[A-Za-z0-9]{16,}+|AIza[A-Za-z0-9_-]{35})"),
    Rule("signed_token", 1, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}+"),
    Rule("url_login", 1, r"(?<=://)[^\s:/?#@]{1,64}+:[^\s/?#@]{1,128}+@"),
)
"""Also private keys (the whole block, or its first line if the rest is not plain
base64), tokens that providers mark by a prefix, signed web tokens, and user names
with passwords in connection strings."""


def scan_text(text: Column, rule: Rule, order: int) -> Column:
    """Array of the spans that one rule finds in a text."""
    found = sp.located(sp.matches(text, rule.pattern), rule.kind, order)
    if rule.min_length:
        found = F.filter(found, lambda s: F.length(F.regexp_extract(s["match"], rule.pattern, rule.group)) >= rule.min_length)
    return found


def content_address(text: Column) -> Column:
    """SHA-256 of a content; a missing text is an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _unseen(versions: DataFrame, ledger: DataFrame | None, rules: Sequence[Rule]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    blobs = versions.select(content_address(F.col("text")).alias("blob"), text.alias("text")).distinct()
    seen = F.array().cast("array<string>")
    if ledger is not None:
        done = ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(done, "blob", "left")
        seen = F.coalesce("seen", seen)
    pairs = [
        F.when(~F.array_contains(seen, rule.key), F.struct(F.lit(rule.key).alias("rule"), scan_text(F.col("text"), rule, order).alias("spans")))
        for order, rule in enumerate(rules)
    ]
    scanned = blobs.select("blob", F.explode(F.array_compact(F.array(*pairs))).alias("pair"))
    return scanned.select("blob", "pair.rule", "pair.spans")


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each distinct content of ``versions.text`` for the rules it is new to.

    Returns new ledger rows (``blob``, ``rule``, ``spans``), stored once, to be
    appended to the ledger. A pair without findings has an empty array. An empty
    table gives no rows.
    """
    return stash(_unseen(versions, ledger, rules), "secret-ledger")


def update_ledger(versions: DataFrame, folder: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan what the ledger stored in ``folder`` lacks, append it there, and return the whole ledger.

    The first call starts the ledger. If two calls run at once, both may add a pair;
    :func:`findings_by_path` counts it once.
    """
    spark = versions.sparkSession
    try:
        ledger = spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        ledger = None
    with shuffles_removed(spark):
        _unseen(versions, ledger, rules).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER).parquet(folder)


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``versions`` without its text, plus ``blob`` and the ``spans`` of the given rules.

    One row per input row, repeated rows included; ``spans`` is empty where
    nothing was found. Other columns pass through unless they bear these names.
    """
    found = (
        ledger.filter(F.col("rule").isin([r.key for r in rules]) & (F.size("spans") > 0))
        .groupBy("blob")
        .agg(F.flatten(F.collect_set("spans")).alias("spans"))
    )
    found = stash(found, "secret-findings")  # read from a table, a content with many paths can be split over tasks
    paths = versions.withColumn("blob", content_address(F.col("text"))).drop("text", "spans")
    return paths.join(found, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(f"array<{sp.SPAN}>")))
