"""Jobs of this package over a folder of tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame over whole tables:
``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.stash import stash_path
from shelfwise.llm import bpe, decontaminate, forest_join, importance, license_scan, line_dedup, packing, personal_data, quality_rules, secret_scan, training_order, url_rules
from shelfwise.llm import spans as sp
from shelfwise.llm.storage import stash
from shelfwise.plans.queries import job_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names, by default byte-level BPE."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with counts per kind and a digest of the base kinds' places.

    The ledger is kept beside the other jobs' results, so a later run scans new texts only.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = secret_scan.update_ledger(docs, job_folder(spark, data_dir, "secret_ledger"))
    found = secret_scan.findings_by_path(docs, ledger)
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    counts = [sp.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *counts, F.sha2(sp.spelled(base), 256).alias("base_sha256"), sp.spelled(F.col("spans")).alias("spans"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    statistics = stash(quality_rules.text_statistics(docs).drop("text"), "text-statistics")
    return quality_rules.judge(statistics, quality_rules.fit_quality_model(statistics)).drop("lang", "source")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL; pages whose document is labelled poor or toxic are bad."""
    labels = _table(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_rules.filter_urls(_table(spark, data_dir, "pages"), labels)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"), license_scan.notice_templates(spark))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.encode_and_decode(docs, tokenizer_file())
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def write_training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in training order; list the shards."""
    docs = _table(spark, data_dir, "documents")
    end = bpe.Vocabulary(tokenizer_file()).special["<|endoftext|>"]
    return training_order.write_training_order(docs, tokenizer_file(), stash_path(docs, "training-order"), end)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that repeat elsewhere, exactly or nearly."""
    return line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return forest_join.similar_documents(_table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with counts per kind and a digest of the places."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [sp.count_kind(F.col("seeds"), kind).alias(f"n_{kind}") for kind in personal_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(sp.spelled(F.col("seeds")), 256).alias("base_sha256"), sp.spelled(F.col("found")).alias("spans"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document, and the rank of those drawn to resemble the benchmark."""
    return importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")).drop("token_ids")
