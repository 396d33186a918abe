"""Find and remove passages of a benchmark from training documents.

Benchmark items are cut into windows of ten words. Their hashes form a table
that is broadcast once its size has been checked; the windows of every document
are looked up in it, and the words of each hit are compared before it counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from shelfwise.llm.storage import stash


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
BROADCAST_BYTES = 128 << 20
"""Windows that every executor may be sent."""


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; pure ASCII texts take the faster function."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def item_words(text: Column) -> Column:
    """Words of ASCII letters and digits and of everything beyond ASCII; null has none."""
    return F.filter(F.split(F.coalesce(lower_ascii(text), F.lit("")), NO_WORD), lambda w: w != "")


def _window_hash(words: str, at: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *[F.get(words, at + k) for k in range(size)])


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows with the items they stand in: ``size``, ``hash``, ``words``, ``item_ids``.

    An item of fewer words than a window is one window of its own length; an item
    without words has none.
    """
    cut = items.select("item_id", item_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    cut = cut.select("item_id", "words", size.alias("size")).select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    cut = cut.select("item_id", "size", F.slice("words", F.col("at"), F.col("size")).alias("words"))
    return stash(cut.groupBy("size", "words").agg(F.collect_set("item_id").alias("item_ids")), "benchmark-windows")


def find_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Occurrences of benchmark windows per document that has any.

    Returns ``doc_id``, ``hits`` (array of word position, window size, items).
    ``doc_id`` must identify a document. Hashing and look-up are one pass over the
    words; nothing is stored or shuffled for a document without hits. Only if the
    benchmark is too large to send to every executor are the hashes shuffled.
    """
    windows = benchmark_windows(items, window)
    sizes = [row["size"] for row in windows.groupBy("size").count().collect()]
    hashes = [F.when(F.col("size") == n, _window_hash("words", F.lit(0), n)) for n in sizes]
    table = windows.withColumn("hash", F.coalesce(F.lit(None).cast("long"), *hashes))
    text_bytes = F.aggregate("words", F.lit(0), lambda acc, w: acc + F.octet_length(w) + 16)
    total = windows.agg(F.sum(text_bytes + 16 * F.size("item_ids") + 64)).first()[0] or 0
    words = docs.select("doc_id", item_words(F.col("text")).alias("doc_words"))
    starting = F.array(*[_window_hash("doc_words", F.col("at"), n) for n in sizes]).cast("array<bigint>")
    same = F.slice("doc_words", F.col("at") + 1, F.col("size")) == F.col("words")
    # past the end of a document a window has fewer words, which the comparison rejects
    if total <= BROADCAST_BYTES:
        places = words.select("doc_id", "doc_words", F.posexplode("doc_words").alias("at", "word"))
        found = places.select("doc_id", "doc_words", "at", F.explode(starting).alias("hash")).join(F.broadcast(table), "hash").filter(same)
    else:  # only positions and hashes meet the windows; words are fetched once for documents with a match
        places = words.select("doc_id", F.posexplode("doc_words").alias("at", "word"), "doc_words")
        narrow = places.select("doc_id", "at", F.explode(starting).alias("hash"))
        matched = stash(narrow.join(table, "hash").drop("hash"), "window-matches")
        found = matched.join(words.join(matched.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id").filter(same)
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("at", "size", "item_ids"))).alias("hits"))


def hit_words(hits: Column) -> Column:
    """Number of words inside any hit; overlapping hits count once."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def step(acc: Column, hit: Column) -> Column:
        end = hit["at"] + hit["size"]
        return F.struct(F.greatest(end, acc["end"]).alias("end"), (acc["n"] + F.greatest(F.lit(0), end - F.greatest(hit["at"], acc["end"]))).alias("n"))

    return F.coalesce(F.aggregate(hits, zero, step, lambda acc: acc["n"]), F.lit(0)).cast("long")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (of the items found)."""
    counts = docs.select("doc_id", F.size(item_words(F.col("text"))).cast("long").alias("n_words"))
    hits = find_hits(docs, items).select("doc_id", hit_words(F.col("hits")).alias("n_hit"), F.array_distinct(F.flatten("hits.item_ids")).alias("item_ids"))
    joined = counts.join(hits, "doc_id", "left")
    empty = F.array().cast(f"array<{dict(items.dtypes)['item_id']}>")
    return joined.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", empty).alias("item_ids"))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop every document that holds a benchmark window; others stay as they are."""
    return docs.join(find_hits(docs, items).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_spans(docs: DataFrame, items: DataFrame, mark: str = " ") -> DataFrame:
    """Cut benchmark passages out of the texts and keep the rest of each document.

    A passage reaches from the first to the last word hit in a row; what stands
    between words goes with it, and ``mark`` takes its place.
    """
    hits = find_hits(docs, items)
    # other columns travel in a struct, where their names can't clash
    others = F.struct("doc_id", *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")])
    joined = docs.select("doc_id", "text", others.alias("others")).join(hits, "doc_id", "left")
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    gaps = F.split("text", word, -1)
    words = F.regexp_extract_all("text", F.lit(word), F.lit(0))

    def hit(i: Column) -> Column:
        return F.exists("hits", lambda h: (h["at"] <= i) & (i < h["at"] + h["size"]))

    pieces = F.zip_with(F.concat(words, F.array(F.lit(""))), gaps, lambda w, gap: F.struct(w.alias("w"), gap.alias("gap")))
    kept = F.transform(pieces, lambda p, i: F.when(~hit(i), F.concat(p["gap"], p["w"])).when(hit(i - 1), "").otherwise(F.concat(p["gap"], F.lit(mark))))
    text = F.when(F.col("hits").isNull(), F.col("text")).otherwise(F.array_join(kept, "")).alias("text")
    return joined.select(*[text if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])
