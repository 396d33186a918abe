"""Similarity join of documents on word n-grams by MinHash bands.

A document is the set of its word five-grams. Several bands, here called trees,
each give it the hash of a few MinHash values; documents that share one in some
tree are likely similar. The number of values is the largest at which a pair at
the threshold is still found with the target probability, and every pair found
is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.near_links import link_items, shared_buckets
from shelfwise.llm.storage import stash

N = 5


def prefix_length(threshold: float, trees: int, longest: int, recall: float) -> int:
    """The longest prefix at which ``trees`` trees still reach the target recall."""
    for length in range(longest, 0, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    raise ValueError(f"{trees} trees can't reach a recall of {recall}; use more")


def word_ngrams(text: Column, n: int = N) -> Column:
    """Distinct hashes of a text's word n-grams, lower-cased.

    A text of fewer than ``n`` words, but not none, is one shorter n-gram; without
    words the array is empty.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def grams(w: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)]))
        return F.when(F.size(w) >= n, F.array_distinct(each)).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))

    # the lambda binds the words, which would otherwise be split anew for every gram
    return F.get(F.transform(F.array(words), grams), 0)


def signatures(sets: DataFrame, trees: int, length: int, seed: int = 7) -> DataFrame:
    """One key per tree for each row: the hash of a prefix of MinHash values."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(1, 2**63, (trees, length), dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column("grams")
            sizes = grams.value_lengths().to_numpy()
            values = grams.flatten().to_numpy().view(np.uint64)
            starts = np.cumsum(sizes) - sizes
            keys = np.zeros((len(sizes), trees), np.uint64)
            with np.errstate(over="ignore"):
                for t in range(trees):
                    for factor in factors[t]:
                        mixed = values * factor
                        mixed ^= mixed >> np.uint64(32)
                        mixed *= np.uint64(0x9E3779B97F4A7C15)
                        least = np.minimum.reduceat(mixed, starts)
                        keys[:, t] = (keys[:, t] ^ least) * np.uint64(0xD6E8FEB86659FD93)
                        keys[:, t] ^= keys[:, t] >> np.uint64(32)
                    keys[:, t] += np.uint64(t)
            flat = pa.array(keys.ravel().view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, trees, dtype=np.int32)), flat)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("content"), lists], ["doc_id", "content", "keys"])

    return sets.mapInArrow(sign, "doc_id long, content long, keys array<long>")


def as_sets(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sizes = lists.value_lengths().to_numpy()
    return lists.flatten().to_numpy(), np.r_[0, np.cumsum(sizes)]


def similar_documents(docs: DataFrame, threshold: float = 0.8, trees: int = 17, longest: int = 12, recall: float = 0.99) -> DataFrame:
    """Group documents whose word five-grams have a Jaccard similarity of ``threshold``.

    Returns ``doc_id``, ``class_id`` (smallest id of all documents connected by
    links), ``n_links`` (different texts this one is linked to) and ``n_copies``
    (documents with the same n-grams, itself included). Copies are compared once.
    Documents without words are alone in their class. ``doc_id`` must identify a
    document; a repeated row is repeated in the result and counts as a copy.
    """
    length = prefix_length(threshold, trees, longest, recall)
    sets = docs.select("doc_id", word_ngrams(F.col("text")).alias("grams")).filter(F.size("grams") > 0)
    signed = stash(signatures(sets.select("doc_id", F.xxhash64("grams").alias("content"), "grams"), trees, length), "signatures")
    copies = stash(signed.groupBy("content").agg(F.min("doc_id").alias("item"), F.count(F.lit(1)).alias("n_copies")), "copies")
    first = signed.join(copies.select(F.col("item").alias("doc_id"), "content"), ["doc_id", "content"], "left_semi")
    shared = shared_buckets(first.select(F.col("doc_id").alias("item"), F.explode("keys").alias("bucket")))
    texts = docs.select(F.col("doc_id").alias("item"), "text").join(shared, "item").dropDuplicates(["item"])
    candidates = texts.select("item", word_ngrams(F.col("text")).alias("grams"), "buckets", "sizes")
    links = stash(link_items(candidates, "grams", as_sets, threshold), "links")
    classes = connected_components(links.select(F.col("item").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    known = copies.join(counts, "item", "left").join(classes.withColumnRenamed("node", "item"), "item", "left")
    placed = signed.select("doc_id", "content").join(known, "content")
    grouped = placed.select("doc_id", F.coalesce("component", "item").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    alone = docs.select("doc_id", "text").filter(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return grouped.union(alone.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long"), F.lit(1).cast("long")))


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep the document with the smallest id of every class of similar ones."""
    rest = similar_documents(docs, threshold).filter(F.col("doc_id") != F.col("class_id")).select("doc_id")
    return docs.join(rest, "doc_id", "left_anti").select(*docs.columns)
