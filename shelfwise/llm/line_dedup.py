"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

A line is the set of its runs of eight characters. MinHash bands bring similar
lines together, exact Jaccard similarity decides, and distributed union-find
joins what is linked. Of each component the first line by document and position
stays; all its other occurrences go.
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

RUN = 8
BANDS, ROWS = 12, 5
SLICE = 256
"""Lines that are hashed together: few enough to stay in the processor's cache."""


def character_runs(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of eight characters, and the line each belongs to."""
    texts = lines.to_pylist()
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    if len(chars) < RUN:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        two = chars[:-1] * np.uint64(0x9E3779B97F4A7C15) + chars[1:]
        four = (two[:-2] ^ (two[:-2] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + two[2:]
        eight = (four[:-4] ^ (four[:-4] >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) + four[4:]
        eight ^= eight >> np.uint64(32)
        eight *= np.uint64(0xD6E8FEB86659FD93)
    runs = np.maximum(sizes - RUN + 1, 0)
    owner = np.repeat(np.arange(len(texts)), runs)
    begins = np.cumsum(sizes) - sizes
    within = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    return eight[begins[owner] + within], owner


def run_sets(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct runs in a row (56 bits of their hashes), and where each line begins."""
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for low in range(0, len(lines), SLICE):
        part = lines.slice(low, SLICE)
        values, owner = character_runs(part)
        # a line's place in its slice, in the top byte, keeps the line's runs together
        keys = np.sort((owner.astype(np.uint64) << np.uint64(56)) | (values >> np.uint64(8)))
        keys = keys[np.r_[True, keys[1:] != keys[:-1]][: len(keys)]]
        found.append(keys & np.uint64(2**56 - 1))
        sizes.append(np.bincount((keys >> np.uint64(56)).astype(np.int64), minlength=len(part)))
    return np.concatenate(found), np.cumsum(np.concatenate(sizes))


def band_keys(lines: DataFrame) -> DataFrame:
    """Band keys (``keys``) of each ``line`` with id ``item``, once per batch.

    All hashes of a line are dealt over as many bins as the signature has values,
    and each bin keeps its least; an empty bin borrows from the next full one. A
    line of fewer than four runs can only be equal to another, never merely
    similar, and has no keys.
    """
    bins = BANDS * ROWS

    def keys_of(part: pa.RecordBatch) -> pa.RecordBatch:
        values, owner = character_runs(part.column("line"))
        full = np.bincount(owner, minlength=part.num_rows) >= 4
        none = np.uint64(2**64 - 1)
        least = np.full((part.num_rows, bins), none)
        place = ((values >> np.uint64(40)) * np.uint64(bins)) >> np.uint64(24)
        np.minimum.at(least.reshape(-1), owner * bins + place.astype(np.int64), values & np.uint64(2**40 - 1))
        least, item = least[full], part.column("item").to_numpy()[full]
        for _ in range(bins):
            empty = least == none
            if not empty.any():
                break
            next_one = np.roll(least, -1, axis=1)
            least = np.where(empty & (next_one != none), next_one + np.uint64(2**41), least)
        keys = np.zeros((len(item), BANDS), np.uint64)
        with np.errstate(over="ignore"):
            for r in range(ROWS):
                keys = (keys ^ least[:, r::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(32)
            keys += np.arange(BANDS, dtype=np.uint64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel().view(np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(item), lists], ["item", "keys"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first = np.unique(batch.column("item").to_numpy(), return_index=True)
            once = batch.take(pa.array(first))
            for low in range(0, once.num_rows, SLICE):
                yield keys_of(once.slice(low, SLICE))

    return lines.select("item", "line").mapInArrow(sign, "item long, keys array<long>")


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Positions to remove: ``doc_id``, ``gone`` (array of line numbers from 0).

    Lines without a character other than white space are left alone. Lines are
    identified by a 64-bit hash.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    lines = lines.select("doc_id", "at", F.xxhash64("line").alias("item"), "line")
    keys = stash(band_keys(lines).dropDuplicates(["item"]), "band-keys")
    shared = stash(shared_buckets(keys.select("item", F.explode("keys").alias("bucket"))), "similar-lines")
    texts = lines.select("item", "line").join(shared, "item").dropDuplicates(["item"])
    links = stash(link_items(texts, "line", run_sets, threshold).select(F.col("item").alias("a"), F.col("other").alias("b")), "line-links")
    classes = connected_components(links).select(F.col("node").alias("item"), "component")
    placed = lines.select("doc_id", "at", "item").join(classes, "item", "left").select("doc_id", "at", F.coalesce("component", "item").alias("class"))
    placed = stash(placed, "line-classes")
    first = placed.groupBy("class").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    rest = placed.join(first, "class").filter(F.struct("doc_id", "at") != F.col("first"))
    return rest.groupBy("doc_id").agg(F.collect_set("at").alias("gone"))


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents with repeated lines removed; other columns are unchanged.

    A document that had words and loses all of them is dropped: what it said
    stands elsewhere. Null and blank texts stay as they are.
    """
    gone = repeated_lines(docs, threshold)
    # other columns travel in a struct, where their names can't clash
    others = F.struct("doc_id", *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")])

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    split_once = F.get(F.transform(F.array(F.split("text", "\n")), rest), 0)
    cut = docs.select("doc_id", "text", others.alias("others")).join(gone, "doc_id", "left")
    cut = cut.select("gone", "others", F.when(F.col("gone").isNull(), F.col("text")).otherwise(split_once).alias("text"))
    kept = cut.filter(F.col("gone").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])
