"""Exact verification of similar sets that share a bucket.

Sketches put similar items into common buckets. Here every pair of items that
shares one is compared exactly, without ever writing out the pairs:

* buckets with the same members are compared once;
* a bucket's items meet in one task, as a matrix of common elements; a bucket
  above ``BLOCK`` items is cut into blocks, and each pair of blocks is a task;
* a pair that shares several buckets counts in the first of them;
* each task reports, per item, how many links it has and one item to join it
  with, which is enough to count links and to form components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 512
Sets = tuple[np.ndarray, np.ndarray]  # elements of all sets in a row, and where each begins


def shared_buckets(members: DataFrame) -> DataFrame:
    """Items with the buckets in which they meet others: ``item``, ``buckets``, ``sizes``.

    ``members`` has ``bucket`` and ``item`` (both long), each pair once. Of buckets
    with equal members only the first is kept. Membership is compared by count and
    two sums of hashes.
    """
    dealt = members.select("bucket", "item").repartition("bucket")
    groups = dealt.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum(F.xxhash64("item").bitwiseAND(0xFFFFFFFFFF)).alias("sum"),
        F.sum(F.xxhash64("item", F.lit(1)).bitwiseAND(0xFFFFFFFFFF)).alias("sum2"),
    )
    groups = groups.filter(F.col("size") > 1)
    met = dealt.join(groups.hint("shuffle_hash"), "bucket")  # few buckets have two members; spares sorting all
    first = groups.groupBy("size", "sum", "sum2").agg(F.min("bucket").alias("first"))
    return (
        met.join(first, ["size", "sum", "sum2"])
        .groupBy("item")
        .agg(F.collect_set(F.struct(F.col("first").alias("bucket"), "size")).alias("found"))
        .select("item", F.col("found.bucket").alias("buckets"), F.col("found.size").alias("sizes"))
    )


def _common(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Matrix of the number of elements that each two sets have in common."""
    n = len(starts) - 1
    owner = np.repeat(np.arange(n), np.diff(starts))
    order = np.argsort(elements, kind="stable")
    values, owner = elements[order], owner[order]
    new = np.r_[True, values[1:] != values[:-1]][: len(values)]
    column = np.cumsum(new) - 1
    several = np.bincount(column)[column] > 1 if len(column) else np.zeros(0, bool)
    column, owner = column[several], owner[several]
    total = np.zeros((n, n), np.float32)
    if len(column):
        column = np.cumsum(np.r_[True, column[1:] != column[:-1]]) - 1
        for low in range(0, int(column[-1]) + 1, 4096):
            a, b = np.searchsorted(column, [low, low + 4096])
            inside = np.zeros((n, min(4096, int(column[-1]) + 1 - low)), np.float32)
            inside[owner[a:b], column[a:b] - low] = 1
            total += inside @ inside.T
    return total


def _meet(sets: Sets, earlier: Sets, blocks: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """New links of each item, and the first item of its component within the task."""
    common, sizes = _common(*sets), np.diff(sets[1])
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-4
    np.fill_diagonal(linked, False)
    if blocks.min() != blocks.max():
        linked &= blocks[:, None] != blocks[None, :]
    counted = linked & (_common(*earlier) == 0) if linked.any() else linked
    first = np.arange(len(sizes))
    while linked.any():
        lower = np.minimum(first, np.where(linked, first[None, :], len(first)).min(axis=1))
        if (lower == first).all():
            break
        first = lower
    return counted.sum(axis=1), first


def _pair(sets: Sets, earlier: Sets, threshold: float) -> tuple[int, bool]:
    """As :func:`_meet` for two items: 1 if their link is new, and whether they are linked."""
    (values, starts), (before, cuts) = sets, earlier
    ordered = np.sort(values)
    common = np.count_nonzero(ordered[1:] == ordered[:-1])
    linked = common >= threshold * (len(values) - common) - 1e-4
    return int(linked and not np.isin(before[: cuts[1]], before[cuts[1] :]).any()), bool(linked)


def _cut(sets: Sets, a: int, b: int) -> Sets:
    values, starts = sets
    return values[starts[a] : starts[b]], starts[a : b + 1] - starts[a]


def _joined(parts: list[Sets]) -> Sets:
    sizes = np.concatenate([np.diff(starts) for _, starts in parts])
    return np.concatenate([values for values, _ in parts]), np.r_[0, np.cumsum(sizes)]


def link_items(items: DataFrame, content: str, elements: Callable[[pa.Array], Sets], threshold: float) -> DataFrame:
    """Compare all items that share a bucket: ``item``, ``other``, ``n_links`` per task.

    ``items`` has ``item``, ``buckets``, ``sizes`` and a column ``content`` that
    ``elements`` turns into sets of distinct integers. ``other`` is linked to
    ``item`` directly or through further items; sums of ``n_links`` are exact.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    tasks = (
        items.select("item", content, "buckets", F.explode(F.arrays_zip("buckets", "sizes")).alias("at"))
        .select("item", content, "buckets", F.col("at.buckets").alias("bucket"), F.col("at.sizes").alias("size"))
        .select("*", blocks.alias("blocks"))
        .select("*", own.alias("block"))
        .select("item", content, "bucket", "block", F.filter("buckets", lambda b: b < F.col("bucket")).alias("earlier"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
        .select("item", content, "bucket", "block", "earlier", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    )
    key = ["bucket", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[list[tuple]]:
            """Each group in parts: one, or several where it spans batches."""
            held: list[tuple] = []
            last = None
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids = np.stack([batch.column(k).to_numpy() for k in key])
                before = batch.column("earlier")
                earlier = before.flatten().to_numpy(), np.r_[0, np.cumsum(before.value_lengths().to_numpy())]
                sets, item, block = elements(batch.column(content)), batch.column("item").to_numpy(), batch.column("block").to_numpy()
                cuts = np.r_[0, np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0)) + 1, batch.num_rows].tolist()
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    if held and (a or last != ids[:, 0].tolist()):
                        yield held
                        held = []
                    held.append((item[a:b], block[a:b], _cut(sets, a, b), _cut(earlier, a, b), ids[1, a] != ids[2, a]))
                last = ids[:, -1].tolist()
            if held:
                yield held

        def report(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out, strict=True)], ["item", "other", "n_links"])

        out: list[tuple] = []
        for parts in groups():
            item, block = (np.concatenate([p[i] for p in parts]) if len(parts) > 1 else parts[0][i] for i in (0, 1))
            if len(item) < 2 or parts[0][4] and (block == block[0]).all():
                continue  # nobody to meet, or a block whose partner is empty
            sets, earlier = (_joined([p[i] for p in parts]) if len(parts) > 1 else parts[0][i] for i in (2, 3))
            if len(item) == 2:
                n, linked = _pair(sets, earlier, threshold)
                if linked:
                    out.append((item, item[::-1], [n, n]))
            else:
                n, first = _meet(sets, earlier, block, threshold)
                some = (n > 0) | (first != np.arange(len(item)))
                out.append((item[some], item[first[some]], n[some]))
            if len(out) >= 2000:
                yield report(out)
                out = []
        if out:
            yield report(out)

    return tasks.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "item long, other long, n_links long")
