"""Mine hard negatives: for an anchor and a similar row, the best rows of other labels that are less similar.

Similarity is the inner product of scaled integer vectors. Anchors and rows meet in
cells of bounded size. In a cell, rows lie in buckets by length, and each bucket keeps
a sorted list of every coordinate. A score that must at least be reached limits the
angle to the anchor, hence the range in which the row's value of a coordinate can
lie. Where the ranges of an anchor's largest coordinates leave few rows, only those
in all ranges are compared; elsewhere the whole bucket is, as one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ranking import top_n_per_group
from shelfwise.llm.storage import stash

CELL_ROWS, CELL_ANCHORS = 16_384, 1_024
BUCKET = 2_048
FOCUS = 3
"""Coordinates of an anchor whose ranges are looked up."""
SELECTIVE = 0.1
"""Share of a bucket below which candidates are picked one by one."""


@dataclass
class Bucket:
    """Rows of similar length, by falling length, with their coordinates in order."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    def __post_init__(self) -> None:
        self.units = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, 0)

    def scores(self, anchors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Inner products with each anchor; -inf where they can't reach the anchor's ``least``."""
        out = np.full((len(anchors), len(self.ids)), -np.inf)
        sizes = np.linalg.norm(anchors, axis=1)
        longest = sizes * self.lengths[0]
        # a bit more than the exact angle, so that rounding loses nothing
        cosine = np.where(longest > 0, least / np.maximum(longest, 1e-300), np.where(least > 0, 2.0, -1.0)) - 1e-9
        near = np.flatnonzero(cosine <= 1)
        angle = np.arccos(np.maximum(cosine[near], -1))
        units = anchors[near] / np.maximum(sizes[near], 1e-300)[:, None]
        focus = np.argsort(-np.abs(units), axis=1)[:, :FOCUS]
        own = np.arccos(np.clip(np.take_along_axis(units, focus, 1), -1, 1))
        low = np.cos(np.minimum(own + angle[:, None], np.pi)) - 1e-9
        high = np.cos(np.maximum(own - angle[:, None], 0)) + 1e-9
        begin, end = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for f in np.unique(focus):
            at = focus == f
            begin[at] = np.searchsorted(self.sorted[:, f], low[at], "left")
            end[at] = np.searchsorted(self.sorted[:, f], high[at], "right")
        few = (end - begin).min(axis=1, initial=len(self.ids)) < SELECTIVE * len(self.ids)
        out[near[~few]] = anchors[near[~few]] @ self.vectors.T
        for i in np.flatnonzero(few):
            k = int((end[i] - begin[i]).argmin())
            rows = self.order[begin[i, k] : end[i, k], focus[i, k]]
            values = self.units[rows][:, focus[i]]
            rows = rows[((values >= low[i]) & (values <= high[i])).all(axis=1)]
            out[near[i], rows] = self.vectors[rows] @ anchors[near[i]]
        return out


def buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Iterator[Bucket]:
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    for low in range(0, len(order), BUCKET):
        part = np.sort(order[low : low + BUCKET])  # rows come by id, which settles ties
        part = part[np.argsort(-lengths[part], kind="stable")]
        yield Bucket(ids[part], labels[part], vectors[part], lengths[part])


class Best:
    """The ``k`` best rows of each anchor so far: higher scores first, then smaller ids."""

    def __init__(self, anchors: int, k: int) -> None:
        self.k = k
        self.scores = np.full((anchors, k), -np.inf)
        self.ids = np.zeros((anchors, k), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in more rows; a score of -inf leaves a row out."""
        least = self.scores[:, -1]
        if scores.shape[1] > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        anchor, row = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        old, place = np.nonzero(self.scores > -np.inf)
        anchor, score, found = np.r_[old, anchor], np.r_[self.scores[old, place], scores[anchor, row]], np.r_[self.ids[old, place], ids[row]]
        order = np.lexsort((found, -score, anchor))
        anchor, score, found = anchor[order], score[order], found[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        kept = rank < self.k
        self.scores[:] = -np.inf
        self.scores[anchor[kept], rank[kept]], self.ids[anchor[kept], rank[kept]] = score[kept], found[kept]

    def table(self, **columns: np.ndarray) -> pa.Table:
        """One row for each row found; ``columns`` hold a value for each anchor."""
        anchor, place = np.nonzero(self.scores > -np.inf)
        data = {name: values[anchor] for name, values in columns.items()}
        return pa.table(data | {"id": self.ids[anchor, place], "score": self.scores[anchor, place].astype(np.int64)})


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    whole = lists.combine_chunks()
    sizes = whole.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = whole.flatten().to_numpy()
    return out


def _width(*tables: pa.Table) -> int:
    return max((pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in tables), default=0)


def meet(anchors: DataFrame, rows: DataFrame, group: str, compare, schema: str) -> DataFrame:
    """Let all anchors and rows with equal ``group`` meet in cells, each compared by ``compare(anchors, rows)``.

    A group is cut into blocks of anchors and of rows, and every two of them share a
    cell. So a large group is many cells, and none grows with the data.
    """
    left, right = anchors.withColumn("group", F.col(group).cast("long")), rows.withColumn("group", F.col(group).cast("long"))
    sizes = right.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("row_blocks"))
    sizes = stash(left.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / CELL_ANCHORS).cast("int").alias("anchor_blocks")).join(sizes, "group"), "cells")

    def cut(side: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own[:-1])
        columns = [F.col(c).alias(c) for c in side.columns]  # both sides may stem from one table
        return side.join(sizes, "group").select(*columns, block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1]))

    cell = ["group", "row_block", "anchor_block"]
    met = cut(left, "anchor_blocks", "row_blocks").groupBy(*cell).cogroup(cut(right, "row_blocks", "anchor_blocks").groupBy(*cell))
    return met.applyInArrow(compare, schema)


def _positives(count: int):
    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, width = anchors["vec_id"].to_numpy(), _width(anchors, rows)
        vectors, best = _matrix(anchors["vector"], width), Best(len(ids), count)
        for bucket in buckets(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)):
            scores = bucket.scores(vectors, best.scores[:, -1])
            scores[ids[:, None] == bucket.ids] = -np.inf
            best.add(scores, bucket.ids)
        return best.table(anchor_id=ids).rename_columns(["anchor_id", "positive_id", "positive_score"])

    return compare


def _negatives(count: int, low: int, high: int):
    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        width = _width(anchors, rows)
        vectors, labels = _matrix(anchors["vector"], width), anchors["label"].to_numpy()
        # every anchor's positives in a row, and the anchor that each belongs to
        positives = anchors["positives"].combine_chunks()
        owner = np.repeat(np.arange(len(labels)), positives.value_lengths().to_numpy())
        positive, reached = (positives.flatten().field(f).to_numpy() for f in ("positive_id", "positive_score"))
        best = Best(len(owner), count)
        for bucket in buckets(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)):
            least = np.full(len(labels), np.inf)
            np.minimum.at(least, owner, np.maximum(best.scores[:, -1], low * reached / 100))
            scores = bucket.scores(vectors, least)
            scores[labels[:, None] == bucket.labels] = -np.inf
            each = scores[owner]
            each[(100 * each < (low * reached)[:, None]) | (100 * each > (high * reached)[:, None])] = -np.inf
            best.add(each, bucket.ids)
        found = best.table(anchor_id=anchors["vec_id"].to_numpy()[owner], positive_id=positive, positive_score=reached)
        return found.rename_columns(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return compare


def scaled_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, every component times ``scale`` and rounded down.

    Rows with a null label or vector, or with a component that is null or not finite,
    are left out; repeated rows count once.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN counts as greater than infinity
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.filter(F.col("label").isNotNull() & usable).select("vec_id", "label", vector.alias("vector")).dropDuplicates(["vec_id"])


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, shares: Sequence[int] = (30, 90), scale: int = 256
) -> DataFrame:
    """For every anchor and each of its ``positives`` best rows of the same label, up to ``negatives`` hard negatives.

    ``rows`` has ``vec_id`` (unique), ``label`` (integer) and ``embedding``;
    ``is_anchor`` picks the anchors among them. Negatives are the best rows of other
    labels whose score lies within ``shares`` per cent of the positive's. Equal scores
    come by ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``; no row where nothing
    fits. Scores are exact below 2^53. Vectors of unequal size are filled up with zeros.
    """
    # positives meet by label, negatives in one group
    table = stash(scaled_vectors(rows, scale).withColumn("whole", F.lit(0)), "scaled-vectors")
    anchors = table.filter(is_anchor)
    pairs = meet(anchors, table, "label", _positives(positives), "anchor_id long, positive_id long, positive_score long")
    nearest = top_n_per_group(pairs, ["anchor_id"], [F.desc("positive_score"), "positive_id"], positives)
    told = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = stash(anchors.join(told, "vec_id"), "anchors")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = meet(with_positives, table, "whole", _negatives(negatives, *shares), schema)
    ranked = top_n_per_group(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), "negative_id"], negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
