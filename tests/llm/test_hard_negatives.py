"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def mined(rows: list[tuple], anchor) -> list[tuple]:
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    dot = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    out = []
    for a in filter(anchor, usable):
        ranked = sorted((-dot(a, b), b) for b in usable if b != a)
        for p, positive in [x for x in ranked if usable[x[1]][0] == usable[a][0]][:5]:
            fit = [(s, b) for s, b in ranked if usable[b][0] != usable[a][0] and -30 * p <= -100 * s <= -90 * p]
            out += [(a, positive, rank, b, -p, -s) for rank, (s, b) in enumerate(fit[:10], 1)]
    return sorted(out)


def made(rng: np.random.Generator, n: int, spread: float) -> list[tuple]:
    """Vectors of several lengths, more alike the smaller the spread, with copies."""
    centres = rng.normal(size=(6, 12))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + spread * rng.normal(size=12)).astype(np.float32) * np.float32(1 + i % 3)) for i in range(n)]
    return [(i, label, v.tolist()) for i, label, v in rows] + [(n + i, i % 4, rows[3][2].tolist()) for i in range(30)]


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_comparison_of_all_rows(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", 10)
    monkeypatch.setattr(hard_negatives, "BUCKET", 40)
    rows = made(np.random.default_rng(4), 400, spread)
    odd = [(900, None, [1.0] * 12), (910, 1, None), (920, 1, [1.0, None]), (930, 1, [float("nan")]), (940, 1, [float("-inf")]), (950, 1, []), (960, 2, [0.0] * 12), (970, 9, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd + rows[:3], SCHEMA).withColumn("group", F.lit("a column of the input"))
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in found) == mined(rows + odd, lambda i: i % 10 == 0)


def test_ranges_skip_rows_and_lose_none():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(50, 12)), 40, axis=0) + rng.normal(size=(2000, 12)) / 50
    (bucket,) = hard_negatives.buckets(np.arange(2000), np.arange(2000), vectors / np.linalg.norm(vectors, axis=1)[:, None])
    anchors = bucket.vectors[::40]
    exact = anchors @ bucket.vectors.T
    least = np.sort(exact, axis=1)[:, -5]
    found = bucket.scores(anchors, least)
    assert np.isneginf(found).mean() > 0.9
    reached = exact >= least[:, None]
    assert np.allclose(exact[reached], found[reached])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [1.0])], SCHEMA)
    assert hard_negatives.hard_negatives(alone, F.lit(True)).count() == 0
