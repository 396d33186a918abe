"""Importance resampling against a plain computation."""

from __future__ import annotations

import hashlib
import math
import os
import zlib

import pytest

from shelfwise.llm import importance
from tests.llm import brute


def features(text: str | None) -> list[int]:
    words = brute.lower_words(text)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def resampled(docs: list[tuple[int, str | None]], target: list[str | None]) -> dict:
    s, t = [0] * 10_000, [0] * 10_000
    for counts, texts in ((s, [x for _, x in docs]), (t, target)):
        for text in texts:
            for b in features(text):
                counts[b] += 1
    all_s, all_t = sum(s), sum(t)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in range(10_000)]
    out, eligible = {}, []
    for i, text in docs:
        found = features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if len(brute.lower_words(text)) >= 20:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[: 5 * len(eligible) // 100], 1):
        out[i][3] = rank
    return {i: tuple(x) for i, x in out.items()}


@pytest.mark.parametrize("sizes", [(0, 5), (3, 0), (7, 1), (1, 70_000)])
def test_checksums_of_joined_strings(sizes):
    import numpy as np

    a, b = (os.urandom(n) for n in sizes)
    joined = importance.append(np.array([zlib.crc32(a)], np.uint32), np.array([zlib.crc32(b)], np.uint32), np.array([len(b)]))
    assert joined[0] == zlib.crc32(a + b)
