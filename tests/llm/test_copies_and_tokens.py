"""Near copies of lines and documents, tokens and shards, against plain Python."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from shelfwise.llm import bpe, components, training_order
from tests.llm import brute

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer file")


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    found = components.connected_components(spark.createDataFrame([*links, (7, 7), (500, 500), (None, 1)], "a long, b long"))
    expected = brute.components(501, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert dict(found.collect()) == {n: expected[n] for n in linked}


@needs_tokenizer
def test_broken_bytes_decode_to_replacement_characters(spark):
    tokenizers = pytest.importorskip("tokenizers")
    lists = [(0, [220, 101, 102, 50256]), (1, []), (2, None), (3, [161, 247, 234]), (4, [64])]
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    got = {r.doc_id: r.decoded for r in bpe.decode(spark.createDataFrame(lists, "doc_id long, token_ids array<int>"), TOKENIZER).collect()}
    assert got == {i: library.decode(ids or [], skip_special_tokens=False) for i, ids in lists}


@pytest.mark.parametrize("count", [1, 2, 3, 10, 255, 1000, 4097])
def test_places_are_a_permutation(count):
    places = training_order.permute(np.arange(count), count, 9)
    assert sorted(places.tolist()) == list(range(count))
    assert count < 10 or places.tolist() != training_order.permute(np.arange(count), count, 10).tolist()
