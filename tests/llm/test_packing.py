"""Encoding and packing of documents against the tokenizer library and plain best fit."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from shelfwise.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer file")

# made-up texts whose parts could be cut in the wrong place
BORDERS = [
    "don't 'store' ('s 'S a'sb 'll7 7'll \"'tis\" rock'n'roll", "áb é. .́x ≠ a≠b", "x<|endoftext|>y .<|startoftext|>. <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "\x01 a\x01b \x01\x01", "a b c\x85d\x1ce\x0bf", "12,345.67-8 x²½ ٣٤", "日本語。テスト、です!", "K İstanbul ΣΑΣ ß", "—a— …b… 'é' 'sé", "a" * 3000 + "." * 3000,
]


@pytest.mark.parametrize("largest", [30, 60, 100])
def test_few_sequences_are_used(spark, monkeypatch, largest):
    monkeypatch.setattr(packing, "PART_ITEMS", 100)
    rng = random.Random(largest)
    sizes = [rng.randint(1, largest) for _ in range(3000)]
    rows = packing.pack(spark.createDataFrame(list(enumerate(sizes)), "item long, length long"), 100).collect()
    assert sorted(r.item for r in rows) == list(range(3000))
    used = len({r.sequence_id for r in rows})
    together = packing.best_fit(np.array(sizes), 100)[0].max() + 1
    assert sum(sizes) <= 100 * used and used <= 1.04 * together + 1


def test_nothing_to_pack(spark):
    assert packing.pack(spark.createDataFrame([], "item long, length long"), 100).count() == 0
