"""The chained corpus preparation on documents with planted faults."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from shelfwise.llm.queries import tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder")


def test_planted_faults_go_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lt", "rn", "st", "mp", "nd")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    clean = [prose(rng.randrange(60, 120)) for _ in range(200)]
    passage = prose(15)
    # made-up junk, copies and leaks
    planted = [" ".join(f"{w}###$$$" for w in prose(40).split()), "too short", clean[0], clean[1].replace(" ", "  ") + " end", f"{prose(30)} {passage.upper()} {prose(30)}"]
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(clean + planted)] + [(900, None, "en", None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    found = {r.doc_id: r.token_ids for r in out.collect()}
    assert set(found) == set(range(200))
    from tokenizers import Tokenizer

    assert found[5] == Tokenizer.from_file(tokenizer_file()).encode(clean[5]).ids
