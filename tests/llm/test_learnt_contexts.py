"""Contexts that personal data is learnt from. All numbers and addresses are made up."""

import random

from pyspark.sql import functions as F

from shelfwise.llm import personal_data
from shelfwise.llm import spans as sp


def found(spark, texts):
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {r.doc_id: [(s.kind, s.match) for s in r.found] for r in rows}


def test_found_values_teach_contexts_and_numbers_are_whole(spark):
    texts = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)} phone: +1 555 010 {i:04d} today" for i in range(400)]
    # found after 'phone:', these teach 'mobile', which no pattern match ever follows
    numbers = [f"555 011 {i:04d}" for i in range(30)]
    texts += [f"my phone: {x} now" for x in numbers] + [f"his mobile {x} now" for x in numbers]
    texts += ["her mobile (555) 010-9999 now", "a room 555 010 9999 now"]
    got = found(spark, texts)
    assert all(got[400 + i] == got[430 + i] == [("phone", x)] for i, x in enumerate(numbers))
    assert got[460] == [("phone", "(555) 010-9999")] and got[461] == []


def test_a_context_does_not_vouch_for_itself(spark):
    texts = [f"the server version 10.0.0.{i} runs" for i in range(20)] + [f"the server version 3.{i} runs" for i in range(25)]
    got = found(spark, texts)
    assert all(got[i] for i in range(20)) and not any(got[20 + i] for i in range(25))


def test_spans_apart_equal_all_pairs(spark):
    rng = random.Random(4)

    def some(n):
        at, out = 0, []
        for _ in range(n):
            at += rng.randrange(1, 9)
            out.append((at, 0, at + rng.randrange(1, 5), "", "", ""))
            at = out[-1][2]
        return out

    cases = [(i, some(n), some(m) + some(m // 2)) for i, (n, m) in enumerate([(0, 0), (0, 5), (5, 0), (1, 1), (255, 300), (256, 90), (257, 400), (1500, 800)])]
    rows = spark.createDataFrame(cases, f"id int, spans array<{sp.SPAN}>, taken array<{sp.SPAN}>").select("id", sp.apart(F.col("spans"), F.col("taken")).alias("free"))
    free = {r.id: [tuple(s) for s in r.free] for r in rows.collect()}
    assert free == {i: [o for o in spans if not any(s[0] < o[2] and o[0] < s[2] for s in taken)] for i, spans, taken in cases}


def test_many_identifiers_in_one_text(spark):
    got = found(spark, ["a1@b.example x9 " * 50_000])
    assert len(got[0]) == 50_000
