"""Basket rules and the recommendation backtest against plain Python."""

from __future__ import annotations

import datetime
from itertools import combinations

import pytest

from shelfwise.operators import backtest, rules


def test_rules_equal_those_counted_by_hand(spark):
    orders = [{1, 2, 3}, {1, 2}, {1, 2, 3}, {3}, {4}, {2, 3}, {1}, {9}]  # 9 is in no catalog
    lines = [(b * 10 + i, b, p) for b, items in enumerate(orders) for i, p in enumerate(sorted(items))]
    baskets = spark.createDataFrame([(u, b) for u, b, _ in lines] + [(999, 3)], "purchase_id bigint, basket_id bigint")
    purchases = spark.createDataFrame([(u, p) for u, _, p in [*lines, lines[0]]], "purchase_id bigint, product_id bigint")
    products = spark.createDataFrame([(p,) for p in (1, 2, 3, 4, 5)], "product_id bigint")
    got = rules.bought_together_rules(baskets, purchases, products, min_support=2 / 7, min_confidence=0.6).collect()

    known = orders[:-1]

    def count(items):
        return sum(set(items) <= order for order in known)

    expected = {}
    for size in (2, 3):
        for items in combinations((1, 2, 3, 4), size):
            for last in items:
                first = tuple(p for p in items if p != last)
                if count(items) >= 2 and count(items) / count(first) >= 0.6:
                    confidence = count(items) / count(first)
                    expected[first, last] = (count(items), count(items) / 7, confidence, confidence / (count([last]) / 7))
    found = {(tuple(r["antecedent"]), r["consequent"]): tuple(r)[2:] for r in got}
    assert found.keys() == expected.keys()
    for key, figures in expected.items():
        assert found[key] == pytest.approx(figures)


def test_backtest_counts_first_purchases_only(spark):
    old, late = datetime.date(2026, 1, 1), datetime.date(2026, 3, 1)
    rows = [(1, 10, old), (2, 10, old), (2, 11, old), (1, 11, late), (1, 10, late), (2, 12, late), (7, 10, late), (None, 11, late)]
    purchases = spark.createDataFrame(rows, "customer_id bigint, product_id bigint, purchase_date date")
    customers = spark.createDataFrame([(1,), (2,), (3,)], "customer_id bigint")
    members = spark.createDataFrame([(1, 0), (2, 0)], "customer_id bigint, segment int")
    products = spark.createDataFrame([(i, str(i), None, None) for i in (10, 11, 12)], "product_id bigint, product_name string, category string, price decimal(18,2)")
    got = {r["recommender"]: r for r in backtest.recommendation_backtest(customers, members, products, purchases, n=1).collect()}
    assert tuple(got["recommend_popular"])[1:] == (2, 2, 2, 1.0, 1.0, 1.0)
    assert tuple(got["recommend_by_segment"])[1:] == (2, 1, 1, 0.5, 1.0, 0.5)
    assert tuple(got["recommend"])[1:] == (2, 2, 2, 1.0, 1.0, 1.0)
    nobody = backtest.recommendation_backtest(customers, members, products, purchases.limit(0), n=1).collect()
    assert len(nobody) == 3 and all(r["hit_rate"] is None and r["test_customers"] == 0 for r in nobody)
