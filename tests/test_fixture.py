"""Operators on the small hand-checked dataset, including its variants."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shelfwise.operators import customers as cust
from shelfwise.operators import recommend as rec
from shelfwise.operators import segments, warehouse
from tests.fixture import PURCHASES, Fixture


@pytest.fixture(scope="module")
def fx(spark):
    return Fixture(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_matrix_is_mean_quantity(fx):
    got = rows(warehouse.customer_product_matrix(fx.purchases), "customer_id", "product_id", "mean_quantity")
    assert got == [(1, 0, 2.5), (1, 1, 2.0), (2, 0, 1.0), (2, 1, 1.0), (2, 2, 3.0), (2, 3, 1.0), (3, 3, 5.0), (3, 4, 2.0), (4, 3, 1.0)]


def test_top_products_per_customer_break_ties_by_id(fx):
    got = rows(warehouse.customer_top_products(fx.purchases), "customer_id", "product_id", "times_bought")
    assert got == [(1, 0, 2), (1, 1, 1), (2, 0, 1), (2, 1, 1), (2, 2, 1), (3, 3, 1), (3, 4, 1), (4, 3, 1)]


def test_lookup_by_name_returns_every_namesake(fx):
    got = rows(cust.customer_lookup_by_name(fx.customers, fx.purchases, "Ana"), "customer_id", "total_spend", "purchase_count")
    assert got == [(1, Decimal("349.95"), 3), (3, Decimal("790.00"), 2)]
    assert cust.customer_lookup_by_name(fx.customers, fx.purchases, "ana").count() == 0


def test_purchase_history_newest_first(fx):
    history = cust.purchase_history(fx.purchases, fx.products).filter("customer_id = 1").orderBy("rank")
    assert [(r["purchase_id"], r["line_total"]) for r in history.collect()] == [(3, Decimal("100.00")), (2, Decimal("199.96")), (1, Decimal("49.99"))]


def test_recommend_both_methods(fx):
    got = rec.recommend(fx.customers, fx.members, fx.products, fx.purchases).collect()
    seg = sorted((r["customer_id"], r["product_id"], r["score"]) for r in got if r["method"] == "segment")
    glob = sorted((r["customer_id"], r["product_id"], r["score"]) for r in got if r["method"] == "global")
    assert seg == [(1, 2, 1), (1, 3, 1), (4, 4, 1)]
    assert glob == sorted([(2, 4, 1), (2, 5, 0), (3, 0, 3), (3, 1, 2), (3, 2, 1), (3, 5, 0), (5, 0, 3), (5, 3, 3), (5, 1, 2), (5, 2, 1), (5, 4, 1)])


def test_recommend_without_segments_equals_popular(fx):
    a = rows(rec.recommend(fx.customers, None, fx.products, fx.purchases), "customer_id", "rank", "product_id", "method")
    b = rows(rec.recommend_popular(fx.customers, fx.products, fx.purchases), "customer_id", "rank", "product_id", "method")
    assert a == b


def test_segment_profiles_and_cities(fx):
    assert rows(segments.segment_profiles(fx.members, fx.purchases), "segment", "customer_count", "mean_spend") == [(0, 2, 524.955), (1, 2, 470.0)]
    assert rows(segments.segment_top_cities(fx.members, fx.customers), "segment", "city", "customer_count") == [(0, "Cali", 2), (1, "Bogotá", 2)]


def test_customer_who_bought_everything_gets_nothing(spark):
    extra = PURCHASES + [(11, 2, 4, "2024-01-10", 1, 20.00), (12, 2, 5, "2024-01-10", 1, 300.00)]
    fx = Fixture(spark, purchases=extra)
    got = rec.recommend(fx.customers, fx.members, fx.products, fx.purchases).filter("customer_id = 2")
    assert got.count() == 0


def test_segmented_non_buyer_gets_segment_favourites(spark):
    segs = [(1, 0), (2, 0), (3, 1), (4, 1), (5, 0)]
    fx = Fixture(spark, segments=segs)
    got = rec.recommend(fx.customers, fx.members, fx.products, fx.purchases).filter("customer_id = 5").orderBy("rank")
    assert [(r["product_id"], r["method"]) for r in got.collect()] == [(0, "segment"), (1, "segment"), (2, "segment"), (3, "segment")]


def test_guest_purchase_dropped_from_customer_tables(spark):
    fx = Fixture(spark, purchases=PURCHASES + [(11, None, 0, "2024-01-10", 1, 49.99)])
    assert warehouse.customer_product_matrix(fx.purchases).filter("customer_id IS NULL").count() == 0
    assert warehouse.customer_spend(fx.purchases).filter("customer_id IS NULL").count() == 0
    assert warehouse.enriched_purchases(fx.purchases, fx.products).filter("customer_id IS NULL").count() == 1
    popularity = warehouse.product_popularity(fx.purchases, fx.products).filter("product_id = 0").first()
    assert popularity["purchase_count"] == 4


def test_copies_count_once(spark):
    fx = Fixture(spark, purchases=PURCHASES + [PURCHASES[0], PURCHASES[0]])
    assert rows(warehouse.customer_purchase_counts(fx.purchases), "customer_id", "purchase_count")[0] == (1, 3)


def test_name_lookup_is_exact_across_unicode_forms(spark):
    # Names made up for the test: the same name composed, decomposed and with a trailing space.
    people = [
        (1, "José", "a@example.com", "Cali", "2023-06-01"),
        (2, "José", "b@example.com", "Cali", "2023-06-01"),
        (3, "José ", "c@example.com", "Cali", "2023-06-01"),
        (4, "José", "d@example.com", "Cali", "2023-06-01"),
    ]
    fx = Fixture(spark, customers=people)
    got = sorted(r["customer_id"] for r in cust.customer_lookup_by_name(fx.customers, fx.purchases, "José").collect())
    assert got == [1, 4]
    recs = rec.recommend(cust.customers_named(fx.customers, "José"), fx.members, fx.products, fx.purchases)
    assert {r["customer_id"] for r in recs.collect()} == {2}
