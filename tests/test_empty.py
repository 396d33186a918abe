"""Every batch operator on a dataset without purchases, and with an empty register."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.operators import approx, customers, recommend, segments, synthetic
from tests.fixture import Fixture


@pytest.fixture(scope="module")
def fx(spark):
    return Fixture(spark, purchases=[])


def test_generation_from_empty_register(spark, fx):
    none = fx.customers.limit(0)
    assert synthetic.generate_purchases(none, fx.products, n=10, as_of=dt.date(2024, 1, 1)).count() == 0
