"""A small hand-checked dataset: repeat purchases, ties, namesakes, product 0,
both price-band edges, an unsold product and a customer without purchases.
All names and addresses are made up for the tests."""

from __future__ import annotations

from shelfwise.operators import normalize as nz
from shelfwise.schemas import RAW_CUSTOMERS, RAW_PRODUCTS, RAW_PURCHASES, RAW_SEGMENTS

CUSTOMERS = [
    (1, "Ana", "c1@example.com", "Cali", "2023-06-01"),
    (2, "Luis", "c2@example.com", "Cali", "2023-06-02"),
    (3, "Ana", "c3@example.com", "Bogotá", "2023-06-03"),
    (4, "Eva", "c4@example.com", "Bogotá", "2023-06-04"),
    (5, "Noa", "c5@example.com", "Medellín", "2023-06-05"),
]

SEGMENTS = [(1, 0), (2, 0), (3, 1), (4, 1), (5, None)]

PRODUCTS = [
    (0, "Lamp", "Home", 49.99),
    (1, "Ball", "Sports", 50.00),
    (2, "Novel", "Books", 149.99),
    (3, "Radio", "Home", 150.00),
    (4, "Lamp", "Toys", 20.00),
    (5, "Kite", "Toys", 300.00),
]

PURCHASES = [
    (1, 1, 0, "2024-01-01", 1, 49.99),
    (2, 1, 0, "2024-01-05", 4, 49.99),
    (3, 1, 1, "2024-01-05", 2, 50.00),
    (4, 2, 0, "2024-01-02", 1, 49.99),
    (5, 2, 1, "2024-01-03", 1, 50.00),
    (6, 2, 2, "2024-01-04", 3, 149.99),
    (7, 2, 3, "2024-01-06", 1, 150.00),
    (8, 3, 3, "2024-01-07", 5, 150.00),
    (9, 3, 4, "2024-01-08", 2, 20.00),
    (10, 4, 3, "2024-01-09", 1, 150.00),
]


def with_recorded_at(rows):
    from datetime import datetime

    return [(*r, datetime(2024, 1, 10, 12, 0, 0)) for r in rows]


class Fixture:
    """Raw and typed DataFrames of the small dataset, optionally altered."""

    def __init__(self, spark, customers=CUSTOMERS, products=PRODUCTS, purchases=PURCHASES, segments=SEGMENTS):
        self.spark = spark
        self.raw_customers = spark.createDataFrame(customers, RAW_CUSTOMERS)
        self.raw_products = spark.createDataFrame(products, RAW_PRODUCTS)
        self.raw_purchases = spark.createDataFrame(with_recorded_at(purchases), RAW_PURCHASES)
        self.raw_segments = None if segments is None else spark.createDataFrame(segments, RAW_SEGMENTS)
        self.customers = nz.normalize_customers(self.raw_customers)
        self.products = nz.normalize_products(self.raw_products)
        self.purchases = nz.normalize_purchases(self.raw_purchases)
        self.members = None if segments is None else nz.segment_members(self.raw_segments, self.raw_customers)

    @property
    def raw(self):
        tables = {"customers": self.raw_customers, "products": self.raw_products, "purchases": self.raw_purchases}
        if self.raw_segments is not None:
            tables["segment_assignments"] = self.raw_segments
        return tables
