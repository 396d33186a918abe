"""Declared schemas for the source tables and the typed warehouse tables.

Sources are always read with a declared schema (never inferred). Raw schemas
describe the tables as the source system hands them over: dates are
``YYYY-MM-DD`` text and money is a double. Typed schemas are what the
normalisation step produces: dates become ``DateType`` and money an exact
``decimal(18,2)``.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
"""Exact two-decimal amount used for prices."""

TOTAL = T.DecimalType(38, 2)
"""Exact two-decimal amount used for sums of money (line totals, spend)."""

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("signup_date", T.StringType()),
    ]
)

RAW_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

RAW_PURCHASES = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("purchase_date", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

RAW_SEGMENTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("segment", T.IntegerType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", MONEY),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

RAW_SCHEMAS = {
    "customers": RAW_CUSTOMERS,
    "products": RAW_PRODUCTS,
    "purchases": RAW_PURCHASES,
    "segment_assignments": RAW_SEGMENTS,
}
"""Raw schema of each source table, by table name."""

RECOMMENDATION_COLUMNS = [
    "customer_id",
    "rank",
    "product_id",
    "product_name",
    "category",
    "price",
    "score",
    "method",
]
"""Column order shared by every recommendation result."""
