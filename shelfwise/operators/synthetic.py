"""Stand-in source data generated as distributed Spark jobs.

Every value is a pure function of ``(seed, row id, field)`` through a 64-bit
hash, so the same parameters give the same rows however the work is
partitioned, and generation scales with the cluster (no driver-side lists of
rows). Purchases draw customers and products uniformly with replacement from
given tables: both tables are numbered densely by id with a distributed rank
and each purchase picks a number by hash.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.joins import join_bounded
from shelfwise.functions.ranking import global_rank
from shelfwise.functions.columns import money

DEFAULT_CATEGORIES = ["Electronics", "Home", "Sports", "Fashion", "Books", "Toys", "Garden", "Grocery"]
DEFAULT_CITIES = ["Port Amber", "Quillstead", "Novara Bay", "Elmsworth", "San Telur"]

# Syllables for invented product words and person names.
_SYLLABLES = ["ba", "ce", "di", "fo", "gu", "la", "me", "ni", "po", "ru", "sa", "te", "vi", "zo", "ra", "lu"]
_GIVEN = ["Ana", "Luis", "Eva", "Noa", "Iker", "Lucía", "Mateo", "Sara", "Hugo", "Vera", "Leo", "Inés"]
_FAMILY = ["García", "Rojas", "Díaz", "Torres", "Vargas", "Castro", "Ortiz", "Suárez", "Molina", "Pardo"]


def _draw(seed: int, row_id: Column | str, field: str, modulus: Column | int) -> Column:
    """Uniform whole number in ``[0, modulus)`` for one field of one row (0 if ``modulus`` < 1)."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    m = F.greatest(modulus if isinstance(modulus, Column) else F.lit(modulus), F.lit(1))
    return F.pmod(F.xxhash64(F.lit(seed), rid, F.lit(field)), m)


def _pick(values: list[str], seed: int, row_id: str, field: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, row_id, field, len(values)) + 1).cast("int"))


def _word(seed: int, row_id: str, field: str, syllables: int = 3) -> Column:
    parts = [_pick(_SYLLABLES, seed, row_id, f"{field}{i}") for i in range(syllables)]
    return F.initcap(F.concat(*parts))


def generate_products(spark: SparkSession, n: int = 50, seed: int = 0, categories: list[str] | None = None) -> DataFrame:
    """Catalog of ids 1..n: an invented capitalised word, a category, a price from 10 to 500."""
    cats = categories or DEFAULT_CATEGORIES
    cents = _draw(seed, "id", "price", 49_001) + F.lit(1_000)
    return spark.range(1, n + 1).select(
        F.col("id").alias("product_id"),
        _word(seed, "id", "name").alias("product_name"),
        _pick(cats, seed, "id", "category").alias("category"),
        (cents / F.lit(100)).cast("decimal(18,2)").alias("price"),
    )


def generate_customers(spark: SparkSession, n: int = 500, seed: int = 0, as_of: dt.date | None = None, cities: list[str] | None = None) -> DataFrame:
    """Register of ids 1..n: a name, an address, a city, a signup date in the last 365 days."""
    as_of = as_of or dt.date.today()
    towns = cities or DEFAULT_CITIES
    given = _pick(_GIVEN, seed, "id", "given")
    family = _pick(_FAMILY, seed, "id", "family")
    return spark.range(1, n + 1).select(
        F.col("id").alias("customer_id"),
        F.concat_ws(" ", given, family).alias("name"),
        F.concat(F.lower(_word(seed, "id", "mail", 2)), F.col("id").cast("string"), F.lit("@example.com")).alias("email"),
        _pick(towns, seed, "id", "city").alias("city"),
        F.date_sub(F.lit(as_of), _draw(seed, "id", "signup", 365).cast("int")).alias("signup_date"),
    )


def generate_purchases(customers: DataFrame, products: DataFrame, n: int = 10_000, seed: int = 0, as_of: dt.date | None = None, days: int = 180) -> DataFrame:
    """``n`` purchases (ids 1..n) drawn uniformly, with replacement, from the given tables.

    Quantity is 1 to 5, the date lies in the ``days`` days ending at
    ``as_of``, independent of the customer's signup, and the unit price is
    the drawn product's catalog price (null if that price is null).
    """
    spark = customers.sparkSession
    as_of = as_of or dt.date.today()
    customer_numbers = global_rank(customers.select("customer_id").distinct(), ["customer_id"], rank_col="_customer_number")
    product_numbers = global_rank(
        products.select("product_id", money("price").alias("unit_price")).dropDuplicates(["product_id"]), ["product_id"], rank_col="_product_number"
    )
    n_customers = customer_numbers.select(F.count(F.lit(1))).scalar()
    n_products = product_numbers.select(F.count(F.lit(1))).scalar()
    draws = spark.range(1, n + 1).select(
        F.col("id").alias("purchase_id"),
        (_draw(seed, "id", "customer", n_customers) + 1).alias("_customer_number"),
        (_draw(seed, "id", "product", n_products) + 1).alias("_product_number"),
        F.date_sub(F.lit(as_of), _draw(seed, "id", "date", days).cast("int")).alias("purchase_date"),
        (_draw(seed, "id", "quantity", 5) + 1).alias("quantity"),
    )
    with_customer = draws.join(customer_numbers, "_customer_number")
    with_product = join_bounded(with_customer, product_numbers, "_product_number", store=False)
    return with_product.select("purchase_id", "customer_id", "product_id", "purchase_date", "quantity", "unit_price")
