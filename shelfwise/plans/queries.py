"""Job entry points over a folder of source tables.

Every function here has the signature ``(spark, data_dir) -> DataFrame``. It
reads the raw tables stored as ``data_dir/<name>.parquet`` with declared
schemas, normalises them, and runs one operator over the whole input with its
default parameters. Jobs that write results put them under
:func:`shelfwise.session.output_root`.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.stash import stash
from shelfwise.operators import customers as cust
from shelfwise.operators import normalize as nz
from shelfwise.operators import approx, backtest, cohorts, quality, recommend, rules, segments, synthetic, warehouse
from shelfwise.plans import jobs
from shelfwise.session import ensure_checkpoint_dir, output_root
from shelfwise.sources.tables import is_missing, read_sources, write_tables


JOB_LAYOUT = "9"
"""Layout version of job folders (stored models, streaming state, outputs). A
change to what jobs store bumps it, so no run resumes state of another layout."""


def job_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Output folder of ``job`` run over ``data_dir``: one folder per job, input and layout."""
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:10]
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    return f"{output_root(spark)}/layout-{JOB_LAYOUT}/{job}/{name}-{digest}"


class Sources:
    """Raw and normalised source tables of one data folder, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.raw = read_sources(spark, data_dir)

    @property
    def customers(self) -> DataFrame:
        return nz.normalize_customers(self.raw["customers"])

    @property
    def products(self) -> DataFrame:
        return nz.normalize_products(self.raw["products"])

    @property
    def purchases(self) -> DataFrame:
        return nz.normalize_purchases(self.raw["purchases"])

    @property
    def segments(self) -> DataFrame:
        """Registered customers with a non-null segment; empty when the table is absent."""
        raw = self.raw.get("segment_assignments")
        if raw is None:
            return self.spark.createDataFrame([], "customer_id bigint, segment int")
        return nz.segment_members(raw, self.raw["customers"])

    def most_common_name(self) -> str:
        """The customer name shared by most customers (ties: lowest in code-point order).

        Used as the default name for the name-lookup jobs, so that they
        exercise namesakes on any data.
        """
        row = (
            self.raw["customers"]
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("name"))
            .select("name")
            .first()
        )
        return row["name"] if row else ""


# --- normalisation -----------------------------------------------------------


def normalize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer register."""
    return Sources(spark, data_dir).customers


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product catalog."""
    return Sources(spark, data_dir).products


def normalize_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchase log, one row per purchase."""
    return Sources(spark, data_dir).purchases


# --- warehouse tables ----------------------------------------------------------


def customer_product_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quantity per customer and product, long form."""
    return warehouse.customer_product_matrix(Sources(spark, data_dir).purchases)


def enriched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with line totals and product attributes."""
    src = Sources(spark, data_dir)
    return warehouse.enriched_purchases(src.purchases, src.products)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend per buying customer."""
    return warehouse.customer_spend(Sources(spark, data_dir).purchases)


def customer_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase count per buying customer."""
    return warehouse.customer_purchase_counts(Sources(spark, data_dir).purchases)


def customer_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's three most bought products."""
    return warehouse.customer_top_products(Sources(spark, data_dir).purchases)


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase count per sold product with attributes."""
    src = Sources(spark, data_dir)
    return warehouse.product_popularity(src.purchases, src.products)


# --- reports -------------------------------------------------------------------


# --- data quality ----------------------------------------------------------------


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and columns of each source table."""
    return quality.table_summary(spark, {name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in Sources(spark, data_dir).raw})


def warehouse_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, bought products, matrix cells and top product."""
    src = Sources(spark, data_dir)
    return quality.warehouse_diagnostics(src.purchases, src.products)


def purchase_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of copies, guest, orphan, unpriced and late purchases in the raw log."""
    src = Sources(spark, data_dir)
    return quality.purchase_quality_report(src.raw["purchases"], src.customers, src.products)


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan purchases, also written to the quarantine table."""
    src = Sources(spark, data_dir)
    orphans = quality.orphan_purchases(nz.type_purchases(src.raw["purchases"]), src.customers, src.products).dropDuplicates(["purchase_id"])
    target = job_folder(spark, data_dir, "quarantine")
    write_tables({"orphan_purchases": orphans}, target)
    return spark.read.parquet(f"{target}/orphan_purchases.parquet")


# --- customer views ------------------------------------------------------------------


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every registered customer."""
    src = Sources(spark, data_dir)
    return cust.customer_profiles(src.customers, src.purchases)


def customer_lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the customers sharing the most common name."""
    src = Sources(spark, data_dir)
    return cust.customer_lookup_by_name(src.customers, src.raw["purchases"], src.most_common_name())


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty latest purchases of each buying customer."""
    src = Sources(spark, data_dir)
    return cust.purchase_history(src.purchases, src.products)


def purchase_history_for_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest purchases of the customers sharing the most common name."""
    src = Sources(spark, data_dir)
    return cust.purchase_history_for_name(src.customers, src.products, src.raw["purchases"], src.most_common_name())


def unpurchased_products_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbought catalog products of the customers sharing the most common name."""
    src = Sources(spark, data_dir)
    return cust.unpurchased_products_by_name(src.customers, src.products, src.raw["purchases"], src.most_common_name())


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's profile with segment, segment size and mean spend."""
    src = Sources(spark, data_dir)
    return segments.customer_overview(src.customers, src.purchases, src.segments)


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and mean spend per segment."""
    src = Sources(spark, data_dir)
    return segments.segment_profiles(src.segments, src.purchases)


def segment_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most common cities per segment."""
    src = Sources(spark, data_dir)
    return segments.segment_top_cities(src.segments, src.customers)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of every buyer."""
    return cohorts.customer_rfm(Sources(spark, data_dir).purchases)


def customer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each buyer at the start of every month from February to July 2026."""
    return cohorts.customer_snapshots(Sources(spark, data_dir).purchases)


def buy_again_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers buy regularly and are due to buy again within 30 days."""
    src = Sources(spark, data_dir)
    return cohorts.buy_again_reminders(src.customers, src.products, src.purchases)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month, category and city, with every subtotal."""
    src = Sources(spark, data_dir)
    baskets = spark.read.schema("purchase_id bigint, basket_id bigint").parquet(f"{data_dir}/purchase_baskets.parquet")
    return cohorts.sales_cube(src.purchases, src.products, src.customers, baskets)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning customers and revenue per first-purchase month."""
    return cohorts.cohort_retention(Sources(spark, data_dir).purchases)


def bought_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products in an order go with which further product."""
    src = Sources(spark, data_dir)
    return rules.bought_together_rules(spark.read.parquet(f"{data_dir}/purchase_baskets.parquet"), src.raw["purchases"], src.products)


# --- recommendations ---------------------------------------------------------------


def global_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole catalog ranked by purchases."""
    src = Sources(spark, data_dir)
    return recommend.global_product_ranking(src.products, src.purchases)


def segment_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products ranked within each segment."""
    src = Sources(spark, data_dir)
    return recommend.segment_product_ranking(src.segments, src.products, src.purchases)


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most popular unbought products per customer."""
    src = Sources(spark, data_dir)
    return recommend.recommend_popular(src.customers, src.products, src.purchases)


def recommend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five segment favourites per segmented customer."""
    src = Sources(spark, data_dir)
    return recommend.recommend_by_segment(src.customers, src.segments, src.products, src.purchases)


def recommend_for_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment favourites, else overall favourites, for every customer."""
    src = Sources(spark, data_dir)
    return recommend.recommend(src.customers, src.segments, src.products, src.purchases)


def segment_recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each segment get segment, global or no recommendations."""
    src = Sources(spark, data_dir)
    recs = recommend.recommend(src.customers, src.segments, src.products, src.purchases)
    return recommend.recommendation_coverage(src.customers, src.segments, recs)


def recommend_for_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations of the customers sharing the most common name."""
    src = Sources(spark, data_dir)
    targets = cust.customers_named(src.customers, src.most_common_name())
    return recommend.recommend(targets, src.segments, src.products, src.purchases)


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each recommender would have got right in the latest 30 days."""
    src = Sources(spark, data_dir)
    return backtest.recommendation_backtest(src.customers, src.segments, src.products, src.purchases)


def predict_next_month_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's probability to buy within 30 days, predicted for the latest 30 days, and whether they did.

    Also stores the model and current predictions, see :func:`~shelfwise.plans.jobs.next_purchase_job`.
    """
    src = Sources(spark, data_dir)
    return jobs.next_purchase_job(src.customers, src.purchases, job_folder(spark, data_dir, "next_purchase"))


# --- wide matrix and ad-hoc SQL ----------------------------------------------------------


REVENUE_BY_CATEGORY_SQL = """
SELECT category, count(*) AS purchases, sum(line_total) AS revenue
FROM enriched_purchases
GROUP BY category
"""
"""Example query over the warehouse: purchases and revenue per category."""


def sql_over_warehouse(spark: SparkSession, data_dir: str, query: str = REVENUE_BY_CATEGORY_SQL) -> DataFrame:
    """Run ``query`` with the warehouse tables registered as views under their names."""
    from shelfwise.plans.sql import run_sql, warehouse_views

    return run_sql(spark, warehouse_views(Sources(spark, data_dir).raw), query)


# --- segmentation ------------------------------------------------------------------------


def segment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh segments under the labels that most customers already have; stored for the next run."""
    src = Sources(spark, data_dir)
    return jobs.segment_refresh(spark, src.raw, src.segments, job_folder(spark, data_dir, "segment_refresh"))


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store segments, scaler, model, elbow curve and projection."""
    src = Sources(spark, data_dir)
    return jobs.segmentation_job(spark, src.raw, job_folder(spark, data_dir, "segmentation"))


def recommend_with_fresh_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment by K-means, store the segments, and recommend from them."""
    src = Sources(spark, data_dir)
    return jobs.recommend_with_fresh_segments(spark, src.raw, job_folder(spark, data_dir, "fresh_segments"))


# --- write jobs --------------------------------------------------------------------------


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight warehouse tables and publish them as the current version."""
    return jobs.publish_warehouse(spark, Sources(spark, data_dir).raw, job_folder(spark, data_dir, "warehouse"))[1]


def warehouse_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in each warehouse table since the start of June 2026."""
    return jobs.warehouse_versions(spark, Sources(spark, data_dir).raw, job_folder(spark, data_dir, "warehouse_versions"))


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and store the six reports."""
    return jobs.report_suite(spark, Sources(spark, data_dir).raw, job_folder(spark, data_dir, "reports"))


def recommendation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every customer's recommendations as a time-stamped CSV; returns the rows read back."""
    src = Sources(spark, data_dir)
    _, rows = jobs.recommendation_export(spark, src.raw, src.segments, job_folder(spark, data_dir, "exports"))
    return rows


# --- synthetic data ------------------------------------------------------------------------


def generate_purchases(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """``n`` stand-in purchases drawn from the stored register and catalog.

    The whole register and catalog are numbered to draw from, and the period
    ends at the latest stored purchase date.
    """
    src = Sources(spark, data_dir)
    last = src.raw["purchases"].select(F.max(F.to_date("purchase_date"))).first()[0]
    return synthetic.generate_purchases(src.customers, src.products, n=n, seed=seed, as_of=last)


# --- approximate summaries ----------------------------------------------------------------


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most purchased catalog products by bounded-memory estimate."""
    src = Sources(spark, data_dir)
    return approx.approx_top_products(src.purchases, src.products)


def approx_co_purchased_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest co-purchase pairs, scoring only pairs that can reach the top ten."""
    src = Sources(spark, data_dir)
    return approx.approx_co_purchased_pairs(src.purchases, src.products)
