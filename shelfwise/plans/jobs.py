"""Jobs that write their results: warehouse build, report suite, segmentation,
recommendation export. Each takes the session, the raw tables and a target
folder, writes with overwrite semantics (a rerun replaces what a stopped run
left) and returns a small DataFrame describing what it wrote.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.stash import stash
from shelfwise.operators import normalize as nz
from shelfwise.operators import recommend as rec
from shelfwise.operators import next_purchase, reports, segmentation, warehouse
from shelfwise.schemas import RECOMMENDATION_COLUMNS
from shelfwise.sources.export import export_csv, read_export
from shelfwise.sources.tables import table_path, write_tables
from shelfwise.sources.versions import changed_rows, new_version, publish, read_version

WAREHOUSE_TABLES = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "customer_product_matrix": ["customer_id", "product_id"],
    "customer_spend": ["customer_id"],
    "customer_purchase_counts": ["customer_id"],
    "customer_top_products": ["customer_id", "rank"],
    "enriched_purchases": ["purchase_id"],
    "product_popularity": ["product_id"],
}
"""The eight warehouse tables and the key of each."""


def _written_counts(spark: SparkSession, paths: Mapping[str, str], key: str) -> DataFrame:
    rows = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, f"{key} string, row_count bigint")


def build_warehouse(spark: SparkSession, raw: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Derive and write the eight warehouse tables; returns (table_name, row_count).

    The enriched purchase table, which holds every typed, de-duplicated
    purchase, is written first; the other purchase-derived tables are computed
    from that stored copy, so the log is read and de-duplicated once.
    """
    customers = nz.normalize_customers(raw["customers"])
    products = nz.normalize_products(raw["products"])
    enriched = warehouse.enriched_purchases(nz.normalize_purchases(raw["purchases"]), products)
    return _write_warehouse(spark, customers, products, enriched, target)


def _write_warehouse(spark: SparkSession, customers: DataFrame, products: DataFrame, enriched: DataFrame, target: str) -> DataFrame:
    paths = write_tables({"customers": customers, "products": products, "enriched_purchases": enriched}, target)
    stored = spark.read.parquet(paths["enriched_purchases"])
    bought = warehouse.bought_products(stored).persist()  # for two tables
    try:
        paths.update(write_tables({"customer_product_matrix": bought.drop("times_bought"), "customer_top_products": warehouse.most_bought(bought.drop("mean_quantity"))}, target))
    finally:
        bought.unpersist()
    paths.update(
        write_tables(
            {
                "customer_spend": warehouse.customer_spend(stored),
                "customer_purchase_counts": warehouse.customer_purchase_counts(stored),
                "product_popularity": warehouse.product_popularity(stored, spark.read.parquet(paths["products"])),
            },
            target,
        )
    )
    return _written_counts(spark, {name: paths[name] for name in WAREHOUSE_TABLES}, "table_name")


def publish_warehouse(spark: SparkSession, raw: Mapping[str, DataFrame], base: str) -> tuple[str, DataFrame]:
    """Build all eight tables as a new version under ``base``, then make it the current one.

    Readers keep the previous version until the last table is written. Returns the
    version's name and the row count of each table.
    """
    version, folder = new_version(base)
    counts = build_warehouse(spark, raw, folder)
    publish(spark, base, version)
    return version, counts


SNAPSHOT_CUTOFF = datetime(2026, 6, 1, tzinfo=timezone.utc)


def warehouse_versions(spark: SparkSession, raw: Mapping[str, DataFrame], base: str, cutoff: datetime = SNAPSHOT_CUTOFF) -> DataFrame:
    """Publish the warehouse as it was at ``cutoff`` and as it is now, and compare both.

    The earlier version knows the purchases recorded before ``cutoff``. They are taken
    from the later version's tables, which are built first, so that the log is read and
    de-duplicated once. Returns, for each table, its rows in either version and how many
    rows in both have changed.
    """
    after, folder = new_version(base)
    build_warehouse(spark, raw, folder)
    stored = {name: spark.read.parquet(table_path(folder, name)) for name in ("customers", "products", "enriched_purchases")}
    known = F.unix_micros("recorded_at") < int(cutoff.timestamp() * 1_000_000)
    before, folder = new_version(base)
    _write_warehouse(spark, stored["customers"], stored["products"], stored["enriched_purchases"].filter(known), folder)
    for version in (before, after):
        publish(spark, base, version)
    old, new = (read_version(spark, base, WAREHOUSE_TABLES, v) for v in (before, after))
    compared = [changed_rows(old[t], new[t], key).select(F.lit(t).alias("table_name"), "*") for t, key in WAREHOUSE_TABLES.items()]
    result = compared[0]
    for rows in compared[1:]:
        result = result.unionByName(rows)
    return result


REPORTS = ("top_products", "top_customers", "category_summary", "co_purchased_pairs", "city_distribution", "price_band_popularity")
"""The six analytic reports of :func:`report_suite`."""


def report_suite(spark: SparkSession, raw: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Run the six reports with default parameters, write each; returns (report, row_count).

    The typed, de-duplicated log is stored once and read by every report, so
    the six report jobs do not each repeat the de-duplication shuffle.
    """
    customers = nz.normalize_customers(raw["customers"])
    products = nz.normalize_products(raw["products"])
    purchases = stash(nz.normalize_purchases(raw["purchases"]), "purchases")
    results = {
        "top_products": reports.top_products(purchases, products),
        "top_customers": reports.top_customers(customers, purchases),
        "category_summary": reports.category_summary(products, purchases),
        "co_purchased_pairs": reports.co_purchased_pairs(purchases, products),
        "city_distribution": reports.city_distribution(customers),
        "price_band_popularity": reports.price_band_popularity(purchases, products),
    }
    paths = write_tables(results, target)
    return _written_counts(spark, paths, "report")


def save_segment_model(model: segmentation.SegmentModel, target: str) -> None:
    """Store scaler and centroids under ``target``."""
    write_tables({"scaler": model.scaler, "centers": model.centers}, target)


def load_segment_model(spark: SparkSession, target: str) -> segmentation.SegmentModel:
    """Reload what :func:`save_segment_model` stored."""
    scaler, centers = (spark.read.parquet(table_path(target, name)) for name in ("scaler", "centers"))
    return segmentation.SegmentModel(scaler=scaler, centers=centers, cost=float("nan"))


def next_purchase_job(customers: DataFrame, purchases: DataFrame, target: str, days: int = 30) -> DataFrame:
    """Predict who buys within ``days``, after proving the method on the latest ``days``.

    Stores three tables under ``target``: ``next_purchase_proof`` (what a model learnt
    without the latest days predicted for them, returned), ``next_purchase_model`` (the
    weights learnt from all purchases) and ``next_purchase`` (every buyer's current
    probability). :func:`~shelfwise.operators.next_purchase.buy_probability` applies the
    stored weights again.
    """
    purchases = stash(purchases.select("customer_id", "purchase_date"), "dated-purchases")
    _, proof = next_purchase.predict_and_prove(customers, purchases, days)
    weights, current = next_purchase.learn_and_predict(customers, purchases, days)
    write_tables({"next_purchase_proof": proof, "next_purchase_model": weights, "next_purchase": current}, target)
    return customers.sparkSession.read.parquet(table_path(target, "next_purchase_proof"))


def segmentation_job(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    target: str,
    k: int = 4,
    n_init: int = 10,
    seed: int = 42,
    max_k: int = 10,
    max_iter: int = 300,
) -> DataFrame:
    """Segment buyers, store segment table, scaler, model, elbow curve and projection.

    Returns the stored segment table: every registered customer with its
    segment (null for customers without purchases).
    """
    customers = nz.normalize_customers(raw["customers"])
    purchases = nz.normalize_purchases(raw["purchases"])
    features = segmentation.build_features(purchases)
    segmented, model = segmentation.fit_segments(features, customers, k, n_init, seed, max_iter)
    table = customers.join(segmented, "customer_id", "left").select(
        "customer_id", "name", "email", "city", "signup_date", F.col("segment").cast("int").alias("segment")
    )
    paths = write_tables({"customer_segments": table}, target)
    save_segment_model(model, target)
    members = spark.read.parquet(paths["customer_segments"]).filter(F.col("segment").isNotNull()).select("customer_id", "segment")
    write_tables(
        {
            "elbow_curve": segmentation.elbow_curve(features, max_k, n_init, seed, max_iter),
            "projection": segmentation.segment_projection(features, members),
        },
        target,
    )
    return spark.read.parquet(paths["customer_segments"])


def segment_refresh(spark: SparkSession, raw: Mapping[str, DataFrame], members: DataFrame, target: str, k: int = 4, n_init: int = 10, seed: int = 42) -> DataFrame:
    """Segment customers afresh, keep the old labels' meaning and store the new segment table.

    ``members`` holds the previous segments. Returns the stored table: every
    registered customer with its previous and its new segment.
    """
    customers = nz.normalize_customers(raw["customers"])
    features = segmentation.build_features(nz.normalize_purchases(raw["purchases"]))
    segmented, _ = segmentation.fit_segments(features, customers, k, n_init, seed)
    both = (
        customers.select("customer_id")
        .join(members.select("customer_id", F.col("segment").alias("previous_segment")), "customer_id", "left")
        .join(segmented, "customer_id", "left")
    )
    paths = write_tables({"segment_assignments": segmentation.keep_labels(stash(both, "segments"), k)}, target)
    return spark.read.parquet(paths["segment_assignments"])


def recommend_with_fresh_segments(spark: SparkSession, raw: Mapping[str, DataFrame], target: str, k: int = 4, n_init: int = 10, seed: int = 42, n: int = 5) -> DataFrame:
    """Segment customers by K-means, store that segment table, then recommend from it.

    Returns the stored recommendations.
    """
    customers = nz.normalize_customers(raw["customers"])
    products = nz.normalize_products(raw["products"])
    purchases = nz.normalize_purchases(raw["purchases"])
    features = segmentation.build_features(purchases)
    segmented, _ = segmentation.fit_segments(features, customers, k, n_init, seed)
    seg_paths = write_tables({"fresh_segments": customers.select("customer_id").join(segmented, "customer_id")}, target)
    members = spark.read.parquet(seg_paths["fresh_segments"])
    recs = rec.recommend(customers, members, products, purchases, n)
    rec_paths = write_tables({"recommendations": recs}, target)
    return spark.read.parquet(rec_paths["recommendations"])


def recommendation_export(spark: SparkSession, raw: Mapping[str, DataFrame], members: DataFrame | None, folder: str, stamp: str | None = None, n: int = 5) -> tuple[str, DataFrame]:
    """Write every customer's recommendations as a time-stamped CSV export.

    Returns the export path and the rows read back from it.
    """
    customers = nz.normalize_customers(raw["customers"])
    products = nz.normalize_products(raw["products"])
    purchases = nz.normalize_purchases(raw["purchases"])
    recs = rec.recommend(customers, members, products, purchases, n).select(*RECOMMENDATION_COLUMNS)
    path = export_csv(recs, folder, "recommendations", stamp)
    return path, read_export(spark, path, recs.schema)
