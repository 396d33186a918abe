"""Incremental jobs over the purchase log read as a stream.

The log is read with ``readStream`` (declared schema, files in arrival order),
typed, and de-duplicated on ``purchase_id`` by Structured Streaming's stateful
``dropDuplicates``: a copy delivered in a later batch is recognised from the
checkpointed state and dropped, however late it comes, and nothing is dropped
for lateness. Each micro-batch of new purchases then adds to stored tables by
``foreachBatch``:

* additive aggregates (counts, spend, quantity sums) receive the batch's own
  partial sums; readers add these up;
* top-n tables (a customer's top products, latest purchases, segment
  rankings) are recomputed only for the customers or segments the batch
  touched; the new rows take the place of those keys' earlier ones;
* co-purchase scores receive only the change caused by the batch's new
  purchases, enumerated per touched customer against that customer's products.

Stored tables are logs of runs (:mod:`shelfwise.streaming.store`): a batch
writes what it changes, not whole tables, and a replayed batch leaves the same
tables. The de-duplication state is kept in RocksDB, so it can exceed memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import line_total
from shelfwise.functions.ranking import global_rank, top_n_per_group
from shelfwise.operators import quality, segmentation
from shelfwise.operators.normalize import type_purchases
from shelfwise.operators.reports import pair_scores
from shelfwise.operators.warehouse import buyer_purchases
from shelfwise.schemas import PURCHASES, RAW_PURCHASES, TOTAL
from shelfwise.streaming.store import BatchMarker, LatestTable, SumTable

Merge = Callable[[DataFrame, int], None]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def purchase_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = "purchases.parquet*",
    max_files_per_trigger: int = 1_000,
) -> DataFrame:
    """Typed, de-duplicated stream of purchases from ``source_dir``.

    ``file_glob`` names files or folders of part files; a table is read whole
    however it is stored. New data must arrive as new files: a file replaced under
    its old name is not read again.
    """
    reader = spark.readStream.schema(RAW_PURCHASES).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return type_purchases(reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")).dropDuplicates(["purchase_id"])


def run_incremental(spark: SparkSession, stream: DataFrame, job_dir: str, merge: Merge) -> int | None:
    """Process everything available now through ``merge``; returns the last batch id.

    Progress is checkpointed under ``job_dir/_checkpoint``; a later call
    resumes after the last committed batch.
    """
    marker = BatchMarker(spark, job_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            merge(rows, batch_id)
            marker.write(batch_id)
        finally:
            rows.unpersist()

    previous = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{job_dir.rstrip('/')}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    finally:  # a started query keeps the settings it started with
        if previous is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, previous)
    query.awaitTermination()
    return marker.read()


# --- stored table schemas ---------------------------------------------------------------

PRODUCT_COUNTS = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("purchase_count", T.LongType())])
SPEND = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("total_spend", TOTAL)])
COUNTS = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("purchase_count", T.LongType())])
QUANTITIES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity_sum", T.LongType()),
        T.StructField("purchases", T.LongType()),
    ]
)
PAIRS = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("product_id", T.LongType()), T.StructField("times_bought", T.LongType())]
)
TOP_PRODUCTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("times_bought", T.LongType()),
    ]
)
HISTORY = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DecimalType(18, 2)),
        T.StructField("line_total", TOTAL),
    ]
)
SEGMENT_COUNTS = T.StructType(
    [T.StructField("segment", T.IntegerType()), T.StructField("product_id", T.LongType()), T.StructField("seg_count", T.LongType())]
)
SEGMENT_RANKING = T.StructType(
    [
        T.StructField("segment", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("seg_count", T.LongType()),
    ]
)
SCORES = T.StructType([T.StructField("product_a", T.LongType()), T.StructField("product_b", T.LongType()), T.StructField("score", T.LongType())])
LABELS = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("segment", T.IntegerType())])
ORPHANS = T.StructType([*PURCHASES.fields, T.StructField("reason", T.StringType())])


def _touched_customers(batch: DataFrame) -> DataFrame:
    return buyer_purchases(batch).select("customer_id").distinct()


# --- mergers -----------------------------------------------------------------------------------


class ProductCounts:
    """Purchases per product (all purchases, guest checkouts included)."""

    def __init__(self, spark: SparkSession, base: str):
        self.table = SumTable(spark, f"{base}/product_counts", PRODUCT_COUNTS, ["product_id"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("product_id").agg(F.count(F.lit(1)).alias("purchase_count"))
        self.table.append(batch_id, delta)

    def result(self, batch_id: int | None, products: DataFrame) -> DataFrame:
        catalog = products.select("product_id", "product_name", "category", "price")
        return self.table.at(batch_id).join(catalog, "product_id", "left").select(
            "product_id", "purchase_count", "product_name", "category", "price"
        )


class CustomerSpend:
    """Total spend per buying customer."""

    def __init__(self, spark: SparkSession, base: str):
        self.table = SumTable(spark, f"{base}/customer_spend", SPEND, ["customer_id"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        delta = buyer_purchases(batch).groupBy("customer_id").agg(
            F.coalesce(F.sum(line_total()), F.lit(0).cast(TOTAL)).cast(TOTAL).alias("total_spend")
        )
        self.table.append(batch_id, delta)

    def result(self, batch_id: int | None) -> DataFrame:
        return self.table.at(batch_id)


class CustomerCounts:
    """Purchases per buying customer."""

    def __init__(self, spark: SparkSession, base: str):
        self.table = SumTable(spark, f"{base}/customer_purchase_counts", COUNTS, ["customer_id"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        delta = buyer_purchases(batch).groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchase_count"))
        self.table.append(batch_id, delta)

    def result(self, batch_id: int | None) -> DataFrame:
        return self.table.at(batch_id)


class ProductMatrix:
    """Quantity sum and purchases per (customer, product); the mean is their ratio."""

    def __init__(self, spark: SparkSession, base: str):
        self.table = SumTable(spark, f"{base}/quantities", QUANTITIES, ["customer_id", "product_id"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        delta = buyer_purchases(batch).groupBy("customer_id", "product_id").agg(
            F.sum("quantity").alias("quantity_sum"), F.count(F.lit(1)).alias("purchases")
        )
        self.table.append(batch_id, delta)

    def result(self, batch_id: int | None) -> DataFrame:
        return self._means(self.table.at(batch_id))

    def touched(self, batch_id: int, customers: DataFrame) -> DataFrame:
        """The matrix's rows for the batch's own customers."""
        return self._means(self.table.touched(batch_id, customers))

    def _means(self, sums: DataFrame) -> DataFrame:
        return sums.select("customer_id", "product_id", (F.col("quantity_sum").cast("double") / F.col("purchases")).alias("mean_quantity"))


class TopProducts:
    """Each customer's ``n`` most bought products, replaced for touched customers."""

    def __init__(self, spark: SparkSession, base: str, n: int = 3):
        self.n = n
        self.pairs = SumTable(spark, f"{base}/pair_counts", PAIRS, ["customer_id", "product_id"])
        self.top = LatestTable(spark, f"{base}/customer_top_products", TOP_PRODUCTS, ["customer_id"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        delta = buyer_purchases(batch).groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("times_bought"))
        self.pairs.append(batch_id, delta)
        stored_pairs = self.pairs.at(batch_id, only=_touched_customers(batch))
        fresh = top_n_per_group(stored_pairs, ["customer_id"], [F.desc("times_bought"), F.asc("product_id")], self.n)
        self.top.append(batch_id, fresh.withColumn("rank", F.col("rank").cast("int")))

    def result(self, batch_id: int | None) -> DataFrame:
        return self.top.at(batch_id)


class PurchaseHistory:
    """Each customer's ``n`` latest purchases; only touched customers are recomputed."""

    def __init__(self, spark: SparkSession, base: str, products: DataFrame, n: int = 20):
        self.n = n
        self.products = products
        self.table = LatestTable(spark, f"{base}/purchase_history", HISTORY, ["customer_id"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        catalog = self.products.select("product_id", "product_name", "category")
        arriving = buyer_purchases(batch).join(catalog, "product_id", "left").select(
            "customer_id",
            "purchase_id",
            "purchase_date",
            "product_id",
            "product_name",
            "category",
            "quantity",
            "unit_price",
            line_total().alias("line_total"),
        )
        kept = self.table.at(batch_id - 1, only=_touched_customers(batch)).drop("rank")
        fresh = top_n_per_group(kept.unionByName(arriving), ["customer_id"], [F.desc("purchase_date"), F.desc("purchase_id")], self.n)
        self.table.append(batch_id, fresh.withColumn("rank", F.col("rank").cast("int")))

    def result(self, batch_id: int | None) -> DataFrame:
        return self.table.at(batch_id)


class SegmentRanking:
    """Catalog products ranked within each segment; touched segments are re-ranked."""

    def __init__(self, spark: SparkSession, base: str, members: DataFrame, products: DataFrame):
        self.members = members
        self.products = products
        self.counts = SumTable(spark, f"{base}/segment_counts", SEGMENT_COUNTS, ["segment", "product_id"])
        self.ranking = LatestTable(spark, f"{base}/segment_ranking", SEGMENT_RANKING, ["segment"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        catalog_buys = buyer_purchases(batch).join(self.products.select("product_id"), "product_id", "left_semi")
        delta = (
            catalog_buys.groupBy("customer_id", "product_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .join(self.members, "customer_id")
            .groupBy("segment", "product_id")
            .agg(F.sum("n").alias("seg_count"))
        )
        self.counts.append(batch_id, delta)
        stored = self.counts.at(batch_id, only=delta.select("segment").distinct())
        fresh = global_rank(stored, [F.desc("seg_count"), F.asc("product_id")], group_cols=["segment"])
        self.ranking.append(batch_id, fresh.withColumn("rank", F.col("rank").cast("int")))

    def result(self, batch_id: int | None) -> DataFrame:
        return self.ranking.at(batch_id)


class CoPurchaseScores:
    """Co-purchase scores of catalog pairs, updated with each batch's change.

    For a touched customer whose count of product ``a`` rises from ``t_a`` to
    ``t'_a``, every pair ``{a, b}`` of that customer's products changes by
    ``t'_a t'_b - t_a t_b``. :func:`~shelfwise.operators.reports.pair_scores` adds
    these up over pairs with at least one changed product; the product lists of
    customers with many are split into blocks of ``block_size``.
    """

    def __init__(self, spark: SparkSession, base: str, products: DataFrame, block_size: int = 512):
        self.products = products
        self.block_size = block_size
        self.pairs = SumTable(spark, f"{base}/catalog_pair_counts", PAIRS, ["customer_id", "product_id"])
        self.scores = SumTable(spark, f"{base}/scores", SCORES, ["product_a", "product_b"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        catalog_buys = buyer_purchases(batch).join(self.products.select("product_id"), "product_id", "left_semi")
        delta = catalog_buys.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("_delta"))
        self.pairs.append(batch_id, delta.withColumnRenamed("_delta", "times_bought"))
        current = (
            self.pairs.at(batch_id, only=delta.select("customer_id").distinct())
            .join(delta, ["customer_id", "product_id"], "left")
            .withColumn("times_before", F.col("times_bought") - F.coalesce("_delta", F.lit(0)))
        )
        change = pair_scores(current, self.block_size).filter(F.col("score") > 0)
        self.scores.append(batch_id, change.sortWithinPartitions("product_a", "product_b"))  # sorted columns are stored far smaller

    def result(self, batch_id: int | None) -> DataFrame:
        return self.scores.at(batch_id)


class SegmentLabels:
    """Buyers' segments from a stored model, recomputed for touched buyers."""

    def __init__(self, spark: SparkSession, base: str, scaler: DataFrame, centers: DataFrame):
        self.scaler = scaler
        self.centers = centers
        self.matrix = ProductMatrix(spark, base)
        self.table = LatestTable(spark, f"{base}/segment_labels", LABELS, ["customer_id"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.matrix.merge(batch, batch_id)
        touched = _touched_customers(batch)
        entries = segmentation.scaled_entries(self.matrix.touched(batch_id, touched), self.scaler)
        assigned = segmentation.nearest_center(entries, touched, self.centers.withColumnRenamed("segment", "_raw"))
        self.table.append(batch_id, assigned.select("customer_id", F.col("_raw").cast("int").alias("segment")))

    def result(self, batch_id: int | None) -> DataFrame:
        return self.table.at(batch_id)


class PurchaseIngest:
    """Lands each batch's new purchases: orphans to a quarantine, the rest to a clean table.

    Each batch writes its own folder (``batch=<id>``), replaced if the batch is
    replayed, so every purchase id is written exactly once.
    """

    def __init__(self, spark: SparkSession, base: str, customers: DataFrame, products: DataFrame):
        self.spark = spark
        self.base = base.rstrip("/")
        self.customers = customers
        self.products = products

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        orphans = quality.orphan_purchases(batch, self.customers, self.products)
        clean = quality.clean_purchases(batch, self.customers, self.products)
        clean.write.mode("overwrite").parquet(f"{self.base}/clean/batch={batch_id}")
        orphans.write.mode("overwrite").parquet(f"{self.base}/quarantine/batch={batch_id}")

    def _read(self, name: str, schema: T.StructType, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(f"{self.base}/{name}")
        return stored.filter(F.col("batch") <= batch_id).drop("batch")

    def result(self, batch_id: int | None) -> DataFrame:
        return self._read("clean", PURCHASES, batch_id)

    def quarantine(self, batch_id: int | None) -> DataFrame:
        return self._read("quarantine", ORPHANS, batch_id)


def combine(*mergers) -> Merge:
    """One merge function applying several mergers to the same batch."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        for merger in mergers:
            merger.merge(batch, batch_id)

    return merge


CUSTOMER_TOTALS = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("total_spend", TOTAL), T.StructField("purchase_count", T.LongType())]
)


class WarehouseAggregates:
    """Five warehouse aggregates kept from three grouped tables.

    Spend and purchase count share one per-customer table; the mean-quantity
    matrix and the top-product counts share one per-(customer, product) table
    (its purchase count is ``times_bought``); product popularity has its own.
    Each batch is therefore aggregated three times, not five, and the top
    products of touched customers are recomputed from the stored pair table.
    """

    def __init__(self, spark: SparkSession, base: str, n_top: int = 3):
        self.n_top = n_top
        self.customers = SumTable(spark, f"{base}/customer_totals", CUSTOMER_TOTALS, ["customer_id"])
        self.pairs = SumTable(spark, f"{base}/pair_totals", QUANTITIES, ["customer_id", "product_id"])
        self.products = SumTable(spark, f"{base}/product_counts", PRODUCT_COUNTS, ["product_id"])
        self.top = LatestTable(spark, f"{base}/customer_top_products", TOP_PRODUCTS, ["customer_id"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        buyers = buyer_purchases(batch)
        customer_delta = buyers.groupBy("customer_id").agg(
            F.coalesce(F.sum(line_total()), F.lit(0).cast(TOTAL)).cast(TOTAL).alias("total_spend"),
            F.count(F.lit(1)).alias("purchase_count"),
        )
        pair_delta = buyers.groupBy("customer_id", "product_id").agg(F.sum("quantity").alias("quantity_sum"), F.count(F.lit(1)).alias("purchases"))
        product_delta = batch.groupBy("product_id").agg(F.count(F.lit(1)).alias("purchase_count"))
        self.customers.append(batch_id, customer_delta)
        self.pairs.append(batch_id, pair_delta)
        self.products.append(batch_id, product_delta)
        stored = self.pairs.at(batch_id, only=customer_delta.select("customer_id")).withColumnRenamed("purchases", "times_bought")
        fresh = top_n_per_group(stored, ["customer_id"], [F.desc("times_bought"), F.asc("product_id")], self.n_top)
        self.top.append(batch_id, fresh.withColumn("rank", F.col("rank").cast("int")))

    def customer_spend(self, batch_id: int | None) -> DataFrame:
        return self.customers.at(batch_id).select("customer_id", "total_spend")

    def customer_purchase_counts(self, batch_id: int | None) -> DataFrame:
        return self.customers.at(batch_id).select("customer_id", "purchase_count")

    def customer_product_matrix(self, batch_id: int | None) -> DataFrame:
        return self.pairs.at(batch_id).select(
            "customer_id", "product_id", (F.col("quantity_sum").cast("double") / F.col("purchases")).alias("mean_quantity")
        )

    def customer_top_products(self, batch_id: int | None) -> DataFrame:
        return self.top.at(batch_id)

    def product_popularity(self, batch_id: int | None, products: DataFrame) -> DataFrame:
        catalog = products.select("product_id", "product_name", "category", "price")
        return self.products.at(batch_id).join(catalog, "product_id", "left").select(
            "product_id", "purchase_count", "product_name", "category", "price"
        )
