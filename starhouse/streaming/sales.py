"""Structured Streaming jobs for sales and customer extracts.

Sources are file streams: Spark records the files each micro-batch read in
the query's checkpoint, so a stopped query restarts after the last committed
batch without losing or repeating a file.  Sinks are exactly-once:

* the Parquet file sink (its own commit log) for appended rows;
* ``foreachBatch`` writes through ``Warehouse`` versions keyed by the batch
  id, so replaying a batch after a failure replaces that batch's output
  instead of duplicating it.

Checkpoints must live on shared storage; callers pass their location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starhouse.operators.joins import DEFAULT_BROADCAST_BYTES, fits_broadcast
from starhouse.plans.checks import row_rules
from starhouse.plans.jobs import stored_customers, upsert_customers
from starhouse.plans.reports import order_totals
from starhouse.plans.silver import cleansed_sales, cleansed_sales_columns
from starhouse.schemas import CRM_CUST_INFO, CRM_SALES_DETAILS
from starhouse.sources.csv_ingest import data_lines, parse_lines, split_good_and_bad
from starhouse.sources.warehouse import Warehouse


def sales_csv_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Data lines of sales CSV files as they land (header lines skipped)."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return data_lines(reader.text(landing_dir))


def parquet_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A table's Parquet files read as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ----- bronze -------------------------------------------------------------

def bronze_sales_batch_writer(warehouse: Warehouse) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: parse every field, append accepted rows to the bronze
    stream table and rejected lines to its quarantine, both keyed by batch id."""
    def write(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(lines, CRM_SALES_DETAILS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parts = split_good_and_bad(parsed, CRM_SALES_DETAILS)
            run = f"batch-{batch_id}-{dt.datetime.now():%Y%m%d%H%M%S%f}"
            key = F.lit(str(batch_id))
            warehouse.write_partitions(parts.accepted.withColumn("batch_id", key), "bronze", "sales_stream", run, "batch_id")
            warehouse.write_partitions(parts.rejected.withColumn("batch_id", key), "quarantine", "sales_stream", run, "batch_id")
        finally:
            parsed.unpersist()
    return write


def start_bronze_sales(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    lines = sales_csv_stream(spark, landing_dir, files_per_batch)
    return _run(lines.writeStream.foreachBatch(bronze_sales_batch_writer(warehouse)), checkpoint, available_now)


def bronze_sales_table(warehouse: Warehouse) -> DataFrame:
    """All sales rows the bronze stream has committed."""
    return warehouse.partitioned_table("bronze", "sales_stream", "batch_id", CRM_SALES_DETAILS).drop("batch_id")


# ----- silver -------------------------------------------------------------

def cleanse_sales_stream(sales: DataFrame) -> DataFrame:
    """Silver cleansing of streaming sales rows, stamped with the micro-batch time."""
    return sales.select(*cleansed_sales_columns(), F.current_timestamp().cast("timestamp_ntz").alias("dwh_create_date"))


def start_silver_sales(spark: SparkSession, sales: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    writer = cleanse_sales_stream(sales).writeStream.format("parquet").option("path", target).outputMode("append")
    return _run(writer, checkpoint, available_now)


# ----- daily totals -------------------------------------------------------

def daily_totals(sales: DataFrame) -> DataFrame:
    """Running totals per cleansed order date.  No watermark: late lines keep
    updating their day; state holds one row per calendar day."""
    cleansed = sales.select(*cleansed_sales_columns()).where(F.col("sls_order_dt").isNotNull())
    return cleansed.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_quantity").alias("quantity"), F.sum("sls_sales").alias("sales_amount")
    )


def start_daily_sales(spark: SparkSession, sales: DataFrame, warehouse: Warehouse, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the ``daily_sales`` gold table current.

    The aggregate runs in complete mode: its state and output hold one row per
    calendar day, so every micro-batch writes a full new version of the small
    daily table and readers always see a complete one.
    """
    def write(totals: DataFrame, batch_id: int) -> None:
        warehouse.write(totals, "gold", "daily_sales", f"batch-{batch_id}-{dt.datetime.now():%Y%m%d%H%M%S%f}")
    writer = daily_totals(sales).writeStream.outputMode("complete").foreachBatch(write)
    return _run(writer, checkpoint, available_now)


def daily_sales_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("gold", "daily_sales")


# ----- quality alerts -----------------------------------------------------

USUAL_DAYS = 28
USUAL_DEVIATIONS = 3


def daily_bad_lines(sales: DataFrame) -> DataFrame:
    """Raw sales lines per day and how many break a row rule of the quality report.

    A line's day is its order date, else its ship date, else its due date; lines
    without a valid one are left out.
    """
    dates = [cleansed_sales()[c] for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")]
    broken = reduce(or_, [condition for conditions in row_rules("crm_sales_details").values() for condition in conditions])
    lines = sales.select(F.coalesce(*dates).alias("day"), broken.alias("is_bad")).where("day IS NOT NULL")
    return lines.groupBy("day").agg(F.count(F.lit(1)).alias("lines"), F.count_if("is_bad").alias("bad_lines"))


def quality_alerts(daily: DataFrame) -> DataFrame:
    """Days whose share of bad lines lies outside the range usual on the ``USUAL_DAYS`` days with lines before.

    The window runs over one row per calendar day, however many lines there are.
    """
    before = Window.orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    share = F.col("bad_share")
    # Equal shares are their own mean; a sum divided again could miss it by a rounding error.
    mean = F.when(F.min(share).over(before) == F.max(share).over(before), F.min(share).over(before)).otherwise(F.avg(share).over(before))
    judged = daily.withColumn("bad_share", F.col("bad_lines") / F.col("lines")).select(
        "*", mean.alias("usual_share"), F.stddev_pop(share).over(before).alias("deviation"), F.count("*").over(before).alias("days"))
    outside = F.abs(share - F.col("usual_share")) > USUAL_DEVIATIONS * F.col("deviation")
    return judged.where((F.col("days") == USUAL_DAYS) & outside).drop("days")


def start_quality_alerts(spark: SparkSession, sales: DataFrame, warehouse: Warehouse, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the ``sales_quality_alerts`` gold table current.

    Late lines change their own day and the usual range of later ones, so every
    micro-batch judges all days again, from counts the stream keeps per day, and
    replaces the table.  Alerts can thus be added, corrected and withdrawn, and
    a batch repeated after a stop repeats no alert.
    """
    def write(daily: DataFrame, batch_id: int) -> None:
        run = f"batch-{batch_id}-{dt.datetime.now():%Y%m%d%H%M%S%f}"
        warehouse.write(quality_alerts(daily), "gold", "sales_quality_alerts", run)
    return _run(daily_bad_lines(sales).writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def quality_alerts_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("gold", "sales_quality_alerts")


# ----- order totals -------------------------------------------------------

ORDER_TOTALS_SCHEMA = T.StructType([
    T.StructField("order_number", T.StringType()), T.StructField("lines", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("sales_amount", T.LongType()),
    T.StructField("customer_id", T.LongType()), T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
])
ORDER_BUCKETS = 64


def start_order_totals(spark: SparkSession, sales: DataFrame, warehouse: Warehouse, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the ``order_totals`` gold table current.

    There is no watermark: the stream's state holds every order, so a line updates
    its order however late it arrives.  Each micro-batch puts out the full new
    totals of the orders it touched, which replace the stored ones; replaying a
    batch after a stop therefore changes nothing.
    """
    def write(updated: DataFrame, batch_id: int) -> None:
        stored = order_totals_table(warehouse).withColumn("__batch", F.lit(0))
        rows = stored.unionByName(updated.withColumn("__batch", F.lit(1)))
        newest = rows.groupBy("order_number").agg(F.max_by(F.struct(*ORDER_TOTALS_SCHEMA.fieldNames()[1:]), "__batch").alias("totals"))
        bucket = F.pmod(F.xxhash64("order_number"), F.lit(ORDER_BUCKETS)).cast("string")
        merged = newest.select("order_number", "totals.*", bucket.alias("bucket")).repartition("bucket")
        run = f"batch-{batch_id}-{dt.datetime.now():%Y%m%d%H%M%S%f}"
        warehouse.write_partitions(merged, "gold", "order_totals", run, "bucket")
    totals = order_totals(sales.select(*cleansed_sales_columns()))
    return _run(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def order_totals_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.partitioned_table("gold", "order_totals", "bucket", ORDER_TOTALS_SCHEMA).drop("bucket")


# ----- deduplication ------------------------------------------------------

def first_lines(sales: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Every distinct sales line (nulls compare equal) that isn't among ``seen``.

    Copies are combined map-side before the shuffle, so a large group of identical
    lines does not land on one task.  A delivery that is measured to be small is
    broadcast to the lines seen before, which are then read but not shuffled.
    """
    columns = CRM_SALES_DETAILS.fieldNames()
    lines = sales.select(*columns).distinct()
    if seen is None:
        return lines
    if fits_broadcast(lines, DEFAULT_BROADCAST_BYTES):
        same = reduce(and_, [F.col(f"seen.{c}").eqNullSafe(F.col(f"line.{c}")) for c in columns])
        seen = seen.alias("seen").join(F.broadcast(lines.alias("line")), same, "left_semi")
    return lines.subtract(seen.select(*columns))


def start_dedup_lines(spark: SparkSession, sales: DataFrame, warehouse: Warehouse, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append first occurrences of sales lines to the ``dedup_lines`` table, one
    committed partition per micro-batch.

    The table itself remembers every line across restarts; no second copy of them is
    kept as the stream's state.  A replayed batch is compared with the other
    batches only and replaces its own partition.
    """
    def write(lines: DataFrame, batch_id: int) -> None:
        others = [p["part"] for p in warehouse.current_parts("silver", "dedup_lines") if p["rows"] and p["part"] != str(batch_id)]
        seen = warehouse.partitioned_table("silver", "dedup_lines", "batch_id", CRM_SALES_DETAILS, others) if others else None
        run = f"batch-{batch_id}-{dt.datetime.now():%Y%m%d%H%M%S%f}"
        first = first_lines(lines, seen).withColumn("batch_id", F.lit(str(batch_id)))
        warehouse.write_partitions(first, "silver", "dedup_lines", run, "batch_id", [str(batch_id)])
    return _run(sales.writeStream.foreachBatch(write), checkpoint, available_now)


def dedup_lines_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.partitioned_table("silver", "dedup_lines", "batch_id", CRM_SALES_DETAILS).drop("batch_id")


# ----- latest customers ---------------------------------------------------

def start_latest_customers(spark: SparkSession, versions: DataFrame, warehouse: Warehouse, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of customer versions into the stored customer table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_customers(warehouse, batch.select(*CRM_CUST_INFO.fieldNames()), f"batch-{batch_id}-{dt.datetime.now():%Y%m%d%H%M%S%f}")
    return _run(versions.writeStream.foreachBatch(write), checkpoint, available_now)


def latest_customers_table(warehouse: Warehouse) -> DataFrame:
    return stored_customers(warehouse)


def wait(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Block until an available-now query has processed everything, re-raising its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
