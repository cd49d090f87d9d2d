"""Warehouse jobs: load bronze, load silver, publish gold, the full refresh and
its audit, and the incremental customer and sales loads.

Every table write goes through ``sources.warehouse.Warehouse``: new contents
go to a fresh folder and become current only after they are complete, each
load appends an audit row (failures included, then re-raised), and a resumed
run skips the tables it already committed.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.operators.history import latest_per_key
from starhouse.operators.joins import matched_flag
from starhouse.plans.gold import Gold, dim_customers
from starhouse.plans.history import customer_history_dim, product_version_history_dim, sales_at_versions
from starhouse.plans.privacy import (
    PERSONAL_COLUMNS,
    REQUESTS,
    apply_requests,
    erase,
    rejected_subjects,
    request_tokens,
    subject,
)
from starhouse.plans.silver import (
    Silver,
    cleansed_customer_columns,
    cleansed_sales_columns,
    customer_order,
)
from starhouse.schemas import BRONZE_SCHEMAS, BRONZE_TABLES, CRM_CUST_INFO, PUBLISHED_TABLES
from starhouse.sources.csv_ingest import parse_lines, read_lines, split_good_and_bad
from starhouse.sources.tables import Bronze
from starhouse.sources.warehouse import LoadResult, StagedTable, Warehouse, default_root, new_run_id

# Bronze table -> silver table built from it.
SILVER_TABLES = {
    "crm_cust_info": "customers",
    "crm_prd_info": "products",
    "crm_sales_details": "sales",
    "erp_cust_az12": "demographics",
    "erp_loc_a101": "locations",
    "erp_px_cat_g1v2": "categories",
}
GOLD_DATASETS = ("dim_customers", "dim_products", "fact_sales")
MAX_REJECTED_LINES = 10
CUSTOMER_BUCKETS = 64


class TooManyRejects(RuntimeError):
    pass


class StoredBronze(Bronze):
    """The bronze layer as stored in a warehouse."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self.warehouse = warehouse

    def table(self, name: str) -> DataFrame:
        return self.warehouse.table("bronze", name)


class StoredSilver(Silver):
    """The silver layer as stored in a warehouse (stamps included)."""

    def __init__(self, warehouse: Warehouse, as_of=None):
        super().__init__(StoredBronze(warehouse), as_of)
        self.warehouse = warehouse

    def _t(self, bronze_name: str) -> DataFrame:
        return self.warehouse.table("silver", bronze_name)

    customers = property(lambda self: self._t("crm_cust_info"))
    products = property(lambda self: self._t("crm_prd_info"))
    sales = property(lambda self: self._t("crm_sales_details"))
    demographics = property(lambda self: self._t("erp_cust_az12"))
    locations = property(lambda self: self._t("erp_loc_a101"))
    categories = property(lambda self: self._t("erp_px_cat_g1v2"))


# ----- bronze -------------------------------------------------------------

def ingest_table(
    warehouse: Warehouse, table: str, path: str, run_id: str, max_errors: int | None = MAX_REJECTED_LINES
) -> tuple[int, DataFrame]:
    """Load one CSV extract by position into its bronze table.

    One pass parses every field of every line, stores the accepted rows and counts
    the rejects.  Only an extract that has rejects is read again, to keep them in
    a quarantine table with their file and reason; more than ``max_errors`` of them
    fail the load, and the table keeps its earlier contents.  Returns the rows
    loaded and the rejected lines.
    """
    schema = BRONZE_SCHEMAS[table]
    parsed = parse_lines(read_lines(warehouse.spark, path), schema)
    none_rejected = split_good_and_bad(parsed, schema).rejected.limit(0)
    started = time.monotonic()
    try:
        if done := warehouse.committed("bronze", table, run_id):
            rows, kept = done["rows"], warehouse.committed("quarantine", table, run_id)
            rejected = warehouse.spark.read.parquet(kept["path"]) if kept else none_rejected
        else:
            seen = Observation()
            counted = parsed.observe(seen, F.count("reason").alias("rejected"))
            accepted = split_good_and_bad(counted, schema).accepted
            if table in PERSONAL_COLUMNS and (requests := warehouse.current(*REQUESTS)):
                accepted = erase(accepted, "bronze", table, warehouse.spark.read.parquet(requests["path"]))
            staged = warehouse.stage(accepted, "bronze", table, run_id)
            rows, bad, rejected = staged.rows, int(seen.get["rejected"]), none_rejected
            if bad:
                # Spark moves no filter below an observation; without one it would parse every line again in the filter.
                observed = parsed.observe(Observation(), F.count("reason").alias("rejected"))
                warehouse.quarantine(split_good_and_bad(observed, schema).rejected, table, run_id)
                rejected = warehouse.table("quarantine", table)
            if max_errors is not None and bad > max_errors:
                raise TooManyRejects(f"{table}: {bad} rejected lines (limit {max_errors})")
            warehouse.commit(run_id, staged)
    except Exception as exc:
        seconds = time.monotonic() - started
        warehouse.record(run_id, [LoadResult("bronze", table, "failed", None, seconds, f"{type(exc).__name__}: {exc}")])
        raise
    warehouse.record(run_id, [LoadResult("bronze", table, "ok", rows, time.monotonic() - started, None)])
    return rows, rejected


def load_bronze_csv(
    warehouse: Warehouse, csv_paths: Mapping[str, str], run_id: str, max_errors: int = MAX_REJECTED_LINES
) -> list[tuple[str, int, int]]:
    """Load the CSV extracts into the bronze layer, CRM tables first.

    Returns (table, rows loaded, rows rejected) per table.
    """
    out = []
    for table, path in csv_paths.items():
        loaded, rejected = ingest_table(warehouse, table, path, run_id, max_errors)
        out.append((table, loaded, rejected.count()))
    return out


def load_bronze_tables(warehouse: Warehouse, source: Bronze, run_id: str) -> list[LoadResult]:
    """Copy raw tables that are already typed (Parquet extracts) into the bronze layer, erasure requests applied."""
    source = apply_requests(warehouse, source)
    return [warehouse.load(source.table(t), "bronze", t, run_id) for t in BRONZE_TABLES]


# ----- silver -------------------------------------------------------------

def load_silver(warehouse: Warehouse, bronze: Bronze, run_id: str, as_of=None, loaded_at: dt.datetime | None = None) -> list[LoadResult]:
    """Write the six silver tables, each replacing only its own contents.

    All rows of one run carry the same load stamp, also if the run was stopped and
    then resumed.
    """
    done = next((c for t in SILVER_TABLES if (c := warehouse.committed("silver", t, run_id)) and c["rows"]), None)
    first = warehouse.spark.read.parquet(done["path"]).select("dwh_create_date").first() if done else None
    stamp = loaded_at or (first[0] if first else dt.datetime.now().replace(microsecond=0))
    silver = Silver(apply_requests(warehouse, bronze), as_of=as_of, loaded_at=stamp)
    return [warehouse.load(getattr(silver, attr), "silver", table, run_id) for table, attr in SILVER_TABLES.items()]


# ----- gold ---------------------------------------------------------------

def publish_gold(warehouse: Warehouse, run_id: str, as_of=None) -> list[LoadResult]:
    """Materialise the dimensions and the fact from the stored silver tables and publish them.

    The fact is built from the dimensions as written, so its keys join to them.  All
    three become current at once, and so do their SQL names ``gold.*`` together
    with those of the other layers; in this session they can be read without the
    layer's name too.
    """
    gold = Gold(StoredSilver(warehouse, as_of))
    stored = Gold(StoredSilver(warehouse, as_of))
    results, staged = [], []
    for name in GOLD_DATASETS:
        started = time.monotonic()
        try:
            if done := warehouse.committed("gold", name, run_id):
                rows = done["rows"]
            else:
                staged.append(warehouse.stage(getattr(stored if name == "fact_sales" else gold, name), "gold", name, run_id))
                rows = staged[-1].rows
                if name != "fact_sales":
                    stored._dims["c" if name == "dim_customers" else "p"] = warehouse.spark.read.parquet(staged[-1].path)
        except Exception as exc:
            warehouse.record(run_id, [LoadResult("gold", name, "failed", None, time.monotonic() - started, f"{type(exc).__name__}: {exc}")])
            raise
        results.append(LoadResult("gold", name, "ok", rows, time.monotonic() - started, None))
    if staged:
        warehouse.commit(run_id, *staged)
    warehouse.record(run_id, results)
    warehouse.publish(PUBLISHED_TABLES)
    for name in GOLD_DATASETS:
        warehouse.spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT * FROM gold.{name}")
    return results


def publish_layers(warehouse: Warehouse, recreate: bool = False) -> list[tuple[str, str]]:
    """Make the current version of every bronze, silver and gold table readable in SQL as ``layer.table``.

    Every load does this at its end.  With ``recreate`` the names are dropped and
    created again.  Returns the published names.
    """
    wanted = {name: columns for name, columns in PUBLISHED_TABLES.items() if name[0] != "history"}
    if missing := wanted.keys() - warehouse.currents().keys():
        raise LookupError(f"{sorted(missing)} have no committed version under {warehouse.root}")
    warehouse.publish(wanted, recreate)
    return list(wanted)


def describe_columns(spark: SparkSession, names: list[tuple[str, str]]) -> DataFrame:
    """Every column of the named catalog tables with its type and count of non-null values; one scan per table."""
    described = []
    for layer, name in names:
        table = spark.table(f"`{layer}`.`{name}`")
        columns = [
            F.struct(F.lit(f.name).alias("column_name"), F.lit(at).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.count(f"`{f.name}`").alias("filled"))
            for at, f in enumerate(table.schema.fields, 1)
        ]
        described.append(table.agg(F.array(*columns).alias("columns")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, described)


def publish_history_star(warehouse: Warehouse, bronze: Bronze, run_id: str) -> DataFrame:
    """Publish customer and product versions and the sales that refer to them, as ``history.*``.

    The sales are matched with the versions as written; all three tables and their
    names switch at once.  Returns the sales.
    """
    bronze = apply_requests(warehouse, bronze)
    versions = {
        "customer_versions": customer_history_dim(bronze.customers),
        "product_versions": product_version_history_dim(bronze.products, bronze.categories),
    }
    staged = [warehouse.stage(df, "history", name, run_id) for name, df in versions.items()]
    customers, products = (warehouse.spark.read.parquet(t.path) for t in staged)
    staged.append(warehouse.stage(sales_at_versions(Silver(bronze).sales, customers, products), "history", "sales", run_id))
    warehouse.commit(run_id, *staged)
    warehouse.publish(PUBLISHED_TABLES)
    return warehouse.spark.table("history.sales")


# ----- erasure ------------------------------------------------------------

class RewrittenBronze(StoredBronze):
    """The stored bronze layer with some tables read from versions that aren't committed yet."""

    def __init__(self, warehouse: Warehouse, staged: Mapping[str, StagedTable]):
        super().__init__(warehouse)
        self.staged = staged

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.staged[name].path) if name in self.staged else super().table(name)


def erase_customers(warehouse: Warehouse, ids: DataFrame, run_id: str | None = None, as_of=None) -> tuple[list[tuple[str, str, int]], list[str]]:
    """Erase the personal data of the customers in ``ids`` (column ``cst_id``) from every layer.

    The requests are stored first, for later loads and for a job that starts again
    after a stop.  Then the customer tables of bronze, silver and gold are written
    anew and switch together; sales stay as they are, as customer keys don't
    depend on personal data.  Last, the earlier versions go.  The library deletes
    only what this ``warehouse`` object wrote.

    Returns how many rows of each table belong to erased customers, and the
    folders with earlier versions from other runs, which must be deleted by
    whoever manages the storage.
    """
    run_id, spark = run_id or new_run_id(), warehouse.spark
    tokens = request_tokens(ids.select("cst_id").distinct(), warehouse.table("bronze", "crm_cust_info"))
    if warehouse.current(*REQUESTS):
        tokens = tokens.union(warehouse.table(*REQUESTS)).distinct()
    warehouse.write(tokens, *REQUESTS, run_id)

    erased = apply_requests(warehouse, StoredBronze(warehouse))
    bronze = {t: warehouse.stage(erased.table(t), "bronze", t, run_id) for t in PERSONAL_COLUMNS}
    source = RewrittenBronze(warehouse, bronze)
    silver = Silver(source, as_of=as_of, loaded_at=dt.datetime.now().replace(microsecond=0))
    staged = [*bronze.values(), *(warehouse.stage(getattr(silver, SILVER_TABLES[t]), "silver", t, run_id) for t in PERSONAL_COLUMNS)]
    customers, demographics, locations = (spark.read.parquet(t.path) for t in staged[3:])
    staged.append(warehouse.stage(dim_customers(customers, demographics, locations), "gold", "dim_customers", run_id))
    tables = {(t.layer, t.table_name) for t in staged}
    counts = [(t.layer, t.table_name, matched_flag(spark.read.parquet(t.path), subject(t.layer, t.table_name), erased.tokens, F.col("token"), "theirs")
               .where("theirs").count()) for t in staged]
    if warehouse.current("history", "customer_versions"):
        staged.append(warehouse.stage(customer_history_dim(source.customers), "history", "customer_versions", run_id))
    for table in PERSONAL_COLUMNS:
        if warehouse.current("quarantine", table):
            lines = warehouse.table("quarantine", table).withColumn("__line", F.monotonically_increasing_id())
            theirs = lines.select("__line", F.explode(rejected_subjects(table)).alias("token")).join(erased.tokens, "token", "left_semi")
            marked = lines.join(theirs.select("__line", F.lit(True).alias("__erased")).distinct(), "__line", "left")
            kept = marked.withColumn("raw_line", F.when(F.col("__erased").isNull(), F.col("raw_line"))).drop("__line", "__erased")
            staged.append(warehouse.stage(kept, "quarantine", table, run_id))
    warehouse.commit(run_id, *staged)
    if warehouse.current_parts("silver", "customer_versions"):
        merged = warehouse.partitioned_table("silver", "customer_versions", "bucket", CRM_CUST_INFO)
        warehouse.write_partitions(erase(merged, "bronze", "crm_cust_info", erased.tokens), "silver", "customer_versions", run_id, "bucket")
    warehouse.publish(PUBLISHED_TABLES)
    return counts, warehouse.discard_superseded(tables | {(t.layer, t.table_name) for t in staged} | {("silver", "customer_versions")})


# ----- changes between loads ------------------------------------------------

def row_values(df: DataFrame) -> Column:
    """A row's values as text, in column order, without its load time."""
    return F.array(*[F.col(c).cast("string") for c in df.columns if c != "dwh_create_date"])


def table_changes(warehouse: Warehouse, earlier: str, later: str, layer: str = "silver") -> DataFrame:
    """Rows that run ``later`` stored in more or fewer copies than run ``earlier``, per table of a layer.

    Copies are counted with a sign before the shuffle, so both loads are read once
    and equal rows cancel out.  Rows become text after that, as text takes far more
    space; only loads with different columns are compared as text.  A table that a
    run did not load counts as empty.
    """
    changed = []
    for table in BRONZE_TABLES:
        versions = [(version["path"], sign) for run, sign in ((earlier, -1), (later, 1)) if (version := warehouse.committed(layer, table, run))]
        loads = [warehouse.spark.read.parquet(path).drop("dwh_create_date") for path, _ in versions]
        if not loads:
            continue
        if any(rows.dtypes != loads[0].dtypes for rows in loads):
            loads = [rows.select(row_values(rows).alias("row_values")) for rows in loads]
        signed = reduce(DataFrame.union, [rows.withColumn("__n", F.lit(sign).cast("long")) for rows, (_, sign) in zip(loads, versions)])
        counted = signed.groupBy(*loads[0].columns).agg(F.sum("__n").alias("n")).where("n != 0")
        values = F.col("row_values") if loads[0].columns == ["row_values"] else row_values(loads[0])
        changed.append(counted.select(F.lit(table).alias("table_name"), values.alias("row_values"), "n"))
    if not changed:
        raise LookupError(f"neither {earlier} nor {later} loaded a table of layer {layer}")
    return reduce(DataFrame.unionByName, changed).select("table_name", "row_values", F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.abs("n").alias("copies"))


def summarize_runs(audit: DataFrame) -> DataFrame:
    """Outcome, rows and elapsed time of each layer's load per run.

    A table loaded again when a stopped run was resumed counts once, with its last
    outcome; the time runs from the first load's start to the last one's end.
    """
    end = F.unix_micros("finished_at") / 1e6
    loads = audit.groupBy("run_id", "layer", "table_name").agg(
        F.max_by(F.struct("status", "rows_written"), "finished_at").alias("last"),
        F.min(end - F.col("seconds")).alias("start"), F.max(end).alias("end"), F.max("seconds").alias("longest"))
    failed = F.count_if(F.col("last.status") != "ok")
    return loads.groupBy("run_id", "layer").agg(
        F.when((failed == 0) & (F.count("*") == len(BRONZE_TABLES)), "ok").otherwise("failed").alias("status"),
        F.count_if(F.col("last.status") == "ok").alias("tables_ok"), failed.alias("tables_failed"),
        F.coalesce(F.sum("last.rows_written"), F.lit(0).cast("long")).alias("rows_written"),
        F.greatest(F.max("end") - F.min("start"), F.max("longest")).alias("seconds"))


def refresh_warehouse(warehouse: Warehouse, source: Bronze, run_id: str | None = None, as_of=None) -> tuple[str, list[LoadResult]]:
    """Bronze, then silver, then gold.  Passing the ``run_id`` of a stopped run
    resumes it: tables that run already committed are not written again."""
    run_id = run_id or new_run_id()
    results = load_bronze_tables(warehouse, source, run_id)
    results += load_silver(warehouse, StoredBronze(warehouse), run_id, as_of)
    results += publish_gold(warehouse, run_id, as_of)
    return run_id, results


# ----- incremental loads --------------------------------------------------

def customer_bucket(cst_id: str = "cst_id"):
    return F.pmod(F.xxhash64(F.col(cst_id)), F.lit(CUSTOMER_BUCKETS)).cast("string")


def upsert_customers(warehouse: Warehouse, batch: DataFrame, run_id: str) -> dict[str, int]:
    """Merge a batch of raw customer versions into the stored customer table.

    The table keeps the winning raw version per id (so later merges rank
    exactly as a full reload would), partitioned into hash buckets of the id.
    Only buckets that receive batch rows are rewritten; the others keep their
    current files.
    """
    if requests := warehouse.current(*REQUESTS):
        batch = erase(batch, "bronze", "crm_cust_info", warehouse.spark.read.parquet(requests["path"]))
    raw = batch.select(*CRM_CUST_INFO.fieldNames()).where(F.col("cst_id").isNotNull()).withColumn("bucket", customer_bucket())
    touched = [r["bucket"] for r in raw.select("bucket").distinct().collect()]
    current = warehouse.partitioned_table("silver", "customer_versions", "bucket", CRM_CUST_INFO, touched)
    merged = latest_per_key(current.unionByName(raw), ["cst_id"], customer_order()).repartition("bucket")
    return warehouse.write_partitions(merged, "silver", "customer_versions", run_id, "bucket")


def stored_customers(warehouse: Warehouse) -> DataFrame:
    """The merged customer table, cleansed as the silver layer cleanses it."""
    stored = warehouse.partitioned_table("silver", "customer_versions", "bucket", CRM_CUST_INFO)
    return stored.select(*cleansed_customer_columns())


SALES_BATCH_SCHEMA = T.StructType([
    T.StructField("sls_ord_num", T.StringType()), T.StructField("sls_prd_key", T.StringType()),
    T.StructField("sls_cust_id", T.LongType()), T.StructField("sls_order_dt", T.DateType()),
    T.StructField("sls_ship_dt", T.DateType()), T.StructField("sls_due_dt", T.DateType()),
    T.StructField("sls_sales", T.LongType()), T.StructField("sls_quantity", T.LongType()),
    T.StructField("sls_price", T.LongType()),
])


def load_sales_batch(warehouse: Warehouse, batch: DataFrame, batch_name: str, run_id: str) -> int:
    """Cleanse one sales extract and store it as batch ``batch_name``, replacing
    any earlier load of that batch and leaving other batches untouched."""
    rows = batch.select(*cleansed_sales_columns()).withColumn("batch", F.lit(batch_name))
    counts = warehouse.write_partitions(rows, "silver", "sales_batches", run_id, "batch", [batch_name])
    return counts[batch_name]


def stored_sales_batches(warehouse: Warehouse) -> DataFrame:
    stored = warehouse.partitioned_table("silver", "sales_batches", "batch", SALES_BATCH_SCHEMA)
    return stored.select("batch", *SALES_BATCH_SCHEMA.fieldNames())


# ----- runners ------------------------------------------------------------

def _results_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def build_load_silver(spark: SparkSession, source_dir: str, root: str | None = None, as_of=None) -> DataFrame:
    """Cleanse the raw tables of ``source_dir`` (the bronze layer) into silver tables."""
    wh = Warehouse(spark, root or default_root(spark, source_dir))
    results = load_silver(wh, Bronze(spark, source_dir), new_run_id(), as_of)
    wh.publish(PUBLISHED_TABLES)
    return _results_frame(spark, [(r.table_name, r.rows_written) for r in results], "table_name string, rows_written bigint")


def build_publish_gold(spark: SparkSession, source_dir: str, root: str | None = None, as_of=None) -> DataFrame:
    """Load silver from ``source_dir`` and publish the star schema over it."""
    wh = Warehouse(spark, root or default_root(spark, source_dir))
    run_id = new_run_id()
    load_silver(wh, Bronze(spark, source_dir), run_id, as_of)
    results = publish_gold(wh, run_id, as_of)
    return _results_frame(spark, [(r.table_name, r.rows_written) for r in results], "dataset string, row_count bigint")


def _refresh_rows(results: list[LoadResult]) -> list[tuple]:
    return [(r.layer, r.table_name, r.rows_written) for r in results]


def build_refresh_warehouse(spark: SparkSession, source_dir: str, root: str | None = None, as_of=None,
                            run_id: str | None = None) -> DataFrame:
    """Run bronze, silver and gold over ``source_dir``; rows per layer and table."""
    wh = Warehouse(spark, root or default_root(spark, source_dir))
    _, results = refresh_warehouse(wh, Bronze(spark, source_dir), run_id, as_of)
    return _results_frame(spark, _refresh_rows(results), "layer string, table_name string, rows bigint")


def build_load_audit(spark: SparkSession, source_dir: str, root: str | None = None, as_of=None) -> DataFrame:
    """Run one refresh and return its bronze and silver audit rows."""
    wh = Warehouse(spark, root or default_root(spark, source_dir))
    run_id, _ = refresh_warehouse(wh, Bronze(spark, source_dir), None, as_of)
    return run_audit(wh, run_id).drop("finished_at")


def run_audit(warehouse: Warehouse, run_id: str) -> DataFrame:
    """The audit rows of one run's bronze and silver loads."""
    return warehouse.audit().where((F.col("run_id") == run_id) & F.col("layer").isin("bronze", "silver"))


def build_load_run_summary(spark: SparkSession, source_dir: str, root: str | None = None, as_of=None) -> DataFrame:
    """Run one refresh and summarise its bronze and silver loads."""
    wh = Warehouse(spark, root or default_root(spark, source_dir))
    run_id, _ = refresh_warehouse(wh, Bronze(spark, source_dir), None, as_of)
    return summarize_runs(run_audit(wh, run_id))


def build_publish_layer_tables(spark: SparkSession, source_dir: str, root: str | None = None, as_of=None) -> DataFrame:
    """Run one refresh, publish all its tables by layer and name, and list their columns."""
    wh = Warehouse(spark, root or default_root(spark, source_dir))
    refresh_warehouse(wh, Bronze(spark, source_dir), None, as_of)
    return describe_columns(spark, publish_layers(wh))


def build_publish_history_star(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the historical star schema over ``source_dir`` and return its sales."""
    return publish_history_star(Warehouse(spark, root or default_root(spark, source_dir)), Bronze(spark, source_dir), new_run_id())
