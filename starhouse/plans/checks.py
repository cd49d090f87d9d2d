"""Data-quality checks of the bronze, silver and gold layers, and the quality report.

Every check returns the offending rows (an empty result passes).  Key
comparisons use the case- and trailing-space-blind ``fold_key``; orphan checks
are anti-joins that ignore null keys on both sides, so one null parent key
cannot hide every orphan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.cleanse import first_known, fold_key, is_padded
from starhouse.functions.dates import as_of_date, is_bad_int_date
from starhouse.operators.history import derive_end_date
from starhouse.operators.joins import (
    DEFAULT_BROADCAST_BYTES,
    fits_broadcast,
    left_join_spreading_right,
    matched_flag,
    orphan_rows,
    unused_members,
)
from starhouse.operators.quality import (
    count_rows,
    count_violations,
    duplicate_keys,
    is_null_or_negative,
    null_or_negative,
    padded_values,
    profile_columns,
    stack_columns,
    value_counts,
)
from starhouse.operators.surrogate import assign_row_keys
from starhouse.plans.gold import Gold, customer_dimension_rows, product_dimension_rows
from starhouse.plans.silver import (
    PRODUCT_TIE_COLS,
    Silver,
    cleansed_sales,
    conformed_demographics_id,
    conformed_location_id,
    product_version_key,
    silver_from,
)
from starhouse.schemas import BRONZE_TABLES
from starhouse.session import checkpointed
from starhouse.sources.tables import Bronze
from starhouse.sources.warehouse import Warehouse, default_root, new_run_id

# Text columns checked for padding, per bronze table.
PADDED_COLUMNS = {
    "crm_cust_info": ["cst_firstname", "cst_lastname"],
    "crm_prd_info": ["prd_nm"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenace"],
}
# Money and quantity columns that must be present and not negative, with the column identifying the row.
MEASURE_COLUMNS = {
    "crm_prd_info": (["prd_cost"], "prd_id"),
    "crm_sales_details": (["sls_sales", "sls_quantity", "sls_price"], "sls_ord_num"),
}
# Code and category columns whose raw spellings are listed.
DOMAIN_COLUMNS = {
    "crm_cust_info": ["cst_gndr", "cst_marital_status"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenace"],
}
# Rule name, earlier and later column of dates that must not be out of order.
DATE_ORDER = {
    "crm_prd_info": [("end_before_start", "prd_start_dt", "prd_end_dt")],
    "crm_sales_details": [("order_after_ship", "sls_order_dt", "sls_ship_dt"), ("order_after_due", "sls_order_dt", "sls_due_dt")],
}
INT_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
OLDEST_BIRTHDATE = dt.date(1924, 1, 1)
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


# ----- bronze checks -------------------------------------------------------

def duplicate_customer_ids(crm_cust_info: DataFrame) -> DataFrame:
    return duplicate_keys(crm_cust_info, ["cst_id"])


def duplicate_product_ids(crm_prd_info: DataFrame) -> DataFrame:
    return duplicate_keys(crm_prd_info, ["prd_id"], report_null_once=True)


def missing_first_names(crm_cust_info: DataFrame) -> DataFrame:
    return crm_cust_info.where(F.col("cst_firstname").isNull())


def padded_text(bronze: Bronze) -> DataFrame:
    parts = [padded_values(bronze.table(t), t, cols) for t, cols in PADDED_COLUMNS.items()]
    return _union(parts)


def bad_measures(bronze: Bronze) -> DataFrame:
    parts = [null_or_negative(bronze.table(t), t, cols, F.col(ref)) for t, (cols, ref) in MEASURE_COLUMNS.items()]
    return _union(parts)


def date_order_violations(crm_prd_info: DataFrame, crm_sales_details: DataFrame) -> DataFrame:
    def rules(df, table, ref, as_text):
        return [df.where(F.col(later) < F.col(earlier)).select(
            F.lit(table).alias("table_name"), F.lit(name).alias("rule"), F.col(ref).cast("string").alias("row_ref"),
            as_text(F.col(earlier)).alias("earlier"), as_text(F.col(later)).alias("later"),
        ) for name, earlier, later in DATE_ORDER[table]]

    return _union(rules(crm_prd_info, "crm_prd_info", "prd_id", _timestamp_text)
                  + rules(crm_sales_details, "crm_sales_details", "sls_ord_num", _integer_text))


def _timestamp_text(c):
    return F.date_format(c, TIMESTAMP_TEXT)


def _integer_text(c):
    return c.cast("string")


def malformed_int_dates(crm_sales_details: DataFrame) -> DataFrame:
    stacked = stack_columns(crm_sales_details, INT_DATE_COLUMNS, keep=[F.col("sls_ord_num").alias("row_ref")], value_type="long")
    return stacked.where(is_bad_int_date("value")).select(
        "column_name", "row_ref", F.nullif(F.col("value"), F.lit(0).cast("long")).alias("value")
    )


def birthdate_out_of_range(erp_cust_az12: DataFrame, silver_demographics: DataFrame, as_of=None) -> DataFrame:
    limit = as_of_date(as_of)

    def layer(df, name):
        b = F.col("bdate")
        return df.where((b < F.lit(OLDEST_BIRTHDATE)) | (b > limit)).select(F.lit(name).alias("layer"), b).distinct()

    return layer(erp_cust_az12, "bronze").unionByName(layer(silver_demographics, "silver"))


def orphan_sales_products(crm_sales_details: DataFrame, silver_products: DataFrame) -> DataFrame:
    out = orphan_rows(crm_sales_details, fold_key("sls_prd_key"), silver_products, fold_key("prd_key"))
    return out.select("sls_ord_num", "sls_prd_key", "sls_cust_id")


def orphan_sales_customers(crm_sales_details: DataFrame, silver_customers: DataFrame) -> DataFrame:
    out = orphan_rows(crm_sales_details, F.col("sls_cust_id"), silver_customers, F.col("cst_id"))
    return out.select("sls_ord_num", "sls_prd_key", "sls_cust_id")


def conformed_erp_ids(bronze: Bronze) -> DataFrame:
    demo = bronze.demographics.select(F.lit("erp_cust_az12").alias("table_name"), "cid", conformed_demographics_id().alias("conformed_id"))
    loc = bronze.locations.select(F.lit("erp_loc_a101").alias("table_name"), "cid", conformed_location_id().alias("conformed_id"))
    return demo.unionByName(loc)


def orphan_erp_customers(bronze: Bronze, silver_customers: DataFrame) -> DataFrame:
    return orphan_rows(conformed_erp_ids(bronze), fold_key("conformed_id"), silver_customers, fold_key("cst_key"))


def unused_categories(erp_px_cat_g1v2: DataFrame, silver_products: DataFrame) -> DataFrame:
    return unused_members(erp_px_cat_g1v2, "id", silver_products, fold_key("cat_id"))


# ----- silver and gold checks ---------------------------------------------

def amount_identity_violations(silver_sales: DataFrame) -> DataFrame:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return silver_sales.where((s < 0) | (s != q * p)).select("sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price")


def uncategorized_products(silver_products: DataFrame, erp_px_cat_g1v2: DataFrame) -> DataFrame:
    missing = orphan_rows(silver_products, fold_key("cat_id"), erp_px_cat_g1v2, fold_key("id"))
    return missing.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(F.col("prd_end_dt").isNull()).alias("current_versions")
    )


def customer_join_fanout(customer_rows: DataFrame) -> DataFrame:
    return duplicate_keys(customer_rows, ["customer_id"])


def product_join_fanout(dim_products: DataFrame) -> DataFrame:
    return (
        dim_products.groupBy(fold_key("product_number").alias("__k"))
        .agg(F.min("product_number").alias("product_number"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select("product_number", "rows")
    )


def gender_conflicts(silver_customers: DataFrame, silver_demographics: DataFrame) -> DataFrame:
    """Customers whose CRM gender and a matching ERP gender are both known and disagree."""
    d = silver_demographics.select(fold_key("cid").alias("__dk"), "gen")
    joined = left_join_spreading_right(silver_customers, d, fold_key("cst_key"), F.col("__dk"))
    known = F.col("gen").isNotNull() & (F.col("cst_gndr") != "n/a") & (F.col("gen") != "n/a")
    return joined.where(known & (F.col("cst_gndr") != F.col("gen"))).select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender"),
    ).distinct()


def repeated_sales_lines(crm_sales_details: DataFrame) -> DataFrame:
    """Raw order lines that occur more than once, all nine values equal (nulls
    equal), with their number of copies.

    Most lines occur once, so only a hash of each is counted at first; whole lines are
    compared where a hash occurs twice.  Copies are combined map-side."""
    columns = crm_sales_details.columns
    hashed = crm_sales_details.withColumn("__hash", F.xxhash64(*columns))
    twice = checkpointed(duplicate_keys(hashed, ["__hash"]).select("__hash"))
    small = fits_broadcast(twice, DEFAULT_BROADCAST_BYTES)
    suspects = hashed.join(F.broadcast(twice) if small else twice, "__hash", "left_semi")
    return duplicate_keys(suspects.select(*columns), columns, name="copies")


# ----- previews and profiles ----------------------------------------------

def value_domains(bronze: Bronze) -> DataFrame:
    return _union([value_counts(bronze.table(t), t, cols) for t, cols in DOMAIN_COLUMNS.items()])


def erp_key_preview(bronze: Bronze, silver_customers: DataFrame) -> DataFrame:
    ids = conformed_erp_ids(bronze).where(F.col("cid").isNotNull()).distinct()
    flagged = matched_flag(ids, fold_key("conformed_id"), silver_customers, fold_key("cst_key"), "matches_crm")
    return flagged.select(
        "table_name", "cid", "conformed_id", "matches_crm",
        (~F.col("conformed_id").eqNullSafe(F.col("cid"))).alias("changed"),
    )


def gender_crosswalk(silver_customers: DataFrame, silver_demographics: DataFrame) -> DataFrame:
    d = silver_demographics.select(fold_key("cid").alias("__dk"), "gen")
    joined = left_join_spreading_right(silver_customers, d, fold_key("cst_key"), F.col("__dk"))
    return joined.select(
        F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender"),
        first_known("cst_gndr", "gen").alias("resolved_gender"),
    ).distinct()


def sorted_countries(silver_locations: DataFrame) -> DataFrame:
    """Distinct cleansed countries numbered case-blind, ties in code-point order."""
    distinct = silver_locations.select("cntry").distinct()
    order = [F.lower(F.col("cntry")).asc_nulls_first(), F.col("cntry").asc_nulls_first()]
    numbered = assign_row_keys(distinct, order, "position")
    return numbered.select(F.col("position").cast("int").alias("position"), "cntry")


def sales_repair_preview(crm_sales_details: DataFrame) -> DataFrame:
    new = cleansed_sales()
    raw = crm_sales_details.select(
        "sls_ord_num", F.col("sls_order_dt").alias("raw_order_dt"), new["sls_order_dt"].alias("new_order_dt"),
        F.col("sls_sales").alias("raw_sales"), new["sls_sales"].alias("new_sales"),
        F.col("sls_price").alias("raw_price"), new["sls_price"].alias("new_price"),
        F.col("sls_quantity").alias("quantity"),
    )
    changed = (
        ~F.col("new_sales").eqNullSafe(F.col("raw_sales"))
        | ~F.col("new_price").eqNullSafe(F.col("raw_price"))
        | (F.col("raw_order_dt").isNotNull() & F.col("new_order_dt").isNull())
    )
    return raw.where(changed)


def product_end_date_preview(crm_prd_info: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    rebuilt = derive_end_date(crm_prd_info, product_version_key(), "prd_start_dt", PRODUCT_TIE_COLS, "rebuilt_end")
    if keys is not None:
        rebuilt = rebuilt.where(fold_key("prd_key").isin([k.rstrip(" ").upper() for k in keys]))
    return rebuilt.select(
        "prd_id", "prd_key", F.col("prd_start_dt").cast("date").alias("start_date"),
        F.col("prd_end_dt").cast("date").alias("source_end"), "rebuilt_end",
        (~F.col("prd_end_dt").cast("date").eqNullSafe(F.col("rebuilt_end"))).alias("differs"),
    )


def column_profile(bronze: Bronze) -> DataFrame:
    return _union([profile_columns(bronze.table(t), t) for t in BRONZE_TABLES])


# ----- the report ---------------------------------------------------------

# Each rule of the report with the layer it reads.
REPORT_RULES = [
    ("duplicate_customer_ids", "bronze"), ("duplicate_product_ids", "bronze"), ("missing_first_names", "bronze"),
    ("padded_text", "bronze"), ("bad_measures", "bronze"), ("date_order_violations", "bronze"),
    ("malformed_int_dates", "bronze"), ("birthdate_out_of_range", "bronze"), ("amount_identity_violations", "silver"),
    ("orphan_sales_products", "bronze"), ("orphan_sales_customers", "bronze"), ("orphan_erp_customers", "bronze"),
    ("unused_categories", "bronze"), ("uncategorized_products", "silver"), ("customer_join_fanout", "gold"),
    ("product_join_fanout", "gold"),
]


def row_rules(table: str) -> Mapping[str, list[Column]]:
    """The conditions under which a row of a bronze table breaks each rule that needs no other row."""
    rules = {
        "missing_first_names": [F.col("cst_firstname").isNull()] if table == "crm_cust_info" else [],
        "padded_text": [is_padded(c) for c in PADDED_COLUMNS.get(table, [])],
        "bad_measures": [is_null_or_negative(c) for c in MEASURE_COLUMNS.get(table, ([], ""))[0]],
        "date_order_violations": [F.col(later) < F.col(earlier) for _, earlier, later in DATE_ORDER.get(table, [])],
        "malformed_int_dates": [is_bad_int_date(c) for c in INT_DATE_COLUMNS] if table == "crm_sales_details" else [],
    }
    return {rule: conditions for rule, conditions in rules.items() if conditions}


class Checks:
    """All checks over one bronze source and the silver and gold data derived from it."""

    def __init__(self, silver: Silver, gold: Gold | None = None):
        self.silver = silver
        self.bronze = silver.bronze
        self.gold = gold or Gold(silver)

    def duplicate_customer_ids(self):
        return duplicate_customer_ids(self.bronze.customers)

    def duplicate_product_ids(self):
        return duplicate_product_ids(self.bronze.products)

    def missing_first_names(self):
        return missing_first_names(self.bronze.customers)

    def padded_text(self):
        return padded_text(self.bronze)

    def bad_measures(self):
        return bad_measures(self.bronze)

    def date_order_violations(self):
        return date_order_violations(self.bronze.products, self.bronze.sales)

    def malformed_int_dates(self):
        return malformed_int_dates(self.bronze.sales)

    def birthdate_out_of_range(self):
        return birthdate_out_of_range(self.bronze.demographics, self.silver.demographics, self.silver.as_of)

    def amount_identity_violations(self):
        return amount_identity_violations(self.silver.sales)

    def orphan_sales_products(self):
        return orphan_sales_products(self.bronze.sales, self.silver.products)

    def orphan_sales_customers(self):
        return orphan_sales_customers(self.bronze.sales, self.silver.customers)

    def orphan_erp_customers(self):
        return orphan_erp_customers(self.bronze, self.silver.customers)

    def unused_categories(self):
        return unused_categories(self.bronze.categories, self.silver.products)

    def uncategorized_products(self):
        return uncategorized_products(self.silver.products, self.bronze.categories)

    def customer_join_fanout(self):
        s = self.silver
        return customer_join_fanout(customer_dimension_rows(s.customers, s.demographics, s.locations))

    def product_join_fanout(self):
        s = self.silver
        return product_join_fanout(product_dimension_rows(s.products, s.categories))

    def report(self) -> DataFrame:
        """(rule, layer, violations, passed) for every rule; each bronze table is
        scanned once for all rules that look at single rows."""
        by_table = {table: rules for table in BRONZE_TABLES if (rules := row_rules(table))}
        of_rows = {rule for rules in by_table.values() for rule in rules}
        counts = [count_violations(self.bronze.table(table), rules) for table, rules in by_table.items()]
        counts += [count_rows(getattr(self, rule)(), rule) for rule, _ in REPORT_RULES if rule not in of_rows]
        layer = F.element_at(F.create_map(*[F.lit(x) for pair in REPORT_RULES for x in pair]), F.col("rule"))
        totals = _union(counts).groupBy("rule").agg(F.sum("violations").alias("violations"))
        return totals.select("rule", layer.alias("layer"), "violations", (F.col("violations") == 0).alias("passed"))


def checks_from(spark: SparkSession, source_dir: str, as_of=None) -> Checks:
    return Checks(silver_from(spark, source_dir, as_of=as_of))


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_duplicate_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).duplicate_customer_ids()


def build_duplicate_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).duplicate_product_ids()


def build_missing_first_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).missing_first_names()


def build_padded_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).padded_text()


def build_bad_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).bad_measures()


def build_date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).date_order_violations()


def build_malformed_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).malformed_int_dates()


def build_birthdate_out_of_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).birthdate_out_of_range()


def build_amount_identity_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).amount_identity_violations()


def build_orphan_sales_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).orphan_sales_products()


def build_orphan_sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).orphan_sales_customers()


def build_orphan_erp_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).orphan_erp_customers()


def build_unused_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).unused_categories()


def build_uncategorized_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).uncategorized_products()


def build_customer_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).customer_join_fanout()


def build_product_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_from(spark, source_dir).product_join_fanout()


def build_gender_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_from(spark, source_dir)
    return gender_conflicts(s.customers, s.demographics)


def build_repeated_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_sales_lines(Bronze(spark, source_dir).sales)


def store_report(warehouse: Warehouse, report: DataFrame, run_id: str | None = None) -> DataFrame:
    """Keep the report of one run as a new version of the ``quality.quality_report``
    table (earlier runs stay in the commit log) and return the stored rows."""
    warehouse.load(report, "quality", "quality_report", run_id or new_run_id())
    return warehouse.table("quality", "quality_report")


def build_quality_report(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Run every rule over ``source_dir`` and store the report as this run's table."""
    report = checks_from(spark, source_dir, as_of).report()
    return store_report(Warehouse(spark, root or default_root(spark, source_dir)), report)


def build_value_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return value_domains(Bronze(spark, source_dir))


def build_erp_key_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_from(spark, source_dir)
    return erp_key_preview(s.bronze, s.customers)


def build_gender_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_from(spark, source_dir)
    return gender_crosswalk(s.customers, s.demographics)


def build_sorted_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return sorted_countries(silver_from(spark, source_dir).locations)


def build_sales_repair_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_repair_preview(Bronze(spark, source_dir).sales)


def build_product_end_date_preview(spark: SparkSession, source_dir: str, keys: Sequence[str] | None = None) -> DataFrame:
    return product_end_date_preview(Bronze(spark, source_dir).products, keys)


def build_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_profile(Bronze(spark, source_dir))


# ----- reference SQL (DuckDB dialect) ---------------------------------------

def _fold(c: str) -> str:
    return f"upper(rtrim({c}))"


def _int_date(c: str) -> str:
    return (f"CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


_DEMO_ID = "CASE WHEN cid ILIKE 'NAS%' THEN trim(substr(cid, 4)) ELSE cid END"
_LOC_ID = "replace(cid, '-', '')"

DUPLICATE_CUSTOMER_IDS_SQL = "SELECT cst_id, count(*) AS rows FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1"
DUPLICATE_PRODUCT_IDS_SQL = (
    "SELECT prd_id, count(*) AS rows FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"
)
MISSING_FIRST_NAMES_SQL = "SELECT * FROM crm_cust_info WHERE cst_firstname IS NULL"
PADDED_TEXT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {t} WHERE {c} != trim({c})"
    for t, cols in PADDED_COLUMNS.items() for c in cols
)
BAD_MEASURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({ref} AS VARCHAR) AS row_ref, {c} AS value "
    f"FROM {t} WHERE {c} IS NULL OR {c} < 0"
    for t, (cols, ref) in MEASURE_COLUMNS.items() for c in cols
)
DATE_ORDER_VIOLATIONS_SQL = """
SELECT 'crm_prd_info' AS table_name, 'end_before_start' AS rule, CAST(prd_id AS VARCHAR) AS row_ref,
       strftime(prd_start_dt, '%Y-%m-%d %H:%M:%S') AS earlier, strftime(prd_end_dt, '%Y-%m-%d %H:%M:%S') AS later
FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
UNION ALL
SELECT 'crm_sales_details', 'order_after_ship', sls_ord_num, CAST(sls_order_dt AS VARCHAR), CAST(sls_ship_dt AS VARCHAR)
FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt
UNION ALL
SELECT 'crm_sales_details', 'order_after_due', sls_ord_num, CAST(sls_order_dt AS VARCHAR), CAST(sls_due_dt AS VARCHAR)
FROM crm_sales_details WHERE sls_order_dt > sls_due_dt
"""
MALFORMED_INT_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, sls_ord_num AS row_ref, nullif({c}, 0) AS value FROM crm_sales_details "
    f"WHERE {c} IS NOT NULL AND ({_int_date(c)}) IS NULL"
    for c in INT_DATE_COLUMNS
)
BIRTHDATE_OUT_OF_RANGE_SQL = """
SELECT DISTINCT 'bronze' AS layer, bdate FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > current_date
UNION ALL
SELECT DISTINCT 'silver' AS layer, bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > current_date
"""
AMOUNT_IDENTITY_VIOLATIONS_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales < 0 OR sls_sales != sls_quantity * sls_price
"""
ORPHAN_SALES_PRODUCTS_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id FROM crm_sales_details s
WHERE sls_prd_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_products p WHERE {_fold('p.prd_key')} = {_fold('s.sls_prd_key')})
"""
ORPHAN_SALES_CUSTOMERS_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id FROM crm_sales_details s
WHERE sls_cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
"""
ORPHAN_ERP_CUSTOMERS_SQL = f"""
SELECT table_name, cid, conformed_id FROM (
  SELECT 'erp_cust_az12' AS table_name, cid, {_DEMO_ID} AS conformed_id FROM erp_cust_az12
  UNION ALL
  SELECT 'erp_loc_a101' AS table_name, cid, {_LOC_ID} AS conformed_id FROM erp_loc_a101) e
WHERE conformed_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE {_fold('c.cst_key')} = {_fold('e.conformed_id')})
"""
UNUSED_CATEGORIES_SQL = f"""
SELECT DISTINCT id FROM erp_px_cat_g1v2 g
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_products p WHERE {_fold('p.cat_id')} = {_fold('g.id')})
"""
UNCATEGORIZED_PRODUCTS_SQL = f"""
SELECT cat_id, count(*) AS versions, count(*) FILTER (WHERE prd_end_dt IS NULL) AS current_versions
FROM silver_products p
WHERE cat_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 g WHERE {_fold('g.id')} = {_fold('p.cat_id')})
GROUP BY cat_id
"""
CUSTOMER_JOIN_FANOUT_SQL = """
SELECT customer_id, count(*) AS rows FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
"""
PRODUCT_JOIN_FANOUT_SQL = f"""
SELECT min(product_number) AS product_number, count(*) AS rows FROM dim_products
GROUP BY {_fold('product_number')} HAVING count(*) > 1
"""
VALUE_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {t} GROUP BY {c}"
    for t, cols in DOMAIN_COLUMNS.items() for c in cols
)
ERP_KEY_PREVIEW_SQL = f"""
SELECT table_name, cid, conformed_id,
       EXISTS (SELECT 1 FROM silver_customers c WHERE {_fold('c.cst_key')} = {_fold('e.conformed_id')}) AS matches_crm,
       conformed_id IS DISTINCT FROM cid AS changed
FROM (
  SELECT DISTINCT 'erp_cust_az12' AS table_name, cid, {_DEMO_ID} AS conformed_id FROM erp_cust_az12 WHERE cid IS NOT NULL
  UNION
  SELECT DISTINCT 'erp_loc_a101' AS table_name, cid, {_LOC_ID} AS conformed_id FROM erp_loc_a101 WHERE cid IS NOT NULL) e
"""
GENDER_CROSSWALK_SQL = f"""
SELECT DISTINCT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS resolved_gender
FROM silver_customers c LEFT JOIN silver_demographics d ON {_fold('d.cid')} = {_fold('c.cst_key')}
"""
SORTED_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lower(cntry) NULLS FIRST, cntry NULLS FIRST) AS INTEGER) AS position, cntry
FROM (SELECT DISTINCT cntry FROM silver_locations) d
"""
SALES_REPAIR_PREVIEW_SQL = """
SELECT * FROM (
  SELECT b.sls_ord_num, b.sls_order_dt AS raw_order_dt, s.sls_order_dt AS new_order_dt, b.sls_sales AS raw_sales,
         s.sls_sales AS new_sales, b.sls_price AS raw_price, s.sls_price AS new_price, b.sls_quantity AS quantity
  FROM (SELECT row_number() OVER () AS rid, * FROM crm_sales_details) b
  JOIN (SELECT row_number() OVER () AS rid, * FROM silver_sales) s USING (rid)) x
WHERE new_sales IS DISTINCT FROM raw_sales OR new_price IS DISTINCT FROM raw_price
   OR (raw_order_dt IS NOT NULL AND new_order_dt IS NULL)
"""
PRODUCT_END_DATE_PREVIEW_SQL = """
SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS start_date, CAST(prd_end_dt AS DATE) AS source_end,
       CAST(CAST(lead(prd_start_dt) OVER (
            PARTITION BY upper(rtrim(prd_key))
            ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                     prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) AS DATE) - 1 AS DATE)
         AS rebuilt_end,
       CAST(prd_end_dt AS DATE) IS DISTINCT FROM rebuilt_end AS differs
FROM crm_prd_info
"""
GENDER_CONFLICTS_SQL = f"""
SELECT DISTINCT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM silver_customers c JOIN silver_demographics d ON {_fold('d.cid')} = {_fold('c.cst_key')}
WHERE c.cst_gndr != 'n/a' AND d.gen != 'n/a' AND c.cst_gndr != d.gen
"""
REPEATED_SALES_LINES_SQL = """
SELECT *, count(*) AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""
QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, '{layer}' AS layer, count(*) AS violations, count(*) = 0 AS passed FROM {rule}"
    for rule, layer in REPORT_RULES
)

# Check name -> reference SQL, for the statement assembler.
REFERENCE_SQL = {
    "duplicate_customer_ids": DUPLICATE_CUSTOMER_IDS_SQL,
    "duplicate_product_ids": DUPLICATE_PRODUCT_IDS_SQL,
    "missing_first_names": MISSING_FIRST_NAMES_SQL,
    "padded_text": PADDED_TEXT_SQL,
    "bad_measures": BAD_MEASURES_SQL,
    "date_order_violations": DATE_ORDER_VIOLATIONS_SQL,
    "malformed_int_dates": MALFORMED_INT_DATES_SQL,
    "birthdate_out_of_range": BIRTHDATE_OUT_OF_RANGE_SQL,
    "amount_identity_violations": AMOUNT_IDENTITY_VIOLATIONS_SQL,
    "orphan_sales_products": ORPHAN_SALES_PRODUCTS_SQL,
    "orphan_sales_customers": ORPHAN_SALES_CUSTOMERS_SQL,
    "orphan_erp_customers": ORPHAN_ERP_CUSTOMERS_SQL,
    "unused_categories": UNUSED_CATEGORIES_SQL,
    "uncategorized_products": UNCATEGORIZED_PRODUCTS_SQL,
    "customer_join_fanout": CUSTOMER_JOIN_FANOUT_SQL,
    "product_join_fanout": PRODUCT_JOIN_FANOUT_SQL,
    "value_domains": VALUE_DOMAINS_SQL,
    "erp_key_preview": ERP_KEY_PREVIEW_SQL,
    "gender_crosswalk": GENDER_CROSSWALK_SQL,
    "sorted_countries": SORTED_COUNTRIES_SQL,
    "sales_repair_preview": SALES_REPAIR_PREVIEW_SQL,
    "product_end_date_preview": PRODUCT_END_DATE_PREVIEW_SQL,
    "gender_conflicts": GENDER_CONFLICTS_SQL,
    "repeated_sales_lines": REPEATED_SALES_LINES_SQL,
}
