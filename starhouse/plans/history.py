"""Customer and product version history: type 2 ranges, version listings, and gap-free
row keys over the sales lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.cleanse import fold_key
from starhouse.operators.history import latest_per_key, ranked_versions, validity_ranges
from starhouse.operators.joins import Lookup, left_lookup, left_lookups
from starhouse.operators.surrogate import assign_row_keys
from starhouse.plans.gold import gold_from
from starhouse.plans.silver import (
    CUSTOMER_TIE_COLS,
    cleansed_customer_columns,
    cleansed_product_columns,
    customer_order,
    silver_from,
)
from starhouse.sources.tables import Bronze

SALES_KEY_ORDER = [
    "sls_order_dt", "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_sales", "sls_quantity", "sls_price",
    "sls_ship_dt", "sls_due_dt",
]
SILVER_SALES_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales",
    "sls_quantity", "sls_price",
]


def customer_history_dim(crm_cust_info: DataFrame) -> DataFrame:
    """One row per dated customer version, valid until the day before the next one."""
    dated = crm_cust_info.where(F.col("cst_create_date").isNotNull())
    per_day = latest_per_key(dated, ["cst_id", "cst_create_date"], [F.col(c).asc_nulls_first() for c in CUSTOMER_TIE_COLS])
    cleansed = per_day.select(*cleansed_customer_columns())
    ranged = validity_ranges(cleansed, "cst_id", "cst_create_date")
    return ranged.select(
        "cst_id", "cst_key", F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"), F.col("cst_gndr").alias("gender"),
        "valid_from", "valid_to", "is_current",
    )


def product_version_history_dim(crm_prd_info: DataFrame, erp_px_cat_g1v2: DataFrame) -> DataFrame:
    """One row per product and start date, valid until the day before the product's next version.

    A product is its number, whatever its category, so its history goes on when
    it moves to another category.  Of several versions with one start date the
    latest, then the one with the largest id, counts; a category id listed several
    times gives its smallest row.
    """
    dated = crm_prd_info.where("prd_key IS NOT NULL AND prd_start_dt IS NOT NULL")
    raw = [F.col(c).alias("__" + c) for c in crm_prd_info.columns]
    rows = dated.select(*cleansed_product_columns(), *raw).withColumn("__product", fold_key("prd_key"))
    order = [F.col("__prd_start_dt").desc(), F.col("__prd_id").desc_nulls_last()]
    order += [F.col("__" + c).asc_nulls_first() for c in ("prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")]
    ranged = validity_ranges(latest_per_key(rows, ["__product", "prd_start_dt"], order), "__product", "prd_start_dt")
    categories = (
        erp_px_cat_g1v2.where("id IS NOT NULL").groupBy(fold_key("id").alias("__category"))
        .agg(F.min(F.struct("cat", "subcat", "maintenace")).alias("__found"))
    )
    return left_lookup(ranged, categories, fold_key("cat_id"), F.col("__category")).select(
        F.col("prd_key").alias("product_number"), F.col("prd_id").alias("product_id"), F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"), F.col("__found.cat").alias("category"), F.col("__found.subcat").alias("subcategory"),
        F.col("__found.maintenace").alias("maintenance"), F.col("prd_cost").alias("cost"), F.col("prd_line").alias("product_line"),
        "valid_from", "valid_to", "is_current",
    )


def sales_at_versions(silver_sales: DataFrame, customer_versions: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Every sales line with the start of the customer and product version in force on its order date.

    A customer or product has one version a day, so each line keeps its one row.
    """
    day = F.col("sls_order_dt")
    in_force = lambda kind: (day >= F.col(f"{kind}_valid_from")) & (F.col(f"{kind}_valid_to").isNull() | (day <= F.col(f"{kind}_valid_to")))
    versions = lambda df, key, kind: df.select(key.alias(f"__{kind}"), *[F.col(c).alias(f"{kind}_{c}") for c in ("valid_from", "valid_to")])
    both = left_lookups(silver_sales, [
        Lookup(versions(customer_versions, F.col("cst_id"), "customer"), F.col("sls_cust_id"), F.col("__customer"), in_force("customer")),
        Lookup(versions(product_versions, fold_key("product_number"), "product"), fold_key("sls_prd_key"), F.col("__product"), in_force("product")),
    ])
    return both.select(
        F.col("sls_ord_num").alias("order_number"), day.alias("order_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_cust_id").alias("customer_id"), "customer_valid_from",
        F.col("sls_prd_key").alias("product_number"), "product_valid_from")


def customer_version_history(crm_cust_info: DataFrame, ids: Sequence[int] | None = None) -> DataFrame:
    """Every recorded version per customer id, ranked as the silver layer ranks them."""
    rows = crm_cust_info.where(F.col("cst_id").isNotNull())
    if ids is not None:
        rows = rows.where(F.col("cst_id").isin(list(ids)))
    ranked = ranked_versions(rows, "cst_id", customer_order(), "version_rank")
    return ranked.withColumn("is_current", F.col("version_rank") == 1)


def sales_row_keys(silver_sales: DataFrame) -> DataFrame:
    """Number every silver sales line 1..N in the documented column order."""
    order = [F.col(c).asc_nulls_first() for c in SALES_KEY_ORDER]
    return assign_row_keys(silver_sales.select(*SILVER_SALES_COLUMNS), order, "row_key").select("row_key", *SILVER_SALES_COLUMNS)


def sales_with_customer(silver_sales: DataFrame, dim_customers: DataFrame, max_broadcast_bytes: int | None = None) -> DataFrame:
    """All sales lines with customer attributes; hot customers are split off
    so the wholesale account does not land in one join task."""
    dim = dim_customers.select(
        F.col("customer_id").alias("__cid"), "customer_key", "country", "gender"
    )
    kwargs = {} if max_broadcast_bytes is None else {"max_broadcast_bytes": max_broadcast_bytes}
    joined = left_lookup(silver_sales, dim, F.col("sls_cust_id"), F.col("__cid"), **kwargs)
    return joined.select("sls_ord_num", "sls_cust_id", "sls_sales", "customer_key", "country", "gender")


def build_customer_history_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_history_dim(Bronze(spark, source_dir).customers)


def build_customer_version_history(spark: SparkSession, source_dir: str, ids: Sequence[int] | None = None) -> DataFrame:
    return customer_version_history(Bronze(spark, source_dir).customers, ids)


def build_product_version_history_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = Bronze(spark, source_dir)
    return product_version_history_dim(bronze.products, bronze.categories)


def build_surrogate_key_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_row_keys(silver_from(spark, source_dir).sales)


def build_hot_key_sales_join(spark: SparkSession, source_dir: str, max_broadcast_bytes: int | None = None) -> DataFrame:
    g = gold_from(spark, source_dir)
    return sales_with_customer(g.silver_sales(), g.dim_customers, max_broadcast_bytes)


# ----- reference SQL (DuckDB dialect) ---------------------------------------

_CLEANSED = """cst_id, cst_key, trim(cst_firstname) AS first_name, trim(cst_lastname) AS last_name,
       CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS gender"""

CUSTOMER_HISTORY_DIM_SQL = f"""
SELECT *, valid_to IS NULL AS is_current FROM (
  SELECT {_CLEANSED}, cst_create_date AS valid_from,
         CAST(lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - 1 AS DATE) AS valid_to
  FROM (SELECT *, row_number() OVER (
                   PARTITION BY cst_id, cst_create_date
                   ORDER BY cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                            cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL) t
  WHERE rn = 1) r
"""
PRODUCT_VERSION_HISTORY_DIM_SQL = """
SELECT prd_key AS product_number, prd_id AS product_id, prd_nm AS product_name, cat_id AS category_id, category, subcategory,
       maintenance, cost, product_line, valid_from, valid_to, valid_to IS NULL AS is_current
FROM (
  SELECT *, CAST(lead(valid_from) OVER (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY valid_from) - 1 AS DATE) AS valid_to
  FROM (
    SELECT prd_id, prd_nm, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key,
           coalesce(prd_cost, 0) AS cost,
           CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
                WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS product_line,
           CAST(prd_start_dt AS DATE) AS valid_from,
           row_number() OVER (
             PARTITION BY upper(rtrim(substr(prd_key, 7), ' ')), CAST(prd_start_dt AS DATE)
             ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                      prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) AS rn
    FROM crm_prd_info WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL) v
  WHERE rn = 1) r
LEFT JOIN (
  SELECT upper(rtrim(id, ' ')) AS category_key, cat AS category, subcat AS subcategory, maintenace AS maintenance,
         row_number() OVER (PARTITION BY upper(rtrim(id, ' '))
                            ORDER BY cat ASC NULLS FIRST, subcat ASC NULLS FIRST, maintenace ASC NULLS FIRST) AS category_rank
  FROM erp_px_cat_g1v2) c ON category_key = upper(rtrim(cat_id, ' ')) AND category_rank = 1
"""
CUSTOMER_VERSION_HISTORY_SQL = """
SELECT *, version_rank = 1 AS is_current FROM (
  SELECT *, CAST(row_number() OVER (
              PARTITION BY cst_id
              ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                       cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST)
            AS INTEGER) AS version_rank
  FROM crm_cust_info WHERE cst_id IS NOT NULL) t
"""
SURROGATE_KEY_ASSIGNMENT_SQL = """
SELECT CAST(row_number() OVER (
         ORDER BY sls_order_dt NULLS FIRST, sls_ord_num NULLS FIRST, sls_prd_key NULLS FIRST, sls_cust_id NULLS FIRST,
                  sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST, sls_ship_dt NULLS FIRST,
                  sls_due_dt NULLS FIRST) AS BIGINT) AS row_key, *
FROM silver_sales
"""
HOT_KEY_SALES_JOIN_SQL = """
SELECT s.sls_ord_num, s.sls_cust_id, s.sls_sales, c.customer_key, c.country, c.gender
FROM silver_sales s LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
"""

REFERENCE_SQL = {
    "customer_history_dim": CUSTOMER_HISTORY_DIM_SQL,
    "product_version_history_dim": PRODUCT_VERSION_HISTORY_DIM_SQL,
    "customer_version_history": CUSTOMER_VERSION_HISTORY_SQL,
    "surrogate_key_assignment": SURROGATE_KEY_ASSIGNMENT_SQL,
    "hot_key_sales_join": HOT_KEY_SALES_JOIN_SQL,
}
