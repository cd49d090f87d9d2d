"""Silver layer: cleansed copies of the six bronze tables.

Each builder takes the bronze DataFrame and returns the silver DataFrame with
its ``dwh_create_date`` load stamp.  ``build_*`` functions read a source
directory of raw tables and run the same transformation.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.cleanse import (
    category_id_of,
    decode_code,
    fold_key,
    product_number_of,
    standardize_values,
    strip_key_prefix,
    strip_key_separator,
    trim_spaces,
    null_after,
)
from starhouse.functions.dates import as_of_date, int_to_date, load_time
from starhouse.functions.measures import repaired_amount, repaired_price
from starhouse.operators.history import derive_end_date, latest_per_key, newest_first
from starhouse.schemas import (
    COUNTRY,
    CRM_GENDER,
    ERP_CUSTOMER_PREFIX,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
)
from starhouse.sources.tables import Bronze

STAMP = "dwh_create_date"

CUSTOMER_TIE_COLS = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
PRODUCT_TIE_COLS = ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]


def customer_order() -> list[Column]:
    """Newest version first; null dates last; ties by the other columns, nulls first."""
    return newest_first("cst_create_date", CUSTOMER_TIE_COLS)


def cleansed_customer_columns() -> list[Column]:
    return [
        F.col("cst_id"),
        F.col("cst_key"),
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_code("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode_code("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        F.col("cst_create_date"),
    ]


def silver_customers(crm_cust_info: DataFrame, loaded_at: dt.datetime | Column | None = None, stamp: bool = True) -> DataFrame:
    """Newest version of each customer id, names trimmed and codes decoded.

    One shuffle, on ``cst_id``; null ids are dropped before it.
    """
    latest = latest_per_key(crm_cust_info, ["cst_id"], customer_order())
    out = latest.select(*cleansed_customer_columns())
    return out.withColumn(STAMP, load_time(loaded_at)) if stamp else out


def product_version_key(prd_key: str = "prd_key") -> Column:
    """Versions of one product share the raw key compared without case or trailing spaces."""
    return fold_key(prd_key)


def cleansed_product_columns() -> list[Column]:
    """The silver product columns that need only their own row: all but the end date."""
    return [
        F.col("prd_id"),
        category_id_of("prd_key").alias("cat_id"),
        product_number_of("prd_key").alias("prd_key"),
        F.col("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0).cast("long")).alias("prd_cost"),
        decode_code("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
    ]


def silver_products(crm_prd_info: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """Every product version with split key, default cost, decoded line and rebuilt end date.

    The end date is derived from the raw key before the key is split.
    """
    with_end = derive_end_date(crm_prd_info, product_version_key(), "prd_start_dt", PRODUCT_TIE_COLS, "__end")
    return with_end.select(
        *cleansed_product_columns(),
        F.col("__end").alias("prd_end_dt"),
        load_time(loaded_at).alias(STAMP),
    )


def cleansed_sales() -> dict[str, Column]:
    """Silver sales columns by name: dates parsed and amount and price repaired,
    all computed from the raw row."""
    return {
        "sls_ord_num": F.col("sls_ord_num"),
        "sls_prd_key": F.col("sls_prd_key"),
        "sls_cust_id": F.col("sls_cust_id"),
        "sls_order_dt": int_to_date("sls_order_dt"),
        "sls_ship_dt": int_to_date("sls_ship_dt"),
        "sls_due_dt": int_to_date("sls_due_dt"),
        "sls_sales": repaired_amount("sls_sales", "sls_quantity", "sls_price"),
        "sls_quantity": F.col("sls_quantity"),
        "sls_price": repaired_price("sls_sales", "sls_quantity", "sls_price"),
    }


def cleansed_sales_columns() -> list[Column]:
    """The silver sales columns for one ``select`` over the raw table."""
    return [c.alias(name) for name, c in cleansed_sales().items()]


def silver_sales(crm_sales_details: DataFrame, loaded_at: dt.datetime | Column | None = None, stamp: bool = True) -> DataFrame:
    """Every order line with parsed dates and repaired amount and price; no shuffle."""
    out = crm_sales_details.select(*cleansed_sales_columns())
    return out.withColumn(STAMP, load_time(loaded_at)) if stamp else out


def conformed_demographics_id(cid: str = "cid") -> Column:
    return strip_key_prefix(cid, ERP_CUSTOMER_PREFIX)


def conformed_location_id(cid: str = "cid") -> Column:
    return strip_key_separator(cid, "-")


def silver_demographics(
    erp_cust_az12: DataFrame, as_of: dt.date | str | Column | None = None, loaded_at: dt.datetime | Column | None = None
) -> DataFrame:
    """ERP customers with conformed id, future birth dates nulled and standard gender; no shuffle."""
    return erp_cust_az12.select(
        conformed_demographics_id().alias("cid"),
        null_after("bdate", as_of_date(as_of)).alias("bdate"),
        standardize_values("gen", ERP_GENDER).alias("gen"),
        load_time(loaded_at).alias(STAMP),
    )


def silver_locations(erp_loc_a101: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """ERP locations with conformed id and standard country; unknown countries pass through."""
    return erp_loc_a101.select(
        conformed_location_id().alias("cid"),
        standardize_values("cntry", COUNTRY, keep_unknown=True).alias("cntry"),
        load_time(loaded_at).alias(STAMP),
    )


def silver_categories(erp_px_cat_g1v2: DataFrame, loaded_at: dt.datetime | Column | None = None) -> DataFrame:
    """The category lookup unchanged, with the flag column under its corrected name."""
    return erp_px_cat_g1v2.select(
        "id", "cat", "subcat", F.col("maintenace").alias("maintenance"), load_time(loaded_at).alias(STAMP)
    )


class Silver:
    """Lazy silver DataFrames over one bronze source, sharing one load stamp.

    Each DataFrame is built once per instance, so a job reading a silver table
    several times plans (and checks) it once and Spark can reuse its exchanges.
    """

    def __init__(self, bronze: Bronze, as_of=None, loaded_at=None):
        self.bronze = bronze
        self.as_of = as_of
        self.loaded_at = loaded_at

    @cached_property
    def customers(self) -> DataFrame:
        return silver_customers(self.bronze.customers, self.loaded_at)

    @cached_property
    def products(self) -> DataFrame:
        return silver_products(self.bronze.products, self.loaded_at)

    @cached_property
    def sales(self) -> DataFrame:
        return silver_sales(self.bronze.sales, self.loaded_at)

    @cached_property
    def demographics(self) -> DataFrame:
        return silver_demographics(self.bronze.demographics, self.as_of, self.loaded_at)

    @cached_property
    def locations(self) -> DataFrame:
        return silver_locations(self.bronze.locations, self.loaded_at)

    @cached_property
    def categories(self) -> DataFrame:
        return silver_categories(self.bronze.categories, self.loaded_at)


def silver_from(spark: SparkSession, source_dir: str, as_of=None, loaded_at=None) -> Silver:
    return Silver(Bronze(spark, source_dir), as_of, loaded_at)


def build_silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_from(spark, source_dir).customers


def build_silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_from(spark, source_dir).products


def build_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_from(spark, source_dir).sales


def build_silver_demographics(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return silver_from(spark, source_dir, as_of=as_of).demographics


def build_silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_from(spark, source_dir).locations


def build_silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_from(spark, source_dir).categories


# Reference SQL (DuckDB dialect) stating each silver table without its load
# stamp; tests compare the DataFrames above with it.
SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
       CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                    cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(CAST(lead(prd_start_dt) OVER (
            PARTITION BY upper(rtrim(prd_key))
            ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                     prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) AS DATE) - 1 AS DATE) AS prd_end_dt
FROM crm_prd_info
"""


def _int_date_sql(c: str) -> str:
    return (f"CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date_sql('sls_order_dt')} AS sls_order_dt,
       {_int_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {_int_date_sql('sls_due_dt')} AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales // nullif(abs(sls_quantity), 0)
            ELSE sls_price END AS sls_price
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN cid ILIKE 'NAS%' THEN trim(substr(cid, 4)) ELSE cid END AS cid,
       CASE WHEN bdate <= current_date THEN bdate END AS bdate,
       CASE WHEN gen IS NULL OR trim(gen) = '' THEN 'n/a'
            WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
            WHEN upper(trim(cntry)) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            WHEN upper(trim(cntry)) = 'DE' THEN 'Germany' ELSE cntry END AS cntry
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenace AS maintenance FROM erp_px_cat_g1v2
"""
