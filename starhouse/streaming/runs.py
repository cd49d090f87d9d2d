"""Runners that drive the streaming jobs over a source folder to completion.

Each stream keeps its checkpoint and output under
``<warehouse root>/streams/<name>``, so running it again resumes from the
committed progress instead of re-reading files.  Queries use an
available-now trigger: they process everything present, then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.schemas import CRM_CUST_INFO, CRM_SALES_DETAILS
from starhouse.sources.warehouse import Warehouse, default_root
from starhouse.streaming import sales as st


def table_files(source_dir: str, table: str) -> str:
    """Stream source pattern for a table stored as ``<table>.parquet`` in ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet*"


def stream_home(spark: SparkSession, source_dir: str, name: str, root: str | None = None) -> str:
    return f"{(root or default_root(spark, source_dir)).rstrip('/')}/streams/{name}"


def build_stream_silver_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    home = stream_home(spark, source_dir, "silver_sales", root)
    sales = st.parquet_stream(spark, table_files(source_dir, "crm_sales_details"), CRM_SALES_DETAILS)
    st.wait(st.start_silver_sales(spark, sales, f"{home}/table", f"{home}/checkpoint"))
    return spark.read.parquet(f"{home}/table")


def build_stream_daily_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    home = stream_home(spark, source_dir, "daily_sales", root)
    wh = Warehouse(spark, f"{home}/warehouse")
    sales = st.parquet_stream(spark, table_files(source_dir, "crm_sales_details"), CRM_SALES_DETAILS)
    st.wait(st.start_daily_sales(spark, sales, wh, f"{home}/checkpoint"))
    return st.daily_sales_table(wh)


def build_stream_quality_alerts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    home = stream_home(spark, source_dir, "quality_alerts", root)
    wh = Warehouse(spark, f"{home}/warehouse")
    sales = st.parquet_stream(spark, table_files(source_dir, "crm_sales_details"), CRM_SALES_DETAILS)
    st.wait(st.start_quality_alerts(spark, sales, wh, f"{home}/checkpoint"))
    return st.quality_alerts_table(wh)


def build_stream_order_totals(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    home = stream_home(spark, source_dir, "order_totals", root)
    wh = Warehouse(spark, f"{home}/warehouse")
    sales = st.parquet_stream(spark, table_files(source_dir, "crm_sales_details"), CRM_SALES_DETAILS)
    st.wait(st.start_order_totals(spark, sales, wh, f"{home}/checkpoint"))
    return st.order_totals_table(wh)


def build_stream_dedup_lines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    home = stream_home(spark, source_dir, "first_sales_lines", root)
    wh = Warehouse(spark, f"{home}/warehouse")
    sales = st.parquet_stream(spark, table_files(source_dir, "crm_sales_details"), CRM_SALES_DETAILS)
    st.wait(st.start_dedup_lines(spark, sales, wh, f"{home}/checkpoint"))
    return st.dedup_lines_table(wh)


def build_stream_latest_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    home = stream_home(spark, source_dir, "latest_customers", root)
    wh = Warehouse(spark, f"{home}/warehouse")
    versions = st.parquet_stream(spark, table_files(source_dir, "crm_cust_info"), CRM_CUST_INFO)
    st.wait(st.start_latest_customers(spark, versions, wh, f"{home}/checkpoint"))
    return st.latest_customers_table(wh)
