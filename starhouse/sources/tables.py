"""Reading the raw extracts as the bronze layer.

A source directory holds one Parquet dataset per bronze table, named after the
table.  Reads are lazy; Catalyst prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starhouse.schemas import BRONZE_SCHEMAS


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Read one table of a source directory, optionally only the named columns."""
    df = spark.read.parquet(table_path(source_dir, table))
    if table in BRONZE_SCHEMAS:
        # Fix the column order and types of the bronze schema.
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMAS[table].fields])
    return df.select(*cols) if cols else df


class Bronze:
    """Lazy accessors for the six bronze tables of one source directory."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("crm_cust_info")

    @property
    def products(self) -> DataFrame:
        return self.table("crm_prd_info")

    @property
    def sales(self) -> DataFrame:
        return self.table("crm_sales_details")

    @property
    def demographics(self) -> DataFrame:
        return self.table("erp_cust_az12")

    @property
    def locations(self) -> DataFrame:
        return self.table("erp_loc_a101")

    @property
    def categories(self) -> DataFrame:
        return self.table("erp_px_cat_g1v2")
