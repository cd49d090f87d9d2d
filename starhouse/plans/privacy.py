"""Erasing the personal data of customers who ask for it.

A request names a customer id.  The customer's rows stay, so that no total
changes, but their names, marital status, gender, birth date and country become
null.  Requests are kept in the warehouse and applied to every later load, so an
old extract can't bring anything back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.cleanse import fold_key
from starhouse.operators.joins import matched_flag
from starhouse.plans.silver import conformed_demographics_id, conformed_location_id
from starhouse.sources.tables import Bronze
from starhouse.sources.warehouse import Warehouse

PERSONAL_COLUMNS = {
    "crm_cust_info": ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    "erp_cust_az12": ["bdate", "gen"],
    "erp_loc_a101": ["cntry"],
}
REQUESTS = ("privacy", "erasure_requests")


def id_token(customer_id: str | Column) -> Column:
    return F.concat(F.lit("#"), (F.col(customer_id) if isinstance(customer_id, str) else customer_id).cast("string"))


def number_token(customer_number: str | Column) -> Column:
    return F.concat(F.lit("="), fold_key(customer_number))


def subject(layer: str, table: str) -> Column:
    """Whose row it is: the customer's id, or the customer number where a row has no id."""
    if table == "crm_cust_info":
        return F.coalesce(id_token("cst_id"), number_token("cst_key"))
    if table == "dim_customers":
        return id_token("customer_id")
    if layer == "silver":
        return number_token("cid")
    return number_token(conformed_demographics_id() if table == "erp_cust_az12" else conformed_location_id())


def rejected_subjects(table: str) -> Column:
    """Whom a rejected line of an extract may be about, by its first two fields as far as it has them."""
    fields = F.split("raw_line", ",")
    first, second = F.get(fields, F.lit(0)), F.get(fields, F.lit(1))
    numbers = [number_token(change(field)) for field in (first, second) for change in (conformed_demographics_id, conformed_location_id)]
    return F.array(id_token(F.trim(first)), *numbers)


def request_tokens(ids: DataFrame, customers: DataFrame) -> DataFrame:
    """Ids (column ``cst_id``) and the customer numbers found with them, as one ``token`` column."""
    numbers = customers.where("cst_id IS NOT NULL AND cst_key IS NOT NULL").join(ids, "cst_id", "left_semi")
    return ids.where("cst_id IS NOT NULL").select(id_token("cst_id").alias("token")).union(numbers.select(number_token("cst_key"))).distinct()


def erase(rows: DataFrame, layer: str, table: str, tokens: DataFrame) -> DataFrame:
    """Bronze rows with the personal values of the customers in ``tokens`` set to null."""
    marked = matched_flag(rows, subject(layer, table), tokens, F.col("token"), "__erased")
    return marked.select(*[F.when(~F.col("__erased"), F.col(c)).alias(c) if c in PERSONAL_COLUMNS[table] else F.col(c) for c in rows.columns])


class ErasedBronze(Bronze):
    """Raw tables without the personal data of customers who asked for its erasure."""

    def __init__(self, source: Bronze, tokens: DataFrame):
        super().__init__(source.spark, source.source_dir)
        self.source, self.known = source, tokens

    @cached_property
    def tokens(self) -> DataFrame:
        """The stored requests and the customer numbers that this extract adds to them."""
        ids = self.known.where("token LIKE '#%'").select(F.substr("token", F.lit(2)).cast("long").alias("cst_id"))
        return self.known.union(request_tokens(ids, self.source.table("crm_cust_info"))).distinct()

    def table(self, name: str) -> DataFrame:
        rows = self.source.table(name)
        return erase(rows, "bronze", name, self.tokens) if name in PERSONAL_COLUMNS else rows


def apply_requests(warehouse: Warehouse, source: Bronze) -> Bronze:
    """``source`` with all erasure requests applied that the warehouse keeps."""
    if warehouse.current(*REQUESTS) is None or isinstance(source, ErasedBronze):
        return source
    return ErasedBronze(source, warehouse.table(*REQUESTS))
