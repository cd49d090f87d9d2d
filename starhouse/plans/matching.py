"""Customers that an ERP id probably means although it has a typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.cleanse import fold_key
from starhouse.operators.joins import matched_flag
from starhouse.plans.checks import conformed_erp_ids, orphan_erp_customers
from starhouse.plans.silver import silver_from


def with_a_character_less(text: str) -> Column:
    """The text itself and every text that lacks one of its characters.

    Two texts that one edit turns into each other (a character added, removed or
    replaced, or two neighbours swapped) always share one of these.
    """
    key, places = F.col(text), F.sequence(F.lit(1), F.char_length(text))
    return F.array_distinct(F.array_append(F.transform(places, lambda at: F.concat(
        F.substring(key, F.lit(1), at - 1), F.substring(key, at + 1, F.char_length(text)))), key))


def is_one_edit(a: str, b: str) -> Column:
    left, size = F.col(a), F.char_length(a)
    swapped = F.exists(F.sequence(F.lit(1), size), lambda at: F.concat(
        F.substring(left, F.lit(1), at - 1), F.substring(left, at + 1, F.lit(1)), F.substring(left, at, F.lit(1)), F.substring(left, at + 2, size)) == F.col(b))
    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & (size == F.char_length(b)) & swapped)


def likely_customer_matches(orphans: DataFrame, erp_ids: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Every customer whose number is one edit away from an unmatched ERP id.

    Ids and numbers meet in an index of what is left when a character is taken
    away, so the work grows with their number and length, not with their pairs.
    ``has_own_row`` tells that the ERP table knows the customer already.
    """
    ids = orphans.select("table_name", fold_key("conformed_id").alias("conformed_id")).where("conformed_id IS NOT NULL").distinct()
    customers = silver_customers.select(F.col("cst_id").alias("customer_id"), fold_key("cst_key").alias("customer_number")).where("customer_number IS NOT NULL")
    part = lambda df, text: df.select("*", F.explode(with_a_character_less(text)).alias("text")).withColumn("part", F.xxhash64("text")).drop("text")
    # Every text has about as many parts as characters, which size estimates don't foresee: never broadcast them.
    pairs = (part(ids, "conformed_id").join(part(customers, "customer_number").hint("merge"), "part").where(is_one_edit("conformed_id", "customer_number"))
             .select("table_name", "conformed_id", "customer_id", "customer_number").distinct())
    row_of = lambda number: F.concat_ws(":", "table_name", number)
    own = matched_flag(pairs.hint("merge"), row_of("customer_number"), erp_ids.where("conformed_id IS NOT NULL"), row_of(fold_key("conformed_id")), "has_own_row")
    counts = pairs.groupBy("table_name", "conformed_id").agg(F.count("*").alias("candidates"))
    return own.join(counts, ["table_name", "conformed_id"]).select(
        "table_name", "conformed_id", "customer_id", "customer_number", "has_own_row", "candidates")


def build_likely_customer_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = silver_from(spark, source_dir)
    return likely_customer_matches(orphan_erp_customers(silver.bronze, silver.customers), conformed_erp_ids(silver.bronze), silver.customers)


LIKELY_CUSTOMER_MATCHES_SQL = """
WITH ids AS (
    SELECT DISTINCT table_name, upper(rtrim(conformed_id, ' ')) AS conformed_id FROM orphan_erp_customers WHERE conformed_id IS NOT NULL
), customers AS (
    SELECT cst_id, upper(rtrim(cst_key, ' ')) AS cst_key FROM silver_customers WHERE cst_key IS NOT NULL
), own AS (
    SELECT 'erp_cust_az12' AS table_name, upper(rtrim(cid, ' ')) AS id FROM silver_demographics
    UNION SELECT 'erp_loc_a101', upper(rtrim(cid, ' ')) FROM silver_locations
)
SELECT table_name, conformed_id, cst_id AS customer_id, cst_key AS customer_number,
       EXISTS (SELECT 1 FROM own WHERE own.table_name = ids.table_name AND own.id = cst_key) AS has_own_row,
       count(*) OVER (PARTITION BY table_name, conformed_id) AS candidates
FROM ids JOIN customers ON damerau_levenshtein(conformed_id, cst_key) = 1
"""
REFERENCE_SQL = {"likely_customer_matches": LIKELY_CUSTOMER_MATCHES_SQL}
