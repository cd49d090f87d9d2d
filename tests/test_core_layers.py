"""Silver and gold datasets against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from starhouse.plans import gold, silver
from starhouse.plans.gold import gold_from
from tests.compare import assert_matches_reference

STAMP = ("dwh_create_date",)


@pytest.mark.parametrize(
    "name, build",
    [
        ("silver_customers", silver.build_silver_customers),
        ("silver_products", silver.build_silver_products),
        ("silver_sales", silver.build_silver_sales),
        ("silver_demographics", silver.build_silver_demographics),
        ("silver_locations", silver.build_silver_locations),
        ("silver_categories", silver.build_silver_categories),
    ],
)
def test_silver_matches_reference(spark, sf001, name, build):
    assert_matches_reference(build(spark, sf001), sf001, name, drop=STAMP)


@pytest.mark.parametrize(
    "name, build",
    [
        ("dim_customers", gold.build_dim_customers),
        ("dim_products", gold.build_dim_products),
        ("fact_sales", gold.build_fact_sales),
        ("flat_sales", gold.build_flat_sales),
        ("sales_summary", gold.build_sales_summary),
    ],
)
def test_gold_matches_reference(spark, sf001, name, build):
    assert_matches_reference(build(spark, sf001), sf001, name)


def test_gold_on_odd_rows(spark, odd_dir):
    assert_matches_reference(gold.build_dim_customers(spark, odd_dir), odd_dir, "dim_customers")
    assert_matches_reference(gold.build_dim_products(spark, odd_dir), odd_dir, "dim_products")
    assert_matches_reference(gold.build_fact_sales(spark, odd_dir), odd_dir, "fact_sales")


def test_int_dates_extremes(spark):
    from starhouse.functions.dates import int_to_date

    # Made-up integer dates: zero, negative, seven and nine digits, month 13, 30 February, leap day, long limits.
    vals = [None, 0, -20200101, 1234567, 123456789, 20191301, 20200230, 20200229, 20190229, 99991231,
            10000101, 9223372036854775807, -9223372036854775808]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    got = {r["v"]: r["d"] for r in df.select("v", int_to_date("v").alias("d")).collect()}
    import datetime as dt
    assert got[20200229] == dt.date(2020, 2, 29) and got[99991231] == dt.date(9999, 12, 31)
    assert got[10000101] == dt.date(1000, 1, 1)
    assert all(got[v] is None for v in vals if v not in (20200229, 99991231, 10000101))


def test_sales_without_customer_columns_meet_only_repeated_customers(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        star = gold_from(spark, folder)
        for keys in (False, True):
            sales = star.sales_with(["category"], keys=keys)
            with_all = gold_from(spark, folder).sales_with(["category"], ["customer_id"], keys=keys).select(sales.columns)
            assert sales.exceptAll(with_all).isEmpty() and with_all.exceptAll(sales).isEmpty()
        assert 0 < star.repeated_customers.distinct().count() < star.silver.customers.count() / 2
