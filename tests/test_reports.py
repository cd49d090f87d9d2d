"""Reports against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.plans import reports
from starhouse.plans.gold import gold_from
from starhouse.schemas import CRM_PRD_INFO
from tests.compare import assert_matches_reference

NAMES = sorted(set(reports.REFERENCE_SQL) | set(reports.REFERENCE_VIEWS))


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference(spark, sf001, name):
    assert_matches_reference(getattr(reports, f"build_{name}")(spark, sf001), sf001, name)


@pytest.mark.parametrize("name", ["customer_rfm_scores", "sales_at_order_version", "top_products_by_category", "sales_rollup"])
def test_report_on_odd_rows(spark, odd_dir, name):
    assert_matches_reference(getattr(reports, f"build_{name}")(spark, odd_dir), odd_dir, name)


@pytest.mark.parametrize("max_basket, min_orders", [(1000, 20), (3, 20), (6, 20), (12, 5), (2, 400)])
def test_basket_pairs_large_order_paths(spark, sf001, max_basket, min_orders):
    """Every split between ordinary and large orders gives the brute-force answer."""
    from pyspark.sql import functions as F

    from starhouse.plans.silver import silver_from
    from tests.compare import assert_same

    got = reports.basket_pairs(silver_from(spark, sf001).sales, min_orders=min_orders, max_basket=max_basket)
    sql = reports.BASKET_PAIRS_SQL.replace(">= 20", f">= {min_orders}")
    from starhouse.plans.reference_sql import VIEWS
    assert_same(got, sf001, f"WITH silver_sales AS ({VIEWS['silver_sales'].strip()}) SELECT * FROM ({sql.strip()}) r")
    assert got.count() > 0 or min_orders > 100
    assert got.where(F.col("product_a") >= F.col("product_b")).count() == 0


def test_basket_pairs_with_few_giant_orders(spark):
    """Made-up orders: many small baskets plus two giant ones (fewer than
    min_orders), so only candidate pairs are looked up in the giant orders."""
    from itertools import combinations

    rows = []
    for i in range(40):
        basket = [f"P{(i + j) % 7}" for j in range(3)]
        rows += [(f"SO{i:04d}", p) for p in basket]
    for g in range(2):
        rows += [(f"BIG{g}", f"P{j}") for j in range(7)] + [(f"BIG{g}", f"Q{j}") for j in range(30)]
    rows += [("SO0000", "p0 ")]  # repeated product in another spelling
    schema = "sls_ord_num string, sls_prd_key string"
    df = spark.createDataFrame(rows, schema).withColumn("sls_order_dt", F.lit(dt.date(2020, 1, 1)))
    baskets = {}
    for o, p in rows:
        baskets.setdefault(o, set()).add(p.rstrip(" ").upper())
    for min_orders, max_basket in [(5, 4), (5, 100), (1, 4), (3, 10)]:
        counts = {}
        for items in baskets.values():
            for a, b in combinations(sorted(items), 2):
                counts[(a, b)] = counts.get((a, b), 0) + 1
        want = sorted((a, b, n) for (a, b), n in counts.items() if n >= min_orders)
        got = sorted((r["product_a"], r["product_b"], r["orders"])
                     for r in reports.basket_pairs(df, min_orders, max_basket).collect())
        assert got == want


def test_product_cost_changes_follow_the_time_of_day(spark):
    """Two versions of one day, made up for the test, the later one with the smaller id."""
    rows = [(2, "AB-CD-X1", "x", 10, "M", dt.datetime(2024, 1, 1, 8), None), (1, "AB-CE-x1 ", "x", 15, "M", dt.datetime(2024, 1, 1, 9), None)]
    changes = reports.product_cost_changes(spark.createDataFrame(rows, CRM_PRD_INFO)).collect()
    assert [(r["prd_id"], r["previous_cost"], r["cost"], r["change"], r["category_changed"]) for r in changes] == [(1, 10, 15, 5, True)]


def test_amounts_by_product_equal_those_of_single_lines(spark, odd_dir):
    gold, keys = gold_from(spark, odd_dir), ["category", "product_number", "order_year"]
    lines = gold.sales_with(["category"]).withColumn("order_year", F.year("order_date"))
    amounts = gold.amounts_by_product(["category"], order_year=F.year("sls_order_dt"))
    want, got = ({tuple(r) for r in df.groupBy(*keys).agg(F.sum("sales_amount")).collect()} for df in (lines, amounts))
    assert got == want
    assert amounts.count() < lines.count()
