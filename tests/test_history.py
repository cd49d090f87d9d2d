"""Version history, gap-free sales keys and the skew-aware customer join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starhouse.plans import history
from tests.compare import assert_matches_reference


@pytest.mark.parametrize("name", sorted(history.REFERENCE_SQL))
def test_history_matches_reference(spark, sf001, name):
    assert_matches_reference(getattr(history, f"build_{name}")(spark, sf001), sf001, name)


@pytest.mark.parametrize("name", ["customer_history_dim", "product_version_history_dim", "customer_version_history", "surrogate_key_assignment"])
def test_history_on_odd_rows(spark, odd_dir, name):
    assert_matches_reference(getattr(history, f"build_{name}")(spark, odd_dir), odd_dir, name)


def test_hot_key_join_without_broadcast_matches(spark, sf001):
    """Forcing the shuffle path splits hot customers off; rows must not change."""
    split = history.build_hot_key_sales_join(spark, sf001, max_broadcast_bytes=0)
    assert_matches_reference(split, sf001, "hot_key_sales_join")


def test_row_keys_independent_of_partitions(spark, sf0001):
    from starhouse.operators.surrogate import assign_row_keys
    from starhouse.plans.silver import silver_from

    sales = silver_from(spark, sf0001).sales.select(*history.SILVER_SALES_COLUMNS)
    order = [F.col(c).asc_nulls_first() for c in history.SALES_KEY_ORDER]
    a = assign_row_keys(sales, order, "k", partitions=3).collect()
    b = assign_row_keys(sales.repartition(7), order, "k", partitions=11).collect()
    assert sorted(tuple(r) for r in a) == sorted(tuple(r) for r in b)
    assert sorted(r["k"] for r in a) == list(range(1, sales.count() + 1))


def test_history_ranges_have_no_gaps(spark, sf001):
    dim = history.build_customer_history_dim(spark, sf001)
    assert dim.groupBy("cst_id").agg(F.count_if("is_current").alias("c")).where("c != 1").count() == 0
    nxt = dim.alias("a").join(dim.alias("b"), (F.col("a.cst_id") == F.col("b.cst_id")) & (F.date_add("a.valid_to", 1) == F.col("b.valid_from")))
    assert nxt.count() == dim.where(F.col("valid_to").isNotNull()).count()
