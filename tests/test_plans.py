"""Physical-plan properties: no Python evaluation, no needless shuffles, no
single-partition windows over table rows, filters pushed into the scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from starhouse.operators import surrogate
from starhouse.plans import checks, gold, history, reports, silver
from starhouse.session import checkpointed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _top_level_lists(args: str) -> int:
    depth, lists = 0, 0
    for ch in args:
        if ch == "[":
            if depth == 0:
                lists += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return lists


def unpartitioned_windows(text: str) -> int:
    """Window operators without a partition list (one task for all rows).

    A partitioned window prints three lists (functions, partition keys,
    order); an unpartitioned one prints two.
    """
    count, in_window = 0, False
    for line in text.splitlines():
        if line.startswith("(") and line.rstrip().endswith(") Window"):
            in_window = True
        elif in_window and line.startswith("Arguments:"):
            count += _top_level_lists(line) == 2
            in_window = False
    return count


def test_silver_sales_has_no_shuffle(spark, sf0001):
    text = plan_text(silver.build_silver_sales(spark, sf0001))
    assert "Exchange" not in text


def test_newest_customer_is_a_group_limit(spark, sf0001):
    text = plan_text(silver.build_silver_customers(spark, sf0001))
    assert text.count("WindowGroupLimit") >= 2
    assert "PushedFilters: [IsNotNull(cst_id)]" in text


@pytest.mark.parametrize("build", [
    gold.build_dim_customers, gold.build_dim_products, gold.build_fact_sales, gold.build_flat_sales,
    lambda spark, d: checks.checks_from(spark, d).report(), reports.build_customer_rfm_scores, reports.build_sales_at_order_version,
    history.build_surrogate_key_assignment,
])
def test_no_python_and_no_single_partition_window(spark, sf0001, build):
    text = plan_text(build(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)
    assert unpartitioned_windows(text) == 0


def test_calendar_series_window_is_detected(spark, sf0001):
    """The monthly trend's window runs over months (bounded by the calendar)."""
    assert unpartitioned_windows(plan_text(reports.build_monthly_sales_trend(spark, sf0001))) == 1


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(reports.build_order_totals(spark, sf0001))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("sls_prd_key" not in line for line in read)


def test_row_keys_take_one_shuffle(spark, sf0001, monkeypatch):
    """Numbering sorts the rows over all partitions; nothing else needs to move them."""
    sorted_plans = []
    monkeypatch.setattr(surrogate, "checkpointed", lambda df: sorted_plans.append(plan_text(df)) or checkpointed(df))
    history.build_surrogate_key_assignment(spark, sf0001)
    assert [len(re.findall(r"^\(\d+\) Exchange", text, re.M)) for text in sorted_plans] == [1]


def test_copies_are_numbered_by_several_tasks(spark):
    copies = spark.range(0, 4000, numPartitions=4).select(F.lit("same").alias("v"))
    keys = surrogate.assign_row_keys(copies, [F.col("v").asc()], "k", partitions=4)
    assert [r["k"] for r in keys.orderBy("k").collect()] == list(range(1, 4001))
    assert keys.select(F.spark_partition_id()).distinct().count() > 1
