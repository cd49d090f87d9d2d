"""Predictions against what happened, and estimates and matches against exact answers."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starhouse.plans import jobs, matching
from starhouse.sources.tables import Bronze
from starhouse.sources.warehouse import Warehouse
from tests.compare import assert_matches_reference


def chance_of_right_order(scores: list[tuple[float, bool]]) -> float:
    """How often a customer who left scores higher than one who stayed, ties counting half."""
    left, stayed = [s for s, gone in scores if gone], [s for s, gone in scores if not gone]
    return sum((a > b) + (a == b) / 2 for a in left for b in stayed) / (len(left) * len(stayed))


def test_likely_matches_equal_all_pairs(spark, sf0001, sf001, odd_dir):
    for folder in (sf0001, sf001, odd_dir):
        assert_matches_reference(matching.build_likely_customer_matches(spark, folder), folder, "likely_customer_matches")


def test_parts_of_texts_are_not_broadcast(spark, sf0001, capsys):
    """There are many more of them than Spark expects, so its estimate would put them all into the driver's memory."""
    matching.build_likely_customer_matches(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [part#" in plan and "BroadcastHashJoin [part#" not in plan


def test_one_edit(spark):
    """Ids made up for the test."""
    customers = spark.createDataFrame([(1, "AB12"), (2, "ab21 "), (3, "AB1"), (4, None), (5, "É12"), (6, ""), (7, "AB12")], "cst_id long, cst_key string")
    ids = spark.createDataFrame([("t", "AB12x"), ("t", "ab12X"), ("t", "BA12"), ("t", "12"), ("t", "Z"), ("t", None), ("t", "AB1"), ("u", "AB2")],
                                "table_name string, conformed_id string")
    found = {(r[0], r[1], r[2]): (r[4], r[5]) for r in matching.likely_customer_matches(ids.where("conformed_id != 'AB1'"), ids, customers).collect()}
    assert found == {("t", "AB12X", 1): (False, 2), ("t", "AB12X", 7): (False, 2), ("t", "BA12", 1): (False, 2), ("t", "BA12", 7): (False, 2),
                     ("t", "12", 5): (False, 1), ("t", "Z", 6): (False, 1), ("u", "AB2", 1): (False, 4), ("u", "AB2", 7): (False, 4),
                     ("u", "AB2", 2): (False, 4), ("u", "AB2", 3): (False, 4)}


def test_changes_turn_one_load_into_the_other(spark, sf0001, scratch):
    wh, source = Warehouse(spark, scratch), Bronze(spark, sf0001)

    class Earlier(Bronze):
        def table(self, name):
            rows = super().table(name)
            return rows.limit(30).unionByName(rows.limit(3)) if name.startswith("erp") else rows.where(F.hash(*rows.columns) % 3 > 0)

    jobs.load_silver(wh, Earlier(spark, sf0001), "a", as_of="2026-01-01")
    jobs.load_silver(wh, source, "b", as_of="2026-01-01")
    changes = jobs.table_changes(wh, "a", "b").collect()

    def stored(run: str, table: str) -> Counter:
        df = spark.read.parquet(wh.committed("silver", table, run)["path"])
        return Counter(tuple(r[0]) for r in df.select(jobs.row_values(df)).collect())

    for table in jobs.SILVER_TABLES:
        state = stored("a", table)
        for r in changes:
            if r["table_name"] == table:
                state[tuple(r["row_values"])] += r["copies"] if r["change"] == "added" else -r["copies"]
        assert all(n >= 0 for n in state.values()) and +state == stored("b", table)
    assert jobs.table_changes(wh, "b", "b").count() == 0
    plan = jobs.table_changes(wh, "a", "b")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" in plan and "hashpartitioning(row_values" not in plan and "hashpartitioning(table_name" not in plan
