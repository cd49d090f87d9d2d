"""Quality checks, previews and the quality report against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starhouse.plans import checks
from tests.compare import assert_matches_reference, duck_rows

CHECK_NAMES = [rule for rule, _ in checks.REPORT_RULES] + [
    "value_domains", "erp_key_preview", "gender_crosswalk", "sorted_countries", "sales_repair_preview",
    "product_end_date_preview", "gender_conflicts", "repeated_sales_lines",
]


@pytest.mark.parametrize("name", CHECK_NAMES)
def test_check_matches_reference(spark, sf001, name):
    assert_matches_reference(getattr(checks, f"build_{name}")(spark, sf001), sf001, name)


@pytest.mark.parametrize("name", [rule for rule, _ in checks.REPORT_RULES])
def test_check_on_odd_rows(spark, odd_dir, name):
    assert_matches_reference(getattr(checks, f"build_{name}")(spark, odd_dir), odd_dir, name)


def test_quality_report(spark, sf001, scratch):
    report = checks.build_quality_report(spark, sf001, root=scratch)
    assert report.count() == len(checks.REPORT_RULES)
    assert_matches_reference(report, sf001, "quality_report")
    from starhouse.sources.warehouse import Warehouse

    checks.build_quality_report(spark, sf001, root=scratch)
    runs = Warehouse(spark, scratch).commits().where("table_name = 'quality_report'").select("run_id").distinct().count()
    assert runs == 2


def test_quality_report_counts_what_each_check_returns(spark, odd_dir):
    every = checks.checks_from(spark, odd_dir)
    report = {r["rule"]: (r["layer"], r["violations"], r["passed"]) for r in every.report().collect()}
    want = {}
    for rule, layer in checks.REPORT_RULES:
        n = getattr(every, rule)().count()
        want[rule] = (layer, n, n == 0)
    assert report == want


def test_end_date_preview_key_filter(spark, sf001):
    all_rows = checks.build_product_end_date_preview(spark, sf001)
    key = all_rows.where(F.col("prd_key").isNotNull()).first()["prd_key"]
    some = checks.build_product_end_date_preview(spark, sf001, keys=[key.lower() + "  "])
    assert some.count() >= 1
    assert {r["prd_key"].rstrip(" ").upper() for r in some.collect()} == {key.rstrip(" ").upper()}


def test_column_profile_exact_columns_and_estimates(spark, sf001):
    prof = {(r["table_name"], r["column_name"]): r for r in checks.build_column_profile(spark, sf001).collect()}
    assert len(prof) == 7 + 7 + 9 + 3 + 2 + 4
    for table, col in [("crm_sales_details", "sls_prd_key"), ("crm_cust_info", "cst_firstname"), ("erp_loc_a101", "cntry")]:
        _, rows = duck_rows(sf001, f"""
            SELECT count(*), count(*) - count({col}), count(*) FILTER (WHERE rtrim({col}) = ''),
                   count(*) FILTER (WHERE {col} != trim({col})), count(DISTINCT {col}) FROM {table}""")
        n, nulls, blanks, padded, distinct = rows[0]
        r = prof[(table, col)]
        assert (r["rows"], r["nulls"], r["blanks"], r["padded"]) == (n, nulls, blanks, padded)
        assert abs(r["distinct_values"] - distinct) <= 0.05 * distinct


def test_repeated_lines_groups_only_suspects(spark, monkeypatch):
    grouped, group = [], checks.duplicate_keys
    monkeypatch.setattr(checks, "duplicate_keys", lambda df, keys, **k: grouped.append((len(keys), df.count())) or group(df, keys, **k))
    rows = [(f"SO{n}", n) for n in range(50)] + [("SO1", 1), (None, 3), (None, 3), (None, None)]
    lines = spark.createDataFrame(rows, "sls_ord_num string, sls_cust_id long")
    repeated = {("SO1", 1, 2), (None, 3, 2)}
    assert {tuple(r) for r in checks.repeated_sales_lines(lines).collect()} == repeated
    assert grouped[-1] == (2, 4)
    monkeypatch.setattr(checks.F, "xxhash64", lambda *columns: F.lit(1).cast("long"))  # different lines may share a hash
    assert {tuple(r) for r in checks.repeated_sales_lines(lines).collect()} == repeated
