"""Streaming jobs over extracts that arrive as several files, with restarts."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starhouse.plans.reports import order_totals
from starhouse.plans.silver import silver_from
from starhouse.schemas import CRM_CUST_INFO, CRM_SALES_DETAILS
from starhouse.sources.tables import Bronze
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming import sales as st


def _split_parquet(df, folder, parts, only=None):
    """Write ``df`` as ``parts`` Parquet folders named in arrival order
    (``only`` limits which of them land now)."""
    keyed = df.withColumn("__k", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in (only if only is not None else range(parts)):
        keyed.where(F.col("__k") == i).drop("__k").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return f"{folder}/*"


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_silver_stream_restart_equals_batch(spark, sf0001, scratch):
    raw = Bronze(spark, sf0001).sales
    landing = f"{scratch}/landing"
    target, ckpt = f"{scratch}/silver", f"{scratch}/ckpt"
    # Two files land and are processed; the query stops; two more land and a
    # restarted query picks up only those.
    _split_parquet(raw, landing, 4, only=[0, 1])
    st.wait(st.start_silver_sales(spark, st.parquet_stream(spark, f"{landing}/*", CRM_SALES_DETAILS, 1), target, ckpt))
    assert 0 < spark.read.parquet(target).count() < raw.count()
    _split_parquet(raw, landing, 4, only=[2, 3])
    st.wait(st.start_silver_sales(spark, st.parquet_stream(spark, f"{landing}/*", CRM_SALES_DETAILS, 2), target, ckpt))
    got = spark.read.parquet(target)
    assert _rows(got, ("dwh_create_date",)) == _rows(silver_from(spark, sf0001).sales, ("dwh_create_date",))


def test_daily_totals_include_late_lines(spark, sf0001, scratch):
    raw = Bronze(spark, sf0001).sales
    landing = f"{scratch}/landing"
    _split_parquet(raw, landing, 3)
    wh = Warehouse(spark, f"{scratch}/wh")
    st.wait(st.start_daily_sales(spark, st.parquet_stream(spark, f"{landing}/*", CRM_SALES_DETAILS, 1), wh, f"{scratch}/ck"))
    batch = st.daily_totals(raw)
    assert _rows(st.daily_sales_table(wh)) == _rows(batch)


def test_dedup_stream_equals_distinct(spark, sf0001, scratch):
    raw = Bronze(spark, sf0001).sales
    landing = f"{scratch}/landing"
    # Every row arrives twice, in different files; a restart happens between files.
    doubled = raw.unionByName(raw)
    wh = Warehouse(spark, f"{scratch}/wh")
    _split_parquet(doubled, landing, 4, only=[0, 1])
    st.wait(st.start_dedup_lines(spark, st.parquet_stream(spark, f"{landing}/*", CRM_SALES_DETAILS, 1), wh, f"{scratch}/ck"))
    _split_parquet(doubled, landing, 4, only=[2, 3])
    st.wait(st.start_dedup_lines(spark, st.parquet_stream(spark, f"{landing}/*", CRM_SALES_DETAILS, 1), wh, f"{scratch}/ck"))
    assert _rows(st.dedup_lines_table(wh)) == _rows(raw.distinct())


@pytest.mark.parametrize("max_bytes", [st.DEFAULT_BROADCAST_BYTES, 0])
def test_dedup_stream_remembers_lines_in_its_table(spark, scratch, monkeypatch, max_bytes):
    monkeypatch.setattr(st, "DEFAULT_BROADCAST_BYTES", max_bytes)
    line = ("SO1", "P-1", 1, 20240101, None, 20240105, 10, 1, 10)
    deliveries = [[line, line, ("SO2", *line[1:])], [line, ("SO3", *line[1:]), (None,) * 9], [("SO3", *line[1:]), (None,) * 9]]
    wh = Warehouse(spark, f"{scratch}/wh")
    for at, rows in enumerate(deliveries):
        spark.createDataFrame(rows, CRM_SALES_DETAILS).coalesce(1).write.parquet(f"{scratch}/landing/part-{at}")
        query = st.start_dedup_lines(spark, st.parquet_stream(spark, f"{scratch}/landing/*", CRM_SALES_DETAILS), wh, f"{scratch}/ck")
        st.wait(query)
        assert not query.lastProgress["stateOperators"]
    assert _rows(st.dedup_lines_table(wh)) == sorted({r for rows in deliveries for r in rows}, key=str)


def test_latest_customers_any_arrival_order(spark, sf0001, scratch):
    raw = Bronze(spark, sf0001).customers
    landing = f"{scratch}/landing"
    _split_parquet(raw.orderBy(F.col("cst_create_date").desc_nulls_first()), landing, 3)
    wh = Warehouse(spark, f"{scratch}/wh")
    st.wait(st.start_latest_customers(spark, st.parquet_stream(spark, f"{landing}/*", CRM_CUST_INFO, 1), wh, f"{scratch}/ck"))
    assert _rows(st.latest_customers_table(wh)) == _rows(silver_from(spark, sf0001).customers, ("dwh_create_date",))


def test_bronze_stream_from_csv_files(spark, sf0001, scratch):
    raw = Bronze(spark, sf0001).sales
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    rows = raw.collect()
    half = len(rows) // 2

    def fmt(v):
        return "" if v is None else str(v)

    for i, chunk in enumerate([rows[:half], rows[half:]]):
        with open(f"{landing}/extract-{i}.csv", "w") as fh:
            fh.write(",".join(CRM_SALES_DETAILS.fieldNames()) + "\n")
            for r in chunk:
                fh.write(",".join(fmt(v) for v in r) + "\n")
    wh = Warehouse(spark, f"{scratch}/wh")
    st.wait(st.start_bronze_sales(spark, landing, wh, f"{scratch}/ck", files_per_batch=1))
    st.wait(st.start_bronze_sales(spark, landing, wh, f"{scratch}/ck", files_per_batch=1))
    expected = raw.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                            for c, t in raw.dtypes])
    assert _rows(st.bronze_sales_table(wh)) == _rows(expected)


def test_order_totals_take_late_lines_and_survive_a_restart(spark, sf0001, scratch):
    raw = Bronze(spark, sf0001).sales
    landing, wh = f"{scratch}/landing", Warehouse(spark, f"{scratch}/wh")
    for files in ([0], [1, 2]):
        _split_parquet(raw, landing, 3, only=files)
        st.wait(st.start_order_totals(spark, st.parquet_stream(spark, f"{landing}/*", CRM_SALES_DETAILS, 2), wh, f"{scratch}/ck"))
    assert _rows(st.order_totals_table(wh)) == _rows(order_totals(silver_from(spark, sf0001).sales))


def _alerts_by_definition(raw):
    """Alerts worked out line by line from the raw sales rows."""
    def date_of(number):
        try:
            return dt.datetime.strptime(str(number), "%Y%m%d").date() if number and 10_000_000 <= number <= 99_999_999 else None
        except ValueError:
            return None

    days = defaultdict(list)
    for r in raw.collect():
        dates = [r["sls_order_dt"], r["sls_ship_dt"], r["sls_due_dt"]]
        day = next((d for d in map(date_of, dates) if d), None)
        text = [r["sls_ord_num"], r["sls_prd_key"]]
        is_bad = (any(v is None or v < 0 for v in (r["sls_sales"], r["sls_quantity"], r["sls_price"]))
                  or any(v is not None and date_of(v) is None for v in dates)
                  or any(None not in (dates[0], later) and later < dates[0] for later in dates[1:])
                  or any(v is not None and v != v.strip(" ") for v in text))
        if day:
            days[day].append(is_bad)
    shares = {day: sum(bad) / len(bad) for day, bad in sorted(days.items())}
    alerts = {}
    for i, (day, share) in enumerate(shares.items()):
        before = list(shares.values())[i - 28:i] if i >= 28 else []
        if before and abs(share - statistics.fmean(before)) > 3 * statistics.pstdev(before):
            alerts[day] = (len(days[day]), sum(days[day]), share, statistics.fmean(before), statistics.pstdev(before))
    return alerts


def test_quality_alerts_follow_late_lines_and_survive_restarts(spark, sf0001, scratch):
    raw = Bronze(spark, sf0001).sales
    landing, wh = f"{scratch}/landing", Warehouse(spark, f"{scratch}/wh")

    def run():
        stream = st.parquet_stream(spark, f"{landing}/*", CRM_SALES_DETAILS, 1)
        st.wait(st.start_quality_alerts(spark, stream, wh, f"{scratch}/ck"))
        rows = st.quality_alerts_table(wh).collect()
        assert len({r["day"] for r in rows}) == len(rows)
        return {r["day"]: tuple(r)[1:] for r in rows}

    # Lines are spread over the files by chance, so each file brings late lines for most days.
    _split_parquet(raw, landing, 3, only=[0])
    early = run()
    _split_parquet(raw, landing, 3, only=[1, 2])
    expected = _alerts_by_definition(raw)
    assert early.keys() - expected.keys() and expected.keys() - early.keys()
    for _ in range(2):  # the second run finds no new file
        got = run()
        assert got.keys() == expected.keys()
        assert all(got[day] == pytest.approx(expected[day]) for day in expected)


def test_equal_shares_are_usual(spark):
    first = dt.date(2024, 1, 1)
    rows = [(first + dt.timedelta(days=i), 10, 1) for i in range(40)] + [(first + dt.timedelta(days=40), 10, 2)]
    alerts = st.quality_alerts(spark.createDataFrame(rows, "day date, lines long, bad_lines long")).collect()
    assert [tuple(r) for r in alerts] == [(first + dt.timedelta(days=40), 10, 2, 0.2, 0.1, 0.0)]
