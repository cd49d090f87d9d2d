"""Cleansing operators on small made-up rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starhouse.functions.cleanse import fold_key
from starhouse.operators import cleanse as op
from starhouse.operators.joins import left_lookup, orphan_rows
from starhouse.schemas import COUNTRY, CRM_GENDER, ERP_GENDER


def test_cleanse_chain(spark):
    # Made-up raw rows with padding, tabs, case, nulls and spelled-out codes.
    rows = [
        (" Ann ", "f", "nasCU-1 ", "USA ", "FR-ST-BA-0001", None, 20200230, dt.date(2999, 1, 1), "Female"),
        ("Bob\t", "Female", "CU-2", "  ", "ab-cd-X", 5, 20200229, dt.date(1900, 1, 1), " m "),
        (None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "name string, gndr string, cid string, cntry string, pkey string, cost long, d long, b date, gen string")
    out = (
        df.transform(op.trim_columns, ["name"])
        .transform(op.decode_codes, "gndr", CRM_GENDER)
        .transform(op.strip_key_prefix, "cid", "NAS")
        .transform(op.strip_key_separator, "cid")
        .transform(op.standardize_values, "cntry", COUNTRY, True)
        .transform(op.standardize_values, "gen", ERP_GENDER)
        .transform(op.split_composite_key, "pkey")
        .transform(op.fill_missing, {"cost": 0})
        .transform(op.parse_int_date, ["d"])
        .transform(op.null_future_dates, "b", "2026-01-01")
        .transform(op.resolve_by_precedence, "gndr", "gen", "resolved")
    ).collect()
    a, b, c = out
    assert (a["name"], a["gndr"], a["cid"], a["cntry"], a["cat_id"], a["pkey"]) == ("Ann", "Female", "CU1", "United States", "FR_ST", "BA-0001")
    assert (a["cost"], a["d"], a["b"], a["gen"], a["resolved"]) == (0, None, None, "Female", "Female")
    assert (b["name"], b["gndr"], b["cid"], b["cntry"], b["cat_id"], b["pkey"]) == ("Bob\t", "n/a", "CU2", "n/a", "ab_cd", "X")
    assert (b["d"], b["b"], b["resolved"]) == (dt.date(2020, 2, 29), dt.date(1900, 1, 1), "Male")
    assert (c["gndr"], c["cntry"], c["gen"], c["cost"], c["cat_id"], c["resolved"]) == ("n/a", "n/a", "n/a", 0, None, "n/a")


def test_lookup_keeps_every_row_and_multiplies_repeats(spark):
    # Made-up fact and dimension rows: a repeated dimension key, a null key and a key with trailing space.
    fact = spark.createDataFrame([("a",), ("A ",), (None,), ("b",), ("z",)] * 3, "k string")
    dim = spark.createDataFrame([("a", 1), ("a", 2), ("B", 3), (None, 4)], "dk string, v int")
    for limit in (64 << 20, 0):
        out = left_lookup(fact, dim, fold_key("k"), fold_key("dk"), max_broadcast_bytes=limit, hot_share=0.1)
        got = sorted((r["k"] or "", r["v"] or 0) for r in out.collect())
        want = sorted([("a", 1), ("a", 2), ("A ", 1), ("A ", 2), ("", 0), ("b", 3), ("z", 0)] * 3)
        assert got == want


def test_lookup_spreads_null_keys(spark):
    """Beyond the broadcast bound, rows without a key do not meet in one task."""
    # Made-up rows: most have no key.
    fact = spark.range(4000).select("id", F.when(F.col("id") % 10 == 0, F.col("id") % 7).alias("k"))
    dim = spark.range(5).select(F.col("id").alias("dk"), (F.col("id") * 10).alias("v"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        for share in (0.001, 1.0):
            out = left_lookup(fact, dim, F.col("k"), F.col("dk"), max_broadcast_bytes=0, hot_share=share)
            rows = out.withColumn("task", F.spark_partition_id()).collect()
            want = {(i, None if i % 10 else i % 7, None if i % 10 or i % 7 > 4 else i % 7 * 10) for i in range(4000)}
            assert len(rows) == 4000 and {(r["id"], r["k"], r["v"]) for r in rows} == want
            unkeyed = [r["task"] for r in rows if r["k"] is None]
            assert max(map(unkeyed.count, set(unkeyed))) < len(unkeyed) / 2
    finally:
        spark.conf.unset(coalesce)


def test_orphans_ignore_null_parents(spark):
    child = spark.createDataFrame([("x",), ("y",), (None,), ("y",)], "k string")
    parent = spark.createDataFrame([("x",), (None,)], "p string")
    assert sorted(r["k"] for r in orphan_rows(child, F.col("k"), parent, F.col("p")).collect()) == ["y", "y"]


def test_orphans_of_a_common_key_stay_where_they_are(spark):
    child = spark.range(1000).select(F.when(F.col("id") % 10 > 0, F.lit(7)).otherwise(F.col("id")).alias("k"), "id")
    found = orphan_rows(child, F.col("k"), spark.createDataFrame([(0,), (10,)], "p long"), F.col("p"))
    assert found.count() == 998
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_hot_groups_take_the_distributed_path(spark, odd_dir):
    """Forcing every group onto the numbered path gives the window's answer."""
    from starhouse.operators.ordered import position_in_group, with_neighbours
    from starhouse.sources.tables import Bronze

    products = Bronze(spark, odd_dir).products
    order = [F.col(c).asc_nulls_first() for c in ["prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]]
    group = fold_key("prd_key")
    values = {"nxt": (F.col("prd_start_dt"), 1), "prv": (F.col("prd_cost"), -1)}
    plain = with_neighbours(products, group, order, values, max_rows=10**9)
    forced = with_neighbours(products, group, order, values, max_rows=0)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, forced.collect()), key=str)
    a = position_in_group(products, group, order, "pos", max_rows=10**9)
    b = position_in_group(products, group, order, "pos", max_rows=2)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_spreading_join_equals_plain_left_join(spark):
    from starhouse.operators.joins import left_join_spreading_right

    # Made-up rows: a hot right key with many copies and distinct rows, a null key, unmatched keys.
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)], "k string, x int")
    right_rows = [("a", 10)] * 50 + [("a", i) for i in range(100, 140)] + [("b", 7), ("b", 7), (None, 9), ("z", 1)]
    right = spark.createDataFrame(right_rows, "rk string, y int")
    plain = sorted(map(tuple, left.join(right, left.k == right.rk, "left").select("k", "x", "y").collect()), key=str)
    for max_rows in (0, 5, 10**9):
        got = left_join_spreading_right(left, right, F.col("k"), F.col("rk"), max_rows=max_rows, salts=7)
        assert sorted(map(tuple, got.select("k", "x", "y").collect()), key=str) == plain


def test_orphans_with_sql_not_in_semantics(spark):
    import duckdb

    # Made-up keys: a null child key and parents with and without a null key.
    child = spark.createDataFrame([("x",), ("y",), (None,)], "k string")
    cases = {"with_null": [("x",), (None,)], "no_null": [("x",)], "empty": []}
    for name, rows in cases.items():
        parent = spark.createDataFrame(rows, "p string")
        got = sorted((r["k"] or "") for r in orphan_rows(child, F.col("k"), parent, F.col("p"), sql_nulls=True).collect())
        con = duckdb.connect()
        con.execute("CREATE TABLE c (k VARCHAR)")
        con.execute("INSERT INTO c VALUES ('x'), ('y'), (NULL)")
        con.execute("CREATE TABLE p (p VARCHAR)")
        for (v,) in rows:
            con.execute("INSERT INTO p VALUES (?)", [v])
        want = sorted((r[0] or "") for r in con.execute("SELECT k FROM c WHERE k NOT IN (SELECT p FROM p)").fetchall())
        assert got == want, name


def test_lookup_broadcasts_only_hot_rows_when_they_fit(spark):
    # Made-up rows: 'a' is hot in the fact; the dimension is too big to broadcast whole
    # under the tiny bound, but the two rows of 'a' fit.
    fact = spark.createDataFrame([("a",)] * 30 + [(f"k{i}",) for i in range(10)], "k string")
    dim = spark.createDataFrame([("a", 1), ("a", 2)] + [(f"k{i}", i) for i in range(10)], "dk string, v int")
    from starhouse.operators.joins import estimated_row_bytes

    width = estimated_row_bytes(dim.withColumn("__dk", F.col("dk")).schema)
    out = left_lookup(fact, dim, F.col("k"), F.col("dk"), max_broadcast_bytes=3 * width, hot_share=0.2)
    got = sorted((r["k"], r["v"]) for r in out.collect())
    want = sorted([("a", 1), ("a", 2)] * 30 + [(f"k{i}", i) for i in range(10)])
    assert got == want


def test_only_rows_with_rare_keys_are_shuffled(spark):
    """As many frequent keys as fit the bound stay where they are, whatever their share; results equal plain joins."""
    from starhouse.operators.joins import Lookup, left_lookups

    customer = F.when(F.col("id") % 10 == 0, F.lit(None)).when(F.col("id") % 4 > 0, F.col("id") % 3).otherwise(F.col("id"))
    fact = spark.range(0, 3000, numPartitions=3).select("id", customer.alias("c"), (F.col("id") % 50).alias("p"))
    customers = spark.range(1, 3000).select(F.col("id").alias("dc"), (F.col("id") * 2).alias("x"))
    products = spark.range(40).union(spark.range(5)).select(F.col("id").alias("dp"), (F.col("id") * 3).alias("y"))
    lookups = [Lookup(customers, F.col("c"), F.col("dc")), Lookup(products, F.col("p"), F.col("dp"))]
    out = left_lookups(fact, lookups, max_broadcast_bytes=1000, hot_share=1.0)
    plain = fact.join(customers, F.col("c") == F.col("dc"), "left").join(products, F.col("p") == F.col("dp"), "left")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, plain.select(out.columns).collect()), key=str)
    by_customer = left_lookups(fact, lookups[:1], max_broadcast_bytes=1000, hot_share=1.0)
    assert by_customer.where("c = 2").select(F.spark_partition_id()).distinct().count() == 3
