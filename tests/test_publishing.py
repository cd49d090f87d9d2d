"""SQL names that switch together, the historical star schema, and erasure of personal data."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from starhouse.plans import jobs
from starhouse.schemas import PUBLISHED_TABLES
from starhouse.sources.tables import Bronze
from starhouse.sources.warehouse import Warehouse, new_run_id


def _rows(df, drop=("dwh_create_date",)):
    return sorted((tuple(r) for r in df.select(*[c for c in df.columns if c not in drop]).collect()), key=str)


class FewerRows(Bronze):
    """An earlier, smaller extract."""

    def table(self, name):
        rows = super().table(name)
        return rows.where("cst_id % 3 > 0") if name == "crm_cust_info" else rows.limit(rows.count() // 2)


def test_names_never_mix_loads_wherever_a_publication_stops(spark, sf0001, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    jobs.refresh_warehouse(wh, FewerRows(spark, sf0001))
    names = [("bronze", "crm_cust_info"), ("silver", "crm_cust_info"), ("gold", "dim_customers"), ("gold", "fact_sales")]
    read = lambda: {name: spark.table(".".join(name)).count() for name in names}
    old, publish = read(), Warehouse.publish
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "publish", lambda *a: [])
        jobs.refresh_warehouse(wh, Bronze(spark, sf0001))
    new = {(r["layer"], r["table_name"]): r["rows"] for r in wh.commits().orderBy("committed_at").collect()}
    assert read() == old != {name: new[name] for name in names}
    run, stopped = type(spark).sql, set()

    def failing(self, statement, *args, **kwargs):
        out = run(self, statement, *args, **kwargs)
        if statement not in stopped:
            stopped.add(statement)
            raise RuntimeError("stopped for the test")
        return out

    states = []
    for _ in range(60):
        with monkeypatch.context() as patch:
            patch.setattr(type(spark), "sql", failing)
            try:
                publish(wh, {name: PUBLISHED_TABLES[name] for name in names})
                done = True
            except RuntimeError:
                done = False
        states.append(read())
        lost = run(spark, "SELECT count(*) AS n FROM gold.fact_sales f LEFT ANTI JOIN gold.dim_customers c USING (customer_key) "
                          "WHERE f.customer_key IS NOT NULL").first()["n"]
        assert lost == 0
        if done:
            break
    assert done and len(stopped) > 5
    assert {tuple(state.items()) for state in states} == {tuple(old.items()), tuple((name, new[name]) for name in names)}


def test_every_load_shows_under_the_names_with_declared_types(spark, sf0001, scratch):
    for source in (FewerRows(spark, sf0001), Bronze(spark, sf0001)):
        wh = Warehouse(spark, scratch)
        jobs.refresh_warehouse(wh, source)
        for (layer, table), declared in PUBLISHED_TABLES.items():
            if layer != "history":
                by_name, stored = spark.table(f"{layer}.{table}"), wh.table(layer, table)
                types = lambda schema: [(f.name, f.dataType) for f in schema]
                assert types(by_name.schema) == types(stored.schema) == types(declared)
                assert _rows(by_name) == _rows(stored)
        assert spark.table("fact_sales").count() == wh.table("gold", "fact_sales").count()


def test_history_star_refers_to_the_versions_in_force(spark, sf001, odd_dir, scratch):
    for at, folder in enumerate((sf001, odd_dir)):
        wh, bronze = Warehouse(spark, f"{scratch}/{at}"), Bronze(spark, folder)
        sales = [tuple(r) for r in jobs.publish_history_star(wh, bronze, "run").collect()]
        customers, products = spark.table("history.customer_versions").collect(), spark.table("history.product_versions").collect()
        fold = lambda key: None if key is None else key.rstrip(" ").upper()
        found: dict = {}
        for kind, rows, key in (("c", customers, "cst_id"), ("p", products, "product_number")):
            for r in rows:
                found.setdefault((kind, fold(r[key]) if kind == "p" else r[key]), []).append((r["valid_from"], r["valid_to"]))

        def start(kind, key, day):
            inside = [a for a, b in found.get((kind, key), []) if key is not None and day and a <= day and (b is None or day <= b)]
            assert len(inside) <= 1
            return inside[0] if inside else None

        silver = jobs.Silver(bronze).sales.collect()
        want = [(r["sls_ord_num"], r["sls_order_dt"], r["sls_sales"], r["sls_quantity"], r["sls_cust_id"], start("c", r["sls_cust_id"], r["sls_order_dt"]),
                 r["sls_prd_key"], start("p", fold(r["sls_prd_key"]), r["sls_order_dt"])) for r in silver]
        assert sorted(sales, key=str) == sorted(want, key=str)


def values_in_files(root: str, values: set[str]) -> set[str]:
    """Which of the values any Parquet file under a folder holds."""
    found = set()
    for file in Path(root).rglob("*.parquet"):
        rows = duckdb.sql(f"SELECT * FROM read_parquet('{file}', hive_partitioning = false)")
        found |= {str(v) for row in rows.fetchall() for v in row if v is not None} & values
    return found


def test_erased_customers_leave_no_trace_and_stay_erased(spark, sf0001, scratch, monkeypatch):
    wh, source = Warehouse(spark, scratch), Bronze(spark, sf0001)
    jobs.refresh_warehouse(wh, source)
    jobs.publish_history_star(wh, source, "history")
    jobs.upsert_customers(wh, source.customers, "upsert")
    wh.quarantine(source.customers.where("cst_id % 20 = 0").select(
        F.concat_ws(",", "cst_id", "cst_key", "cst_firstname", "cst_lastname").alias("raw_line"), F.lit("field_count").alias("reason"),
        F.lit("x").alias("source_file")), "crm_cust_info", "csv")
    ids = source.customers.where("cst_id % 20 = 0").select("cst_id").distinct()
    theirs = source.customers.join(ids, "cst_id", "left_semi")
    others = {v for r in source.customers.join(ids, "cst_id", "left_anti").select("cst_firstname", "cst_lastname").collect() for v in r}
    names = {v for r in theirs.select("cst_firstname", "cst_lastname").collect() for v in r if v} - others
    before = {name: spark.table(".".join(name)).count() for name in PUBLISHED_TABLES}
    fact = _rows(spark.table("gold.fact_sales"))
    assert names and values_in_files(scratch, names) == names
    commit = Warehouse.commit
    with monkeypatch.context() as patch:  # the job stops after its requests are stored and starts again
        patch.setattr(Warehouse, "commit", lambda self, run, *tables: (_ for _ in ()).throw(RuntimeError("stopped for the test"))
                      if len(tables) > 1 else commit(self, run, *tables))
        with pytest.raises(RuntimeError):
            jobs.erase_customers(wh, ids)
    counts, left = jobs.erase_customers(wh, ids)
    assert left == [] and values_in_files(scratch, names) == set()
    assert {name: spark.table(".".join(name)).count() for name in PUBLISHED_TABLES} == before
    assert _rows(spark.table("gold.fact_sales")) == fact
    assert {(layer, table): n for layer, table, n in counts}["gold", "dim_customers"] == spark.table("gold.dim_customers").where("customer_id % 20 = 0").count()
    erased = spark.table("gold.dim_customers").where("customer_id % 20 = 0").select("first_name", "last_name", "country", "gender", "birthdate").distinct()
    assert {(r[0], r[1], r[4]) for r in erased.collect()} == {(None, None, None)}
    # Loading the same extracts once more gives what is stored already.
    kept = {name: _rows(spark.table(".".join(name))) for name in PUBLISHED_TABLES if name[0] != "history"}
    jobs.refresh_warehouse(wh, source)
    jobs.upsert_customers(wh, source.customers, "again")
    assert {name: _rows(spark.table(".".join(name))) for name in kept} == kept
    assert values_in_files(scratch, names) == set()
