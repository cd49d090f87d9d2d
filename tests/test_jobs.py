"""Warehouse jobs: loads, reloads, resumed runs, audit and incremental merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starhouse.plans import jobs
from starhouse.plans.silver import silver_from
from starhouse.schemas import BRONZE_TABLES, CRM_SALES_DETAILS
from starhouse.sources.csv_ingest import ingest_csv
from starhouse.sources.tables import Bronze
from starhouse.sources.warehouse import Warehouse, new_run_id


def _rows(df, drop=("dwh_create_date",)):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_load_silver_twice_gives_same_tables(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    bronze = Bronze(spark, sf0001)
    first = jobs.load_silver(wh, bronze, new_run_id())
    tables_1 = {t: _rows(wh.table("silver", t)) for t in jobs.SILVER_TABLES}
    second = jobs.load_silver(wh, bronze, new_run_id())
    assert [r.rows_written for r in first] == [r.rows_written for r in second]
    for t in jobs.SILVER_TABLES:
        assert _rows(wh.table("silver", t)) == tables_1[t]
    stamps = wh.table("silver", "crm_sales_details").select("dwh_create_date").distinct().count()
    assert stamps == 1


def test_refresh_counts_audit_and_resume(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    source = Bronze(spark, sf0001)
    run_id, results = jobs.refresh_warehouse(wh, source)
    by = {(r.layer, r.table_name): r.rows_written for r in results}
    for t in BRONZE_TABLES:
        assert by[("bronze", t)] == source.table(t).count()
    assert by[("gold", "fact_sales")] >= source.sales.count()
    audit = wh.audit().where(F.col("run_id") == run_id).collect()
    assert {r["status"] for r in audit} == {"ok"}
    assert len(audit) == 15
    # Resuming a finished run writes nothing new and gives the same counts.
    commits_before = wh.commits().count()
    _, again = jobs.refresh_warehouse(wh, source, run_id=run_id)
    assert wh.commits().count() == commits_before
    assert {(r.layer, r.table_name): r.rows_written for r in again} == by
    assert spark.table("fact_sales").count() == by[("gold", "fact_sales")]
    assert spark.sql("SELECT count(*) AS n FROM gold.fact_sales").first()["n"] == by[("gold", "fact_sales")]
    joined = spark.sql(
        "SELECT count(*) AS n FROM gold.fact_sales f JOIN gold.dim_customers c ON f.customer_key = c.customer_key"
    ).first()["n"]
    assert joined == spark.table("fact_sales").where("customer_key IS NOT NULL").count()


def test_failed_step_is_audited_and_raised(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    run_id = new_run_id()
    bad = Bronze(spark, sf0001).sales.withColumn("sls_sales", F.col("sls_sales") * F.lit(9_223_372_036_854_775_807))
    with pytest.raises(Exception):
        wh.load(bad, "silver", "crm_sales_details", run_id)
    row = wh.audit().where(F.col("run_id") == run_id).first()
    assert row["status"] == "failed" and row["rows_written"] is None and row["error"]
    assert wh.current("silver", "crm_sales_details") is None


def test_csv_ingest_rejects_and_round_trip(spark, scratch):
    # Lines made up for the test: good, wrong field count, bad type, empty fields, padding kept.
    text = "\n".join([
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
        "SO0000000001,AB-1,7,20200101,20200105,20200110,100,2,50",
        " SO0000000002,\"ab-1 ,,0,,,,1,",
        "SO0000000006,AB-1,7,20200101,20200105,20200110,\"100\",2,50",
        "SO0000000003,AB-1,7,20200101,20200105,20200110,100,2,50,x",
        "SO0000000004,AB-1,7,20200101,20200105,20200110,100,n/a,50",
        "SO0000000005,\tAB-2,8,20200101,,,,,",
    ]) + "\n"
    path = f"{scratch}/sales"
    import os
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as fh:
        fh.write(text)
    parsed = ingest_csv(spark, path, CRM_SALES_DETAILS)
    good = parsed.accepted.orderBy("sls_ord_num").collect()
    bad = {r["raw_line"]: r["reason"] for r in parsed.rejected.collect()}
    assert [r["sls_ord_num"] for r in good] == [" SO0000000002", "SO0000000001", "SO0000000005"]
    assert bad == {
        "SO0000000006,AB-1,7,20200101,20200105,20200110,\"100\",2,50": "type",
        "SO0000000003,AB-1,7,20200101,20200105,20200110,100,2,50,x": "field_count",
        "SO0000000004,AB-1,7,20200101,20200105,20200110,100,n/a,50": "type",
    }
    two = [r for r in good if r["sls_ord_num"] == " SO0000000002"][0]
    assert two["sls_prd_key"] == '"ab-1 ' and two["sls_order_dt"] == 0 and two["sls_cust_id"] is None
    five = [r for r in good if r["sls_ord_num"] == "SO0000000005"][0]
    assert five["sls_prd_key"] == "\tAB-2" and five["sls_sales"] is None


def test_too_many_rejects_fail_the_load(spark, scratch):
    import os
    path = f"{scratch}/bad"
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as fh:
        fh.write("h\n" + "\n".join(f"SO{i},x" for i in range(12)) + "\n")
    wh = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(jobs.TooManyRejects):
        jobs.ingest_table(wh, "crm_sales_details", path, new_run_id())
    assert wh.current("bronze", "crm_sales_details") is None
    assert wh.table("quarantine", "crm_sales_details").count() == 12


def test_customer_upsert_equals_full_load_and_is_idempotent(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    raw = Bronze(spark, sf001).customers
    early = F.col("cst_create_date").isNull() | (F.col("cst_create_date") < F.lit("2023-01-01").cast("date"))
    jobs.upsert_customers(wh, raw.where(early), new_run_id())
    touched = jobs.upsert_customers(wh, raw.where(~early), new_run_id())
    expected = _rows(silver_from(spark, sf001).customers)
    assert _rows(jobs.stored_customers(wh)) == expected
    jobs.upsert_customers(wh, raw.where(~early), new_run_id())
    assert _rows(jobs.stored_customers(wh)) == expected
    assert len(touched) <= jobs.CUSTOMER_BUCKETS


def test_sales_batches_replace_not_duplicate(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    raw = Bronze(spark, sf0001).sales
    name = F.when(F.col("sls_order_dt") >= 10_000_000, F.substring(F.col("sls_order_dt").cast("string"), 1, 4)).otherwise("none")
    tagged = raw.withColumn("b", name)
    names = sorted(r["b"] for r in tagged.select("b").distinct().collect())
    for n in names + names[:2]:
        jobs.load_sales_batch(wh, tagged.where(F.col("b") == n).drop("b"), n, new_run_id())
    stored = jobs.stored_sales_batches(wh)
    assert _rows(stored.drop("batch")) == _rows(silver_from(spark, sf0001).sales)
    assert sorted(r["batch"] for r in stored.select("batch").distinct().collect()) == names


def test_stopped_run_resumes_to_the_uninterrupted_result(spark, sf0001, scratch, monkeypatch):
    source = Bronze(spark, sf0001)
    stopped = Warehouse(spark, f"{scratch}/stopped")
    run_id = new_run_id()
    original = Warehouse.write

    def failing(self, df, layer, table, rid):
        if (layer, table) == ("silver", "crm_sales_details"):
            raise RuntimeError("stopped for the test")
        return original(self, df, layer, table, rid)

    monkeypatch.setattr(Warehouse, "write", failing)
    with pytest.raises(RuntimeError):
        jobs.refresh_warehouse(stopped, source, run_id=run_id)
    monkeypatch.setattr(Warehouse, "write", original)
    failed = stopped.audit().where((F.col("run_id") == run_id) & (F.col("status") == "failed")).collect()
    assert [(r["layer"], r["table_name"]) for r in failed] == [("silver", "crm_sales_details")]
    jobs.refresh_warehouse(stopped, source, run_id=run_id)

    clean = Warehouse(spark, f"{scratch}/clean")
    jobs.refresh_warehouse(clean, source)
    tables = [("bronze", t) for t in BRONZE_TABLES] + [("silver", t) for t in jobs.SILVER_TABLES] + [
        ("gold", t) for t in jobs.GOLD_DATASETS]
    for layer, table in tables:
        assert _rows(stopped.table(layer, table)) == _rows(clean.table(layer, table)), (layer, table)


def test_csv_load_twice_leaves_same_bronze(spark, sf0001, scratch):
    import os

    paths = {}
    for t in BRONZE_TABLES:
        df = Bronze(spark, sf0001).table(t)
        folder = f"{scratch}/csv/{t}"
        os.makedirs(folder)
        with open(f"{folder}/extract.csv", "w") as fh:
            fh.write(",".join(df.columns) + "\n")
            for r in df.collect():
                fh.write(",".join("" if v is None else (v.strftime("%Y-%m-%d %H:%M:%S") if hasattr(v, "hour") else str(v))
                                  for v in r) + "\n")
        paths[t] = folder
    wh = Warehouse(spark, f"{scratch}/wh")
    first = jobs.load_bronze_csv(wh, paths, new_run_id())
    tables = {t: _rows(wh.table("bronze", t)) for t in BRONZE_TABLES}
    second = jobs.load_bronze_csv(wh, paths, new_run_id())
    assert first == second and all(rejected == 0 for _, _, rejected in first)
    for t in BRONZE_TABLES:
        assert _rows(wh.table("bronze", t)) == tables[t]
        assert len(tables[t]) == Bronze(spark, sf0001).table(t).count()


def test_overlapping_jobs_lose_no_log_entry(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    wh = Warehouse(spark, scratch)
    load = lambda i: wh.load(spark.range(i), "bronze", f"t{i}", f"run{i}")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(load, range(1, 13)))
    assert wh.audit().count() == wh.commits().count() == 12
    assert [wh.table("bronze", f"t{i}").count() for i in range(1, 13)] == list(range(1, 13))


def test_run_stopped_before_its_commit_writes_the_table_again(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
        with pytest.raises(RuntimeError):
            wh.load(spark.range(3), "bronze", "t", "run")
    assert wh.current("bronze", "t") is None
    assert wh.load(spark.range(3), "bronze", "t", "run").rows_written == wh.table("bronze", "t").count() == 3


def test_emptied_batch_with_an_odd_name_replaces_its_rows(spark, sf0001, scratch):
    wh, sales = Warehouse(spark, scratch), Bronze(spark, sf0001).sales.limit(5)
    for name in ("2026/01: a b%", "other"):
        assert jobs.load_sales_batch(wh, sales, name, new_run_id()) == 5
    assert {r["batch"] for r in jobs.stored_sales_batches(wh).collect()} == {"2026/01: a b%", "other"}
    assert jobs.load_sales_batch(wh, sales.limit(0), "2026/01: a b%", new_run_id()) == 0
    assert [r["batch"] for r in jobs.stored_sales_batches(wh).collect()] == ["other"] * 5


def test_gold_tables_become_current_together(spark, sf0001, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    jobs.load_silver(wh, Bronze(spark, sf0001), "run")
    original = Warehouse.stage
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "stage", lambda self, df, layer, table, run: (
            original(self, df, layer, table, run) if table != "fact_sales" else (_ for _ in ()).throw(RuntimeError("stopped for the test"))))
        with pytest.raises(RuntimeError):
            jobs.publish_gold(wh, "run")
    assert all(wh.current("gold", name) is None for name in jobs.GOLD_DATASETS)
    assert len(jobs.publish_gold(wh, "run")) == 3
    fact, customers = wh.table("gold", "fact_sales"), wh.table("gold", "dim_customers")
    assert fact.where("customer_key IS NOT NULL").join(customers, "customer_key", "left_anti").count() == 0


def test_every_data_line_is_accepted_or_rejected_with_its_exact_text(spark, scratch):
    """Blank lines, control characters and repeated headers, made up for the test, over many small blocks."""
    import os
    header = "cid,cntry"
    files = {
        "a.csv": ["AW-1,DE", "", "   ", "AW\u00012,US", "x,y,\u0001z", header],
        "b.csv": [f"AW-{n},FR" for n in range(300)],
        "c.csv": [],
    }
    os.makedirs(f"{scratch}/in")
    for name, lines in files.items():
        with open(f"{scratch}/in/{name}", "w") as out:
            out.write("\n".join([header, *lines]) + "\n")
    wh = Warehouse(spark, f"{scratch}/wh")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        rows, rejected = jobs.ingest_table(wh, "erp_loc_a101", f"{scratch}/in", "run", max_errors=3)
        again, kept = jobs.ingest_table(wh, "erp_loc_a101", f"{scratch}/in", "run", max_errors=3)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    bad = ["", "   ", "x,y,\u0001z"]
    assert sorted(r["raw_line"] for r in rejected.collect()) == sorted(r["raw_line"] for r in kept.collect()) == sorted(bad)
    good = [tuple(line.split(",")) for lines in files.values() for line in lines if line not in bad]
    assert sorted(map(tuple, wh.table("bronze", "erp_loc_a101").collect())) == sorted(good)
    assert rows == again == len(good)


def test_layers_are_readable_by_name_and_runs_are_summarised(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    columns = jobs.build_publish_layer_tables(spark, sf0001, root=scratch).collect()
    assert len({(r["layer"], r["table_name"]) for r in columns}) == 15
    for layer, table in [("bronze", "crm_cust_info"), ("silver", "crm_cust_info"), ("gold", "fact_sales")]:
        by_name = spark.table(f"{layer}.{table}")
        assert _rows(by_name) == _rows(wh.table(layer, table))
        listed = sorted((r["position"], r["column_name"]) for r in columns if (r["layer"], r["table_name"]) == (layer, table))
        assert [name for _, name in listed] == by_name.columns
    # A later load of one table, made up for the test, shows under the same name.
    wh.write(wh.table("silver", "erp_px_cat_g1v2").limit(1), "silver", "erp_px_cat_g1v2", new_run_id())
    jobs.publish_layers(wh, recreate=True)
    assert spark.table("silver.erp_px_cat_g1v2").count() == 1
    summary = jobs.summarize_runs(jobs.run_audit(wh, wh.audit().first()["run_id"])).collect()
    assert {(r["layer"], r["status"], r["tables_ok"], r["tables_failed"]) for r in summary} == {("bronze", "ok", 6, 0), ("silver", "ok", 6, 0)}
    longest = {r["layer"]: r["s"] for r in wh.audit().groupBy("layer").agg(F.max("seconds").alias("s")).collect()}
    assert all(r["seconds"] >= longest[r["layer"]] for r in summary)
