"""WARC archives where tasks have few pages or none."""

from __future__ import annotations

import pytest

from starhouse.llm import warc


@pytest.mark.parametrize("pages", [0, 1, 5])
def test_archives_without_records_are_skipped(spark, pages):
    table = spark.range(pages).selectExpr("id AS page_id", "concat('http://example.org/', id) AS url", "repeat('x', cast(id % 2 AS int)) AS html")
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r["page_id"]: (r["payload_bytes"], r["refers_to"]) for r in warc.archive_pages(table).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == {i: (i % 2, None if i < 2 else i % 2) for i in range(pages)}
