"""Writing pages to WARC archives, reading them back and merging their indexes."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.expressions import let
from starhouse.llm.scratch import Scratch

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = ("￿",)  # sorts after every capture


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: every five hex digits become four letters."""
    letter = lambda value, shift: F.substring(F.lit(BASE32), F.shiftright(value, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
    groups = let(F.sha1(payload), lambda digest: F.transform(
        F.sequence(F.lit(0), F.lit(7)), lambda k: F.conv(F.substring(digest, 5 * k + 1, F.lit(5)), 16, 10).cast("int")))
    return F.array_join(F.transform(groups, lambda v: F.concat(*[letter(v, s) for s in (15, 10, 5, 0)])), "")


def url_key(url: Column) -> Column:
    """Sortable key of a URL: host labels from the top down, then path and query, in lower case."""
    parts = F.regexp_extract_all(F.lower(F.coalesce(url, F.lit(""))), F.lit(r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"), F.lit(1))
    host = F.coalesce(F.get(parts, F.lit(0)), F.lit(""))
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*://)?[^/?#]*|#.*$", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def mark_revisits(pages: DataFrame, id_column: str) -> DataFrame:
    """Add ``_digest, _bytes, _first``: the smallest id with the same payload, null if that is the page itself.

    Only digests take part in the grouping and the join, never payloads.
    """
    digests = pages.select("_row", F.col(id_column).alias("_id"), "_digest", "_bytes")
    first = digests.groupBy("_digest").agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return digests.join(first, "_digest").where("NOT (_id <=> _first)").select("_row", "_first")


def write_archives(pages: DataFrame, path: str, date: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", per_file: int = 5_000) -> None:
    """Write a WARC record per page, as gzip files of at most ``per_file`` records.

    Pages with an equal payload are ``revisit`` records that name the page with
    the smallest id, whose record is the ``response``.
    """
    pages = (pages.select(F.col(id_column), F.col(url_column).alias("_url"), F.coalesce(html_column, F.lit("")).alias("_html"))
             .withColumn("_digest", base32_sha1(F.encode("_html", "UTF-8"))).withColumn("_bytes", F.octet_length("_html"))
             .withColumn("_row", F.struct(F.col(id_column).alias("id"), F.col("_url").alias("url"), F.col("_digest").alias("digest"))))
    marked = pages.join(mark_revisits(pages, id_column).distinct(), "_row", "left")
    revisit = F.col("_first").isNotNull()
    safe = lambda value: F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), r"[\r\n]", "")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), safe(F.col(id_column)), F.lit(">"))),
        line("WARC-Target-URI", safe(F.col("_url"))), line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest"))),
        line("X-Payload-Length", F.col("_bytes").cast("string")),
        line("X-URL-Key", safe(url_key(F.col("_url")))),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), safe(F.col("_first")), F.lit(">")))).otherwise(""),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("_bytes")).cast("string")), F.lit("\r\n"))
    # The writer ends each value with a line feed, the last byte of a record.
    record = F.concat(head, F.when(revisit, "").otherwise(F.col("_html")), F.lit("\r\n\r"))
    marked.select(record.alias("value")).write.option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record of an archive, by its stated length."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        content = stream.read(int(headers["Content-Length"]))
        if len(content) != int(headers["Content-Length"]) or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut short")
        yield headers, content


def check_payload(headers: dict[str, str], content: bytes) -> None:
    """Fail if a response's content is not what its headers say; a revisit has none."""
    if headers["WARC-Type"] == "response":
        found = str(len(content)), f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"
        if found != (headers["X-Payload-Length"], headers["WARC-Payload-Digest"]):
            raise ValueError(f"payload of record {headers.get('WARC-Record-ID')} is damaged")


INDEX = "url_key string, captured_at string, id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
FIELDS = [f.split()[0] for f in INDEX.split(", ")]


def read_index_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back into index entries, each archive's sorted by URL key, time and id: one run."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                run = []
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    for headers, payload in parse_records(stream):
                        check_payload(headers, payload)
                        plain = lambda key: (headers.get(key) or "<urn:page:>").removeprefix("<urn:page:").removesuffix(">")
                        run.append((headers["X-URL-Key"], headers["WARC-Date"], plain("WARC-Record-ID"), int(headers["X-Payload-Length"]),
                                    headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"], plain("WARC-Refers-To") or None))
                if not run:  # a task without pages leaves an archive without records
                    continue
                run.sort(key=lambda r: r[:3])
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(run), pa.string()), pa.array(range(len(run)), pa.int64())]
                                                 + [pa.array(c, pa.int64() if i == 3 else pa.string()) for i, c in enumerate(zip(*run, strict=True))],
                                                 ["run", "place", *FIELDS])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(read, f"run string, place long, {INDEX}")


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match.

    After an entry is taken, only the matches on its run's way up are played again.
    """
    heads = [next(r, END) for r in runs]
    n = len(runs)
    losers = [-1] * max(n, 1)

    def play(run: int) -> int:
        """Carry a run up from its leaf; the winner over all is returned."""
        node = (run + n) // 2
        while node:
            other = losers[node]
            if other < 0:  # the first to come waits for its opponent
                losers[node] = run
                return -1
            if (heads[other], other) < (heads[run], run):
                losers[node], run = run, other
            node //= 2
        return run

    winner = -1
    for run in range(n):
        winner = max(winner, play(run))
    while n and heads[winner] is not END:
        yield heads[winner]
        heads[winner] = next(runs[winner], END)
        winner = play(winner)


def merge_indexes(entries: DataFrame) -> DataFrame:
    """Merge the archives' sorted runs into one order by URL key, time and id.

    Key ranges are cut from the entries' own distribution, captures of one URL
    included, so no host or URL lands in a single task.  Each task merges the
    parts of all runs that fall in its range.  Adds ``history``, ascending in the
    global order.
    """
    order = ["url_key", "captured_at", "id"]
    parts = entries.repartitionByRange(*order).sortWithinPartitions("run", "place")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=None) if (batches := list(batches)) else None
        if table is None:
            return
        names = table["run"].to_pylist()
        keys = list(zip(*(table[c].to_pylist() for c in order), range(len(names)), strict=True))
        begins = [i for i, name in enumerate(names) if not i or name != names[i - 1]]
        merged = merge_runs([iter(keys[a:b]) for a, b in zip(begins, [*begins[1:], len(names)], strict=True)])
        yield from table.select(FIELDS).take(pa.array([k[-1] for k in merged], pa.int64())).combine_chunks().to_batches()

    return parts.mapInArrow(merge, INDEX).withColumn("history", F.monotonically_increasing_id())


def archive_pages(pages: DataFrame, date: str = "2000-01-01T00:00:00Z", id_column: str = "page_id") -> DataFrame:
    """Archive pages as WARC files, read them back and return their merged capture history.

    The archives stay in the shared checkpoint folder until the result is read;
    ``write_archives`` keeps them elsewhere.  Returns ``id_column, payload_bytes,
    payload_digest, record_type, refers_to, url_key, captured_at, history``.

    Pages carry no time of capture, so all get ``date``.  A null page has an empty
    payload, a null URL an empty key.  Pages without an id are archived with none;
    equal rows are written each.
    """
    scratch = Scratch(pages.sparkSession)
    write_archives(pages, scratch.path("archives"), date, id_column)
    runs = scratch.save(read_index_runs(pages.sparkSession, scratch.path("archives")), "runs")
    scratch.drop("archives")
    id_type = pages.schema[id_column].dataType
    return merge_indexes(runs).select(
        F.nullif("id", F.lit("")).cast(id_type).alias(id_column), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"), "url_key", "captured_at", "history")


def build_capture_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages archived with repeated payloads stored once, and the archives' merged index."""
    return archive_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))
