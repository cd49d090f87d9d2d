"""Removing byte strings that occur more than once anywhere in a corpus."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.scratch import Scratch

ANCHOR = 48  # bytes of the string that brings equal windows together
FACTOR = 0x9E3779B97F4A7C15


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or largest value of every full window, by doubling."""
    span = 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[:len(values) - (width - span)], values[width - span:])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the strings of ``ANCHOR`` bytes with the least hash in some window of ``length``.

    The choice depends on a window's bytes alone, so windows that are equal have
    their anchors at the same places, wherever they occur.
    """
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    power = lambda n: np.uint64(pow(FACTOR, n, 1 << 64))
    part = {1: np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)}
    for n in (1, 2, 4, 8, 16):
        part[2 * n] = part[n][:-n] * power(n) + part[n][n:]
    hashes = part[32][:len(text) - ANCHOR + 1] * power(16) + part[16][32:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    width = length - ANCHOR + 1
    least = sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    return chosen, hashes[chosen].view(np.int64)


def repeated_windows(groups: np.ndarray, strings: np.ndarray, begins: np.ndarray, ends: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of a window of ``length`` that another string of the same group has at the same place.

    All strings are extended to the left by one symbol a round.  ``order`` keeps
    their suffixes sorted and ``common`` the length of the prefix each shares with
    the one before it, so the symbols read next, in that order, are the
    collection's Burrows-Wheeler transform for the round.  The columns lie in a
    temporary file that is read once from end to end; memory holds a few numbers
    a string.  ``strings`` has a row for each string, valid from ``begins`` to
    ``ends``; rows come sorted by group.
    """
    n, width = strings.shape
    first, last = np.full(n, width), np.full(n, -1)
    order, common = np.arange(n), np.zeros(n + 1, np.int64)
    same_group = np.concatenate([[False], groups[1:] == groups[:-1]])
    with tempfile.TemporaryFile() as columns:
        np.ascontiguousarray(strings.T[::-1]).tofile(columns)
        columns.seek(0)
        for column in range(width - 1, -1, -1):
            symbols = np.frombuffer(columns.read(n), np.uint8).astype(np.int16)
            symbols[(begins > column) | (ends <= column)] = 256  # beyond the text: equal to nothing
            symbols = symbols[order]
            if (same_group[1:] & (symbols[1:] < symbols[:-1])).any():
                rank = np.lexsort((symbols, groups))  # stable: ties keep their order
                shared = np.zeros(n + 1, np.int64)
                pairs = np.stack([rank[:-1], rank[1:]], axis=1) + 1
                alike = same_group[1:] & (symbols[rank[1:]] == symbols[rank[:-1]])
                if alike.any():
                    shared[1:n][alike] = np.minimum.reduceat(common, pairs[alike].ravel())[::2]
                order, symbols, common = order[rank], symbols[rank], shared
            alike = same_group[1:] & (symbols[1:] == symbols[:-1]) & (symbols[1:] < 256)
            common[1:n] = np.where(alike, common[1:n] + 1, 0)
            found = common >= length
            found = order[found[:n] | found[1:]]
            first[found] = column
            last[found] = np.maximum(last[found], column)
    return first, last


def find_repeats(texts: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """``key, begin, end`` of byte ranges covered by strings that other places have too.

    ``texts`` has ``id, text, hash, key``.  Anchors that occur at one place only are
    dropped first; only for the others do the bytes around them travel.  Copies of
    a whole text are looked at once.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, places, hashes = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                at, found = anchors(text, length)
                row.append(np.full(len(at), i))
                places.append(at)
                hashes.append(found)
            join = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([join(hashes), batch.column("hash").take(join(row)), join(places)], ["anchor", "hash", "at"])

    marked = scratch.save(texts.select("hash", "text").mapInArrow(mark, "anchor long, hash long, at long"), "anchors")
    place = F.xxhash64("hash", "at")
    repeated = marked.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("anchor")
    wanted = (marked.join(repeated, "anchor").distinct().groupBy("hash").agg(F.collect_list(F.struct("at", "anchor")).alias("places")))
    one_each = texts.groupBy("hash").agg(F.min("id").alias("id"))
    wanted = wanted.join(one_each, "hash").select("hash", F.col("id").alias("first"), "places")
    around = texts.join(wanted, (texts["hash"] == wanted["hash"]) & texts["id"].eqNullSafe(wanted["first"])).select("key", "text", "places")
    left, width = length - ANCHOR, 2 * length - ANCHOR

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "key", "at", "size", "string"]
        for batch in batches:
            rows = []
            for key, text, places in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "places")), strict=True):
                rows += [(p["anchor"], key, p["at"], len(text), text[max(0, p["at"] - left):p["at"] + length]) for p in places]
                if len(rows) > 20_000:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)
                    rows = []
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)

    schema = pa.schema([("anchor", pa.int64()), ("key", pa.binary()), ("at", pa.int64()), ("size", pa.int64()), ("string", pa.binary())])
    strings = around.mapInArrow(cut, "anchor long, key binary, at long, size long, string binary").repartition("anchor").sortWithinPartitions("anchor")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            # Strings of one anchor stay together; the batch's last anchor may go on in the next.
            full = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            if rows + full > 20_000 and (full or waiting[-1].column("anchor")[-1].as_py() != anchor[0]):
                yield from ranges(pa.Table.from_batches([*waiting, batch.slice(0, full)]))
                waiting, rows, batch = [], 0, batch.slice(full)
            waiting.append(batch)
            rows += batch.num_rows
        if waiting:
            yield from ranges(pa.Table.from_batches(waiting))

    def ranges(table: pa.Table) -> list[pa.RecordBatch]:
        at, size = table["at"].to_numpy(), table["size"].to_numpy()
        begins, ends = np.maximum(left - at, 0), np.minimum(left + size - at, width)
        padded = b"".join(bytes(b) + s + bytes(width - e) for b, s, e in zip(begins, table["string"].to_pylist(), ends, strict=True))
        first, last = repeated_windows(table["anchor"].to_numpy(), np.frombuffer(padded, np.uint8).reshape(-1, width), begins, ends, length)
        hit = np.flatnonzero(last >= 0)
        start = at[hit] - left
        return pa.table({"key": table["key"].take(pa.array(hit)), "begin": start + first[hit], "end": start + last[hit] + length}).to_batches()

    return strings.mapInArrow(compare, "key binary, begin long, end long")


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(ranges):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((begin, end))
    return merged


def remove_repeated_bytes(documents: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    Texts are judged as UTF-8 bytes and as they came in, so all places of a
    repeated string lose it, overlapping ones in one text too; no string crosses
    texts.  Returns ``id_column, n_bytes, n_removed, n_spans, kept_sha256, kept``
    for every input row; ``kept`` has the bytes left of texts that lost some, and
    is null for those that stay whole.

    A null text counts as empty.  Null and repeated ids are allowed; each row is a
    text of its own.  Ids are integers.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    data = F.encode(F.coalesce(text_column, F.lit("")), "UTF-8")
    texts = documents.select(F.col(id_column).alias("id"), data.alias("text"), F.xxhash64(data).alias("hash"), F.unhex(F.md5(data)).alias("key"))
    known = scratch.save(texts.select("id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole")), "known")
    long_texts = texts.where(F.octet_length("text") >= length)
    found = scratch.save(find_repeats(long_texts, length, scratch).groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("ranges")), "ranges")
    copied = known.where(F.col("n_bytes") >= length).groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.lit(True).alias("copied"))
    one_each = known.join(found, "key", "left_semi").join(copied, "key", "left_anti").select("id", "key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, ranges in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "ranges")), strict=True):
                spans, kept, at = merge_ranges([(r["begin"], r["end"]) for r in ranges]), [], 0
                for begin, end in spans:
                    kept.append(text[at:begin])
                    at = end
                left = b"".join([*kept, text[at:]])
                rows.append({"key": key, "n_removed": len(text) - len(left), "n_spans": len(spans),
                             "cut_sha256": hashlib.sha256(left).hexdigest(), "kept": left})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                                              ("cut_sha256", pa.string()), ("kept", pa.binary())]))

    changed = (long_texts.select("key", "text").join(one_each.select("key"), "key", "left_semi").join(found, "key")
               .mapInArrow(cut, "key binary, n_removed long, n_spans long, cut_sha256 string, kept binary"))
    return (known.join(copied, "key", "left").join(changed, "key", "left")
            .withColumn("n_removed", F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))))
            .withColumn("n_spans", F.when(F.col("copied"), 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long"))
            .withColumn("kept_sha256", F.when(F.col("copied"), F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("cut_sha256", "whole")))
            .select(F.col("id").alias(id_column), "n_bytes", "n_removed", "n_spans", "kept_sha256",
                    F.when(F.col("copied"), F.lit(b"")).otherwise(F.col("kept")).alias("kept")))


def build_unrepeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return remove_repeated_bytes(documents).drop("kept")
