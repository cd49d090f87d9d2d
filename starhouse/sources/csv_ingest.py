"""CSV ingestion by position with a quarantine for malformed lines.

Extract files carry a header line, comma separators, no quoting and an empty
field for null.  Lines are read whole as text, blank ones and odd characters
included (the header line of every file is skipped whatever its names), split
on commas and every field is parsed with ``try_`` casts before good and bad
lines are separated, so a bad value can never slip past the check because a
column was pruned.  A line is rejected with reason ``field_count`` when it has
the wrong number of fields, else ``type`` when a non-empty field does not parse
as its column's type.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _without_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of every block that starts a file."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        file, start = batch["source_file"], batch["block_start"]
        moved = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(start[1:], start[:-1]))
        first = pa.array([(file[0].as_py(), start[0].as_py()) != last])
        header = pc.and_(pa.concat_arrays([first, moved]), pc.equal(start, 0))
        last = file[-1].as_py(), start[-1].as_py()
        yield batch.filter(pc.invert(header)).select(["raw_line", "source_file"])


def data_lines(text: DataFrame) -> DataFrame:
    """Exact data lines of text files, read as a table or a stream, with their file.

    Spark's text reader keeps every line but knows no headers, and only the order
    of lines within a task tells which one opens a file; hence the pass over Arrow
    batches.
    """
    lines = text.select(
        F.col("value").alias("raw_line"), F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )
    return lines.mapInArrow(_without_headers, "raw_line string, source_file string")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of every CSV file under ``path`` (headers skipped), with their file."""
    return data_lines(spark.read.text(path))


@dataclass
class ParsedLines:
    accepted: DataFrame
    rejected: DataFrame


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """All lines with typed columns, a field count and a reject reason (null when good)."""
    n = len(schema.fields)
    fields = F.col("fields")
    typed = []
    bad_type = F.lit(False)
    for i, f in enumerate(schema.fields):
        text = F.get(fields, i)
        value = _typed(text, f.dataType)
        typed.append(value.alias(f.name))
        bad_type = bad_type | (text.isNotNull() & (text != F.lit("")) & value.isNull())
    reason = F.when(F.size(fields) != n, F.lit("field_count")).when(bad_type, F.lit("type"))
    split = lines.select("raw_line", "source_file", F.split("raw_line", ",", -1).alias("fields"))
    return split.select("raw_line", "source_file", *typed, reason.alias("reason"))


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        parsed = text
    elif isinstance(data_type, T.DateType):
        parsed = F.try_to_date(text, DATE_FORMAT)
    elif isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        parsed = F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)).cast(data_type)
    else:
        parsed = text.try_cast(data_type)
    return F.when(text != F.lit(""), parsed)


def split_good_and_bad(parsed: DataFrame, schema: T.StructType) -> ParsedLines:
    """Accepted typed rows and rejected lines (raw_line, reason, source_file)."""
    good = parsed.where(F.col("reason").isNull()).select(*[f.name for f in schema.fields])
    bad = parsed.where(F.col("reason").isNotNull()).select("raw_line", "reason", "source_file")
    return ParsedLines(good, bad)


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType) -> ParsedLines:
    """Read CSV extracts by position into typed rows plus a quarantine of bad lines."""
    return split_good_and_bad(parse_lines(read_lines(spark, path), schema), schema)
