"""Fill-in-the-middle training texts: prefix, middle and suffix of a document in another order."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class SkipList:
    """The units of a text in order, found by their rank.

    The lowest lane holds the units; every lane above has one node for ``stride``
    nodes of the lane below.  A node carries two widths: how many units and how
    many code points it spans.  ``widths`` are the units' code points.
    """

    def __init__(self, widths: np.ndarray, stride: int = 32):
        self.stride = stride
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > stride:
            begins = np.arange(0, len(self.lanes[-1][0]), stride)
            self.lanes.append(tuple(np.add.reduceat(width, begins) for width in self.lanes[-1]))

    def code_points_before(self, rank: int) -> int:
        """Code points before the unit of this rank: from the top lane down, walk on while the next node ends at or before it."""
        node = units = points = 0
        for unit_widths, point_widths in reversed(self.lanes):
            while node < len(unit_widths) and units + unit_widths[node] <= rank:
                units += int(unit_widths[node])
                points += int(point_widths[node])
                node += 1
            node *= self.stride
        return points


def unit_widths(text: str, unit: str | None) -> np.ndarray:
    """Code points of each unit: one each, or what the pattern ``unit`` matches from left to right with anything before it."""
    if unit is None:
        return np.ones(len(text), np.int64)
    ends = [match.end() for match in re.finditer(unit, text) if match.end() > match.start()]
    if ends and ends[-1] < len(text):
        ends[-1] = len(text)
    return np.diff([0, *(ends or [len(text)] * bool(text))])


def cut_positions(text: Column, first: Column, second: Column, unit: str | None = None) -> Column:
    """``n`` units of a text and the two places, in code points, where it is cut.

    ``first`` and ``second`` are random numbers; modulo n + 1 they are the units
    before either cut.
    """

    @F.arrow_udf("n long, low long, high long")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        found = []
        for text, a, b in zip(texts, first.to_pylist(), second.to_pylist(), strict=True):
            units = SkipList(unit_widths(text.as_py(), unit))
            n = len(units.lanes[0][0])
            found.append((n, *sorted(units.code_points_before(rank % (n + 1)) for rank in (a, b))))
        columns = zip(*found, strict=True) if found else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "low", "high"])

    return cut(text, first, second)


def restore_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def transform_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1,
                        plain_percent: int = 10, suffix_first_percent: int = 20, unit: str | None = None) -> DataFrame:
    """Move the middle of each text to its end, so that a model learns to fill gaps.

    Where a text is cut and which form it takes depend on ``seed`` and its id
    alone.  ``plain_percent`` of the texts stay as they are, as do empty texts
    and those that contain one of the three marks.  Of the others,
    ``suffix_first_percent`` get the form spm (suffix, prefix, middle), the rest
    psm.  ``unit`` is a pattern of what must not be cut, for example whole words
    (``\\S+\\s*``); by default any place between code points will do.

    Returns ``id_column, n, form, prefix_chars, middle_chars, output``, one row
    per row: ``n`` units, and the code points of prefix and middle, null for plain
    texts.  A null text counts as empty, a null id as an empty one; repeated rows
    are treated alike.  Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    number = lambda k: F.conv(F.substring("_digest", 8 * k + 1, 8), 16, 10).cast("long")
    text, low, high = F.col("_text"), F.col("_cut.low").cast("int"), F.col("_cut.high").cast("int")
    plain = (text == "") | text.rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}") | (number(2) % 100 >= 100 - plain_percent)
    prefix, middle, suffix = (F.substring(text, F.lit(1), low), F.substring(text, low + 1, high - low),
                              F.substring(text, high + 1, F.char_length(text)))
    return (
        documents.select(F.col(id_column).alias("_id"), F.coalesce(text_column, F.lit("")).alias("_text"), digest.alias("_digest"))
        .withColumn("_cut", cut_positions(text, number(0), number(1), unit))
        .withColumn("form", F.when(plain, "plain").when(number(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
        .select(
            F.col("_id").alias(id_column), "_cut.n", "form", F.when(F.col("form") != "plain", F.col("_cut.low")).alias("prefix_chars"),
            F.when(F.col("form") != "plain", F.col("_cut.high") - F.col("_cut.low")).alias("middle_chars"),
            F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
            .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
            .otherwise(text).alias("output")))


def build_fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in fill-in-the-middle form, as hashes of the output and of the text restored from it."""
    moved = transform_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return moved.select(*moved.columns[:-1], F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
