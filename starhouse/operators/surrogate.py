"""Gap-free row numbering at scale.

A global ``row_number()`` window sends every row through one task, and
``monotonically_increasing_id`` leaves gaps.  ``assign_row_keys`` instead:

1. range-partitions the rows on the full sort order, sorts each partition and
   checkpoints the result to the shared checkpoint folder, which fixes every
   row's partition for the later steps and cuts lineage.  This is the only
   shuffle.  Exact copies are told apart by their place in the input, so a large
   group of them spreads over several partitions;
2. counts the rows per partition (one small row per partition) and turns the
   counts into partition offsets;
3. numbers rows by their position inside the partition and adds the
   partition's offset.

Keys come out as exactly 1..N in the requested order, whatever the partition
count, and equal rows take consecutive numbers.  ``first_positions`` needs only
distinct rows, so it collapses copies before it sorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import checkpointed

_COPIES = "__copies"
_SEQ = "__seq"
_POS = "__pos"
_PID = "__pid"
_OFFSET = "__offset"


def _sorted_rows(df: DataFrame, order: Sequence[Column], partitions: int | None, rows: Column, tie: str) -> tuple[DataFrame, DataFrame]:
    """``df`` sorted over all partitions and stored, and the number of rows before each partition.

    ``rows`` counts the rows that a partition stands for.  Rows alike in ``order``
    may fall into several partitions if they differ in ``tie``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fixed = checkpointed(df.repartitionByRange(n, *order, F.col(tie)).sortWithinPartitions(*order))

    sizes = fixed.groupBy(F.spark_partition_id().alias(_PID)).agg(rows.alias("rows")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r[_PID]):
        offsets.append((int(row[_PID]), running))
        running += int(row["rows"])
    return fixed, spark.createDataFrame(offsets or [(0, 0)], f"{_PID} int, {_OFFSET} long")


def assign_row_keys(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering the rows 1..N in ``order_by`` order without gaps.

    ``order_by`` holds sort-order columns (e.g. ``F.col("x").asc_nulls_first()``).
    Rows tied on it are ordered by all their columns, ascending with nulls
    first, so the numbering is the same on every run.
    """
    order = [*order_by, *[F.col(c).asc_nulls_first() for c in df.columns]]
    fixed, offsets = _sorted_rows(df.withColumn(_SEQ, F.monotonically_increasing_id()), order, partitions, F.count(F.lit(1)), _SEQ)
    placed = fixed.select(*df.columns, F.monotonically_increasing_id().alias(_POS)).withColumn(_PID, F.shiftright(_POS, 33).cast("int"))
    position = F.col(_POS) - F.shiftleft(F.shiftright(_POS, 33), 33)
    return placed.join(F.broadcast(offsets), _PID).select((F.col(_OFFSET) + position + 1).alias(name), *df.columns)


def first_positions(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str,
    copies: str = "copies",
    partitions: int | None = None,
) -> DataFrame:
    """One row per distinct row of ``df`` with the position of its first copy in
    ``order_by`` order (1-based) and its number of copies.

    For a one-column ``df`` sorted best-first, the position is the competition
    rank: 1 plus the number of rows strictly ahead.
    """
    order = [*order_by, *[F.col(c).asc_nulls_first() for c in df.columns]]
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_COPIES))
    fixed, offsets = _sorted_rows(distinct_rows, order, partitions, F.sum(_COPIES), _COPIES)
    placed = fixed.withColumn(_PID, F.spark_partition_id()).withColumn(_POS, F.monotonically_increasing_id())
    before = F.sum(_COPIES).over(Window.partitionBy(_PID).orderBy(_POS)) - F.col(_COPIES)
    return placed.withColumn(_SEQ, before).join(F.broadcast(offsets), _PID).select(
        *df.columns, (F.col(_OFFSET) + F.col(_SEQ) + 1).alias(name), F.col(_COPIES).alias(copies))
