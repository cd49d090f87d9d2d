"""Ordered operations within groups that stay balanced when one group is huge.

A window ``partitionBy(group)`` sends every row of a group to one task.  That
is right for the usual small groups (the versions of one product or one
customer), but a group holding a large share of the table (for example all
rows with a null key) would be sorted by a single task.  These operators
count rows per group first (a partial-then-final aggregate), keep the window
for ordinary groups and route groups above ``max_rows`` through the
distributed gap-free numbering of ``operators.surrogate``: neighbours are
then found by an equi-join on consecutive row numbers, and positions by
subtracting the group's first row number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.surrogate import assign_row_keys

# Largest group handled by an ordinary window (one task sorts it).
HOT_GROUP_ROWS = 2_000_000

_G = "__grp"
_RK = "__rk"


def hot_groups(df: DataFrame, group: str, max_rows: int) -> tuple[list, bool]:
    """Group values with more than ``max_rows`` rows, and whether the null group is one.

    At most ``rows / max_rows`` groups qualify, so the list is bounded.
    """
    rows = df.groupBy(group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_rows).select(group).collect()
    keys = [r[group] for r in rows]
    return [k for k in keys if k is not None], any(k is None for k in keys)


def _split(df: DataFrame, keys: list, has_null: bool) -> tuple[DataFrame, DataFrame]:
    cond = F.col(_G).isin(keys) if keys else F.lit(False)
    if has_null:
        cond = cond | F.col(_G).isNull()
    flag = F.coalesce(cond, F.lit(False))
    return df.where(flag), df.where(~flag)


def with_neighbours(
    df: DataFrame,
    group: Column,
    order: Sequence[Column],
    values: Mapping[str, tuple[Column, int]],
    max_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add, for each ``name: (value, offset)``, the value of the row ``offset``
    places later (positive) or earlier (negative) in the same group, or null.

    ``order`` should be a total order within groups (end with tie-breaking
    columns) so both execution paths agree.
    """
    base = df.withColumn(_G, group)
    keys, has_null = hot_groups(base, _G, max_rows)
    w = Window.partitionBy(_G).orderBy(*order)

    def by_window(part: DataFrame) -> DataFrame:
        return part.withColumns({
            name: (F.lead(v, off) if off > 0 else F.lag(v, -off)).over(w) for name, (v, off) in values.items()
        })

    if not keys and not has_null:
        return by_window(base).drop(_G)
    hot, cold = _split(base, keys, has_null)
    numbered = assign_row_keys(hot, [F.col(_G).asc_nulls_first(), *order], _RK)
    out = numbered
    for name, (v, off) in values.items():
        other = numbered.select((F.col(_RK) - off).alias("__rk2"), F.col(_G).alias("__g2"), v.alias(name))
        out = out.join(other, (F.col(_RK) == F.col("__rk2")) & F.col(_G).eqNullSafe(F.col("__g2")), "left").drop("__rk2", "__g2")
    return by_window(cold).unionByName(out.drop(_RK)).drop(_G)


def position_in_group(
    df: DataFrame, group: Column, order: Sequence[Column], name: str, max_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Add ``name``: 1, 2, ... for the rows of each group in ``order`` order."""
    base = df.withColumn(_G, group)
    keys, has_null = hot_groups(base, _G, max_rows)
    w = Window.partitionBy(_G).orderBy(*order)
    if not keys and not has_null:
        return base.withColumn(name, F.row_number().over(w)).drop(_G)
    hot, cold = _split(base, keys, has_null)
    numbered = assign_row_keys(hot, [F.col(_G).asc_nulls_first(), *order], _RK)
    # One row per hot group: bounded by the hot-group list, so it is broadcast.
    firsts = numbered.groupBy(F.col(_G).alias("__g2")).agg(F.min(_RK).alias("__first"))
    placed = numbered.join(F.broadcast(firsts), F.col(_G).eqNullSafe(F.col("__g2"))).select(
        *[c for c in numbered.columns if c != _RK], (F.col(_RK) - F.col("__first") + 1).cast("int").alias(name)
    )
    return cold.withColumn(name, F.row_number().over(w)).unionByName(placed).drop(_G)
