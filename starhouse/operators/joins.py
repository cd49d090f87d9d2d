"""Join operators: lookups, dimension-key resolution, orphans and unused members.

Broadcasts are only planned behind a measured size bound.  Above the bound,
dimension lookups split the fact's most frequent keys (found from a sample) off
to a broadcast of just their dimension rows, so one wholesale customer or
best-selling product cannot pile its rows into one sort-merge task, and only
the lines of rare keys are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.session import checkpointed

# Largest dimension side broadcast without further checks.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# A key holding at least this share of the fact's rows is treated as hot.
DEFAULT_HOT_SHARE = 0.001
# Rows sampled from the fact to find its hot keys.
HOT_SAMPLE_ROWS = 1_000_000

_WIDTH = {
    T.LongType: 8, T.IntegerType: 4, T.ShortType: 2, T.ByteType: 1, T.DoubleType: 8, T.FloatType: 4,
    T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8, T.BooleanType: 1,
}


def estimated_row_bytes(schema: T.StructType) -> int:
    """Rough in-memory width of a row: fixed widths, 32 bytes per text value."""
    return 16 + sum(_WIDTH.get(type(f.dataType), 32) for f in schema.fields)


def fits_broadcast(df: DataFrame, max_bytes: int) -> bool:
    """Count ``df`` and compare its estimated size with ``max_bytes``."""
    if max_bytes <= 0:
        return False
    limit_rows = max_bytes // estimated_row_bytes(df.schema)
    # Counting at most limit_rows + 1 rows is enough to decide.
    return df.limit(limit_rows + 1).count() <= limit_rows


def hot_keys(df: DataFrame, key: Column, min_share: float = DEFAULT_HOT_SHARE, sample_rows: int = HOT_SAMPLE_ROWS) -> list:
    """Non-null values of ``key`` holding at least ``min_share`` of the rows.

    Found from a seeded sample of about ``sample_rows`` rows; at most
    ``1 / min_share`` values can qualify, so the list is bounded.  The list only
    steers data placement: a missed or extra key never changes a join result.
    """
    total = df.count()
    if total == 0:
        return []
    fraction = min(1.0, sample_rows / total)
    sampled = df.select(key.alias("k")).where(F.col("k").isNotNull())
    if fraction < 1.0:
        sampled = sampled.sample(fraction=fraction, seed=17)
    threshold = max(1.0, min_share * total * fraction)
    rows = sampled.groupBy("k").count().where(F.col("count") >= threshold).limit(int(1 / min_share) + 1).collect()
    return [r["k"] for r in rows]


def frequent_keys(df: DataFrame, key: Column, most: int, sample_rows: int = HOT_SAMPLE_ROWS) -> DataFrame:
    """The most frequent non-null values of ``key``, at most ``most`` of them, as a stored column ``k``.

    Counted in a seeded sample of about ten rows per wanted key, or ``sample_rows``
    if that is more.  Of values that are equally frequent there, all or none are taken.
    """
    fraction = min(1.0, max(sample_rows, 10 * most) / max(df.count(), 1))
    sampled = df.select(key.alias("k")).where(F.col("k").isNotNull())
    if fraction < 1.0:
        sampled = sampled.sample(fraction=fraction, seed=17)
    counts = checkpointed(sampled.groupBy("k").agg(F.count(F.lit(1)).alias("n")))
    taken, least = 0, None
    for row in counts.groupBy("n").agg(F.count(F.lit(1)).alias("keys")).orderBy(F.col("n").desc()).collect():
        taken += row["keys"]
        if taken > most:
            break
        least = row["n"]
    return counts.where(F.col("n") >= F.lit(least)).select("k")


@dataclass
class Lookup:
    """A dimension to join, with the arguments of ``left_lookup``."""

    dim: DataFrame
    fact_key: Column
    dim_key: Column
    extra: Column | None = None
    dim_rows: int | None = None


def left_lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: Column,
    dim_key: Column,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    hot_share: float = DEFAULT_HOT_SHARE,
    extra: Column | None = None,
    dim_rows: int | None = None,
) -> DataFrame:
    """Left-join ``dim`` onto ``fact`` on ``fact_key == dim_key``.

    ``extra`` is an optional further join condition over fact and dimension
    columns (for example a date range).  ``dim_rows``, when the caller already
    counted the dimension, replaces the counting job of the size check.

    Every fact row is kept; a key with several dimension rows multiplies its
    fact rows.  ``dim`` should carry only the columns the caller needs; its
    columns must not clash with the fact's.

    Plan choice: when ``dim`` is measured below ``max_broadcast_bytes`` it is
    broadcast and the fact is never shuffled.  Otherwise as many of the fact's
    most frequent keys as fit that size are joined against a broadcast of their
    dimension rows, and the rest goes through an ordinary shuffle join, where
    adaptive execution may still split skewed partitions.  Null keys match
    nothing, so they stay with the frequent keys, where they never meet in one
    task.  If frequent keys have too many dimension rows to broadcast, only hot
    keys are split off, with a salted join.
    """
    return left_lookups(fact, [Lookup(dim, fact_key, dim_key, extra, dim_rows)], max_broadcast_bytes, hot_share)


def left_lookups(fact: DataFrame, lookups: Sequence[Lookup], max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                 hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """``left_lookup`` of several dimensions whose fact keys are all columns of ``fact``.

    Rows with frequent keys are marked for every dimension before the first join.
    So a row is shuffled at most once per dimension, and only where its key is rare.
    """
    marked, joins = fact, []
    for at, lookup in enumerate(lookups):
        marked, join = _split_lookup(fact, marked, lookup, at, max_broadcast_bytes, hot_share)
        joins.append(join)
    return reduce(lambda rows, join: join(rows), joins, marked)


def _split_lookup(fact: DataFrame, marked: DataFrame, lookup: Lookup, at: int, max_broadcast_bytes: int,
                  hot_share: float) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``marked`` with the columns that one lookup needs, and the join that uses and drops them."""
    fk, dk, often = f"__fk{at}", f"__dk{at}", f"__often{at}"
    f = marked.withColumn(fk, lookup.fact_key)
    d = lookup.dim.withColumn(dk, lookup.dim_key).where(F.col(dk).isNotNull())
    cond = F.col(fk) == F.col(dk)
    if lookup.extra is not None:
        cond = cond & lookup.extra
    if lookup.dim_rows is not None:
        small = max_broadcast_bytes > 0 and lookup.dim_rows * estimated_row_bytes(d.schema) <= max_broadcast_bytes
    else:
        small = fits_broadcast(d, max_broadcast_bytes)
    if small:
        return f, lambda rows: rows.join(F.broadcast(d), cond, "left").drop(fk, dk)

    def split(apart: Column, near: Callable[[DataFrame], DataFrame], far: DataFrame) -> Callable[[DataFrame], DataFrame]:
        return lambda rows: rows.where(~apart).join(far, cond, "left").unionByName(near(rows.where(apart))).drop(fk, dk, often)

    fitting = max_broadcast_bytes // estimated_row_bytes(d.schema)
    for most in filter(None, (fitting, fitting // 4)):  # fewer keys if they have several rows each
        frequent = F.broadcast(frequent_keys(fact, lookup.fact_key, most).withColumnRenamed("k", often))
        d_frequent = d.join(frequent, F.col(dk) == F.col(often), "left_semi")
        if fits_broadcast(d_frequent, max_broadcast_bytes):
            apart = F.col(often).isNotNull() | F.col(fk).isNull()
            return f.join(frequent, F.col(fk) == F.col(often), "left"), split(
                apart, lambda rows: rows.join(F.broadcast(d_frequent), cond, "left"), d.join(frequent, F.col(dk) == F.col(often), "left_anti"))
    hot = hot_keys(fact, lookup.fact_key, hot_share)
    d_hot = d.where(F.col(dk).isin(hot))
    if fits_broadcast(d_hot, max_broadcast_bytes):
        near = lambda rows: rows.join(F.broadcast(d_hot), cond, "left")
    else:
        near = lambda rows: salted_left_join(rows, d_hot, fk, dk, lookup.extra)
    return f, split(F.col(fk).isNull() | F.col(fk).isin(hot), near, d.where(~F.col(dk).isin(hot)))


def salted_left_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, extra: Column | None = None,
                     salts: int = 64) -> DataFrame:
    """Left join that spreads each key over ``salts`` shuffle partitions.

    Fact rows get a salt from a hash of their own values (stable across task
    retries); dimension rows are copied once per salt.
    """
    salt = "__salt"
    f = fact.withColumn(salt, F.pmod(F.xxhash64(*fact.columns), F.lit(salts)))
    d = dim.withColumn(salt, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    cond = (F.col(fact_key) == F.col(dim_key)) & (f[salt] == d[salt])
    if extra is not None:
        cond = cond & extra
    return f.join(d, cond, "left").drop(f[salt]).drop(d[salt])


def enrich(master: DataFrame, lookups: Sequence[tuple[DataFrame, Column, Column]]) -> DataFrame:
    """Chain left joins of attribute tables onto a master.

    Each lookup is ``(table, master_key, lookup_key)``.  Unmatched rows get nulls
    and repeated lookup keys multiply rows, as a plain left join does.
    """
    out = master
    for table, mk, lk in lookups:
        out = out.join(table, mk == lk, "left")
    return out


def orphan_rows(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column,
                sql_nulls: bool = False) -> DataFrame:
    """Rows of ``child`` whose non-null key matches no ``parent`` key.

    By default null child keys are never reported and null parent keys cannot
    hide orphans.  The distinct keys are compared first, so all rows of a very
    common key don't meet in one task.  With ``sql_nulls`` the result is exactly SQL's
    ``key NOT IN (parent keys)``: nothing when the parent holds a null key,
    every child row (null keys included) when the parent is empty.  That case
    analysis reads a one-row summary of the parent.
    """
    ck, pk = "__ck", "__pk"
    keyed = child.withColumn(ck, child_key)
    if sql_nulls:
        summary = parent.agg(F.count(F.lit(1)).alias("n"), F.count_if(parent_key.isNull()).alias("nulls")).first()
        if summary["nulls"]:
            return child.limit(0)
        if summary["n"] == 0:
            return child
    c = keyed.where(F.col(ck).isNotNull())
    p = parent.select(parent_key.alias(pk)).where(F.col(pk).isNotNull())
    missing = checkpointed(c.select(ck).distinct().join(p, F.col(ck) == F.col(pk), "left_anti").select(F.col(ck).alias(pk)))
    return left_lookup(c, missing, F.col(ck), F.col(pk)).where(F.col(pk).isNotNull()).drop(ck, pk)


def matched_flag(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column, name: str) -> DataFrame:
    """Add a boolean ``name``: whether the child key matches any parent key."""
    ck, pk = "__ck", "__pk"
    p = parent.select(parent_key.alias(pk)).where(F.col(pk).isNotNull()).distinct().withColumn(name, F.lit(True))
    out = child.withColumn(ck, child_key).join(p, F.col(ck) == F.col(pk), "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(False))).drop(ck, pk)


def unused_members(lookup: DataFrame, key: str, users: DataFrame, user_key: Column) -> DataFrame:
    """Distinct non-null lookup keys (as stored) that no user row refers to.

    Lookup keys are compared without case or trailing spaces; ``user_key``
    should be folded the same way by the caller.
    """
    distinct_keys = lookup.select(key).where(F.col(key).isNotNull()).distinct()
    return orphan_rows(distinct_keys, F.upper(F.rtrim(F.col(key))), users, user_key)


# A right-hand key with more rows than this is spread over several join tasks.
HOT_KEY_ROWS = 1_000_000
_EXPAND_CHUNK = 100_000


def expand_copies(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row ``copies`` times (null counts as once), building arrays of
    at most 100,000 elements, then drop the count."""
    n = F.coalesce(F.col(copies), F.lit(1).cast("long"))
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / _EXPAND_CHUNK).cast("long"))
    cols = [c for c in df.columns if c != copies]
    per_chunk = F.least(F.lit(_EXPAND_CHUNK).cast("long"), F.col("__n") - F.col("__chunk") * _EXPAND_CHUNK)
    return (
        df.select(*cols, n.alias("__n"), F.explode(chunks).alias("__chunk"))
        .select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), per_chunk)).alias("__i"))
        .drop("__i")
    )


def heavy_keys(df: DataFrame, key: Column, max_rows: int, sample_rows: int = HOT_SAMPLE_ROWS) -> list:
    """Non-null values of ``key`` estimated to hold more than ``max_rows`` rows.

    Counted on the key column alone, from a seeded sample of about
    ``sample_rows`` rows when the table is larger.  At most ``rows / max_rows``
    values can qualify.
    """
    total = df.count()
    if total <= max_rows:
        return []
    fraction = min(1.0, sample_rows / total)
    sampled = df.select(key.alias("k")).where(F.col("k").isNotNull())
    if fraction < 1.0:
        sampled = sampled.sample(fraction=fraction, seed=23)
    limit = int(total // max(max_rows, 1)) + 1
    rows = sampled.groupBy("k").count().where(F.col("count") > max_rows * fraction).limit(limit).collect()
    return [r["k"] for r in rows]


def left_join_spreading_right(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    max_rows: int = HOT_KEY_ROWS,
    salts: int = 64,
) -> DataFrame:
    """Left join that stays balanced when one right-hand key holds very many rows.

    Keys estimated to hold more than ``max_rows`` right rows take a separate
    path: their identical right rows are collapsed with a copy count
    (combined map-side, so a large group of copies shrinks before the
    shuffle), the distinct rows are spread over ``salts`` partitions by a hash
    of their values, the matching left rows are copied to each, and copies are
    expanded again after the join.  Other keys use a plain left join, so the
    result always equals a plain left join.
    """
    lk, rk, cp = "__spread_lkey", "__spread_rkey", "__spread_copies"
    rcols = right.columns
    r = right.withColumn(rk, right_key).where(F.col(rk).isNotNull())
    hot = heavy_keys(r, F.col(rk), max_rows)
    if not hot:
        # Joined by the left key itself, so further joins by the same column find the rows in place.
        return left.join(r, left_key == F.col(rk), "left").drop(rk)
    l = left.withColumn(lk, left_key)
    is_hot_l = F.coalesce(F.col(lk).isin(hot), F.lit(False))
    cold = l.where(~is_hot_l).join(r.where(~F.col(rk).isin(hot)), F.col(lk) == F.col(rk), "left")
    distinct_hot = r.where(F.col(rk).isin(hot)).groupBy(*rcols, rk).agg(F.count(F.lit(1)).alias(cp))
    lh = l.where(is_hot_l).withColumn("__s", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    rh = distinct_hot.withColumn("__s2", F.pmod(F.xxhash64(*rcols), F.lit(salts)))
    hot_part = lh.join(rh, (F.col(lk) == F.col(rk)) & (F.col("__s") == F.col("__s2")), "inner").drop("__s", "__s2")
    return cold.drop(lk, rk).unionByName(expand_copies(hot_part.drop(lk, rk), cp))
