"""Version-history operators: newest row per key, version ranks and end dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.cleanse import ColumnOrName, as_col
from starhouse.operators.ordered import HOT_GROUP_ROWS, position_in_group, with_neighbours


def newest_first(date_col: str, tie_cols: Sequence[str]) -> list[Column]:
    """Ordering that ranks the latest date first (null dates last), then the
    remaining columns ascending with nulls first, so ties have one answer."""
    return [F.col(date_col).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_cols]


def version_rank(df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[Column], name: str = "version_rank") -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order_by`` order."""
    w = Window.partitionBy(*[as_col(k) for k in keys]).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], drop_null_keys: bool = True) -> DataFrame:
    """Keep the first row of each key in ``order_by`` order.

    Rows with a null key are dropped first by default: they would all hash to
    one shuffle partition.  The ``row_number() == 1`` form is planned as a
    group limit on both sides of the shuffle, so only one candidate per key and
    map task crosses the network.
    """
    if drop_null_keys:
        cond = None
        for k in keys:
            cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
        df = df.where(cond)
    rank = "__rank"
    return version_rank(df, keys, order_by, rank).where(F.col(rank) == 1).drop(rank)


def ranked_versions(df: DataFrame, key: str, order_by: Sequence[Column], name: str = "version_rank",
                    max_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Number every version of each key 1, 2, ... in ``order_by`` order.

    Keys with more than ``max_rows`` versions are numbered by the distributed
    numbering instead of a single-task window.
    """
    return position_in_group(df, F.col(key), order_by, name, max_rows)


def derive_end_date(df: DataFrame, key: Column, start: str, tie_cols: Sequence[str], name: str,
                    max_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Set each version's end to the day before the next version's start.

    Versions of one ``key`` are ordered by ``start`` then ``tie_cols`` (ascending,
    nulls first); the last version gets a null end.  The source's own end date
    is not consulted.  A key with more than ``max_rows`` versions (such as a
    large group of null keys) is handled without a single-task window.
    """
    order = [F.col(start).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_cols]]
    with_next = with_neighbours(df, key, order, {"__next_start": (F.col(start), 1)}, max_rows)
    return with_next.withColumn(name, F.date_sub(F.col("__next_start").cast("date"), 1)).drop("__next_start")


def validity_ranges(df: DataFrame, key: str, start: str, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Type 2 ranges: each row is valid from its start to the day before the
    key's next later start; the latest row is open (null end) and current."""
    w = Window.partitionBy(key).orderBy(F.col(start).asc())
    return (
        df.withColumn(valid_from, F.col(start))
        .withColumn(valid_to, F.date_sub(F.lead(F.col(start)).over(w), 1))
        .withColumn("is_current", F.col(valid_to).isNull())
    )
