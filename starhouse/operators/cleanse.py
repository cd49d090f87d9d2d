"""DataFrame-level cleansing operators, for use with ``DataFrame.transform``.

Each wraps a column builder of ``starhouse.functions`` so that a pipeline can
be written as a chain of named steps, e.g.::

    df.transform(trim_columns, ["first", "last"]).transform(decode_codes, "gndr", CRM_GENDER)
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions import cleanse as C
from starhouse.functions.dates import as_of_date, int_to_date
from starhouse.functions.measures import repaired_amount, repaired_price


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where ``predicate`` is true (null counts as false)."""
    return df.where(predicate)


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip spaces from both ends of the named text columns."""
    return df.withColumns({c: C.trim_spaces(c) for c in cols})


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = C.UNKNOWN) -> DataFrame:
    return df.withColumn(col, C.decode_code(col, mapping, default))


def standardize_values(df: DataFrame, col: str, synonyms: Mapping[str, Sequence[str]], keep_unknown: bool = False) -> DataFrame:
    return df.withColumn(col, C.standardize_values(col, synonyms, keep_unknown))


def split_composite_key(df: DataFrame, col: str, category_col: str = "cat_id") -> DataFrame:
    """Category id from characters 1-5 ('-' to '_') and the product number from 7 on.

    Both parts are computed from the original key in one projection.
    """
    others = [c for c in df.columns if c not in (col, category_col)]
    return df.select(*others, C.category_id_of(col).alias(category_col), C.product_number_of(col).alias(col))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()})


def parse_int_date(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: int_to_date(c) for c in cols})


def repair_amount_and_price(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair amount and price together, both from the raw values."""
    return df.withColumns({amount: repaired_amount(amount, qty, price), price: repaired_price(amount, qty, price)})


def strip_key_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    return df.withColumn(col, C.strip_key_prefix(col, prefix))


def strip_key_separator(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    return df.withColumn(col, C.strip_key_separator(col, sep))


def null_future_dates(df: DataFrame, col: str, as_of: dt.date | str | None = None) -> DataFrame:
    return df.withColumn(col, C.null_after(col, as_of_date(as_of)))


def resolve_by_precedence(df: DataFrame, primary: str, fallback: str, name: str, unknown: str = C.UNKNOWN) -> DataFrame:
    return df.withColumn(name, C.first_known(primary, fallback, unknown))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and order columns under new names (source -> target)."""
    return df.select(*[F.col(a).alias(b) for a, b in mapping.items()])


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Versions whose end date is open."""
    return df.where(F.col(end_col).isNull())


def audit_stamp(df: DataFrame, at: dt.datetime | None = None, name: str = "dwh_create_date") -> DataFrame:
    from starhouse.functions.dates import load_time
    return df.withColumn(name, load_time(at))
