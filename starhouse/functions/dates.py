"""Column builders for the date handling of the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions.cleanse import ColumnOrName, as_col


def int_to_date(c: ColumnOrName) -> Column:
    """Read a ``yyyymmdd`` integer as a date.

    Null, zero, values outside 10000000-99999999 and impossible calendar dates
    all give null instead of failing the load.  The date is assembled from
    integer arithmetic (no text formatting or parsing per row); ``make_date``
    is only reached once month and day are known to be valid.
    """
    c = as_col(c)
    year = (c / 10_000).cast("int")
    month = ((c / 100).cast("long") % 100).cast("int")
    day = (c % 100).cast("int")
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    valid_month = c.between(10_000_000, 99_999_999) & month.between(1, 12) & (day >= 1)
    return F.when(valid_month, F.when(day <= days_in_month, F.make_date(year, month, day)))


def is_bad_int_date(c: ColumnOrName) -> Column:
    """True for a non-null integer date that ``int_to_date`` turns into null."""
    c = as_col(c)
    return c.isNotNull() & int_to_date(c).isNull()


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date."""
    return F.trunc(as_col(c), "month")


def as_of_date(as_of: dt.date | str | Column | None) -> Column:
    """A reference date: the given value, or the run date when it is None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def load_time(at: dt.datetime | Column | None) -> Column:
    """The load stamp for ``dwh_create_date``: one value for every row of a run."""
    if at is None:
        return F.localtimestamp()
    if isinstance(at, Column):
        return at
    return F.lit(at).cast("timestamp_ntz")
