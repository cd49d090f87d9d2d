"""Column builders for cleansing raw CRM and ERP values.

Every function returns a ``Column`` made only of built-in Spark expressions, so
it stays inside whole-stage code generation and can be reused in any
``select``.  Arguments are column names or ``Column`` objects.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

UNKNOWN = "n/a"


def as_col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_key(c: ColumnOrName) -> Column:
    """Comparison form of a text key: upper case, trailing spaces removed.

    Source systems compare keys without regard to case or trailing blanks, so
    every join, grouping and anti-join on a text key goes through this one
    expression.  Stored values are never changed by it.
    """
    return F.upper(F.rtrim(as_col(c)))


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove space characters from both ends; tabs and other white space stay."""
    return F.trim(as_col(c))


def is_blank(c: ColumnOrName) -> Column:
    """True for a non-null text that is empty or only spaces."""
    c = as_col(c)
    return c.isNotNull() & (F.rtrim(c) == F.lit(""))


def is_padded(c: ColumnOrName) -> Column:
    """True for a non-null text with a space at either end."""
    c = as_col(c)
    return c.isNotNull() & (c != F.trim(c))


def decode_code(c: ColumnOrName, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a short code to its label after trimming spaces and upper-casing.

    Anything not in ``mapping``, null included, becomes ``default``.
    """
    key = F.upper(F.trim(as_col(c)))
    expr = None
    for code, label in mapping.items():
        expr = F.when(key == code, label) if expr is None else expr.when(key == code, label)
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def standardize_values(
    c: ColumnOrName,
    synonyms: Mapping[str, Sequence[str]],
    keep_unknown: bool = False,
    missing: str = UNKNOWN,
) -> Column:
    """Map several spellings of a value to one label.

    ``synonyms`` maps each label to the trimmed, upper-cased spellings that
    mean it.  Null, empty and all-space values become ``missing``.  Other
    values become ``missing`` too, unless ``keep_unknown`` is set, in which case
    they pass through exactly as stored (untrimmed, own case).
    """
    c = as_col(c)
    key = F.upper(F.trim(c))
    expr = F.when(c.isNull() | (F.trim(c) == F.lit("")), F.lit(missing))
    for label, spellings in synonyms.items():
        expr = expr.when(key.isin(*spellings), F.lit(label))
    return expr.otherwise(c if keep_unknown else F.lit(missing))


def category_id_of(product_key: ColumnOrName) -> Column:
    """Characters 1-5 of a composite product key with '-' changed to '_'."""
    return F.replace(F.substring(as_col(product_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number_of(product_key: ColumnOrName) -> Column:
    """Characters 7 onward of a composite product key."""
    return F.substr(as_col(product_key), F.lit(7))


def strip_key_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Drop a leading ``prefix`` (any case) and trim spaces from the rest.

    Keys that do not start with the prefix are returned unchanged.
    """
    c = as_col(c)
    return F.when(c.ilike(prefix + "%"), F.trim(F.substr(c, F.lit(len(prefix) + 1)))).otherwise(c)


def strip_key_separator(c: ColumnOrName, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep`` from a key."""
    return F.replace(as_col(c), F.lit(sep), F.lit(""))


def null_after(c: ColumnOrName, as_of: Column) -> Column:
    """Null out values later than ``as_of``; earlier values and nulls are kept."""
    c = as_col(c)
    return F.when(c <= as_of, c)


def first_known(primary: ColumnOrName, fallback: ColumnOrName, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is the unknown marker, then the fallback, then the marker."""
    return F.coalesce(F.nullif(as_col(primary), F.lit(unknown)), as_col(fallback), F.lit(unknown))
