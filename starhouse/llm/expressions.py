"""Column helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, also where lambdas refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def with_numbered_columns(df: DataFrame, *columns: str) -> tuple[DataFrame, ...]:
    """``df`` with its columns called c0, c1 ..., then the new names of ``columns``.

    Whatever an input's columns are called, they can't clash with those an operator
    adds on the way; ``toDF`` gives them their names back.
    """
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))]), *[f"c{df.columns.index(c)}" for c in columns]
