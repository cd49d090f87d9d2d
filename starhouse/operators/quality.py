"""Generic data-quality operators.  Each returns the offending rows, so an empty
result means the rule passed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.cleanse import ColumnOrName, as_col, is_blank, is_padded


def duplicate_keys(df: DataFrame, keys: Sequence[ColumnOrName], report_null_once: bool = False, name: str = "rows") -> DataFrame:
    """Key values held by more than one row, with their row counts.

    Nulls group together; with ``report_null_once`` a null key is reported even
    when only one row holds it.  Aggregation is partial then final, so a hot
    key is combined map-side before the shuffle.
    """
    cols = [as_col(k) for k in keys]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
    cond = F.col(name) > 1
    if report_null_once:
        for k in cols:
            cond = cond | k.isNull()
    return counted.where(cond)


def stack_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[Column] = (), value_type: str = "string",
                  name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per (input row, column) holding the column name and its value.

    ``keep`` columns are carried along unchanged.  Built from one ``explode`` of
    an array of structs, so the table is scanned once.
    """
    cells = F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value)) for c in columns
    ])
    return df.select(*keep, F.inline(cells))


def padded_values(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value) for each non-null value with a space at either end."""
    stacked = stack_columns(df, columns, keep=[F.lit(table).alias("table_name")])
    return stacked.where(is_padded("value"))


def is_null_or_negative(c: ColumnOrName) -> Column:
    return as_col(c).isNull() | (as_col(c) < 0)


def null_or_negative(df: DataFrame, table: str, columns: Sequence[str], row_ref: Column) -> DataFrame:
    """(table_name, column_name, row_ref, value) for each null or negative measure."""
    stacked = stack_columns(df, columns, keep=[F.lit(table).alias("table_name"), row_ref.cast("string").alias("row_ref")],
                            value_type="long")
    return stacked.where(is_null_or_negative("value")).select("table_name", "column_name", "row_ref", "value")


def value_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Distinct stored values of several columns, with row counts, in one scan."""
    stacked = stack_columns(df, columns, keep=[F.lit(table).alias("table_name")])
    return stacked.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def profile_columns(df: DataFrame, table: str, rsd: float = 0.01) -> DataFrame:
    """Row count, nulls, blanks, padded values and estimated distinct values per
    column, all from one aggregate over one scan of the table."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        text = f.dataType.typeName() == "string"
        aggs += [
            F.count_if(c.isNull()).alias(f"n__{f.name}"),
            (F.count_if(is_blank(c)) if text else F.lit(0).cast("long")).alias(f"b__{f.name}"),
            (F.count_if(is_padded(c)) if text else F.lit(0).cast("long")).alias(f"p__{f.name}"),
            F.approx_count_distinct(c, rsd).alias(f"d__{f.name}"),
        ]
    one_row = df.agg(*aggs)
    cells = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n__{f.name}").alias("nulls"),
            F.col(f"b__{f.name}").alias("blanks"),
            F.col(f"p__{f.name}").alias("padded"),
            F.col(f"d__{f.name}").alias("distinct_values"),
        )
        for f in df.schema.fields
    ])
    return one_row.select(F.lit(table).alias("table_name"), F.col("__rows").alias("rows"), F.inline(cells)).select(
        "table_name", "column_name", "rows", "nulls", "blanks", "padded", "distinct_values"
    )


def count_rows(df: DataFrame, rule: str) -> DataFrame:
    """(rule, violations) with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule).alias("rule"), "violations")


def count_violations(df: DataFrame, rules: Mapping[str, Sequence[Column]]) -> DataFrame:
    """(rule, violations) for rules that look at single rows, all from one scan.

    A row counts once for each of a rule's conditions that it meets.
    """
    counts = df.agg(*[sum((F.count_if(c) for c in conditions), F.lit(0).cast("long")).alias(rule) for rule, conditions in rules.items()])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in rules])))
