"""Profiling and validation operators.

All checks are aggregations.  Wherever a check looks at keys, rows are first
reduced per key with a partial (map-side) aggregation, so a key held by a large
share of the rows costs one counter per task instead of one skewed group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table, repeats counted every time."""
    return union_all(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count")
                     for name, df in tables.items())


def null_profile(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """(table_name, column_name, total_rows, non_null_rows) for each column, in one pass."""
    columns = list(columns or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(columns)])
    stacked = counts.select(
        "_total", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("nn"))
                                      for i, c in enumerate(columns)])).alias("_c"))
    return stacked.select(F.lit(table).alias("table_name"), F.col("_c.column_name").alias("column_name"),
                          F.col("_total").alias("total_rows"), F.col("_c.nn").alias("non_null_rows"))


def key_counts(df: DataFrame, column: str) -> DataFrame:
    """(key, n) rows per distinct key value, NULL included."""
    return df.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))


def duplicate_keys(df: DataFrame, table: str, column: str) -> DataFrame:
    """Key values (NULL included) held by more than one row, with their row counts."""
    return (key_counts(df, column).where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.col("key").cast("string").alias("key_value"),
                    F.col("n").alias("occurrences")))


def key_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """Primary-key rule: non-NULL values held by several rows, and NULL keys."""
    counts = key_counts(df, column)
    return counts.agg(
        F.count_if(F.col("key").isNotNull() & (F.col("n") > 1)).alias("repeated_values"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
             "repeated_values", "null_rows")


def value_range(df: DataFrame, table: str, column: str, cast: str) -> DataFrame:
    """Smallest and largest non-NULL value of a column."""
    return df.agg(F.min(column).cast(cast).alias("min_value"), F.max(column).cast(cast).alias("max_value")) \
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "min_value", "max_value")


def negative_count(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows whose value is below zero; NULL and zero pass."""
    return df.agg(F.count_if(F.col(column) < 0).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations")


def orphan_keys(child: DataFrame, child_table: str, child_column: str,
                parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL references absent from the parent, with the child rows holding them.

    The child is reduced to one row per distinct reference before the anti join.
    """
    refs = key_counts(child.where(F.col(child_column).isNotNull()), child_column)
    parents = parent.select(F.col(parent_column).alias("key")).distinct()
    return (refs.join(parents, "key", "left_anti")
            .select(F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
                    F.col("key").cast("string").alias("key_value"), F.col("n").alias("child_rows")))


def rule_flags(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules a row fails (conditions true = failure)."""
    flags = [F.when(cond, F.lit(name)) for name, cond in rules.items()]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
