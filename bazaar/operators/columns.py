"""Schema evolution helpers: add or drop columns, append rows with defaults.

Plain Parquet tables cannot be altered in place, so these return new
DataFrames; publishing them as a new table version is the store's job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def add_columns(df: DataFrame, defaults: dict[str, tuple[DataType | str, object]]) -> DataFrame:
    """Add each absent column with its default (existing rows get the default)."""
    missing = {name: F.lit(value).cast(dtype) for name, (dtype, value) in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Remove the named columns that are present."""
    return df.drop(*[n for n in names if n in df.columns])


def conform_to(df: DataFrame, schema: StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Rows of ``df`` in ``schema``'s column order and types; absent columns take
    their default or NULL (an insert-select that names only some columns)."""
    defaults = defaults or {}
    cols: list[Column] = []
    for f in schema.fields:
        value = F.col(f.name) if f.name in df.columns else F.lit(defaults.get(f.name))
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append_rows(target: DataFrame, rows: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """``target`` with ``rows`` appended; columns ``rows`` lacks take defaults or NULL."""
    return target.unionByName(conform_to(rows, target.schema, defaults))
