"""Typed reads of the raw staging tables.

Each raw table is one Parquet file (or folder) named after the table below a
source folder.  The file's own schema must match the declared one exactly in
names and types; nothing is coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bazaar.schemas import raw_schema


class SchemaMismatch(ValueError):
    """A raw file whose columns or types differ from the declared schema."""


def check_schema(actual: StructType, declared: StructType, name: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: declared {want}, found {got}")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    The file's own schema is compared with the declared one first; any
    difference in names or types fails the read instead of being coerced.
    """
    path = table_path(source_dir, name)
    declared = raw_schema(name)
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


class RawTables:
    """Lazily read raw tables of one source folder, each read at most once."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.source_dir, name)
        return self._cache[name]
