"""File streams of raw tables.

A raw table arrives in a landing folder as Parquet files named ``<table>*.parquet``,
or as folders of that name with files of any name in them.  Each stream picks up
only its own table's files, in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.schemas import raw_schema


def table_stream(spark: SparkSession, landing_dir: str, table: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(raw_schema(table)).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(f"{landing_dir.rstrip('/')}/{table}*.parquet")


def run_available(query) -> None:
    """Wait for a query started with an available-now trigger and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
