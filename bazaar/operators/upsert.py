"""Bring a stored table up to date with newly derived rows, rewriting only the files that change.

Stored and new rows meet on the natural key.  Of the stored ones only the keys, a digest of
each row and the name of its file are read.  Rows that are new or differ are kept; the files
that hold an outdated row are written again with the new values, all others stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.keys import assign_keys
from bazaar.settings import ensure_checkpoint_dir


def row_digest(columns: Sequence[str]) -> Column:
    """Hash of several columns that tells NULL from every value."""
    return F.xxhash64(*columns, *[F.col(name).isNull() for name in columns])


@dataclass(frozen=True)
class Upsert:
    """What a delivery changes in one stored table."""

    rows: DataFrame  # contents of the files to write
    kept: list[str]  # stored folders and files that stay in use
    added: int
    updated: int


def upsert(spark: SparkSession, stored: list[str], rows: DataFrame, natural: Sequence[str], key: str,
           surrogates: Sequence[str] = ()) -> Upsert:
    """Compare ``rows`` with the table in the folders and files ``stored``.

    Rows whose ``natural`` key is new get a ``key`` above the stored ones; a stored row keeps its key, also if
    other columns change.  Stored rows that ``rows`` lacks stay.  ``updated`` counts rows in which a
    column outside ``surrogates`` differs, NULL being equal to NULL.  ``rows`` must hold each natural key once.
    """
    ensure_checkpoint_dir(spark)
    old = spark.read.parquet(*stored)
    columns = old.columns
    compared = [name for name in columns if name != key]
    plain = [name for name in compared if name not in surrogates]
    known = old.select(*natural, key, row_digest(compared).alias("_all"),
                       *([] if plain == compared else [row_digest(plain).alias("_plain")]),
                       F.col("_metadata.file_name").alias("_file"))
    changes = (rows.select(*compared).join(known, list(natural), "left")
               .where(F.col("_file").isNull() | (F.col("_all") != row_digest(compared)))
               .withColumn("_updated", F.col("_file").isNotNull() & (F.col("_all" if plain == compared else "_plain") != row_digest(plain)))
               .drop("_all", "_plain").checkpoint())
    count = changes.agg(F.count_if(F.col("_file").isNull()).alias("added"), F.count_if("_updated").alias("updated")).first()
    # Names of files, not rows.
    names = {row["_file"] for row in changes.where("_file is not null").select("_file").distinct().collect()}
    kept, touched = divide(spark, stored, names)

    fresh = changes.where("_file is null").drop(key)
    if count.added:
        top = old.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).first()[0]
        fresh = assign_keys(fresh, natural, key, start=top)
        written = fresh.select(*columns)
    else:
        written = old.limit(0)
    if touched:
        outdated = changes.where("_file is not null")
        written = (written.unionByName(outdated.select(*columns)).unionByName(
            spark.read.schema(old.schema).parquet(*touched).join(outdated.select(key), key, "left_anti")))
    return Upsert(written, kept, count.added, count.updated)


def divide(spark: SparkSession, stored: list[str], names: set[str]) -> tuple[list[str], list[str]]:
    """What stays of the stored folders and files, and the files with one of the given names, which are unique.

    A folder that holds such a file is replaced by its other files.
    """
    kept, taken = [], []
    for path in stored:
        files = sorted(map(unquote, spark.read.parquet(path).inputFiles())) if names else []
        found = [file for file in files if file.rsplit("/", 1)[-1] in names]
        kept += [file for file in files if file not in found] if found else [path]
        taken += found
    return kept, taken
