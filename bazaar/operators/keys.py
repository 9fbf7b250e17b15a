"""Surrogate keys, global positions and top fractions without a single-task step.

Keys
    ``assign_keys`` numbers rows 1..n.  Each row falls in one of a fixed number
    of hash buckets of its natural key; rows are numbered within their bucket in
    natural-key order and the bucket's offset (rows in lower buckets) is added.
    The numbering depends only on the rows, never on partitioning, so a rerun
    gives the same keys.  The per-bucket counts form a table of at most
    ``KEY_BUCKETS`` rows, the only part computed in one task.  Rows that
    ``deal_by`` has already dealt out by bucket are numbered without a shuffle.

Positions
    ``global_positions`` gives each row its 1-based position in a total sort
    order.  The rows are range-partitioned and sorted by Spark, checkpointed so
    the partition boundaries are fixed, and each row's position is its partition's
    offset plus its index inside the partition.  ``top_fraction`` keeps the first
    ``ceil(n / tiles)`` positions, which is tile 1 of ``ntile(tiles)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.settings import ensure_checkpoint_dir

# Number of hash buckets used to number rows.  Bounds the offsets table.
KEY_BUCKETS = 1 << 16
# Column with the bucket by which rows were dealt out.
BUCKET = "_kb"
DIGEST = ["_first", "_second"]


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def deal_by(df: DataFrame, *columns: str) -> DataFrame:
    """Add the bucket of ``columns`` and shuffle the rows by it.

    Groupings and numberings that include ``BUCKET`` then find their rows together and shuffle nothing again.
    """
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*columns), F.lit(KEY_BUCKETS))).repartition(BUCKET)


def bucket_of(df: DataFrame) -> list[str]:
    """``[BUCKET]`` if the rows were dealt out by bucket, to be kept in a selection."""
    return [BUCKET] if BUCKET in df.columns else []


def key_digest(*columns: str) -> list[Column]:
    """128 bits, the columns ``DIGEST``, that stand for a key of any length, so that comparing keys moves little data."""
    parts = [*columns, *[F.col(name).isNull() for name in columns]]  # hashes skip NULL
    return [F.xxhash64(*parts).alias(DIGEST[0]), F.xxhash64(F.lit(1), *parts).alias(DIGEST[1])]


def assign_keys(df: DataFrame, order_by, key_name: str, start: int = 0,
                buckets: int = KEY_BUCKETS) -> DataFrame:
    """Add ``key_name`` = start + 1 .. start + n; ``order_by`` must identify a row.

    Rows dealt out by ``deal_by`` are numbered in their buckets.
    """
    order_cols = _cols(order_by)
    bucketed = df if bucket_of(df) else df.withColumn(BUCKET, F.pmod(F.xxhash64(*order_cols), F.lit(buckets)))
    numbered = bucketed.withColumn(
        "_kr", F.row_number().over(Window.partitionBy(BUCKET).orderBy(*order_cols)))
    # A bucket's last number is its row count.  The second count is never larger; it names every column, so
    # both uses of the numbered rows need the same shuffle and Spark derives and shuffles the rows once.
    whole = F.call_function("count", *[F.col(f"`{name}`") for name in df.columns])
    counts = numbered.groupBy(BUCKET).agg(F.greatest(F.max("_kr"), whole).alias("_kn"))
    # At most `buckets` rows: a running total over them is a bounded one-task step.
    running = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(BUCKET, F.coalesce(F.sum("_kn").over(running), F.lit(0)).alias("_ko"))
    # Every bucket has an offset.  Spark drops a left join, and with it all numbering, where the key is not used.
    keyed = numbered.join(F.broadcast(offsets), BUCKET, "left")
    return keyed.withColumn(key_name, (F.lit(int(start)) + F.col("_ko") + F.col("_kr")).cast("bigint")) \
        .drop(BUCKET, "_kr", "_ko")


def append_keys(existing: DataFrame, incoming: DataFrame, natural_key, key_name: str,
                order_by=None) -> DataFrame:
    """Rows of ``incoming`` whose natural key is not yet in ``existing``, numbered
    from the current maximum key plus one; existing keys are never touched."""
    natural_key = list(natural_key)
    fresh = incoming.join(existing.select(*natural_key), natural_key, "left_anti")
    start = existing.agg(F.coalesce(F.max(key_name), F.lit(0)).cast("bigint")).first()[0]
    return assign_keys(fresh, order_by or natural_key, key_name, start=start)


def global_positions(df: DataFrame, order_by, position: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order_by``.

    ``order_by`` must be a total order (end with a unique column) for the
    positions to be repeatable.  Adds a column ``_total`` with the row count.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    indexed = ordered.select(
        "*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    counts = indexed.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted checkpoint: bounded by its partition count.
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = counts.select(
        "_p",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o"),
        F.sum("_n").over(everything).alias("_total"))
    local_index = F.col("_m") - F.shiftleft(F.col("_p").cast("bigint"), 33)
    return (indexed.join(F.broadcast(offsets), "_p")
            .withColumn(position, F.col("_o") + local_index + F.lit(1))
            .drop("_p", "_m", "_o"))


def top_fraction(df: DataFrame, order_by, tiles: int = 10) -> DataFrame:
    """Rows in tile 1 of ``ntile(tiles)`` over ``order_by``: the first ceil(n / tiles)."""
    positioned = global_positions(df, order_by, "_pos")
    keep = F.col("_pos") <= F.ceil(F.col("_total") / F.lit(tiles))
    return positioned.where(keep).drop("_pos", "_total")
