"""Placement of rows on shards through a lookup table that barely changes with the shards.

The table has a prime number of slots.  Every shard has its own order of
preference over all slots, a permutation given by an offset and a step; shards
take turns claiming their next free slot until none is left.  So shards get
equally many slots, and adding or removing a shard moves few others.  A row's key is hashed to a
slot, and the table, whose size is fixed, is broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Index of the shard that owns each slot.  ``slots`` must be prime."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards need different names, one at least and no more than there are slots")
    if slots < 2 or any(slots % divisor == 0 for divisor in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    preferences = []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        offset, step = int.from_bytes(digest[:8], "big"), int.from_bytes(digest[8:], "big")
        preferences.append([offset % slots, step % (slots - 1) + 1])
    owners, free = [-1] * slots, slots
    while True:
        for shard, preference in enumerate(preferences):
            slot, step = preference
            while owners[slot] >= 0:
                slot = (slot + step) % slots
            owners[slot], preference[0] = shard, (slot + step) % slots
            free -= 1
            if not free:
                return owners


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as ``slot, shard``."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.array(*[F.lit(name) for name in shards])
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard")))


def assign_shards(rows: DataFrame, key: str, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row (replacing columns of these names).

    Equal keys share a shard, so choose a key that no large part of the rows
    shares.  Rows with a NULL key have nothing to be found by and are spread by their other columns.
    """
    others = [name for name in rows.columns if name not in (key, "slot", "shard")]
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*others) if others else F.lit(0)).otherwise(F.xxhash64(key))
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(slot_table(rows.sparkSession, shards, slots)), "slot").select(
        *[name for name in rows.columns if name not in ("slot", "shard")], "slot", "shard")
