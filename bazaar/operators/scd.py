"""Type 2 slowly changing dimensions as one set-based merge.

A history table holds versions: ``key, version, <attributes>,
effective_start_date, effective_end_date, is_current`` (plus ``source_seq``,
the change that opened a version).  A change table holds ``key, <some
attributes>, seq, <effective date>``.  Each change, per key in ``seq`` order:

* is **rejected** when its key is NULL or its effective date is before the
  start of the key's current version;
* is **new** when the key has no version yet: it opens version 1 on its date;
* is **unchanged** when its tracked columns equal the current version's
  (NULL equal to NULL unless ``null_safe=False``): nothing happens;
* otherwise is **changed**: the current version ends on the change's date and
  a new version opens that day with the change's values; attributes the change
  table lacks are carried forward from the version it replaces.

Every change gets an outcome, in whatever order it arrives.  ``seq`` orders the
changes of one delivery; to run a delivery again safely, pass the outcomes that
are already stored for it as ``applied``.

What a change does depends on the changes accepted before it, so each key's changes are
judged in order.  They are sorted over all partitions, which also splits a key with very many changes.
A partition that starts in the middle of a key needs the version that is current by then.
It is first taken from the partition before, judged as if nothing came before it; where that turns out
different, the partition is judged again.  A version soon depends on its own partition's changes alone, so this
ends after a round or two, and at worst after as many rounds as a key has partitions.  Keys the change table does not touch pass through.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from bazaar.settings import ensure_checkpoint_dir

HISTORY_COLUMNS = ("version", "effective_start_date", "effective_end_date", "is_current", "source_seq")


def scd2_init(df: DataFrame, load_date: _dt.date) -> DataFrame:
    """Make a dimension versioned: every row opens as the current version on ``load_date``."""
    return df.withColumns({
        "effective_start_date": F.lit(load_date).cast("date"),
        "effective_end_date": F.lit(None).cast("date"),
        "is_current": F.lit(True),
    })


def scd2_history(df: DataFrame, load_date: _dt.date) -> DataFrame:
    """First history of a dimension: version 1 of every row, opened on ``load_date``."""
    return scd2_init(df, load_date).withColumns({
        "version": F.lit(1), "source_seq": F.lit(None).cast("bigint")})


def scd2_current(history: DataFrame) -> DataFrame:
    """The current version of each key."""
    return history.where(F.col("is_current"))


def scd2_as_of(history: DataFrame, key: str, as_of: _dt.date) -> DataFrame:
    """Each key's version valid on ``as_of``; when several qualify the latest wins.

    A version is valid on ``[effective_start_date, effective_end_date)``, so the
    empty interval of two changes on one day never qualifies.
    """
    day = F.lit(as_of).cast("date")
    valid = history.where((F.col("effective_start_date") <= day) &
                          (F.col("effective_end_date").isNull() | (day < F.col("effective_end_date"))))
    latest = valid.groupBy(key).agg(F.max("version").alias("version"))
    return valid.join(latest, [key, "version"], "left_semi")


@dataclass
class MergeResult:
    history: DataFrame   # the complete new history table
    outcomes: DataFrame  # one row per change: key, seq, outcome, reason, version after it


@dataclass(frozen=True)
class Current:
    """A key's current version while its changes are judged; ``opened`` counts versions, of the history or new."""

    key: object
    start: _dt.date | None = None
    values: str | None = None
    has_null: bool = False
    opened: int = 0

    def same_values(self, other: Current) -> bool:
        return (self.start, self.values, self.has_null) == (other.start, other.values, other.has_null)

    def judged(self, turn: int, start: _dt.date, base: int, values: str, has_null: bool,
               null_safe: bool) -> tuple[str, Current]:
        """Outcome of the next row, and the version current after it."""
        if turn == 0:
            return "state", Current(self.key, start, values, has_null, base)
        following = Current(self.key, start, values, has_null, self.opened + 1)
        if self.values is None:
            return "new", following
        if start is not None and self.start is not None and start < self.start:
            return "rejected", self
        if values == self.values and (null_safe or not (has_null or self.has_null)):
            return "unchanged", self
        return "changed", following


def _judge(batches: Iterator[pa.RecordBatch], carried: dict[int, Current], null_safe: bool,
           last_only: bool) -> Iterator[pa.RecordBatch]:
    """Rows with their outcome and version, or only the version current at the end of each partition."""
    current, part = None, None
    for batch in batches:
        outcomes, versions = [], []
        for part, key, *row in zip(*[batch.column(name).to_pylist() for name in JUDGED]):
            if current is None:
                current = carried.get(part, Current(key))
            if key != current.key:
                current = Current(key)
            outcome, current = current.judged(*row, null_safe)
            outcomes.append(outcome)
            versions.append(current.opened)
        if not last_only:
            columns = [*batch.columns, pa.array(outcomes, pa.string()), pa.array(versions, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "outcome", "version"])
    if last_only and current:
        yield pa.RecordBatch.from_pylist([{"part": part, "start": current.start, "fp": current.values,
                                           "has_null": current.has_null, "opened": current.opened}], LAST_SCHEMA)


JUDGED = ("part", "k", "turn", "dt", "base", "fp", "has_null")
LAST_SCHEMA = pa.schema([("part", pa.int32()), ("start", pa.date32()), ("fp", pa.string()), ("has_null", pa.bool_()),
                         ("opened", pa.int32())])


def _carried_versions(ordered: DataFrame, null_safe: bool) -> dict[int, Current]:
    """The version current at the start of every partition that begins in the middle of a key.

    The driver holds one row per partition.
    """
    bounds = ordered.groupBy("part").agg(F.min("k").alias("first"), F.max("k").alias("last")).orderBy("part").collect()
    before = {here.part: there for there, here in zip(bounds, bounds[1:]) if there["last"] == here["first"]}
    if not before:
        return {}
    split = ordered.where(F.col("k").isin(list({there["last"] for there in before.values()}))).select(*JUDGED)
    carried: dict[int, Current] = {}
    while True:
        ends = {row.part: row for row in split.mapInArrow(
            lambda rows: _judge(rows, carried, null_safe, True),
            "part int, start date, fp string, has_null boolean, opened int").collect()}
        found: dict[int, Current] = {}
        for part, there in before.items():
            end, opened = ends[there.part], ends[there.part].opened
            if there.part in found and there["first"] == there["last"]:
                # This partition counted on from what it was given, which may not be the true number yet.
                given = carried[there.part].opened if there.part in carried else 0
                opened += found[there.part].opened - given
            found[part] = Current(there["last"], end.start, end.fp, end.has_null, opened)
        settled = all(part in carried and carried[part].same_values(one) for part, one in found.items())
        if settled:
            return found
        carried = found


def scd2_merge(history: DataFrame, changes: DataFrame, key: str, tracked: Sequence[str],
               seq: str = "seq", effective: str = "effective_date", null_safe: bool = True,
               applied: DataFrame | None = None) -> MergeResult:
    """Apply ``changes`` to ``history`` (see the module documentation)."""
    attributes = [c for c in history.columns if c not in (key, *HISTORY_COLUMNS)]
    # Tracked values as one exact text (NULL kept as null) and whether any is NULL.
    fingerprint = F.to_json(F.struct(*[F.col(c) for c in tracked]), {"ignoreNullFields": "false"})
    has_null = F.greatest(*[F.col(c).isNull() for c in tracked], F.lit(False))

    changes = changes.distinct()  # rows equal in seq are copies
    if applied is not None:
        changes = changes.join(applied.select(seq).distinct(), seq, "left_anti")
    without_key = changes.where(F.col(key).isNull()).select(
        F.col(key), F.col(seq).cast("bigint").alias(seq), F.lit("rejected").alias("outcome"),
        F.lit("null_key").alias("reason"), F.lit(None).cast("int").alias("version"))
    changes = changes.where(F.col(key).isNotNull())
    touched = changes.select(key)

    state = (history.where(F.col("is_current")).join(touched, key, "left_semi")
             .select(F.col(key).alias("k"), F.lit(0).alias("turn"), F.lit(0).cast("bigint").alias("ord"),
                     F.col("effective_start_date").alias("dt"), F.col("version").alias("base"), "source_seq",
                     fingerprint.alias("fp"), has_null.alias("has_null"), *attributes))
    events = changes.select(
        F.col(key).alias("k"), F.lit(1).alias("turn"), F.col(seq).cast("bigint").alias("ord"),
        F.col(effective).cast("date").alias("dt"), F.lit(None).cast("int").alias("base"),
        F.col(seq).cast("bigint").alias("source_seq"), fingerprint.alias("fp"), has_null.alias("has_null"),
        *[c for c in attributes if c in changes.columns])
    ensure_checkpoint_dir(history.sparkSession)
    ordered = (state.unionByName(events, allowMissingColumns=True).orderBy("k", "turn", "ord").checkpoint()
               .withColumn("part", F.spark_partition_id()))
    carried = _carried_versions(ordered, null_safe)
    schema = StructType([*ordered.schema, StructField("outcome", StringType()), StructField("version", IntegerType())])
    judged = ordered.mapInArrow(lambda rows: _judge(rows, carried, null_safe, False), schema).checkpoint()

    versions = judged.where(F.col("outcome").isin("state", "new", "changed"))
    # A version ends when the next one starts.
    ends = versions.select("k", (F.col("version") - 1).alias("version"), F.col("dt").alias("effective_end_date"))
    versions = (versions.join(ends, ["k", "version"], "left").withColumnRenamed("dt", "effective_start_date")
                .withColumn("is_current", F.col("effective_end_date").isNull()))
    lacking = [c for c in attributes if c not in changes.columns]
    if lacking:
        versions = versions.drop(*lacking).join(
            history.where("is_current").select(F.col(key).alias("k"), *lacking), "k", "left")
    versions = versions.withColumnRenamed("k", key)
    kept = history.join(touched, key, "left_anti").unionByName(
        history.where(~F.col("is_current")).join(touched, key, "left_semi"))
    columns = history.columns
    outcomes = judged.where("turn = 1").select(
        F.col("k").alias(key), F.col("ord").alias(seq), "outcome",
        F.when(F.col("outcome") == "rejected", "before_current_start").alias("reason"), "version")
    return MergeResult(kept.select(*columns).unionByName(versions.select(*columns)), outcomes.unionByName(without_key))
