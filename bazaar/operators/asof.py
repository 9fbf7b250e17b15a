"""As-of join: each event meets the version of its key that was valid on its day.

Events are first reduced to the different days of each key.  These days and the starts
of the versions are put in time order, and the last version is carried forward.  So
a window holds at most one row per day and version of a key, however many events it has, and no
event is ever paired with several versions.  The events are then joined by key and day,
which lets Spark split a key that holds a large share of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(events: DataFrame, versions: DataFrame, key: str, day: str, columns: Sequence[str],
               start: str = "effective_start_date", version: str = "version") -> DataFrame:
    """``events`` with ``columns`` of the version valid on ``day``.

    A version is valid from the day ``start`` until the next one starts; of several that start on one day the
    last counts, and the first version also covers all earlier days.  Every event of a known key gets exactly one version; events
    of other keys, or without a day, are left out.
    """
    starts = versions.select(key, F.col(start).alias(day), F.struct(F.col(version).alias("_order"), *columns).alias("_version"))
    days = events.select(key, day).distinct()
    timeline = Window.partitionBy(key).orderBy(F.col(day), F.col("_version").isNull(), F.col("_version"))
    whole = timeline.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = F.coalesce(F.last("_version", ignorenulls=True).over(so_far), F.first("_version", ignorenulls=True).over(whole))
    found = (starts.unionByName(days, allowMissingColumns=True).withColumn("_valid", valid)
             .where(F.col("_version").isNull() & F.col("_valid").isNotNull())
             .select(key, day, *[F.col("_valid")[name].alias(name) for name in columns]))
    return events.join(found, [key, day])
