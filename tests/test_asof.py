"""The as-of join against a plain search for the version valid on a day."""

import datetime as dt
import random

from bazaar.operators.asof import as_of_join


def test_every_event_gets_the_version_of_its_day(spark):
    rng = random.Random(6)
    first = dt.date(2023, 1, 1)
    starts = {f"k{n}": sorted(first + dt.timedelta(rng.randrange(60)) for _ in range(rng.randint(1, 6))) for n in range(20)}
    versions = [(key, number, day, f"{key} v{number}") for key, days in starts.items() for number, day in enumerate(days, 1)]
    events = [(n, "k0" if n % 3 == 0 else f"k{rng.randrange(22)}", first + dt.timedelta(rng.randrange(-5, 70)))
              for n in range(3000)] + [(5000, "k0", None), (5001, None, first)]

    def plain(key, day):
        earlier = [number for number, start in enumerate(starts[key], 1) if start <= day]
        return f"{key} v{max(earlier, default=1)}"

    found = as_of_join(spark.createDataFrame(events, "id int, k string, day date"),
                       spark.createDataFrame(versions, "k string, version int, effective_start_date date, name string"),
                       "k", "day", ["name"]).collect()
    assert {r.id: r.name for r in found} == {n: plain(key, day) for n, key, day in events if key in starts and day}
    assert len(found) == len({r.id for r in found})
