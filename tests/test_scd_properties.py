"""Randomised histories: the merge always equals the sequential model."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_scd import run_merge, sequential

VALUES = st.sampled_from(["A", "B", None])
change = st.tuples(st.sampled_from(["k1", "k2", "k3"]), VALUES, st.integers(0, 6))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes=st.lists(change, min_size=1, max_size=12), null_safe=st.booleans(),
       start_values=st.lists(VALUES, min_size=2, max_size=2))
def test_merge_equals_sequential_model(spark, changes, null_safe, start_values):
    # k1 and k2 exist at the start; k3 is new.  Dates around the start day
    # give late, same-day and rejected changes.
    start = [dict(k="k1", city=start_values[0], state="X", uid="u"),
             dict(k="k2", city=start_values[1], state="X", uid="u")]
    base = dt.date(2021, 8, 30)
    rows = [dict(k=k, city=v, state="X", uid=f"u{i}", seq=i, eff=base + dt.timedelta(days=d))
            for i, (k, v, d) in enumerate(changes)]
    got_rows, got_outcomes, _ = run_merge(spark, start, rows, ["city", "state"], ["city", "state", "uid"],
                                          null_safe)
    want_rows, want_outcomes = sequential(start, rows, ["city", "state"], ["city", "state", "uid"], null_safe)
    assert got_rows == want_rows
    assert got_outcomes == want_outcomes
