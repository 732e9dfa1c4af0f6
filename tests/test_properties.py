"""Generated swipe sequences: matching equals the plain-Python rules.

Sequences include ties at one second, null and unknown statuses, and keys
that differ only by case or spaces.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seqwatch.operators import access
from tests.test_streams import overdue, strict

T0 = dt.datetime(2025, 3, 3)
KEYS = ["E1", "e1", " E1", "E2", "V9"]
STATUS = st.sampled_from(["1", "2", "0", None, "2 ", "x"])

swipe = st.tuples(st.sampled_from(KEYS), STATUS, st.integers(min_value=0, max_value=40))
batches = st.lists(swipe, min_size=1, max_size=120)


def frame(spark, events):
    rows = [(i, s, k, T0 + dt.timedelta(seconds=t)) for i, (k, s, t) in enumerate(events)]
    df = spark.createDataFrame(
        rows, "id long, door_status string, employee_sys_no string, event_time timestamp"
    )
    py = [{"key": i, "id": i, "emp": k, "status": s, "t": T0 + dt.timedelta(seconds=t)}
          for i, (k, s, t) in enumerate(events)]
    return df, py


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=batches, within=st.sampled_from([3, 10]), slice_rows=st.sampled_from([1, 4, 2_000_000]))
def test_strict_and_relaxed(spark, events, within, slice_rows):
    df, py = frame(spark, events)
    h = max(r["t"] for r in py)
    def order(r):
        return (r["t"], r["id"])

    expected = {k: o for k, (o, _, _) in strict(py, order, h, dt.timedelta(seconds=within)).items()}
    got = {r.id: r.outcome for r in access.exit_outcomes(
        df, within, fields=["id", "door_status"], slice_rows=slice_rows).collect()}
    assert got == expected
    relaxed = overdue(py, order, h, dt.timedelta(seconds=within))
    got_relaxed = {r.id for r in access.overdue_returns(df, within, slice_rows=slice_rows).collect()}
    assert got_relaxed == relaxed
    assert {k for k, o in got.items() if o == "timed_out"} <= got_relaxed
