"""Report jobs against plain-Python computations of their rules."""

import pyarrow.parquet as pq

from seqwatch.plans import swipes as sw
from tests.test_streams import history_rows, overdue, strict


def test_door_alert_rates_and_time_outside(spark, sample):
    rows = history_rows(sample)
    doors = {r["id"]: r["door_id"] for r in pq.read_table(f"{sample}/swipe_history.parquet").to_pylist()}
    h = max(r["t"] for r in rows)
    out = strict(rows, lambda r: (r["t"], r["id"]), h)
    relaxed = overdue(rows, lambda r: (r["t"], r["id"]), h)
    expect = {}
    for k, (o, _, _) in out.items():
        t = next(r["t"] for r in rows if r["id"] == k)
        key = (doors[k], t.date())
        e = expect.setdefault(key, [0, 0, 0])
        e[0] += 1
        e[1] += o == "timed_out"
        e[2] += k in relaxed
    got = {(r.door_id, r.day): [r.exits, r.strict_alerts, r.relaxed_alerts]
           for r in sw.door_alert_rates(spark, sample).collect()}
    assert got == expect

    by = {}
    for r in rows:
        by.setdefault(r["emp"], []).append(r)
    trips = {}
    for emp, seq in by.items():
        seq.sort(key=lambda r: (r["t"], r["id"]))
        left = None
        for e in seq:
            if e["status"] == "2":
                left = left or e["t"]
            elif e["status"] == "1" and left:
                trips.setdefault((emp, left.date()), []).append(int((e["t"] - left).total_seconds()))
                left = None
    expect2 = {k: (len(v), sum(v), max(v)) for k, v in trips.items()}
    got2 = {(r.employee_sys_no, r.day): (r.trips, r.outside_seconds, r.longest_seconds)
            for r in sw.time_outside_daily(spark, sample).collect()}
    assert got2 == expect2
