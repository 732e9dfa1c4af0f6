"""Headcounts and absence hours against plain-Python versions of their rules."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from seqwatch.plans import presence
from tests.helpers import rows_of
from tests.test_streams import history_rows, strict

HOUR = dt.timedelta(hours=1)


def full_hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


@pytest.fixture(scope="module", params=["sample", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_absence_hours(spark, base):
    rows = history_rows(base)
    exits = {r["key"]: r for r in rows}
    expected = []
    for key, (outcome, entry, deadline) in strict(rows, lambda r: (r["t"], r["id"]), max(r["t"] for r in rows)).items():
        if outcome not in ("matched", "timed_out"):
            continue
        start, end = exits[key]["t"], entry["t"] if outcome == "matched" else deadline
        hour = full_hour(start)
        while hour < end:
            seconds = (min(end, hour + HOUR) - max(start, hour)).total_seconds()
            if seconds > 0:
                expected.append((key, hour, outcome, exits[key]["emp"], seconds))
            hour += HOUR
    assert rows_of(presence.absence_hours(spark, base)) == sorted(expected, key=repr)


def test_hourly_headcount(spark, base):
    rows = sorted(history_rows(base), key=lambda r: (r["t"], r["id"]))
    door = {r["id"]: r["door_id"] for r in pq.read_table(f"{base}/swipe_history.parquet").to_pylist()}
    site = {r["door_id"]: r["site_code"] for r in pq.read_table(f"{base}/doors.parquet").to_pylist()}
    inside, expected, at = {}, [], 0
    hour = full_hour(rows[0]["t"] - dt.timedelta(microseconds=1)) + HOUR
    while hour <= rows[-1]["t"]:
        while at < len(rows) and rows[at]["t"] <= hour:
            r = rows[at]
            if r["status"] == "1":
                inside[r["emp"]] = site.get(door[r["id"]])
            elif r["status"] == "2":
                inside.pop(r["emp"], None)
            at += 1
        expected += [(hour, code, n) for code, n in Counter(inside.values()).items()]
        hour += HOUR
    assert rows_of(presence.hourly_headcount(spark, base)) == sorted(expected, key=repr)
