"""Outcome of every exit in small hand-built sequences (bound 10 s).

Case names are the person ids; events are ``status@seconds`` after
2024-01-01 00:00:00 UTC; ids are ten times the case number plus the
event's position.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seqwatch.operators import access

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

CASES = {
    "E01": ["2@0", "1@5"],
    "E02": ["2@0"],
    "E03": ["2@0", "1@15"],
    "E04": ["2@0", "1@10"],
    "E05": ["2@0", "0@3"],
    "E06": ["2@0", "0@3", "1@6"],
    "E07": ["2@0", "2@4", "1@8"],
    "E08": ["2@0", "2@4"],
    "E09": ["1@0", "0@2"],
    "E10": ["2@0", "1@2", "1@4"],
    "E11": ["2@0", "1@2", "2@20", "1@29"],
    "E12": ["2@0", "1@0"],
    "E13": ["1@0", "2@0"],
    "E14": ["2@0", "0@12"],
    "E15": ["2@90"],
    "E16": ["2@95"],
    "E17": ["0@100"],
}

STRICT = {
    "E01": ["matched"], "E02": ["timed_out"], "E03": ["timed_out"], "E04": ["timed_out"],
    "E05": ["interrupted"], "E06": ["interrupted"], "E07": ["interrupted", "matched"],
    "E08": ["interrupted", "timed_out"], "E09": [], "E10": ["matched"],
    "E11": ["matched", "matched"], "E12": ["matched"], "E13": ["timed_out"],
    "E14": ["timed_out"], "E15": ["timed_out"], "E16": ["pending"], "E17": [],
}
# Exits that the relaxed rule alerts on (deadline at or before the horizon, no entry in time).
RELAXED_ALERTS = {"E02", "E03", "E04", "E05", "E08", "E13", "E14", "E15"}


def swipe_rows():
    rows = []
    for case, events in CASES.items():
        n = int(case[1:])
        for pos, ev in enumerate(events):
            status, sec = ev.split("@")
            rows.append((n * 10 + pos, status, case, T0 + dt.timedelta(seconds=int(sec))))
    return rows


@pytest.fixture(scope="module")
def swipes(spark):
    return spark.createDataFrame(
        swipe_rows(), "id long, door_status string, employee_sys_no string, event_time timestamp"
    ).withColumn("door_id", F.lit(1)).withColumn("event_type", F.lit(1))


@pytest.mark.parametrize("slice_rows", [2_000_000, 1])
def test_strict_outcomes(swipes, slice_rows):
    out = access.exit_outcomes(swipes, 10, slice_rows=slice_rows).orderBy("id").collect()
    got = {}
    for r in out:
        got.setdefault(r.employee_sys_no, []).append(r.outcome)
    for case, expected in STRICT.items():
        assert got.get(case, []) == expected, case


@pytest.mark.parametrize("slice_rows", [2_000_000, 1])
def test_relaxed_alerts(swipes, slice_rows):
    out = access.overdue_returns(swipes, 10, slice_rows=slice_rows).collect()
    assert {r.employee_sys_no for r in out} == RELAXED_ALERTS
    # E08 alerts on both exits: nothing interrupts under the relaxed rule.
    assert sorted(r.id for r in out if r.employee_sys_no == "E08") == [80, 81]


def test_next_id_and_deadline(swipes):
    rows = {r.id: r for r in access.exit_outcomes(swipes, 10).collect()}
    assert rows[10].next["id"] == 11
    assert rows[10].deadline - rows[10].event_time == dt.timedelta(seconds=10)
    assert rows[160].outcome == "pending"


def test_input_order_and_key_independence(spark, swipes):
    shuffled = swipes.repartition(7, "id").orderBy(F.rand(3))
    a = {(r.id, r.outcome) for r in access.exit_outcomes(swipes, 10).collect()}
    b = {(r.id, r.outcome) for r in access.exit_outcomes(shuffled, 10).collect()}
    assert a == b
    alone = swipes.filter(F.col("employee_sys_no") == "E07")
    c = {(r.id, r.outcome) for r in access.exit_outcomes(alone, 10, F.lit(T0 + dt.timedelta(seconds=100))).collect()}
    assert c == {(70, "interrupted"), (71, "matched")}


def test_strict_alerts_are_relaxed_alerts(swipes):
    strict = {r.id for r in access.exit_outcomes(swipes, 10).filter("outcome = 'timed_out'").collect()}
    relaxed = {r.id for r in access.overdue_returns(swipes, 10).collect()}
    assert strict <= relaxed
