"""Runs, escalations, past door names, lost ids and schema drift against plain-Python replays."""

import datetime as dt
import json
import math
import random
import re
from collections import defaultdict

import pytest

from seqwatch.operators.as_of import with_version
from seqwatch.plans import audits, changelog, swipes
from tests.helpers import norm, rows_of
from tests.test_changelog_bruteforce import is_obj

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(params=["sample", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _by_person(spark, base):
    found = defaultdict(list)
    for r in spark.read.parquet(f"{base}/swipe_history.parquet").collect():
        if r.employee_sys_no is not None and r.event_date is not None:
            found[r.employee_sys_no].append((norm(r.event_date), r.id, r.door_status))
    return {k: sorted(v, key=lambda s: s[:2]) for k, v in found.items()}


def _expected_runs(persons):
    found = []
    for person, rows in persons.items():
        run = []
        for at, id_, status in rows:
            if status == "2":
                run.append((at, id_))
                continue
            if status == "1" and len(run) >= 3:
                found.append((person, run[0][1], run[-1][1], len(run), run[0][0], run[-1][0], id_, at))
            run = []
    return sorted(found, key=repr)


def test_exit_runs(spark, base):
    assert rows_of(audits.exit_runs(spark, base)) == _expected_runs(_by_person(spark, base))


def _escalated(alerts):
    """Alerts as (person, time, id, deadline)."""
    persons, found = defaultdict(list), []
    for person, *alert in alerts:
        persons[person].append(alert)
    for person, rows in persons.items():
        rows, i = sorted(rows), 0
        while i + 2 < len(rows):
            a, b, c = rows[i : i + 3]
            if c[0] - a[0] < dt.timedelta(days=7):
                found.append((person, a[1], b[1], c[1], a[0], c[2]))
                i += 3
            else:
                i += 1
    return sorted(found, key=repr)


def test_alert_escalations(spark, base):
    alerts = [(r.employee_sys_no, norm(r.event_time), r.id, norm(r.deadline)) for r in swipes.exit_timeouts(spark, base).collect()]
    assert rows_of(audits.alert_escalations(spark, base)) == _escalated(alerts)


@pytest.mark.parametrize("slice_rows", [1, 7])
def test_sliced_persons(spark, slice_rows):
    """Runs and escalations that cross the slices of a hot key."""
    rng = random.Random(slice_rows)
    rows = [
        (i, rng.choice("AAB"), rng.choice(["2", "2", "2", "1", None]), START + dt.timedelta(hours=rng.choice([0, 0, 5, 30]) + i * 9))
        for i in range(400)
    ]
    table = spark.createDataFrame(rows, "id long, employee_sys_no string, door_status string, event_time timestamp")
    persons = defaultdict(list)
    for i, person, status, at in sorted(rows, key=lambda r: (r[3], r[0])):
        persons[person].append((norm(at), i, status))
    assert rows_of(audits.runs_of_exits(table, slice_rows=slice_rows)) == _expected_runs(persons)
    alerts = table.selectExpr("id", "employee_sys_no", "event_time", "event_time as deadline")
    expected = _escalated([(p, norm(at), i, norm(at)) for i, p, _, at in rows])
    assert expected and rows_of(audits.escalations(alerts, slice_rows)) == expected


def test_alerts_with_past_doors(spark, base):
    names = defaultdict(list)
    changes = changelog.changes(spark.read.parquet(f"{base}/change_log.parquet"), "mj_door", ["INSERT", "UPDATE"], "door_id", ["kafka_ts"])
    for r in changes.collect():
        names[r.door_id].append((norm(r.kafka_ts), r.log_offset, r.row_index, r.image.get("door_name")))
    doors = {r.door_id: r.door_name for r in spark.read.parquet(f"{base}/doors.parquet").collect()}
    found = audits.alerts_with_past_doors(spark, base).collect()
    for r in found:
        past = sorted((n for n in names[r.door_id] if n[0] <= norm(r.event_time)), key=lambda n: n[:3])
        expected = (past[-1][3], past[-1][0]) if past else (doors.get(r.door_id), None)
        assert (r.door_name, norm(r.named_since)) == expected
    alerts = changelog.history_and_log_timeouts(spark, base)
    assert rows_of(alerts) == sorted((tuple(norm(x) for x in r[:5]) for r in found), key=repr)


@pytest.mark.parametrize("slice_rows", [2, 2_000_000])
def test_versions_of_a_moment(spark, slice_rows):
    at = lambda s: START + dt.timedelta(seconds=s)
    versions = spark.createDataFrame([(1, at(10), 5, "a"), (1, at(10), 6, None), (1, at(10), 6, None), (1, at(20), 2, "c"), (None, at(0), 1, "x")],
                                     "door int, since timestamp, n long, label string")
    rows = spark.createDataFrame([(1, at(9), "r0"), (1, at(10), "r1"), (1, at(19), "r2"), (1, at(20), "r3"), (1, at(99), "r4"),
                                  (2, at(99), "r5"), (None, at(99), "r6"), (1, None, "r7")], "door int, t timestamp, label string")
    found = {r.label: r.version and (r.version.n, r.version.label) for r in
             with_version(rows, versions, "door", "t", "since", ["n"], slice_rows=slice_rows).collect()}
    assert found == {"r0": None, "r1": (6, None), "r2": (6, None), "r3": (2, "c"), "r4": (2, "c"), "r5": None, "r6": None, "r7": None}


def test_lost_swipe_ranges(spark, base):
    mirror = {r.id: norm(r.event_date) for r in changelog.swipe_table_mirror(spark, base).collect()}
    changes = changelog.changes(spark.read.parquet(f"{base}/change_log.parquet"), "mj_event_report", changelog.MIRRORED_OPS, "id")
    known = {r.id for r in changes.select("id").collect()} | {r.id for r in spark.read.parquet(f"{base}/swipe_history.parquet").collect()}
    known = sorted(known)
    expected = [(a + 1, b - 1, b - a - 1, mirror.get(a), mirror.get(b)) for a, b in zip(known, known[1:]) if b > a + 1]
    assert rows_of(audits.lost_swipe_ranges(spark, base)) == sorted(expected, key=repr)


def test_gaps_across_blocks(spark):
    ids = [-9, -8, 0, 1, 5, 64, 65, 300]
    known = spark.createDataFrame([(i, START) for i in ids], "id long, at timestamp")
    found = sorted((r.first_id, r.last_id, r.n) for r in audits.missing_ranges(known, block=8).collect())
    assert found == [(a + 1, b - 1, b - a - 1) for a, b in zip(ids, ids[1:]) if b > a + 1]


def _json_type(v):
    if isinstance(v, bool):
        return "boolean"
    return {type(None): "null", str: "string", int: "number", float: "number"}.get(type(v)) or ("object" if is_obj(v) and v != [] else "array")


def test_message_schema_report(spark, base):
    found = {}
    for r in {r.log_offset: r for r in spark.read.parquet(f"{base}/change_log.parquet").collect()}.values():
        try:
            message = json.loads(r.value or "", object_pairs_hook=lambda pairs: [tuple(p) for p in pairs])
        except ValueError:
            continue
        if not is_obj(message) or not r.value.strip().startswith("{"):
            continue
        fields = dict(message)
        data = fields.get("data")
        rows = [e for e in data if _json_type(e) == "object"] if _json_type(data) == "array" else []
        for level, obj in [("message", message), *(("row", e) for e in rows)]:
            for at, (key, value) in enumerate(obj):
                group = norm(r.kafka_ts).date(), fields.get("table"), level, key, _json_type(value)
                n, low, high = found.get(group, (0, at, at))
                found[group] = n + 1, min(low, at), max(high, at)
    assert rows_of(audits.message_schema_report(spark, base)) == sorted((k + v for k, v in found.items()), key=repr)


def test_gone_home_split(spark, base):
    persons, expected = _by_person(spark, base), {}
    for r in swipes.overdue_returns(spark, base).collect():
        later = [at for at, id_, status in persons[r.employee_sys_no] if status == "1" and (at, id_) > (norm(r.event_time), r.id)]
        expected[r.id] = int((later[0] - norm(r.event_time)).total_seconds()) if later else None
    found = audits.gone_home_split(spark, base).collect()
    assert {r.id: r.gap_seconds for r in found} == expected
    gaps = sorted(g for g in expected.values() if g is not None)

    def deviation(cut):
        total = 0
        for group in ([math.log(g) for g in gaps if g <= cut], [math.log(g) for g in gaps if g > cut]):
            total += sum((x - sum(group) / len(group)) ** 2 for x in group)
        return total

    [cut] = {r.cut_seconds for r in found}
    least = min(deviation(g) for g in sorted(set(gaps))[:-1])
    assert deviation(cut) <= least * (1 + 1e-9)
    kinds = {r.id: r.kind for r in found}
    assert kinds == {i: "not_back" if g is None else "late" if g <= cut else "gone_home" for i, g in expected.items()}


def test_schema_report_takes_more_tasks_for_more_messages(spark, sample, monkeypatch, capsys):
    messages = spark.read.parquet(f"{sample}/change_log.parquet").count()
    monkeypatch.setattr(audits, "MESSAGES_PER_TASK", 50)
    audits.message_schema_report(spark, sample).explain()
    tasks = -(-messages // 50)
    assert re.search(rf"hashpartitioning\(log_offset#\d+L, nth#\d+, {tasks}\)", capsys.readouterr().out)
