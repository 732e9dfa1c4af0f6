"""Remaining jobs against plain-Python versions of their rules, and their laws."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seqwatch.plans import changelog, outputs, swipes
from tests.helpers import norm, rows_of
from tests.test_changelog_bruteforce import decode_message, text, to_int, to_time
from tests.test_streams import history_rows, overdue, strict


def ids(df, col="id"):
    return sorted(r[col] for r in df.select(col).collect())


@pytest.fixture(scope="module", params=["sample", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def deduped_log(base):
    seen = {}
    for r in pq.read_table(f"{base}/change_log.parquet").to_pylist():
        seen.setdefault(r["log_offset"], r)
    return [seen[k] for k in sorted(seen)]


def test_cdc_headers(spark, base):
    expected = []
    for r in deduped_log(base):
        state, n, head, _ = decode_message(r["value"])
        parsed = state != "malformed_json"
        h = head or {}
        expected.append((r["log_offset"], norm(r["kafka_ts"]), parsed, h.get("database"), h.get("table"),
                         h.get("type"), h.get("isDdl"), n))
    assert rows_of(changelog.cdc_headers(spark, base)) == sorted(expected, key=repr)


def test_cdc_flatten_split(spark, base):
    expected = []
    for r in deduped_log(base):
        state, _, _, images = decode_message(r["value"])
        if state not in ("kept", "no_rows"):
            continue
        flat = "".join(("null" if v is None else v) + "," for _, _, vals in images for v in vals)
        fields = flat.split(",")
        pick = [fields[i] if i < len(fields) else None for i in (0, 1, 2, 3, 4, 9)]
        expected.append((r["log_offset"], flat, *pick))
    assert rows_of(changelog.cdc_flatten_split(spark, base)) == sorted(expected, key=repr)


def apply_changes(rows, log, table, ops, key, setter):
    for r in log:
        try:
            obj = json.loads(r["value"] or "")
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        head = {k: text(obj.get(k)) for k in ("isDdl", "table", "type")}
        if not (head["isDdl"] == "false" and head["table"] == table and head["type"] in ops):
            continue
        data = obj.get("data")
        if not isinstance(data, list):
            continue
        for img in data:
            if not isinstance(img, dict):
                continue
            k = to_int(text(img.get(key)))
            if k is None:
                continue
            setter(rows, head["type"], k, {a: text(b) for a, b in img.items()})


def test_swipe_table_mirror(spark, base):
    rows = {r["id"]: tuple(norm(r[c]) for c in changelog.SWIPE_COLUMNS)
            for r in pq.read_table(f"{base}/swipe_history.parquet").to_pylist()}

    def setter(rows, op, k, img):
        if op == "DELETE":
            rows.pop(k, None)
            return
        rows[k] = (k, to_int(img.get("door_id")), img.get("door_status"), to_int(img.get("event_type")),
                   img.get("employee_sys_no"), img.get("card_no"), img.get("reader_sn"),
                   img.get("verify_mode"), img.get("remark"), to_time(img.get("event_date")))

    apply_changes(rows, deduped_log(base), "mj_event_report", ("INSERT", "UPDATE", "DELETE"), "id", setter)
    assert rows_of(changelog.swipe_table_mirror(spark, base)) == sorted(rows.values(), key=repr)


def test_door_table_mirror(spark, base):
    rows = {r["door_id"]: [norm(r[c]) for c in ("door_id", "door_name", "site_code", "is_perimeter", "created_at")]
            for r in pq.read_table(f"{base}/doors.parquet").to_pylist()}

    def setter(rows, op, k, img):
        rows.setdefault(k, [k, None, None, None, None])[1] = img.get("door_name")

    apply_changes(rows, deduped_log(base), "mj_door", ("INSERT", "UPDATE"), "door_id", setter)
    assert rows_of(changelog.door_table_mirror(spark, base)) == sorted((tuple(v) for v in rows.values()), key=repr)


def test_three_step_and_persons_outside(spark, base):
    rows = history_rows(base)
    by = {}
    for r in rows:
        by.setdefault(r["emp"], []).append(r)
    chains, outside = [], {}
    h = max(r["t"] for r in rows)
    for emp, seq in by.items():
        seq.sort(key=lambda r: (r["t"], r["id"]))
        for i in range(len(seq) - 2):
            a, b, c = seq[i], seq[i + 1], seq[i + 2]
            if a["status"] == "1" and b["status"] == "2" and c["status"] == "1" and c["t"] < a["t"] + dt.timedelta(hours=4):
                chains.append((emp, a["id"], b["id"], c["id"]))
        moves = [r for r in seq if r["status"] in ("1", "2")]
        if moves and moves[-1]["status"] == "2":
            outside[emp] = (moves[-1]["id"], int((h - moves[-1]["t"]).total_seconds()))
    got = sorted((r.employee_sys_no, r.first_id, r.exit_id, r.return_id)
                 for r in swipes.three_step_sequence(spark, base).collect())
    assert got == sorted(chains)
    got2 = {r.employee_sys_no: (r.exit_id, r.outside_seconds) for r in swipes.persons_outside(spark, base).collect()}
    assert got2 == outside


def test_outcome_laws(spark, base):
    outcomes = {r.id: r.outcome for r in swipes.exit_outcomes(spark, base).collect()}
    counts = {r.outcome: r.n for r in swipes.outcome_counts(spark, base).collect()}
    assert sum(v for k, v in counts.items() if k != "overdue") == len(outcomes)
    assert counts["overdue"] >= counts.get("timed_out", 0)
    timeouts = set(ids(swipes.exit_timeouts(spark, base)))
    relaxed = set(ids(swipes.overdue_returns(spark, base)))
    assert timeouts <= relaxed
    assert set(ids(swipes.lost_alerts(spark, base))) == relaxed - timeouts
    assert all(outcomes[i] == "interrupted" for i in relaxed - timeouts)
    steps = swipes.match_step_rows(spark, base)
    indoor = steps.filter(F.col("step") == "indoor").drop("match_id", "outcome", "step")
    assert rows_of(indoor) == rows_of(swipes.return_entries(spark, base))
    timed = steps.filter(F.col("outcome") == "timed_out").select("match_id")
    assert ids(timed, "match_id") == sorted(timeouts)
    sweep = {(r.w_seconds, r.outcome): r.n for r in swipes.bound_sweep_counts(spark, base).collect()}
    c10 = {}
    for r in swipes.exit_outcomes_10s(spark, base).collect():
        c10[r.outcome] = c10.get(r.outcome, 0) + 1
    assert {o: n for (w, o), n in sweep.items() if w == 10} == c10
    assert {o: n for (w, o), n in sweep.items() if w == 5400} == {k: v for k, v in counts.items() if k != "overdue"}


def test_as_of(spark, base):
    as_of = dt.datetime(2025, 3, 10)
    rows = [r for r in history_rows(base) if r["t"] <= as_of]
    out = strict(rows, lambda r: (r["t"], r["id"]), as_of)
    got = {r.id: r.outcome for r in swipes.exit_outcomes_as_of(spark, base).collect()}
    assert got == {k: o for k, (o, _, _) in out.items()}


def test_quantile_ranks(spark, base):
    rows = history_rows(base)
    by = {}
    for r in rows:
        by.setdefault(r["emp"], []).append(r)
    gaps = []
    for seq in by.values():
        seq.sort(key=lambda r: (r["t"], r["id"]))
        for i, e in enumerate(seq):
            if e["status"] == "2":
                nxt = next((x for x in seq[i + 1:] if x["status"] == "1"), None)
                if nxt is not None:
                    gaps.append((nxt["t"] - e["t"]).total_seconds())
    gaps.sort()
    n = len(gaps)
    for r in swipes.return_gap_quantiles(spark, base).collect():
        assert r.n == n
        lo = sum(1 for g in gaps if g < r.gap_seconds)
        hi = sum(1 for g in gaps if g <= r.gap_seconds)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_written_outputs_are_idempotent(spark, base):
    first = rows_of(outputs.alert_outbox(spark, base))
    assert rows_of(outputs.alert_outbox(spark, base)) == first
    assert len({r[0] for r in first}) == len(first)
    events = rows_of(outputs.decoded_events_table(spark, base))
    assert rows_of(outputs.decoded_events_table(spark, base)) == events == rows_of(changelog.cdc_events(spark, base))
    routed = outputs.routed_outputs(spark, base)
    expected = {r.id: r.outcome for r in swipes.exit_outcomes(spark, base).collect()}
    assert {r.id: r.route for r in routed.collect()} == {
        k: ("alert" if o == "timed_out" else "match") for k, o in expected.items() if o in ("timed_out", "matched")}


def test_door_reports(spark, base):
    doors = {r["door_id"]: r for r in pq.read_table(f"{base}/doors.parquet").to_pylist()}
    hist = pq.read_table(f"{base}/swipe_history.parquet").to_pylist()
    groups = {}
    for r in hist:
        if r["door_id"] is None or r["employee_sys_no"] is None or r["event_date"] is None:
            continue
        groups.setdefault((r["door_id"], norm(r["event_date"]).date()), []).append(r["employee_sys_no"])
    got = {(r.door_id, r.day): r for r in swipes.door_daily_persons(spark, base).collect()}
    assert set(got) == set(groups)
    within = 0
    for k, people in groups.items():
        assert got[k].swipes == len(people)
        assert got[k].site_code == (doors[k[0]]["site_code"] if k[0] in doors else None)
        true = len(set(people))
        assert got[k].persons >= 1
        within += abs(got[k].persons - true) <= 0.05 * true
    assert within >= 0.95 * len(groups)

    alerts = swipes.alerts_with_doors(spark, base)
    assert alerts.count() == swipes.exit_timeouts(spark, base).count()
    summary = swipes.daily_alert_summary(spark, base)
    assert summary.agg(F.sum("alerts")).first()[0] == alerts.count()
