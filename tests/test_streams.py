"""Streaming and scheduled jobs against plain-Python replays of their rules.

The tables are delivered in several files, one micro-batch each, so state
has to carry across batches (and redelivered copies can straddle them).
"""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from seqwatch import storage
from seqwatch.plans import changelog
from seqwatch.sources.stream import table_stream
from seqwatch.streaming import jobs
from tests.helpers import norm, rows_of

W = dt.timedelta(minutes=90)
D48 = dt.timedelta(hours=48)


def deliver(src_base, name, order, parts, copy=()):
    """A fresh folder holding ``name`` split into ``parts`` files in ``order``."""
    base = tempfile.mkdtemp(prefix="seqwatch-stream-")
    table = pq.read_table(f"{src_base}/{name}.parquet")
    table = table.take(pc.sort_indices(table, [(c, "ascending") for c in order]))
    step = -(-table.num_rows // parts)
    for k in range(parts):
        path = f"{base}/{name}-{k:03d}.parquet"
        pq.write_table(table.slice(k * step, step), path)
        os.utime(path, (1_700_000_000 + k * 10, 1_700_000_000 + k * 10))
    for other in copy:
        shutil.copy(f"{src_base}/{other}.parquet", f"{base}/{other}.parquet")
    return base


def utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def drop_late(rows, delay):
    """Split rows (in read order) into kept and late, with the lag of late ones."""
    m, kept, late = None, [], []
    for r in rows:
        if m is not None and r["t"] <= m - delay:
            late.append((r, m - r["t"]))
        else:
            kept.append(r)
        m = r["t"] if m is None else max(m, r["t"])
    return kept, late, m


def strict(rows, order, horizon, within=W):
    """Strict outcomes per exit: {row key: (outcome, next row)}."""
    by = {}
    for r in rows:
        by.setdefault(r["emp"], []).append(r)
    out = {}
    for seq in by.values():
        seq.sort(key=order)
        for i, e in enumerate(seq):
            if e["status"] != "2":
                continue
            n = seq[i + 1] if i + 1 < len(seq) else None
            deadline = e["t"] + within
            if n is not None and n["t"] < deadline:
                out[e["key"]] = ("matched" if n["status"] == "1" else "interrupted", n, deadline)
            else:
                out[e["key"]] = ("timed_out" if deadline <= horizon else "pending", n, deadline)
    return out


def overdue(rows, order, horizon, within=W):
    by = {}
    for r in rows:
        by.setdefault(r["emp"], []).append(r)
    out = set()
    for seq in by.values():
        seq.sort(key=order)
        for i, e in enumerate(seq):
            if e["status"] != "2" or e["t"] + within > horizon:
                continue
            if not any(x["status"] == "1" and x["t"] < e["t"] + within for x in seq[i + 1:]):
                out.add(e["key"])
    return out


def history_rows(base):
    rows = []
    for r in pq.read_table(f"{base}/swipe_history.parquet").to_pylist():
        if r["employee_sys_no"] is None or r["event_date"] is None:
            continue
        rows.append({"key": r["id"], "id": r["id"], "emp": r["employee_sys_no"],
                     "status": r["door_status"], "t": utc(r["event_date"])})
    return sorted(rows, key=lambda r: r["id"])


@pytest.fixture(scope="module", params=["sample", "odd"])
def swipe_case(request):
    src = request.getfixturevalue(request.param)
    return src, deliver(src, "swipe_history", ["id"], 4)


def test_stream_exit_timeouts(spark, swipe_case):
    src, base = swipe_case
    rows = history_rows(src)
    kept, _, m = drop_late(rows, D48)
    out = strict(kept, lambda r: (r["t"], r["id"]), m - D48)
    expected = sorted(k for k, (o, _, _) in out.items() if o == "timed_out")
    got = sorted(r.id for r in jobs.stream_exit_timeouts(spark, base, max_files=1).collect())
    assert got == expected


def test_stream_overdue_returns(spark, swipe_case):
    src, base = swipe_case
    kept, _, m = drop_late(history_rows(src), D48)
    expected = sorted(overdue(kept, lambda r: (r["t"], r["id"]), m - D48))
    got = sorted(r.id for r in jobs.stream_overdue_returns(spark, base, max_files=1).collect())
    assert got == expected


def test_stream_return_matches(spark, swipe_case):
    src, base = swipe_case
    kept, _, m = drop_late(history_rows(src), D48)
    h = m - D48
    out = strict(kept, lambda r: (r["t"], r["id"]), h)
    must = {k: n["id"] for k, (o, n, _) in out.items() if o == "matched" and n["t"] <= h}
    may = {k: n["id"] for k, (o, n, _) in out.items() if o == "matched"}
    got = [(r.exit_id, r.entry_id) for r in jobs.stream_return_matches(spark, base, max_files=1).collect()]
    assert len(got) == len(set(got))
    assert set(must.items()) <= set(got) <= set(may.items())


def test_stream_exit_outcomes(spark, swipe_case):
    src, base = swipe_case
    kept, _, m = drop_late(history_rows(src), D48)
    h = m - D48
    expected = []
    for k, (o, n, deadline) in strict(kept, lambda r: (r["t"], r["id"]), h).items():
        if o in ("matched", "interrupted") and n["t"] > h:
            o = "pending"
        next_id = n["id"] if o in ("matched", "interrupted") else None
        expected.append((k, deadline, o, next_id))
    got = [(r.id, r.deadline, r.outcome, r.next_id)
           for r in jobs.stream_exit_outcomes(spark, base, max_files=1).collect()]
    assert len(got) == len({g[0] for g in got})
    assert sorted(got) == sorted(expected)


def test_stream_exit_outcomes_do_not_depend_on_batching(spark, swipe_case):
    src, base = swipe_case
    whole = deliver(src, "swipe_history", ["id"], 1)
    split = sorted(tuple(r) for r in jobs.stream_exit_outcomes(spark, base, max_files=1).collect())
    once = sorted(tuple(r) for r in jobs.stream_exit_outcomes(spark, whole, max_files=1).collect())
    assert split == once


def test_stream_late_rows(spark, swipe_case):
    src, base = swipe_case
    _, late, _ = drop_late(history_rows(src), dt.timedelta(minutes=10))
    expected = sorted((r["id"], int(lag.total_seconds())) for r, lag in late)
    got = sorted((r.id, r.lag_seconds) for r in jobs.stream_late_rows(spark, base, max_files=1).collect())
    assert got == expected


def log_rows(spark, src):
    rows = []
    for r in changelog.cdc_events(spark, src).collect():
        rows.append({"key": (r.log_offset, r.row_index), "id": r.id, "emp": r.employee_sys_no,
                     "status": r.door_status, "t": utc(r.event_time), "pos": (r.log_offset, r.row_index)})
    return sorted(rows, key=lambda r: r["pos"])


def log_order(r):
    return (r["t"], r["id"], r["pos"])


@pytest.fixture(scope="module", params=["sample", "odd"])
def log_case(request):
    src = request.getfixturevalue(request.param)
    return src, deliver(src, "change_log", ["log_offset"], 5, copy=("swipe_history", "doors"))


def test_exit_alert_stream(spark, log_case):
    src, base = log_case
    kept, _, m = drop_late(log_rows(spark, src), D48)
    out = strict(kept, log_order, m - D48)
    expected = sorted(k for k, (o, _, _) in out.items() if o == "timed_out")
    got = sorted((r.log_offset, r.row_index) for r in jobs.exit_alert_stream(spark, base, max_files=1).collect())
    assert got == expected


def test_return_watch_stream(spark, log_case):
    src, base = log_case
    kept, late, m = drop_late(log_rows(spark, src), D48)
    expected = {}
    for e in kept:
        if e["status"] == "2" and e["t"] + W <= m - D48:
            after = [r for r in kept if r["emp"] == e["emp"] and r["status"] == "1"
                     and log_order(r) > log_order(e) and r["t"] < e["t"] + W]
            first = min(after, key=log_order, default={"id": None, "t": None})
            expected[e["key"]] = (e["id"], e["t"] + W, len(after), first["id"], first["t"], not after)
    for _ in range(2):  # started again, the job finds nothing new
        rows = jobs.return_watch_stream(spark, base, max_files=1).collect()
        got = {(r.log_offset, r.row_index): (r.id, norm(r.deadline), r.entries, r.entry_id, norm(r.entry_time), r.overdue)
               for r in rows}
        assert got == expected and len(rows) == len(got)
    job = jobs.watch_returns(spark, table_stream(spark, base, "change_log"), storage.job_dir(spark, "return_watch_stream", base))
    report = job.output("report", T.StructType.fromDDL("swipes bigint, late bigint, exits bigint")).collect()
    assert [sum(c) for c in zip(*report)] == [len(kept) + len(late), len(late), len(expected)]


def test_stream_decoded_events_and_mirror(spark, log_case):
    src, base = log_case
    assert rows_of(jobs.stream_decoded_events(spark, base, max_files=1)) == rows_of(changelog.cdc_events(spark, src))
    assert rows_of(jobs.stream_swipe_table_mirror(spark, base, max_files=1)) == rows_of(
        changelog.swipe_table_mirror(spark, src))


def test_stream_reject_counts(spark, log_case):
    src, base = log_case
    per_hour = jobs.stream_reject_counts(spark, base, max_files=1)
    totals = {r.state: r.total for r in per_hour.groupBy("state").agg({"n": "sum"}).withColumnRenamed("sum(n)", "total").collect()}
    batch = {r.state: r.n for r in changelog.cdc_reject_counts(spark, src).collect() if r.state != "duplicates"}
    assert totals == batch


def test_incremental_runs(spark, sample):
    root = tempfile.mkdtemp(prefix="seqwatch-incr-")
    rows = log_rows(spark, sample)
    median = sorted(r["pos"][0] for r in rows)[len(rows) // 2]
    jobs.incremental_alert_run(spark, sample, root, upto_offset=median)
    final = jobs.incremental_alert_run(spark, sample, root)
    again = jobs.incremental_alert_run(spark, sample, root)
    first = [r for r in rows if r["pos"][0] <= median]
    h1 = max(r["t"] for r in first)
    kept = first + [r for r in rows if r["pos"][0] > median and r["t"] > h1]
    out = strict(kept, log_order, max(r["t"] for r in rows))
    expected = sorted(k for k, (o, _, _) in out.items() if o == "timed_out")
    assert sorted((r.log_offset, r.row_index) for r in final.collect()) == expected
    assert rows_of(again) == rows_of(final)


def test_incremental_single_run_equals_batch(spark, sample):
    root = tempfile.mkdtemp(prefix="seqwatch-incr-")
    once = jobs.incremental_alert_run(spark, sample, root)
    assert rows_of(once) == rows_of(changelog.cdc_to_alerts(spark, sample))


def history_plus_log(spark, src):
    hist = [dict(r, source="history") for r in history_rows(src)]
    all_ids = set(pq.read_table(f"{src}/swipe_history.parquet", columns=["id"]).column(0).to_pylist())
    first = {}
    for r in log_rows(spark, src):
        if r["id"] in all_ids:
            continue
        if r["id"] not in first or r["pos"] < first[r["id"]]["pos"]:
            first[r["id"]] = r
    log = sorted(
        ({**r, "key": r["id"], "source": "log"} for r in first.values()), key=lambda r: r["pos"]
    )
    return hist, log


def test_history_and_log_timeouts(spark, sample):
    hist, log = history_plus_log(spark, sample)
    rows = hist + log
    out = strict(rows, lambda r: (r["t"], r["id"]), max(r["t"] for r in rows))
    expected = sorted(k for k, (o, _, _) in out.items() if o == "timed_out")
    got = sorted(r.id for r in changelog.history_and_log_timeouts(spark, sample).collect())
    assert got == expected


def test_stream_history_and_log_timeouts(spark, sample):
    base = deliver(sample, "change_log", ["log_offset"], 4, copy=("swipe_history", "doors"))
    hist, log = history_plus_log(spark, sample)
    m = max(r["t"] for r in hist)
    kept = list(hist)
    for r in log:
        if r["t"] > m - D48:
            kept.append(r)
        m = max(m, r["t"])
    out = strict(kept, lambda r: (r["t"], r["id"]), m - D48)
    expected = sorted((k, next(x["source"] for x in kept if x["key"] == k))
                      for k, (o, _, _) in out.items() if o == "timed_out")
    got = sorted((r.id, r.source) for r in jobs.stream_history_and_log_timeouts(spark, base, max_files=1).collect())
    assert got == expected



def _daily_report(events, rejects, messages):
    """The service's report by going through the days one after the other."""
    second, known, state = dt.timedelta(seconds=1), [], {}
    found, newest, horizon = [], None, None
    for day in sorted({norm(r.kafka_ts).date() for r in messages.values()}):
        offsets = {o for o, r in messages.items() if norm(r.kafka_ts).date() == day}
        rows = [e for e in events if e.log_offset in offsets]
        late = [e for e in rows if horizon is not None and norm(e.event_time) <= horizon]
        known += [e for e in rows if e not in late]
        newest = max([norm(e.event_time) for e in rows] + ([newest] if newest else []), default=None)
        horizon = newest - 86400 * second if newest else None
        persons, alerts, matches = {}, 0, 0
        for e in known:
            persons.setdefault(e.employee_sys_no, []).append((norm(e.event_time), e.id, e.log_offset, e.row_index, e.door_status))
        for person in persons.values():
            person.sort(key=lambda s: s[:4])
            for swipe, after in zip(person, [*person[1:], None]):
                due = swipe[0] + 5400 * second
                if swipe[4] != "2" or swipe[2:4] in state:
                    continue
                if after and after[0] < due:
                    if after[4] == "1" and after[0] <= horizon:
                        state[swipe[2:4]] = True
                        matches += 1
                elif due <= horizon:
                    state[swipe[2:4]] = True
                    alerts += 1
        found.append((day, len(offsets), sum(r.log_offset in offsets for r in rejects), len(rows), len(late), alerts, matches))
    return found


def test_alert_service_report(spark, sample):
    messages = {r.log_offset: r for r in spark.read.parquet(f"{sample}/change_log.parquet").collect()}
    expected = _daily_report(changelog.cdc_events(spark, sample).collect(), changelog.cdc_rejects(spark, sample).collect(), messages)
    for _ in range(2):
        assert rows_of(jobs.alert_service_report(spark, sample)) == sorted(expected, key=repr)
