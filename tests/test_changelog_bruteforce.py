"""Change-log jobs against a plain-Python decoder written from the rules."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from seqwatch.plans import changelog
from tests.helpers import rows_of

INT_TEXT = re.compile(r" *[+-]?[0-9]+ *\Z")
TIME_TEXT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z")
POS = {"id": 0, "door_id": 1, "door_status": 2, "event_type": 3, "employee_sys_no": 4, "datetime": 9}


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, list) and all(isinstance(p, tuple) for p in v):
        return json.dumps(dict(v))
    return json.dumps(v)


def to_int(t):
    if t is None or not INT_TEXT.match(t):
        return None
    n = int(t.strip())
    return n if -(2**31) <= n < 2**31 else None


def to_time(t):
    if t is None or not TIME_TEXT.match(t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def is_obj(v):
    return isinstance(v, list) and all(isinstance(p, tuple) for p in v)


def decode_message(value):
    """(state, n_images, header, images) for one message."""
    if not value:
        return "malformed_json", 0, None, []
    try:
        obj = json.loads(value, object_pairs_hook=lambda pairs: [tuple(p) for p in pairs])
    except ValueError:
        return "malformed_json", 0, None, []
    if not is_obj(obj):
        return "malformed_json", 0, None, []
    hdr = {}
    for k, v in obj:
        hdr[k] = v
    data = hdr.get("data")
    elements = data if isinstance(data, list) and not is_obj(data) else None
    n_images = len(elements) if elements is not None else 0
    head = {k: text(hdr.get(k)) for k in ("isDdl", "table", "type", "database")}
    if head["isDdl"] is None or head["table"] is None or head["type"] is None:
        return "missing_header", n_images, head, []
    if not (head["isDdl"] == "false" and head["table"] == "mj_event_report" and head["type"] == "INSERT"):
        return "filtered", n_images, head, []
    if not elements or all(e is None for e in elements):
        return "no_rows", n_images, head, []
    images = [(i, [k for k, _ in e], [text(v) for _, v in e]) for i, e in enumerate(elements) if is_obj(e)]
    return "kept", n_images, head, images


def image_state(values):
    if len(values) < 10:
        return "short_row", None
    ints = [to_int(values[POS[f]]) for f in ("id", "door_id", "event_type")]
    if any(i is None for i in ints):
        return "bad_int", None
    if values[4] is None:
        return "null_key", None
    t = to_time(values[9])
    if t is None:
        return "bad_time", None
    return "accepted", (ints[0], ints[1], values[2], ints[2], values[4], values[9], t)


def brute(base):
    table = pq.read_table(f"{base}/change_log.parquet").to_pylist()
    seen = {}
    for r in table:
        seen.setdefault(r["log_offset"], r)
    events, rejects, kept = [], [], []
    for off, r in seen.items():
        state, n, head, images = decode_message(r["value"])
        if state in ("kept", "no_rows"):
            kept.append((off, r["kafka_ts"].replace(tzinfo=None), n))
        if state in ("malformed_json", "missing_header", "no_rows"):
            rejects.append((off, None, state))
        for i, keys, values in images:
            s, ev = image_state(values)
            if ev:
                events.append((off, i, *ev, r["kafka_ts"].replace(tzinfo=None)))
            else:
                rejects.append((off, i, s))
    return sorted(events, key=repr), sorted(rejects, key=repr), sorted(kept, key=repr)


@pytest.fixture(scope="module", params=["sample", "odd"])
def case(request):
    base = request.getfixturevalue(request.param)
    return base, brute(base)


def test_events(spark, case):
    base, (events, _, _) = case
    assert rows_of(changelog.cdc_events(spark, base)) == events


def test_rejects(spark, case):
    base, (_, rejects, _) = case
    assert rows_of(changelog.cdc_rejects(spark, base)) == rejects


def test_filter(spark, case):
    base, (_, _, kept) = case
    assert rows_of(changelog.cdc_filter(spark, base)) == kept


def test_counts_add_up(spark, case):
    base, (events, rejects, kept) = case
    counts = dict((r.state, r.n) for r in changelog.cdc_reject_counts(spark, base).collect())
    assert counts["accepted"] == len(events)
    for reason in {r[2] for r in rejects}:
        assert counts[reason] == sum(1 for r in rejects if r[2] == reason)
    rows = pq.read_table(f"{base}/change_log.parquet", columns=["log_offset"]).column(0).to_pylist()
    assert counts["duplicates"] == len(rows) - len(set(rows))


def test_dedup_deliveries(spark, case):
    base, _ = case
    out = changelog.change_log_dedup(spark, base)
    n = pq.read_table(f"{base}/change_log.parquet", columns=["log_offset"]).num_rows
    assert out.agg({"deliveries": "sum"}).first()[0] == n
    assert out.select("log_offset").distinct().count() == out.count()


def test_first_row_is_subset(spark, case):
    base, _ = case
    first = set(rows_of(changelog.cdc_first_row(spark, base)))
    every = set(rows_of(changelog.cdc_events(spark, base)))
    assert first <= every
