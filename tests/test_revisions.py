"""Row versions, corrected and revised alerts against plain-Python replays."""

import pyarrow.parquet as pq
import pytest

from seqwatch.plans import changelog, revisions
from tests.helpers import norm, rows_of
from tests.test_changelog_bruteforce import to_int, to_time
from tests.test_laws import apply_changes, deduped_log
from tests.test_streams import W, log_order, log_rows, strict


@pytest.fixture(scope="module", params=["sample", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def replay(base, ops):
    """Versions of each id as [values, valid_from, valid_to], oldest first."""
    versions = {
        r["id"]: [[tuple(norm(r[c]) for c in changelog.SWIPE_COLUMNS[1:]), None, None]]
        for r in pq.read_table(f"{base}/swipe_history.parquet").to_pylist()
    }
    typed = {"door_id": to_int, "event_type": to_int, "event_date": to_time}
    for message in deduped_log(base):
        now = norm(message["kafka_ts"])

        def setter(rows, op, key, image, now=now):
            of_id = rows.setdefault(key, [])
            current = of_id[-1] if of_id and of_id[-1][2] is None else None
            values = tuple(typed.get(c, str)(image.get(c)) if image.get(c) is not None else None
                           for c in changelog.SWIPE_COLUMNS[1:])
            if current and (op == "DELETE" or current[0] != values):
                current[2] = now
            if op != "DELETE" and (current is None or current[0] != values):
                of_id.append([values, now, None])

        apply_changes(versions, [message], "mj_event_report", ops, "id", setter)
    return versions


def test_swipe_row_versions(spark, base):
    expected = [
        (key, n, *values, since, until)
        for key, of_id in replay(base, ("INSERT", "UPDATE", "DELETE")).items()
        for n, (values, since, until) in enumerate(of_id, 1)
    ]
    found = revisions.swipe_row_versions(spark, base)
    assert rows_of(found) == sorted(expected, key=repr)
    current = found.filter("valid_to is null").select(*changelog.SWIPE_COLUMNS)
    assert rows_of(current) == rows_of(changelog.swipe_table_mirror(spark, base))


def current_alerts(base, ops):
    rows = []
    for key, of_id in replay(base, ops).items():
        if of_id and of_id[-1][2] is None:
            row = dict(zip(changelog.SWIPE_COLUMNS[1:], of_id[-1][0]))
            if row["employee_sys_no"] is not None and row["event_date"] is not None:
                rows.append({"key": key, "id": key, "emp": row["employee_sys_no"], "status": row["door_status"],
                             "t": row["event_date"]})
    by_key = {r["key"]: r for r in rows}
    outcomes = strict(rows, lambda r: (r["t"], r["id"]), max(r["t"] for r in rows))
    return {k: (by_key[k]["emp"], by_key[k]["t"], d) for k, (o, _, d) in outcomes.items() if o == "timed_out"}


def test_alert_corrections(spark, base):
    before = current_alerts(base, ("INSERT",))
    after = current_alerts(base, ("INSERT", "UPDATE", "DELETE"))
    expected = [
        (k, "kept" if k in before and k in after else "added" if k in after else "removed", *(after.get(k) or before[k]))
        for k in before.keys() | after.keys()
    ]
    assert rows_of(revisions.alert_corrections(spark, base)) == sorted(expected, key=repr)


def test_alert_revisions(spark, base):
    arrived = {m["log_offset"]: norm(m["kafka_ts"]).date() for m in deduped_log(base)}
    rows = log_rows(spark, base)
    by_key = {r["key"]: r for r in rows}
    raised, withdrawn = {}, {}
    for day in sorted(set(arrived.values())):
        known = [r for r in rows if arrived[r["pos"][0]] <= day]
        outcomes = strict(known, log_order, max(r["t"] for r in known)) if known else {}
        alerts = {k for k, (o, _, _) in outcomes.items() if o == "timed_out"}
        for k in alerts:
            raised.setdefault(k, day)
        for k in raised.keys() - alerts:
            withdrawn.setdefault(k, day)
    expected = [
        (*k, by_key[k]["id"], by_key[k]["emp"], by_key[k]["t"], by_key[k]["t"] + W, day, withdrawn.get(k))
        for k, day in raised.items()
    ]
    assert withdrawn or base.endswith("odd")
    assert rows_of(revisions.alert_revisions(spark, base)) == sorted(expected, key=repr)
