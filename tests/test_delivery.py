"""How tables and messages arrive must not change what the jobs find.

The change-log messages here are made up for the test.
"""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seqwatch import storage
from seqwatch.operators import decode
from seqwatch.plans import changelog, outputs
from seqwatch.plans import swipes as sw
from seqwatch.sources.stream import folder_stream
from seqwatch.streaming import jobs, live
from tests.helpers import rows_of
from tests.test_decode_cases import message, row

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LOG = pa.schema([("log_offset", pa.int64()), ("kafka_partition", pa.int32()),
                 ("kafka_ts", pa.timestamp("us", tz="UTC")), ("value", pa.string())])


def land(path, rows, age):
    """Write messages given as (offset, partition, seconds, value)."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    columns = list(zip(*((o, p, START + dt.timedelta(seconds=s), v) for o, p, s, v in rows)))
    pq.write_table(pa.table([pa.array(c, f.type) for c, f in zip(columns, LOG)], schema=LOG), path)
    os.utime(path, (1_700_000_000 + age, 1_700_000_000 + age))


def swipe(id_, status, person="E01"):
    return message(rows=[row(id=str(id_), door_status=status, employee_sys_no=person)])


def in_parts(source, target, name):
    """A copy of a table as a folder of part files, the last rows first."""
    os.makedirs(f"{target}/{name}.parquet")
    table = pq.read_table(f"{source}/{name}.parquet")
    step = table.num_rows // 3 + 1
    for k in range(3):
        path = f"{target}/{name}.parquet/part-{k:05d}.parquet"
        pq.write_table(table.slice((2 - k) * step, step), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


@pytest.mark.parametrize("job", [
    jobs.stream_exit_timeouts, jobs.stream_late_rows, jobs.exit_alert_stream, jobs.stream_reject_counts,
    jobs.arrival_console_job, jobs.stream_history_and_log_timeouts,
])
def test_folder_of_parts_gives_the_same_rows(spark, sample, tmp_path, job):
    for name in ("swipe_history", "change_log", "doors"):
        in_parts(sample, tmp_path, name)
    found = rows_of(job(spark, str(tmp_path)))
    assert found and found == rows_of(job(spark, sample))


def test_counts_do_not_depend_on_the_order_of_files(spark, sample, tmp_path):
    in_parts(sample, tmp_path, "change_log")
    one_by_one = jobs.stream_reject_counts(spark, str(tmp_path), max_files=1)
    assert rows_of(one_by_one) == rows_of(jobs.stream_reject_counts(spark, sample))


def test_partitions_with_interleaved_offsets(spark, tmp_path):
    bad = (7, 0, 2, "{broken")
    land(f"{tmp_path}/change_log-0.parquet", [(9, 0, 0, swipe(1, "2")), bad], 0)
    land(f"{tmp_path}/change_log-1.parquet", [(4, 1, 1, swipe(2, "2")), bad, (9, 0, 0, swipe(1, "2"))], 1)
    events = jobs.stream_decoded_events(spark, str(tmp_path), max_files=1)
    assert sorted(r.id for r in events.collect()) == [1, 2]
    counts = {r.state: r.n for r in jobs.stream_reject_counts(spark, str(tmp_path), max_files=1).collect()}
    assert counts == {"accepted": 2, "malformed_json": 1}


def test_arrival_alerts_in_one_batch_or_many(spark, tmp_path):
    messages = [
        (1, 0, 0, swipe(1, "2")),
        (2, 0, 60, message(type="UPDATE")),  # only this one tells that the first exit is overdue
        (3, 0, 70, swipe(2, "2", "E02")),
        (4, 0, 70, swipe(3, "1", "E02")),  # arrives at the same time, in another batch
    ]
    land(f"{tmp_path}/once/change_log.parquet", messages, 0)
    for k, m in enumerate(messages):
        land(f"{tmp_path}/many/change_log-{k}.parquet", [m], k)
    found = [
        sorted((r.id, r.outcome) for r in jobs.arrival_console_job(spark, f"{tmp_path}/{x}", max_files=1).collect())
        for x in ("once", "many")
    ]
    assert found == [[(1, "timed_out"), (2, "matched")]] * 2


def test_idle_alerts_are_not_withdrawn(spark, tmp_path):
    land(f"{tmp_path}/change_log-0.parquet", [(1, 0, 0, swipe(1, "2"))], 0)
    assert [r.id for r in jobs.idle_stream_timeouts(spark, str(tmp_path)).collect()] == [1]
    land(f"{tmp_path}/change_log-1.parquet", [(2, 0, 90, swipe(2, "1")), (3, 0, 95, swipe(3, "2", "E02"))], 1)
    for _ in range(2):
        assert sorted(r.id for r in jobs.idle_stream_timeouts(spark, str(tmp_path)).collect()) == [1, 3]


def test_partitions_that_count_alike(spark, tmp_path):
    """Two messages with one offset, in two partitions, are two messages."""
    land(f"{tmp_path}/change_log.parquet", [(4, 0, 0, swipe(1, "2")), (4, 1, 0, swipe(2, "2", "E02"))], 0)
    found = jobs.live_alert_job(spark, str(tmp_path)).collect()
    assert sorted((r.kafka_partition, r.log_offset, r.id, r.outcome) for r in found) == [
        (0, 4, 1, "timed_out"), (1, 4, 2, "timed_out")
    ]


def test_live_service_alerts_on_a_quiet_topic(spark, tmp_path):
    inbox = f"{tmp_path}/inbox"
    land(f"{inbox}/0.parquet", [(1, 0, 0, swipe(1, "2"))], 0)
    topic = folder_stream(spark, inbox, spark.read.parquet(inbox).schema)
    job, query = live.start_live_alerts(spark, topic, f"{tmp_path}/job", every="1 second")
    try:
        until = time.time() + 120
        while not job.outcomes().count() and time.time() < until and query.isActive:
            time.sleep(1)
        assert query.isActive
        assert [(r.kafka_partition, r.id, r.outcome) for r in job.outcomes().collect()] == [(0, 1, "timed_out")]
    finally:
        query.stop()


def test_live_alerts_in_one_batch_or_many(spark, tmp_path):
    """Ties in arrival time, redelivered messages and a restart between deliveries change nothing."""
    first = [
        (1, 0, 0, swipe(1, "2")),
        (1, 1, 0, swipe(2, "2", "E02")),
        (2, 0, 60, swipe(3, "1")),
        (2, 1, 60, swipe(4, "0", "E02")),
        (3, 0, 60, swipe(5, "2")),
        (4, 0, 60, "{broken"),
        (3, 1, 5460, swipe(6, "1")),  # exactly at the deadline of swipe 5
        (4, 1, 5470, swipe(7, "2", "E03")),
    ]
    later = [(5, 0, 5470, swipe(8, "1", "E03")), first[0], first[4], (6, 0, 5480, swipe(9, "2", "E03"))]
    land(f"{tmp_path}/once/change_log.parquet", first + later, 0)
    for k in range(0, 12, 3):
        land(f"{tmp_path}/many/change_log-{k:02d}.parquet", (first + later)[k : k + 3], k)
    expected = [(1, "matched"), (5, "timed_out"), (7, "matched"), (9, "timed_out")]
    for folder in ("once", "many"):
        for _ in range(2):
            found = jobs.live_alert_job(spark, f"{tmp_path}/{folder}", max_files=1).collect()
            assert sorted((r.id, r.outcome) for r in found) == expected


def test_service_report_skips_the_files_of_other_days(spark, tmp_path, monkeypatch):
    path, day = f"{tmp_path}/change_log.parquet", 86400
    last = (2, 0, day - 0.000001, swipe(2, "1"))
    land(f"{path}/0.parquet", [(1, 0, 0, swipe(1, "2")), last, last, (3, 0, 5, "{broken")], 0)
    land(f"{path}/1.parquet", [(4, 0, day, swipe(3, "2"))], 1)
    plans, decoded = [], decode.decoded
    monkeypatch.setattr(
        decode, "decoded", lambda log: plans.append(log._jdf.queryExecution().executedPlan().toString()) or decoded(log)
    )
    report = lambda: [tuple(r)[1:4] for r in jobs.alert_service_report(spark, str(tmp_path)).orderBy("day").collect()]
    assert report() == [(3, 1, 2), (1, 0, 1)]
    land(f"{path}/2.parquet", [(5, 0, 2 * day, swipe(4, "2")), (6, 0, 2 * day + 1, None)], 2)
    spark.catalog.refreshByPath(path)
    assert report() == [(3, 1, 2), (1, 0, 1), (2, 1, 1)]
    pushed = [plan.partition("PushedFilters:")[2] for plan in plans]
    assert len(pushed) == 3
    assert all("GreaterThanOrEqual(kafka_ts," in p and "LessThan(kafka_ts," in p for p in pushed)


def test_topic_tail_keeps_a_position_for_each_partition(spark, tmp_path):
    path = f"{tmp_path}/change_log.parquet"
    first = [(5, 0, 0, "a"), (6, 0, 0, "b"), (1, 1, 0, "c"), (2, 1, 0, "d")]
    land(path, first, 0)
    assert sorted(r.value for r in jobs.topic_tail_ingest(spark, str(tmp_path)).collect()) == ["b", "d"]
    land(path, [*first, (3, 1, 1, "e"), (7, 0, 1, "f")], 1)
    spark.catalog.refreshByPath(path)
    assert sorted(r.value for r in jobs.topic_tail_ingest(spark, str(tmp_path)).collect()) == ["b", "d", "e", "f"]


def test_merge_after_an_interrupted_first_write(spark, tmp_path):
    path = f"{tmp_path}/table"
    os.makedirs(f"{path}/_temporary/0")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    for _ in range(2):
        assert rows_of(outputs.merge_by_key(spark, rows, path, ["k"])) == [(1, "a"), (2, "b")]


def write_swipes(folder, swipes):
    """The swipe table of (person, status, minute), with ids from 1."""
    schema = pa.schema([("id", pa.int64()), ("door_id", pa.int32()), ("door_status", pa.string()), ("event_type", pa.int32()),
                        ("employee_sys_no", pa.string()), ("card_no", pa.string()), ("reader_sn", pa.string()),
                        ("verify_mode", pa.string()), ("remark", pa.string()), ("event_date", pa.timestamp("us", tz="UTC"))])
    rows = [{"id": i, "door_id": 1, "event_type": 1, "employee_sys_no": p, "door_status": s, "card_no": None, "reader_sn": None,
             "verify_mode": None, "remark": None, "event_date": START + dt.timedelta(minutes=m)}
            for i, (p, s, m) in enumerate(swipes, 1)]
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/swipe_history.parquet")


def test_routes_without_matches(spark, tmp_path):
    write_swipes(tmp_path, [("E01", "2", 0), ("E02", "0", 300)])
    assert [(r.id, r.route) for r in outputs.routed_outputs(spark, str(tmp_path)).collect()] == [(1, "alert")]


def test_each_absence_counts_once(spark, tmp_path):
    # Out at 0, read again at 5 and 20, back at 30; out at 40, back at 50; out for good at 60.
    times = [("2", 0), ("2", 5), ("0", 10), ("2", 20), ("1", 30), ("1", 31), ("2", 40), ("1", 50), ("2", 60)]
    write_swipes(tmp_path, [("E01", s, m) for s, m in times])
    [found] = sw.time_outside_daily(spark, str(tmp_path)).collect()
    assert (found.trips, found.outside_seconds, found.longest_seconds) == (2, 40 * 60, 30 * 60)


def test_reruns_add_nothing_to_the_quarantine(spark, sample):
    for _ in range(3):
        outputs.decoded_events_table(spark, sample)
    stored = spark.read.parquet(f"{storage.job_dir(spark, 'decoded_events', sample)}/quarantine")
    assert rows_of(stored.select("log_offset", "row_index", "reason")) == rows_of(changelog.cdc_rejects(spark, sample))
