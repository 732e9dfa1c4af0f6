"""Splitting hot keys into time slices changes only how work is spread."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from seqwatch.operators import access, ordered
from seqwatch.sources import tables
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def swipes(spark, small):
    return access.swipes_from_history(tables.swipe_history(spark, small))


@pytest.mark.parametrize("slice_rows", [1, 40, 500])
def test_strict_same_with_slices(swipes, slice_rows):
    plain = access.exit_outcomes(swipes).select("id", "outcome", F.col("next.id").alias("n"))
    sliced = access.exit_outcomes(swipes, slice_rows=slice_rows).select(
        "id", "outcome", F.col("next.id").alias("n"))
    assert rows_of(plain) == rows_of(sliced)


@pytest.mark.parametrize("slice_rows", [1, 40, 500])
def test_follow_up_same_with_slices(swipes, slice_rows):
    plain = access.next_entries(swipes).select("id", F.col("follow_up.id").alias("f"))
    sliced = access.next_entries(swipes, slice_rows=slice_rows).select("id", F.col("follow_up.id").alias("f"))
    assert rows_of(plain) == rows_of(sliced)


def test_entries_before_the_deadline(swipes):
    """With and without slices, the counts equal a plain search through each person's swipes."""
    by_person = {}
    for r in swipes.collect():
        by_person.setdefault(r.employee_sys_no, []).append((r.event_time, r.id, r.door_status))
    expected = {}
    for seq in map(sorted, by_person.values()):
        entries = [(t, i) for t, i, status in seq if status == "1"]
        for t, i, status in seq:
            if status == "2":
                start = bisect_right(entries, (t, i))
                end = bisect_left(entries, (t + timedelta(minutes=90), -1))
                expected[i] = (end - start, entries[start][1] if end > start else None)
    for slice_rows in (2_000_000, 40, 1):
        found = access.answered_exits(swipes, slice_rows=slice_rows)
        got = {r.id: (r.n_follow_ups, r.follow_up and r.follow_up.id) for r in found.collect()}
        assert got == expected


def test_hot_keys_are_split(swipes):
    sliced = ordered.slice_hot_keys(swipes, ["employee_sys_no"], "event_time", slice_rows=40)
    per_slice = sliced.groupBy("employee_sys_no", "_slice").count()
    hottest = swipes.groupBy("employee_sys_no").count().agg(F.max("count")).first()[0]
    assert per_slice.agg(F.max("count")).first()[0] < hottest


def test_prior_max_matches_running_max(spark):
    rows = [(i, i % 7, (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "p long, q int, v long").withColumn("t", F.timestamp_seconds("v"))
    out = ordered.prior_max(df, ["p", "q"], "t", "m", block=16).orderBy("p").collect()
    best = None
    for r in out:
        expect = None if best is None else best * 1_000_000
        assert r.m == expect
        best = r.v if best is None else max(best, r.v)


@pytest.mark.parametrize("slice_rows", [2_000_000, 1, 7])
def test_following_rows_same_with_slices(swipes, slice_rows):
    depth = 3
    out = ordered.with_following(
        swipes, ["employee_sys_no"], ["event_time", "id"], ["door_status"], depth, slice_rows=slice_rows
    ).select("id", F.transform("following", lambda x: x["id"]).alias("ids"))
    got = {r.id: r.ids for r in out.collect()}
    rows = sorted(
        ((r.employee_sys_no, r.event_time, r.id) for r in swipes.collect()), key=lambda x: (x[0], x[1], x[2])
    )
    for i, (emp, _, rid) in enumerate(rows):
        nxt = [x[2] for x in rows[i + 1:i + 1 + depth] if x[0] == emp]
        assert got[rid] == nxt
