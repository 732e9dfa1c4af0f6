"""Merging changes into a keyed table, against a dictionary."""

import random

import pytest
from pyspark.sql import functions as F

from seqwatch import storage
from seqwatch.keyed_table import KeyedTable

ROW = "id bigint, name string, n int"


def _changes(spark, rows, both=True):
    changes = spark.createDataFrame(
        [(i, (at, 0), gone, name, n) for i, at, gone, name, n in rows],
        "id bigint, position struct<log_offset: bigint, row_index: int>, deleted boolean, name string, n int",
    )
    return changes if both else changes.drop("n")


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/t", "id", ROW, range_keys=10)


def _rows(table):
    return sorted(tuple(r) for r in table.rows().collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_changes_in_any_order_and_repeated(spark, table, seed):
    rng = random.Random(seed)
    table.load(spark.createDataFrame([(i, "old", i) for i in range(25)] + [(None, "no key", 0)], ROW))
    changes = [(rng.randrange(-5, 45), at, rng.random() < 0.3, f"v{at}", at) for at in range(60)]
    expected = {i: (i, "old", i) for i in range(25)}
    for i, _, gone, name, n in changes:
        expected.pop(i, None)
        if not gone:
            expected[i] = (i, name, n)
    rng.shuffle(changes)
    for first in range(0, 60, 20):
        table.merge(_changes(spark, changes[max(0, first - 7) : first + 20]))
    assert _rows(table) == sorted(expected.values())


def test_only_touched_ranges_are_written(spark, table):
    table.load(spark.createDataFrame([(i, "old", i) for i in range(40)], ROW))
    before = table.state()["ranges"]
    assert table.merge(_changes(spark, [(12, 1, False, "new", None), (99, 1, False, "far", 1)])) == [1, 9]
    after = table.state()["ranges"]
    assert {r for r in after if after[r] != before.get(r)} == {"1", "9"}
    assert (12, "new", None) in [tuple(r) for r in table.rows().collect()]


def test_columns_that_a_change_does_not_set_stay(spark, table):
    table.load(spark.createDataFrame([(1, "a", 5)], ROW))
    table.merge(_changes(spark, [(1, 3, False, None, 0), (2, 3, False, "b", 0)], both=False))
    assert _rows(table) == [(1, None, 5), (2, "b", None)]


def test_a_merge_that_broke_off_changes_nothing(spark, table, monkeypatch):
    table.load(spark.createDataFrame([(1, "a", 5)], ROW))
    changes = _changes(spark, [(1, 3, False, "b", 6), (30, 3, False, "c", 7)])

    def broken(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(storage, "write_text", broken)
        with pytest.raises(OSError):
            table.merge(changes)
    assert _rows(table) == [(1, "a", 5)]
    table.merge(changes)
    assert _rows(table) == [(1, "b", 6), (30, "c", 7)]


def test_replaced_folders_go(spark, table):
    table.load(spark.createDataFrame([(i, "old", i) for i in range(20)], ROW))
    for at in range(6):
        table.merge(_changes(spark, [(1, at, False, f"v{at}", at)]))
    assert len(storage.names_in(spark, f"{table.root}/data")) <= 4
    assert (1, "v5", 5) in _rows(table) and len(_rows(table)) == 20


def test_empty_merges(spark, table):
    table.load(spark.createDataFrame([], ROW))
    assert _rows(table) == []
    assert table.merge(_changes(spark, []).where(F.lit(False))) == []
    assert _rows(table) == []
