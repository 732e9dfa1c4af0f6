"""Outputs of many batches: packed into few folders, each row read once."""

from seqwatch import storage
from seqwatch.streaming import ledger
from seqwatch.streaming.ledger import Ledger


def _batch(spark, book, n):
    book.emit("found", n, spark.createDataFrame([(n,)], "n long"))
    book.commit(n, {})


def _rows(book):
    schema = book.spark.createDataFrame([], "n long").schema
    return sorted(r.n for r in book.output("found", schema).collect())


def test_many_batches_leave_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "FAN", 3)
    book = Ledger(spark, str(tmp_path))
    for n in range(30):
        _batch(spark, book, n)
    assert _rows(book) == list(range(30))
    assert len(book._folders("found", 29)) <= 9
    assert len(storage.names_in(spark, f"{tmp_path}/out/found")) <= 13
    assert _rows(Ledger(spark, str(tmp_path))) == list(range(30))


def test_a_merge_that_broke_off_loses_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "FAN", 3)
    book = Ledger(spark, str(tmp_path))
    for n in range(3):
        _batch(spark, book, n)
    # Half a pack: a folder without the mark that ends a write.
    spark.createDataFrame([(0,)], "n long").write.parquet(f"{tmp_path}/out/found/pack=1_0_2")
    storage.remove(spark, f"{tmp_path}/out/found/pack=1_0_2/_SUCCESS")
    book = Ledger(spark, str(tmp_path))
    assert _rows(book) == [0, 1, 2]
    for n in range(3, 6):
        _batch(spark, book, n)
    assert _rows(book) == list(range(6))


def test_a_batch_that_runs_again_replaces_its_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "FAN", 2)
    for n in (0, 1, 2, 2, 3, 3, 4, 4):
        _batch(spark, Ledger(spark, str(tmp_path)), n)
    assert _rows(Ledger(spark, str(tmp_path))) == list(range(5))


def test_the_first_rows_are_not_joined_with_an_empty_history(spark, tmp_path):
    book = Ledger(spark, str(tmp_path))
    book.commit(0, {})
    unread = book.unread(spark.range(3).selectExpr("0 as part", "id as n"), 1, ["part", "n"])
    assert "Join" not in unread._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.n for r in unread.collect()) == [0, 1, 2]
