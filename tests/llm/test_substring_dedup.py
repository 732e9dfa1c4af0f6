"""Removed passages against a dictionary of all windows."""

import random

import pyarrow.parquet as pq

from seqwatch.llm.substring_dedup import remove_repeats


def _expected(rows, size=20):
    first, found = {}, []
    order = lambda i: float("inf") if i is None else i
    split = [(i, (text or "").encode().split()) for i, text in rows]
    for i, words in split:
        for k in range(len(words) - size + 1):
            w = tuple(words[k : k + size])
            first[w] = min(first.get(w, (order(i), k)), (order(i), k))
    for i, words in split:
        gone = set()
        for k in range(len(words) - size + 1):
            if first[tuple(words[k : k + size])] < (order(i), k):
                gone.update(range(k, k + size))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        found.append((i, len(words), len(gone), kept))
    return sorted(found, key=repr)


def _check(spark, rows):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, first int").repartition(6)
    assert sorted(map(tuple, remove_repeats(docs).collect()), key=repr) == _expected(rows)


def test_built_texts(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    passages = [rng.choices(words, k=k) for k in (19, 20, 21, 33, 60, 200)]
    rows = [(7, None), (8, ""), (9, "short text"), (10, "x " * 70), (11, "a b c " * 30), (12, "x " * 45), (None, "y " * 25)]
    for i in range(100, 220):
        parts = [rng.choices(words, k=rng.randrange(0, 30))]
        for _ in range(rng.randrange(3)):
            parts += [rng.choice(passages), rng.choices(words, k=rng.randrange(0, 9))]
        rows.append((i, " \n".join(w for part in parts for w in part)))
    rng.shuffle(rows)
    rows += rows[:5] + [(5, rows[20][1]), (500, rows[20][1]), (101, "z " + " ".join(passages[4])), (None, rows[30][1])]
    _check(spark, rows)


def test_sample_documents(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    _check(spark, list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
