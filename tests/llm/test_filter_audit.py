"""The filter audit against running every order text by text."""

import random
from itertools import permutations

from seqwatch.llm.filter_audit import document_filter_audit, failure_counts, filter_interactions


def _failures(rows):
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
        copy = any(d is not None and (doc_id is None or d < doc_id) and (t or "") == text for d, t, *_ in rows)
        tests = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": copy,
        }
        found.append({f for f, fails in tests.items() if fails})
    return found


def _expected(rows, labels):
    good = {d for d, quality, _ in labels if quality == 1 and d is not None}
    toxic = {d for d, _, t in labels if t == 1 and d is not None}
    failures = _failures(rows)
    result = {}
    for part in {r[2] or "" for r in rows}:
        texts = [(r[0], f) for r, f in zip(rows, failures, strict=True) if (r[2] or "") == part]
        removals = {}
        for order in map("".join, permutations("ABCDE")):
            left = texts
            for step, f in enumerate(order, 1):
                gone = [(d, fails) for d, fails in left if f in fails]
                left = [(d, fails) for d, fails in left if f not in fails]
                redundant = sum(f in fails for _, fails in texts) - len(gone)
                unique = sum(fails == {f} for _, fails in texts)
                result[part, order, step] = [
                    len(left), len(gone), redundant, unique, sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone)
                ]
                removals[f] = removals.get(f, 0) + len(gone)
        for (p, order, step), values in result.items():
            if p == part:
                values.append(removals[order[step - 1]])
    return result


def _texts(rng):
    words = [f"word{i}" for i in range(400)]
    texts = [None, "", "", " \n\t", "A B C", "one # two", "x y z", "#" * 5000]
    for _ in range(80):
        text = " ".join(rng.sample(words, rng.choice([20, 99, 100, 130, 200])) + rng.choices(words[:3], k=rng.choice([0, 0, 30, 90])))
        texts.append(rng.choice([text, text, text.upper(), text + " |", text.title()]))
    return texts + rng.choices(texts, k=40)


def test_audit_equals_every_order(spark):
    rng = random.Random(4)
    rows = [(i * 2, t, rng.choice(["en", "en", "de", None, ""]), 1) for i, t in enumerate(_texts(rng))]
    rows += [rows[5], rows[5], (None, rows[9][1], "en", 1), (None, "only here", "fr", 1)]
    labels = [(r[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows[:90]] + [(None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, part int").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in filter_interactions(failure_counts(docs, marks)).collect()}
    assert got == _expected(rows, labels)


def test_sample_equals_every_order(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = spark.read.parquet(f"{sample}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in document_filter_audit(spark, sample).collect()}
    assert got == _expected([tuple(d) for d in docs], [tuple(x) for x in labels])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_interactions(failure_counts(docs, labels)).collect() == []
