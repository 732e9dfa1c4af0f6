"""Benchmark passages against a search of every document for every window."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from seqwatch.llm import decontaminate, ngram_join, quality

ITEM = [f"q{i}" for i in range(30)]
ITEMS = [
    ("b1", " ".join(ITEM)), ("b2", " ".join(ITEM[10:30])), ("b3", "Short, item!"), ("b4", "one"), ("b5", ""), ("b6", None),
    (None, "nobody knows this"), ("b1", "another text of b1"), ("b7", "again and " * 20), ("b8", "ÄRGER über alles"),
]
TEXTS = [
    None, "", " .,; ", "one", "ONE two", "a short item here", "short-item", " ".join(ITEM), " ".join(ITEM[:12]), " ".join(ITEM[:13]),
    "x " * 9 + " ".join(ITEM[5:25]) + " y" * 9, "x " * 400 + " ".join(ITEM[3:18]), "again and " * 500, " ".join(ITEM[:12] + ["q99"] + ITEM[13:]),
    "nobody knows this", "another text of B1", "ärger über alles", "Ärger über alles", "long " * 50_000 + " ".join(ITEM), "one", "one",
]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, windows):
    words = _words(text)
    hit, ids = set(), set()
    for size in {len(w) for w in windows}:
        for i in range(len(words) - size + 1):
            if found := windows.get(tuple(words[i : i + size])):
                hit.update(range(i, i + size))
                ids |= found
    digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
    return len(words), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(words)


def _windows(items):
    windows = {}
    for item, text in items:
        words = _words(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size and item is not None else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    return windows


@pytest.mark.parametrize("block_words", [1_000_000, 25, 1])
def test_windows_in_one_block_or_many(spark, sample, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    texts, items = list(TEXTS), list(ITEMS)
    if block_words > 25:
        texts += pq.read_table(f"{sample}/documents.parquet", columns=["text"])["text"].to_pylist()
        items += [tuple(r.values()) for r in pq.read_table(f"{sample}/benchmark.parquet", columns=["item_id", "text"]).to_pylist()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(None if i is None else str(i), t) for i, t in items], "item_id string, text string")
    windows = _windows(items)
    rows = {r.doc_id: r for r in decontaminate.contamination(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == _expected(text, windows), (text or "")[:80]
        assert sum(s.last - s.first + 1 for s in r.hits) == r.n_hit


def test_empty_tables_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, " ".join(ITEM), "kept", 5), (2, "clean text", "kept", 6)], "doc_id bigint, text string, _key string, hits int")
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert not any(r.n_hit for r in decontaminate.contamination(docs, benchmark.limit(0)).collect())
    assert decontaminate.contamination(docs.limit(0), benchmark).collect() == []
    left = decontaminate.clean_documents(docs, benchmark)
    assert left.columns == docs.columns and [tuple(r) for r in left.collect()] == [(2, "clean text", "kept", 6)]


def test_filters_keep_columns_of_any_name(spark):
    text = " ".join(f"word{i}" for i in range(40))
    names = ("_key", "key", "row", "nth", "row_key", "label", "component_id", "stratum")
    docs = spark.createDataFrame([(1, text, *names), (2, text + " more", *names)], ["doc_id", "text", *names])
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    for left, ids in [
        (quality.good_documents(docs, labels), [1, 2]),
        (ngram_join.without_near_copies(docs), [1]),
        (decontaminate.clean_documents(docs, benchmark), [1, 2]),
    ]:
        rows = sorted(map(tuple, left.collect()))
        assert left.columns == docs.columns and [r[0] for r in rows] == ids and all(r[2:] == names for r in rows)
