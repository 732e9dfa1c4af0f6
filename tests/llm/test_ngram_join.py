"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqwatch.llm import ngram_join
from seqwatch.llm.components import components
from seqwatch.llm.ngram_join import similar_groups, without_near_copies
from seqwatch.llm.partenum import signatures
from seqwatch.llm.words import shingles


def _texts(rng):
    """Texts of many sizes with copies that differ in a few words, chains of such copies and a shared passage."""
    vocabulary = [f"w{i}" for i in range(4000)]
    quoted = rng.choices(vocabulary, k=60)
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "a b c d e", "A b c d e", "a b c d e f", "x " * 50]
    for size in [6, 9, 14, 20, 33, 50, 80, 140, 300, 900]:
        for _ in range(3):
            words = rng.choices(vocabulary, k=size)
            texts.append(" ".join(words))
            for _ in range(6):
                words = list(words)
                for _ in range(rng.choice([1, 1, 2, 1 + size // 50])):
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
                texts.append(" ".join(words[: len(words) - rng.randrange(0, 2 + size // 12)]))
    texts += [" ".join(quoted + rng.choices(vocabulary, k=rng.randrange(8, 40))) for _ in range(60)]
    # Long texts with long passages in common, near enough to be similar or not quite.
    passages = [rng.choices(vocabulary, k=600) for _ in range(5)]
    for own in [100, 300, 400, 450, 500, 700, 1200]:
        texts += [" ".join(sum(rng.sample(passages, 4), rng.choices(vocabulary, k=own))) for _ in range(3)]
    return texts


def _expected(rows, size=5, percent=80):
    def grams(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [grams(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {}
    for g, (i, _) in zip(group, rows, strict=True):
        lowest[g] = min(lowest.get(g, i), i)
    return sorted((i, len(s), lowest[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts = _texts(rng)
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    rows += rows[:4]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, node int").repartition(5)
    got = sorted(tuple(r) for r in similar_groups(docs).collect())
    assert got == _expected(rows)


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(3)
    frequency = rng.integers(0, 50, 1 << 10)
    for size in [1, 2, 3, 4, 5, 7, 10, 16, 25, 40, 90, 200, 1000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**64, size, np.uint64))
            drop = int(rng.integers(0, size * 2 // 10 + 1))
            extra = (len(a) - drop) * 5 // 4 - len(a)
            b = np.union1d(a[drop:], rng.integers(0, 2**64, max(0, int(rng.integers(0, extra + 1))), np.uint64))
            common, joint = len(np.intersect1d(a, b)), len(np.union1d(a, b))
            if 100 * common >= 80 * joint:
                assert np.intersect1d(signatures(a, frequency), signatures(b, frequency)).size, (len(a), len(b))


def test_unlike_short_sets_share_no_signature():
    rng = np.random.default_rng(5)
    for size in [1, 2, 3, 4, 5, 7, 8, 10, 13, 20]:
        found = [np.unique(signatures(rng.integers(0, 2**64, size, np.uint64), np.ones(1 << 10, np.int64))) for _ in range(300)]
        assert np.unique(np.concatenate(found), return_counts=True)[1].max() == 1, size


def test_copies_of_a_linked_pair_are_compared_once(spark):
    """Each text has many exact copies in files of their own; the pair's n-grams are joined as one row."""
    words = [f"v{i}" for i in range(100)]
    texts = [" ".join(words), " ".join([*words, "end"])]
    docs = spark.createDataFrame([(i, texts[i % 2]) for i in range(40)], "doc_id bigint, text string").repartition(8)
    described = ngram_join._describe(docs, 5).where("node is not null")
    nodes = described.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("fine").alias("fine")
    )
    pair = nodes.agg(F.min("node").alias("a"), F.max("node").alias("b"))
    # All ids in one slot, as in a table with many more documents than slots.
    one_slot = lambda table: table.withColumn("doc_id", F.lit(0).cast("long"))
    assert ngram_join._similar(pair, one_slot(nodes), one_slot(docs), 5, 80).count() == 1


def test_pairs_with_many_signatures_in_common_meet_about_once(spark):
    """Unlinked nodes share 300 signatures, with others of their own in between."""
    holders = {s: (1, 2, 3, 4) if s % 3 == 0 else (1, 2 + s % 2, 10 + s % 7) for s in range(900)}
    held = [(s, n, 1, len(h)) for s, h in holders.items() for n in h]
    held = spark.createDataFrame(held, "signature bigint, node bigint, hub bigint, holders bigint")
    nodes = spark.createDataFrame([(n, 50, [0] * 8) for n in range(20)], "node bigint, size bigint, bits array<bigint>")
    linked = spark.createDataFrame([(1, 1), (4, 1)], "node bigint, component bigint")
    found = [tuple(r) for r in ngram_join._left_over(held, linked, nodes, 80).collect()]
    pairs = {(a, b) for h in holders.values() for a in h for b in h if a < b} - {(1, 4)}
    assert set(found) == pairs
    assert len(found) <= 4 * len(pairs)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"v{i}" for i in range(100))
    rows = [(5, text, "a"), (3, text + " end", "b"), (3, text + " end", "b"), (9, "other words", None), (None, text, "c"), (8, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, node string")
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.node) for r in kept.collect()) == sorted([(3, "b"), (9, None), (0, "c"), (8, "d")], key=lambda x: x[0])


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 102), (102, 100), (7, 7)] + [(200, i) for i in range(201, 230)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100, **{i: 200 for i in range(200, 230)}}


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
    assert shingles(b"", 5).size == 0
