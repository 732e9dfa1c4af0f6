"""The language model and the toxicity model: exact sums, small models by enumeration, held-out accuracy."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from seqwatch.llm import hidden_markov, toxicity


def _split(i, n):
    return zlib.crc32(str(i).encode()) % n == 0


def _tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def test_base_scores_and_better_model(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(5001, None), (5002, ""), (5003, "The THE unseenword"), (None, "some text")], docs.schema)
    docs = docs.union(odd)
    rows = docs.collect()
    held = lambda i: i is not None and _split(i, 10)
    counts = Counter(t for i, text in rows if not held(i) for t in _tokens(text))
    n, v = sum(counts.values()), len(counts)
    got = hidden_markov.likelihoods(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in rows:
        tokens, row = _tokens(text), by_id[i]
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held(i), len(tokens), sum(t in counts for t in tokens), n,
        )
        assert row.base_score == pytest.approx(base)
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(2)
    k = hidden_markov.STATES
    model = hidden_markov.Model(rng.random(k), rng.random((k, k)), rng.random((5, k)) * 50)
    texts = [np.array([1, 4, 0, 2]), np.array([3]), np.array([2, 2, 1])]
    for text, found in zip(texts, model.likelihoods(texts), strict=True):
        total = 0.0
        for path in itertools.product(range(k), repeat=len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for a, b, symbol in zip(path, path[1:], text[1:], strict=False):
                p *= model.move[a, b] * model.emit[symbol, b]
            total += p
        assert found == pytest.approx(math.log10(total))


def test_training_makes_the_texts_likelier():
    rng = np.random.default_rng(4)
    texts = [np.append(rng.integers(0, 10, 40) + 10 * (i % 3), 30) for i in range(60)]
    flat, k = np.concatenate(texts), hidden_markov.STATES
    model = hidden_markov.Model(np.ones(k), np.eye(k) * 50 + 1, np.bincount(flat)[:, None] * rng.uniform(0.5, 1.5, (31, k)))
    before = model.likelihoods(texts).sum()
    for _ in range(15):
        first, move, emit = model.expected(flat, 30)
        assert emit.sum() == pytest.approx(len(flat))
        model = hidden_markov.Model(first, move, emit)
    assert model.likelihoods(texts).sum() > before + 300


def test_toxicity_is_learned_and_located(spark):
    """Insults are invented words here; their endings vary."""
    rng = random.Random(3)
    plain = [f"w{i}ord" for i in range(800)]
    rows, labels, where = [(9001, None), (9002, ""), (None, "w1ord")], [], {}
    for i in range(1500):
        sentences = [" ".join(rng.choices(plain, k=9)) + ". " for _ in range(rng.randrange(1, 12))]
        if toxic := int(rng.random() < 0.15):
            where[i] = rng.randrange(len(sentences))
            sentences[where[i]] = f"w5ord grumbl{rng.choice('abcdefgh')}x {rng.choice(plain)} Snorkish! "
        rows.append((i, "".join(sentences)))
        labels.append((i, 1, toxic))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert all(r.held_out == _split(i, 5) for i, r in got.items() if i is not None)
    unseen = [i for i, *_ in labels if got[i].held_out]
    right = sum(got[i].predicted == (i in where) for i in unseen)
    assert right >= 0.98 * len(unseen)
    assert all(got[i].sentence == where[i] for i in unseen if i in where and got[i].predicted)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.toxicity(docs, labels).collect() == []
    assert hidden_markov.likelihoods(docs).collect() == []


def test_toxicity_of_long_texts(spark):
    """Neutral sentences add nothing however many there are, and one toxic sentence is found among them."""
    rng = random.Random(11)
    plain = [f"word{i}" for i in range(60)]
    neutral = lambda n: ". ".join(" ".join(rng.choices(plain, k=8)) for _ in range(n)) + ". "
    texts = [neutral(rng.choice([1, 4, 20, 300])) + ("You vile scum go away. " if i % 3 == 0 else "") for i in range(600)]
    texts += [neutral(30000), neutral(400) + "you vile scum go away. " + neutral(400), ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r for r in toxicity.toxicity(docs, labels).collect()}
    assert scores[600].score < 0.5 and scores[602].score < 0.5
    assert (scores[601].predicted, scores[601].sentence) == (1, 400)
    assert all(r.predicted == (i % 3 == 0) for i, r in scores.items() if i < 600)
