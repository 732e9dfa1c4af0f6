"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from seqwatch.llm.spelling import near_words, one_error, spelling_variants


def _one_error_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _words(rng, letters="abé", sizes=(1, 2, 3, 5, 6, 7, 8, 12)):
    words = {"".join(rng.choices(letters, k=rng.choice(sizes))) for _ in range(250)}
    for word in sorted(words)[:120]:
        at = rng.randrange(len(word) + 1)
        words |= {word[:at] + "ÿ" + word[at:], word[:at] + word[at + 1 :], word + word[-1]} - {""}
    return sorted(words)


def _pairs(words, shortest=0):
    return {(a, b) for a in words for b in words if min(len(a), len(b)) >= shortest and _one_error_apart(a, b)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bitsets_find_all_single_errors(seed):
    words = _words(random.Random(seed))
    first, second = one_error(words)
    found = [(words[a], words[b]) for a, b in zip(first, second, strict=True)]
    assert len(found) == len(set(found)) and set(found) == _pairs(words)


@pytest.mark.parametrize("deal", [1 << 14, 16])
def test_deals_find_each_pair_once(spark, deal):
    """Also with halves that more words share than a deal holds."""
    words = [w for w in _words(random.Random(7)) if len(w) > 1]
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n bigint")
    found = [(r.word, r.near) for r in near_words(table, deal).collect()]
    assert len(found) == len(set(found)) and set(found) == _pairs(words, 2)


def expected_variants(texts, shortest=6, fewest=5, commoner=5):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= fewest}
    near = {w: [v for v in counts if _one_error_apart(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= commoner * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(rows)


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", "1 2 3", "Überall ÜBERALL überall", "x" * 20000 + " letter"]
    for word in ["receive", "letters", "élèves", "straße", "Straße"]:
        typos = [word[:i] + word[i + 1 :] for i in range(len(word))] + [word + "s", "x" + word]
        texts += [f"{word}, {word}-{word}"] * 60 + [" ".join([t] * rng.choice([4, 5, 9])) for t in typos]
    # A chain: each word is five times as common as the one before and one error away.
    texts += [" ".join(["aaaaaaaa"[:k] + "bbbbbbbb"[k:]] * 5 ** (k - 2)) for k in range(3, 8)]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    assert sorted(tuple(r) for r in spelling_variants(docs.repartition(3)).collect()) == expected_variants(texts)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([(1, "one two"), (2, None)], "doc_id bigint, text string")).collect() == []
