"""Packed sequences against the tokenizers library, and the plan against best fit piece by piece."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from seqwatch.llm.packing import best_fit, pack, packed_sequences


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _one_by_one(sizes, limit):
    """Number of sequences when each piece, longest first, goes where least room is left."""
    rooms = []
    for size in sorted(sizes, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= size]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= size
        else:
            rooms.append(limit - size)
    return len(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_best_fit(seed):
    rng = np.random.default_rng(seed)
    limit = int(rng.integers(5, 60))
    counts = np.append(0, rng.integers(0, 30, limit) * (rng.random(limit) < 0.5))
    room, placed = {}, np.zeros(limit + 1, np.int64)
    for length, rank, first, each, offset in best_fit(counts, limit).tolist():
        assert rank == placed[length]
        later = [r for n, r, *_ in best_fit(counts, limit).tolist() if n == length and r > rank]
        n = min(later, default=int(counts[length])) - rank
        placed[length] += n
        for i in range(n):
            spot = room.setdefault(first + i // each, set())
            taken = set(range(offset + i % each * length, offset + (i % each + 1) * length))
            assert not spot & taken
            spot |= taken
    assert (placed == counts).all()
    assert all(spot == set(range(len(spot))) and len(spot) <= limit for spot in room.values())
    assert sorted(room) == list(range(len(room)))
    assert len(room) == _one_by_one(np.repeat(np.arange(limit + 1), counts).tolist(), limit)


def test_plan_does_not_grow_with_counts():
    counts = np.append(0, np.full(300, 10**9 + 7))
    assert len(best_fit(counts, 300)) < 5000


@pytest.mark.parametrize("slice_tokens", [1 << 24, 40])
def test_ranks_in_slices(spark, slice_tokens):
    """Pieces of one length, many of them equal, get places of their own however they are sliced."""
    rows = [(i // 3, i % 3, [7, 7, 7, 3, 10][i % 5], f"x{i}") for i in range(90)] + [(None, 0, 4, "y")] * 2
    pieces = spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint, slice string")
    packed = pack(pieces, 10, slice_tokens).collect()
    assert sorted(r.slice for r in packed) == sorted(r[3] for r in rows)
    spots = [(r.sequence_id, r.offset + i) for r in packed for i in range(r.length)]
    assert len(set(spots)) == len(spots) == sum(r[2] for r in rows)


def test_sequences_hold_the_library_tokens(spark, vocabulary):
    texts = ["", None, " \n", "One two's, 33!", "a" * 3000, "naïve œuvre … 漢字", "<|endoftext|> x", "word " * 700, "it's " * 90]
    texts += [f"number {i} " * (i % 40) for i in range(60)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(3, texts[3], 0)], "doc_id bigint, text string, piece int")
    packed = packed_sequences(docs.repartition(3), vocabulary, limit=256).collect()
    library = Tokenizer.from_file(vocabulary)
    found, sequences = {}, {}
    for r in packed:
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length and r.start == 256 * r.piece
        found.setdefault(r.doc_id, {})[r.piece] = ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        whole = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert [found[i][k] for k in sorted(found[i])] == [whole[k : k + 256] for k in range(0, len(whole), 256)]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256


def test_empty_table(spark, vocabulary):
    assert packed_sequences(spark.createDataFrame([], "doc_id bigint, text string"), vocabulary).collect() == []
