"""Find benchmark passages in training texts, and take them out.

The benchmark's word windows are broadcast as a table of hashes. Every
training text is read once; a window whose hash is in the table is compared
word by word with the benchmark before it counts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from seqwatch.llm.rows import row_key, without_rows
from seqwatch.llm.scan import scan_texts
from seqwatch.llm.words import ALNUM, window_hashes, word_hashes
from seqwatch.sources.tables import read_table

#: Words in a window. A shorter item is one window as a whole.
WINDOW = 13
#: The benchmark is broadcast in blocks of so many words, which a task loads one after the other.
BLOCK_WORDS = 1_000_000

SCHEMA = (
    "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
    "contaminated boolean, hits array<struct<first:int,last:int>>"
)


class Passages:
    """Windows of some benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.items = items
        vocabulary = list({word for _, words in items for word in words})
        self.known = dict(zip(vocabulary, word_hashes(vocabulary).tolist(), strict=True))
        self.places = defaultdict(lambda: defaultdict(list))
        for i, (_, words) in enumerate(items):
            size = min(window, len(words))
            for at, h in enumerate(window_hashes(word_hashes(words), size).tolist()):
                self.places[size][h].append((i, at))

    def find(self, words: list[bytes], hit: np.ndarray) -> set[str]:
        """Mark the words that lie in a window of an item; the ids of these items."""
        hashes = np.fromiter(map(self.known.get, words, repeat(0)), np.uint64, len(words))
        # Unknown words before each place: a window with one can't be the benchmark's.
        unknown = np.concatenate([[0], np.cumsum(hashes == 0)])
        ids = set()
        for size, places in self.places.items():
            starts = np.flatnonzero(unknown[size:] == unknown[:-size]) if size <= len(words) else ()
            if not len(starts):
                continue
            windows = window_hashes(hashes, size)[starts]
            for start, h in zip(starts.tolist(), windows.tolist(), strict=True):
                for i, place in places.get(h, ()):
                    item, other = self.items[i]
                    if words[start : start + size] == other[place : place + size]:
                        hit[start : start + size] = True
                        ids.add(item)
        return ids


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The benchmark's words, in blocks of a bounded size."""
    block, held = [], 0
    rows = benchmark.where("item_id is not null and text is not null").selectExpr("cast(item_id as string)", "text")
    for item, text in rows.toLocalIterator():
        if words := text.encode().translate(ALNUM).split():
            block.append((item, words))
            held += len(words)
            if held >= BLOCK_WORDS:
                yield block
                block, held = [], 0
    if block:
        yield block


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8))).tolist()
    return [{"first": a, "last": b - 1} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document occurs in the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case. A document is contaminated when at least one word in twenty
    lies in a benchmark window. ``hits`` holds the first and last word of each
    such stretch. Null and empty texts have no words and are clean; items
    without text or id are left out; repeated rows are judged each for itself.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in _blocks(benchmark)]

    def start():
        loaded = [Passages(blocks[0].value, window)] if len(blocks) == 1 else None

        def find(keys, texts):
            parts = [text.translate(ALNUM).split() for text in texts]
            hits = [np.zeros(len(words), bool) for words in parts]
            items = [set() for _ in parts]
            for passages in loaded or (Passages(block.value, window) for block in blocks):
                for i, words in enumerate(parts):
                    items[i] |= passages.find(words, hits[i])
            n_hit = [int(hit.sum()) for hit in hits]
            return {
                "doc_id": keys,
                "n_words": [len(words) for words in parts],
                "n_hit": n_hit,
                "n_items": [len(x) for x in items],
                "items_sha256": [hashlib.sha256(",".join(sorted(x)).encode()).hexdigest() for x in items],
                "contaminated": [n > 0 and 20 * n >= len(words) for n, words in zip(n_hit, parts, strict=True)],
                "hits": [_spans(hit) for hit in hits],
            }

        return find

    return scan_texts(docs, start, SCHEMA)


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that aren't contaminated, with all their columns; rows are judged each by its own text."""
    judged = contamination(docs.select(row_key(docs).alias("doc_id"), "text"), benchmark, window)
    return without_rows(docs, judged.where("contaminated").select("doc_id"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Contamination of every document by the benchmark table."""
    return contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
