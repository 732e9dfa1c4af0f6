"""Remove passages that stand earlier in the corpus, word for word.

A passage counts from 20 words. Each window of so many words is named by its
smallest 8-word fingerprint, its anchor. Equal windows have equal anchors, so
windows whose anchor stands only once in the corpus are left aside, which
spares most of the shuffle. The others are dealt out by anchor, all windows
around one place of an anchor in one row, and there the first place of each
is found by a minimum.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqwatch.llm.scan import scan_texts
from seqwatch.llm.words import mix, window_hashes, word_hashes
from seqwatch.sources.tables import read_table
from seqwatch.storage import materialize

WINDOW, ANCHOR = 20, 8
#: Repeated anchors are marked in a table of so many bits for each, within these bounds. Collisions only let
#: more windows through.
MARKS_EACH, FEWEST_MARKS, MOST_MARKS = 16, 1 << 16, 1 << 29
LAST = np.iinfo(np.int64).max


def _anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window and its place."""
    grams = window_hashes(hashes, ANCHOR)
    spans = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - ANCHOR + 1)
    place = np.arange(len(spans)) + spans.argmin(1)
    return grams[place], place


def _hashes(texts: list[bytes]) -> list[np.ndarray]:
    return [h if len(h) >= WINDOW else h[:0] for h in (word_hashes(text.split()) for text in texts)]


def _repeated(docs: DataFrame) -> np.ndarray:
    """Marks of all anchors that stand in two places or more, as bits."""
    def start():
        def find(_, texts):
            found = [np.zeros(0, np.uint64)]
            for hashes in filter(len, _hashes(texts)):
                anchor, place = _anchors(hashes)
                found.append(anchor[np.diff(place, prepend=-1) > 0])
            anchor, n = np.unique(np.concatenate(found), return_counts=True)
            return {"anchor": anchor.view(np.int64), "n": n}

        return find

    anchors = scan_texts(docs, start, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))
    anchors = materialize(anchors.where("n > 1").select("anchor"))
    size = min(max(anchors.count() * MARKS_EACH, FEWEST_MARKS), MOST_MARKS).bit_length()
    marks = anchors.select(F.shiftrightunsigned("anchor", 64 - size).alias("mark"))
    words = marks.groupBy(F.shiftright("mark", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(mark % 64 as int))")).alias("bits")
    )
    table = np.zeros((1 << size) // 64, np.int64)
    for batch in words.select("word", "bits").toArrow().to_batches():
        table[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return table


def _later(docs: DataFrame) -> DataFrame:
    """Runs of windows, from ``first`` to ``last``, that stand earlier in the corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(_repeated(docs))

    def start():
        table = shared.value
        shift = np.uint64(64 - (64 * len(table)).bit_length() + 1)

        def place(keys, texts):
            parts = []
            for i, hashes in enumerate(_hashes(texts)):
                if len(hashes):
                    anchor, spot = _anchors(hashes)
                    mark = (anchor >> shift).astype(np.int64)
                    found = np.flatnonzero(table[mark >> 6] >> (mark & 63) & 1)
                    window = window_hashes(hashes, WINDOW)[found]
                    parts.append((window, anchor[found], spot[found], np.full(len(found), i), found))
            empty = np.zeros(0, np.uint64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
            windows, anchor, spot, row, at = map(np.concatenate, zip(empty, *parts, strict=True))
            ids = np.array([LAST if k["doc_id"] is None else k["doc_id"] for k in keys], np.int64)
            texts_of = np.array([k["text_key"] for k in keys], np.int64)
            # Of equal windows in this batch only the first can be the first of all.
            order = np.lexsort((at, ids[row], windows))
            alike = np.zeros(len(order), bool)
            alike[1:] = windows[order[1:]] == windows[order[:-1]]
            first = order[np.maximum.accumulate(np.where(alike, 0, np.arange(len(order))))]
            known = np.zeros(len(order), bool)
            known[order] = (ids[row[order]] != ids[row[first]]) | (at[order] != at[first])
            # Neighbouring windows go on as one row: known copies, and the others around one place of an anchor.
            spot = np.where(known, -1, spot)
            head = np.ones(len(row), bool)
            head[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1) | (spot[1:] != spot[:-1])
            head = np.flatnonzero(head)
            tail = np.append(head[1:], len(row))[: len(head)]
            # Known copies get names that spread them evenly.
            name = np.where(known[head], mix(texts_of[row[head]].view(np.uint64) + at[head].astype(np.uint64)), anchor[head])
            kept = np.append(0, np.cumsum(~known))
            return {
                "anchor": name.view(np.int64),
                "doc": ids[row[head]],
                "text_key": texts_of[row[head]],
                "first": at[head],
                "more": np.where(known[head], tail - head - 1, 0),
                "windows": pa.ListArray.from_arrays(
                    pa.array(kept[np.append(head, len(row))], pa.int32()), pa.array(windows[~known].view(np.int64))
                ),
            }

        return place

    schema = "anchor bigint, doc bigint, text_key bigint, first int, more int, windows array<bigint>"
    places = scan_texts(docs.withColumn("key", F.struct("doc_id", "text_key")), start, schema, key="key")
    windows = places.repartition("anchor").select(
        "anchor", "doc", "text_key", "first", "more", F.posexplode_outer("windows").alias("nth", "window")
    )
    windows = windows.withColumn("first", F.col("first") + F.coalesce("nth", F.lit(0)))
    spot, known = F.struct("doc", "first"), F.isnull("window")
    earliest = F.min(F.when(~known, spot)).over(Window.partitionBy("anchor", "window"))
    later = windows.withColumn("earliest", earliest).where(known | (spot > F.col("earliest")))
    return later.select("text_key", "first", (F.col("first") + F.col("more")).alias("last"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The words of each text that are left, joined by one space, and how many were removed.

    A word, a run without ASCII white space, goes if it lies in a window of 20
    words that also starts earlier: in a document with a smaller id, or
    earlier in the same one. All windows are judged on the texts as given.
    Null, empty and short texts lose nothing. Rows without an id come last;
    rows that share an id count as one document, so equal ones don't remove
    each other.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    both = F.shiftleft(F.col("first").cast("bigint"), 32) + F.col("last")
    runs = _later(keyed).groupBy("text_key").agg(F.collect_set(both).alias("runs"))

    def start():
        def cut(keys, texts):
            kept, n_words, n_removed = [], [], []
            for key, text in zip(keys, texts, strict=True):
                words = text.split()
                n_words.append(len(words))
                if key["runs"]:
                    runs, edges = np.array(key["runs"], np.int64), np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, runs >> 32, 1)
                    np.add.at(edges, (runs & 0xFFFFFFFF) + WINDOW, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            return {"doc_id": [k["doc_id"] for k in keys], "n_words": n_words, "n_removed": n_removed, "text": kept}

        return cut

    joined = keyed.join(runs, "text_key", "left").select(F.struct("doc_id", "runs").alias("key"), "text")
    return scan_texts(joined, start, "doc_id bigint, n_words bigint, n_removed bigint, text string", key="key")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without repeated passages, as a digest."""
    left = remove_repeats(read_table(spark, base, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
