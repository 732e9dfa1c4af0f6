"""Pack token sequences of one length from many texts, leaving little room unused.

The plan is made on the histogram of lengths, not on the texts. Best fit puts
the longest pieces first, each into the fullest sequence that has room for it.
Equal pieces in equally full sequences are placed together, so the plan stays
small however many texts there are. Each piece then takes the place planned
for its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from seqwatch.llm.bpe_codec import KEPT, LEAF, Codec
from seqwatch.llm.pretokens import WITHOUT_SPACE, is_plain
from seqwatch.llm.scan import scan_texts
from seqwatch.sources.tables import read_table
from seqwatch.storage import materialize

LIMIT = 2048
#: Mark of the tokens that end a word.
WORD_END = "</w>"
#: Token that ends every text.
END = 0
#: Ranks are counted in slices of about so many tokens, so that no length is sorted in one task.
SLICE_TOKENS = 1 << 24
#: More pieces than any length has.
RANKS = 1 << 46
#: What a piece weighs in a slice beside its tokens.
OVERHEAD = 16


class TokenBytes(dict):
    """Token ids of pre-tokens as little-endian 32-bit numbers."""

    def __init__(self, model: str):
        super().__init__()
        self.codec = Codec(model)
        # For lists of pre-tokens: these are in lower case and need no splitting but at the spaces between them.
        self.words = Tokenizer.from_str(model)
        self.words.no_truncation()
        self.words.no_padding()
        self.words.normalizer = None
        bytes_as_signs = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), bytes_as_signs])
        self.closes_word = np.array([name.endswith(WORD_END) for name in self.codec.names])

    def learn(self, pieces: set[str]) -> None:
        """Encode new pre-tokens together, which takes a third of the time of one by one."""
        new = [p for p in pieces if p not in self]
        if len(self) + len(new) > KEPT:
            # Common words stand in these texts too; they stay.
            known = {p: self[p] for p in pieces if p in self}
            self.clear()
            self.update(known)
        short = [p for p in new if len(p) <= LEAF]
        if short:
            [found] = self.words.encode_batch_fast([" ".join(short)], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = (np.flatnonzero(self.closes_word[ids]) * 4 + 4).tolist()
            ids = ids.tobytes()
            self.update(zip(short, (ids[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
        for piece in new:
            if len(piece) > LEAF:
                self[piece] = np.array([i for i, _ in self.codec.tree(piece)], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [WITHOUT_SPACE.findall(t.lower()) if is_plain(t, self.codec.special) else None for t in texts]
        self.learn(set().union(*filter(None, split)))
        return [
            np.array(self.codec.encode(text), "<u4").tobytes() if pieces is None else b"".join(map(self.__getitem__, pieces))
            for text, pieces in zip(texts, split, strict=True)
        ]


@lru_cache(maxsize=1)
def _tokens(model: str) -> TokenBytes:
    """Kept by the Python worker from task to task."""
    return TokenBytes(model)


def token_pieces(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT, end: int = END) -> DataFrame:
    """The texts as token ids (``ids``, little-endian 32-bit), cut where they exceed ``limit``.

    Every text ends with the token ``end``, so a null or empty one is that
    token alone. ``start`` counts the text's tokens before the piece. A text of
    any length gives whole pieces and a last one that may be shorter. Repeated
    rows each have pieces of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    last = np.array([end], "<u4").tobytes()

    def start():
        tokens = _tokens(shared.value)

        def cut(keys, texts):
            found = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
            for key, ids in zip(keys, tokens.encode([t.decode() for t in texts]), strict=True):
                ids += last
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    part = ids[at : at + 4 * limit]
                    for name, value in zip(found, (key, piece, at // 4, len(part) // 4, part), strict=True):
                        found[name].append(value)
            return found

        return cut

    return scan_texts(docs, start, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_fit(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length ``n``.

    A row holds length, first rank, first sequence, pieces for each sequence
    and offset of the first: ranks from there on fill one sequence after the
    other until the next row of that length. Rows are in order of length and
    rank. A row stands for a whole range of sequences, so their number depends
    on ``limit`` and not on the counts.
    """
    ranges: list[list[tuple[int, int]]] = [[] for _ in range(limit + 1)]  # by room left: first sequence, how many
    plan, used = [], 0
    for length in range(limit, 0, -1):
        rank, n = 0, int(counts[length])
        room = length
        while rank < n:
            while room < limit and not ranges[room]:
                room += 1
            if room == limit:
                each = limit // length
                first, many = used, -(-(n - rank) // each)
                used += many
            else:
                first, many = ranges[room].pop()
                each = room // length
            full = min(many, (n - rank) // each)
            for sequences, pieces in ((full, each), (min(1, many - full), min(each, n - rank - full * each))):
                if sequences and pieces:
                    plan.append((length, rank, first, pieces, limit - room))
                    ranges[room - pieces * length].append((first, sequences))
                    rank, first, many = rank + sequences * pieces, first + sequences, many - sequences
            if many:
                ranges[room].append((first, many))
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, limit: int = LIMIT, slice_tokens: int = SLICE_TOKENS) -> DataFrame:
    """Give each piece a sequence (``sequence_id``) and its place there (``offset``).

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``limit``;
    other columns are kept. Sequences are filled from 0 without gaps. Pieces of
    one length that also agree in doc_id and piece may swap places.
    """
    names = pieces.columns
    row = materialize(pieces.select(F.struct(*names).alias("row"), F.col("length").alias("size")))
    counts = np.zeros(limit + 1, np.int64)
    for size, n in row.groupBy("size").count().collect():  # ``limit`` rows at most
        counts[size] = n
    spark = pieces.sparkSession
    plan = spark.sparkContext.broadcast(best_fit(counts, limit))

    slices = [(i, 1 + int(n) * (i + OVERHEAD) // slice_tokens) for i, n in enumerate(counts) if n]
    slices = F.broadcast(spark.createDataFrame(slices, "size bigint, slices bigint"))
    sliced = row.join(slices, "size").withColumn("slice", F.expr("pmod(xxhash64(row.doc_id, row.piece), slices)"))
    before = Window.partitionBy("size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    first = sliced.groupBy("size", "slice").count().select(
        "size", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    within = F.row_number().over(Window.partitionBy("size", "slice").orderBy("row.doc_id", "row.piece"))
    ranked = sliced.withColumn("within", within).join(first, ["size", "slice"])
    ranked = ranked.select("row", "size", (F.col("first") + F.col("within") - 1).alias("rank"))

    schema = ranked.select("row", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")).schema
    arrow = to_arrow_schema(schema)

    def place(batches):
        length, rank, sequence, each, offset = plan.value.T
        # Length and rank in one number, as the plan is sorted by both.
        keys = length * RANKS + rank
        for batch in batches:
            size, own = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            at = np.searchsorted(keys, size * RANKS + own, "right") - 1
            nth = own - rank[at]
            places = sequence[at] + nth // each[at], offset[at] + nth % each[at] * size
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow[0].type), *map(pa.array, places)], schema=arrow)

    return ranked.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")


def packed_sequences(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """Encode texts and pack them; ``ids`` holds each piece's tokens."""
    return pack(token_pieces(docs, tokenizer_file, limit), limit)


def document_packing(spark: SparkSession, base: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens of the 49k word vocabulary in TOKENIZER_DIR, tokens as a checksum."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, base, "documents"), vocabulary)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
