"""Join texts whose word n-grams have a high Jaccard similarity, and group them.

Texts with the same n-grams are one node. Nodes that share a PartEnum
signature are candidates (see ``partenum``). Pairs are tested in two steps, so
that a group of near copies never yields all its pairs: first each node with
one hub of each signature it holds, then, for what lies outside the hub's
component, with the nodes of other components. A bitmap of the n-grams' parity
bounds from below in how many of them two nodes differ and spares most of the
exact comparisons.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqwatch.llm.components import components
from seqwatch.llm.partenum import signatures
from seqwatch.llm.rows import keyed_rows
from seqwatch.llm.scan import scan_texts
from seqwatch.llm.words import shingles
from seqwatch.sources.tables import read_table
from seqwatch.storage import materialize

#: Counters of how common n-grams are, by the top bits of their hash.
SLOTS = 1 << 16
#: 64-bit words in a node's parity bitmap.
BITMAP = 8
#: Documents whose n-grams are needed are picked by their id modulo this, in a table of at most so many rows.
ID_SLOTS = 1 << 17
#: Earlier signatures that a node keeps with each one, to tell which pairs have met before.
EARLIER = 24


def _node(elements: np.ndarray) -> int:
    """Identity of a set of n-grams, as a signed 64-bit number."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes())).astype(np.int64))


def _bitmap(elements: np.ndarray) -> np.ndarray:
    """Parity of the number of elements in each of two to four times as many bins, 64 bins to a number."""
    width = max(BITMAP, 1 << (len(elements) // 32).bit_length())
    odd = np.bincount((elements % np.uint64(64 * width)).astype(np.int64), minlength=64 * width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _folded(bitmap: np.ndarray) -> np.ndarray:
    """The bitmap of the same elements over the smallest number of bins."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, BITMAP), 0)


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """A row for each document, and some rows with nothing but ``slots``: how many n-grams fall into each."""
    shift = np.uint64(64 - SLOTS.bit_length() + 1)

    def start():
        def describe(keys, texts):
            sets = [shingles(text, size) for text in texts]
            bitmaps = [_bitmap(s) if len(s) else None for s in sets]
            slots = np.bincount((np.concatenate(sets) >> shift).astype(np.int64), minlength=SLOTS)
            return {
                "doc_id": [*keys, None],
                "node": [*(_node(s) if len(s) else None for s in sets), None],
                "n_shingles": [*map(len, sets), None],
                "bits": [*(b if b is None else _folded(b) for b in bitmaps), None],
                "fine": [*bitmaps, None],
                "slots": [None] * len(sets) + [slots.astype(np.int32)],
            }

        return describe

    schema = "doc_id bigint, node bigint, n_shingles bigint, bits array<bigint>, fine array<bigint>, slots array<int>"
    return scan_texts(docs, start, schema)


def _signatures(docs: DataFrame, described: DataFrame, size: int, percent: int) -> DataFrame:
    frequency = np.zeros(SLOTS, np.int64)
    slots = described.where("slots is not null").selectExpr("posexplode(slots) as (slot, n)")
    for slot, n in slots.groupBy("slot").agg(F.sum("n")).collect():
        frequency[slot] = n
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def start():
        frequency = shared.value

        def sign(_, texts):
            sets = {_node(s): s for s in (shingles(text, size) for text in texts) if len(s)}
            found = [signatures(s, frequency, percent) for s in sets.values()]
            return {
                "signature": np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64),
                "node": np.repeat(np.array(list(sets), np.int64), list(map(len, found))),
            }

        return sign

    return scan_texts(docs, start, "signature bigint, node bigint")


def _differing(a: str, b: str) -> Column:
    """At least so many elements are in one of two nodes only, by their fine bitmaps."""
    width = F.least(F.size(a), F.size(b))

    def folded(bitmap: str) -> Column:
        halves = F.slice(bitmap, 1, width), F.slice(bitmap, width + 1, width)
        return F.when(F.size(bitmap) > width, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(bitmap))

    odd = F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(odd, F.lit(0), add)


def _may_match(percent: int, apart: Column | None = None) -> Column:
    """False only where the bitmaps prove that two nodes are too different."""
    if apart is None:
        apart = reduce(add, (F.bit_count(F.col("a_bits")[i].bitwiseXOR(F.col("b_bits")[i])) for i in range(BITMAP)))
    return apart * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)


def _side(nodes: DataFrame, side: str) -> DataFrame:
    return nodes.select(*(F.col(c).alias(f"{side}_{c}" if c != "node" else side) for c in ("node", "size", "bits")))


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets of n-grams are similar indeed."""
    fine = nodes.select("node", "size", "fine")
    sides = [fine.select(F.col("node").alias(x), F.col("size").alias(f"{x}_size"), F.col("fine").alias(f"{x}_fine")) for x in "ab"]
    near = F.col("a_size") * percent <= F.col("b_size") * 100, F.col("b_size") * percent <= F.col("a_size") * 100
    pairs = pairs.join(sides[0], "a").join(sides[1], "b").where(near[0] & near[1])
    pairs = materialize(pairs.where(_may_match(percent, _differing("a_fine", "b_fine"))).select("a", "b"))
    wanted = pairs.selectExpr("inline(array(struct(a as node), struct(b as node)))").distinct()
    slot = F.pmod(F.coalesce(F.col("doc_id"), F.lit(0)), F.lit(ID_SLOTS))
    slots = nodes.join(wanted, "node").select(slot.alias("_slot")).distinct()

    def start():
        def describe(_, texts):
            sets = {_node(s): s.view(np.int64) for s in (shingles(text, size) for text in texts) if len(s)}
            return {"node": list(sets), "elements": list(sets.values())}

        return describe

    picked = docs.select("doc_id", "text").join(F.broadcast(slots), slot == F.col("_slot"), "left_semi")
    sets = scan_texts(picked, start, "node bigint, elements array<bigint>").join(wanted, "node", "left_semi")
    # Exact copies are one node: with a row for each, a pair would be compared once for every two copies.
    sets = sets.groupBy("node").agg(F.first("elements").alias("elements"))
    both = pairs.join(sets.alias("x"), F.col("a") == F.col("x.node")).join(sets.alias("y"), F.col("b") == F.col("y.node"))
    common = F.size(F.array_intersect("x.elements", "y.elements"))
    joint = F.size("x.elements") + F.size("y.elements") - common
    return both.where(common * 100 >= joint * percent).select("a", "b")


def _left_over(held: DataFrame, group: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of a signature's nodes that are in two components, one of them not its hub's.

    Two texts of a kind can share hundreds of signatures. Their pair is left
    out where they also share one of the last few before, so that it comes up
    about once; at the first signature that they share it never is.
    """
    grouped = (
        held.where("holders > 2")
        .join(group, "node", "left")
        .withColumn("group", F.coalesce("component", "node"))
        .drop("component")
        .join(group.withColumnRenamed("node", "hub"), "hub", "left")
        .withColumn("apart", F.col("group") != F.coalesce("component", "hub"))
    )
    # Of two nodes in different components one is apart in each signature they share, so these signatures are enough.
    open_ones = grouped.withColumn("open", F.max("apart").over(Window.partitionBy("signature"))).where("open")
    last_few = Window.partitionBy("node").orderBy("signature").rowsBetween(-EARLIER, -1)
    open_ones = open_ones.select("signature", "node", "group", "apart", F.collect_list("signature").over(last_few).alias("before"))
    names = ("node", "before", "group")
    left = open_ones.where("apart").select("signature", *(F.col(c).alias(f"a_{c}") for c in names))
    right = open_ones.select("signature", *(F.col(c).alias(f"b_{c}") for c in names))
    left = left.withColumnRenamed("a_node", "a").join(_side(nodes, "a"), "a")
    right = right.withColumnRenamed("b_node", "b").join(_side(nodes, "b"), "b")
    return left.join(
        right,
        (left.signature == right.signature)
        & (F.col("a_group") != F.col("b_group"))
        & _may_match(percent)
        & ~F.arrays_overlap("a_before", "b_before"),
    ).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The number of distinct word n-grams of each document, and the group it belongs to.

    Two documents are linked when they share at least ``percent`` % of their
    joint n-grams; ``component_id`` is the smallest doc_id that links reach.
    A text of fewer words is one n-gram. Null and empty texts are linked with
    nothing. Repeated rows are in one group, each with a row of its own; a row
    without a doc_id gets the id of its group, if that has any.
    """
    described = materialize(_describe(docs, size))
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bits").alias("bits"),
        F.first("fine").alias("fine"),
    )
    a, b = _side(nodes, "a"), _side(nodes, "b")

    by_signature = Window.partitionBy("signature")
    # Each task signs its texts, so copies of one repeat a node's rows; dealt by signature, these go without a further shuffle.
    signed = _signatures(docs, described, size, percent).repartition("signature").distinct()
    held = materialize(
        signed.select(
            "*",
            F.min("node").over(by_signature).alias("hub"),
            F.max("node").over(by_signature).alias("last"),
            F.count("*").over(by_signature).alias("holders"),
        )
        .where("hub < last")
        .drop("last")
    )
    with_hub = held.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    with_hub = with_hub.join(a, "a").join(b, "b").where(_may_match(percent)).select("a", "b")
    links = materialize(_similar(with_hub, nodes, docs, size, percent))

    rest = _left_over(held, components(links), nodes, percent)
    links = links.union(_similar(rest.distinct(), nodes, docs, size, percent))

    group = components(links)
    label = F.coalesce("component", "node")
    grouped = described.where("slots is null").join(group, "node", "left").withColumn("label", label)
    # Stored first, so that Spark can split the join of a very large group.
    lowest = materialize(grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id")))
    return grouped.join(lowest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all its columns.

    Of repeated rows one stays. Texts that share a doc_id and aren't alike all
    stay, and so do rows without a doc_id.
    """
    keyed = keyed_rows(docs)
    groups = similar_groups(keyed.select(F.col("key").alias("doc_id"), "row.text"), size, percent)
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    named = keyed.where("row.doc_id is not null").select("row.doc_id", "key").distinct().join(groups, "key")
    kept = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key")
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    chosen = keyed.join(kept, "key", "left_semi").withColumn("nth", nth).where("nth = 1")
    return chosen.select("row.*").union(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents, by 5-word n-grams at 80 %."""
    return similar_groups(read_table(spark, base, "documents"))
