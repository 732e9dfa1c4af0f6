"""A hidden Markov language model of word sequences.

Words are counted over all training texts. The most common ones are symbols of
the model, the others share one symbol and are told apart by their count. So
the model's size is fixed, and yet each text gets a proper probability. A
first model is fitted to a sample; then every round of Baum-Welch adds up the
expected counts of all training texts over all partitions. A text's
likelihood is that of the scaled forward recursion over all its tokens.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqwatch.llm.scan import scan_texts
from seqwatch.llm.words import word_hashes
from seqwatch.sources.tables import read_table
from seqwatch.storage import materialize

STATES = 8
#: Words with a symbol of their own, the end of a text among them.
SYMBOLS = 8191
#: Words whose counts every task knows; the counts of rarer ones are joined.
TABLE = 1 << 18
#: Rounds of training, each over all texts.
ROUNDS = 6
#: Counted for each word beside what is seen, also for one unknown word.
PRIOR = 0.1
#: Tokens in a stretch that a round works on by itself, and in all stretches side by side, which bounds the memory.
STRETCH = 128
BLOCK = STRETCH * 2048
END = int(word_hashes([b"\n"]).view(np.int64)[0])


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, one text after the other, and the number of each text's tokens."""
    parts = [text.lower().split() for text in texts]
    for part in parts:
        part.append(b"\n")
    return word_hashes([w for part in parts for w in part]).view(np.int64), np.array(list(map(len, parts)))


def _count(docs: DataFrame) -> DataFrame:
    def start():
        def count(_, texts):
            word, n = np.unique(_tokens(texts)[0], return_counts=True)
            return {"word": word, "n": n}

        return count

    return scan_texts(docs, start, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _encoded(docs: DataFrame, common: list[tuple[int, int]]) -> DataFrame:
    """Each text as symbols, with sums over the words whose counts the tasks know, and the other words."""
    pairs = np.array(common, np.int64).reshape(-1, 2)
    order = np.argsort(pairs[:, 0])
    shared = docs.sparkSession.sparkContext.broadcast((pairs[order, 0], order, np.log10(pairs[order, 1] + PRIOR)))

    def start():
        words, ranks, logs = shared.value

        def encode(keys, texts):
            tokens, sizes = _tokens(texts)
            at = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
            known = words[at] == tokens if len(words) else np.zeros(len(tokens), bool)
            symbols = np.where(known, ranks[at], SYMBOLS) if len(words) else np.full(len(tokens), SYMBOLS)
            symbols = np.minimum(symbols, SYMBOLS).astype(np.uint16)
            weight = np.where(known, logs[at], 0) if len(words) else np.zeros(len(tokens))
            first = np.cumsum(sizes) - sizes
            parts = list(zip(first.tolist(), (first + sizes).tolist(), strict=True))
            return {
                "doc_id": keys,
                "n_tokens": sizes,
                "symbols": [symbols[a:b].tobytes() for a, b in parts],
                "n_common": np.add.reduceat(known, first, dtype=np.int64),
                "log_all": np.add.reduceat(weight, first),
                "log_shared": np.add.reduceat(np.where(symbols == SYMBOLS, weight, 0), first),
                "n_shared": np.add.reduceat(symbols == SYMBOLS, first, dtype=np.int64),
                "rare": [tokens[a:b][~known[a:b]] for a, b in parts],
            }

        return encode

    schema = "doc_id bigint, n_tokens bigint, symbols binary, n_common bigint, log_all double, log_shared double, "
    return scan_texts(docs, start, schema + "n_shared bigint, rare array<bigint>")


class Model:
    """Start, transition and emission probabilities."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        """Takes expected counts and keeps every probability above zero."""
        self.start = (start + 0.1) / (start + 0.1).sum()
        self.move = (move + 0.1) / (move + 0.1).sum(1, keepdims=True)
        share = (emit.sum(1) + PRIOR) / (emit.sum() + PRIOR * len(emit))
        self.emit = (emit + 20 * share[:, None]) / (emit.sum(0) + 20)

    def expected(self, symbols: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of starts, moves and emissions over texts that stand one after the other."""
        blocks = (symbols[i : i + BLOCK] for i in range(0, max(1, len(symbols)), BLOCK))
        start, move, emit = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(self.emit)
        for part in (self._expected(block, end) for block in blocks):
            for total, found in zip((start, move, emit), part, strict=True):
                total += found
        return start, move, emit

    def _expected(self, symbols: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        steps = min(STRETCH, max(1, len(symbols)))
        rows = -(-len(symbols) // steps)
        grid = np.full(rows * steps, -1)
        grid[: len(symbols)] = symbols
        grid = grid.reshape(rows, steps).T
        there = (grid >= 0).astype(float)
        seen = self.emit[grid] * there[..., None] + (1 - there[..., None])
        forward = np.empty((steps, rows, STATES))
        scale = np.empty((steps, rows, 1))
        now = np.broadcast_to(self.start, (rows, STATES))
        for t in range(steps):
            now = now * seen[t]
            scale[t] = now.sum(1, keepdims=True)
            forward[t] = now = now / scale[t]
            # After the end of a text the next one starts afresh.
            now = np.where(grid[t][:, None] == end, self.start, now @ self.move)
        start, move = np.zeros(STATES), np.zeros((STATES, STATES))
        back = np.ones((rows, STATES))
        state = np.empty_like(forward)
        for t in range(steps - 1, -1, -1):
            state[t] = forward[t] * back * there[t][:, None]
            ahead = back * seen[t] / scale[t]
            if t:
                fresh = (grid[t - 1] == end)[:, None]
                start += (state[t] * fresh).sum(0)
                move += (forward[t - 1] * ~fresh * there[t][:, None]).T @ ahead
                back = np.where(fresh, 1.0, ahead @ self.move.T)
        flat = grid.ravel()
        emit = np.stack([np.bincount(flat + 1, s, len(self.emit) + 1)[1:] for s in state.reshape(-1, STATES).T], 1)
        return start, move * self.move, emit

    def likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each sequence of symbols."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        sizes = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order])
        first = np.array([0, *accumulate(sizes[:-1].tolist())])
        total = np.zeros(len(texts))
        now = np.broadcast_to(self.start, (len(texts), STATES))
        active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
        for t, n in enumerate(active.tolist()):
            now = now[:n] * self.emit[flat[first[:n] + t]]
            scale = now.sum(1)
            total[:n] += np.log10(scale)
            now = (now / scale[:, None]) @ self.move
        found = np.empty(len(texts))
        found[order] = total
        return found


def _first_model(counts: np.ndarray) -> Model:
    """States that seldom change; their words are those of all texts and differ by chance."""
    spread = np.random.default_rng(1).uniform(0.5, 1.5, (SYMBOLS + 1, STATES))
    return Model(np.ones(STATES), np.eye(STATES) * 100 + 1, counts[:, None] * spread)


def _commonest(counts: DataFrame) -> list[tuple[str, int]]:
    """Up to ``TABLE`` of the commonest words and their numbers; all words if there aren't more.

    How many words there are of about each frequency tells where to cut, so
    that no partition sends words which are not among them.
    """
    level = F.floor(F.log2("n") * 8)
    left, lowest, share = TABLE, None, 0.0
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level"))
    for row in levels.collect():  # eight for each doubling of the frequency
        lowest, share = row["level"], min(1.0, 0.95 * left / row["count"] if row["count"] > left else 1.0)
        left -= row["count"]
        if left <= 0:
            break
    # Of the last level a share, chosen by hash.
    chosen = (level > lowest) | ((level == lowest) & (F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share * (1 << 20)))
    found = [tuple(row) for row in counts.where(chosen).collect()] if lowest is not None else []
    return sorted(found, key=lambda word: (-word[1], word[0]))


def _round(encoded: DataFrame, model: Model, end: int) -> Model:
    """One round of Baum-Welch over all texts: each task's expected counts, added up."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def start():
        own = shared.value

        def expect(_, texts):
            first, move, emit = own.expected(np.frombuffer(b"".join(texts), np.uint16).astype(np.int64), end)
            rows = np.concatenate([emit, move, first[None]])
            kept = np.flatnonzero(rows.any(1))
            return {"row": kept, **{f"s{i}": rows[kept, i] for i in range(STATES)}}

        return expect

    columns = [f"s{i}" for i in range(STATES)]
    counts = scan_texts(encoded, start, "row int, " + ", ".join(f"{c} double" for c in columns), text="symbols")
    total = np.zeros((SYMBOLS + 1 + STATES + 1, STATES))
    for row, *values in counts.groupBy("row").agg(*(F.sum(c) for c in columns)).collect():
        total[row] = values
    return Model(total[-1], total[-1 - STATES : -1], total[: SYMBOLS + 1])


def likelihoods(docs: DataFrame) -> DataFrame:
    """Log10 probability of each text under the model, and under word counts alone.

    A-Z count as lower case, a word is a run without ASCII white space, and
    each text ends with one more token. Texts whose crc32 of the id is a
    multiple of 10 are held out from all counts and training. Null and empty
    texts consist of their end; a row without an id is trained on; repeated
    rows count each time.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    counts = materialize(_count(docs.where(~held_out)))
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = _commonest(counts)
    end = next((i for i, (word, _) in enumerate(common[:SYMBOLS]) if word == END), SYMBOLS)

    row = F.monotonically_increasing_id()
    encoded = materialize(_encoded(docs, common)).withColumns({"row": row, "held_out": held_out})
    training = encoded.where("not held_out")
    of_symbols = [c for _, c in common[:SYMBOLS]]
    model = _first_model(np.array([*of_symbols, *[0] * (SYMBOLS - len(of_symbols)), n - sum(of_symbols)], float))
    for _ in range(ROUNDS if n else 0):
        model = _round(training, model, end)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        own = shared.value

        def score(keys, texts):
            return {"row": keys, "model": own.likelihoods([np.frombuffer(t, np.uint16) for t in texts])}

        return score

    scored = scan_texts(encoded, start, "row bigint, model double", key="row", text="symbols")
    rare = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + PRIOR)).alias("log_rare"))
    )
    shared_n = n - sum(c for _, c in common[:SYMBOLS])
    shared_words = max(0, distinct - SYMBOLS)
    log_n = float(np.log10(n + PRIOR * (distinct + 1)))
    log_shared = float(np.log10(shared_n + PRIOR * (shared_words + 1)))
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return encoded.join(scored, "row").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log_all") + log_rare - F.col("n_tokens") * log_n).alias("base_score"),
        (F.col("model") + F.col("log_shared") + log_rare - F.col("n_shared") * log_shared).alias("score"),
    )


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Likelihood of every document."""
    return likelihoods(read_table(spark, base, "documents"))
