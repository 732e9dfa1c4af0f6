"""Toxic documents and the sentences that make them so.

Only documents have labels, but few of their sentences are toxic. Each
sentence gets a probability from its words; a document is toxic unless all its
sentences are clean (noisy-or). The words' weights are learned from document
labels through that rule, so that the blame falls on the sentences which
toxic documents have and clean ones lack.

A sentence without evidence counts the less the more sentences its document
has. Neutral texts thus score alike at every length.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqwatch.llm.scan import scan_texts
from seqwatch.llm.words import ALNUM, word_hashes
from seqwatch.sources.tables import read_table

#: The weights are learned from so many labelled documents at most, chosen by a hash of their id.
SAMPLE = 3_000
#: Lengths of the beginnings of a word, in bytes, that count beside the word itself.
STEMS = (4, 5, 6)
#: Weights of words that a task keeps before it starts afresh.
KEPT = 500_000
#: Words are told apart by so many bits of their hash.
BITS = 18
ROUNDS, RATE, SHRINK = 60, 0.3, 2e-5
#: A word is learned only if so many standard deviations speak for it.
DEVIATIONS = 4.5
SENTENCE_END = re.compile(rb"[.!?]+\s|\n+")


def _sentences(text: bytes) -> list[set[bytes]]:
    """Distinct words of each sentence."""
    return [set(part.translate(ALNUM).split()) for part in SENTENCE_END.split(text)]


def _features(words: list[bytes]) -> np.ndarray:
    """Buckets of each word: its own and those of its first bytes, which inflected forms share."""
    stems = [[w + b"*" if len(w) < n else w[:n] for w in words] for n in STEMS]
    hashes = np.stack([word_hashes([b"=" + w for w in words]), *map(word_hashes, stems)], 1)
    return (hashes >> np.uint64(64 - BITS)).astype(np.int32)


def _log_clean(words: np.ndarray, sentence: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Log-probability that each sentence is clean."""
    return -np.logaddexp(0, np.bincount(sentence, weights[words], len(bias)) + bias)


class Examples:
    """Sentences of labelled documents, with those words only that tell toxic documents from clean ones."""

    def __init__(self, texts: list[bytes], toxic: list[int]):
        parts = [_sentences(text) for text in texts]
        flat = [sentence for document in parts for sentence in document]
        vocabulary = {w: i for i, w in enumerate(set().union(*flat))}
        sizes = np.fromiter(map(len, flat), np.int64, len(flat))
        words = np.fromiter((vocabulary[w] for sentence in flat for w in sentence), np.int64, sizes.sum())
        features = _features(list(vocabulary))[words]
        self.words = features.ravel()
        self.sentences = np.repeat(np.arange(len(flat), dtype=np.int32), sizes * features.shape[1])
        self.documents = np.repeat(np.arange(len(parts), dtype=np.int32), list(map(len, parts)))
        self.toxic = np.array(toxic, float)
        kept = self._telling()[self.words]
        self.words, self.sentences = self.words[kept], self.sentences[kept]


    def _telling(self) -> np.ndarray:
        """Buckets that are in more, or fewer, toxic documents than chance would put there."""
        pairs = np.unique(self.documents[self.sentences].astype(np.int64) << BITS | self.words)
        words = pairs & (1 << BITS) - 1
        having = np.bincount(words, minlength=1 << BITS)
        toxic = np.bincount(words, self.toxic[pairs >> BITS], 1 << BITS)
        share, rest = self.toxic.mean(), 1 - having / len(self.toxic)
        spread = np.sqrt(np.maximum(having * rest * share * (1 - share), 0.25))
        return (np.abs(toxic - having * share) > DEVIATIONS * spread) & (having > 2)


def learn(texts: list[bytes], toxic: list[int]) -> tuple[np.ndarray, float]:
    """Weights of word buckets and the bias of a sentence, by gradient ascent on the documents' likelihood."""
    weights = np.zeros(1 << BITS)
    share = (sum(toxic) + 0.5) / (len(toxic) + 1)
    if not sum(toxic) or sum(toxic) == len(toxic):
        return weights, float(np.log(share / (1 - share)))
    data = Examples(texts, toxic)
    n_documents = len(texts)
    bias = float(np.log(share))
    others = np.log(np.bincount(data.documents, minlength=n_documents))[data.documents]
    speed, bias_speed = np.full(1 << BITS, 1e-8), 1e-8
    for _ in range(ROUNDS):
        clean = _log_clean(data.words, data.sentences, weights, bias - others)
        whole = np.minimum(np.bincount(data.documents, clean, n_documents), -1e-9)
        # Derivative of the log-likelihood by each document's log-probability of being clean.
        slope = np.where(data.toxic > 0, -np.exp(whole) / -np.expm1(whole), 1.0)
        step = -slope[data.documents] * -np.expm1(clean)
        gradient = np.bincount(data.words, step[data.sentences], 1 << BITS) / n_documents
        gradient -= SHRINK * np.sign(weights)
        speed += gradient**2
        weights += RATE * gradient / np.sqrt(speed)
        weights[np.abs(weights) < RATE * SHRINK] = 0
        total = step.sum() / n_documents
        bias_speed += total**2
        bias += 0.5 * RATE * total / np.sqrt(bias_speed)
    return weights, float(bias)


class Weights(dict):
    """The weight of each word, with that of its beginnings."""

    def __init__(self, buckets: np.ndarray):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, word: bytes) -> float:
        if len(self) >= KEPT:
            self.clear()
        self[word] = weight = float(self.buckets[_features([word])].sum())
        return weight


def probabilities(text: bytes, weights: Weights, bias: float) -> np.ndarray:
    """Probability that each sentence is toxic."""
    evidence = np.array([sum(map(weights.__getitem__, words)) for words in _sentences(text)])
    return 1 / (1 + np.exp(np.log(len(evidence)) - evidence - bias))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document is toxic, and its worst sentence.

    Labels are learned from documents whose crc32 of the id isn't a multiple
    of 5; the others are held out. Null and empty texts get the score of a
    sentence without known words. Repeated rows get equal scores; a row
    without an id counts as not held out and isn't learned from. ``sentence``
    numbers the sentences from 0.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(~held_out)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = rows.dropDuplicates(["doc_id"]).select("text", "toxic").collect()
    texts, toxic = [row.text.encode() for row in rows], [row.toxic for row in rows]
    model = docs.sparkSession.sparkContext.broadcast(learn(texts, toxic))

    def start():
        buckets, bias = model.value
        weights = Weights(buckets)

        def score(keys, texts):
            found = [probabilities(text, weights, bias) for text in texts]
            scores = [float(1 - np.prod(1 - p)) for p in found]
            worst = [int(p.argmax()) for p in found]
            return {"doc_id": keys, "score": scores, "sentence": worst}

        return score

    scored = scan_texts(docs, start, "doc_id bigint, score double, sentence int")
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "sentence",
    )


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    return toxicity(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
