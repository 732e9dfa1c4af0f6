"""Token counts, encoding and decoding against the tokenizers library itself."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from seqwatch.llm.bpe_codec import LEAF, Codec, digests, encode_decode
from seqwatch.llm.token_counts import count_tokens

ODD = [
    None, "", " ", "\n\n", "The cat's 12 hats,  and\tmore…", "don't DON'T we'll", "a<|endoftext|>b <|startoftext|>",
    "ÀÉÎ œuvre Œ ß ½ ²³ ª", "日本語 текст Σς ǅ é", "x\x1cy\x1f z\x85w\xa0v", "#" * 3000, "ab" * 5000,
    "word " * 2000, "é" * 1500, "1234567890" * 300,
]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _library(name):
    t = Tokenizer.from_file(_path(name))
    t.no_truncation()
    t.no_padding()
    return t


def _docs(spark, texts):
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, n_tokens string")


def _texts(sample):
    import pyarrow.parquet as pq

    return ODD + pq.read_table(f"{sample}/documents.parquet", columns=["text"])["text"].to_pylist()


def test_counts_equal_the_library(spark, sample):
    texts = _texts(sample)
    library = _library("byte_bpe_50k.json")
    got = {r.doc_id: r for r in count_tokens(_docs(spark, texts), _path("byte_bpe_50k.json")).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 512)


def test_ids_and_decoded_text_equal_the_library(spark, sample):
    texts = _texts(sample)
    library = _library("word_bpe_49k.json")
    encoded = encode_decode(_docs(spark, texts), _path("word_bpe_49k.json")).cache()
    real = {r.doc_id: r for r in encoded.collect()}
    rows = digests(encoded).collect()
    assert len(rows) == len(texts) + 1
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.doc_id: r for r in rows}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), sha(" ".join(map(str, ids))))
        assert got[i].decoded_sha256 == sha(decoded)
        assert (real[i].ids, real[i].decoded) == (ids, decoded)


@pytest.mark.parametrize("letters", ["ab", "aeinrst", "abcdefghijklmnopqrstuvwxyz", "#*%&", "éàñbc", "a"])
def test_long_unbroken_text_is_joined_exactly(letters):
    rng = random.Random(7)
    library, codec = _library("word_bpe_49k.json"), Codec(open(_path("word_bpe_49k.json"), encoding="utf-8").read())
    for size in [LEAF + 1, 2 * LEAF, 3 * LEAF + 5, 9000]:
        text = "".join(rng.choices(letters, k=size))
        assert codec.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_every_plain_character_splits_as_the_library_does():
    from seqwatch.llm.pretokens import WITH_SPACE, WITHOUT_SPACE, PLAIN

    byte, word = _library("byte_bpe_50k.json"), _library("word_bpe_49k.json")
    for c in map(chr, range(0x300)):
        if PLAIN.fullmatch(c):
            text = f"a{c}b 1{c}2 {c} {c}{c} .{c}!"
            pieces = [text[a:b] for _, (a, b) in byte.pre_tokenizer.pre_tokenize_str(text)]
            assert WITH_SPACE.findall(text) == pieces, repr(c)
            normal = word.normalizer.normalize_str(text)
            pieces = [normal[a:b] for _, (a, b) in word.pre_tokenizer.pre_tokenize_str(normal)]
            assert WITHOUT_SPACE.findall(text.lower()) == pieces, repr(c)
