"""Count the tokens of texts without encoding most of them.

Many pre-tokens are one token as a whole. Which ones is proved beforehand, by
encoding every string of the vocabulary alone. They are counted by lookup;
only other pre-tokens are merged, each distinct one once in a while.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from seqwatch.llm.pretokens import WITH_SPACE, is_plain
from seqwatch.llm.scan import scan_texts
from seqwatch.sources.tables import read_table

SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
#: Lengths of merged pre-tokens that a task keeps before it starts afresh.
KEPT = 500_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary's strings that encode alone as one token."""
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1)


class PieceLengths(dict):
    """Tokens in a pre-token; merges those that it doesn't know yet."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer, self.whole = tokenizer, whole

    def __missing__(self, piece: str) -> int:
        if len(self) > KEPT + len(self.whole):
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[piece] = n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return n


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    The tokenizer must split as byte-level BPE does by default. Null and empty
    texts have no tokens; repeated rows each get their own count.
    """
    model = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(model)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    shared = docs.sparkSession.sparkContext.broadcast((model, whole_tokens(tokenizer)))

    def start():
        text_of_model, whole = shared.value
        own = Tokenizer.from_str(text_of_model)
        own.no_truncation()
        own.no_padding()
        lengths = PieceLengths(own, whole)

        def count(keys, texts):
            n_tokens = []
            for raw in texts:
                text = raw.decode()
                if is_plain(text, special):
                    n_tokens.append(sum(map(lengths.__getitem__, WITH_SPACE.findall(text))))
                else:
                    n_tokens.append(len(own.encode(text, add_special_tokens=False).ids))
            return {
                "doc_id": keys,
                "n_bytes": list(map(len, texts)),
                "n_tokens": n_tokens,
                "over_limit": [n > limit for n in n_tokens],
            }

        return count

    return scan_texts(docs, start, SCHEMA)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of every document under the 50k byte-level vocabulary in TOKENIZER_DIR."""
    return count_tokens(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
