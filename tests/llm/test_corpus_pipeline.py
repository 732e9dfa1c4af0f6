"""Each stage of the corpus pipeline takes effect, and the last sees what the others left."""

import os

from tokenizers import Tokenizer

import corpus_pipeline
from seqwatch.llm import decontaminate, ngram_join, quality


def test_stages_take_effect(spark, tmp_path):
    clean = lambda k, n=60: " ".join(f"t{k}word{i}" for i in range(n))
    passage = " ".join(f"question{i}" for i in range(20))
    rows = [
        (1, clean(1)), (2, clean(2)), (3, clean(2) + " more"), (4, "too short"), (5, clean(5, 30) + " " + passage),
        (6, clean(6) + ' token = "0123456789abcdef0123456789abcdef"'), (7, None), (8, clean(8)), (8, clean(8)),
    ]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    left = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 5, 6, 8, 8], [1, 2, 5, 6, 8], [1, 2, 6, 8], [1, 2, 6, 8]]
    assert [r.text for r in docs.where("doc_id = 6").collect()] == [clean(6) + " [secret]\""]

    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in encoded) == [1, 2, 6, 8]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids for r in encoded)


def test_verdicts_strike_rows_and_not_ids(spark):
    """Documents without an id, or with an id that another text has too, are judged each by its own text."""
    clean = lambda k: " ".join(f"t{k}word{i}" for i in range(60))
    passage = " ".join(f"question{i}" for i in range(20))
    rows = [(None, clean(1)), (None, "too short"), (None, None), (None, passage), (7, clean(2)), (7, clean(3)), (7, ""), (7, passage), (8, clean(2))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    benchmark = spark.createDataFrame([("b1", passage)], "item_id string, text string")
    found = lambda left: sorted(((r.doc_id, r.text) for r in left.collect()), key=repr)
    expected = lambda *places: sorted((rows[i] for i in places), key=repr)
    assert found(quality.good_documents(docs, labels)) == expected(0, 3, 4, 5, 7, 8)
    assert found(decontaminate.clean_documents(docs, benchmark)) == expected(0, 1, 2, 4, 5, 6, 8)
    assert found(ngram_join.without_near_copies(docs)) == expected(0, 1, 2, 3, 4, 5, 6, 7)
