"""The pipeline's stages on a small corpus with rubbish and copies."""

import corpus_pipeline
from tests.llm.rows import odd_texts, prose, table


def test_stages_keep_clean_documents(spark, tmp_path):
    clean = [(k, prose(k, 150, lang), lang) for k, lang in enumerate(["en", "de", "fr"] * 12)]
    copies = [(100 + k, text + " end", lang) for k, text, lang in clean[:9]]
    odd = [(200 + k, text, None) for k, text in enumerate(odd_texts()) if not text or len(text) < 1000]
    docs = table(spark, clean + copies + odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = kept.cache()
        assert {row["doc_id"] for row in docs.collect()} >= {k for k, _, _ in clean}, name
    assert {row["doc_id"] for row in docs.collect()} == {k for k, _, _ in clean}
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path))
    assert {row["doc_id"] for row in packed.collect()} == {k for k, _, _ in clean}


def test_empty_corpus(spark, tmp_path):
    docs = table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.collect() == []


def test_repeated_rows_are_kept_once(spark, tmp_path):
    docs = table(spark, [(1, prose(1, 90)), (1, prose(1, 90)), (2, prose(2, 90)), (3, prose(1, 90)), (None, prose(3, 90)), (None, prose(3, 90)), (None, prose(4, 90))])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert sorted(map(repr, ((row["doc_id"], row["text"]) for row in kept.collect()))) == sorted(map(repr, [(1, prose(1, 90)), (2, prose(2, 90)), (None, prose(3, 90)), (None, prose(4, 90))]))
