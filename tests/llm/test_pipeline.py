"""The stages of the corpus pipeline on odd rows, each by itself and all in a row."""

import corpus_pipeline
from conftest import data_dir
from odd_rows import odd_docs  # fixture


def test_filtering_stages_return_whole_rows_of_their_input(spark, odd_docs):
    docs = odd_docs.selectExpr("*", "'own' AS quality", "-1 AS n_words", "-2 AS n_removed", "'mine' AS clean_text")
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, data_dir("odd"))
        assert left.columns == docs.columns, name
        rows = left.collect()
        assert {(r.quality, r.n_words, r.n_removed, r.clean_text, r.kept, r.start) for r in rows} <= {("own", -1, -2, "mine", 1, "x")}, name
        assert {(r.doc_id, r.source) for r in rows} <= {(r.doc_id, r.source) for r in docs.collect()}, name
        assert stage(spark, empty, data_dir("odd")).count() == 0, name


def test_all_stages_pack_what_is_left(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    pieces = corpus_pipeline.run(spark, data_dir("odd")).collect()
    assert pieces and {p.doc_id for p in pieces} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(p.offset + p.length <= 4096 for p in pieces)


def test_the_classifier_judges_each_kept_text_once(spark, odd_docs, capsys):
    corpus_pipeline.keep_good_documents(spark, odd_docs, data_dir("odd")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
