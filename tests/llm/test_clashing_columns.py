"""Columns of the documents that operators use themselves, or that a stage would update, stay or may lack."""

import corpus_pipeline
from cardlife.llm.line_chunks import drop_repeated_lines
from cardlife.llm.toxicity import drop_toxic
from tests.llm.corpus import documents, lines, prose


def test_own_columns_stay(spark):
    shared = "\n".join(lines(1, 3))
    docs = documents(spark, [(k, f"{prose(k, 5)}\n{shared}") for k in range(4)])
    docs = docs.selectExpr("*", "'mine' as repeats", "doc_id as rejected")
    cleaned = drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r["repeats"], r["n_removed"]) for r in cleaned] == [("mine", 0)] + [("mine", 3)] * 3
    labels = spark.createDataFrame([(0, 0), (1, 0), (2, 0)], "doc_id long, toxic int")
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {(r["rejected"] - r["doc_id"], r["score"]) for r in kept.collect()} <= {(0, 1.5)}


def test_line_stage_without_and_with_text_lengths(spark):
    docs = documents(spark, [(k, "\n".join(lines(1, 3))) for k in range(2)])
    assert corpus_pipeline.remove_repeated_lines(spark, docs, "").columns == docs.columns
    counted = docs.selectExpr("*", "length(text) as n_chars")
    rows = corpus_pipeline.remove_repeated_lines(spark, counted, "").orderBy("doc_id").collect()
    assert [r["n_chars"] for r in rows] == [len(r["text"]) for r in rows] and rows[1]["n_chars"] == 0
