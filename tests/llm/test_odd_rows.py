"""Every corpus operator on odd rows and on an empty table."""

import os

import pytest

from cardlife.llm import decontaminate, extraction, licenses, line_chunks, near_copies, packing, passages, rules, sharding, toxicity
from cardlife.llm.license_texts import license_templates
from tests.llm.corpus import ODD, documents


def leaks(docs):
    items = docs.sparkSession.createDataFrame([("a", "one two"), ("b", None), (None, "x"), ("a", "one")], "item_id string, text string")
    return decontaminate.find_leaks(docs, items)


def toxic(docs):
    labels = docs.sparkSession.createDataFrame([(4, 0), (7, 1), (8, None), (99, 1)], "doc_id long, toxic int")
    return toxicity.score_documents(docs, toxicity.fit_on_labels(docs, labels))


def pages(docs):
    renamed = docs.selectExpr("doc_id as page_id", "lang as url", "text as html")
    return extraction.extract_text(renamed, extraction.BlockLabeller()).withColumnRenamed("page_id", "doc_id")


#: Operators, and whether each returns all documents.
OPERATORS = {
    "packing": (lambda d: packing.pack(packing.tokenize(d, packing.vocabulary_path())), True),
    "near copies": (near_copies.near_copy_groups, True),
    "line chunks": (line_chunks.drop_repeated_lines, True),
    "passages": (passages.remove_repeated_passages, True),
    "page text": (pages, True),
    "benchmark leaks": (leaks, True),
    "licenses": (lambda d: licenses.find_licenses(d, license_templates()), False),
    "toxicity": (toxic, True),
    "quality rules": (rules.apply_rules, True),
    "shards": (lambda d: sharding.assign_shards(d, 3), True),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_no_rows(spark, name):
    operator, all_rows = OPERATORS[name]
    if name == "packing" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    found = [r["doc_id"] for r in operator(documents(spark)).collect()]
    assert set(found) == {i for i, _ in ODD} if all_rows else set(found) <= {i for i, _ in ODD}
    assert operator(documents(spark, [])).collect() == []
