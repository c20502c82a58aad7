"""Benchmark items that have a text but no id."""

from cardlife.llm import decontaminate
from tests.llm.corpus import documents, prose


def test_their_words_are_hit(spark):
    items = spark.createDataFrame([(None, prose(1, 25)), ("b", prose(2, 12))], "item_id string, text string")
    docs = documents(spark, [(1, f"x {prose(1, 25)} y"), (2, f"{prose(1, 25)} {prose(2, 12)}"), (3, prose(3, 40))])
    found = {r["doc_id"]: (r["n_hit"], r["items"], r["near_items"]) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {1: (25, [], []), 2: (37, ["b"], ["b"]), 3: (0, [], [])}
