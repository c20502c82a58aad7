"""A proximity match belongs to the document that holds its words."""

from cardlife.llm.decontaminate import find_leaks
from tests.llm.corpus import documents, prose


def test_matches_at_either_end_of_a_document(spark):
    item = prose(77, 10).split()
    texts = [prose(1, 40), " ".join(item[2:]) + " " + prose(2, 40), prose(3, 40), prose(4, 40) + " " + " ".join(item[:8]), prose(5, 40)]
    items = spark.createDataFrame([("a", " ".join(item))], "item_id string, text string")
    found = find_leaks(documents(spark, list(enumerate(texts))).coalesce(1), items).collect()
    assert {r["doc_id"] for r in found if r["near_items"]} == {1, 3}
    assert not any(r["n_hit"] for r in found)
