"""The toxicity classifier learns from every labelled text, however many there are and however long."""

from cardlife.llm.toxicity import fit_on_labels, score_documents
from tests.llm.corpus import documents, prose

#: A word made up for the test; every text with it is labelled toxic.
INSULT = "grobnik"


def _caught(spark, texts, **options):
    docs = documents(spark, list(enumerate(texts)))
    labels = spark.createDataFrame([(k, int(INSULT in t)) for k, t in enumerate(texts)], "doc_id long, toxic int")
    model = fit_on_labels(docs, labels, **options)
    unseen = documents(spark, [(k, prose(9000 + k, 40) + f" {INSULT}" * (k % 2)) for k in range(200)])
    found = score_documents(unseen, model).collect()
    return sum((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in found) / len(found)


def test_long_texts_are_learned_from(spark):
    # all toxic texts are long, and as many others
    texts = [f"{prose(k, 40)}{f' {INSULT}' * (k % 20 == 0)} " * (250 if k % 10 == 0 else 1) for k in range(400)]
    assert min(len(t) for t in texts if INSULT in t) > 50_000
    assert _caught(spark, texts) > 0.95


def test_texts_beyond_those_that_training_begins_on(spark):
    texts = [f"{prose(k, 40)} {INSULT}" if k % 3 == 0 else prose(k, 40) for k in range(6000)]
    assert _caught(spark, texts, start_rows=8) > 0.95
