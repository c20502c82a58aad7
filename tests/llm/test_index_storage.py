"""How the positional index is stored."""

import glob

import pyarrow.parquet as pq

from cardlife.llm import decontaminate
from cardlife.session import checkpoint_root
from tests.llm.corpus import documents, prose


def test_each_index_segment_is_a_row_group(spark, monkeypatch):
    small = decontaminate.index_documents
    monkeypatch.setattr(decontaminate, "index_documents", lambda docs: small(docs, segment_bytes=500))
    before = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/index-*"))
    items = spark.createDataFrame([("a", prose(3, 20))], "item_id string, text string")
    docs = documents(spark, [(n, prose(n, 60)) for n in range(20)]).coalesce(1)
    found = {r["doc_id"]: r["n_hit"] for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {n: 20 if n == 3 else 0 for n in range(20)}
    (folder,) = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/index-*")) - before
    stored = [pq.ParquetFile(path).metadata for path in glob.glob(f"{folder}/index/*.parquet")]
    groups = [m.row_group(k).num_rows for m in stored for k in range(m.num_row_groups)]
    assert len(groups) > 1 and set(groups) == {1}
