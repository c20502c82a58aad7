"""Jobs that leave wide rows where they are: no exchange of them in the plan."""

import datetime as dt

from pyspark.sql import functions as F

from cardlife.operators.keys import with_orphans_marked, with_repeats_marked
from cardlife.streaming import state
from tests.rows import txns

DAY = dt.date(2024, 1, 1)


def plan(df):
    return df._jdf.queryExecution().toString().split("== Physical Plan ==")[1]


def test_a_compacted_state_is_read_without_folding(spark, tmp_path):
    raw = txns(spark, [("T1", "A", DAY, "1"), ("T1", "A", DAY, "2"), ("T2", "A", DAY, "3")])
    for batch in (0, 1):
        state.merge_batch(str(tmp_path / "batches"), raw, batch)
    assert "Exchange" in plan(state.current_state(spark, str(tmp_path / "batches")))
    state.compact(spark, str(tmp_path / "batches"), str(tmp_path / "compacted"))
    current = state.current_state(spark, str(tmp_path / "compacted"))
    assert "Exchange" not in plan(current)
    assert sorted((r.transaction_id, str(r.amount)) for r in current.collect()) == [("T1", "2.00"), ("T2", "3.00")]


def test_keys_are_marked_without_moving_the_rows(spark, tmp_path):
    def store(df, name):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    rows = [("a", "P"), ("a", "P"), ("b", "Q"), (None, "P"), ("c", None)]
    numbered = spark.createDataFrame(rows, "id string, parent string").coalesce(1).withColumn("_row", F.monotonically_increasing_id())
    numbered = store(numbered, "rows")
    parents = store(spark.createDataFrame([("P",)], "id string"), "parents")
    marked = with_repeats_marked(with_orphans_marked(numbered, {"parent": parents}, store), "id", store)
    assert "hashpartitioning" not in plan(marked)
    assert sorted((r.id or "", r.reason or "") for r in marked.collect()) == [
        ("", "id is repeated or missing"), ("a", ""), ("a", "id is repeated or missing"), ("b", "no published parent"), ("c", ""),
    ]
