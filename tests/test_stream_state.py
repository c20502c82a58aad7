"""State that streams and merges keep: alerts raised batch by batch, and the latest version of each row."""

import datetime as dt

from cardlife.streaming import state
from cardlife.streaming import transactions as stream
from tests.rows import D, txns


def test_alerts_are_raised_once_and_only_when_due(spark, tmp_path):
    landing, out, ids = str(tmp_path / "landing"), str(tmp_path / "out"), iter(range(100))
    batches = [
        # nobody is idle yet; then A is due although it has no row; then A comes back and B is due
        ([("A", D(2024, 1, 1)), ("B", D(2024, 1, 20))], set()),
        ([("C", D(2024, 2, 1))], {("A", D(2024, 1, 1), D(2024, 2, 1))}),
        ([("A", D(2024, 2, 25)), (None, D(2024, 1, 2))], {("B", D(2024, 1, 20), D(2024, 2, 20)), (None, D(2024, 1, 2), D(2024, 2, 2))}),
        ([("C", D(2024, 2, 26))], set()),
        # late rows of B: they split its raised gap and end in a new one
        ([("B", D(2023, 12, 1)), ("B", D(2024, 1, 22))], {("B", D(2023, 12, 1), D(2024, 1, 1)), ("B", D(2024, 1, 22), D(2024, 2, 22))}),
    ]
    for k, (rows, want) in enumerate(batches):
        txns(spark, [(f"T{next(ids)}", who, day, "5") for who, day in rows]).coalesce(1).write.parquet(f"{landing}/{k}")
        stream.run_transaction_stream(spark, landing, out).awaitTermination()
        new = stream.raised_alerts(spark, out).where(f"_batch = {k}").collect()
        assert {(r.company_id, r.idle_from, r.alert_date) for r in new} == want and len(new) == len(want)


def test_latest_versions_whatever_the_batches(spark, tmp_path):
    row = lambda i, status, hour: (f"T{i}", "CD1", "A", D(2024, 1, 1), "5.0", "USD", "Shop", "meals", "purchase", status, dt.datetime(2024, 1, 1, hour))
    schema = txns(spark, []).schema
    old = spark.createDataFrame([row(1, "pending", 1), row(2, "pending", 1)], schema)
    new = spark.createDataFrame([row(1, "success", 5), row(3, "declined", 5), row(3, "success", 5)], schema)
    table, compacted = str(tmp_path / "state"), str(tmp_path / "compacted")
    for batch_id, batch in ((0, new), (1, old), (1, old), (0, new)):
        state.merge_batch(table, batch, batch_id)
    read = lambda path: {(r.transaction_id, r.status) for r in state.current_state(spark, path).collect()}
    want = {("T1", "success"), ("T2", "pending"), ("T3", "success")}
    assert read(table) == want
    state.compact(spark, table, compacted)
    state.merge_batch(compacted, spark.createDataFrame([row(2, "success", 9)], schema), 2)
    assert read(compacted) == want - {("T2", "pending")} | {("T2", "success")}
