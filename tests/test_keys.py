"""Keys are enforced from parents to children, on hand-built rows."""

from cardlife.operators.keys import ORPHAN, REPEATED, enforce_keys


def test_a_quarantined_parent_takes_its_children_along(spark, tmp_path):
    tables = {
        "companies": [("A", "x"), ("A", "y"), ("B", "x"), (None, "z")],
        # K2 names no company, K3 none that exists, K4 twice: one of them with a missing company
        "cards": [("K1", "A"), ("K2", None), ("K3", "C"), ("K4", "B"), ("K4", "C")],
        # T2 pays with a quarantined card, T5 is there three times, once an orphan
        "transactions": [("T1", "A", "K1"), ("T2", "B", "K3"), ("T3", None, None), ("T4", "C", "K1"), ("T5", "A", "K4"), ("T5", "A", "K4"), ("T5", "C", "K4")],
        "tickets": [("H1", "a"), ("H2", "A"), ("H2", "B")],
    }
    columns = {
        "companies": "company_id string, company_name string",
        "cards": "card_id string, company_id string",
        "transactions": "transaction_id string, company_id string, card_id string",
        "tickets": "ticket_id string, company_id string",
    }
    frames = {name: spark.createDataFrame(rows, columns[name]).repartition(3) for name, rows in tables.items()}

    def store(df, name):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    report = {r.table_name: tuple(r)[1:] for r in enforce_keys(frames, store).collect()}
    assert report == {"companies": (4, 0, 2, 2), "cards": (5, 2, 0, 3), "tickets": (3, 1, 1, 1), "transactions": (7, 3, 1, 3)}
    read = lambda name: sorted((tuple(r) for r in spark.read.parquet(str(tmp_path / name)).collect()), key=str)
    assert read("published_cards") == [("K1", "A"), ("K2", None), ("K4", "B")]
    assert read("published_transactions") == [("T1", "A", "K1"), ("T3", None, None), ("T5", "A", "K4")]
    assert read("quarantined_transactions") == [
        ("T2", "B", "K3", ORPHAN), ("T4", "C", "K1", ORPHAN), ("T5", "A", "K4", REPEATED), ("T5", "C", "K4", ORPHAN),
    ]
