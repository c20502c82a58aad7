"""CSV files come back exactly, wrong ones stop the import, and jobs run on what was imported."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlife.plans import jobs
from cardlife.plans.csv_import import import_csv_files
from cardlife.schemas import RAW_SCHEMAS
from cardlife.sources.raw import read_raw, read_raw_table

#: Made-up names that a careless reader breaks.
NAMES = ['say "hi"', '"', '""', "a,b", "two\nlines", "two\r\nlines", "back\\slash", '\\"', " padded ", "ÉÇ 你好 \U0001f642", "\t", "#x", None]


def _quoted(value) -> str:
    if value is None:
        return ""
    return '"' + str(value).replace('"', '""') + '"'


def _write(folder, name, header, rows):
    lines = [",".join(header), *(",".join(map(_quoted, r)) for r in rows)]
    path = folder / f"{name}.csv"
    path.write_bytes(("\n".join(lines) + "\n").encode())
    return str(path)


def _company(i, name):
    return (f"CO{i}", name, "Retail", "SMB", dt.date(2024, 1, 2), "Manager A", "Free")


def test_text_comes_back_exactly_and_jobs_run_on_it(spark, tmp_path):
    rows = {
        "companies_raw": [_company(i, n) for i, n in enumerate(NAMES)] + [_company(0, NAMES[0])],
        "cards_raw": [("CD1", "CO1", "Ann", "Virtual", "2024-01-02", None, "active", 500), ("CD2", "CO1", "Bo", "", None, "31/12/2023", "", None)],
        "transactions_raw": [("TX1", "CD1", "CO1", "2024-05-06", "12.50", "EUR", "Shop, Ltd", "meals", "purchase", "success", "2024-05-07 01:02:03.456789")],
        "support_tickets_raw": [],
    }
    for name, table in rows.items():
        _write(tmp_path, name, [f"Column {k}" for k in range(len(RAW_SCHEMAS[name]))], table)
    out = str(tmp_path / "out")
    report = {r.table_name: tuple(r)[1:] for r in import_csv_files(spark, str(tmp_path), out).collect()}
    assert report == {
        "companies_raw": (14, 13, 1), "cards_raw": (2, 2, 5), "transactions_raw": (1, 1, 0), "support_tickets_raw": (0, 0, 0),
    }
    stored = [tuple(r) for r in read_raw_table(spark, out, "companies_raw").collect()]
    assert sorted(stored, key=str) == sorted(rows["companies_raw"], key=str)
    (txn,) = read_raw_table(spark, out, "transactions_raw").collect()
    assert (txn.amount, txn.merchant_name, txn.ingested_at) == ("12.50", "Shop, Ltd", dt.datetime(2024, 5, 7, 1, 2, 3, 456789))
    assert jobs.clean_companies(spark, out).where(F.col("company_name") == 'SAY "HI"').count() == 1


@pytest.mark.parametrize("change", [1, -1])
@pytest.mark.parametrize("part", ["header", "rows", "one row", "no rows"])
def test_a_wrong_number_of_columns_is_an_error(spark, tmp_path, part, change):
    wide = lambda values, yes: (list(values) + ["x"] if change > 0 else list(values)[:-1]) if yes else list(values)
    rows = [] if part == "no rows" else [wide(_company(i, "a"), part == "rows" or (part, i) == ("one row", 2)) for i in range(4)]
    path = _write(tmp_path, "companies_raw", wide("abcdefg", part in ("header", "no rows")), rows)
    with pytest.raises(Exception, match="(?i)columns|malformed"):
        read_raw(spark, "companies_raw", path, fmt="csv").collect()


def test_text_that_is_no_date_is_an_error(spark, tmp_path):
    row = list(_company(1, "a"))
    row[4] = "soon"
    with pytest.raises(Exception, match="kyb_approval_date is no date: soon"):
        read_raw(spark, "companies_raw", _write(tmp_path, "companies_raw", "abcdefg", [row]), fmt="csv").collect()
