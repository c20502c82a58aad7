"""Cleaning: name normalisation, exact de-duplication and typed conversions.

De-duplication compares whole raw rows (nulls equal) before any conversion,
so rows sharing a key but differing elsewhere all survive and show up in the
key audits.  ``dropDuplicates()`` plans a hash aggregate with a map-side
partial step, so a row repeated very many times collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlife.functions.columns import blank_to_null, parse_decimal, parse_ymd_date
from cardlife.schemas import TRANSACTION_SOURCE_COLUMNS


def normalize_names(df: DataFrame, cols: list[str]) -> DataFrame:
    """Trim spaces at both ends and upper-case (full Unicode mapping) each column."""
    return df.withColumns({c: F.upper(F.trim(F.col(c))) for c in cols})


def drop_exact_duplicates(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Keep one of each set of rows equal in ``cols`` (all columns by default)."""
    if cols is None:
        return df.dropDuplicates()
    return df.select(*cols).dropDuplicates()


def parse_dates(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: parse_ymd_date(c) for c in cols})


def clean_companies(raw: DataFrame) -> DataFrame:
    """Normalised names first, then exact duplicates dropped."""
    return drop_exact_duplicates(normalize_names(raw, ["company_name"]))


def clean_cards(raw: DataFrame) -> DataFrame:
    """Exact duplicates dropped, then activation date text parsed."""
    return parse_dates(drop_exact_duplicates(raw), ["activation_date"])


def convert_transactions(deduped: DataFrame) -> DataFrame:
    """Amount text as decimals, blank merchants as nulls."""
    return deduped.withColumns(
        {"amount": parse_decimal("amount", 15, 2), "merchant_name": blank_to_null("merchant_name")}
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Exact duplicates over the ten source columns dropped, then amount and merchant converted.

    ``ingested_at`` only records the load, so copies loaded at different times
    are still copies; it is not returned.
    """
    return convert_transactions(drop_exact_duplicates(raw, TRANSACTION_SOURCE_COLUMNS))


def clean_tickets(raw: DataFrame) -> DataFrame:
    """Exact duplicates dropped, then resolution date and satisfaction score converted."""
    deduped = drop_exact_duplicates(raw)
    return deduped.withColumns(
        {
            "resolved_date": parse_ymd_date("resolved_date"),
            "satisfaction_score": parse_decimal("satisfaction_score", 3, 1),
        }
    )
