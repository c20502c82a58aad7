"""Exact rounding of non-negative integer ratios.

Spark's decimal division keeps a limited number of places, so rounding its
result can round twice (0.4999996 -> 0.500000 -> 1), and double division is
inexact.  These helpers round ``numerator / denominator`` half away from zero
with integer division only.  Arguments are column names of integral columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def round_ratio_whole(numerator: str, denominator: str) -> Column:
    """``round(n / d)`` half away from zero as a long; null when ``d`` is 0 or null."""
    n, d = _q(numerator), _q(denominator)
    return F.expr(
        f"CASE WHEN {d} <> 0 THEN (CAST({n} AS BIGINT) * 2 + {d}) div (CAST({d} AS BIGINT) * 2) END"
    ).cast(LongType())


def round_ratio_hundredths(numerator: str, denominator: str, precision: int = 10) -> Column:
    """``round(n / d, 2)`` half away from zero as ``decimal(precision, 2)``; null when ``d`` is 0."""
    n, d = _q(numerator), _q(denominator)
    hundredths = F.expr(
        f"CASE WHEN {d} <> 0 THEN (CAST({n} AS BIGINT) * 200 + {d}) div (CAST({d} AS BIGINT) * 2) END"
    )
    # whole hundredths divided by 100 is exact in decimal arithmetic
    return (hundredths.cast(DecimalType(precision + 2, 0)) / F.lit(100)).cast(DecimalType(precision, 2))
