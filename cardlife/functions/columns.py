"""Column expressions for blanks, text-to-date and text-to-number conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Year-month-day with a four-digit year and one- or two-digit month and day.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True where the value is null or empty text; text of spaces is not blank."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(c) -> Column:
    """Empty text becomes null; everything else is unchanged."""
    return F.nullif(col_of(c), F.lit(""))


def parse_ymd_date(c) -> Column:
    """Date from ``yyyy-M-d`` text; null for blanks, other shapes and impossible dates."""
    c = col_of(c)
    return F.when(c.rlike(YMD_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def parse_decimal(c, precision: int, scale: int) -> Column:
    """Decimal from text with blanks at both ends ignored; null when not a number."""
    return F.trim(col_of(c)).try_cast(DecimalType(precision, scale))


def month_start(c) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col_of(c), "month")
