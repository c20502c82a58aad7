"""Profiling and data-quality audits of raw and clean tables.

Each audit returns the offending rows or per-table figures; none of them
changes data.  Keys compare as binary text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from cardlife.functions.columns import is_blank, parse_ymd_date

# Rows per chunk when numbering surplus copies, so a row copied very many
# times is numbered by many tasks instead of one.
COPY_CHUNK = 1 << 16


def key_profile(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row: all rows and exact distinct non-null keys."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("distinct_keys"),
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null keys held by more than one row, with their row count ``n``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Every row whose key is held by more than one row, all columns unchanged."""
    return df.join(duplicate_keys(df, key).select(key), key, "left_semi")


def surplus_copies(df: DataFrame, cols: list[str]) -> DataFrame:
    """Second and later copies of rows equal in ``cols``, numbered ``rn`` = 2, ..., k.

    Copies are counted with a partial aggregate; the numbers are generated in
    chunks of at most ``COPY_CHUNK`` rows that are spread over tasks.
    """
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
    starts = F.sequence(F.lit(2).cast(LongType()), F.col("_k"), F.lit(COPY_CHUNK).cast(LongType()))
    chunks = groups.withColumn("_start", F.explode(starts))
    chunks = chunks.repartition("_start", *cols)
    end = F.least(F.col("_start") + F.lit(COPY_CHUNK - 1), F.col("_k"))
    numbered = chunks.select(*cols, F.explode(F.sequence(F.col("_start"), end)).alias("rn"))
    return numbered.withColumn("rn", F.col("rn").cast(IntegerType()))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def blank_counts(df: DataFrame, table_name: str, cols: list[str] | None = None) -> DataFrame:
    """One row per text column: rows where it is null or empty text."""
    cols = cols or string_columns(df)
    wide = df.agg(*[F.count_if(is_blank(c)).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "blanks").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("blanks").cast(LongType())
    )


def blank_rows(df: DataFrame, col: str) -> DataFrame:
    return df.where(is_blank(col))


def lowest_values(df: DataFrame, col: str, key: str, n: int = 10) -> DataFrame:
    """The ``n`` lowest texts of ``col`` (nulls first, then code-point order), ties by ``key``."""
    top = df.select(key, col).orderBy(F.col(col).asc_nulls_first(), F.col(key).asc()).limit(n)
    # at most n rows: the window runs over the already limited result
    w = Window.orderBy(F.col(col).asc_nulls_first(), F.col(key).asc())
    return top.withColumn("position", F.row_number().over(w).cast(IntegerType()))


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Rows per distinct value; the null group counts 0 since nulls are not counted."""
    return df.groupBy(col).agg(F.count(col).alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def unparseable_dates(df: DataFrame, col: str, key: str, table_name: str) -> DataFrame:
    """Rows whose non-blank text is not a valid ``yyyy-M-d`` date."""
    bad = df.where(~is_blank(col) & parse_ymd_date(col).isNull())
    return bad.select(
        F.lit(table_name).alias("source_table"), F.col(key).alias("row_id"), F.col(col).alias("value")
    )


def primary_key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Null keys and keys held by more than one row, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = counts.where(F.col(key).isNull() | (F.col("n") > 1))
    return bad.select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "n")


def rows_without_parent(
    child: DataFrame, column: str, parent: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rows of ``child`` whose non-null ``column`` no row of ``parent`` holds in its column of that name.

    Missing keys are found from the distinct keys alone and stored with ``store``, so that their
    size is known when they are joined: rows stay in place unless very many keys are missing.
    """
    held = child.select(column).where(F.col(column).isNotNull()).distinct()
    missing = store(held.join(parent.select(column), column, "left_anti"))
    return child.join(missing, column, "left_semi").select(*child.columns)


def foreign_key_violations(
    child: DataFrame, child_key: str, child_column: str, parent: DataFrame, parent_key: str, child_table: str
) -> DataFrame:
    """Child rows with a non-null reference that no parent row holds."""
    parents = parent.select(F.col(parent_key).alias(child_column)).where(F.col(child_column).isNotNull()).distinct()
    orphans = child.where(F.col(child_column).isNotNull()).join(parents, child_column, "left_anti")
    return orphans.select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_column).alias("child_column"),
        F.col(child_key).alias("row_id"),
        F.col(child_column).alias("key_value"),
    )


def reconcile(raw: DataFrame, clean: DataFrame, key: str, table_name: str) -> DataFrame:
    """Clean row count against raw distinct keys, key uniqueness and empty text left.

    The raw and clean figures are two one-row aggregates; they are stacked
    and folded into one row rather than joined.
    """
    text = string_columns(clean)
    empty = sum((F.count_if(F.col(c) == F.lit("")) for c in text), F.lit(0).cast(LongType()))
    none = F.lit(None).cast(LongType())
    raw_side = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(key).alias("raw_distinct_keys"),
        none.alias("clean_rows"),
        none.alias("clean_distinct_keys"),
        none.alias("empty_text_left"),
    )
    clean_side = clean.agg(
        none.alias("raw_rows"),
        none.alias("raw_distinct_keys"),
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct(key).alias("clean_distinct_keys"),
        empty.cast(LongType()).alias("empty_text_left"),
    )
    figures = ["raw_rows", "raw_distinct_keys", "clean_rows", "clean_distinct_keys", "empty_text_left"]
    both = raw_side.unionByName(clean_side).agg(*[F.max(c).alias(c) for c in figures])
    return both.select(
        F.lit(table_name).alias("table_name"),
        *figures,
        (F.col("clean_rows") == F.col("raw_distinct_keys")).alias("counts_match"),
    )
