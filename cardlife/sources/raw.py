"""Raw landed inputs, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from cardlife.functions.columns import is_blank
from cardlife.schemas import RAW_SCHEMAS

RAW_TABLES = list(RAW_SCHEMAS)


def bind_schema(df: DataFrame, entity: str) -> DataFrame:
    """Rename and cast ``df``'s columns to the declared schema of ``entity``, by position."""
    schema = RAW_SCHEMAS[entity]
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{entity}: expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(
        [F.col(f"`{src}`").cast(field.dataType).alias(field.name) for src, field in zip(df.columns, schema.fields)]
    )


def _converted(name: str, kind: DataType) -> Column:
    """Text as ``kind``: blank text is null, and text that is no such value is an error."""
    text = F.col(name)
    if isinstance(kind, StringType):
        return text
    value = text.try_cast(kind)
    wrong = F.raise_error(F.concat(F.lit(f"{name} is no {kind.simpleString()}: "), text)).cast(kind)
    return F.when(is_blank(text) | value.isNotNull(), value).otherwise(wrong)


def read_csv(spark: SparkSession, entity: str, path: str) -> DataFrame:
    """Read one raw table from CSV files that begin with a header line, bound to its declared schema.

    Columns are bound by position, whatever the header calls them. Quoted text may hold commas,
    line breaks and doubled quotes, and comes back exactly. A header or a row with another number
    of columns is an error, as is text that can't be converted. Each file is read by one task, as
    only a whole file tells which line breaks are inside quotes; export large tables as many files.
    """
    schema = RAW_SCHEMAS[entity]
    options = {"header": True, "multiLine": True, "escape": '"', "mode": "FAILFAST", "columnPruning": False}
    names = spark.read.options(**options).csv(path).columns
    if len(names) != len(schema.fields):
        raise ValueError(f"{entity}: expected {len(schema.fields)} columns, got {len(names)}")
    text = StructType([StructField(field.name, StringType()) for field in schema.fields])
    rows = spark.read.options(**options).schema(text).csv(path)
    return rows.select([_converted(field.name, field.dataType).alias(field.name) for field in schema.fields])


def read_raw(spark: SparkSession, entity: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from Parquet or from CSV with a header, bound to its declared schema."""
    if fmt == "csv":
        return read_csv(spark, entity, path)
    if fmt != "parquet":
        raise ValueError(f"unsupported raw format: {fmt}")
    return bind_schema(spark.read.parquet(path), entity)


def raw_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/{entity}.parquet"


def read_raw_table(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The raw table ``entity`` stored as ``<root>/<entity>.parquet``."""
    return read_raw(spark, entity, raw_path(root, entity))


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table ``<root>/<name>`` (Parquet) for analysis."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")
