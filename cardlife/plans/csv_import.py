"""Import of exported CSV files, so that every job can run on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlife.functions.columns import is_blank
from cardlife.schemas import RAW_KEYS
from cardlife.sources.raw import RAW_TABLES, raw_path, read_csv
from cardlife.sources.sinks import materialize


def import_csv_files(spark: SparkSession, exported: str, out: str) -> DataFrame:
    """Store ``<exported>/<table>.csv`` as raw tables in ``out``, a folder that jobs then take as input.

    Returns one row per table: ``table_name, rows, distinct_keys, blank_values`` of what was stored.
    """
    reports = []
    for name in RAW_TABLES:
        stored = materialize(read_csv(spark, name, f"{exported.rstrip('/')}/{name}.csv"), raw_path(out, name))
        key = F.col(RAW_KEYS[name])
        blank = [F.count_if(is_blank(F.col(c).cast("string"))) for c in stored.columns]
        reports.append(
            stored.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.when(~is_blank(key), key)).alias("distinct_keys"),
                reduce(lambda a, b: a + b, blank).alias("blank_values"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, reports)
