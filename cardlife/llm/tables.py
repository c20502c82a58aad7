"""Reading a corpus folder and storing intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlife.session import new_work_dir
from cardlife.sources.sinks import materialize


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def store(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    A lost executor then costs a read of the written table, not a new run of what made it.
    ``group_rows`` bounds the rows that are held in memory at once (see ``materialize``).
    """
    return materialize(df, f"{new_work_dir(df.sparkSession, name)}/{name}", group_rows=group_rows)
