"""Writing tables and registering views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def materialize(
    df: DataFrame, path: str, partition_by: list[str] | None = None, group_rows: int | None = None
) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` (replacing it) and return the stored table.

    Reading the files back cuts the lineage: later stages and retried tasks
    start from the written table, not from a recomputation of the inputs.

    ``group_rows`` is the most rows of a Parquet row group. Writing and reading hold a row group
    in memory, and its size is first looked at after 100 rows: give it for rows of many megabytes.
    """
    writer = df.write.mode("overwrite")
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Create or replace one temporary view per entry, for SQL users of the results."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
