"""Source tables: one Parquet dataset per entity under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema (no footer inference)."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str,
    lower_bound: str,
    upper_bound: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read an operational table over JDBC in parallel range slices.

    Range predicates written after this read (such as the daily extract's day
    filter) are pushed into each slice's SQL, so the database returns only the
    day's rows.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", str(num_partitions))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
