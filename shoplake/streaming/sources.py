"""Streaming sources: a Kafka topic or a folder of message files.

Both give the broker's columns (topic, key, value, partition, offset,
timestamp), so the downstream transforms are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shoplake import schemas
from shoplake.sources.tables import table_path


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    *,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a folder matching `pattern`, oldest first.

    New files are picked up by later micro-batches; the checkpoint records
    which files were read.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Stream the files of a source table, which may be one file or a folder of them.

    The braces make the path a pattern: as a plain path, the stream's source would have to be a folder.
    """
    path = table_path(source_dir, f"{{{name}}}")
    return spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)


def kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: list[str], **options: str
) -> DataFrame:
    """Stream topics from Kafka with the same columns as the file source.

    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
        "offset",
        "timestamp",
    )
