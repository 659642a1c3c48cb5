"""The Parquet lake: bronze writes, scans, loads, rewrites and retention.

Writes that replace part of a table use dynamic partition overwrite, which
replaces exactly the partitions present in the written rows and leaves the
rest. Readers can see a partition missing while a replace commits; the lake
keeps no transaction log.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shoplake import schemas
from shoplake.config import day_start, next_day, read_table, written_copy
from shoplake.functions.columns import literal

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


# Each table of the lake: its declared columns, and the time that its folders go by with how fine they are.
LAKE_TABLES = {
    "sales": (schemas.SALES, "transaction_date", ("year", "month", "day")),
    "customer": (schemas.CUSTOMER, None, ()),
    "inventory": (schemas.INVENTORY, "last_updated", ("year", "month")),
}
DATE_PARTS = {"year": F.year, "month": F.month, "day": F.dayofmonth}


def create_lake_tables(spark: SparkSession, landed: dict[str, DataFrame], root: str, database: str = "default", fmt: str = "parquet") -> list[str]:
    """Create the typed, partitioned tables of LAKE_TABLES that the catalog lacks, filled with all landed rows.

    `landed` has the landing table of each. A table that exists keeps its
    definition and rows. A new one enters the catalog after its rows are
    written, to a folder of its own under `root`, so a job that stops midway
    leaves no half-filled table and the next run creates it afresh. Rows
    without date go to the partition of NULLs. Returns the names of the tables created.
    """
    created = []
    for table, (schema, time, parts) in LAKE_TABLES.items():
        name = f"{database}.{table}"
        if spark.catalog.tableExists(name):
            continue
        rows = schemas.conform(landed[table], schema).withColumns({p: DATE_PARTS[p](time) for p in parts})
        writer = (rows.hint("rebalance", *parts) if parts else rows).write.format(fmt).option("path", f"{root}/{table}/{uuid.uuid4().hex}")
        (writer.partitionBy(*parts) if parts else writer).saveAsTable(name)
        created.append(name)
    return created


def partition_counts(spark: SparkSession, database: str = "default") -> DataFrame:
    """Rows per partition of each lake table: table_name, year, month, day (NULL where a table has no such folders), row_count."""
    counts = []
    for table, (_, _, parts) in LAKE_TABLES.items():
        folders = [F.col(p) if p in parts else F.lit(None).cast("int").alias(p) for p in DATE_PARTS]
        rows = spark.table(f"{database}.{table}").select(F.lit(table).alias("table_name"), *folders)
        counts.append(rows.groupBy("table_name", *DATE_PARTS).agg(F.count("*").alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def _replace_folder(df: DataFrame, folder: str) -> None:
    """Replace one partition folder; no rows leave it empty instead of leaving the old ones."""
    df.write.mode("overwrite").parquet(folder)


def write_bronze_sales(extract: DataFrame, root: str, ds: date) -> str:
    """Write a day's sales under year=/month=/day= of the run date (unpadded).

    A rerun of the same date replaces only that day's folder.
    """
    path = f"{root}/bronze/sales"
    _replace_folder(extract, f"{path}/year={ds.year}/month={ds.month}/day={ds.day}")
    return path


def write_bronze_customers(extract: DataFrame, root: str, ds: date) -> str:
    """Write a day's changed customers as one dated file in the customer folder.

    The file sits in an `extract_date=` sub-folder, so a rerun replaces only
    that date's file. One file per date is the layout readers expect; a day's
    customer changes are a small slice of the customer table.
    """
    path = f"{root}/bronze/customer"
    _replace_folder(extract.coalesce(1), f"{path}/extract_date={ds.isoformat()}")
    return path


def write_bronze_inventory(extract: DataFrame, root: str, ds: date) -> str:
    """Write a day's stock extract into its year=/month= folder.

    Each run date gets its own `extract_date=` sub-folder, so rerunning one
    day does not erase the month's other days.
    """
    path = f"{root}/bronze/inventory"
    _replace_folder(extract, f"{path}/year={ds.year}/month={ds.month}/extract_date={ds.isoformat()}")
    return path


def write_sales_by_day(sales: DataFrame, path: str, ts_col: str = "transaction_date") -> str:
    """Write sales partitioned by the year, month and day of their own date.

    Rows are clustered by day first so each task writes few day folders.
    NULL dates land in the default partition and read back as NULL.
    """
    ts = F.col(ts_col)
    rows = sales.withColumns({"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)})
    rows.repartition("year", "month", "day").write.mode("overwrite").partitionBy(
        "year", "month", "day"
    ).parquet(path)
    return path


def lake_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a date-partitioned folder; partition folders become integer columns.

    Filters on year, month or day prune folders before any file is opened.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        parts = T.StructType(
            list(schema.fields) + [T.StructField(c, T.IntegerType()) for c in ("year", "month", "day")]
        )
        reader = reader.schema(parts)
    return reader.parquet(path)


def read_bronze_customers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        T.StructType(list(schemas.CUSTOMERS_LANDING.fields) + [T.StructField("extract_date", T.StringType())])
    ).parquet(path)


def read_bronze_inventory(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        T.StructType(
            list(schemas.INVENTORY_LANDING.fields)
            + [
                T.StructField("year", T.IntegerType()),
                T.StructField("month", T.IntegerType()),
                T.StructField("extract_date", T.StringType()),
            ]
        )
    ).parquet(path)


def external_table_scan(spark: SparkSession, prefix: str, schema: T.StructType) -> DataFrame:
    """All `*.parquet` files anywhere under a prefix, read as one table.

    Other files (markers, partial uploads, checksums) are skipped by name. The
    listing happens when the DataFrame is built, so building it again sees
    files added since.
    """
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(prefix)
    )


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace a table's whole content with a result."""
    df.write.format(fmt).mode("overwrite").save(path)
    return path


LOADED_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_modification_time", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
PENDING_FILES = T.StructType([*LOADED_FILES.fields, T.StructField("load", T.StringType())])


def finish_load(spark: SparkSession, landing_path: str, log_path: str) -> None:
    """Put a load that was written whole, but not yet into effect, into the landing table and the log.

    Both get a folder named after the load, so doing this again after a stop
    at any point replaces what is there instead of adding to it.
    """
    pending = read_table(spark, f"{landing_path}.next/files", PENDING_FILES)
    first = None if pending is None else pending.first()
    if first is None:
        return
    folder = f"load={first['load']}"
    spark.read.parquet(f"{landing_path}.next/rows").write.mode("overwrite").parquet(f"{landing_path}/{folder}")
    pending.drop("load").write.mode("overwrite").parquet(f"{log_path}/{folder}")
    spark.createDataFrame([], PENDING_FILES).write.mode("overwrite").parquet(f"{landing_path}.next/files")


def staging_load(
    spark: SparkSession,
    files: str | Sequence[str],
    landing_path: str,
    log_path: str,
    loaded_at: datetime,
    schema: T.StructType,
) -> int:
    """Append files to a landing table stamped with `_etl_loaded_at`.

    A file already recorded in the load log (same path and modification time)
    is skipped, so reloading it adds nothing. The file list and new log rows
    come from the hidden `_metadata` column; no file is listed on the driver.
    Returns the number of newly loaded files.

    The rows are written beside the table first, then the list of their files
    in one file, which says that they are complete. A load that stopped after
    that is finished by the next one, and one that stopped before it left no
    trace in the table. Each load has its own folder `load=` there. One load
    of a landing table runs at a time.
    """
    finish_load(spark, landing_path, log_path)
    paths = [files] if isinstance(files, str) else list(files)
    data_fields = [f for f in schema.fields if f.name != "_etl_loaded_at"]
    source = ["file_path", "file_modification_time"]
    raw = (
        spark.read.schema(T.StructType(data_fields))
        .parquet(*paths)
        .select(*[f.name for f in data_fields], *[F.col(f"_metadata.{c}").alias(c) for c in source])
    )
    done = read_table(spark, log_path, LOADED_FILES)
    fresh = raw if done is None else raw.join(done.select(source), source, "left_anti")
    # Written once with the names of their files, so that the rows and the log agree.
    with written_copy(fresh.withColumn("_etl_loaded_at", literal(loaded_at)), "staging_load") as batch:
        new_files = batch.select(source).distinct().withColumns({"loaded_at": literal(loaded_at), "load": F.lit(uuid.uuid4().hex)})
        schemas.conform(batch, schema).write.mode("overwrite").parquet(f"{landing_path}.next/rows")
        new_files.coalesce(1).write.mode("overwrite").parquet(f"{landing_path}.next/files")
    n = spark.read.schema(PENDING_FILES).parquet(f"{landing_path}.next/files").count()
    finish_load(spark, landing_path, log_path)
    return n


def read_store_seed(spark: SparkSession, csv_path: str) -> DataFrame:
    """Typed stores dimension from a header CSV.

    Texts keep their leading and trailing spaces; an empty unquoted field is
    NULL while a quoted empty string stays an empty string.
    """
    return (
        spark.read.schema(schemas.STORES)
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("multiLine", "true")
        .csv(csv_path)
    )


def write_store_seed_csv(stores: DataFrame, csv_path: str) -> str:
    """Write the stores list as one header CSV (fields with commas or quotes quoted)."""
    (
        stores.coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .csv(csv_path)
    )
    return csv_path


def compact_table(
    spark: SparkSession,
    src: str,
    dst: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    schema: T.StructType | None = None,
) -> str:
    """Rewrite a partitioned table into at most one file per partition folder,
    rows sorted inside each file; the source is read, never modified.

    Repartitioning by the partition columns sends each folder's rows to one
    task, which sorts and writes them; folders spread across tasks. A folder
    larger than one task can hold needs `maxRecordsPerFile` instead.
    """
    df = lake_scan(spark, src, schema)
    (
        df.repartition(*partition_by)
        .sortWithinPartitions(*partition_by, *[F.col(c).asc_nulls_first() for c in sort_by])
        .write.mode("overwrite")
        .partitionBy(*partition_by)
        .parquet(dst)
    )
    return dst


def retention_cleanup(spark: SparkSession, table: str, time: str, cutoff: datetime) -> int:
    """Remove rows with `time` before `cutoff` from a managed table with year, month and day folders.

    Days that end before the cutoff are dropped as partitions, which deletes
    their files unread. Only the day that the cutoff falls in is rewritten, if
    it has older rows. Rows without time stay. Returns the number of days dropped.
    """
    days = {}
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():  # one row a day
        parts = [part.split("=")[1] for part in row[0].split("/")]
        if all(part.isdigit() for part in parts):
            days[date(*map(int, parts))] = "(year = {}, month = {}, day = {})".format(*parts)
    expired = [folder for day, folder in sorted(days.items()) if day < cutoff.date()]
    for i in range(0, len(expired), 100):
        folders = ", ".join(f"PARTITION {folder}" for folder in expired[i : i + 100])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {folders}")
    if cutoff.date() in days:
        folder, rows = days[cutoff.date()], spark.table(table)
        today = rows.where(F.make_date("year", "month", "day") == F.lit(cutoff.date())).drop("year", "month", "day")
        old = F.coalesce(F.col(time) < literal(cutoff), F.lit(False))
        if not today.where(old).isEmpty():
            with written_copy(today.where(~old), "retained") as kept:
                spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION {folder} SELECT * FROM {{kept}}", kept=kept)
    return len(expired)


def backfill_bronze_sales(sales: DataFrame, root: str, first: date, last: date) -> str:
    """Bronze sales for every day from `first` to `last` in one job.

    Equal to running the daily extract and bronze write for each date: a row
    lands in the folder of its own transaction date. Rows with a NULL date or
    outside the range are not written.
    """
    ts = F.col("transaction_date")
    in_range = sales.where((ts >= F.lit(day_start(first))) & (ts < F.lit(next_day(last))))
    path = f"{root}/bronze/sales"
    rows = in_range.withColumns({"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)})
    rows.repartition("year", "month", "day").write.options(**DYNAMIC).mode("overwrite").partitionBy(
        "year", "month", "day"
    ).parquet(path)
    return path
