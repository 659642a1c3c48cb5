"""Session settings and run folders shared by all jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings every job relies on: UTC calendar semantics, adaptive execution
# (runtime join re-planning, skew splitting, partition coalescing) and
# microsecond Parquet timestamps.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Business parameters of the usual daily run.
DEFAULT_DS = date(2023, 1, 15)
DEFAULT_AS_OF = datetime(2023, 2, 1, 0, 0, 0)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for lake tables, checkpoints and stream state.

    It is the cluster's checkpoint folder (`spark.checkpoint.dir`), which every
    executor can reach; a machine-local folder would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared work root."""
    return f"{work_root(spark)}/shoplake/{job}/{uuid.uuid4().hex}"


def utc(ts: datetime) -> datetime:
    """Read a naive datetime as UTC. Spark takes naive ones in the driver's own time zone."""
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """A Parquet table, or None if nothing has been written there yet."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no file in it
            raise
        return None


def day_start(ds: date) -> datetime:
    return datetime(ds.year, ds.month, ds.day, tzinfo=timezone.utc)


def next_day(ds: date) -> datetime:
    return day_start(ds) + timedelta(days=1)


def materialize(df: DataFrame, job: str = "materialized") -> DataFrame:
    """Write `df` as a Parquet table under the shared work root and read it back.

    Cuts the lineage with one computation of `df` (a reliable RDD checkpoint
    would compute it twice unless cached) and survives the loss of any
    executor, since the copy lives in the shared folder.
    """
    path = new_run_dir(df.sparkSession, f"_tables/{job}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


@contextmanager
def written_copy(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """`df` as a written table for the length of a `with` block.

    The copy is removed at the end, but stays if the block fails: it may hold
    the only rows of a table whose replacement broke off.
    """
    path = new_run_dir(df.sparkSession, f"_tables/{job}")
    df.write.parquet(path)
    yield df.sparkSession.read.parquet(path)
    remove_folder(df.sparkSession, path)
