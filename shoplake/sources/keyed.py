"""Tables with one row per key, kept current by batches.

The table's folders are hash buckets of the key. A batch reads and rewrites
only the buckets that its keys fall in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.config import read_table, written_copy
from shoplake.operators.upsert import keyed_upsert, replace_by_key
from shoplake.sources.replace import finish_replacement, replace_folders, write_folders

BUCKET = "_bucket"
BUCKETS = 64


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path` without its bucket column, or None if there is none yet.

    An upsert that broke off is finished first, so that no reader takes a part for the whole.
    """
    finish_replacement(spark, path, BUCKET)
    table = read_table(spark, path)
    return None if table is None else table.drop(BUCKET)


def _in_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def write_keyed(rows: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> None:
    """Start the table at `path` anew with these rows."""
    write_folders(_in_bucket(rows, key, buckets), path, BUCKET, "0")


def upsert_keyed(
    spark: SparkSession, path: str, batch: DataFrame, key: str, order_by: Sequence[str] = (), goes: Column | None = None, buckets: int = BUCKETS
) -> None:
    """Merge a batch into the table at `path`: per key the row that is greatest in `order_by` stays.

    Without `order_by` the batch's row replaces the stored one. Stored rows
    for which `goes` is true leave the table first. Rows with a NULL key never
    match and are added, with `order_by` each distinct one once. `buckets`
    must stay the same for a table's whole life.
    """
    finish_replacement(spark, path, BUCKET)
    target = read_table(spark, path)
    if target is None:  # the batch becomes the table, so it is read once and needs no copy
        rows = keyed_upsert(None, batch, key, order_by) if order_by else batch
        return replace_folders(_in_bucket(rows, key, buckets), path, BUCKET)
    with written_copy(_in_bucket(batch, key, buckets), "batch") as batch:
        touched = batch.select(BUCKET)
        if goes is not None:
            touched = touched.union(target.where(goes).select(BUCKET))
        touched = [r[0] for r in touched.distinct().collect()]  # at most `buckets` numbers
        if not touched:
            return
        target = target.where(F.col(BUCKET).isin(touched))
        target = (target if goes is None else target.where(~F.coalesce(goes, F.lit(False)))).drop(BUCKET)
        batch = batch.drop(BUCKET)
        merged = keyed_upsert(target, batch, key, order_by) if order_by else replace_by_key(target, batch, key)
        replace_folders(_in_bucket(merged, key, buckets), path, BUCKET, touched)
