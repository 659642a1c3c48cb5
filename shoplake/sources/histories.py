"""Type 2 history tables that keep closed rows where they are.

Folders go by when a row was closed: one for each month, and several, by hash
of the key, for the rows that are current. An update moves the rows it closes
from a current folder to that of their month. Folders of earlier months keep
their files, unless a late version changes a row in them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.config import materialize, read_table
from shoplake.operators.history import scd2
from shoplake.sources.replace import finish_replacement, replace_folders, write_folders

FOLDER = "_closed"
CURRENT_FOLDERS = 16


def _in_folders(history: DataFrame, key: str) -> DataFrame:
    current = F.format_string("current-%02d", F.pmod(F.xxhash64(key), F.lit(CURRENT_FOLDERS)))
    return history.withColumn(FOLDER, F.when(F.col("is_current"), current).otherwise(F.date_format("valid_to", "yyyy-MM")))


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The history at `path`, or None if there is none yet; an update that broke off is finished first."""
    finish_replacement(spark, path, FOLDER)
    history = read_table(spark, path)
    return None if history is None else history.withColumn(FOLDER, F.col(FOLDER).cast("string"))


def update_history(
    spark: SparkSession, path: str, landed: DataFrame, new: DataFrame, key: str, tracked: Sequence[str], ts: str, stamp: str
) -> list[str]:
    """Take `new` versions into the history table at `path`; returns the folders that were rewritten.

    `landed` holds all versions, the new ones too. Keys with new versions are
    ranged again from all of theirs, so that a late version takes its place by
    its own time: the table equals one built from all versions at once, in
    however many loads they came. Only rows that differ are moved.
    """
    columns = [key, *tracked, "valid_from", "valid_to", "is_current"]
    history = read_history(spark, path)
    if history is None:
        write_folders(_in_folders(scd2(landed, key, tracked, ts, stamp).select(*columns), key), path, FOLDER)
        return []
    history = history.select(*columns, FOLDER)
    keys = new.select(key).distinct()
    before = history.join(keys, key, "left_semi")
    after = _in_folders(scd2(landed.join(keys, key, "left_semi"), key, tracked, ts, stamp).select(*columns), key)
    after = materialize(after, "new_history")
    goes, comes = materialize(before.subtract(after), "closed_rows"), after.subtract(before)
    comes = materialize(comes, "opened_rows")
    folders = [r[0] for r in goes.select(FOLDER).union(comes.select(FOLDER)).distinct().collect()]  # months and current folders
    if folders:
        kept = history.where(F.col(FOLDER).isin(folders)).join(goes.select(key, "valid_from"), [key, "valid_from"], "left_anti")
        replace_folders(kept.select(*history.columns).unionByName(comes), path, FOLDER, folders)
    return folders
