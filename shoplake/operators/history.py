"""Type 2 history of a keyed entity: one row per change of tracked attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from shoplake.operators.dedup import latest_per_key

CUSTOMER_TRACKED = [
    "first_name", "last_name", "email", "phone", "address", "city", "state", "zip_code",
    "registration_date", "loyalty_tier",
]
STOCK_TRACKED = ["product_id", "store_id", "quantity", "min_stock_level", "max_stock_level"]


def version_per_time(versions: DataFrame, key: str, tracked: Sequence[str], ts: str, stamp: str) -> DataFrame:
    """Per (key, ts) the row with the greatest load stamp."""
    return latest_per_key(versions.select(key, ts, stamp, *tracked), [key, ts], [stamp])


def change_rows(
    versions: DataFrame, key: str, tracked: Sequence[str], ts: str, stamp: str
) -> DataFrame:
    """Versions that change at least one tracked attribute (NULL equals NULL).

    A version equal to the one before it in `ts` order starts no row.
    """
    per_time = version_per_time(versions, key, tracked, ts, stamp)
    w = Window.partitionBy(key).orderBy(ts)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(ts).over(w).isNull()
    return per_time.withColumn("_changed", first | ~same).where("_changed").drop("_changed")


def close_ranges(changes: DataFrame, key: str, ts: str) -> DataFrame:
    """Add valid_from, exclusive valid_to and is_current to change rows."""
    w = Window.partitionBy(key).orderBy(ts)
    return (
        changes.withColumn("valid_from", F.col(ts))
        .withColumn("valid_to", F.lead(ts).over(w))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def scd2(versions: DataFrame, key: str, tracked: Sequence[str], ts: str, stamp: str) -> DataFrame:
    """Full type 2 history from all versions (keeps the load stamp)."""
    return close_ranges(change_rows(versions, key, tracked, ts, stamp), key, ts)


def attach_versions(
    events: DataFrame, versions: DataFrame, key: str, at: str, since: str, columns: Sequence[str], spread: int = 1024
) -> DataFrame:
    """Add the columns that each event's key had at the event's time `at`.

    Versions hold from their time `since` on, that instant included, until the
    key's next one. Events and versions are merged in time order and the last
    version is carried forward, so a key costs its events plus its versions,
    not their product. Events without key, without time or before the first
    version get NULLs; those without key are spread over `spread` groups.
    """
    rows = events.drop(*columns)
    nobody = F.struct(F.lit(None).cast(dict(versions.dtypes)[key]).alias("key"), F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).alias("part"))
    known = lambda c: F.struct(F.col(c).alias("key"), F.lit(0).cast("bigint").alias("part"))
    version = F.struct(*columns)
    events_side = rows.select(
        F.struct("*").alias("_event"), F.when(F.col(key).isNull(), nobody).otherwise(known(key)).alias("_key"), F.col(at).alias("_time")
    )
    versions_side = versions.where(F.col(key).isNotNull()).select(known(key).alias("_key"), F.col(since).alias("_time"), version.alias("_version"))
    both = events_side.unionByName(versions_side, allowMissingColumns=True)
    order = Window.partitionBy("_key").orderBy("_time", F.col("_version").isNull())
    held = F.last("_version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumn("_held", held).where(F.col("_event").isNotNull()).select("_event.*", *(F.col(f"_held.{c}").alias(c) for c in columns))
