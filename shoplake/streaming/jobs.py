"""Streaming jobs: routing, hourly landing, change apply and live dashboard.

Each job takes a streaming DataFrame plus output and checkpoint folders and
returns the started query; `run_available` drives a query over everything
available now and stops, which is how a scheduled catch-up run works.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake import schemas
from shoplake.config import read_table, remove_folder, written_copy
from shoplake.functions.columns import hour_folders, mean_as_double
from shoplake.operators import cdc


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def route_to_files(
    messages: DataFrame, out: str, checkpoint: str, *, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Append messages of the captured topics to Parquet, exactly once."""
    w = (
        cdc.route(messages).writeStream.format("parquet")
        .option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return _trigger(w, available_now, interval).start()


LANDED_COLUMNS = [*schemas.CDC_SALES.fieldNames(), "year", "month", "day", "hour"]


def land_sales_hourly(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    quarantine: str,
    *,
    max_records_per_file: int = 1000,
    available_now: bool = True,
    interval: str = "60 seconds",
) -> list[StreamingQuery]:
    """Land sales after-images as Parquet under year/month/day/hour folders.

    Every message lands once, however late it comes and however often: the
    ids (topic, partition, offset) of all landed messages are kept as state,
    a few bytes each. Tombstones and deletes land nothing. Values that are not JSON go to
    a quarantine folder by a second query. The file sink's commit log gives
    exactly-once files across restarts; a file is closed after
    `max_records_per_file` rows or at each trigger (every `interval`).
    """
    sales = messages.where(F.col("topic") == cdc.SALES_TOPIC)
    unique = sales.dropDuplicates(cdc.MESSAGE_ID)
    decoded = cdc.decode_sales_envelopes(unique)
    rows = decoded.where(
        ~F.col("is_malformed") & ~F.col("is_tombstone") & F.col("op").isin("c", "r", "u")
    ).select(*schemas.CDC_SALES.fieldNames(), *hour_folders("transaction_date"))
    land = (
        rows.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{checkpoint}/landing")
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy("year", "month", "day", "hour")
        .outputMode("append")
    )
    bad = (
        cdc.message_flags(sales).where("is_malformed").select(*schemas.MESSAGES.fieldNames())
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
    )
    return [_trigger(land, available_now, interval).start(), _trigger(bad, available_now, interval).start()]


def apply_to_table(
    messages: DataFrame,
    state_path: str,
    checkpoint: str,
    *,
    key: str,
    changes: Callable[[DataFrame], DataFrame],
    buckets: int = 64,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep a lake table current from a change stream, one merge per micro-batch.

    The table is partitioned by a hash bucket of the key. A micro-batch reads
    only the buckets its keys fall in, merges (highest offset per key wins,
    deletes kept as markers), writes the merged rows to the checkpoint folder
    under the number of the batch and replaces just those buckets.

    A failure while buckets are replaced can leave some of them missing. The
    replayed batch then finds its merged rows complete and replaces the buckets
    from them, without reading the broken table. Merged rows are removed when
    the next batch starts, since the one before is committed by then.
    """
    spark = messages.sparkSession
    finished: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        while finished:
            remove_folder(spark, finished.pop())
        copy = f"{checkpoint}/merged/{batch_id}"
        if read_table(spark, f"{copy}/complete", "id long") is None:
            ch = changes(batch).withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
            with written_copy(ch, "change_batch") as ch:
                touched = [row[0] for row in ch.select("_bucket").distinct().collect()]  # at most `buckets` numbers
                if not touched:
                    return
                state = read_table(spark, state_path, ch.schema)
                if state is not None:
                    state = state.where(F.col("_bucket").isin(touched))
                cdc.apply_changes(state, ch, key).write.mode("overwrite").parquet(f"{copy}/rows")
            spark.range(1).write.mode("overwrite").parquet(f"{copy}/complete")
            finished.append(copy)
        (
            spark.read.parquet(f"{copy}/rows").hint("rebalance", "_bucket").write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite").partitionBy("_bucket").parquet(state_path)
        )

    w = messages.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def live_dashboard(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    out: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str = "5 minutes",
) -> StreamingQuery:
    """Hourly figures per store and category, kept current as sales stream in.

    Distinct transactions are exact: a streaming aggregate cannot count
    distinct values, so ids pass a deduplication first, which keeps one state
    entry for each id of a group, and then count as one each beside the rows'
    own figures. A new id adds an entry and touches no other; with RocksDB as
    state store (`spark.sql.streaming.stateStore.providerClass`) they need not
    fit in memory. No watermark is set, so late rows still count and every hour stays.
    Each trigger's changed groups are upserted into the output table, whose
    day partitions are the only ones rewritten.
    """
    spark = sales.sparkSession
    joined = (
        sales.where(F.col("transaction_date").isNotNull())
        .join(stores.select("store_id", "store_name", "region"), "store_id")
        .join(products.select("product_id", "product_category"), "product_id")
    )
    group_key = ["sale_hour", "store_id", "store_name", "region", "product_category"]
    rows = joined.withColumn("sale_hour", F.date_trunc("hour", "transaction_date"))
    ids = rows.where(F.col("transaction_id").isNotNull()).select(*group_key, "transaction_id").dropDuplicates()
    counted = ids.select(*group_key, F.lit(1).alias("new_id")).unionByName(
        rows.select(*group_key, "quantity", "total_amount"), allowMissingColumns=True
    )
    agg = counted.groupBy(*group_key).agg(
        F.count("new_id").alias("transactions"),
        F.sum("quantity").alias("units_sold"),
        F.sum("total_amount").alias("revenue"),
        mean_as_double("total_amount").alias("avg_transaction_value"),
    ).withColumn("sale_day", F.to_date("sale_hour"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        with written_copy(batch, "dashboard_batch") as changed:
            if changed.isEmpty():
                return
            rows, current = changed, read_table(spark, out, changed.schema)
            if current is not None:
                days = changed.select("sale_day").distinct()
                current = current.join(F.broadcast(days), "sale_day", "left_semi")
                same = [current[c].eqNullSafe(changed[c]) for c in group_key]
                rows = current.join(changed, same, "left_anti").unionByName(changed)
            with written_copy(rows, "dashboard_rows") as rows:
                (
                    rows.hint("rebalance", "sale_day").write.option("partitionOverwriteMode", "dynamic")
                    .mode("overwrite").partitionBy("sale_day").parquet(out)
                )

    w = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def run_available(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait until started availableNow queries have processed all input."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

