"""Change-stream jobs: decoding, routing, landing, applying and reconciling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake import schemas
from shoplake.config import read_table
from shoplake.functions.columns import literal
from shoplake.operators import cdc
from shoplake.operators.dedup import staged_sales
from shoplake.operators.marts import DASHBOARD_COLUMNS
from shoplake.plans.common import STAGED_SALES_SQL
from shoplake.plans.common import Sources, lake_folder
from shoplake.streaming import jobs
from shoplake.streaming.sources import table_stream

STREAM_START = datetime(2023, 1, 24)


def message_stream(spark: SparkSession, source_dir: str, table: str = "sales_messages") -> DataFrame:
    """The message table of a source folder read as a stream of its files."""
    return table_stream(spark, source_dir, table)


def message_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivered message id (topic, partition, offset)."""
    return cdc.dedup_messages(Sources(spark, source_dir).sales_messages)


def cdc_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales messages of both shapes as typed rows with op and message flags."""
    msgs = cdc.dedup_messages(cdc.route(Sources(spark, source_dir).sales_messages,
                                        [cdc.SALES_TOPIC, cdc.RAW_SALES_TOPIC]))
    return cdc.decode_sales_messages(msgs)


def cdc_unwrap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat after-images of sales changes, with tombstones as key-only rows."""
    msgs = cdc.dedup_messages(cdc.route(Sources(spark, source_dir).sales_messages, [cdc.SALES_TOPIC]))
    return cdc.unwrap(cdc.decode_sales_envelopes(msgs))


def cdc_schema_changes(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Source DDL history, appended to a history table as messages arrive."""
    root = lake_folder(spark, "cdc_schema_changes", lake_dir)
    stream = cdc.dedup_messages(cdc.route(message_stream(spark, source_dir), [cdc.SCHEMA_TOPIC]))
    q = (
        cdc.schema_changes(stream).writeStream.format("parquet")
        .option("path", f"{root}/schema_history").option("checkpointLocation", f"{root}/_checkpoints/schema")
        .trigger(availableNow=True).start()
    )
    jobs.run_available(q)
    return spark.read.parquet(f"{root}/schema_history").select(*cdc.SCHEMA_CHANGE_COLUMNS)


def pos_message_ingest(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Typed sales from bare producer messages; unparseable ones quarantined raw."""
    root = lake_folder(spark, "pos_message_ingest", lake_dir)
    msgs = cdc.dedup_messages(cdc.route(Sources(spark, source_dir).sales_messages, [cdc.RAW_SALES_TOPIC]))
    good, bad = cdc.pos_sales(msgs)
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/pos_sales")
    return good


def sales_json_messages(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Sales rows as unkeyed JSON messages, written to a text sink and read back.

    The sink has a folder for each topic and one JSON object a line, which any
    producer can replay into a broker.
    """
    path = f"{lake_folder(spark, 'sales_json_messages', lake_dir)}/topics"
    msgs = cdc.sales_json_messages(Sources(spark, source_dir).sales_staging)
    msgs.select("topic", "value").write.mode("overwrite").partitionBy("topic").option("lineSep", "\n").text(path)
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("topic").cast("string").alias("topic"), F.lit(None).cast("string").alias("key"), "value")


def message_topic_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Health of each topic partition: messages, redeliveries, gaps, tombstones, unreadable values, last message."""
    return cdc.topic_monitor(Sources(spark, source_dir).sales_messages)


def cdc_route(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Stream the messages of the captured tables' topics into a routed table."""
    root = lake_folder(spark, "cdc_route", lake_dir)
    q = jobs.route_to_files(message_stream(spark, source_dir), f"{root}/routed", f"{root}/_checkpoints/route")
    jobs.run_available(q)
    return spark.read.schema(schemas.MESSAGES).parquet(f"{root}/routed")


def land_sales(spark: SparkSession, messages: DataFrame, root: str) -> str:
    """Run the hourly landing over a message stream; returns the landing folder."""
    out = f"{root}/landing/sales"
    jobs.run_available(jobs.land_sales_hourly(
        messages, out, f"{root}/_checkpoints/landing", f"{root}/quarantine/sales_messages"))
    return out


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """Landed sales with hour folders as zero-padded text."""
    return spark.read.schema(schemas.LANDED_SALES).parquet(out).select(*jobs.LANDED_COLUMNS)


def cdc_hourly_landing(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Stream sales changes into hourly Parquet folders and read them back."""
    root = lake_folder(spark, "cdc_hourly_landing", lake_dir)
    return read_landed(spark, land_sales(spark, message_stream(spark, source_dir), root))


def _apply(spark, source_dir, lake_dir, job, key, changes, columns):
    root = lake_folder(spark, job, lake_dir)
    state, stream = f"{root}/lake/{job}", message_stream(spark, source_dir)
    jobs.run_available(jobs.apply_to_table(stream, state, f"{root}/_checkpoints/{job}", key=key, changes=changes))
    table = read_table(spark, state)
    if table is None:  # no message has changed anything yet
        table = spark.createDataFrame([], changes(stream).schema)
    return cdc.current_rows(table, columns)


def cdc_apply(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Current sales kept from the change stream; deletes remove rows."""
    return _apply(spark, source_dir, lake_dir, "cdc_apply", "transaction_id", cdc.sales_changes,
                  schemas.CDC_SALES.fieldNames())


def inventory_cdc_apply(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Current stock rows kept from the inventory change topic; tombstones delete."""
    return _apply(spark, source_dir, lake_dir, "inventory_cdc_apply", "inventory_id", cdc.inventory_changes,
                  schemas.INVENTORY_COLUMNS)


def stream_hourly_dashboard(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Hourly dashboard kept current from the landed sales stream."""
    src = Sources(spark, source_dir)
    root = lake_folder(spark, "stream_hourly_dashboard", lake_dir)
    sales = table_stream(spark, source_dir, "sales_staging")
    out = f"{root}/marts/hourly_dashboard"
    jobs.run_available(jobs.live_dashboard(sales, src.stores, src.products, out, f"{root}/_checkpoints/dashboard"))
    return spark.read.parquet(out).select(*DASHBOARD_COLUMNS)


def stream_batch_reconciliation(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                                since: datetime = STREAM_START) -> DataFrame:
    """Per transaction: does the streamed current table agree with staged sales?"""
    src = Sources(spark, source_dir)
    stream_side = cdc_apply(spark, source_dir, lake_dir).select(*schemas.SALES_COLUMNS)
    batch_side = staged_sales(src.sales_staging).where(
        F.col("transaction_id").isNotNull()
        & (F.col("transaction_date").isNull() | (F.col("transaction_date") >= literal(since)))
    ).select(*schemas.SALES_COLUMNS)
    cols = schemas.SALES_COLUMNS
    s = stream_side.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    b = batch_side.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    both = s.join(b, F.col("s_transaction_id") == F.col("b_transaction_id"), "full")
    equal = F.lit(True)
    for c in cols:
        equal = equal & F.col(f"s_{c}").eqNullSafe(F.col(f"b_{c}"))
    status = (
        F.when(F.col("b_transaction_id").isNull(), "stream_only")
        .when(F.col("s_transaction_id").isNull(), "batch_only")
        .when(equal, "match")
        .otherwise("differ")
    )
    return both.select(F.coalesce("s_transaction_id", "b_transaction_id").alias("transaction_id"),
                       status.alias("status"))


def schema_evolution_read(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sales files of older and newer compatible schemas as one table in
    the newest schema: missing columns read as NULL; a column whose type
    differs between files fails the read instead of being cast silently."""
    schema = schemas.LANDED_SALES
    merged = spark.read.option("mergeSchema", "true").parquet(folder)
    by_name = {f.name: f.dataType for f in merged.schema.fields}
    for f in schema.fields:
        have = by_name.get(f.name)
        if have is not None and f.name not in ("year", "month", "day", "hour") and have != f.dataType:
            raise TypeError(f"column {f.name} is {have.simpleString()} in the files, expected {f.dataType.simpleString()}")
    return spark.read.schema(schema).parquet(folder).select(*jobs.LANDED_COLUMNS)



# DuckDB check SQL for the jobs above.
MESSAGE_DEDUP_SQL = "SELECT DISTINCT * FROM sales_messages"

MESSAGE_TOPIC_MONITOR_SQL = """
WITH each AS (SELECT topic, partition, "offset", value, "timestamp", count(*) AS copies FROM sales_messages GROUP BY ALL)
SELECT topic, partition, count(*) AS messages, sum(copies) - count(*) AS redelivered, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (value IS NULL) AS tombstones, count(*) FILTER (NOT json_valid(value)) AS invalid_values,
       max("timestamp") AS last_message_time
FROM each GROUP BY 1, 2"""

CDC_ROUTE_SQL = """
SELECT * FROM sales_messages WHERE topic IN ('shopdb.retail.sales', 'shopdb.retail.inventory')"""

CDC_SCHEMA_CHANGES_SQL = """
SELECT partition, "offset", json_extract_string(value, '$.payload.source.server') AS source_server,
       json_extract_string(value, '$.payload.databaseName') AS database_name,
       json_extract_string(value, '$.payload.ddl') AS ddl,
       make_timestamp(CAST(json_extract(value, '$.payload.ts_ms') AS BIGINT) * 1000) AS event_time
FROM (SELECT DISTINCT * FROM sales_messages)
WHERE topic = 'shopdb.schema_history' AND json_valid(value)"""


def _money_sql(b64: str) -> str:
    """DuckDB text for decoding a base64 two's-complement decimal at scale 2."""
    h = f"hex(from_base64({b64}))"
    unsigned = f"CAST('0x' || {h} AS HUGEINT)"
    signed = (
        f"({unsigned} - CASE WHEN substr({h}, 1, 1) IN ('8','9','A','B','C','D','E','F') "
        f"THEN CAST(pow(2, 4 * length({h})) AS HUGEINT) ELSE 0 END)"
    )
    return f"CAST(CAST({signed} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2))"


def _after_sql(alias: str = "a") -> str:
    return f"""
  json_extract_string(value, '$.payload.after.transaction_id') AS {alias}_transaction_id,
  CAST(json_extract(value, '$.payload.after.store_id') AS INTEGER) AS store_id,
  json_extract_string(value, '$.payload.after.product_id') AS product_id,
  json_extract_string(value, '$.payload.after.customer_id') AS customer_id,
  CAST(json_extract(value, '$.payload.after.quantity') AS INTEGER) AS quantity,
  {_money_sql("json_extract_string(value, '$.payload.after.unit_price')")} AS unit_price,
  {_money_sql("json_extract_string(value, '$.payload.after.total_amount')")} AS total_amount,
  make_timestamp(CAST(json_extract(value, '$.payload.after.transaction_date') AS BIGINT) * 1000) AS transaction_date,
  json_extract_string(value, '$.payload.after.payment_method') AS payment_method,
  json_extract_string(value, '$.payload.after.channel') AS channel"""


_SALES_MSGS_SQL = """
msgs AS (
  SELECT *, value IS NULL AS is_tombstone, (value IS NOT NULL AND NOT json_valid(value)) AS is_malformed,
         json_extract_string(key, '$.payload.transaction_id') AS key_id,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.payload.op') END AS op
  FROM (SELECT DISTINCT * FROM sales_messages WHERE topic = 'shopdb.retail.sales'))"""

CDC_UNWRAP_SQL = f"""
WITH {_SALES_MSGS_SQL},
img AS (SELECT *, {_after_sql()} FROM msgs WHERE NOT is_malformed AND NOT is_tombstone AND op IN ('c','r','u'))
SELECT a_transaction_id AS transaction_id, store_id, product_id, customer_id, quantity, unit_price, total_amount,
       transaction_date, payment_method, channel, false AS is_tombstone, partition, "offset" FROM img
UNION ALL
SELECT key_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true, partition, "offset"
FROM msgs WHERE is_tombstone"""

CDC_HOURLY_LANDING_SQL = f"""
WITH {_SALES_MSGS_SQL},
img AS (SELECT *, {_after_sql()} FROM msgs WHERE NOT is_malformed AND NOT is_tombstone AND op IN ('c','r','u'))
SELECT a_transaction_id AS transaction_id, store_id, product_id, customer_id, quantity, unit_price, total_amount,
       transaction_date, payment_method, channel,
       strftime(transaction_date, '%Y') AS year, strftime(transaction_date, '%m') AS month,
       strftime(transaction_date, '%d') AS day, strftime(transaction_date, '%H') AS hour
FROM img"""

CDC_APPLY_SQL = f"""
WITH {_SALES_MSGS_SQL},
ch AS (SELECT * FROM msgs WHERE NOT is_malformed AND key_id IS NOT NULL
                        AND (is_tombstone OR op IN ('c','r','u','d'))),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY "offset" DESC) AS rn FROM ch)
         WHERE rn = 1 AND NOT is_tombstone AND op <> 'd')
SELECT {_after_sql()} FROM last"""

CDC_APPLY_SQL = CDC_APPLY_SQL.replace("a_transaction_id", "transaction_id")

CDC_DECODE_SQL = f"""
WITH {_SALES_MSGS_SQL},
env AS (
  SELECT topic, partition, "offset", "timestamp" AS message_time, op, is_tombstone, is_malformed,
         coalesce(key_id, a_transaction_id) AS transaction_id, store_id, product_id, customer_id, quantity,
         unit_price, total_amount, transaction_date, payment_method, channel
  FROM (SELECT *, {_after_sql()} FROM msgs WHERE NOT is_malformed)
  UNION ALL
  SELECT topic, partition, "offset", "timestamp", NULL, is_tombstone, is_malformed, key_id,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM msgs WHERE is_malformed),
raw AS (
  SELECT topic, partition, "offset", "timestamp" AS message_time, NULL AS op, value IS NULL AS is_tombstone,
         (value IS NOT NULL AND NOT json_valid(value)) AS is_malformed, value
  FROM (SELECT DISTINCT * FROM sales_messages WHERE topic = 'pos.sales.raw')),
bare AS (
  SELECT topic, partition, "offset", message_time, op, is_tombstone, is_malformed,
         CASE WHEN NOT is_malformed THEN json_extract_string(value, '$.transaction_id') END AS transaction_id,
         CASE WHEN NOT is_malformed THEN CAST(json_extract(value, '$.store_id') AS INTEGER) END AS store_id,
         CASE WHEN NOT is_malformed THEN json_extract_string(value, '$.product_id') END AS product_id,
         CASE WHEN NOT is_malformed THEN json_extract_string(value, '$.customer_id') END AS customer_id,
         CASE WHEN NOT is_malformed THEN CAST(json_extract(value, '$.quantity') AS INTEGER) END AS quantity,
         CASE WHEN NOT is_malformed THEN CAST(json_extract_string(value, '$.unit_price') AS DECIMAL(10,2)) END AS unit_price,
         CASE WHEN NOT is_malformed THEN CAST(json_extract_string(value, '$.total_amount') AS DECIMAL(10,2)) END AS total_amount,
         CASE WHEN NOT is_malformed THEN CAST(json_extract_string(value, '$.transaction_date') AS TIMESTAMP) END AS transaction_date,
         CASE WHEN NOT is_malformed THEN json_extract_string(value, '$.payment_method') END AS payment_method,
         CASE WHEN NOT is_malformed THEN json_extract_string(value, '$.channel') END AS channel
  FROM raw)
SELECT topic, partition, "offset", message_time, op, is_tombstone, is_malformed, transaction_id, store_id,
       product_id, customer_id, quantity, unit_price, total_amount, transaction_date, payment_method, channel
FROM env
UNION ALL SELECT * FROM bare"""

POS_MESSAGE_INGEST_SQL = """
SELECT json_extract_string(value, '$.transaction_id') AS transaction_id,
       CAST(json_extract(value, '$.store_id') AS INTEGER) AS store_id,
       json_extract_string(value, '$.product_id') AS product_id,
       json_extract_string(value, '$.customer_id') AS customer_id,
       CAST(json_extract(value, '$.quantity') AS INTEGER) AS quantity,
       CAST(json_extract_string(value, '$.unit_price') AS DECIMAL(10,2)) AS unit_price,
       CAST(json_extract_string(value, '$.total_amount') AS DECIMAL(10,2)) AS total_amount,
       CAST(json_extract_string(value, '$.transaction_date') AS TIMESTAMP) AS transaction_date,
       json_extract_string(value, '$.payment_method') AS payment_method,
       partition, "offset", "timestamp" AS message_time
FROM (SELECT DISTINCT * FROM sales_messages WHERE topic = 'pos.sales.raw')
WHERE value IS NOT NULL AND json_valid(value)"""

INVENTORY_CDC_APPLY_SQL = """
WITH msgs AS (
  SELECT *, json_extract_string(key, '$.payload.inventory_id') AS key_id
  FROM (SELECT DISTINCT * FROM sales_messages WHERE topic = 'shopdb.retail.inventory')
  WHERE value IS NULL OR json_valid(value)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY "offset" DESC) AS rn
                        FROM msgs WHERE key_id IS NOT NULL)
         WHERE rn = 1 AND value IS NOT NULL)
SELECT key_id AS inventory_id,
       json_extract_string(value, '$.payload.product_id') AS product_id,
       CAST(json_extract(value, '$.payload.store_id') AS INTEGER) AS store_id,
       CAST(json_extract(value, '$.payload.quantity') AS INTEGER) AS quantity,
       make_timestamp(CAST(json_extract(value, '$.payload.last_updated') AS BIGINT) * 1000) AS last_updated,
       CAST(json_extract(value, '$.payload.min_stock_level') AS INTEGER) AS min_stock_level,
       CAST(json_extract(value, '$.payload.max_stock_level') AS INTEGER) AS max_stock_level
FROM last"""

STREAM_BATCH_RECONCILIATION_SQL = f"""
WITH {_SALES_MSGS_SQL},
ch AS (SELECT * FROM msgs WHERE NOT is_malformed AND key_id IS NOT NULL
                        AND (is_tombstone OR op IN ('c','r','u','d'))),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY "offset" DESC) AS rn FROM ch)
         WHERE rn = 1 AND NOT is_tombstone AND op <> 'd'),
s AS (SELECT {_after_sql()} FROM last),
{STAGED_SALES_SQL},
b AS (SELECT * FROM staged_sales WHERE transaction_id IS NOT NULL
      AND (transaction_date IS NULL OR transaction_date >= TIMESTAMPTZ '2023-01-24 00:00:00+00'))
SELECT coalesce(s.a_transaction_id, b.transaction_id) AS transaction_id,
       CASE WHEN b.transaction_id IS NULL THEN 'stream_only'
            WHEN s.a_transaction_id IS NULL THEN 'batch_only'
            WHEN s.store_id IS NOT DISTINCT FROM b.store_id AND s.product_id IS NOT DISTINCT FROM b.product_id
             AND s.customer_id IS NOT DISTINCT FROM b.customer_id AND s.quantity IS NOT DISTINCT FROM b.quantity
             AND s.unit_price IS NOT DISTINCT FROM b.unit_price AND s.total_amount IS NOT DISTINCT FROM b.total_amount
             AND s.transaction_date IS NOT DISTINCT FROM b.transaction_date
             AND s.payment_method IS NOT DISTINCT FROM b.payment_method THEN 'match'
            ELSE 'differ' END AS status
FROM s FULL OUTER JOIN b ON s.a_transaction_id = b.transaction_id"""
