"""Lake jobs: the per-store summary, silver overwrite and dashboard refresh."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake import schemas
from shoplake.config import DEFAULT_AS_OF, configure
from shoplake.functions.columns import literal
from shoplake.operators import cdc, marts
from shoplake.plans.common import Sources, lake_folder
from shoplake.plans.messages import CDC_HOURLY_LANDING_SQL
from shoplake.sources import lake


def store_summary_job(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Read every bronze sales file (with its date folders) and replace the silver
    per-store summary: revenue and a plain transaction count."""
    configure(spark)
    bronze = lake.lake_scan(spark, bronze_path, schemas.SALES_LANDING)
    lake.overwrite_table(marts.store_sales_summary(bronze), silver_path)
    return spark.read.parquet(silver_path).select("store_id", "total_revenue", "transaction_count")


def refresh_dashboard(
    spark: SparkSession,
    prefix: str,
    stores: DataFrame,
    products: DataFrame,
    out: str,
    as_of: datetime = DEFAULT_AS_OF,
) -> str:
    """One refresh of the near-real-time dashboard.

    Lists the `*.parquet` files under the landing prefix afresh (so files
    landed since the last refresh count), keeps the day before `as_of`,
    recomputes the hourly figures and replaces the dashboard table, so hours
    that left the window disappear. Returns a status text naming the refresh
    time. `repeat_refresh` runs it on a schedule.
    """
    configure(spark)
    landed = lake.external_table_scan(spark, prefix, schemas.SALES_LANDING)
    board = marts.hourly_dashboard(marts.trailing_day(landed, as_of), stores, products)
    lake.overwrite_table(board, out)
    return spark.range(1).select(
        F.concat(F.lit("Dashboard refreshed at "), literal(as_of).cast("string"))
    ).first()[0]


def repeat_refresh(
    spark: SparkSession,
    prefix: str,
    stores: DataFrame,
    products: DataFrame,
    out: str,
    checkpoint: str,
    interval: str = "5 minutes",
) -> StreamingQuery:
    """Refresh the dashboard every `interval`, each time as of now, until the query is stopped.

    A clock sets the pace, not new files, so that hours leave the window even
    when nothing lands.
    """

    def refresh(_: DataFrame, batch_id: int) -> None:
        refresh_dashboard(spark, prefix, stores, products, out, datetime.now(timezone.utc))

    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    writer = clock.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=interval).start()


def create_lake_tables(spark: SparkSession, source_dir: str, lake_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Set up the lake's sales, customer and inventory tables from what has landed; returns their rows per partition.

    Without `database` the tables go to a new one, an empty lake. Running
    again changes nothing, which the second call here shows: it finds all tables there.
    """
    src = Sources(spark, source_dir)
    root = lake_folder(spark, "create_lake_tables", lake_dir)
    if database is None:
        database = f"lake_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{root}/database'")
    landed = {"sales": src.sales_staging, "customer": src.customers_staging, "inventory": src.inventory_staging}
    for _ in range(2):
        lake.create_lake_tables(spark, landed, f"{root}/tables", database)
    return lake.partition_counts(spark, database)


CREATE_LAKE_TABLES_SQL = """
SELECT 'sales' AS table_name, year(timezone('UTC', transaction_date)) AS year, month(timezone('UTC', transaction_date)) AS month,
       day(timezone('UTC', transaction_date)) AS day, count(*) AS row_count FROM sales_staging GROUP BY ALL
UNION ALL SELECT 'customer', NULL, NULL, NULL, count(*) FROM customers_staging
UNION ALL
SELECT 'inventory', year(timezone('UTC', last_updated)), month(timezone('UTC', last_updated)), NULL, count(*) FROM inventory_staging GROUP BY ALL"""


def dashboard_refresh_schedule(
    spark: SparkSession, source_dir: str, first: datetime = datetime(2023, 1, 24, 0, 5), last: datetime = datetime(2023, 2, 1)
) -> DataFrame:
    """What every five-minute refresh of the dashboard found, missed and showed while sales kept landing.

    It answers whether the refreshes keep up: sales that land more than a day
    after they were made are never shown.
    """
    src = Sources(spark, source_dir)
    return marts.refresh_schedule(cdc.landed_sales(src.sales_messages), src.stores, src.products, first, last)


# DuckDB check SQL: every refresh recomputed from the sales that had landed by then.
DASHBOARD_REFRESH_SCHEDULE_SQL = f"""
WITH landed AS ({CDC_HOURLY_LANDING_SQL.strip().replace("SELECT a_transaction_id", 'SELECT "timestamp" AS landed_at, a_transaction_id')}),
ticks AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-24 00:05:00', TIMESTAMP '2023-02-01 00:00:00', INTERVAL 5 MINUTE)) AS t),
rows AS (
  SELECT timezone('UTC', landed_at) AS landed_at, transaction_date, quantity, total_amount,
         store_id IN (SELECT store_id FROM stores) AND product_id IN (SELECT product_id FROM products) AS known
  FROM landed)
SELECT t AS refresh_time, t - INTERVAL 1 DAY AS window_start,
       count(landed_at) FILTER (landed_at > t - INTERVAL 5 MINUTE OR t = TIMESTAMP '2023-01-24 00:05:00') AS new_rows,
       count(landed_at) FILTER ((landed_at > t - INTERVAL 5 MINUTE OR t = TIMESTAMP '2023-01-24 00:05:00')
                        AND transaction_date < t - INTERVAL 1 DAY) AS late_rows,
       count(landed_at) FILTER (known AND transaction_date >= t - INTERVAL 1 DAY) AS shown_rows,
       sum(quantity) FILTER (known AND transaction_date >= t - INTERVAL 1 DAY) AS units_sold,
       sum(total_amount) FILTER (known AND transaction_date >= t - INTERVAL 1 DAY) AS revenue
FROM ticks LEFT JOIN rows ON landed_at <= t GROUP BY t"""
