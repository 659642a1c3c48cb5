"""Daily extracts and the whole daily batch run for one business date."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shoplake import schemas
from shoplake.config import DEFAULT_AS_OF, DEFAULT_DS, read_table
from shoplake.functions.columns import day_range, literal
from shoplake.operators import marts, quality
from shoplake.operators.dedup import latest_per_key, staged_customers
from shoplake.plans.common import Sources, lake_folder
from shoplake.plans.corrections import read_fact, upsert_day
from shoplake.plans.marts import _read_summary, _summary_target, merge_day_into
from shoplake.sources import lake
from shoplake.sources.extract import daily_extract
from shoplake.sources.keyed import read_keyed, upsert_keyed


def daily_sales_extract(spark: SparkSession, source_dir: str, ds: date = DEFAULT_DS) -> DataFrame:
    """Every column of the sales rows whose transaction time falls on `ds`."""
    return daily_extract(Sources(spark, source_dir).sales_staging, "transaction_date", ds)


def daily_customer_extract(spark: SparkSession, source_dir: str, ds: date = DEFAULT_DS) -> DataFrame:
    """Every column of the customer rows changed on `ds`."""
    return daily_extract(Sources(spark, source_dir).customers_staging, "last_updated", ds)


def daily_inventory_extract(spark: SparkSession, source_dir: str, ds: date = DEFAULT_DS) -> DataFrame:
    """Every column of the stock rows counted on `ds`."""
    return daily_extract(Sources(spark, source_dir).inventory_staging, "last_updated", ds)


# The operational rows carry their own change stamp; on landing it is kept as
# `_source_loaded_at` and `_etl_loaded_at` becomes the load time.
SOURCE_STAMP = "_source_loaded_at"


def _land(spark: SparkSession, bronze: str, landing: str, ds: date, loaded_at: datetime, schema: T.StructType) -> str:
    """Put a day's bronze files into the landing table, in place of what an earlier run of that day left."""
    data = T.StructType([f for f in schema.fields if f.name != "_etl_loaded_at"])
    rows = spark.read.schema(data).parquet(bronze).withColumn("_etl_loaded_at", literal(loaded_at))
    schemas.conform(rows, schema).write.mode("overwrite").parquet(f"{landing}/load_date={ds.isoformat()}")
    return landing


def _stage(spark, landing_path, staged_path, key, columns, tie_break, loaded_at):
    """Upsert the rows of one load. Dates may run in any order, and again."""
    landing, target = spark.read.parquet(landing_path), read_keyed(spark, staged_path)
    this_load = F.col("_etl_loaded_at") == literal(loaded_at)
    batch = landing.where(this_load)
    if target is not None:
        before = target.where(this_load)
        if not before.isEmpty():
            # A key that the corrected day no longer has falls back to its row of another day.
            keys = before.select(key).distinct()
            batch = batch.unionByName(landing.where(~this_load).join(keys, key, "left_semi"))
    batch = latest_per_key(batch, key, ["_etl_loaded_at", SOURCE_STAMP, *tie_break]).select(*columns)
    upsert_keyed(spark, staged_path, batch, key, ["_etl_loaded_at", SOURCE_STAMP], goes=this_load)
    return read_keyed(spark, staged_path)


def daily_batch_run(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    ds: date = DEFAULT_DS,
    as_of: datetime = DEFAULT_AS_OF,
    force: bool = False,
) -> DataFrame:
    """The whole daily batch for `ds`; returns the merged daily store summary.

    Steps, in order: extract the day's rows; write them as bronze Parquet;
    load the bronze files into landing tables stamped with the load time
    (the scheduled load, 02:00 the next day); upsert the staged sales,
    customers and stock; rebuild the customer profile and stock dimension;
    update the sales fact; merge the day into the daily summary; write the
    17-rule quality report. A finished date is recorded, so rerunning it
    changes no table unless `force` is set, which takes in corrected sources.
    Dates may run in any order.
    """
    src = Sources(spark, source_dir)
    root = lake_folder(spark, "daily_batch_run", lake_dir)
    summary_path = f"{root}/marts/store_day_summary"
    runs = read_table(spark, f"{root}/_runs")
    if runs is not None and not force and runs.where(F.col("ds") == F.lit(ds)).limit(1).count():
        return _read_summary(spark, summary_path)
    if read_table(spark, summary_path) is None:
        _summary_target(spark, src, summary_path)
    loaded_at = datetime(ds.year, ds.month, ds.day) + timedelta(days=1, hours=2)

    def land(bronze_path: str, name: str, schema: T.StructType) -> str:
        return _land(spark, bronze_path, f"{root}/landing/{name}", ds, loaded_at, _with_source_stamp(schema))

    sales_x = daily_extract(src.sales_staging, "transaction_date", ds)
    cust_x = daily_extract(src.customers_staging, "last_updated", ds)
    inv_x = daily_extract(src.inventory_staging, "last_updated", ds)
    bronze_sales = lake.write_bronze_sales(sales_x.withColumnRenamed("_etl_loaded_at", SOURCE_STAMP), root, ds)
    bronze_cust = lake.write_bronze_customers(cust_x.withColumnRenamed("_etl_loaded_at", SOURCE_STAMP), root, ds)
    bronze_inv = lake.write_bronze_inventory(inv_x.withColumnRenamed("_etl_loaded_at", SOURCE_STAMP), root, ds)
    day = f"year={ds.year}/month={ds.month}"
    land_sales = land(f"{bronze_sales}/{day}/day={ds.day}", "sales", schemas.SALES_LANDING)
    land_cust = land(f"{bronze_cust}/extract_date={ds.isoformat()}", "customers", schemas.CUSTOMERS_LANDING)
    land_inv = land(f"{bronze_inv}/{day}/extract_date={ds.isoformat()}", "inventory", schemas.INVENTORY_LANDING)

    stg_sales = _stage(spark, land_sales, f"{root}/staging/stg_sales", "transaction_id",
                       schemas.SALES_LANDING.fieldNames() + [SOURCE_STAMP], [], loaded_at)
    stg_cust_full = _stage(spark, land_cust, f"{root}/staging/stg_customers_versions", "customer_id",
                           schemas.CUSTOMERS_LANDING.fieldNames() + [SOURCE_STAMP], ["last_updated"], loaded_at)
    stg_inv = _stage(spark, land_inv, f"{root}/staging/stg_inventory", "inventory_id",
                     schemas.INVENTORY_LANDING.fieldNames() + [SOURCE_STAMP], [], loaded_at)
    stg_cust = stg_cust_full.select(*schemas.CUSTOMER_COLUMNS, "_etl_loaded_at")

    products, stores = src.products, src.stores
    profile = marts.customer_profile(stg_cust, stg_sales, as_of)
    profile.write.mode("overwrite").parquet(f"{root}/marts/customer_profile")
    dim = marts.store_inventory(stg_inv, products, stores)
    dim.write.mode("overwrite").parquet(f"{root}/marts/dim_store_inventory")

    fact_path = f"{root}/marts/fact_sales"
    fact_new = marts.fact_sales(stg_sales, products, stores, staged_customers(stg_cust_full))
    upsert_day(spark, fact_path, fact_new.where(day_range("transaction_date", ds)), ds)  # a load holds the sales of its day
    fact = read_fact(spark, fact_path)

    merge_day_into(spark, summary_path, marts.day_summary(fact, ds), ds, as_of)

    models, rules = quality.declared_rules(
        stg_sales, fact, dim, stores, stg_cust.select("customer_id"), as_of
    )
    quality.rule_report(models, rules).withColumn("ds", F.lit(ds)).write.mode("overwrite").parquet(
        f"{root}/quality/rule_report/ds={ds.isoformat()}"
    )
    spark.createDataFrame([(ds, datetime.now(timezone.utc))], "ds date, finished_at timestamp").write.mode(
        "append").parquet(f"{root}/_runs")
    return _read_summary(spark, summary_path)


def _with_source_stamp(schema: T.StructType) -> T.StructType:
    """Landing schema: the entity's columns, the source stamp, then the load stamp."""
    return T.StructType(
        [f for f in schema.fields if f.name != "_etl_loaded_at"]
        + [T.StructField(SOURCE_STAMP, T.TimestampType()), T.StructField("_etl_loaded_at", T.TimestampType())]
    )


# DuckDB check SQL for the extracts.
DAILY_SALES_EXTRACT_SQL = """
SELECT * FROM sales_staging
WHERE transaction_date >= TIMESTAMPTZ '2023-01-15 00:00:00+00'
  AND transaction_date < TIMESTAMPTZ '2023-01-16 00:00:00+00'"""

DAILY_CUSTOMER_EXTRACT_SQL = """
SELECT * FROM customers_staging
WHERE last_updated >= TIMESTAMPTZ '2023-01-15 00:00:00+00' AND last_updated < TIMESTAMPTZ '2023-01-16 00:00:00+00'"""

DAILY_INVENTORY_EXTRACT_SQL = """
SELECT * FROM inventory_staging
WHERE last_updated >= TIMESTAMPTZ '2023-01-15 00:00:00+00' AND last_updated < TIMESTAMPTZ '2023-01-16 00:00:00+00'"""

_DAY_STAGED_SQL = """
day_sales AS (
  SELECT * FROM sales_staging
  WHERE transaction_date >= TIMESTAMPTZ '2023-01-15 00:00:00+00' AND transaction_date < TIMESTAMPTZ '2023-01-16 00:00:00+00'),
staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _etl_loaded_at DESC, store_id DESC NULLS LAST,
      product_id DESC NULLS LAST, customer_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
      total_amount DESC NULLS LAST, transaction_date DESC NULLS LAST, payment_method DESC NULLS LAST) AS rn
    FROM day_sales WHERE transaction_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT DISTINCT * FROM day_sales WHERE transaction_id IS NULL),
fact AS (
  SELECT s.* FROM staged s JOIN products p ON s.product_id = p.product_id JOIN stores st ON s.store_id = st.store_id)"""

DAILY_BATCH_RUN_SQL = f"""
WITH {_DAY_STAGED_SQL},
day AS (
  SELECT store_id, CAST(timezone('UTC', transaction_date) AS DATE) AS sale_date, sum(total_amount) AS daily_revenue,
         count(DISTINCT transaction_id) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
         CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_basket_size
  FROM fact GROUP BY 1, 2),
tgt AS (SELECT DISTINCT * FROM store_day_summary)
SELECT t.* FROM tgt t WHERE NOT EXISTS (
  SELECT 1 FROM day d WHERE d.store_id = t.store_id AND d.sale_date = t.sale_date)
UNION ALL
SELECT *, TIMESTAMPTZ '2023-02-01 00:00:00+00' AS last_updated FROM day"""
