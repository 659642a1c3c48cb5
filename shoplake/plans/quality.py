"""Data-quality jobs: single rules, the declared suite and daily monitoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake import schemas
from shoplake.config import DEFAULT_AS_OF, materialize
from shoplake.operators import marts, quality
from shoplake.operators.dedup import staged_inventory, staged_sales
from shoplake.plans.common import (
    FACT_SQL,
    STAGED_CUSTOMERS_SQL,
    STAGED_INVENTORY_SQL,
    STAGED_SALES_SQL,
    Sources,
    lake_folder,
)
from shoplake.plans.marts import build_fact


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated transaction ids in the landing table, with their row counts."""
    src = Sources(spark, source_dir)
    return quality.duplicates(src.sales_staging, "transaction_id")


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed sales rows with NULL in a required column, once per failing column."""
    src = Sources(spark, source_dir)
    return quality.nulls(
        src.sales_staging,
        ["transaction_id", "store_id", "total_amount", "transaction_date"],
        schemas.SALES_LANDING.fieldNames(),
    )


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sales whose store or customer is unknown."""
    src = Sources(spark, source_dir)
    staged = staged_sales(src.sales_staging).select("transaction_id", "store_id", "customer_id")
    stores = quality.orphans(staged, "store_id", src.stores, "store_id").select(
        F.lit("store_id").alias("column_name"), "transaction_id",
        F.col("store_id").cast("string").alias("value"),
    )
    customers = quality.orphans(staged, "customer_id", src.customers_staging, "customer_id").select(
        F.lit("customer_id").alias("column_name"), "transaction_id", F.col("customer_id").alias("value"),
    )
    return stores.unionByName(customers)


def _models(src: Sources):
    stg = staged_sales(src.sales_staging)
    fact = build_fact(src, tiers=False)
    dim = marts.store_inventory(staged_inventory(src.inventory_staging), src.products, src.stores)
    return stg, fact, dim


def dq_numeric_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of staged sales, the fact and the stock dimension outside their ranges."""
    src = Sources(spark, source_dir)
    return quality.numeric_range_violations(*_models(src))


def dq_timestamp_range(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Staged sales dated before 2020 or after the run time."""
    src = Sources(spark, source_dir)
    staged = staged_sales(src.sales_staging)
    return staged.where(
        quality.out_of_range("transaction_date", quality.RULE_MIN_DATE, as_of)
    ).select("transaction_id", "transaction_date")


def dq_suite(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Failures and pass flag of the 17 declared rules."""
    src = Sources(spark, source_dir)
    stg, fact, dim = _models(src)
    customer_keys = src.customers_staging.select("customer_id")
    models, rules = quality.declared_rules(stg, fact, dim, src.stores, customer_keys, as_of)
    return quality.rule_report(models, rules)


def dq_not_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed stock rows with a negative quantity or stock level, once per column."""
    src = Sources(spark, source_dir)
    cols = ["quantity", "min_stock_level", "max_stock_level"]
    inv = src.inventory_staging
    failing = F.filter(
        F.array(*[F.when(F.col(c) < 0, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                  for c in cols]),
        lambda x: x.isNotNull(),
    )
    return inv.select("inventory_id", "last_updated", "_etl_loaded_at", F.explode(failing).alias("f")).select(
        "inventory_id", "last_updated", "_etl_loaded_at", "f.column_name", "f.value"
    )


def dq_sales_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sales whose amount is not quantity times unit price."""
    src = Sources(spark, source_dir)
    staged = staged_sales(src.sales_staging)
    return staged.where(quality.amount_mismatch("quantity", "unit_price", "total_amount")).select(
        "transaction_id", "quantity", "unit_price", "total_amount",
        (F.col("quantity") * F.col("unit_price")).alias("expected_amount"),
    )


def dq_daily_monitor(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Per-day row and failure counts of this run, also appended to a monitoring table."""
    src = Sources(spark, source_dir)
    path = f"{lake_folder(spark, 'dq_daily_monitor', lake_dir)}/quality/daily_monitor"
    figures = materialize(quality.daily_monitor(src.sales_staging, src.stores), "daily_monitor")
    figures.withColumn("checked_at", F.current_timestamp()).write.mode("append").parquet(path)
    return figures


# DuckDB check SQL for the jobs above.
DQ_UNIQUE_SQL = """
SELECT transaction_id AS value, count(*) AS n FROM sales_staging
WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

DQ_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, * FROM sales_staging WHERE {c} IS NULL"
    for c in ("transaction_id", "store_id", "total_amount", "transaction_date")
)

DQ_RELATIONSHIPS_SQL = f"""
WITH {STAGED_SALES_SQL}
SELECT 'store_id' AS column_name, transaction_id, CAST(store_id AS VARCHAR) AS value FROM staged_sales
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'customer_id', transaction_id, customer_id FROM staged_sales
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers_staging WHERE customer_id IS NOT NULL)"""

_MODELS_SQL = f"""
WITH {STAGED_SALES_SQL}, {STAGED_CUSTOMERS_SQL}, {STAGED_INVENTORY_SQL}, {FACT_SQL},
dim AS (
  SELECT i.inventory_id, i.quantity AS current_quantity
  FROM staged_inventory i JOIN products p ON i.product_id = p.product_id JOIN stores s ON i.store_id = s.store_id)"""

DQ_NUMERIC_RANGE_SQL = _MODELS_SQL + """
SELECT 'stg_sales' AS model, 'total_amount' AS column_name, transaction_id AS key_value,
       CAST(total_amount AS DECIMAL(22,2)) AS value
FROM staged_sales WHERE total_amount <= 0
UNION ALL
SELECT 'fact_sales', 'gross_profit', transaction_id, CAST(gross_profit AS DECIMAL(22,2))
FROM fact WHERE gross_profit < -1000
UNION ALL
SELECT 'dim_store_inventory', 'current_quantity', inventory_id, CAST(current_quantity AS DECIMAL(22,2))
FROM dim WHERE current_quantity < 0"""

DQ_TIMESTAMP_RANGE_SQL = f"""
WITH {STAGED_SALES_SQL}
SELECT transaction_id, transaction_date FROM staged_sales
WHERE transaction_date < TIMESTAMPTZ '2020-01-01 00:00:00+00'
   OR transaction_date > TIMESTAMPTZ '2023-02-01 00:00:00+00'"""

DQ_SUITE_SQL = _MODELS_SQL + """,
counts AS (
  SELECT 'stg_sales' AS model, 'transaction_id' AS column_name, 'unique' AS rule,
         (SELECT count(*) FROM (SELECT transaction_id FROM staged_sales WHERE transaction_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_sales', 'transaction_id', 'not_null', count_if(transaction_id IS NULL) FROM staged_sales
  UNION ALL SELECT 'stg_sales', 'store_id', 'not_null', count_if(store_id IS NULL) FROM staged_sales
  UNION ALL SELECT 'stg_sales', 'store_id', 'relationships',
    count_if(store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL))
    FROM staged_sales
  UNION ALL SELECT 'stg_sales', 'customer_id', 'relationships',
    count_if(customer_id IS NOT NULL AND customer_id NOT IN
             (SELECT customer_id FROM customers_staging WHERE customer_id IS NOT NULL))
    FROM staged_sales
  UNION ALL SELECT 'stg_sales', 'total_amount', 'not_null', count_if(total_amount IS NULL) FROM staged_sales
  UNION ALL SELECT 'stg_sales', 'total_amount', 'range', count_if(total_amount <= 0) FROM staged_sales
  UNION ALL SELECT 'stg_sales', 'transaction_date', 'not_null', count_if(transaction_date IS NULL) FROM staged_sales
  UNION ALL SELECT 'stg_sales', 'transaction_date', 'range',
    count_if(transaction_date < TIMESTAMPTZ '2020-01-01 00:00:00+00'
             OR transaction_date > TIMESTAMPTZ '2023-02-01 00:00:00+00') FROM staged_sales
  UNION ALL SELECT 'fact_sales', 'transaction_id', 'unique',
    (SELECT count(*) FROM (SELECT transaction_id FROM fact WHERE transaction_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_sales', 'transaction_id', 'not_null', count_if(transaction_id IS NULL) FROM fact
  UNION ALL SELECT 'fact_sales', 'gross_profit', 'range', count_if(gross_profit < -1000) FROM fact
  UNION ALL SELECT 'fact_sales', 'transaction_date', 'not_null', count_if(transaction_date IS NULL) FROM fact
  UNION ALL SELECT 'dim_store_inventory', 'inventory_id', 'unique',
    (SELECT count(*) FROM (SELECT inventory_id FROM dim WHERE inventory_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_store_inventory', 'inventory_id', 'not_null', count_if(inventory_id IS NULL) FROM dim
  UNION ALL SELECT 'dim_store_inventory', 'current_quantity', 'not_null', count_if(current_quantity IS NULL) FROM dim
  UNION ALL SELECT 'dim_store_inventory', 'current_quantity', 'range', count_if(current_quantity < 0) FROM dim)
SELECT model, column_name, rule, failures, failures = 0 AS passed FROM counts"""

DQ_NOT_NEGATIVE_SQL = " UNION ALL ".join(
    f"SELECT inventory_id, last_updated, _etl_loaded_at, '{c}' AS column_name, {c} AS value "
    f"FROM inventory_staging WHERE {c} < 0"
    for c in ("quantity", "min_stock_level", "max_stock_level")
)

DQ_SALES_INTEGRITY_SQL = f"""
WITH {STAGED_SALES_SQL}
SELECT transaction_id, quantity, unit_price, total_amount, quantity * unit_price AS expected_amount
FROM staged_sales
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
  AND total_amount <> quantity * unit_price"""

DQ_DAILY_MONITOR_SQL = """
SELECT CAST(timezone('UTC', transaction_date) AS DATE) AS day, count(*) AS row_count,
       count_if(transaction_id IS NULL) AS null_key,
       count_if(store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL))
         AS unknown_store,
       count_if(total_amount IS NULL OR total_amount <= 0) AS bad_amount,
       count_if(quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
                AND total_amount <> quantity * unit_price) AS bad_integrity
FROM sales_staging GROUP BY 1"""
