"""Helpers shared by the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.config import configure, new_run_dir
from shoplake.sources.tables import read_table


class Sources:
    """The source tables of one folder, read on demand with declared schemas."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = configure(spark)
        self.dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)


def lake_folder(spark: SparkSession, job: str, lake_dir: str | None) -> str:
    """The caller's lake folder, or a fresh one under the shared work root."""
    return lake_dir.rstrip("/") if lake_dir else new_run_dir(spark, job)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at `path` with `df` and return the table as stored."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)


# DuckDB check SQL pieces over the source tables (registered as views by
# name). Latest row per key by load stamp; ties broken by the remaining
# columns in order, greatest first with NULL lowest, as `latest_per_key` does.
_SALES_REST = "store_id, product_id, customer_id, quantity, unit_price, total_amount, transaction_date, payment_method"


def _desc(cols: str) -> str:
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(","))


STAGED_SALES_SQL = f"""
staged_sales AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id ORDER BY _etl_loaded_at DESC NULLS LAST, {_desc(_SALES_REST)}) AS rn
    FROM sales_staging WHERE transaction_id IS NOT NULL)
  WHERE rn = 1
  UNION ALL
  SELECT DISTINCT * FROM sales_staging WHERE transaction_id IS NULL
)"""

_CUSTOMER_REST = (
    "first_name, last_name, email, phone, address, city, state, zip_code, registration_date, loyalty_tier"
)

STAGED_CUSTOMERS_SQL = f"""
staged_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id ORDER BY _etl_loaded_at DESC NULLS LAST, last_updated DESC NULLS LAST,
      {_desc(_CUSTOMER_REST)}) AS rn
    FROM customers_staging WHERE customer_id IS NOT NULL)
  WHERE rn = 1
)"""

STAGED_INVENTORY_SQL = f"""
staged_inventory AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY inventory_id ORDER BY _etl_loaded_at DESC NULLS LAST, last_updated DESC NULLS LAST,
      {_desc("product_id, store_id, quantity, min_stock_level, max_stock_level")}) AS rn
    FROM inventory_staging WHERE inventory_id IS NOT NULL)
  WHERE rn = 1
)"""

FACT_SQL = """
fact AS (
  SELECT s.transaction_id, s.store_id, s.product_id, s.customer_id, s.quantity, s.unit_price,
         s.total_amount, s.transaction_date, s.payment_method, p.product_name, p.product_category,
         p.product_subcategory, p.unit_cost, s.total_amount - s.quantity * p.unit_cost AS gross_profit,
         c.loyalty_tier, st.store_name, st.region, st.store_format
  FROM staged_sales s
  JOIN products p ON s.product_id = p.product_id
  JOIN stores st ON s.store_id = st.store_id
  LEFT JOIN staged_customers c ON s.customer_id = c.customer_id
)"""
