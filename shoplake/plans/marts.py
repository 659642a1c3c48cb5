"""Mart jobs: sales fact, stock dimension, profiles, summaries and dashboards."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake import schemas
from shoplake.config import DEFAULT_AS_OF, DEFAULT_DS, day_start, next_day, read_table
from shoplake.functions.columns import literal
from shoplake.operators import insights, marts
from shoplake.operators.dedup import latest_counts, staged_customers, staged_inventory, staged_sales
from shoplake.operators.history import CUSTOMER_TRACKED, attach_versions, version_per_time
from shoplake.plans.common import (
    FACT_SQL,
    STAGED_CUSTOMERS_SQL,
    STAGED_INVENTORY_SQL,
    STAGED_SALES_SQL,
    Sources,
    lake_folder,
    write_and_read,
)
from shoplake.plans.staging import CUSTOMER_SCD2_SQL, SILVER_INVENTORY_SQL


def build_fact(src: Sources, tiers: bool = True) -> DataFrame:
    """The sales fact over all landed rows; `tiers=False` leaves the loyalty tier NULL and customers unread."""
    return marts.fact_sales(
        staged_sales(src.sales_staging),
        src.products,
        src.stores,
        staged_customers(src.customers_staging) if tiers else None,
    )


def fact_rows_for_summary(src: Sources) -> DataFrame:
    """Fact rows with only the columns the summaries need (no customer join)."""
    staged = staged_sales(src.sales_staging).select(
        "transaction_id", "store_id", "product_id", "customer_id", "total_amount", "transaction_date"
    )
    return staged.join(src.products.select("product_id"), "product_id").join(
        src.stores.select("store_id"), "store_id"
    )


def fact_sales(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Rebuild the denormalised sales fact and return the stored table."""
    src = Sources(spark, source_dir)
    path = f"{lake_folder(spark, 'fact_sales', lake_dir)}/marts/fact_sales"
    return write_and_read(build_fact(src), path)


def daily_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, distinct transactions and customers, mean basket per store and day."""
    src = Sources(spark, source_dir)
    return marts.daily_summary(fact_rows_for_summary(src))


def customer_profile(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild one profile row per staged customer and return the stored table."""
    src = Sources(spark, source_dir)
    sales = staged_sales(src.sales_staging).select(
        "transaction_id", "customer_id", "total_amount", "transaction_date"
    )
    profile = marts.customer_profile(staged_customers(src.customers_staging), sales, as_of)
    path = f"{lake_folder(spark, 'customer_profile', lake_dir)}/marts/customer_profile"
    return write_and_read(profile, path)


def dim_store_inventory(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Rebuild the store stock dimension and return the stored table."""
    src = Sources(spark, source_dir)
    dim = marts.store_inventory(staged_inventory(src.inventory_staging), src.products, src.stores)
    path = f"{lake_folder(spark, 'dim_store_inventory', lake_dir)}/marts/dim_store_inventory"
    return write_and_read(dim, path)


def stock_cover(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days that the stock on hand lasts per store and product, for restocking."""
    src = Sources(spark, source_dir)
    return marts.stock_cover(latest_counts(src.inventory_staging), staged_sales(src.sales_staging), as_of)


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each day's reported revenue changed, load by load, as late and corrected sales arrived."""
    return insights.restatements(Sources(spark, source_dir).sales_staging)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which products customers buy together, for shelf placement and offers."""
    return insights.bought_together(staged_sales(Sources(spark, source_dir).sales_staging))


def hourly_sales_dashboard(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Hourly figures per store and category over the day before `as_of`."""
    src = Sources(spark, source_dir)
    recent = marts.trailing_day(src.sales_staging, as_of)
    return marts.hourly_dashboard(recent, src.stores, src.products)


def dashboard_approx_distinct(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Hourly dashboard over all hours; distinct transactions from a sketch.

    The sketch's memory per group is fixed, unlike an exact distinct count's.
    A relative standard deviation of 1% keeps estimates well inside 5%.
    """
    src = Sources(spark, source_dir)
    return marts.hourly_dashboard(src.sales_staging, src.stores, src.products, approx_error=rsd)


def product_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product figures from the fact; unsold products included."""
    src = Sources(spark, source_dir)
    fact = build_fact(src, tiers=False).select(
        "product_id", "transaction_id", "quantity", "total_amount", "gross_profit", "transaction_date"
    )
    return marts.product_metrics(src.products, fact)


def revenue_by_tier_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and profit per loyalty tier that customers held when they bought.

    The fact shows the tier of today, which credits a customer's old purchases
    to a tier they reached later.
    """
    src = Sources(spark, source_dir)
    fact = build_fact(src, tiers=False).select("transaction_id", "customer_id", "total_amount", "gross_profit", "transaction_date")
    versions = version_per_time(src.customers_staging, "customer_id", CUSTOMER_TRACKED, "last_updated", "_etl_loaded_at")
    held = attach_versions(fact, versions, "customer_id", "transaction_date", "last_updated", ["loyalty_tier"])
    return marts.revenue_by_tier(held)


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sales missing from the fact, with the reasons."""
    src = Sources(spark, source_dir)
    return marts.fact_reconciliation(staged_sales(src.sales_staging), src.products, src.stores)


def _summary_target(spark: SparkSession, src: Sources, path: str) -> None:
    """Start a summary table from the existing summary, partitioned by date."""
    schemas.conform(src.store_day_summary, schemas.DAILY_SUMMARY).dropDuplicates(
        ["store_id", "sale_date"]
    ).repartition("sale_date").write.mode("overwrite").partitionBy("sale_date").parquet(path)


def _read_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.DAILY_SUMMARY).parquet(path).select(*schemas.DAILY_SUMMARY.fieldNames())


def merge_days_into(
    spark: SparkSession, path: str, source: DataFrame, stamps: dict[date, datetime]
) -> None:
    """Upsert the source rows of the given dates into the summary at `path`.

    Each date is stamped with its own run time. Only those dates' `sale_date=`
    folders are read (partition pruning) and rewritten (dynamic partition
    overwrite); other dates are not touched. Dates are disjoint partitions,
    so merging several in one job equals merging them one after another.
    """
    days = list(stamps)
    target = _read_summary(spark, path).where(F.col("sale_date").isin(days))
    src = source.where(F.col("sale_date").isin(days))
    stamp = F.lit(None).cast("timestamp")
    for d, ts in stamps.items():
        stamp = F.when(F.col("sale_date") == F.lit(d), literal(ts)).otherwise(stamp)
    merged = marts.merge_summary(target, src, stamp)
    merged.repartition("sale_date").write.option("partitionOverwriteMode", "dynamic").mode(
        "overwrite"
    ).partitionBy("sale_date").parquet(path)


def merge_day_into(spark: SparkSession, path: str, source: DataFrame, ds: date, as_of: datetime) -> None:
    """Upsert one date's source rows into the summary table at `path`."""
    merge_days_into(spark, path, source, {ds: as_of})


def daily_summary_merge(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    ds: date = DEFAULT_DS,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert one day's store summary into the daily summary table."""
    src = Sources(spark, source_dir)
    path = f"{lake_folder(spark, 'daily_summary_merge', lake_dir)}/marts/store_day_summary"
    _summary_target(spark, src, path)
    source = marts.day_summary(fact_rows_for_summary(src), ds)
    merge_day_into(spark, path, source, ds, as_of)
    return _read_summary(spark, path)


def daily_summary_backfill(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    first: date = date(2023, 1, 1),
    last: date = date(2023, 1, 31),
    days_per_job: int = 31,
    stop_after: date | None = None,
) -> DataFrame:
    """Merge the daily summary for each date from `first` to `last`, in order.

    The run for a date is stamped with the next day at 02:00. Finished dates
    are recorded in a log beside the table, so a restarted backfill skips
    them. The per-day figures are computed once for the whole range and kept
    as a table; dates are merged `days_per_job` at a time, each job rewriting
    only its dates' folders and then logging them. Rerunning a date whose
    merge was interrupted gives the same rows, so a restart is safe.
    """
    src = Sources(spark, source_dir)
    root = lake_folder(spark, "daily_summary_backfill", lake_dir)
    path, log, days_path = f"{root}/marts/store_day_summary", f"{root}/_finished_days", f"{root}/_day_figures"
    done = read_table(spark, log)
    finished = set() if done is None else {r[0] for r in done.select("ds").collect()}
    if done is None:
        _summary_target(spark, src, path)
    fact = fact_rows_for_summary(src).where(
        (F.col("transaction_date") >= F.lit(day_start(first)))
        & (F.col("transaction_date") < F.lit(next_day(last)))
    )
    marts.daily_summary(fact).repartition("sale_date").write.mode("overwrite").partitionBy(
        "sale_date"
    ).parquet(days_path)
    figures = spark.read.parquet(days_path)
    todo = []
    ds = first
    while ds <= last and (stop_after is None or ds <= stop_after):
        if ds not in finished:
            todo.append(ds)
        ds += timedelta(days=1)
    for i in range(0, len(todo), days_per_job):
        chunk = todo[i:i + days_per_job]
        stamps = {d: datetime(d.year, d.month, d.day) + timedelta(days=1, hours=2) for d in chunk}
        merge_days_into(spark, path, figures, stamps)
        spark.createDataFrame([(d,) for d in chunk], "ds date").coalesce(1).write.mode("append").parquet(log)
    return _read_summary(spark, path)


# DuckDB check SQL for the jobs above.
FACT_SALES_SQL = f"WITH {STAGED_SALES_SQL}, {STAGED_CUSTOMERS_SQL}, {FACT_SQL} SELECT * FROM fact"

DAILY_SALES_SUMMARY_SQL = f"""
WITH {STAGED_SALES_SQL}, {STAGED_CUSTOMERS_SQL}, {FACT_SQL}
SELECT store_id, CAST(timezone('UTC', transaction_date) AS DATE) AS sale_date,
       sum(total_amount) AS daily_revenue,
       count(DISTINCT transaction_id) AS transaction_count,
       count(DISTINCT customer_id) AS customer_count,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_basket_size
FROM fact GROUP BY 1, 2"""

CUSTOMER_PROFILE_SQL = f"""
WITH {STAGED_SALES_SQL}, {STAGED_CUSTOMERS_SQL},
per AS (
  SELECT customer_id, count(DISTINCT transaction_id) AS n, sum(total_amount) AS spend,
         max(transaction_date) AS last_ts
  FROM staged_sales WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.loyalty_tier, c.registration_date,
       coalesce(per.n, 0) AS total_transactions, per.spend AS lifetime_spend,
       per.last_ts AS last_purchase_date,
       CAST(DATE '2023-02-01' - CAST(timezone('UTC', per.last_ts) AS DATE) AS INTEGER) AS days_since_last_purchase
FROM staged_customers c LEFT JOIN per ON c.customer_id = per.customer_id"""

DIM_STORE_INVENTORY_SQL = f"""
WITH {STAGED_INVENTORY_SQL}
SELECT i.inventory_id, i.product_id, i.store_id, i.quantity AS current_quantity, i.min_stock_level,
       i.max_stock_level, p.product_name, p.product_category, p.unit_cost, p.unit_price, s.store_name,
       s.region,
       CASE WHEN i.quantity <= i.min_stock_level THEN 'Restock Required'
            WHEN i.quantity < 1.5 * i.min_stock_level THEN 'Low Stock'
            WHEN i.quantity > 0.9 * i.max_stock_level THEN 'Overstocked'
            ELSE 'Healthy' END AS inventory_status,
       i.last_updated
FROM staged_inventory i JOIN products p ON i.product_id = p.product_id JOIN stores s ON i.store_id = s.store_id"""

STOCK_COVER_SQL = f"""
WITH {STAGED_SALES_SQL},
stock AS (SELECT store_id, product_id, sum(quantity) AS on_hand FROM ({SILVER_INVENTORY_SQL}) GROUP BY 1, 2),
sold AS (
  SELECT store_id, product_id, sum(quantity) AS units FROM staged_sales
  WHERE transaction_date >= TIMESTAMPTZ '2023-01-04 00:00:00+00' AND transaction_date < TIMESTAMPTZ '2023-02-01 00:00:00+00'
  GROUP BY 1, 2)
SELECT store_id, product_id, on_hand, coalesce(units, 0) AS units_sold,
       CASE WHEN units > 0 THEN on_hand * 28 / CAST(units AS DOUBLE) END AS days_of_cover
FROM stock FULL JOIN sold USING (store_id, product_id) WHERE store_id IS NOT NULL AND product_id IS NOT NULL"""

# The books after every load day, each built from all rows landed by then.
REVENUE_RESTATEMENTS_SQL = """
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', _etl_loaded_at) AS DATE) AS load_date FROM sales_staging),
landed AS (SELECT d.load_date AS book, s.* FROM days d JOIN sales_staging s ON CAST(timezone('UTC', s._etl_loaded_at) AS DATE) <= d.load_date),
staged AS (
  SELECT book, transaction_date, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY book, transaction_id ORDER BY _etl_loaded_at DESC, store_id DESC NULLS LAST, product_id DESC NULLS LAST,
      customer_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, total_amount DESC NULLS LAST,
      transaction_date DESC NULLS LAST, payment_method DESC NULLS LAST) AS rn
    FROM landed WHERE transaction_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT book, transaction_date, total_amount FROM (SELECT DISTINCT * FROM landed WHERE transaction_id IS NULL)),
figures AS (
  SELECT CAST(timezone('UTC', transaction_date) AS DATE) AS sale_date, book, count(*) AS sales, coalesce(sum(total_amount), 0) AS revenue
  FROM staged GROUP BY 1, 2),
every AS (
  SELECT f.sale_date, d.load_date, coalesce(g.sales, 0) AS sales, coalesce(g.revenue, 0) AS revenue
  FROM (SELECT DISTINCT sale_date FROM figures) f CROSS JOIN days d
  LEFT JOIN figures g ON g.sale_date IS NOT DISTINCT FROM f.sale_date AND g.book = d.load_date),
compared AS (
  SELECT *, coalesce(lag(sales) OVER w, 0) AS sales_before, coalesce(lag(revenue) OVER w, 0) AS revenue_before
  FROM every WINDOW w AS (PARTITION BY sale_date ORDER BY load_date))
SELECT sale_date, load_date, sales, revenue, revenue - revenue_before AS revenue_change
FROM compared WHERE sales != sales_before OR revenue != revenue_before"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {STAGED_SALES_SQL},
b AS (
  SELECT DISTINCT customer_id, CAST(timezone('UTC', transaction_date) AS DATE) AS day, product_id FROM staged_sales
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND transaction_date IS NOT NULL AND coalesce(quantity, 0) >= 0),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.day = y.day AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, together AS baskets_together, a.n AS baskets_a, z.n AS baskets_b,
       CAST(together AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT customer_id, day FROM b)) / (CAST(a.n AS DOUBLE) * z.n) AS lift
FROM pairs JOIN c a ON a.product_id = product_a JOIN c z ON z.product_id = product_b"""

_DASHBOARD_SELECT = """
SELECT date_trunc('hour', timezone('UTC', s.transaction_date)) AS sale_hour, s.store_id, st.store_name,
       st.region, p.product_category,
       count(DISTINCT s.transaction_id) AS transactions, sum(s.quantity) AS units_sold,
       sum(s.total_amount) AS revenue,
       CAST(sum(s.total_amount) AS DOUBLE) / count(s.total_amount) AS avg_transaction_value
FROM sales_staging s JOIN stores st ON s.store_id = st.store_id JOIN products p ON s.product_id = p.product_id
"""

HOURLY_SALES_DASHBOARD_SQL = _DASHBOARD_SELECT + """
WHERE s.transaction_date >= TIMESTAMPTZ '2023-01-31 00:00:00+00'
GROUP BY ALL"""

ALL_HOURS_DASHBOARD_SQL = _DASHBOARD_SELECT + """
WHERE s.transaction_date IS NOT NULL
GROUP BY ALL"""

PRODUCT_METRICS_SQL = f"""
WITH {STAGED_SALES_SQL}, {STAGED_CUSTOMERS_SQL}, {FACT_SQL},
per AS (
  SELECT product_id, count(DISTINCT transaction_id) AS transactions, sum(quantity) AS units_sold,
         sum(total_amount) AS revenue, sum(gross_profit) AS gross_profit, max(transaction_date) AS last_sale_date
  FROM fact GROUP BY 1)
SELECT p.product_id, p.product_name, p.product_category, coalesce(per.transactions, 0) AS transactions,
       per.units_sold, per.revenue, per.gross_profit, per.last_sale_date
FROM products p LEFT JOIN per ON p.product_id = per.product_id"""

REVENUE_BY_TIER_AT_SALE_SQL = f"""
WITH {STAGED_SALES_SQL}, {STAGED_CUSTOMERS_SQL}, {FACT_SQL}, history AS ({CUSTOMER_SCD2_SQL})
SELECT CAST(timezone('UTC', f.transaction_date) AS DATE) AS sale_date, h.loyalty_tier,
       count(DISTINCT f.transaction_id) AS transactions, count(DISTINCT f.customer_id) AS customers,
       sum(f.total_amount) AS revenue, sum(f.gross_profit) AS gross_profit
FROM fact f LEFT JOIN history h ON f.customer_id = h.customer_id AND h.valid_from <= f.transaction_date
                               AND (h.valid_to > f.transaction_date OR h.valid_to IS NULL)
GROUP BY 1, 2"""

FACT_RECONCILIATION_SQL = f"""
WITH {STAGED_SALES_SQL}
SELECT transaction_id, store_id, product_id, total_amount,
       list_filter([
         CASE WHEN store_id IS NULL OR store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
              THEN 'unknown_store' END,
         CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
              THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS reasons
FROM staged_sales
WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
   OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)"""

_DAY_FIGURES_SQL = f"""
WITH {STAGED_SALES_SQL}, {STAGED_CUSTOMERS_SQL}, {FACT_SQL},
src AS (
  SELECT store_id, CAST(timezone('UTC', transaction_date) AS DATE) AS sale_date,
         sum(total_amount) AS daily_revenue, count(DISTINCT transaction_id) AS transaction_count,
         count(DISTINCT customer_id) AS customer_count,
         CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_basket_size
  FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1, 2)"""

DAILY_SUMMARY_MERGE_SQL = _DAY_FIGURES_SQL + """,
day AS (SELECT * FROM src WHERE sale_date = DATE '2023-01-15'),
tgt AS (SELECT DISTINCT * FROM store_day_summary)
SELECT t.* FROM tgt t WHERE NOT EXISTS (
  SELECT 1 FROM day d WHERE d.store_id = t.store_id AND d.sale_date = t.sale_date)
UNION ALL
SELECT *, TIMESTAMPTZ '2023-02-01 00:00:00+00' AS last_updated FROM day"""

DAILY_SUMMARY_BACKFILL_SQL = _DAY_FIGURES_SQL + """,
jan AS (SELECT * FROM src WHERE sale_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
tgt AS (SELECT DISTINCT * FROM store_day_summary)
SELECT t.* FROM tgt t WHERE NOT EXISTS (
  SELECT 1 FROM jan d WHERE d.store_id = t.store_id AND d.sale_date = t.sale_date)
UNION ALL
SELECT *, CAST(sale_date AS TIMESTAMP) + INTERVAL 26 HOUR AS last_updated FROM jan"""
