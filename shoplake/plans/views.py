"""Staging models as named views, for readers who query with SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoplake import schemas

# Each view: the landing table's columns, the key, and what orders a key's rows.
STAGING_VIEWS = {
    "stg_sales": (schemas.SALES_LANDING, "transaction_id", ["_etl_loaded_at"]),
    "stg_customers": (schemas.CUSTOMERS_LANDING, "customer_id", ["_etl_loaded_at", "last_updated"]),
    "stg_inventory": (schemas.INVENTORY_LANDING, "inventory_id", ["_etl_loaded_at", "last_updated"]),
}


def latest_rows_sql(table: str, key: str, order_by: list[str], columns: list[str]) -> str:
    """A query for the latest row of each key, and each distinct row without key, of a catalog table."""
    rest = [*order_by, *(c for c in columns if c not in (key, *order_by))]
    chosen = ", ".join(key if c == key else f"latest.{c}" for c in columns)
    return (
        f"SELECT {chosen} FROM (SELECT {key}, max(struct({', '.join(rest)})) AS latest FROM {table} "
        f"GROUP BY {key}, CASE WHEN {key} IS NULL THEN struct({', '.join(columns)}) END)"
    )


def create_staging_views(spark: SparkSession, landing: dict[str, str], database: str = "default") -> list[str]:
    """Register the views of STAGING_VIEWS over landing tables of the catalog; `landing` names the table of each.

    A view holds no rows: it shows what its landing table has at the time of
    each query, so it never needs a rebuild. Existing views are defined anew.
    """
    for view, table in landing.items():
        schema, key, order_by = STAGING_VIEWS[view]
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {latest_rows_sql(table, key, order_by, schema.fieldNames())}")
    return [f"{database}.{view}" for view in landing]
