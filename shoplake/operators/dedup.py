"""Latest-row-per-key selection and the staged views of the landing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from shoplake import schemas


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the row that is greatest in `order_by`.

    Ties on `order_by` are broken by the remaining columns, so the choice is
    deterministic and exact repeats collapse. Rows whose key is NULL never
    match one another; each distinct such row is kept once.

    One grouped aggregation does both: keyed rows group by key, and rows with
    a NULL key group by their whole row. It is a max over a struct rather than
    a ranking window, so the partial aggregate collapses a hot key on the map
    side before the shuffle and no task receives one key's rows whole.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order_by]
    ordered = list(order_by) + rest
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    whole_row = F.when(~present, F.struct(*cols))
    return (
        df.groupBy(*keys, whole_row.alias("_unkeyed"))
        .agg(F.max(F.struct(*ordered)).alias("_w"))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in ordered])
        .select(*cols)
    )


def staged_sales(sales_landing: DataFrame) -> DataFrame:
    """Latest landed row per transaction_id by load stamp (ten columns)."""
    df = schemas.conform(sales_landing, schemas.SALES_LANDING)
    return latest_per_key(df, "transaction_id", ["_etl_loaded_at"])


def staged_customers(customers_landing: DataFrame) -> DataFrame:
    """Latest landed row per customer_id by load stamp, then change time.

    Whole rows take part in the choice, so every model that reads staged
    customers (the fact's tier, profiles, the staged table) agrees on the
    winner even when two versions share both stamps.
    """
    df = schemas.conform(customers_landing, schemas.CUSTOMERS_LANDING)
    return latest_per_key(df, "customer_id", ["_etl_loaded_at", "last_updated"])


def staged_inventory(inventory_landing: DataFrame) -> DataFrame:
    """Latest landed row per inventory_id by load stamp, then count time."""
    df = schemas.conform(inventory_landing, schemas.INVENTORY_LANDING)
    return latest_per_key(df, "inventory_id", ["_etl_loaded_at", "last_updated"])


def valid_count() -> Column:
    """True for a stock row whose quantity can be one."""
    return F.col("quantity").isNotNull() & (F.col("quantity") >= 0)


def latest_counts(inventory_landing: DataFrame) -> DataFrame:
    """Latest valid count per stock item by count time, then load stamp."""
    rows = schemas.conform(inventory_landing, schemas.INVENTORY_LANDING)
    return latest_per_key(rows.where(valid_count()), "inventory_id", ["last_updated", "_etl_loaded_at"])
