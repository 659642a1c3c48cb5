"""Daily extracts of the operational tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shoplake.functions.columns import day_range

# Column whose UTC day selects an entity's rows for a business date.
EXTRACT_TIME_COLUMN = {
    "sales": "transaction_date",
    "customers": "last_updated",
    "inventory": "last_updated",
}


def daily_extract(source: DataFrame, ts_col: str, ds: date) -> DataFrame:
    """Every column of the rows whose `ts_col` falls on `ds` (UTC), repeats kept.

    The half-open range pushes into the scan (Parquet statistics or JDBC SQL).
    """
    return source.where(day_range(ts_col, ds))
