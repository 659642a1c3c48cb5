"""Declared schemas of the retail entities and the boundary cast (conform)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

S, I, L, TS, D = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType(), T.DateType()
MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALES = _struct(
    ("transaction_id", S), ("store_id", I), ("product_id", S), ("customer_id", S),
    ("quantity", I), ("unit_price", MONEY), ("total_amount", MONEY),
    ("transaction_date", TS), ("payment_method", S),
)
SALES_COLUMNS = SALES.fieldNames()
SALES_LANDING = _struct(*[(f.name, f.dataType) for f in SALES.fields], ("_etl_loaded_at", TS))

CUSTOMER = _struct(
    ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("address", S), ("city", S), ("state", S), ("zip_code", S),
    ("registration_date", TS), ("loyalty_tier", S),
)
CUSTOMER_COLUMNS = CUSTOMER.fieldNames()
CUSTOMERS_LANDING = _struct(
    *[(f.name, f.dataType) for f in CUSTOMER.fields], ("last_updated", TS), ("_etl_loaded_at", TS)
)

INVENTORY = _struct(
    ("inventory_id", S), ("product_id", S), ("store_id", I), ("quantity", I),
    ("last_updated", TS), ("min_stock_level", I), ("max_stock_level", I),
)
INVENTORY_COLUMNS = INVENTORY.fieldNames()
INVENTORY_LANDING = _struct(*[(f.name, f.dataType) for f in INVENTORY.fields], ("_etl_loaded_at", TS))

PRODUCTS = _struct(
    ("product_id", S), ("product_name", S), ("product_category", S),
    ("product_subcategory", S), ("unit_cost", MONEY), ("unit_price", MONEY),
)
STORES = _struct(("store_id", I), ("store_name", S), ("region", S), ("store_format", S))

DAILY_SUMMARY = _struct(
    ("store_id", I), ("sale_date", D), ("daily_revenue", T.DecimalType(20, 2)),
    ("transaction_count", L), ("customer_count", L), ("avg_basket_size", T.DoubleType()),
    ("last_updated", TS),
)

MESSAGES = _struct(
    ("topic", S), ("key", S), ("value", S), ("partition", I), ("offset", L), ("timestamp", TS)
)

# Change-stream sales rows: the nine sales fields plus the optional channel.
CDC_SALES = _struct(*[(f.name, f.dataType) for f in SALES.fields], ("channel", S))
# Landed change rows: CDC_SALES plus zero-padded hour folders as text.
LANDED_SALES = _struct(
    *[(f.name, f.dataType) for f in CDC_SALES.fields], ("year", S), ("month", S), ("day", S), ("hour", S)
)

TABLE_SCHEMAS = {
    "sales_staging": SALES_LANDING,
    "customers_staging": CUSTOMERS_LANDING,
    "inventory_staging": INVENTORY_LANDING,
    "products": PRODUCTS,
    "stores": STORES,
    "store_day_summary": DAILY_SUMMARY,
    "sales_messages": MESSAGES,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the schema's columns, in order, cast to the declared types.

    Columns the input lacks come back as typed NULLs, so older files project
    onto a newer schema.
    """
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
