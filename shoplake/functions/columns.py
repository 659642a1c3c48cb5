"""Column expressions: date ranges, money arithmetic, stock status, message decoding."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, functions as F

from shoplake.config import day_start, next_day, utc


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal(value) -> Column:
    """A value as a column; a datetime without time zone is UTC, wherever the driver runs."""
    return F.lit(utc(value) if isinstance(value, datetime) else value)


def day_range(ts: str | Column, ds: date) -> Column:
    """True when the timestamp falls on `ds` (UTC): a half-open range, so it
    pushes down to Parquet row-group statistics."""
    c = col_of(ts)
    return (c >= F.lit(day_start(ds))) & (c < F.lit(next_day(ds)))


def mean_as_double(c: str | Column) -> Column:
    """Mean of the non-NULL values as a double, computed from the exact
    decimal sum so it does not depend on an intermediate decimal scale."""
    x = col_of(c)
    return F.sum(x).cast("double") / F.count(x)


def gross_profit(amount: str | Column, quantity: str | Column, unit_cost: str | Column) -> Column:
    """Amount minus quantity times unit cost, exact decimal; NULL if any part is NULL."""
    return col_of(amount) - col_of(quantity) * col_of(unit_cost)


def inventory_status(quantity: str | Column, min_level: str | Column, max_level: str | Column) -> Column:
    """Four-way stock label; the first true test wins and NULL comparisons are
    not true, so a NULL quantity is Healthy. Factors are exact decimals."""
    q, lo, hi = col_of(quantity), col_of(min_level), col_of(max_level)
    return (
        F.when(q <= lo, "Restock Required")
        .when(q < F.lit(Decimal("1.5")) * lo, "Low Stock")
        .when(q > F.lit(Decimal("0.9")) * hi, "Overstocked")
        .otherwise("Healthy")
    )


def is_valid_json(text: str | Column) -> Column:
    """True when the text is one well-formed JSON value (NULL text is not).

    The parser stops after a first value. As first of two array elements the
    text must reach to the second, so anything behind its value shows.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), col_of(text), F.lit(",0]")))
    second, third = (F.try_variant_get(pair, f"$[{i}]", "string") for i in (1, 2))
    return F.coalesce((second == "0") & third.isNull(), F.lit(False))


def connect_decimal(b64: str | Column, scale: int = 2, precision: int = 10) -> Column:
    """Decode a change-stream decimal: base64 of the big-endian two's-complement
    unscaled integer. Pure column arithmetic, no Python on the rows."""
    hexed = F.hex(F.unbase64(col_of(b64)))
    unsigned = F.conv(hexed, 16, 10).cast("decimal(38,0)")
    negative = F.substring(hexed, 1, 1).isin(*"89ABCDEF")
    signed = F.when(
        negative, unsigned - F.pow(F.lit(2), F.length(hexed) * 4).cast("decimal(38,0)")
    ).otherwise(unsigned)
    factor = F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale + 1},{scale})")
    return (signed * factor).cast(f"decimal({precision},{scale})")


def hour_folders(ts: str | Column) -> list[Column]:
    """Zero-padded year, month, day and hour text of a UTC timestamp."""
    c = col_of(ts)
    return [
        F.date_format(c, "yyyy").alias("year"),
        F.date_format(c, "MM").alias("month"),
        F.date_format(c, "dd").alias("day"),
        F.date_format(c, "HH").alias("hour"),
    ]

