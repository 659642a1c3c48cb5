"""Column expressions shared by the jobs; all built-in Spark functions."""

from shoplake.functions.columns import (
    connect_decimal,
    day_range,
    gross_profit,
    hour_folders,
    inventory_status,
    is_valid_json,
    mean_as_double,
)
