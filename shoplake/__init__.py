"""Retail lakehouse jobs on Spark.

Lands sales, customer and stock data in a partitioned Parquet lake, keeps keyed
tables current with incremental upserts, builds the sales fact, customer
profiles, stock status, daily store summaries and hourly dashboards, decodes
change-stream messages, and checks the results against declarative quality
rules. Every job is a DataFrame plan; Spark decides how to run it.
"""

__all__ = ["config", "schemas"]
