"""Lake jobs beyond their rows: restarts after a broken write, repeated refreshes, typed tables, incremental facts."""

import shutil
import time
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import compare
import pytest
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.config import read_table
from shoplake.operators import cdc
from shoplake.plans import lake as lake_jobs
from shoplake.sources import keyed, lake
from shoplake.sources.keyed import BUCKETS, read_keyed, upsert_keyed
from shoplake.streaming import jobs
from shoplake.streaming.sources import file_stream


def test_change_apply_recovers_from_a_write_that_broke_off(spark, sf_small, scratch):
    spark.read.parquet(f"{sf_small}/sales_messages.parquet").repartition(2).write.parquet(f"{scratch}/in")

    def apply():
        stream = file_stream(spark, f"{scratch}/in", schemas.MESSAGES, max_files_per_trigger=1)
        jobs.run_available(jobs.apply_to_table(stream, f"{scratch}/state", f"{scratch}/ck", key="transaction_id", changes=cdc.sales_changes, buckets=8))
        return compare.spark_rows(spark.read.parquet(f"{scratch}/state"))

    whole = apply()
    assert [p.name for p in Path(scratch, "ck/merged").iterdir()] == ["1"]  # earlier copies are gone
    # As if the job had been killed between removing a bucket and writing it, before the last batch was committed.
    for mark in Path(scratch, "ck/commits").glob("*1*"):
        mark.unlink()
    shutil.rmtree(next(Path(scratch, "state").glob("_bucket=*")))
    assert not compare.diff(apply(), whole)


def _sales(spark, rows):
    """Made-up sales (id, amount, sale day, load day) in January 2023."""
    day = lambda d: datetime(2023, 1, d, 12)
    rows = [(i, 1, "p", None, 1, Decimal(a), Decimal(a), day(s), "cash", day(l)) for i, a, s, l in rows]
    return spark.createDataFrame(rows, schemas.SALES_LANDING)


def test_refresh_repeats_until_stopped(spark, scratch):
    rows = _sales(spark, [("a", 5, 9, 9)]).withColumn("transaction_date", F.current_timestamp())
    stores = spark.createDataFrame([(1, "s", None, "x")], schemas.STORES)
    products = spark.createDataFrame([("p", "n", "c", "d", Decimal(1), Decimal(2))], schemas.PRODUCTS)
    rows.write.parquet(f"{scratch}/landing")
    query = lake_jobs.repeat_refresh(spark, f"{scratch}/landing", stores, products, f"{scratch}/board", f"{scratch}/ck", "1 second")
    try:
        for more in (False, True):
            if more:
                rows.withColumn("transaction_id", F.lit("b")).write.mode("append").parquet(f"{scratch}/landing")
            done, until = query.lastProgress["batchId"] if query.lastProgress else 0, time.time() + 60
            while time.time() < until and (not query.lastProgress or query.lastProgress["batchId"] < done + 2):
                time.sleep(0.2)
    finally:
        query.stop()
    assert query.exception() is None
    lake_jobs.refresh_dashboard(spark, f"{scratch}/landing", stores, products, f"{scratch}/again", datetime.now().astimezone())
    assert spark.read.parquet(f"{scratch}/again").agg(F.sum("transactions")).first()[0] == 2
    assert read_table(spark, f"{scratch}/board") is not None


def test_retention_rewrites_only_the_day_of_the_cutoff(spark, scratch):
    database = f"r{Path(scratch).name.replace('-', '_')}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}'")
    rows = _sales(spark, [("old", 5, 7, 9), ("noon", 5, 9, 9), ("new", 5, 10, 9), ("dateless", 5, 9, 9)])
    evening = F.when(F.col("transaction_id") == "noon", F.lit(datetime(2023, 1, 9, 20))).otherwise(F.col("transaction_date"))
    rows = rows.unionByName(rows.where("transaction_id = 'noon'").withColumns({"transaction_id": F.lit("evening"), "transaction_date": evening}))
    rows = rows.withColumn("transaction_date", F.expr("if(transaction_id = 'dateless', null, transaction_date)"))
    rows = rows.withColumns({p: f("transaction_date") for p, f in lake.DATE_PARTS.items()})
    rows.write.partitionBy("year", "month", "day").saveAsTable(f"{database}.sales")
    folder = Path(scratch, "sales/year=2023/month=1")
    kept = [p.stat().st_mtime_ns for p in folder.glob("day=10/*.parquet")]
    assert lake.retention_cleanup(spark, f"{database}.sales", "transaction_date", datetime(2023, 1, 9, 15)) == 1
    assert {r.transaction_id for r in spark.table(f"{database}.sales").collect()} == {"evening", "new", "dateless"}
    assert not Path(folder, "day=7").exists() and kept == [p.stat().st_mtime_ns for p in folder.glob("day=10/*.parquet")]
    spark.sql(f"DROP DATABASE {database} CASCADE")


def test_existing_lake_table_is_left_alone(spark, scratch):
    database = f"d{Path(scratch).name.replace('-', '_')}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/database'")
    spark.sql(f"CREATE TABLE {database}.customer (customer_id STRING, note STRING) USING parquet LOCATION '{scratch}/own'")
    spark.sql(f"INSERT INTO {database}.customer VALUES ('C1', 'kept')")
    landed = {"sales": _sales(spark, [("a", 5, 9, 9), ("a", 5, 9, 9)]), "customer": spark.createDataFrame([], schemas.CUSTOMERS_LANDING),
              "inventory": spark.createDataFrame([], schemas.INVENTORY_LANDING)}
    assert lake.create_lake_tables(spark, landed, scratch, database) == [f"{database}.sales", f"{database}.inventory"]
    assert lake.create_lake_tables(spark, landed, scratch, database) == []
    assert [tuple(r) for r in spark.table(f"{database}.customer").collect()] == [("C1", "kept")]
    sales, stock = spark.table(f"{database}.sales"), spark.catalog.listColumns(f"{database}.inventory")
    assert [(f.name, f.dataType) for f in sales.schema][:9] == [(f.name, f.dataType) for f in schemas.SALES]
    assert [(r.transaction_id, r.year, r.month, r.day) for r in sales.collect()] == [("a", 2023, 1, 9)] * 2
    assert [c.name for c in stock if c.isPartition] == ["year", "month"]
    spark.sql(f"DROP DATABASE {database} CASCADE")


def test_small_batch_leaves_most_buckets_alone(spark, scratch):
    path, order = f"{scratch}/staged", ["_etl_loaded_at"]
    upsert_keyed(spark, path, _sales(spark, [(f"T{i}", 1, 9, 9) for i in range(500)] + [(None, 1, 9, 9)] * 2), "transaction_id", order)
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}
    before = files()
    upsert_keyed(spark, path, _sales(spark, [("T1", 7, 9, 10), ("T2", 7, 9, 8), ("new", 7, 9, 10)]), "transaction_id", order)
    assert len(before) == BUCKETS and len(before.items() & files().items()) >= BUCKETS - 3
    amounts = {r.transaction_id: r.total_amount for r in read_keyed(spark, path).collect()}
    assert (len(amounts), amounts["T1"], amounts["T2"], amounts["new"]) == (502, 7, 1, 7)


def test_new_table_takes_its_first_batch_without_a_copy(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "written_copy", lambda *_: 1 / 0)
    rows = [("T1", 1, 9, 9), ("T1", 2, 9, 10), ("T2", 3, 9, 9), (None, 4, 9, 9), (None, 4, 9, 9)]
    upsert_keyed(spark, f"{scratch}/staged", _sales(spark, rows), "transaction_id", ["_etl_loaded_at"])
    assert {(r.transaction_id, r.total_amount) for r in read_keyed(spark, f"{scratch}/staged").collect()} == {("T1", 2), ("T2", 3), (None, 4)}
    upsert_keyed(spark, f"{scratch}/empty", _sales(spark, []), "transaction_id", ["_etl_loaded_at"])
    assert read_keyed(spark, f"{scratch}/empty").count() == 0


@pytest.mark.parametrize("written", [None, "rows", "log"])
def test_load_that_broke_off_counts_once(spark, scratch, monkeypatch, written):
    load = lambda day, hour: lake.staging_load(
        spark, f"{scratch}/{day}", f"{scratch}/landing", f"{scratch}/log", datetime(2023, 1, 10, hour), schemas.SALES_LANDING
    )
    landed = lambda: sorted((r.transaction_id, r["_etl_loaded_at"].hour) for r in spark.read.parquet(f"{scratch}/landing").collect())
    _sales(spark, [("a", 5, 9, 9)]).coalesce(1).write.parquet(f"{scratch}/first")
    _sales(spark, [("b", 5, 9, 9), ("c", 6, 9, 9)]).coalesce(1).write.parquet(f"{scratch}/second")
    assert load("first", 1) == 1 and load("first", 2) == 0 and landed() == [("a", 1)]

    calls = []
    monkeypatch.setattr(lake, "finish_load", lambda *paths: calls.append(paths))
    assert load("second", 3) == 1 and landed() == [("a", 1)]
    monkeypatch.undo()
    # As if the job had been killed while it put the load into effect.
    folder = f"load={spark.read.parquet(f'{scratch}/landing.next/files').first()['load']}"
    if written:
        spark.read.parquet(f"{scratch}/landing.next/rows").limit(1 if written == "rows" else 2).write.parquet(f"{scratch}/landing/{folder}")
    if written == "log":
        spark.read.parquet(f"{scratch}/landing.next/files").drop("load").write.parquet(f"{scratch}/log/{folder}")
    assert load("second", 4) == 0 and load("first", 5) == 0
    assert landed() == [("a", 1), ("b", 3), ("c", 3)] and spark.read.parquet(f"{scratch}/log").count() == 2
