"""Jobs that run again, out of order, on empty days, or on a machine in another time zone."""

import os
import subprocess
import sys
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import compare
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.functions.columns import is_valid_json
from shoplake.operators.history import scd2
from shoplake.plans import batch, marts, messages, quality
from shoplake.sources import histories, lake
from shoplake.streaming import jobs
from shoplake.streaming.sources import file_stream


def _source(spark, sf, folder, sales):
    for name in ("customers_staging", "inventory_staging", "products", "stores", "store_day_summary"):
        spark.read.parquet(f"{sf}/{name}.parquet").write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    sales.write.mode("overwrite").parquet(f"{folder}/sales_staging.parquet")
    return folder


def _day(summary, ds):
    rows = summary.where((F.col("sale_date") == F.lit(ds)) & (F.col("last_updated") == F.lit("2023-02-01").cast("timestamp")))
    return {r.store_id: r.daily_revenue for r in rows.collect()}


def test_daily_run_in_any_order_and_after_a_correction(spark, sf_small, scratch):
    sales = spark.read.parquet(f"{sf_small}/sales_staging.parquet")
    first, second = date(2023, 1, 13), date(2023, 1, 15)
    source = _source(spark, sf_small, f"{scratch}/source", sales)
    alone = {ds: _day(batch.daily_batch_run(spark, source, f"{scratch}/{ds}", ds), ds) for ds in (first, second)}
    both = f"{scratch}/both"
    batch.daily_batch_run(spark, source, both, second)
    assert alone[first] and _day(batch.daily_batch_run(spark, source, both, first), first) == alone[first]

    double = sales.withColumn("total_amount", (F.col("total_amount") * 2).cast("decimal(10,2)"))
    corrected = _source(spark, sf_small, f"{scratch}/corrected", double)
    again = _day(batch.daily_batch_run(spark, corrected, both, second, force=True), second)
    assert again == {s: v if v is None else v * 2 for s, v in alone[second].items()}
    landed = spark.read.parquet(f"{both}/landing/sales")
    assert landed.where(F.col("load_date") == F.lit(second)).count() == batch.daily_sales_extract(spark, source, second).count()


def test_day_without_rows(spark, sf_small, scratch):
    assert batch.daily_batch_run(spark, sf_small, scratch, date(2031, 1, 1)).count() > 0


def test_empty_rerun_clears_the_day(spark, sf_small, scratch):
    rows = batch.daily_sales_extract(spark, sf_small)
    for extract, left in ((rows, rows.count()), (rows.limit(0), 0)):
        path = lake.write_bronze_sales(extract, scratch, date(2023, 1, 15))
        assert lake.lake_scan(spark, path, schemas.SALES_LANDING).count() == left


def test_time_bounds_do_not_follow_the_machine(sf_small):
    code = (
        "import sys; from pyspark.sql import SparkSession; from shoplake.plans import batch, marts\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.sql.session.timeZone', 'UTC').getOrCreate()\n"
        "print(batch.daily_sales_extract(s, sys.argv[1]).count(), marts.hourly_sales_dashboard(s, sys.argv[1]).count())"
    )
    root = str(Path(__file__).resolve().parent.parent)
    run = lambda zone: subprocess.run([sys.executable, "-c", code, sf_small], env=os.environ | {"TZ": zone, "PYTHONPATH": root}, capture_output=True, text=True, check=True).stdout
    assert run("America/New_York") == run("UTC")


def test_closed_history_rows_stay_where_they_are(spark, scratch):
    at = lambda month, d: datetime(2023, month, d)
    table = lambda *rows: spark.createDataFrame(rows, "k string, tier string, ts timestamp, stamp timestamp")
    path, landed = f"{scratch}/history", None
    files = lambda: {p.relative_to(path).parts[0]: p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}

    def load(*rows):
        nonlocal landed
        new = table(*rows)
        landed = new if landed is None else landed.unionByName(new)
        rewritten = histories.update_history(spark, path, landed, new, "k", ["tier"], "ts", "stamp")
        history = histories.read_history(spark, path).drop("_closed")
        assert not compare.diff(compare.spark_rows(history), compare.spark_rows(scd2(landed, "k", ["tier"], "ts", "stamp").select(history.columns)))
        return rewritten

    load(("C1", "A", at(1, 1), at(1, 2)), ("C1", "B", at(2, 1), at(2, 2)), ("C2", "A", at(1, 1), at(1, 2)), ("C2", "B", at(2, 5), at(2, 6)))
    before = files()
    rewritten = load(("C1", "C", at(3, 1), at(3, 2)), ("C1", "C", at(3, 5), at(3, 6)))
    assert "2023-03" in rewritten and "2023-02" not in rewritten
    assert files()["_closed=2023-02"] == before["_closed=2023-02"]
    # A late version between two equal ones opens a row, and an exact repeat changes nothing.
    assert "2023-03" in load(("C1", "B", at(3, 3), at(4, 1)))
    assert load(("C1", "B", at(3, 3), at(4, 1))) == []


def test_monitor_returns_its_own_run(spark, sf_small, scratch):
    first = quality.dq_daily_monitor(spark, sf_small, scratch).count()
    assert quality.dq_daily_monitor(spark, sf_small, scratch).count() == first


def test_seed_with_quotes(spark, scratch):
    stores = spark.createDataFrame([(1, 'Joe "Big" Shop, East', "East", None)], schemas.STORES)
    assert lake.read_store_seed(spark, lake.write_store_seed_csv(stores, f"{scratch}/seed")).collect() == stores.collect()


def test_json_must_be_one_value(spark):
    texts = ['{"a":1}', ' {"a":[1,2]} \n', '{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.ok for r in rows.select("i", is_valid_json("t").alias("ok")).orderBy("i").collect()] == [True, True] + [False] * 6


def test_live_dashboard_over_batches_with_null_groups(spark, scratch):
    at = datetime(2023, 1, 15, 10, 5)
    stores = spark.createDataFrame([(1, "One", None)], "store_id int, store_name string, region string")
    products = spark.createDataFrame([("P1", None)], "product_id string, product_category string")
    for n in (1, 2, 3):  # one file, and one micro-batch, each; the job restarts in between
        rows = [(f"T{n}", 1, "P1", 1, Decimal("2.00"), at)]
        sales = spark.createDataFrame(rows, "transaction_id string, store_id int, product_id string, quantity int, total_amount decimal(10,2), transaction_date timestamp")
        sales.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(sales.schema).parquet(f"{scratch}/in")
        jobs.run_available(jobs.live_dashboard(stream, stores, products, f"{scratch}/out", f"{scratch}/state"))
    assert [(r.transactions, r.revenue) for r in spark.read.parquet(f"{scratch}/out").collect()] == [(3, Decimal("6.00"))]


def test_message_days_behind_lands_once(spark, sf_small, scratch):
    messages = spark.read.parquet(f"{sf_small}/sales_messages.parquet").where("topic = 'shopdb.retail.sales' and get_json_object(value, '$.payload.op') = 'c'").limit(2)
    ahead = messages.limit(1).withColumn("timestamp", F.expr("timestamp + interval 9 days"))
    late = messages.exceptAll(messages.limit(1))
    for part in (ahead, late, late):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        jobs.run_available(jobs.land_sales_hourly(file_stream(spark, f"{scratch}/in", schemas.MESSAGES), f"{scratch}/out", f"{scratch}/state", f"{scratch}/bad"))
    assert spark.read.parquet(f"{scratch}/out").count() == 2
