"""Streams survive a restart, and the approximate dashboard stays within bounds."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import compare
from shoplake import schemas
from shoplake.operators import cdc
from shoplake.plans import marts, messages
from shoplake.streaming import jobs
from shoplake.streaming.sources import file_stream


def _split_messages(spark, sf, folder):
    """Write the message table as two files of consecutive offsets."""
    msgs = spark.read.parquet(f"{sf}/sales_messages.parquet")
    first = msgs.where(F.col("timestamp") < F.lit("2023-01-27").cast("timestamp"))
    second = msgs.where(F.col("timestamp") >= F.lit("2023-01-27").cast("timestamp"))
    first.coalesce(1).write.parquet(f"{folder}/a")
    second.coalesce(1).write.parquet(f"{folder}/b")
    return msgs


def _apply(spark, src, state, ck):
    stream = file_stream(spark, src, schemas.MESSAGES, max_files_per_trigger=1)
    jobs.run_available(jobs.apply_to_table(stream, state, ck, key="transaction_id", changes=cdc.sales_changes))


def test_change_apply_restart_gives_same_table(spark, sf_small, scratch):
    msgs = _split_messages(spark, sf_small, f"{scratch}/parts")
    src = f"{scratch}/incoming"
    spark.read.parquet(f"{scratch}/parts/a").write.mode("append").parquet(src)
    _apply(spark, src, f"{scratch}/state", f"{scratch}/ck")
    # Restart from the checkpoint after more files arrive.
    spark.read.parquet(f"{scratch}/parts/b").write.mode("append").parquet(src)
    _apply(spark, src, f"{scratch}/state", f"{scratch}/ck")
    got = cdc.current_rows(spark.read.parquet(f"{scratch}/state"), schemas.CDC_SALES.fieldNames())
    whole = cdc.current_rows(cdc.apply_changes(None, cdc.sales_changes(msgs), "transaction_id"),
                             schemas.CDC_SALES.fieldNames())
    assert not compare.diff(compare.spark_rows(got), compare.spark_rows(whole))


def test_landing_restart_lands_each_message_once(spark, sf_small, scratch):
    msgs = _split_messages(spark, sf_small, f"{scratch}/parts")
    src, out, ck, bad = f"{scratch}/incoming", f"{scratch}/landed", f"{scratch}/ck", f"{scratch}/bad"
    for part in ("a", "b"):
        spark.read.parquet(f"{scratch}/parts/{part}").write.mode("append").parquet(src)
        stream = file_stream(spark, src, schemas.MESSAGES, max_files_per_trigger=1)
        jobs.run_available(jobs.land_sales_hourly(stream, out, ck, bad))
    got = spark.read.schema(schemas.LANDED_SALES).parquet(out).select(*schemas.CDC_SALES.fieldNames())
    dec = cdc.decode_sales_envelopes(cdc.dedup_messages(msgs.where(F.col("topic") == cdc.SALES_TOPIC)))
    want = dec.where(~F.col("is_malformed") & ~F.col("is_tombstone") & F.col("op").isin("c", "r", "u")).select(
        *schemas.CDC_SALES.fieldNames())
    assert not compare.diff(compare.spark_rows(got), compare.spark_rows(want))


def test_approximate_dashboard_within_bounds(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    approx = marts.dashboard_approx_distinct(spark, sf)
    exact = compare.duck_rows(compare.duck(sf), marts.ALL_HOURS_DASHBOARD_SQL)
    key = ["sale_hour", "store_id", "product_category"]
    a = {tuple(compare._norm(r[k]) for k in key): r.transactions for r in approx.collect()}
    e = {}
    for row in exact:
        e[(row[0], row[1], row[4])] = int(row[5][1])
    assert set(a) == set(e)
    for k, n in e.items():
        assert abs(a[k] - n) <= (1 if n < 20 else 0.05 * n), (k, a[k], n)


def test_messages_of_sales_are_written_one_json_object_a_line(spark, sf_small, scratch):
    back = messages.sales_json_messages(spark, sf_small, scratch)
    lines = [line for p in Path(scratch, "topics/topic=pos.sales.raw").glob("*.txt") for line in p.read_text("utf-8").split("\n") if line]
    sales = spark.read.parquet(f"{sf_small}/sales_staging.parquet").drop("_etl_loaded_at")
    written = Counter(tuple(json.loads(line, parse_float=Decimal).values()) for line in lines)
    as_json = lambda v: v.isoformat() if isinstance(v, datetime) else v
    assert written == Counter(tuple(map(as_json, r)) for r in sales.collect())
    assert back.columns == ["topic", "key", "value"] and Counter(r.value for r in back.collect()) == Counter(lines)


def _folder_tables(spark, folder):
    """Source tables as folders of several files. All rows are made up."""
    image = lambda i: {"transaction_id": i, "store_id": 1, "product_id": "P1", "quantity": 1, "unit_price": "AMg=", "total_amount": "AMg=", "transaction_date": 1674640800000}
    message = lambda topic, n, key, value: (topic, key and json.dumps({"payload": key}), value and json.dumps({"payload": value}), 0, n, datetime(2023, 1, 25))
    sale = lambda n, i, value: message(cdc.SALES_TOPIC, n, {"transaction_id": i}, value)
    rows = [sale(n, f"t{n}", {"op": "c", "after": image(f"t{n}")}) for n in range(6)] + [sale(6, "t5", None)]
    rows += [message(cdc.INVENTORY_TOPIC, n, {"inventory_id": f"i{n % 2}"}, {"inventory_id": f"i{n % 2}", "quantity": n}) for n in range(4)]
    rows += [message(cdc.SCHEMA_TOPIC, n, None, {"ddl": f"ALTER {n}", "ts_ms": 0}) for n in range(3)]
    as_rows = lambda schema, dicts: [tuple(d.get(c) for c in schema.fieldNames()) for d in dicts]
    sold = {"store_id": 1, "product_id": "P1", "quantity": 1, "unit_price": Decimal(2), "total_amount": Decimal(2), "transaction_date": datetime(2023, 1, 25, 10), "_etl_loaded_at": datetime(2023, 1, 26)}
    tables = {
        "sales_messages": (schemas.MESSAGES, rows),
        "sales_staging": (schemas.SALES_LANDING, as_rows(schemas.SALES_LANDING, [sold | {"transaction_id": f"t{n}"} for n in range(8)])),
        "stores": (schemas.STORES, as_rows(schemas.STORES, [{"store_id": 1}])),
        "products": (schemas.PRODUCTS, as_rows(schemas.PRODUCTS, [{"product_id": "P1"}])),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("job, columns, want", [
    (messages.cdc_apply, ["transaction_id"], {(f"t{n}",) for n in range(5)}),
    (messages.cdc_schema_changes, ["ddl"], {(f"ALTER {n}",) for n in range(3)}),
    (messages.inventory_cdc_apply, ["inventory_id", "quantity"], {("i0", 2), ("i1", 3)}),
    (messages.stream_batch_reconciliation, ["transaction_id", "status"], {(f"t{n}", "match" if n < 5 else "batch_only") for n in range(8)}),
    (messages.stream_hourly_dashboard, ["transactions", "revenue"], {(8, Decimal(16))}),
])
def test_tables_of_several_files_are_streamed_whole(spark, scratch, job, columns, want):
    _folder_tables(spark, scratch)
    rows = [tuple(r) for r in job(spark, scratch).select(*columns).collect()]
    assert set(rows) == want and len(rows) == len(want)


@pytest.mark.parametrize("job", [messages.cdc_apply, messages.cdc_schema_changes, messages.inventory_cdc_apply, messages.stream_batch_reconciliation])
def test_messages_of_other_topics_only_give_no_rows(spark, scratch, job):
    spark.createDataFrame([("made.up.topic", None, "{}", 0, 0, datetime(2023, 1, 25))], schemas.MESSAGES).write.parquet(f"{scratch}/sales_messages.parquet")
    spark.createDataFrame([], schemas.SALES_LANDING).write.parquet(f"{scratch}/sales_staging.parquet")
    assert job(spark, scratch).collect() == []
