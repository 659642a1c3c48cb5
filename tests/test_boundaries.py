"""Boundary cases on small hand-made rows, including odd ones (NULLs, repeats,
ties). All ids, names and values here are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.functions.columns import connect_decimal, inventory_status
from shoplake.operators import cdc, marts, quality
from shoplake.operators.dedup import latest_per_key, staged_sales

T0 = datetime(2023, 1, 15, 10, 0, 0)
L1 = datetime(2023, 1, 16, 2, 0, 0)
L2 = datetime(2023, 1, 19, 2, 0, 0)


def sale(tid, store=1, product="P1", customer="C1", qty=1, price="10.00", total="10.00", ts=T0, pay="Cash", loaded=L1):
    return (tid, store, product, customer, qty, Decimal(price) if price else None,
            Decimal(total) if total else None, ts, pay, loaded)


def sales_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SALES_LANDING)


def test_inventory_status_first_true_test_wins(spark):
    rows = [(q, 20, 100) for q in (20, 21, 29, 30, 90, 91, None)] + [(95, 80, 100)]
    df = spark.createDataFrame(rows, "q int, lo int, hi int")
    got = [r[0] for r in df.select(inventory_status("q", "lo", "hi")).collect()]
    assert got == ["Restock Required", "Low Stock", "Low Stock", "Healthy", "Healthy", "Overstocked",
                   "Healthy", "Low Stock"]


def test_repeated_id_counts_once_in_distinct_measures(spark):
    s = sales_df(spark, [sale("T1", total="10.00"), sale("T1", total="30.00")])
    a1 = marts.store_sales_summary(s).collect()[0]
    assert (a1.total_revenue, a1.transaction_count) == (Decimal("40.00"), 2)
    a2 = marts.daily_summary(s).collect()[0]
    assert (a2.daily_revenue, a2.transaction_count, a2.avg_basket_size) == (Decimal("40.00"), 1, 20.0)
    stores = spark.createDataFrame([(1, "S", "North", "Mall")], schemas.STORES)
    products = spark.createDataFrame([("P1", "n", "Cat", "Sub", Decimal("1.00"), Decimal("2.00"))], schemas.PRODUCTS)
    a4 = marts.hourly_dashboard(s, stores, products).collect()[0]
    assert (a4.transactions, a4.revenue, a4.avg_transaction_value) == (1, Decimal("40.00"), 20.0)


def test_profile_without_sales_and_recency_across_midnight(spark):
    cust = spark.createDataFrame(
        [("C1", "A", "B", "a@x", "Gold", T0), ("C2", "C", "D", None, None, T0)],
        "customer_id string, first_name string, last_name string, email string, loyalty_tier string, "
        "registration_date timestamp",
    )
    s = sales_df(spark, [sale("T1", customer="C1", ts=datetime(2023, 1, 31, 23, 0))])
    got = {r.customer_id: r for r in marts.customer_profile(cust, s, datetime(2023, 2, 1)).collect()}
    assert got["C1"].days_since_last_purchase == 1
    c2 = got["C2"]
    assert (c2.total_transactions, c2.lifetime_spend, c2.last_purchase_date, c2.days_since_last_purchase) == (
        0, None, None, None)


def test_fact_drops_unknown_product_and_store_keeps_unknown_customer(spark):
    s = sales_df(spark, [sale("T1", product="P9"), sale("T2", store=9), sale("T3", customer="C9"),
                         sale("T4", customer=None), sale("T5", product="p1")])
    stores = spark.createDataFrame([(1, "S", "North", "Mall")], schemas.STORES)
    products = spark.createDataFrame([("P1", "n", "Cat", "Sub", Decimal("4.00"), Decimal("9.00"))], schemas.PRODUCTS)
    cust = spark.createDataFrame([("C1", "Gold")], "customer_id string, loyalty_tier string")
    got = {r.transaction_id: r for r in marts.fact_sales(s, products, stores, cust).collect()}
    assert set(got) == {"T3", "T4"}
    assert got["T3"].loyalty_tier is None and got["T3"].gross_profit == Decimal("6.00")


def test_latest_row_per_key_with_ties_repeats_and_null_keys(spark):
    rows = [sale("T1", qty=1, loaded=L1), sale("T1", qty=2, loaded=L2), sale("T1", qty=2, loaded=L2),
            sale(None, qty=5), sale(None, qty=5), sale(None, qty=6)]
    got = sorted((r.transaction_id or "", r.quantity) for r in staged_sales(sales_df(spark, rows)).collect())
    assert got == [("", 5), ("", 6), ("T1", 2)]


def test_trailing_day_bounds(spark):
    as_of = datetime(2023, 2, 1)
    s = sales_df(spark, [sale("A", ts=datetime(2023, 1, 31)), sale("B", ts=datetime(2023, 1, 30, 23, 59, 59)),
                         sale("C", ts=datetime(2023, 3, 1)), sale("D", ts=None)])
    assert sorted(r.transaction_id for r in marts.trailing_day(s, as_of).collect()) == ["A", "C"]


def test_summary_merge_leaves_rows_without_source_alone(spark):
    old = datetime(2023, 1, 20)
    target = spark.createDataFrame(
        [(1, date(2023, 1, 15), Decimal("5.00"), 1, 1, 5.0, old), (2, date(2023, 1, 15), Decimal("6.00"), 1, 1, 6.0, old)],
        schemas.DAILY_SUMMARY,
    )
    source = spark.createDataFrame([(1, date(2023, 1, 15), Decimal("9.00"), 2, 2, 4.5)],
                                   "store_id int, sale_date date, daily_revenue decimal(20,2), "
                                   "transaction_count bigint, customer_count bigint, avg_basket_size double")
    got = {r.store_id: r for r in marts.merge_summary(target, source, datetime(2023, 2, 1)).collect()}
    assert got[1].daily_revenue == Decimal("9.00") and got[1].last_updated == datetime(2023, 2, 1)
    assert got[2].last_updated == old and got[2].daily_revenue == Decimal("6.00")


def test_rules_ignore_null_and_respect_bounds(spark):
    df = spark.createDataFrame([(Decimal("0.00"),), (None,), (Decimal("-1000.00"),), (Decimal("0.01"),)], "v decimal(10,2)")
    strict = [r.v for r in df.where(quality.out_of_range("v", Decimal(0), strict_low=True)).collect()]
    assert strict == [Decimal("0.00"), Decimal("-1000.00")]
    profit = df.where(quality.out_of_range("v", Decimal(-1000))).count()
    assert profit == 0
    stock = spark.createDataFrame([(0,), (None,), (-1,)], "q int")
    assert [r.q for r in stock.where(quality.out_of_range("q", 0)).collect()] == [-1]


def test_orphans_skip_null_and_match_exact_text(spark):
    child = spark.createDataFrame([("C1",), (" C1",), (None,)], "customer_id string")
    parent = spark.createDataFrame([("C1",)], "customer_id string")
    got = [r.customer_id for r in quality.orphans(child, "customer_id", parent, "customer_id").collect()]
    assert got == [" C1"]


def test_connect_decimal_decodes_both_signs(spark):
    df = spark.createDataFrame([("BNI=",), ("+y4=",), ("AA==",), (None,)], "s string")
    assert [r[0] for r in df.select(connect_decimal("s")).collect()] == [
        Decimal("12.34"), Decimal("-12.34"), Decimal("0.00"), None]


def _envelope(tid, op, qty):
    after = "null" if op == "d" else (
        f'{{"transaction_id":"{tid}","store_id":1,"product_id":"P1","customer_id":"C1","quantity":{qty},'
        f'"unit_price":"A+g=","total_amount":"A+g=","transaction_date":1674000000000,"payment_method":"Cash"}}')
    return f'{{"schema":{{}},"payload":{{"before":null,"after":{after},"op":"{op}","ts_ms":1}}}}'


def _messages(spark, rows):
    return spark.createDataFrame(rows, schemas.MESSAGES)


def test_unwrap_insert_update_delete_tombstone(spark):
    key = '{"schema":{},"payload":{"transaction_id":"T1"}}'
    t = datetime(2023, 1, 24)
    msgs = _messages(spark, [
        (cdc.SALES_TOPIC, key, _envelope("T1", "c", 1), 0, 1, t),
        (cdc.SALES_TOPIC, key, _envelope("T1", "u", 2), 0, 2, t),
        (cdc.SALES_TOPIC, key, _envelope("T1", "d", 0), 0, 3, t),
        (cdc.SALES_TOPIC, key, None, 0, 4, t),
        (cdc.SALES_TOPIC, key, '{"schema":{},"payl', 0, 5, t),  # cut short on purpose
    ])
    rows = cdc.unwrap(cdc.decode_sales_envelopes(msgs)).orderBy("offset").collect()
    assert [(r.quantity, r.is_tombstone) for r in rows] == [(1, False), (2, False), (None, True)]
    assert rows[0].unit_price == Decimal("10.00")
    state = cdc.apply_changes(None, cdc.sales_changes(msgs), "transaction_id")
    assert cdc.current_rows(state, ["transaction_id"]).count() == 0


def test_last_change_wins_over_redelivered_older_message(spark):
    key = '{"schema":{},"payload":{"transaction_id":"T1"}}'
    t = datetime(2023, 1, 24)
    first = _messages(spark, [(cdc.SALES_TOPIC, key, _envelope("T1", "c", 1), 0, 1, t),
                              (cdc.SALES_TOPIC, key, _envelope("T1", "u", 2), 0, 2, t)])
    state = cdc.apply_changes(None, cdc.sales_changes(first), "transaction_id")
    replay = _messages(spark, [(cdc.SALES_TOPIC, key, _envelope("T1", "c", 1), 0, 1, t)])
    state = cdc.apply_changes(state, cdc.sales_changes(replay), "transaction_id")
    assert [r.quantity for r in cdc.current_rows(state, ["quantity"]).collect()] == [2]


def test_json_messages_round_trip(spark):
    rows = [sale("T1", customer=" C1", pay="Crédit "), sale("T2", customer=None, price=None, total=None, ts=None)]
    s = sales_df(spark, rows)
    msgs = cdc.sales_json_messages(s).withColumns(
        {"key": F.lit(None).cast("string"), "partition": F.lit(0), "offset": F.monotonically_increasing_id(),
         "timestamp": F.current_timestamp()})
    good, bad = cdc.pos_sales(msgs)
    assert bad.count() == 0
    back = sorted(tuple(r) for r in good.select(*schemas.SALES_COLUMNS).collect())
    want = sorted(tuple(r)[:9] for r in s.collect())
    assert back == want
    assert '"customer_id":null' in msgs.where("value like '%T2%'").first().value


def test_duplicates_count_rows_and_skip_null(spark):
    df = spark.createDataFrame([("A",), ("A",), ("B",), (None,), (None,)], "transaction_id string")
    assert [(r.value, r.n) for r in quality.duplicates(df, "transaction_id").collect()] == [("A", 2)]


@pytest.mark.parametrize("keys", [["k"], ["k", "t"]])
def test_latest_per_key_composite_keys(spark, keys):
    df = spark.createDataFrame([("a", 1, 1, "x"), ("a", 1, 2, "y"), ("a", 2, 1, "z")], "k string, t int, s int, v string")
    got = sorted(r.v for r in latest_per_key(df, keys if len(keys) > 1 else keys[0], ["s"]).collect())
    assert got == (["y"] if keys == ["k"] else ["y", "z"])
