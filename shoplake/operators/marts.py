"""Sales fact, dimensions and summaries built from the staged tables.

Dimension joins are plain equi-joins: Spark broadcasts products and stores
when its size estimate (file statistics, then runtime shuffle sizes under
adaptive execution) is below the broadcast threshold, and falls back to a
sort-merge join otherwise. Nothing forces a broadcast of a table that grows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplake import schemas
from shoplake.functions.columns import day_range, gross_profit, inventory_status, literal, mean_as_double

FACT_COLUMNS = schemas.SALES_COLUMNS + [
    "product_name", "product_category", "product_subcategory", "unit_cost", "gross_profit",
    "loyalty_tier", "store_name", "region", "store_format",
]


# Prefix of the stand-in join key of anonymous sales; a control character that
# no customer id contains, so those rows can never match a customer.
_NO_CUSTOMER = "\u0000"


def attach_customer_tier(sales: DataFrame, customers: DataFrame, spread: int = 1024) -> DataFrame:
    """Left-join the staged customer's loyalty tier.

    Anonymous sales (NULL customer_id) never match. Joining on NULL would hash
    all of them into one shuffle partition, so their join key is replaced by
    a stand-in that spreads them over `spread` values and matches nothing.
    """
    stand_in = F.concat(
        F.lit(_NO_CUSTOMER), F.pmod(F.xxhash64(*sales.columns), F.lit(spread)).cast("string")
    )
    keyed = sales.withColumn("_customer_key", F.coalesce(F.col("customer_id"), stand_in))
    tiers = customers.select(F.col("customer_id").alias("_customer_key"), "loyalty_tier")
    return keyed.join(tiers, "_customer_key", "left").drop("_customer_key")


def fact_sales(
    staged: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    customers: DataFrame | None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Denormalised sales fact (18 columns, then any `carry` columns of the sale).

    Sales whose product or store is unknown drop (inner joins, exact text);
    sales of unknown or anonymous customers stay with a NULL tier. Without
    `customers` all tiers are NULL, which spares readers of other columns a join.
    """
    prod = products.select(
        "product_id", "product_name", "product_category", "product_subcategory", "unit_cost"
    )
    store = stores.select("store_id", "store_name", "region", "store_format")
    sales = staged.select(*schemas.SALES_COLUMNS, *carry)
    if customers is None:
        with_tier = sales.withColumn("loyalty_tier", F.lit(None).cast("string"))
    else:  # the largest dimension comes first, while the rows to shuffle are narrow
        with_tier = attach_customer_tier(sales, customers)
    return with_tier.join(prod, "product_id").join(store, "store_id").withColumn(
        "gross_profit", gross_profit("total_amount", "quantity", "unit_cost")
    ).select(*FACT_COLUMNS, *carry)


def daily_summary(fact: DataFrame) -> DataFrame:
    """Revenue, distinct transactions and customers, and mean basket per store and UTC day."""
    return (
        fact.groupBy("store_id", F.to_date("transaction_date").alias("sale_date"))
        .agg(
            F.sum("total_amount").alias("daily_revenue"),
            F.count_distinct("transaction_id").alias("transaction_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            mean_as_double("total_amount").alias("avg_basket_size"),
        )
    )


def day_summary(fact: DataFrame, ds: date) -> DataFrame:
    """The daily summary of one business date; the day filter runs before the
    distinct counts so their expansion only sees that day's rows."""
    return daily_summary(fact.where(day_range("transaction_date", ds)))


def merge_summary(target: DataFrame, source: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Upsert source rows into the summary on (store_id, sale_date).

    Source rows replace or add target rows and are stamped with `as_of` (a
    time, or a column computing each row's stamp); target rows without a
    source row are returned unchanged.
    """
    keys = ["store_id", "sale_date"]
    stamp = as_of if isinstance(as_of, Column) else literal(as_of)
    stamped = source.withColumn("last_updated", stamp)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return schemas.conform(kept, schemas.DAILY_SUMMARY).unionByName(
        schemas.conform(stamped, schemas.DAILY_SUMMARY)
    )


def revenue_by_tier(fact: DataFrame) -> DataFrame:
    """Transactions, customers, revenue and profit per UTC day and the fact's loyalty tier; NULL day and tier are groups."""
    return fact.groupBy(F.to_date("transaction_date").alias("sale_date"), "loyalty_tier").agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_amount").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"),
    )


def customer_profile(customers: DataFrame, staged: DataFrame, as_of: datetime) -> DataFrame:
    """One row per staged customer with lifetime figures and recency.

    Sales are aggregated per customer before the join (partial aggregation on
    the map side), so the join sees one row per buyer.
    """
    per_customer = (
        staged.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("transaction_id").alias("total_transactions"),
            F.sum("total_amount").alias("lifetime_spend"),
            F.max("transaction_date").alias("last_purchase_date"),
        )
    )
    as_of_date = F.lit(as_of.date())
    return (
        customers.select(
            "customer_id", "first_name", "last_name", "email", "loyalty_tier", "registration_date"
        )
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id", "first_name", "last_name", "email", "loyalty_tier", "registration_date",
            F.coalesce("total_transactions", F.lit(0).cast("bigint")).alias("total_transactions"),
            "lifetime_spend",
            "last_purchase_date",
            F.datediff(as_of_date, F.to_date("last_purchase_date")).alias("days_since_last_purchase"),
        )
    )


def store_inventory(inventory: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Stock rows with product and store attributes and the four-way status."""
    prod = products.select("product_id", "product_name", "product_category", "unit_cost", "unit_price")
    store = stores.select("store_id", "store_name", "region")
    return (
        inventory.join(prod, "product_id")
        .join(store, "store_id")
        .select(
            "inventory_id", "product_id", "store_id",
            F.col("quantity").alias("current_quantity"),
            "min_stock_level", "max_stock_level", "product_name", "product_category",
            "unit_cost", "unit_price", "store_name", "region",
            inventory_status("quantity", "min_stock_level", "max_stock_level").alias("inventory_status"),
            "last_updated",
        )
    )


def stock_cover(counts: DataFrame, sales: DataFrame, as_of: datetime, days: int = 28) -> DataFrame:
    """How many days the stock of each store and product lasts at the rate of sale of the last `days`.

    Stock and sales are summed per pair before they meet. Pairs with stock
    only have sold 0, pairs with sales only have unknown stock; the cover is
    NULL without stock figure or where returns outweigh sales.
    """
    pair = ["store_id", "product_id"]
    recent = (F.col("transaction_date") >= literal(as_of - timedelta(days=days))) & (F.col("transaction_date") < literal(as_of))
    known = F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    stock = counts.where(known).groupBy(*pair).agg(F.sum("quantity").alias("on_hand"))
    sold = sales.where(recent & known).groupBy(*pair).agg(F.sum("quantity").alias("sold"))
    units = F.coalesce("sold", F.lit(0).cast("bigint"))
    cover = F.when(units > 0, F.col("on_hand") * days / units)
    return stock.join(sold, pair, "full").select(*pair, "on_hand", units.alias("units_sold"), cover.cast("double").alias("days_of_cover"))


DASHBOARD_COLUMNS = [
    "sale_hour", "store_id", "store_name", "region", "product_category",
    "transactions", "units_sold", "revenue", "avg_transaction_value",
]


def hourly_dashboard(
    sales: DataFrame, stores: DataFrame, products: DataFrame, *, approx_error: float | None = None
) -> DataFrame:
    """Hourly figures per store and product category.

    A repeated transaction id counts once in `transactions` and every time in
    the sums. With `approx_error` the distinct count uses a HyperLogLog sketch
    of about that relative standard deviation. It starts small and is exact for
    few ids, and its size is bounded for many.
    """
    joined = (
        sales.select("transaction_id", "store_id", "product_id", "quantity", "total_amount", "transaction_date")
        .where(F.col("transaction_date").isNotNull())
        .join(stores.select("store_id", "store_name", "region"), "store_id")
        .join(products.select("product_id", "product_category"), "product_id")
    )
    distinct = (
        F.count_distinct("transaction_id")
        if approx_error is None
        else F.hll_sketch_estimate(F.hll_sketch_agg("transaction_id", ceil(2 * log2(1.04 / approx_error))))
    )
    return (
        joined.groupBy(
            F.date_trunc("hour", "transaction_date").alias("sale_hour"),
            "store_id", "store_name", "region", "product_category",
        )
        .agg(
            distinct.alias("transactions"),
            F.sum("quantity").alias("units_sold"),
            F.sum("total_amount").alias("revenue"),
            mean_as_double("total_amount").alias("avg_transaction_value"),
        )
        .select(*DASHBOARD_COLUMNS)
    )


def trailing_day(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Rows at or after `as_of` minus one day; later rows, future ones too, stay."""
    return sales.where(F.col("transaction_date") >= literal(as_of - timedelta(days=1)))


def refresh_schedule(
    landed: DataFrame, stores: DataFrame, products: DataFrame, first: datetime, last: datetime,
    every: timedelta = timedelta(minutes=5), window: timedelta = timedelta(days=1),
) -> DataFrame:
    """What each refresh of the dashboard found and showed, from `first` to `last`.

    `landed` is sales with the time `landed_at` at which each became visible.
    A refresh takes up what has landed since the one before and shows the
    sales of the `window` before it, as far as their store and product are
    known. A sale so enters at the first refresh after it landed and leaves at
    the first one more than a window after it was made. Both are counted where
    they happen, and running totals over the refreshes give what each one
    showed: every sale is read once, however many refreshes it was part of.
    """
    step = every // timedelta(microseconds=1)
    refreshes = (last - first) // every  # numbered from 0
    since_first = lambda ts: F.unix_micros(ts) - F.unix_micros(literal(first))
    steps = lambda micros: ((micros - F.pmod(micros, F.lit(step))) / step).cast("bigint")  # whole ones, exactly
    enters = F.greatest(-steps(-since_first("landed_at")), F.lit(0))
    leaves = steps(since_first("transaction_date") + window // timedelta(microseconds=1)) + 1
    known = landed.join(stores.select("store_id", F.lit(True).alias("_store")), "store_id", "left")
    known = known.join(products.select("product_id", F.lit(True).alias("_product")), "product_id", "left")
    rows = known.select(
        enters.alias("enters"), leaves.alias("leaves"), "quantity", "total_amount",
        (F.col("_store") & F.col("_product")).alias("known"),
    ).where(F.col("enters") <= refreshes)
    late = F.coalesce(F.col("leaves") <= F.col("enters"), F.lit(False))
    shows = F.coalesce(F.col("known") & (F.col("leaves") > F.col("enters")), F.lit(False))
    change = lambda refresh, new, sign: F.struct(refresh.alias("refresh"), F.lit(new).alias("new"), F.lit(sign).alias("sign"))
    moves = F.when(shows, F.array(change(F.col("enters"), 1, 1), change(F.col("leaves"), 0, -1))).otherwise(F.array(change(F.col("enters"), 1, 0)))
    moves = rows.select(late.alias("late"), "quantity", "total_amount", F.explode(moves).alias("m")).select("late", "quantity", "total_amount", "m.*")
    changes = moves.where(F.col("refresh") <= refreshes).groupBy("refresh").agg(
        F.sum("new").alias("new_rows"),
        F.count_if(F.col("late") & (F.col("new") == 1)).alias("late_rows"),
        F.sum("sign").alias("rows"),
        F.sum(F.col("quantity") * F.col("sign")).alias("units"),
        F.sum(F.when(F.col("quantity").isNotNull(), F.col("sign"))).alias("with_units"),
        F.sum(F.col("total_amount") * F.col("sign")).alias("amount"),
        F.sum(F.when(F.col("total_amount").isNotNull(), F.col("sign"))).alias("with_amount"),
    )
    # One row per refresh: the schedule sets how many there are, not the sales.
    schedule = landed.sparkSession.range(refreshes + 1).withColumnRenamed("id", "refresh").join(changes, "refresh", "left")
    none = F.lit(0).cast("bigint")
    total = lambda c: F.coalesce(F.sum(c).over(Window.orderBy("refresh")), none)
    time = F.timestamp_micros(F.unix_micros(literal(first)) + F.col("refresh") * step)
    return schedule.select(
        time.alias("refresh_time"),
        (time - F.lit(window)).alias("window_start"),
        F.coalesce("new_rows", none).alias("new_rows"),
        F.coalesce("late_rows", none).alias("late_rows"),
        total("rows").alias("shown_rows"),
        F.when(total("with_units") > 0, total("units")).alias("units_sold"),
        F.when(total("with_amount") > 0, total("amount")).cast("decimal(20,2)").alias("revenue"),
    )


def store_sales_summary(sales: DataFrame) -> DataFrame:
    """Revenue and a plain (non-distinct) transaction count per store."""
    return sales.groupBy("store_id").agg(
        F.sum("total_amount").alias("total_revenue"),
        F.count("transaction_id").alias("transaction_count"),
    )


def product_metrics(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Per product: transactions, units, revenue, profit and last sale; unsold products kept."""
    per_product = fact.groupBy("product_id").agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("quantity").alias("units_sold"),
        F.sum("total_amount").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"),
        F.max("transaction_date").alias("last_sale_date"),
    )
    return (
        products.select("product_id", "product_name", "product_category")
        .join(per_product, "product_id", "left")
        .select(
            "product_id", "product_name", "product_category",
            F.coalesce("transactions", F.lit(0).cast("bigint")).alias("transactions"),
            "units_sold", "revenue", "gross_profit", "last_sale_date",
        )
    )


def fact_reconciliation(staged: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Staged sales that the fact drops, with the reasons in rule order."""
    store_keys = stores.select("store_id", F.lit(True).alias("_store_known"))
    product_keys = products.select("product_id", F.lit(True).alias("_product_known"))
    flagged = (
        staged.select("transaction_id", "store_id", "product_id", "total_amount")
        .join(store_keys, "store_id", "left")
        .join(product_keys, "product_id", "left")
    )
    reasons = F.filter(
        F.array(
            F.when(F.col("_store_known").isNull(), F.lit("unknown_store")),
            F.when(F.col("_product_known").isNull(), F.lit("unknown_product")),
        ),
        lambda r: r.isNotNull(),
    )
    return (
        flagged.select("transaction_id", "store_id", "product_id", "total_amount", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )
