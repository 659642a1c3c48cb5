"""How reported figures changed afterwards, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoplake import schemas
from shoplake.operators.dedup import latest_per_key


def restatements(sales_landing: DataFrame) -> DataFrame:
    """Sales and revenue per day of sale after each day of loads that changed them.

    A load day brings new sales and new versions of old ones. A new version
    takes the old one's amount from its date and adds its own to its date, so
    every landed row is used once instead of building the books anew for each
    load day. Rows without transaction id are sales of their own, each distinct one once.
    """
    rows = schemas.conform(sales_landing, schemas.SALES_LANDING).withColumn("load_date", F.to_date("_etl_loaded_at"))
    versions = latest_per_key(rows, ["transaction_id", "load_date"], ["_etl_loaded_at"]).select(
        "transaction_id", "load_date", F.to_date("transaction_date").alias("sale_date"), F.coalesce("total_amount", F.lit(0)).alias("amount")
    )
    named, nameless = versions.where("transaction_id is not null"), versions.where("transaction_id is null")
    entry = lambda version, sign: F.struct(version["sale_date"].alias("sale_date"), F.lit(sign).alias("sales"), (version["amount"] * sign).alias("amount"))
    own = F.struct("sale_date", "amount")
    before = F.lag(own).over(Window.partitionBy("transaction_id").orderBy("load_date"))
    moves = named.withColumn("_before", before).select(
        "load_date", F.explode(F.when(F.col("_before").isNull(), F.array(entry(own, 1))).otherwise(F.array(entry(own, 1), entry(F.col("_before"), -1)))).alias("e")
    ).unionByName(nameless.select("load_date", entry(own, 1).alias("e")))
    changes = moves.groupBy("e.sale_date", "load_date").agg(F.sum("e.sales").alias("_sales"), F.sum("e.amount").alias("_amount"))
    # One row per day of sale and day of load.
    so_far = Window.partitionBy("sale_date").orderBy("load_date")
    return changes.where("_sales != 0 or _amount != 0").select(
        "sale_date", "load_date", F.sum("_sales").over(so_far).alias("sales"),
        F.sum("_amount").over(so_far).cast("decimal(20,2)").alias("revenue"), F.col("_amount").cast("decimal(20,2)").alias("revenue_change"),
    )


def bought_together(staged: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, and how much oftener than by chance (`lift`).

    A basket is what a customer buys on one UTC day, in any store; returns and
    rows without customer, product or time are left out.
    """
    usable = F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    bought = staged.where(usable & F.coalesce(F.col("quantity") >= 0, F.lit(True)))
    baskets = bought.groupBy("customer_id", F.to_date("transaction_date").alias("day")).agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    n = baskets.count()
    each = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("baskets"))
    later = F.transform("products", lambda a, i: F.transform(F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    pairs = baskets.where(F.size("products") > 1).select(F.explode(F.flatten(later)).alias("p"))
    pairs = pairs.groupBy("p.product_a", "p.product_b").agg(F.count("*").alias("baskets_together"))
    with_a = pairs.join(each.toDF("product_a", "baskets_a"), "product_a")
    both = with_a.join(each.toDF("product_b", "baskets_b"), "product_b")
    lift = F.col("baskets_together").cast("double") * n / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return both.select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift"))
