"""Declarative data-quality rules.

Each rule returns its violations as rows and passes when there are none.
NULL violates only not-null rules. The suite counts violations of many rules
in one aggregation pass per model instead of one scan per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from shoplake.functions.columns import literal

RULE_MIN_DATE = datetime(2020, 1, 1)


def duplicates(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their row count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def nulls(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and NULL column among `columns`, naming the column.

    The rule rows are generated with a single scan (an array of failing column
    names, exploded) rather than one scan per column.
    """
    failing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return (
        df.select(F.explode(failing).alias("column_name"), *keep)
    )


def orphans(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL value is missing from the parent column."""
    keys = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def out_of_range(
    col: str | Column, low=None, high=None, *, strict_low: bool = False, strict_high: bool = False
) -> Column:
    """True when a non-NULL value lies outside the bounds (NULL is never a violation)."""
    c = F.col(col) if isinstance(col, str) else col
    bad = F.lit(False)
    if low is not None:
        bad = bad | ((c <= literal(low)) if strict_low else (c < literal(low)))
    if high is not None:
        bad = bad | ((c >= literal(high)) if strict_high else (c > literal(high)))
    return c.isNotNull() & bad


def amount_mismatch(quantity: str, unit_price: str, total: str) -> Column:
    """Total differs from quantity times unit price (exact decimals), all three present."""
    q, p, t = F.col(quantity), F.col(unit_price), F.col(total)
    return q.isNotNull() & p.isNotNull() & t.isNotNull() & (t != q * p)


@dataclass(frozen=True)
class Rule:
    """A rule on one model column. `kind` is unique, not_null, relationships or range."""

    model: str
    column: str
    kind: str
    violation: Column | None = None  # row predicate for not_null and range rules
    parent: DataFrame | None = None  # for relationships
    parent_column: str | None = None


def rule_report(models: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Failures per rule: (model, column_name, rule, failures, passed).

    Row rules of one model are counted together with `count_if` in one
    aggregation; uniqueness and relationships add one grouped or anti-join
    count each. The pieces are unioned into one plan, so shared inputs are
    computed once through exchange reuse.
    """
    parts: list[DataFrame] = []
    for model, df in models.items():
        row_rules = [r for r in rules if r.model == model and r.kind in ("not_null", "range")]
        if row_rules:
            agg = df.agg(
                *[F.count_if(r.violation).alias(f"r{i}") for i, r in enumerate(row_rules)]
            )
            stacked = F.array(
                *[
                    F.struct(
                        F.lit(r.column).alias("column_name"),
                        F.lit(r.kind).alias("rule"),
                        F.col(f"r{i}").cast("bigint").alias("failures"),
                    )
                    for i, r in enumerate(row_rules)
                ]
            )
            parts.append(
                agg.select(F.lit(model).alias("model"), F.inline(stacked))
            )
        for r in rules:
            if r.model != model:
                continue
            if r.kind == "unique":
                n = duplicates(df, r.column).agg(F.count(F.lit(1)).alias("failures"))
            elif r.kind == "relationships":
                n = orphans(df.select(r.column), r.column, r.parent, r.parent_column).agg(
                    F.count(F.lit(1)).alias("failures")
                )
            else:
                continue
            parts.append(
                n.select(
                    F.lit(model).alias("model"),
                    F.lit(r.column).alias("column_name"),
                    F.lit(r.kind).alias("rule"),
                    F.col("failures").cast("bigint"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def declared_rules(
    stg_sales: DataFrame,
    fact: DataFrame,
    dim_inventory: DataFrame,
    stores: DataFrame,
    customer_keys: DataFrame,
    as_of: datetime,
) -> tuple[dict[str, DataFrame], list[Rule]]:
    """The seventeen rules declared on staged sales, the fact and the stock dimension."""
    def isnull(c: str) -> Column:
        return F.col(c).isNull()

    rules = [
        Rule("stg_sales", "transaction_id", "unique"),
        Rule("stg_sales", "transaction_id", "not_null", isnull("transaction_id")),
        Rule("stg_sales", "store_id", "not_null", isnull("store_id")),
        Rule("stg_sales", "store_id", "relationships", parent=stores, parent_column="store_id"),
        Rule("stg_sales", "customer_id", "relationships", parent=customer_keys, parent_column="customer_id"),
        Rule("stg_sales", "total_amount", "not_null", isnull("total_amount")),
        Rule("stg_sales", "total_amount", "range", out_of_range("total_amount", Decimal(0), strict_low=True)),
        Rule("stg_sales", "transaction_date", "not_null", isnull("transaction_date")),
        Rule("stg_sales", "transaction_date", "range", out_of_range("transaction_date", RULE_MIN_DATE, as_of)),
        Rule("fact_sales", "transaction_id", "unique"),
        Rule("fact_sales", "transaction_id", "not_null", isnull("transaction_id")),
        Rule("fact_sales", "gross_profit", "range", out_of_range("gross_profit", Decimal(-1000))),
        Rule("fact_sales", "transaction_date", "not_null", isnull("transaction_date")),
        Rule("dim_store_inventory", "inventory_id", "unique"),
        Rule("dim_store_inventory", "inventory_id", "not_null", isnull("inventory_id")),
        Rule("dim_store_inventory", "current_quantity", "not_null", isnull("current_quantity")),
        Rule("dim_store_inventory", "current_quantity", "range", out_of_range("current_quantity", 0)),
    ]
    models = {"stg_sales": stg_sales, "fact_sales": fact, "dim_store_inventory": dim_inventory}
    return models, rules


def numeric_range_violations(
    stg_sales: DataFrame, fact: DataFrame, dim_inventory: DataFrame
) -> DataFrame:
    """Rows of the three range rules, with the model, column, key and value."""
    def part(df, model, key, col, pred):
        return df.where(pred).select(
            F.lit(model).alias("model"),
            F.lit(col).alias("column_name"),
            F.col(key).cast("string").alias("key_value"),
            F.col(col).cast("decimal(22,2)").alias("value"),
        )

    return (
        part(stg_sales, "stg_sales", "transaction_id", "total_amount",
             out_of_range("total_amount", Decimal(0), strict_low=True))
        .unionByName(part(fact, "fact_sales", "transaction_id", "gross_profit",
                          out_of_range("gross_profit", Decimal(-1000))))
        .unionByName(part(dim_inventory, "dim_store_inventory", "inventory_id", "current_quantity",
                          out_of_range("current_quantity", 0)))
    )


QUARANTINE_RULES = [
    "null_transaction_id", "null_store_id", "null_total_amount", "nonpositive_total_amount",
    "null_transaction_date", "transaction_date_out_of_range",
]


def row_rule_failures(as_of: datetime) -> Column:
    """Names of the failing row rules of a staged sale, in rule order."""
    checks = {
        "null_transaction_id": F.col("transaction_id").isNull(),
        "null_store_id": F.col("store_id").isNull(),
        "null_total_amount": F.col("total_amount").isNull(),
        "nonpositive_total_amount": F.col("total_amount") <= F.lit(Decimal(0)),
        "null_transaction_date": F.col("transaction_date").isNull(),
        "transaction_date_out_of_range": out_of_range("transaction_date", RULE_MIN_DATE, as_of),
    }
    return F.filter(
        F.array(*[F.when(checks[name], F.lit(name)) for name in QUARANTINE_RULES]),
        lambda x: x.isNotNull(),
    )


def daily_monitor(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Rows and rule failures per UTC day of transaction_date (NULL days grouped)."""
    known = stores.select("store_id", F.lit(True).alias("_known")).distinct()
    with_known = sales.join(known, "store_id", "left")
    return with_known.groupBy(F.to_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_key"),
        F.count_if(F.col("store_id").isNotNull() & F.col("_known").isNull()).alias("unknown_store"),
        F.count_if(F.col("total_amount").isNull() | (F.col("total_amount") <= 0)).alias("bad_amount"),
        F.count_if(amount_mismatch("quantity", "unit_price", "total_amount")).alias("bad_integrity"),
    )
