"""Mixing document sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

BROADCAST_SOURCES = 10_000  # sources whose rates are sent to every executor; beyond that the join shuffles


def poisson_count(share: Column, least: Column, steps: Column) -> Column:
    """Invert a Poisson distribution at `share`, from 0 to 1: `steps` holds its cumulative shares from the count `least` on."""
    return (least + F.size(F.filter(steps, lambda s: s <= share))).cast("int")


def poisson_tables(rates: DataFrame) -> DataFrame:
    """Add `_least` and `_steps` to rows with a `rate`: the cumulative shares of its Poisson distribution.

    They span the counts around the rate outside of which nothing is left in
    double precision, so a table grows with the square root of its rate.
    """
    reach = 12 * F.sqrt("rate") + 20
    counts = rates.select("*", F.explode(F.sequence(F.lit(0), F.ceil(F.col("rate") + reach).cast("int"))).alias("_k"))
    order = Window.partitionBy("_source", "rate").orderBy("_k")
    # Logarithms keep large rates from vanishing at 0.
    log_p = F.sum(F.when(F.col("_k") == 0, -F.col("rate")).otherwise(F.log("rate") - F.log(F.col("_k").cast("double")))).over(order)
    counts = counts.withColumn("_log_p", log_p).withColumn("_sum", F.sum(F.exp("_log_p")).over(order))
    near = counts.where(F.col("_k") >= F.col("rate") - reach)
    steps = F.transform(F.array_sort(F.collect_list(F.struct("_k", "_sum"))), lambda s: s["_sum"])
    return near.groupBy("_source", "rate").agg(F.min("_k").alias("_least"), steps.alias("_steps"))


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Bytes per source, each document counting one more so that empty ones have a size."""
    size = F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)).cast("double") + 1)
    return docs.groupBy(F.col(source_col).alias("source")).agg(size.alias("size"))


def tempered_weights(sizes: DataFrame, power: float) -> DataFrame:
    """Target weights that grow with a power of the size: 1 keeps the proportions, 0 makes all sources equal."""
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, scale: float = 1.0, seed: int = 17,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """Repeat and drop documents so that the bytes of each source follow the target weights, in random order.

    `weights` has source and weight (any positive scale). The result has about
    `scale` times the bytes of `docs`. A source's mean repetition rate is its
    target bytes over its bytes; a document's number of copies is drawn from
    the Poisson distribution with that mean, by a hash of id, text and seed,
    so a rerun or a lost executor gives the same copies. All columns stay and
    `copy` (from 1; an existing one is replaced) tells copies apart.

    A null source is a source of its own. A source without weight, or with one
    of 0 or less, gets no copies; a weight for an unknown source has no effect.
    Null ids and texts are allowed; rows alike in both get equally many copies.
    """
    sizes = source_sizes(docs, source_col, text_col)
    weights = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    rates = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"]), "left").select(sizes["source"].alias("_source"), "size", "weight")
    totals = rates.agg(F.sum("weight").alias("weights"), F.sum("size").alias("bytes")).first()
    if totals["weights"] is None:
        return docs.limit(0).withColumn("copy", F.lit(1))
    rate = F.col("weight") / totals["weights"] * totals["bytes"] * scale / F.col("size")
    rates = poisson_tables(rates.where("weight is not null").select("_source", rate.alias("rate"))).drop("rate")
    if sizes.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    key = F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed))
    share = F.shiftrightunsigned(key, 11) * F.lit(2.0**-53)
    copies = poisson_count(share, F.col("_least"), F.col("_steps"))
    drawn = docs.drop("copy").withColumn("_key", key).join(rates, F.col(source_col).eqNullSafe(F.col("_source")))
    drawn = drawn.withColumn("copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
    # Two hashes make a random order: one deals the rows out, the other sorts each part.
    dealt = drawn.withColumn("_order", F.xxhash64("_key", "copy")).repartition("_order").sortWithinPartitions(F.xxhash64("_order"))
    return dealt.drop("_key", "_source", "_least", "_steps", "_order")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Weights follow the square root of a source's size, so that the largest does not drown the others."""
    return mix_sources(docs, tempered_weights(source_sizes(docs), 0.5))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, mixed to tempered source weights and shuffled."""
    return mix_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
