"""Token counts of documents, kept in a cache by content digest."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.config import new_run_dir
from shoplake.llm.batches import slices
from shoplake.llm.tokenizer import encoder, tokenizer_path


def null_as_empty(text: Column) -> Column:
    """The default normalisation; it never changes a count."""
    return F.coalesce(text, F.lit(""))


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out texts that this task has already passed on, so a text with many copies is not shuffled whole."""
    seen: set[bytes] = set()
    for batch in batches:
        keep = []
        for digest in batch.column("digest").to_pylist():
            keep.append(digest not in seen)
            seen.add(digest)
        yield batch.filter(pa.array(keep, pa.bool_()))


def count_tokens(
    docs: DataFrame, tokenizer: str, cache_dir: str, id_col: str = "doc_id", text_col: str = "text", normalise=null_as_empty
) -> DataFrame:
    """One row per input row: the id column, `n_bytes` (UTF-8) and `n_tokens` of its whole text.

    Content digests are joined to the counts stored in `cache_dir` for the
    same tokenizer file (known by its own digest). Only texts without a stored
    count are encoded, each once, and their counts are appended to the cache.
    `normalise` maps the text column to what is encoded.

    A null text counts as empty (0 tokens). Repeated rows stay repeated, a
    null id stays null, other columns are left out, an empty table gives an
    empty result. Two runs that append the same text at once do no harm.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = normalise(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))

    store = f"{cache_dir.rstrip('/')}/tokenizer={version}"
    schema = "digest binary, n_tokens long"
    spark.createDataFrame([], schema).write.mode("append").parquet(store)
    known = spark.read.schema(schema).parquet(store)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        for batch in slices(_first_copies(batches)):
            _, starts = model.encode(batch.column("text"))
            yield pa.record_batch({"digest": batch.column("digest"), "n_tokens": np.diff(starts)})

    texts = rows.select("digest", "text").mapInArrow(_first_copies, "digest binary, text string")
    misses = texts.repartition("digest").join(known, "digest", "left_anti")
    misses.mapInArrow(encode, schema).write.mode("append").parquet(store)

    counts = spark.read.schema(schema).parquet(store).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sizes = rows.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens; the cache starts empty."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts = count_tokens(docs, tokenizer_path(), new_run_dir(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
