"""Near-duplicate documents by SimHash fingerprints and pivot distances."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.config import materialize
from shoplake.llm.batches import slices
from shoplake.llm.components import connected_components
from shoplake.llm.shingles import shingle_hashes

PIVOTS = 24


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over word shingles; a bit is 1 if it is set in more than half of their hashes. No words: 0."""
    ones, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, shingle, seed):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(ones * 2 > n).view(">u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, `text_hash` and `fingerprint` (64 bits in a long) of each row; a null text is empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t or "", shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch({"id": batch.column("id"), "text_hash": batch.column("text_hash"), "fingerprint": prints.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, "id long, text_hash long, fingerprint long").withColumnRenamed("id", id_col)


def pivots(n: int = PIVOTS, seed: int = 5) -> list[int]:
    """Reference fingerprints, drawn once and the same on every run."""
    return np.random.default_rng(seed).integers(-(2**63), 2**63, n, dtype=np.int64).tolist()


def _differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs a < b of distinct values of `fingerprint` that differ in at most `max_bits` bits.

    Each fingerprint carries a table row of its distances to the pivots. By the
    triangle inequality a pair whose distances to any pivot differ by more than
    `max_bits` is no match; what survives is verified on the bits themselves.
    Pairs meet by shared bits: of max_bits + 2 blocks at least two stay equal in
    a matching pair, so joining on every two blocks loses none.
    """
    blocks = max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [F.struct(F.lit(k).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(signed(x | y))).alias("bits"))
            for k, (x, y) in enumerate(combinations(masks, 2))]
    distances = [_differing_bits(F.col("fingerprint"), F.lit(p)).cast("byte").alias(f"d{i}") for i, p in enumerate(pivots())]
    table = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"), *distances)
    table = table.select("fingerprint", "key.pair", "key.bits", *(f"d{i}" for i in range(PIVOTS)))
    a, b = table.alias("a"), table.alias("b")
    apart = F.greatest(*(F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) for i in range(PIVOTS)))
    met = (F.col("a.pair") == F.col("b.pair")) & (F.col("a.bits") == F.col("b.bits")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
    near = a.join(b, met & (apart <= max_bits) & (_differing_bits(F.col("a.fingerprint"), F.col("b.fingerprint")) <= max_bits))
    return near.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def _with_first(docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """Fingerprints of all rows and `first`, the row that stands for the group: the smallest id (null last), then text hash."""
    prints = materialize(with_fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), "text_hash")
    nodes = prints.groupBy("fingerprint").agg(F.min(row).alias("least"))
    found = connected_components(close_pairs(nodes, max_bits))
    nodes = nodes.join(found, nodes["fingerprint"] == found["node"], "left")
    nodes = nodes.select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    firsts = nodes.groupBy("component").agg(F.min("least").alias("first"))
    return prints.join(nodes.join(firsts, "component").select("fingerprint", "first"), "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: the id, `fingerprint` and `component_id`, the smallest id reachable over links.

    Documents link if their fingerprints differ in at most `max_bits` bits.
    Copies share a fingerprint and are one node, however many they are. Texts
    without words (null, empty, white space) have fingerprint 0 and link like
    any other. Rows with a null id get a group but name none unless no other
    row does; repeated rows stay; other columns are left out.
    """
    return _with_first(docs, shingle, max_bits, id_col, text_col).select(id_col, "fingerprint", F.col("first.id").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one document of each group, that with the smallest id; all columns stay.

    Rows are told apart by id and text, so null ids and ids that several texts
    share cost no group its document. Of rows alike in both, one stays.
    """
    grouped = materialize(_with_first(docs, shingle, max_bits, id_col, text_col), "groups")
    stays = F.col(id_col).eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    gone = grouped.where(~stays).select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    rows = docs.join(gone, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash")), "left_anti")
    repeated = grouped.where(stays).groupBy(id_col, "text_hash").count().where("count > 1")
    return rows if repeated.isEmpty() else rows.dropDuplicates([id_col, text_col])
