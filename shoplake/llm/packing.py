"""Packing tokenised documents into training sequences of fixed length.

Pieces of equal length are interchangeable. So the number of pieces of each
length, at most one figure per token of the sequence length however large the
corpus, is all that best-fit needs: it plans whole ranges of equal sequences at
once, and Spark then gives every piece its place by its rank among those of its
length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BinaryType

from shoplake.config import materialize
from shoplake.llm.batches import slices
from shoplake.llm.tokenizer import encoder, tokenizer_path


def cut_documents(
    docs: DataFrame, tokenizer: str, max_tokens: int, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    narrow: bool = False,
) -> DataFrame:
    """Encode each text, append `end_id` and cut what exceeds `max_tokens`; the first piece takes the remainder.

    Returns doc_id, piece (from 0), start (the document's ids before it),
    length, ids (little-endian unsigned integers of 32 bits, or of 16 with
    `narrow` where they fit; the length tells which). A null text is its
    end id alone; repeated rows and null ids stay; other columns are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        for batch in slices(batches):
            tokens, starts = model.encode(batch.column("text"))
            tokens = np.insert(tokens, starts[1:], end_id)
            tokens = tokens.astype("<u2" if narrow and tokens.max() < 1 << 16 else "<u4")
            starts = starts + np.arange(len(starts))
            sizes = np.diff(starts)
            pieces = -(-sizes // max_tokens)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            # Cuts lie whole pieces before the document's end.
            ends = sizes[doc] - (pieces[doc] - 1 - piece) * max_tokens
            begin = np.maximum(0, ends - max_tokens)
            cuts = np.append(starts[doc] + begin, len(tokens)) * tokens.itemsize
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(doc)),
                "piece": pa.array(piece, pa.int32()),
                "start": begin,
                "length": ends - begin,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(tokens)]),
            })

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


@F.arrow_udf(BinaryType())
def widened(ids: pa.Array, length: pa.Array) -> pa.Array:
    """Narrow ids with 32 bits each."""
    pairs = zip(ids.to_pylist(), length.to_pylist())
    return pa.array([np.frombuffer(x, "<u2").astype("<u4").tobytes() if len(x) == 2 * n else x for x, n in pairs], pa.binary())


def quadratic(tokens: int) -> float:
    """Attention cost of a piece that attends to itself only."""
    return float(tokens) ** 2


def plan_sequences(
    counts: dict[int, int],
    max_tokens: int,
    max_pieces: int,
    max_cost: float,
    cost: Callable[[int], float] = quadratic,
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
    rule: str = "norm",
) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over how many pieces there are of each length.

    A sequence has three capacities: tokens, pieces and attention cost. Each
    piece goes, among the open sequences with room in all three, to the one
    with the smallest weighted norm of what remains (`rule="norm"`), or with
    the largest weighted dot product of its needs and the room ("dot"); all
    are measured as shares of the capacities. A new sequence opens only when
    none has room.

    Returns ranges (length, rank, n, sequence, offset): pieces of that length
    with ranks rank .. rank+n-1 go to sequences sequence .. sequence+n-1, each
    at `offset`. A length that exceeds a capacity alone raises ValueError.
    """
    full = np.array([max_tokens, max_pieces, max_cost], float)
    weigh = np.array(weights)
    # Open sequences, in ranges with equal room: first sequence -> (how many, room left).
    first, many, room = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 3))
    opened, plan = 0, []
    for length in sorted(counts, reverse=True):
        needs, left, rank = np.array([length, 1, cost(length)]), counts[length], 0
        if (needs > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacities of a sequence")
        while left:
            fits = np.flatnonzero((room >= needs).all(axis=1))
            if len(fits):
                if rule == "norm":
                    score = -((weigh * ((room[fits] - needs) / full) ** 2).sum(axis=1))
                else:
                    score = (weigh * (room[fits] / full) * (needs / full)).sum(axis=1)
                at = fits[np.argmax(score)]
                n = min(left, int(many[at]))
                plan.append((length, rank, n, int(first[at]), int(max_tokens - room[at, 0])))
                if n < many[at]:  # the rest keep their room
                    first, many = np.append(first, first[at] + n), np.append(many, many[at] - n)
                    room = np.vstack([room, room[at]])
                many[at] = n
                room[at] = room[at] - needs
                left, rank = left - n, rank + n
                continue
            each = int((full // needs).min())
            for per, n in ((each, left // each), (left % each, 1)):
                if per and n:
                    plan += [(length, rank + k * n, n, opened, k * length) for k in range(per)]
                    first, many = np.append(first, opened), np.append(many, n)
                    room = np.vstack([room, full - per * needs])
                    opened, rank = opened + n, rank + per * n
            left = 0
        # Equal room is one choice; drop sequences that nothing can join any more.
        keep = (room >= np.array([1, 1, cost(1)])).all(axis=1)
        first, many, room = first[keep], many[keep], room[keep]
    return plan


def pack_pieces(
    pieces: DataFrame, max_tokens: int, max_pieces: int | None = None, max_cost: float | None = None, parts: int = 64,
    key: str | None = None, **rule
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (`length` from 1 to `max_tokens`), using as few sequences as best-fit finds.

    Offsets leave no gaps. The capacities default to values that only the
    tokens can reach. Every row gets a place, repeated rows each their own;
    columns of the two names are replaced, all others stay. `pieces` is read
    several times and must give the same rows each time: pass a written table.
    Pieces of full length stand alone and need no rank; their sequences have negative numbers.
    `parts` splits the ranking of a common length over that many groups. `key`
    names a column that only tells rows apart: places do not depend on it,
    except among rows that are otherwise equal.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    spread = [F.col(c) for c, kind in pieces.dtypes if c != key and not kind.startswith("map")]
    rows = pieces.withColumn("_part", F.pmod(F.xxhash64(*spread), F.lit(parts)))
    sizes = rows.groupBy("length", "_part").count()
    # At most max_tokens x parts rows, whatever the size of the corpus.
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")
    sizes = materialize(sizes.withColumn("_before", before), "piece_lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_sequences(counts, max_tokens, max_pieces or max_tokens, max_cost or quadratic(max_tokens), **rule)

    ranges = spark.createDataFrame(plan, "length long, _rank long, _n long, _sequence long, offset long")
    full = F.col("length") == max_tokens
    alone = pieces.where(full).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    rows = rows.where(~full)
    order = Window.partitionBy("length", "_part").orderBy(*spread, *([key] if key else []))
    ranked = rows.withColumn("_row", F.row_number().over(order) - 1)
    ranked = ranked.join(F.broadcast(sizes.drop("count")), ["length", "_part"]).withColumn("_row", F.col("_row") + F.col("_before"))
    placed = ranked.alias("p").join(
        F.broadcast(ranges).alias("r"),
        (F.col("p.length") == F.col("r.length")) & (F.col("_row") >= F.col("_rank")) & (F.col("_row") < F.col("_rank") + F.col("_n")),
    )
    place = (F.col("_sequence") + F.col("_row") - F.col("_rank")).alias("sequence_id")
    return placed.select(*(F.col(f"p.{c}") for c in pieces.columns), place, F.col("r.offset").alias("offset")).unionByName(alone)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 1024 tokens; one row per piece, with a checksum of its ids."""
    packed = pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def pack_texts(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Cut texts into pieces and pack them: the columns of `cut_documents` with `sequence_id` and `offset`.

    The ids of a sequence are those of its pieces in order of `offset`. Places
    are found on short rows and then joined to the written pieces, so that the
    ids are shuffled once, and with 16 bits each where the vocabulary allows.
    """
    pieces = cut_documents(docs, tokenizer or tokenizer_path(), max_tokens, end_id, narrow=True)
    pieces = materialize(pieces.withColumns({"_piece": F.monotonically_increasing_id(), "_digest": F.xxhash64("ids")}), "pieces")
    places = pack_pieces(pieces.drop("ids"), max_tokens, key="_piece").select("_piece", "sequence_id", "offset")
    return pieces.join(places, "_piece").withColumn("ids", widened("ids", "length")).drop("_piece", "_digest")
