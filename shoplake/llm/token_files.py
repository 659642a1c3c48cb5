"""Tokenised corpora as binary files for training loaders.

A corpus is a folder of shards in document order. `X.ids` is nothing but token
ids, little-endian, 2 bytes each when the vocabulary allows and else 4, so a
loader can map it into memory. `X.idx` says where documents begin and which
they are, both Elias-Fano coded. The table `shards` lists the files that count,
in order; files of failed task attempts are not in it.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplake.config import new_run_dir
from shoplake.llm.batches import slices
from shoplake.llm.elias_fano import EliasFano, pack
from shoplake.llm.tokenizer import encoder, tokenizer_path

_INDEX = "<qq"  # documents without id (they come first), smallest id
READ_IDS = 4 << 20  # ids read at a time
READ_DOCS = 1 << 16  # and documents


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int, id_bytes: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts, append `end_id` to each and write them to `folder` in ascending order of id.

    `folder` must be one that every executor reaches. Returns the table of
    shards: shard, file, n_docs, n_tokens. Documents are dealt to shards by
    ranges of ids, so each task holds one shard's batch at a time.

    A null text is empty (its end id alone); null ids come first; rows that
    share an id are ordered by text; other columns are left out; an empty
    table gives no shards. An id that does not fit `id_bytes` raises ValueError.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = {2: np.dtype("<u2"), 4: np.dtype("<u4")}[id_bytes]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        system, path = _place(folder)
        name, ids, ends, written = uuid.uuid4().hex, [], [np.zeros(1, np.int64)], 0
        out = None
        for batch in slices(batches):
            out = out or system.open_output_stream(f"{path}/{name}.ids")
            tokens, starts = model.encode(batch.column("text"))
            tokens = np.insert(tokens, starts[1:], end_id)
            if tokens.max() > np.iinfo(kind).max:
                raise ValueError(f"token id {tokens.max()} does not fit {id_bytes} bytes")
            out.write(tokens.astype(kind).tobytes())
            ends.append(written + starts[1:] + np.arange(1, len(starts)))
            written += len(tokens)
            ids.append(batch.column("id"))
        if out is None:
            return
        out.close()
        ids = pa.chunked_array(ids)
        known = ids.drop_null().to_numpy()
        least = int(known[0]) if len(known) else 0
        with system.open_output_stream(f"{path}/{name}.idx") as index:
            index.write(struct.pack(_INDEX, ids.null_count, least) + pack(np.concatenate(ends)) + pack(known - least))
        shard = TaskContext.get().partitionId()
        yield pa.record_batch({"shard": [shard], "file": [name], "n_docs": [len(ids)], "n_tokens": [written]})

    system, path = _place(folder)
    system.create_dir(path)
    shards = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    shards.mapInArrow(write, "shard long, file string, n_docs long, n_tokens long").write.parquet(f"{folder}/shards")
    return docs.sparkSession.read.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str, id_bytes: int = 2) -> DataFrame:
    """One row per document of a written corpus: doc_id, start (ids of all documents before it), n_tokens, ids.

    `ids` holds little-endian unsigned 32-bit integers.
    """
    kind = np.dtype(f"<u{id_bytes}")
    # One row per shard: a short table, however large the corpus.
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = spark.read.parquet(f"{folder}/shards").select("shard", "file", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _place(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with system.open_input_stream(f"{path}/{shard['file']}.idx") as file:
                index = file.read()
            unnamed, least = struct.unpack_from(_INDEX, index)
            bounds = EliasFano(index[struct.calcsize(_INDEX) :])
            doc_ids = EliasFano(index[struct.calcsize(_INDEX) + bounds.size :])
            with system.open_input_file(f"{path}/{shard['file']}.ids") as file:
                first = 0
                while first < len(bounds) - 1:
                    last = max(first + 1, min(first + READ_DOCS, bisect_right(bounds, bounds[first] + READ_IDS, first) - 1))
                    ends = bounds.part(first, last + 1)
                    raw = file.read_at(int(ends[-1] - ends[0]) * id_bytes, int(ends[0]) * id_bytes)
                    ids = np.frombuffer(raw, kind).astype("<u4")
                    cuts = pa.array((ends - ends[0]) * 4, pa.int64())
                    names = doc_ids.part(max(0, first - unnamed), max(0, last - unnamed)) + least
                    yield pa.record_batch({
                        "doc_id": pa.concat_arrays([pa.nulls(last - first - len(names), pa.int64()), pa.array(names)]),
                        "start": ends[:-1] + shard["before"],
                        "n_tokens": np.diff(ends),
                        "ids": pa.Array.from_buffers(pa.large_binary(), last - first, [None, cuts.buffers()[1], pa.py_buffer(ids)]).cast(pa.binary()),
                    })
                    first = last

    # One task a shard: a number of partitions that is asked for is not merged, however short the table.
    return shards.repartitionByRange(max(1, shards.count()), "shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return each one's place, length and checksum."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "token_files")
    write_token_files(docs, tokenizer_path(), folder, end_id=0)
    back = read_token_files(spark, folder)
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
