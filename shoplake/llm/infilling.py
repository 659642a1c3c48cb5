"""Turning documents into examples for filling in a missing middle, and back.

A document is cut between lines into prefix, middle and suffix, and these are
put in another order behind marks. All texts of a batch lie in one buffer. Each
segment moves as a whole, so the distance that a byte travels changes only
where a segment begins: the running sum of these changes gives every byte its
new place. Written to those places the bytes form the outputs, read from them
they form the documents again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoplake.llm.batches import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 1 << 20  # bytes moved at a time, so that a long text needs no index of its own length


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more than texts)."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def _texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)])


def _places(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Where each of `size` bytes lies in the other order, a block at a time.

    `starts` says where segments begin, in ascending order, `shifts` how far each moves.
    """
    changes = np.diff(shifts, prepend=0)
    for begin in range(0, size, BLOCK):
        end = min(size, begin + BLOCK)
        first, last = np.searchsorted(starts, [begin, end])
        steps = np.zeros(end - begin, np.int64)
        np.add.at(steps, starts[first:last] - begin, changes[first:last])
        steps[0] += begin + (shifts[first - 1] if first else 0)
        yield slice(begin, end), np.cumsum(steps) + np.arange(end - begin)


def _cuts(data: np.ndarray, starts: np.ndarray, draws: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of each text, and the two places, after whole lines, that the draws pick."""
    breaks = np.flatnonzero(data == 10)
    first, last = np.searchsorted(breaks, starts[:-1]), np.searchsorted(breaks, starts[1:])
    final = data[starts[1:] - 1] if len(data) else starts[1:]
    lines = last - first + ((np.diff(starts) > 0) & (final != 10))
    picks = np.sort([draws[0] % (lines + 1), draws[1] % (lines + 1)], axis=0)
    after = np.append(breaks, 0)[np.minimum(first + picks - 1, len(breaks))] + 1
    low, high = np.where(picks == 0, starts[:-1], np.where(picks <= last - first, after, starts[1:]))
    return lines, low, high


def _rearrange(texts: pa.Array, forms: np.ndarray, draws: tuple[np.ndarray, np.ndarray]) -> dict[str, pa.Array]:
    data, starts = _buffer(texts)
    lines, low, high = _cuts(data, starts, draws)
    moved, spm = forms != "plain", forms == "spm"
    marks = [np.frombuffer(m.encode(), np.uint8) for m in (PREFIX, SUFFIX, MIDDLE)]
    head, tail = low - starts[:-1], starts[1:] - high
    ends = np.concatenate(([0], np.cumsum(np.diff(starts) + moved * sum(map(len, marks)))))
    begin = ends[:-1]
    # Where the segments go: the prefix or the suffix comes first, the middle last.
    prefix = begin + len(marks[0]) + np.where(spm, len(marks[1]) + tail, 0)
    suffix = begin + len(marks[1]) + np.where(spm, 0, len(marks[0]) + head)
    middle = begin + sum(map(len, marks)) + head + tail
    from_ = np.stack([starts[:-1], low, high], axis=1)
    to = np.where(moved[:, None], np.stack([prefix, middle, suffix], axis=1), from_ + (begin - starts[:-1])[:, None])
    out = np.empty(int(ends[-1]), np.uint8)
    for part, places in _places(from_.ravel(), (to - from_).ravel(), len(data)):
        out[places] = data[part]
    for mark, behind in zip(marks, (prefix, suffix, middle)):
        out[(behind[moved] - len(mark))[:, None] + np.arange(len(mark))] = mark
    chars = lambda a, b: pa.array([int(np.count_nonzero(data[i:j] & 0xC0 != 0x80)) for i, j in zip(a, b)], pa.int64(), mask=~moved)
    return {"infilled": _texts(out, ends), "n_lines": pa.array(lines), "prefix_chars": chars(starts[:-1], low), "middle_chars": chars(low, high)}


def _find(data: np.ndarray, mark: str, starts: np.ndarray) -> np.ndarray:
    """The first place of a mark from each start on."""
    raw = data.tobytes()
    return np.array([raw.index(mark.encode(), start) for start in starts.tolist()], np.int64)


def _put_back(texts: pa.Array, forms: np.ndarray) -> pa.Array:
    data, starts = _buffer(texts)
    moved = np.flatnonzero(forms != "plain")
    begin, end, spm = starts[moved], starts[moved + 1], forms[moved] == "spm"
    prefix, suffix, middle = (_find(data, mark, begin) for mark in (PREFIX, SUFFIX, MIDDLE))
    from_ = np.stack([prefix + len(PREFIX), middle + len(MIDDLE), suffix + len(SUFFIX)], axis=1)
    sizes = np.stack([np.where(spm, middle, suffix), end, np.where(spm, prefix, middle)], axis=1) - from_
    # A plain text is one segment and two empty ones.
    all_from, all_sizes = np.repeat(starts[:-1, None], 3, axis=1), np.zeros((len(forms), 3), np.int64)
    all_sizes[:, 0] = np.diff(starts)
    all_from[moved], all_sizes[moved] = from_, sizes
    to = np.concatenate(([0], np.cumsum(all_sizes)))
    out = np.empty(int(to[-1]), np.uint8)
    for part, places in _places(to[:-1], all_from.ravel() - to[:-1], len(out)):
        out[part] = data[places]
    return _texts(out, to[::3])


def infill(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the rearranged text of each document as `infilled`, with `form`, `n_lines`, `prefix_chars` and `middle_chars`.

    `share` percent of the documents are rearranged, `suffix_first` percent of
    those with the suffix before the prefix (form `spm`, else `psm`). Cuts and
    forms depend on nothing but the seed and the id, so every run gives the
    same. Texts that are empty or hold a mark stay as they are (`plain`, with
    null lengths). Null texts count as empty, a null id is one more id, and rows that share an
    id are cut alike. All rows and other columns stay; columns of the new names are replaced.
    """
    added = {"infilled": StringType(), "form": StringType(), "n_lines": LongType(), "prefix_chars": LongType(), "middle_chars": LongType()}
    rows = docs.drop(*added)
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (draw[2] % 100 >= share)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    drawn, columns = rows.withColumns({"form": form, "_low": draw[0], "_high": draw[1]}), rows.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            kept = {c: batch.column(c) for c in columns}
            forms = np.array(batch.column("form").to_pylist(), object)
            made = _rearrange(batch.column(text_col), forms, (batch.column("_low").to_numpy(), batch.column("_high").to_numpy()))
            yield pa.record_batch(kept | {name: made.get(name, batch.column("form")) for name in added})

    return drawn.mapInArrow(work, StructType([*rows.schema, *(StructField(name, kind) for name, kind in added.items())]))


def restore(docs: DataFrame, into: str = "restored", text_col: str = "infilled", form_col: str = "form") -> DataFrame:
    """Add the original text of rearranged ones as column `into`; all rows and other columns stay. Null texts give empty ones."""
    rows = docs.drop(into)
    columns = rows.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            forms = np.array(batch.column(form_col).to_pylist(), object)
            yield pa.record_batch({c: batch.column(c) for c in columns} | {into: _put_back(batch.column(text_col), forms)})

    return rows.mapInArrow(work, StructType([*rows.schema, StructField(into, StringType())]))


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange all documents and rebuild them: form, lengths, and digests of both texts."""
    made = infill(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
    return restore(made).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("infilled", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
