"""Removing long passages that occur more than once, to the byte.

All suffixes of a corpus are too many to sort. What matters is only which
stretches of `LENGTH` bytes are equal, so suffixes are named instead of ranked:
8-byte strings are the first buckets, and a bucket is refined by the name of
the bucket some bytes further on. Each refinement uses the names of the last
one, so five of them name all strings of 256 bytes and one more those of 400.
Equal names mean equal strings in every task.

Neighbouring windows mostly share their fate. They are therefore compared in
groups: first all windows with the same anchor, the place inside them with the
smallest name; then, where some agree and others do not, blocks of 16 windows;
last, single windows. Only names are shuffled, and few of them.

Passages that are too short to be removed are still worth knowing. Texts are
also marked by names of strings of `MARK` words, the smallest name in every
`PASSAGE` words, so that two texts with such a passage in common share a mark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.config import materialize
from shoplake.llm.batches import slices

LENGTH = 400
CORE = 128  # bytes of an anchor's own string
BLOCK = 16
PART = 1 << 22  # windows of a text that are worked on at a time
MARK = 32  # words of a mark
PASSAGE = 50  # words in a row that hold a mark for certain


def _refine(names: np.ndarray, later: int) -> np.ndarray:
    """Name each string by its bucket and the bucket `later` bytes on."""
    mixed = names[: len(names) - later] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += names[later:]
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def names(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the strings of CORE and of LENGTH bytes at every place where one starts."""
    found = text.astype(np.uint64)
    for width in (1, 2, 4):  # 8-byte strings name themselves
        found = found[:-width] | found[width:] << np.uint64(8 * width)
    for width in (8, 16, 32, 64):
        found = _refine(found, width)
    return found, _refine(_refine(found, CORE), LENGTH - 2 * CORE)


def _together(*parts: np.ndarray) -> np.ndarray:
    """One name for several names or numbers."""
    total = parts[0].astype(np.uint64)
    for part in parts[1:]:
        total = _refine(np.stack([total, part.astype(np.uint64)], axis=1).ravel(), 1)[::2]
    return total


def _least(names: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` names in a row."""
    windows, done = len(names) - width + 1, 1
    while 2 * done <= width:
        names = np.minimum(names[:-done], names[done:])
        done *= 2
    return np.minimum(names[:windows], names[width - done :][:windows])


def _anchors(core: np.ndarray) -> np.ndarray:
    """For each window the place of its smallest core name, the first of equal ones."""
    spot = np.uint64((1 << 23) - 1)
    least = _least(core & ~spot | np.arange(len(core), dtype=np.uint64), LENGTH - CORE + 1)
    return (least & spot).astype(np.int64)


_SPACE = re.compile(rb"\s")


def _words(text: bytes) -> np.ndarray:
    """A name for each word of a text, words being parted by ASCII white space."""
    found, begin = [np.zeros(0, np.uint64)], 0
    while begin < len(text):
        space = _SPACE.search(text, begin + PART)
        end = space.start() if space else len(text)
        part = np.frombuffer(text, np.uint8, end - begin, begin)
        place = np.flatnonzero((part != 32) & ((part < 9) | (part > 13)))
        if len(place):
            first = np.flatnonzero(np.diff(place, prepend=-2) > 1)
            sizes = np.diff(first, append=len(place))
            powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
            within = np.arange(len(place)) - np.repeat(first, sizes)
            found.append(np.add.reduceat((part[place] + np.uint64(1)) * powers[within], first))
        begin = end
    return np.concatenate(found)


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different marks of each text."""
    for batch in slices(batches):
        marks, ids, sums = [np.zeros(0, np.uint64)], [], []
        for doc in batch.to_pylist():
            found = _words(doc["text"])
            if len(found) < PASSAGE:
                continue
            for width in (1, 2, 4, 8, 16):
                found = _refine(found, width)
            marks.append(np.unique(_least(found, PASSAGE - MARK + 1)))
            ids += [doc["id"]] * len(marks[-1])
            sums += [doc["sum"]] * len(marks[-1])
        yield pa.record_batch({"mark": np.concatenate(marks).view(np.int64), "id": pa.array(ids, pa.int64()), "sum": pa.array(sums, pa.int64())})


_ROW = "core long, whole long, id long, sum long, start long, windows long, anchor long"


def _rows(core, whole, doc, start, windows, anchor) -> pa.RecordBatch:
    n = len(start)
    return pa.record_batch({
        "core": core.view(np.int64), "whole": whole.view(np.int64), "id": pa.array([doc["id"]] * n, pa.int64()), "sum": np.full(n, doc["sum"]),
        "start": start, "windows": windows, "anchor": anchor,
    })


def _by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of neighbouring windows with one anchor: name of the anchor's core, and of all that the windows cover."""
    for batch in slices(batches):
        out = []
        for doc in batch.to_pylist():
            text = np.frombuffer(doc["text"], np.uint8)
            for begin in range(0, len(text) - LENGTH + 1, PART):
                core, full = names(text[begin : begin + PART + LENGTH - 1])
                anchor = _anchors(core)
                first = np.flatnonzero(np.diff(anchor, prepend=-1))
                last = np.append(first[1:], len(anchor)) - 1
                anchor = anchor[first]
                whole = _together(full[first], full[last], last - first, anchor - first)
                out.append(_rows(core[anchor], whole, doc, first + begin, last - first + 1, anchor + begin))
        if out:
            yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]


def _in_blocks(size: int):
    """Cut groups of windows into blocks of `size`, aligned by their distance to the anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for doc in batch.to_pylist():
                groups = np.array([(g["start"], g["windows"], g["anchor"]) for g in doc["groups"]], np.int64)
                text = np.frombuffer(doc["text"], np.uint8)
                for part in np.unique(groups[:, 0] // PART):
                    start, count, anchor = groups[groups[:, 0] // PART == part].T
                    begin = int(start.min())
                    core, full = names(text[begin : int((start + count).max()) + LENGTH - 1])
                    place = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                    group, anchors = np.repeat(np.arange(len(start)), count), np.repeat(anchor, count)
                    block = (anchors - place) // size
                    first = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
                    last = np.append(first[1:], len(place)) - 1
                    x, y, block, anchors = place[first] - begin, place[last] - begin, block[first], anchors[first]
                    # What every window of the block covers: from its last possible start to its first possible end.
                    inner = anchors - begin - block * size
                    shared = _together(core[inner], core[inner - size + 1 + LENGTH - CORE], block)
                    whole = _together(full[x], full[y], y - x, anchors - begin - x)
                    out.append(_rows(shared, whole, doc, x + begin, y - x + 1, anchors))
            if out:
                yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]

    return cut


def _compare(groups: DataFrame) -> DataFrame:
    """Groups of windows that are repeated as a whole (`repeated`), or share their core with a different one (`open`).

    Of equal groups one stays open for all: what it shares with different ones
    holds for each, and each is repeated anyway. Equal groups are counted
    before they are shuffled, so a passage with many copies is no hot key.
    """
    place = F.xxhash64("id", "sum", "start")
    kinds = groups.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("one"))
    # A passage with very many surroundings is counted in parts, and its rows of the join can be split.
    shared = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    kinds = kinds.join(shared, "core", "left").where("copies > 1 or kinds is not null")
    found = groups.join(kinds, ["core", "whole"])
    found = found.withColumn("repeated", F.col("copies") > 1).withColumn("open", F.col("kinds").isNotNull() & (F.col("one") == place))
    return found.where("repeated or open").select("id", "sum", "start", "windows", "anchor", "repeated", "open")


def _shared_marks(texts: DataFrame) -> DataFrame:
    """How many marks each text has in common with others; texts without any are left out."""
    marks = materialize(texts.mapInArrow(_marks, "mark long, id long, sum long"), "passage_marks")
    common = marks.groupBy("mark").agg(F.count("*").alias("texts")).where("texts > 1")
    return marks.join(common, "mark").groupBy("id", "sum").agg(F.count_distinct("mark").alias("n_shared"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a string of 400 bytes that also starts anywhere else in the table.

    One row per input row: the id, n_bytes, n_removed, n_spans (unbroken runs
    of removed bytes), `kept`, the remaining bytes, which may end inside a
    character, and n_shared, the marks in common with other rows: over 0 if any
    50 words in a row also stand in another text, 0 if no 32 do. Strings never cross documents, may overlap, and are judged on
    the input. A null text is empty; rows that repeat an id are documents of
    their own, so their texts repeat each other; other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("sum"), text.cast("binary").alias("text"))
    found = materialize(_compare(materialize(texts.mapInArrow(_by_anchor, _ROW), "window_groups")), "repeats")
    repeats = [found.where("repeated")]
    for size in (BLOCK, 1):
        wanted = found.where("open").groupBy("id", "sum").agg(F.collect_set(F.struct("start", "windows", "anchor")).alias("groups"))
        cut = _with_texts(texts, wanted).mapInArrow(_in_blocks(size), _ROW)
        found = materialize(_compare(materialize(cut, "window_groups")), "repeats")
        repeats.append(found.where("repeated"))
    spans = repeats[0].unionByName(repeats[1]).unionByName(repeats[2]).select("id", "sum", F.struct("start", "windows").alias("group"))
    spans = spans.unionByName(_shared_marks(texts), allowMissingColumns=True)
    spans = spans.groupBy("id", "sum").agg(F.collect_set("group").alias("groups"), F.max("n_shared").alias("n_shared"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for doc in batch.to_pylist():
                text, runs = doc["text"], []
                for start, windows in sorted((g["start"], g["windows"]) for g in doc["groups"] or ()):
                    end = start + windows - 1 + LENGTH
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([start, end])
                borders = [0, *(x for run in runs for x in run), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2]))
                out.append({"id": doc["id"], "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(runs), "kept": kept, "n_shared": doc["n_shared"] or 0})
            yield pa.RecordBatch.from_pylist(out, schema=_RESULT)

    result = _with_texts(texts, spans, "left").mapInArrow(cut_out, "id long, n_bytes long, n_removed long, n_spans long, kept binary, n_shared long")
    return result.withColumnRenamed("id", id_col)


_RESULT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("n_shared", pa.int64())])


def _with_texts(texts: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    groups = groups.withColumnsRenamed({"id": "_id", "sum": "_sum"})
    return texts.join(groups, (F.col("sum") == F.col("_sum")) & F.col("id").eqNullSafe(F.col("_id")), how).drop("_id", "_sum")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, a checksum of what is left, and whether it shares shorter passages."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_shared")
