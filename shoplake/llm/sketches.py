"""Document fingerprints as threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed share of the hash range. Its
size follows the text, so a short text can be found inside a long one, and the
sketch of several texts together is the union of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from shoplake.llm.batches import slices
from shoplake.llm.shingles import shingle_hashes


def _below(hashes: np.ndarray, share: float) -> np.ndarray:
    kept = hashes[hashes < np.uint64(share * 2.0**64)]
    return kept if len(kept) else hashes[:1]


def sketch(text: str, share: float = 0.25, shingle: int = 5) -> np.ndarray:
    """Distinct shingle hashes below `share` of the range, ascending; if there is none, the smallest.

    The exception keeps short texts comparable and survives merging: `merge`
    drops it as soon as a hash below the threshold is there.
    """
    parts = [np.sort(_below(np.sort(h), share)) for h in shingle_hashes(text, shingle)]
    return _below(np.unique(np.concatenate(parts)), share) if parts else np.zeros(0, np.uint64)


def merge(a: np.ndarray, b: np.ndarray, share: float = 0.25) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return _below(np.union1d(a, b), share)


def likeness(a: str, b: str, share: float = 0.25, shingle: int = 5) -> float:
    """Share of the smaller text's sketch that the larger one's holds, from 0 to 1.

    A short text may have no hash below the threshold. It is then compared on
    all its shingles, so that an excerpt is found in its text however short it
    is. Two texts without words are alike, one without is like no other.
    """
    return _alike((a, sketch(a, share, shingle)), (b, sketch(b, share, shingle)), share, shingle)


def _alike(a: tuple[str, np.ndarray], b: tuple[str, np.ndarray], share: float, shingle: int) -> float:
    (small_text, small), (large_text, large) = sorted((a, b), key=lambda side: len(side[1]))
    if not len(small):
        return float(not len(large))
    if max(small[0], large[0]) < np.uint64(share * 2.0**64):
        return len(np.intersect1d(small, large, assume_unique=True)) / len(small)
    every = lambda text: np.unique(np.concatenate(list(shingle_hashes(text, shingle))))
    few, others = sorted((every(small_text), every(large_text)), key=len)
    return len(np.intersect1d(few, others, assume_unique=True)) / len(few)


def with_sketches(
    rows: DataFrame, texts: dict[str, str], pairs: dict[str, tuple[str, str]] | None = None, share: float = 0.25, shingle: int = 5
) -> DataFrame:
    """Replace text columns by their sketches (arrays of hashes as signed longs): `texts` maps column to new name.

    `pairs` adds the likeness of two of these texts: it maps the new column to
    the two text columns. All other columns stay; one with a new name is
    replaced. A null text is empty, and a text without words has an empty
    sketch.
    """
    pairs = pairs or {}
    kept = [c for c in rows.columns if c not in {*texts, *texts.values(), *pairs}]
    schema = rows.select(kept).schema
    for name in texts.values():
        schema = schema.add(name, ArrayType(LongType()))
    for name in pairs:
        schema = schema.add(name, DoubleType())
    first = next(iter(texts))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, first):
            columns = {c: batch.column(c) for c in kept}
            sketched = {c: [(t or "", sketch(t or "", share, shingle)) for t in batch.column(c).to_pylist()] for c in texts}
            for column, name in texts.items():
                parts = [hashes for _, hashes in sketched[column]]
                ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
                columns[name] = pa.ListArray.from_arrays(ends, np.concatenate(parts).astype(np.uint64).view(np.int64))
            for name, (one, other) in pairs.items():
                columns[name] = pa.array([_alike(a, b, share, shingle) for a, b in zip(sketched[one], sketched[other])], pa.float64())
            yield pa.record_batch(columns)

    return rows.select(*kept, *texts).mapInArrow(compute, schema)


def as_text(sketched: Column) -> Column:
    """A sketch as one string: hashes in hexadecimal."""
    return F.array_join(F.transform(sketched, F.hex), ",")
