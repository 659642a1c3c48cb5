"""A quality classifier trained without labelled documents.

Simple labellers vote good, bad or nothing on each document. They overlap and
err; expectation-maximisation estimates how far each can be trusted from how
they agree over the whole corpus. The posterior labels then train a linear
scorer on hashed features, which also judges texts that no labeller is sure of.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.config import materialize
from shoplake.llm.batches import slices

SAMPLE = 6_000  # documents that the scorer is trained on, chosen by hash
WIDTH = 1 << 16  # hashed features
BLOCK = 1 << 20  # bytes of a text measured at a time

# Votes: below the first bound good (1), above the second bad (0), between them none (-1).
LABELLERS = {
    "symbols": (0.06, 0.15),  # share of characters that are neither letters, digits, space nor . , ' - "
    "capitals": (0.15, 0.5),  # share of words in upper case
    "repeated words": (0.35, 0.75),  # share of pairs of adjacent words seen before
    "top word": (0.12, 0.3),  # share of the commonest word
    "loose marks": (0.02, 0.08),  # words without a letter or digit
    "marked words": (0.1, 0.3),  # share of words with a symbol inside or attached
    "echoes": (0.03, 0.15),  # share of words that repeat the one before
}
SHORT = 20  # words under which the labellers on repetition and shares do not vote
SHORT_CHARS = 160  # characters that tell as much as SHORT words, however few words they form


def measures(text: str) -> np.ndarray:
    """The labellers' figures for a text, in their order, and its number of words; long texts are averaged over blocks."""
    total, weight = np.zeros(len(LABELLERS)), 0
    for start in range(0, len(text), BLOCK):
        part = text[start : start + BLOCK]
        words = part.split()
        if not words:
            continue
        raw = np.frombuffer(part.encode(), np.uint8)
        kinds = np.bincount(_KIND[raw], minlength=5)
        upper = sum(map(str.isupper, words)) / len(words)
        known: dict[str, int] = {}
        ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
        pairs = ids[:-1] * len(words) + ids[1:]
        bare = sum(not any(map(str.isalnum, w)) for w in words if len(w) < 4)
        marked = sum(not w.strip(".,'-\"").isalnum() for w in words)
        figures = [
            kinds[4] / len(raw), upper, 1 - len(np.unique(pairs)) / max(1, len(pairs)),
            np.bincount(ids).max() / len(words), bare / len(words), marked / len(words), (ids[1:] == ids[:-1]).mean() if len(ids) > 1 else 0.0,
        ]
        total += np.array(figures) * len(words)
        weight += len(words)
    return np.append(total / max(1, weight), weight)


def _byte_kinds() -> np.ndarray:
    """0 space, 1 letter or part of one, 2 digit, 3 common mark, 4 symbol."""
    kinds = np.full(256, 4)
    kinds[128:] = 1
    for kind, chars in enumerate((" \t\n\r\x0b\x0c", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,'-\"")):
        kinds[list(chars.encode())] = kind
    return kinds


_KIND = _byte_kinds()


def votes(figures: np.ndarray) -> np.ndarray:
    """Votes of all labellers on each row of `measures`."""
    low, high = np.array(list(LABELLERS.values())).T
    cast = np.where(figures[:, :-1] <= low, 1, np.where(figures[:, :-1] > high, 0, -1))
    cast[figures[:, -1] < SHORT] = -1
    return cast


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200, trust: float = 0.999) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns and how many documents cast them.

    Returns the posterior of "good" for each pattern and each labeller's
    accuracies (share of good documents it calls good, of bad ones bad, where
    it votes). Each labeller knows one kind of fault: it finds most bad
    documents good, but seldom a good one bad. The second is a prior, `trust`,
    that weighs as much as all documents; without it labellers of different
    faults would outvote each other.
    """
    if not len(counts):
        return np.zeros(0), np.ones((len(LABELLERS), 2))
    cast = patterns >= 0
    good = np.where((patterns == 0).any(1), 0.1, 0.9)
    for _ in range(rounds):
        w1, w0 = good * counts, (1 - good) * counts
        right1 = (w1 @ (patterns == 1) + trust * counts.sum()) / (w1 @ cast + counts.sum())
        right0 = (w0 @ (patterns == 0) + 5) / (w0 @ cast + 10)
        prior = (w1.sum() + 1) / (counts.sum() + 2)
        odds = np.log(prior / (1 - prior)) + (patterns == 1) @ np.log(right1 / (1 - right0)) + (patterns == 0) @ np.log((1 - right1) / right0)
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good, np.stack([right1, right0], axis=1)


def features(text: str, figures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and their weights: byte trigrams, by share, and each measure's step on a scale of ten."""
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    grams = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761) >> np.uint32(16)
    high = np.array([bounds[1] for bounds in LABELLERS.values()])
    steps = np.minimum(9, figures[:-1] / high * 5).astype(int)
    marks = [zlib.crc32(f"{name}:{step}".encode()) % WIDTH for name, step in zip(LABELLERS, steps)]
    counted, n = np.unique(grams, return_counts=True) if len(grams) < WIDTH else (np.arange(WIDTH), np.bincount(grams, minlength=WIDTH))
    return np.append(counted, marks), np.append(n / max(1, np.sqrt((n.astype(float) ** 2).sum())), np.full(len(marks), 0.5))


def train(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, epochs: int = 30, rate: float = 4.0) -> np.ndarray:
    """Logistic regression by gradient steps; both classes weigh the same. The last weight is the constant."""
    place = np.concatenate([f for f, _ in rows])
    value = np.concatenate([v for _, v in rows]).astype(np.float32)
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(f) for f, _ in rows])
    balance = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    weights, constant = np.zeros(WIDTH), 0.0
    for _ in range(epochs):
        said = 1 / (1 + np.exp(-(np.bincount(row, value * weights[place], len(rows)) + constant)))
        gap = balance * (good - said)
        weights += rate * np.bincount(place, value * gap[row], WIDTH) - 1e-4 * weights
        constant += rate * gap.sum() / 4
    return np.append(weights, constant)


def excerpt(text: str) -> str:
    """The first words of a text, 3 to SHORT - 1 of them by its length."""
    rest = text.split(None, 3 + len(text) % (SHORT - 3))[-1]
    return text[: len(text) - len(rest)].rstrip()


def drawn(share: float, *columns: str) -> Column:
    """True for about this share of all rows, chosen by hash; shares far below one in a trillion still draw rows."""
    return F.xxhash64(*columns).bitwiseAND((1 << 62) - 1) < F.lit(int(min(1.0, share) * (1 << 62)))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add `quality` (probability that the text is good) to the rows of `docs`; an existing column of that name is replaced.

    Votes are counted over all documents. The scorer is trained on at most
    SAMPLE of them and applied to all, whole texts each. Texts of fewer than
    SHORT words have a scorer of their own, trained on the first words of the
    same documents. The less such a text holds, in words and in characters, the
    more the share of good documents in the corpus counts instead; an empty
    text has just that. Null counts as empty. Rows and other columns stay as they are.
    A table with long texts always gives training rows; RuntimeError if it does not.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            figures = np.array([measures(t) for t in batch.column("text").to_pylist()])
            cast = votes(figures)
            yield pa.record_batch({"pattern": (cast + 1) @ 3 ** np.arange(cast.shape[1]), "long": figures[:, -1] >= SHORT})

    cast = texts.select("text").mapInArrow(vote, "pattern long, long boolean").groupBy("pattern")
    counted = cast.agg(F.count("*").alias("count"), F.count_if("long").alias("long")).collect()  # at most 3^7 rows
    codes = np.array([r["pattern"] for r in counted], np.int64).reshape(-1, 1)
    counts = np.array([r["count"] for r in counted], float)
    good, _ = estimate(codes // 3 ** np.arange(len(LABELLERS)) % 3 - 1, counts)
    posterior = dict(zip(codes[:, 0].tolist(), good.tolist()))
    usual = float(good @ counts / max(1.0, counts.sum())) if len(counts) else 1.0

    trainable = sum(r["long"] for r in counted)
    chosen = texts.where(drawn(SAMPLE / max(1, trainable), "id", "text"))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            figures = np.array([measures(t) for t in batch.column("text").to_pylist()])
            codes = (votes(figures) + 1) @ 3 ** np.arange(len(LABELLERS))
            long = [i for i, n in enumerate(figures[:, -1]) if n >= SHORT]
            texts = batch.column("text").take(pa.array(long, pa.int64())).to_pylist()
            rows = [features(t, f) for t, f in zip(texts, figures[long])]
            first = [features(t, measures(t)) for t in map(excerpt, texts)]
            yield pa.record_batch({
                "good": pa.array([posterior.get(c, usual) for c in codes[long].tolist()], pa.float64()),
                **{name: pa.array([x.astype(kind).tobytes() for x in column], pa.binary()) for name, kind, column in (
                    ("places", np.uint16, (f for f, _ in rows)), ("values", np.float16, (v for _, v in rows)),
                    ("first_places", np.uint16, (f for f, _ in first)), ("first_values", np.float16, (v for _, v in first)),
                )},
            })

    sample = chosen.select("text").mapInArrow(prepare, "good double, places binary, values binary, first_places binary, first_values binary").toArrow()
    if trainable and not sample.num_rows:
        raise RuntimeError(f"no training rows among {trainable} long texts")
    prior = float(np.log(np.clip(usual, 1e-3, 1 - 1e-3) / (1 - np.clip(usual, 1e-3, 1 - 1e-3))))

    def fit(places: str, values: str, otherwise: float, epochs: int) -> np.ndarray:
        rows = [(np.frombuffer(p.as_py(), np.uint16), np.frombuffer(v.as_py(), np.float16)) for p, v in zip(sample[places], sample[values])]
        return train(rows, sample["good"].to_numpy(), epochs) if rows else np.append(np.zeros(WIDTH), otherwise)

    # Few words differ less clearly, so that their scorer needs more steps.
    weights, short_weights = fit("places", "values", 30.0, 30), fit("first_places", "first_values", prior, 300)

    @F.pandas_udf("double")
    def quality(texts):
        out = []
        for text in texts:
            figures = measures(text)
            place, value = features(text, figures)
            own = short_weights if figures[-1] < SHORT else weights
            told = min(1.0, max(figures[-1] / SHORT, len(text) / SHORT_CHARS)) if text.strip() else 0.0
            out.append(1 / (1 + np.exp(-(told * (own[place] @ value + own[-1]) + (1 - told) * prior))))
        return type(texts)(out, dtype=float)

    return docs.drop("quality").withColumn("quality", quality(F.coalesce(F.col(text_col), F.lit(""))))


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Drop documents that score below `least`; all columns stay as they were."""
    return score_quality(docs).where(F.col("quality") >= least).select(docs.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is kept."""
    scored = score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("keep"))
