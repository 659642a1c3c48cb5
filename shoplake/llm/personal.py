"""Finding and masking personal data in texts.

One pass of an Aho-Corasick automaton finds the places where personal data
could be: at-signs, plus signs, digits, addresses' schemes and words that
announce an account. From each such anchor a small parser looks at the
neighbouring characters only, finds where the address or number begins and
ends, and checks it. Ordinary text between anchors is read once and no further.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.llm.batches import slices

# The first four have a form of their own and are always reported. The others need their scheme or word before them.
KINDS = ("email", "ip", "card", "phone", "login", "account")
BASE = 4

# Words that announce an account or identity number, in lower case.
CUES = ("iban", "account", "acct", "konto", "cuenta", "compte", "ssn")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
FOUR_PARTS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_AT_HOST = re.compile(r"://[^\s/@:]++:[^\s/@]++@[A-Za-z0-9.-]++")
NUMBERED = re.compile(r"(?:[ .:#=-]|no\b|nr\b|number\b){0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){7,16})(?![A-Za-z0-9])")

Span = tuple[int, int, int]  # start, number of the kind from 1, end


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """The check digit that payment cards carry."""
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """The check digits that international account numbers carry."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def email(text: str, at: int, done: int) -> tuple[int, int] | None:
    """An address around the at-sign, beginning no earlier than `done`."""
    domain = DOMAIN.match(text, at)
    start = at
    while domain and start > done and text[start - 1] in LOCAL:
        start -= 1
    return (start, domain.end()) if start < at else None


def account(text: str, end: int) -> tuple[int, int] | None:
    """The number that a word ending before `end` announces: an IBAN with right check digits, or 8 to 17 digits."""
    found = NUMBERED.match(text, end)
    if not found:
        return None
    number = found[1].replace(" ", "")
    return found.span(1) if number[0] <= "9" or passes_mod_97(number) else None


@cache
def _anchors():
    import ahocorasick

    words = ahocorasick.Automaton()
    for kind, signs in {"email": "@", "phone": "+", "number": "0123456789", "login": ["://"]}.items():
        for sign in signs:
            words.add_word(sign, kind)
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            words.add_word(form, "account")
    words.make_automaton()
    return words


def personal_spans(text: str) -> list[Span]:
    """All personal data of a text in order, as (start, kind, end) in code points, end exclusive.

    Matches of one kind do not overlap. A match that fails its check is
    passed over whole: no part of it is tried again.
    """
    found: list[Span] = []
    after_email = after_card = after_ip = 0
    for last, kind in _anchors().iter(text):
        if kind == "number":
            if last >= after_card and (run := SPACED_DIGITS.match(text, last)):
                after_card = run.end()
                if after_card - last >= 12 and 12 <= len(digits := _digits(run[0])) <= 19 and passes_luhn(digits):
                    found.append((last, 3, after_card))
            if last >= after_ip and not (last and "0" <= text[last - 1] <= "9") and (parts := FOUR_PARTS.match(text, last)):
                after_ip = parts.end()
                if all(len(p := part.lstrip("0")) < 3 or len(p) == 3 and p <= "255" for part in parts.groups()):
                    found.append((last, 2, after_ip))
        elif kind == "email":
            if span := email(text, last, after_email):
                after_email = span[1]
                found.append((span[0], 1, span[1]))
        elif kind == "phone":
            if (run := DIALLED.match(text, last)) and 9 <= len(_digits(run[0])) <= 15:
                found.append((last, 4, run.end()))
        elif kind == "login":
            if run := USER_AT_HOST.match(text, last - 2):
                found.append((last + 1, 5, run.end()))
        elif span := account(text, last + 1):
            found.append((span[0], 6, span[1]))
    return sorted(set(found))


def mask(text: str, spans: list[Span]) -> str:
    """The text with the name of its kind in brackets for each span; of overlapping ones the first names them all."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind - 1]}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _lists(spans: list[list[Span]]) -> pa.Array:
    flat = np.array([s for row in spans for s in row], np.int32).reshape(-1, 3)
    ends = np.cumsum([0, *map(len, spans)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "kind", "end"]))


def find_personal(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and `spans`, an array of (start, kind, end) in code points, end exclusive.

    Kinds are numbered from 1 as in KINDS. A null or empty text has no spans;
    null ids and repeated rows stay; other columns are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({"id": batch.column("id"), "spans": _lists([personal_spans(t or "") for t in batch.column("text").to_pylist()])})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(scan, f"id {dict(rows.dtypes)['id']}, spans array<struct<start:int,kind:int,end:int>>")
    return found.withColumnRenamed("id", id_col)


def mask_personal(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Put the kind in brackets in place of all personal data. All rows and columns stay; a null text stays null."""

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(lambda t: mask(t, personal_spans(t)), na_action="ignore")

    return docs.withColumn(text_col, masked(text_col))


def _written(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: how much of each kind that has a form of its own, and where all of it is."""
    found = find_personal(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    of_kind = lambda k: F.filter("spans", lambda s: s["kind"] == k)  # a second argument of the inner one would be the position
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS[:BASE], 1)]
    base = F.filter("spans", lambda s: s["kind"] <= BASE)
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
