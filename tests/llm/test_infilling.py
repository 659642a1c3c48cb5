"""Rearranged texts against a plain version of the same rule, and the way back."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from shoplake.llm import infilling
from shoplake.llm.infilling import infill, restore

# Invented texts: no text, marks inside, no line end, only line ends, wide characters, repeats, a shared and a missing id.
ROWS = [
    (1, None), (2, ""), (3, "one\ntwo\nthree"), (4, "a\n\n\nb\n"), (5, "\n"), (6, "has <S> inside\nmore"), (7, "ñandú\n日本語\n😀 x\n<"), (8, "S>\n<P\n>M"),
    (9, "long line " * 300 + "\n" + "x\n" * 500), (3, "one\ntwo\nthree"), (3, "other\ntext\n"), (None, "no id\nhere\n"), *((i, f"l{i}\nm\n" * i) for i in range(20, 60)),
]


def plainly(doc_id, text, share, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= share:
        return text, "plain", len(lines), None, None
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    spm = h[3] % 100 < suffix_first
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return out, "spm" if spm else "psm", len(lines), len(prefix), len(middle)


def test_blocks_of_a_long_text(monkeypatch):
    texts, forms = pa.array([t for _, t in ROWS]), np.array([plainly(i, t, 100, 50)[1] for i, t in ROWS], object)
    draws = np.arange(len(ROWS)) * 7, np.arange(len(ROWS)) * 3
    whole = infilling._rearrange(texts, forms, draws)["infilled"]
    monkeypatch.setattr(infilling, "BLOCK", 5)
    assert infilling._rearrange(texts, forms, draws)["infilled"].equals(whole)
    assert infilling._put_back(whole, forms).to_pylist() == [t or "" for _, t in ROWS]


@pytest.mark.parametrize("share, suffix_first", [(100, 50), (40, 0)])
def test_infilling(documents, share, suffix_first):
    docs = documents(ROWS).withColumnRenamed("copy", "form")
    made = restore(infill(docs, share=share, suffix_first=suffix_first)).collect()
    got = [(r.doc_id, r.text, r.infilled, r.form, r.n_lines, r.prefix_chars, r.middle_chars) for r in made]
    want = [(i, t, *plainly(i, t, share, suffix_first)) for i, t in ROWS]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(r.restored == (r.text or "") for r in made)
    assert {r.form for r in made} == ({"plain", "spm", "psm"} if suffix_first else {"plain", "psm"})


def test_nothing_to_infill(documents):
    assert restore(infill(documents([]))).count() == 0
    assert [r.restored for r in restore(infill(documents([(1, None), (2, "")]))).collect()] == ["", ""]
