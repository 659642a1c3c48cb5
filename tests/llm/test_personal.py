"""Personal data found from anchors against plain searches with whole patterns."""

import hashlib
import re

import pytest
from hypothesis import given, settings, strategies as st

from shoplake.llm.personal import BASE, KINDS, document_personal_data, find_personal, mask_personal, personal_spans

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return (True, all(int(p) <= 255 for p in text.split(".")) if kind == 1 else None, 12 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15)[kind]


def searched(text):
    return sorted((m.start(), k + 1, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m[0]))


# All numbers and addresses in these tests are made up.
@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(["a", "Z9", "@", ".", "..", "-", " ", "+", "(", ")", "1", "25", "256", "0007", "é", "%", "b.c", "4111 1111-1111 1111", "10.0.0.", "+49 30 1234", "\n"]), max_size=25).map("".join))
def test_same_as_whole_patterns(text):
    assert [s for s in personal_spans(text) if s[1] <= BASE] == searched(text)


@pytest.mark.parametrize("text, kind, part", [
    ("ftp://ann:pw1@host.example/x", "login", "ann:pw1@host.example"),
    ("IBAN: DE89 3704 0044 0532 0130 00.", "account", "DE89 3704 0044 0532 0130 00"),
    ("IBAN: DE88 3704 0044 0532 0130 00.", "account", None),
    ("account number 12345678 is", "account", "12345678"),
    ("account of 12 years", "account", None),
    ("see https://example.org/a@b", "login", None),
])
def test_announced_data(text, kind, part):
    assert [text[s:e] for s, k, e in personal_spans(text) if KINDS[k - 1] == kind] == ([part] if part else [])


def test_rows(documents):
    long = "x " * 200_000 + "joe@mail.example 1 " + "7" * 50_000 + "@" * 1000
    rows = [(1, None), (2, ""), (3, "no data"), (4, "é joe@mail.example"), (4, "é joe@mail.example"), (None, "call +1 (555) 010-9999 or joe@mail.example"), (5, long)]
    got = sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in find_personal(documents(rows)).collect()), key=str)
    assert got == sorted(((i, searched(t or "")) for i, t in rows), key=str)
    masked = {r.doc_id: r.text for r in mask_personal(documents(rows)).collect()}
    assert masked[1] is None and masked[4] == "é [email]" and masked[None] == "call [phone] or [email]"
    assert find_personal(documents([])).count() == 0


def test_document_report_counts_each_kind(documents, scratch):
    text = "joe@mail.example, ann@mail.example, 10.0.0.1, 4111 1111-1111 1111; call +49 30 1234567 or +49 30 7654321 or +49 30 1111111"
    documents([(1, text), (2, None), (3, "10.0.0.1")]).write.parquet(f"{scratch}/documents.parquet")
    rows = document_personal_data(documents([]).sparkSession, scratch).orderBy("doc_id").collect()
    assert [tuple(r)[:5] for r in rows] == [(1, 2, 1, 1, 3), (2, 0, 0, 0, 0), (3, 0, 1, 0, 0)]
    for row, t in zip(rows, (text, "", "10.0.0.1")):
        written = ",".join(f"{KINDS[k - 1]}:{start}:{end}" for start, k, end in searched(t))
        assert row.spans == written and row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
