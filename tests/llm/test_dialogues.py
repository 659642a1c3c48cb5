"""Repairs of conversations against all possible ones."""

import re
from collections import defaultdict
from itertools import product

import pytest

from shoplake.llm.dialogues import plan_repairs, repair_conversations


def repairs(signature, inserts=2):
    """Every way to edit the turns of a signature: cost, audit, roles that result."""
    if inserts:
        for role in "ua":
            for cost, audit, roles in repairs(signature, inserts - 1):
                yield cost + 5, "I" + audit, role + roles
    if not signature:
        yield 0, "", ""
        return
    letter, extra = signature[0], 5 * signature[0].isupper()
    for cost, audit, roles in repairs(signature[1:], inserts):
        yield cost + 2, "D" + audit, roles
        if letter != "-":
            yield cost + extra, "K" + audit, letter.lower() + roles
            for role in "ua":
                yield cost + extra + 1, "R" + audit, role + roles


def cheapest(signature):
    return min((cost, audit) for cost, audit, roles in repairs(signature) if re.fullmatch("(s?(ua)+)?", roles))


def test_cheapest_repairs():
    signatures = ["".join(s) for n, letters in enumerate(["", "suaoSUAO-", "suaoSUA-", "suaUA-", "suU-", "ua"]) for s in product(letters, repeat=n)]
    signatures.sort(key=lambda s: s[::-1])
    assert [(s, c, a) for s, c, a, _ in plan_repairs(iter(signatures))] == [(s, *cheapest(s)) for s in signatures]


def test_long_signature():
    (_, cost, audit, turns), = plan_repairs(iter(["s" + "ua" * 100_000 + "u"]))
    assert cost == 2 and audit.count("D") == 1 and len(turns) == 200_001


# Made-up turns: gaps, repeated rows, unknown roles, a null in every column, wide spaces, a conversation that is all faults.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"), (1, 5, "user", "And then"),
    (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (2, None, "assistant", "So."), (2, 4, "assistant", "\t "), (2, 6, "narrator", "Later."),
    (3, 0, None, None), (3, 1, "user", ""), (4, 0, "user", " "), (None, 0, "user", "No number."), (None, 1, None, "x."), (5, 7, "assistant", "Ça va?"), (5, 8, "", "e."),
]


@pytest.fixture()
def turns(spark):
    return lambda rows: spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, place int, digest string")


def test_conversations(turns):
    report, repaired = repair_conversations(turns(TURNS))
    told = {r.conv_id: r for r in report.collect()}
    texts = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        texts[r.conv_id].append((r.role, r.text))
    assert set(told) == {r[0] for r in TURNS}
    for conv, row in told.items():
        rows = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        seen, letters, faults = set(), "", []
        for _, _, role, text in rows:
            said = (text or " ").strip(" \t\n\r\x0b\x0c")
            initial = (role or " ")[:1] if (role or " ")[:1] in tuple("sua") else "o"
            faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
            seen.add((role, text))
            letters += {"": initial, "truncated": initial.upper()}.get(faults[-1], "-")
        numbers = [t[1] for t in rows if t[1] is not None]
        assert row.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert (row.cost, row.audit) == cheapest(letters)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in texts[conv]))
        left, kept = iter(rows), []
        for edit in row.audit:
            text = "" if edit == "I" else next(left)[3]
            kept += [text] if edit != "D" else []
        assert [text for _, text in texts[conv]] == kept
    assert told[1].illegal == 0 and told[2].illegal == 2 and told[5].illegal == 1


def test_no_conversations(turns):
    assert [df.count() for df in repair_conversations(turns([]))] == [0, 0]
