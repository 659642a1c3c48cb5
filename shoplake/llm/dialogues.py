"""Repairing the structure of conversations at the least cost.

A good conversation is an optional system turn and then pairs of user and
assistant turns. What a repair costs depends only on the conversation's
signature: one letter a turn for its role and fault. Signatures that end alike
need the same repairs from there on. So all signatures form one automaton
minimised from the end, in which each distinct ending is one node; the cheapest
repair from a node to the end is found once for each state of the grammar and
serves every conversation that ends that way.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplake.config import materialize

WHITE = " \t\n\x0b\x0c\r"
DELETE, REROLE, INSERT, CUT_SHORT = 2, 1, 5, 5  # costs; keeping is free, and a text cut short adds to what is not deleted

# States of the grammar: at the start, after the system turn, after a user's, after an assistant's.
WANTED = ("user", "user", "assistant", "user")  # the turn that fits next
AFTER = (2, 2, 3, 2)  # and the state behind it
KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})  # states behind a turn that is kept, by its role's initial
FINAL = (True, False, False, True)

Node = list[tuple[float, str]]  # for each state the cost to the end and the first edit on the way: Delete, Insert, Keep, Rerole


def _with_inserts(node: Node) -> Node:
    """Let turns be inserted first. Among equally cheap ways the edit that comes first in the alphabet counts."""
    for _ in range(len(node) - 1):
        node = [min(way, (INSERT + node[AFTER[state]][0], "I")) for state, way in enumerate(node)]
    return node


def _node(letter: str, rest: Node) -> Node:
    """The node before `rest`: a turn with this letter comes first."""
    ways = []
    for state in range(len(rest)):
        options = [(DELETE + rest[state][0], "D")]
        if letter != "-":
            extra = CUT_SHORT * letter.isupper()
            options.append((extra + REROLE + rest[AFTER[state]][0], "R"))
            if (kept := KEPT[state].get(letter.lower())) is not None:
                options.append((extra + rest[kept][0], "K"))
        ways.append(min(options))
    return _with_inserts(ways)


END = _with_inserts([(0.0 if final else float("inf"), "") for final in FINAL])


def plan_repairs(signatures: Iterator[str]) -> Iterator[tuple[str, int, str, list[tuple[int | None, str | None]]]]:
    """Signature, cost, audit and turns of the cheapest repair of each signature.

    The audit lists the initials of the edits in order; of equally cheap ones
    it is the first in the alphabet. The turns are what remains: the place of
    the original turn (from 1; None if inserted) and its new role (None if
    kept). Signatures that come in order of their reversed text find the
    nodes of their common ending ready.
    """
    before, nodes = "", [END]  # nodes[k]: the last k letters
    for signature in signatures:
        backward = signature[::-1]
        shared = len(os.path.commonprefix([before, backward]))
        del nodes[shared + 1 :]
        for letter in backward[shared:]:
            nodes.append(_node(letter, nodes[-1]))
        before = backward
        left, state, audit, turns = len(signature), 0, [], []
        while edit := nodes[left][state][1]:
            audit.append(edit)
            place = None if edit == "I" else len(signature) - left + 1
            left -= edit != "I"
            if edit != "D":
                turns.append((place, None if edit == "K" else WANTED[state]))
                state = KEPT[state][signature[place - 1].lower()] if edit == "K" else AFTER[state]
        yield signature, int(nodes[-1][0][0]), "".join(audit), turns


def _marked(turns: DataFrame) -> DataFrame:
    """Short rows, one a turn: conv_id, turn, digest of role and text, place in the conversation, role initial, fault and letter."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    said = F.rtrim(text, F.lit(WHITE))
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), _digest(role, text).alias("digest"), (said == "").alias("blank"),
        (~F.right(said, F.lit(1)).isin(*".!?")).alias("open"), F.when(F.left(role, F.lit(1)).isin(*"sua"), F.left(role, F.lit(1))).otherwise("o").alias("initial"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "initial", "digest")
    rows = rows.withColumns({
        "place": F.row_number().over(order),
        "pair": F.concat(F.lag("initial").over(order), "initial"),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)),
    })
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("place")) > 1
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("open"), "truncated")
    rows = rows.withColumn("fault", fault)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    return rows.withColumn("letter", letter).drop("blank", "open")


def _digest(role: Column, text: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", F.char_length(role), role, text)))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of each conversation; returns a report and the repaired turns.

    `turns` has conv_id, turn, role and text. A turn's first fault counts:
    blank, duplicate (same role and text as an earlier one) or truncated (its
    last character ends no sentence). Blank and duplicate turns must go; any
    turn may be deleted or given to the user or assistant, and empty turns may be inserted.

    The report has one row per conversation: conv_id, gaps (turn numbers
    missing between the least and the greatest), blank, duplicate, truncated,
    illegal (neighbours that may not follow each other), cost and audit (the edits' initials).
    The repaired turns are conv_id, position (from 1), role, text.

    Turns stand in order of `turn`, nulls first; those that share a number are
    ordered by role and content. A null role or text counts as a space, a null
    conv_id is one more conversation, other columns are left out, and an empty table gives two empty
    ones. Conversations are gathered as one letter a turn; texts are only
    joined to the places where they stay, so that no task holds the texts of a long conversation.
    """
    marked = materialize(_marked(turns), "marked_turns")
    count = lambda condition: F.count_if(condition).alias
    letters = F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"])
    report = materialize(marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *(count(F.col("fault") == fault)(fault) for fault in ("blank", "duplicate", "truncated")),
        count(~F.col("pair").isin("su", "ua", "au"))("illegal"),
        F.array_join(letters, "").alias("signature"),
    ), "conversation_signatures")

    schema = "signature string, cost long, audit string, turns array<struct<place:int,role:string>>"
    kind = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = plan_repairs(s for batch in batches for s in batch.column("signature").to_pylist())
        while rows := list(islice(plans, 1000)):
            columns = zip(*rows)
            yield pa.record_batch([*map(pa.array, (next(columns), next(columns), next(columns))), pa.array(next(columns), kind)], ["signature", "cost", "audit", "turns"])

    backward = F.reverse("signature")
    endings = report.select("signature").distinct().repartitionByRange(backward).sortWithinPartitions(backward)
    plans = materialize(endings.mapInArrow(plan, schema), "conversation_repairs")

    repaired = report.select("conv_id", "signature").join(plans.select("signature", "turns"), "signature")
    repaired = repaired.select("conv_id", F.posexplode("turns")).select("conv_id", F.col("pos") + 1, "col.place", "col.role").toDF("id", "position", "place", "new_role")
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    # Equal turns of a conversation are one text; at most one of them stays.
    texts = turns.select("conv_id", _digest(role, text).alias("digest"), role.alias("role"), text.alias("text")).dropDuplicates(["conv_id", "digest"])
    places = marked.select("conv_id", "place", "digest")
    here = places["conv_id"].eqNullSafe(repaired["id"]) & (places["place"] == repaired["place"])
    placed = repaired.join(places, here, "left").select("id", "position", "new_role", "digest")
    there = texts["conv_id"].eqNullSafe(placed["id"]) & (texts["digest"] == placed["digest"])
    repaired = placed.join(texts, there, "left").select(
        F.col("id").alias("conv_id"), "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report.join(plans.select("signature", "cost", "audit"), "signature").drop("signature"), repaired
