"""Repair of conversations whose turns are blank, repeated, cut off or out of role order.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  The cheapest edits that lead there are found by iterative-deepening A*.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import _slices, map_texts, staged

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"

# What came last: nothing, the system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEEDED = (USER, USER, ASSISTANT, USER)          # the turn an insertion or a new role must supply
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Insertions that complete a conversation from each state, and their cost.
CLOSING = ("", "II", "I", "")
END = tuple(INSERT * len(c) for c in CLOSING)

SEGMENT = 16


def inspect(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of every row, with its place ``pos`` (from 1)
    in the conversation, its ``fault`` (``blank``, ``duplicate``, ``truncated`` or null), whether
    its role may not follow the one before (``illegal``) and whether its turn number is new.

    Rows are ordered by turn (nulls first), then role, then text.  Null roles and texts are read
    as one space; null ids form one conversation; other columns are ignored."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    trimmed = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(trimmed == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.left("role", F.lit(1))
    first = F.col("pos") == 1
    return (rows.withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault)
            .withColumn("pos", F.row_number().over(order))
            .withColumn("illegal", ~first & ~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au"))
            .withColumn("new_turn", F.col("turn").isNotNull() & (first | ~F.col("turn").eqNullSafe(F.lag("turn").over(order))))
            .drop("copy"))


def plan_repairs(inspected: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, missing turn numbers (``gaps``), the
    ``cost`` of the cheapest repair and its edits in order (``audit``): D deletes a turn, I
    inserts an empty one, K keeps one, R gives one the other role.  Of equally cheap repairs
    the first in alphabetical order is taken.

    Only one letter per turn is gathered for a conversation, as much as the audit itself."""
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(letter))
            .otherwise(letter))
    span = F.max("turn").cast("bigint") - F.min("turn") + 1 - F.count_if("new_turn")
    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    codes = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", code.alias("c")))), lambda s: s["c"]), "")
    per_chat = inspected.groupBy("conv_id").agg(F.coalesce(span, F.lit(0).cast("bigint")).alias("gaps"), *counts,
                                                F.count_if("illegal").alias("illegal"), codes.alias("codes"))
    return map_texts(per_chat, "cost bigint, audit string", lambda: lambda texts: map(cheapest_edits, texts), "codes")


def cheapest_edits(codes: str, segment: int = SEGMENT) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation given as one letter per turn:
    the role's initial (``x`` for any other role), upper-case if cut off, or ``d`` if it must go.

    Long conversations are searched in segments, from the last to the first: the cost of the
    best repair after a segment is the price of ending it in a state.  That keeps the work in
    proportion to the length and changes no result."""
    starts = range(0, len(codes), segment)
    price, found = END, []
    for start in reversed(starts):
        best = {s: _search(codes[start:start + segment], s, price) for s in (STATES if start else [NOTHING])}
        price = tuple(best[s][0] for s in best)
        found.append(best)
    cost, state, audit = price[0] if found else 0, NOTHING, []
    for best in reversed(found):
        _, edits, state = best[state]
        audit.append(edits)
    return cost, "".join(audit) + CLOSING[state]


def _search(codes: str, start: int, price: tuple[int, ...]) -> tuple[int, str, int]:
    """Iterative-deepening A* from state ``start``: (total cost, edits, last state).

    Depth-first search tries edits in alphabetical order within a cost bound, which rises to the
    least estimate beyond it until a path is accepted.  ``failed`` holds, for each place and
    state, the largest remaining budget known not to suffice."""
    floor = [min(price)]
    for c in reversed(codes):
        floor.append(floor[-1] + (DELETE if c == "d" or c.isupper() else REROLE if c == "x" else KEEP))
    floor.reverse()
    bound = floor[0]
    while True:
        failed: dict[tuple[int, int], int] = {}
        beyond = []

        def visit(i: int, state: int, left: int) -> tuple[str, int] | None:
            if i == len(codes):
                if price[state] <= left:
                    return "", state
                beyond.append(price[state] - left)
                return None
            if failed.get((i, state), -1) >= left:
                return None
            code, needed = codes[i], NEEDED[state]
            extra = CUT_OFF if code.isupper() else 0
            steps = [("D", DELETE, i + 1, state), ("I", INSERT, i, needed)]
            if code != "d":
                if (state, code.lower()) in KEPT:
                    steps.append(("K", KEEP + extra, i + 1, KEPT[state, code.lower()]))
                steps.append(("R", REROLE + extra, i + 1, needed))
            for letter, cost, j, to in steps:
                if cost + floor[j] > left:
                    beyond.append(cost + floor[j] - left)
                elif tail := visit(j, to, left - cost):
                    return letter + tail[0], tail[1]
            failed[i, state] = left
            return None

        if path := visit(0, start, bound):
            return bound, *path
        bound += min(beyond)


def repaired_turns(inspected: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns left after the edits of ``plans``: ``conv_id``, ``place`` (from 0), ``role`` and
    ``text``.  Each conversation's rows are together and in order.

    A conversation's audit travels ahead of its turns in one sorted stream, so that a task holds
    one batch of texts however long a conversation is."""
    audits = plans.select("conv_id", F.lit(0).alias("pos"), F.lit("").alias("role"), F.col("audit").alias("text"))
    ordered = (inspected.select("conv_id", "pos", "role", "text").unionByName(audits)
               .repartition("conv_id").sortWithinPartitions("conv_id", "pos"))
    id_type = ordered.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = edits = state = place = None
        out: list[tuple] = []

        def emit(role: str, text: str) -> None:
            nonlocal place
            out.append((conv, place, role, text))
            place += 1

        def insert() -> str | None:
            """Carry out the insertions that come next; return the edit after them."""
            nonlocal state
            while (edit := next(edits, None)) == "I":
                state = NEEDED[state]
                emit(ROLE[state], "")
            return edit

        for batch in batches:
            id_kind = batch.schema.field("conv_id").type
            for part in _slices(batch, "text"):
                for key, pos, role, text in zip(*(part.column(c).to_pylist() for c in ("conv_id", "pos", "role", "text"))):
                    if pos == 0:
                        if edits:
                            insert()
                        conv, edits, state, place = key, iter(text), NOTHING, 0
                        continue
                    edit = insert()
                    if edit == "R":
                        state = NEEDED[state]
                        emit(ROLE[state], text)
                    elif edit == "K":
                        state = KEPT[state, role[0]]
                        emit(role, text)
                yield _batch(out, id_kind)
                out.clear()
        if edits:
            insert()
            yield _batch(out, id_kind)

    return ordered.mapInArrow(run, f"conv_id {id_type}, place int, role string, text string")


def _batch(rows: list[tuple], id_kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = (id_kind, pa.int32(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "place", "role", "text"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the conversation's ``role:text`` lines, for the rows of
    :func:`repaired_turns` in the order given there.  Conversations without turns have no row."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = digest = None
        for batch in batches:
            done = []
            for key, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = key, hashlib.sha256()
                digest.update(("\n" * (place > 0) + f"{role}:{text}").encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.column(0).type),
                                              pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv], batch.column(0).type), pa.array([digest.hexdigest()])],
                                             ["conv_id", "sha256"])

    return repaired.mapInArrow(run, f"conv_id {id_type}, sha256 string")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(:func:`plan_repairs`, :func:`repaired_turns`) of ``turns``, each kept in files on the way.
    Tables without rows give tables without rows."""
    inspected = staged(inspect(turns))
    plans = staged(plan_repairs(inspected))
    return plans, repaired_turns(inspected, plans)


def repair_report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """For every ``conv_id`` of ``conversations``: the plan of :func:`plan_repairs` over ``turns``
    and the digest of the repaired text (``repaired_sha256``).  Conversations without a row in
    ``turns`` have zeros, no edits and the digest of an empty text."""
    plans, repaired = repair(turns)
    asked = conversations.select(F.col("conv_id").alias("asked")).distinct()
    digests = conversation_digests(repaired).withColumnRenamed("conv_id", "digested")
    joined = (asked.join(plans, F.col("asked").eqNullSafe(F.col("conv_id")), "left")
              .join(digests, F.col("asked").eqNullSafe(F.col("digested")), "left"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
              ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select(F.col("asked").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
