"""Repair of damaged conversations: the cheapest edits that make the roles alternate again.

A well-formed conversation is empty or has an optional system turn and then pairs of a user and
an assistant turn. Turns may be kept, given another role, deleted or inserted, each at a price.

1. Spark orders the turns, finds the fault of each one, and sums up a conversation as a string
   with one letter per turn.
2. A depth-first branch-and-bound searches the edits. Its nodes are a place between turns and
   the role before it. It keeps an explicit stack, an incumbent (cost, then letters of the edits
   in order), a lower bound for the turns that are left, and the best way so far to every node,
   which cuts off all worse ones. Conversations over ``SEGMENT`` turns are searched part by
   part, each part from every state that the one before can end in.
3. The edits are joined to the turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from geotally.llm.common import saved

DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1  # prices; the last one is for a kept turn that ends mid-sentence
SEGMENT = 32
START, SYSTEM, USER, ASSISTANT = range(4)  # the role before a place
FOLLOWS = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
DETOUR = 2 * INSERT + DELETE  # what it costs at most to end a part in another state

SPACE = r"\x20\x09-\x0D"
EDITS = "array<struct<step: int, place: int, edit: string, role: string>>"


def least_costs(turns: str) -> list[int]:
    """A lower bound on the cost of the turns from each place on.

    Every turn costs at least its own cheapest edit. Two neighbours that can't both stay as they
    are cost an insertion's price more.
    """
    own = [DELETE if t == "-" else (0 if t.lower() in AFTER else REROLE) + (CUT_OFF if t.isupper() or t == "!" else 0) for t in turns]
    bound = [0] * (len(turns) + 2)
    following = None  # the next turn that needn't go
    for i in reversed(range(len(turns))):
        bound[i] = own[i] + bound[i + 1]
        if turns[i] == "-":
            continue
        role = turns[i].lower()
        if following and role in AFTER:
            j, other = following
            if other in AFTER and other not in FOLLOWS[AFTER[role]]:
                bound[i] = max(bound[i], sum(own[i:j + 1]) + bound[j + 1] + min(INSERT, REROLE, DELETE - CUT_OFF))
        following = i, role
    return bound


def search(turns: str, entries: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest (cost, edits) for each state after ``turns``, or for a proper end if ``last``.

    ``entries`` has the cost and edits so far for each state before the first turn.
    """
    bound, slack = least_costs(turns), 0 if last else DETOUR
    best: dict[int, tuple[int, str]] = {}
    limit = None
    reached = {(0, state): way for state, way in entries.items()}
    stack = sorted(((0, state, *way) for state, way in entries.items()), key=lambda e: e[2:], reverse=True)
    while stack:
        i, state, cost, edits = stack.pop()
        if reached[i, state] != (cost, edits) or (limit is not None and cost + bound[i] > limit):
            continue
        moves = []
        if i < len(turns):
            turn = turns[i]
            role, extra = turn.lower(), CUT_OFF if turn.isupper() or turn == "!" else 0
            if not edits.endswith("I"):  # deleting before the insertion costs the same and sorts first
                moves.append((DELETE, "D", i + 1, state))
            if turn != "-":
                if role in FOLLOWS[state]:
                    moves.append((extra, "K", i + 1, AFTER[role]))
                if role != FOLLOWS[state][-1]:
                    moves.append((REROLE + extra, "R", i + 1, AFTER[FOLLOWS[state][-1]]))
        elif not last or state in (START, ASSISTANT):
            end = ASSISTANT if last else state
            best[end] = min(best.get(end, (cost, edits)), (cost, edits))
            limit = min(way[0] for way in best.values()) + slack
            continue
        moves.append((INSERT, "I", i, AFTER[FOLLOWS[state][-1]]))
        for price, edit, *node in sorted(moves, reverse=True):
            way = cost + price, edits + edit
            if tuple(node) not in reached or way < reached[tuple(node)]:
                reached[tuple(node)] = way
                stack.append((*node, *way))
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost and the letters of the edits, the first in ASCII order if several cost least.

    A turn is ``s``, ``u`` or ``a`` for its role or ``?`` for another one, in upper case or ``!``
    if it ends mid-sentence, and ``-`` if it must go.
    """
    ways, settled = {START: (0, "")}, []
    for first in range(0, max(len(turns), 1), SEGMENT):
        ways = search(turns[first:first + SEGMENT], ways, first + SEGMENT >= len(turns))
        shared = commonprefix([edits for _, edits in ways.values()])
        settled.append(shared)
        ways = {state: (cost, edits[len(shared):]) for state, (cost, edits) in ways.items()}
    return ways[ASSISTANT][0], "".join(settled)


def edit_list(turns: str, edits: str) -> list[dict]:
    """Each edit with the place of its turn (from 1, null for an insertion) and the new role (null: as it was)."""
    state, place, out = START, 0, []
    for step, edit in enumerate(edits):
        place += edit != "I"
        role = None
        if edit != "D":
            letter = turns[place - 1].lower() if edit == "K" else FOLLOWS[state][-1]
            state, role = AFTER[letter], None if edit == "K" else ROLES[letter]
        out.append({"step": step, "place": None if edit == "I" else place, "edit": edit, "role": role})
    return out


def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = batch["turns"].to_pylist()
        found = [cheapest_edits(t) for t in turns]
        lists = [edit_list(t, edits) for t, (_, edits) in zip(turns, found)]
        kind = pa.list_(pa.struct([("step", pa.int32()), ("place", pa.int32()), ("edit", pa.string()), ("role", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], pa.string()), pa.array(lists, kind)],
            names=[*batch.schema.names, "cost", "audit", "edits"])


def marked_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of each conversation in order, with the first fault of each.

    ``conv_id, place, turn, role, text, fault, letter, illegal, new_turn``: the place counts
    from 1, by turn with nulls first, then role and text. A fault is ``blank``, ``duplicate``
    (same role and text as an earlier turn), ``truncated`` (ends without ``.``, ``!`` or ``?``) or null.
    """
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    placed = rows.select("*", F.row_number().over(order).alias("place"), F.lag(initial).over(order).alias("before"),
                         F.lag("turn").over(order).alias("turn_before"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = (F.when(~F.coalesce(F.col("text").rlike(f"[^{SPACE}]"), F.lit(False)), "blank").when(copy, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    cut_off = F.col("fault").eqNullSafe("truncated")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(~initial.isin("s", "u", "a"), F.when(cut_off, "!").otherwise("?"))
              .when(cut_off, F.upper(initial)).otherwise(initial))
    return placed.withColumn("fault", fault).select(
        "conv_id", "place", "turn", "role", "text", "fault", letter.alias("letter"),
        (F.col("before").isNotNull() & ~F.concat("before", initial).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("new_turn"))


def repair_plans(marked: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, edits``. ``gaps`` are
    turn numbers missing between the first and last; ``illegal`` counts neighbours whose roles
    don't follow each other; ``audit`` has a letter per edit (Keep, Rerole, Delete, Insert).
    Only a letter per turn is brought together, as in the audit itself.
    """
    def faults(name: str) -> Column:
        return F.count_if(F.col("fault") == name).alias(name)

    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"]), "")
    summed = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        faults("blank"), faults("duplicate"), faults("truncated"), F.count_if("illegal").alias("illegal"), letters.alias("turns"))
    kind = summed.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal"))
    return summed.mapInArrow(planned, f"conv_id {kind}, {counts}, turns string, cost long, audit string, edits {EDITS}").drop("turns")


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Repair plans (see ``repair_plans``) and the repaired turns.

    The turns are ``conv_id, step, edit, role, text``, in the order of ``step``, without deleted
    ones; inserted ones have an empty text. Turns with a null conversation belong to none and
    are left out. Null roles are unknown roles, null texts blank. Repeated rows are duplicates;
    turns with equal numbers are taken by role and text. Extra columns are ignored, and an
    empty table gives empty results.
    """
    marked = saved(marked_turns(turns, conversation, turn, role, text), "turns")
    plans = saved(repair_plans(marked), "repairs")
    steps = plans.select(F.col("conv_id").alias("of"), F.explode("edits").alias("e")).where("e.edit <> 'D'").select("of", "e.*").withColumnRenamed("role", "new_role")
    same = (F.col("of") == F.col("conv_id")) & (F.col("at") == F.col("place"))
    repaired = steps.withColumnRenamed("place", "at").join(marked.select("conv_id", "place", "role", "text"), same, "left").select(
        F.col("of").alias("conv_id"), "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return plans, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines in the order of ``step``.

    The turns are hashed as they stream by, so a long conversation needs no more memory than a short one.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], batch.schema.field("conv_id").type), pa.array([d for _, d in done], pa.string())], names=["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field("conv_id").type), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    lines = turns.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = lines.schema["conv_id"].dataType.simpleString()
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "line").mapInArrow(digests, f"conv_id {kind}, sha256 string")
