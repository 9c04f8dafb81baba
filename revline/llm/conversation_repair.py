"""Repair the order of speakers in conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's turn. Turns can be kept (K),
given the speaker that is due (R), deleted (D), or an empty one of the speaker that is due inserted (I). Who spoke last is
one of four states, so a stretch of turns is summed up by what it costs to get from each state to each other. Costs from
the front and from the back meet in the middle of a stretch; the cheapest crossing there, and among equal ones that with
the first edits in ASCII order, parts it in two smaller stretches. No more than a few costs are held at any time.

Long conversations are worked on in pieces, which meet in the same way.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revline.functions.ranking import SortKey, positions_within
from revline.settings import materialize

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
DUE = (USER, USER, ASSISTANT, USER)
SPEAKER = {USER: "user", ASSISTANT: "assistant"}
#: Neighbours that need no repair.
FITTING = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
#: What ends a conversation after each state.
ENDING = ("", "II", "I", "")
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# A turn is one letter: its place here, by role initial (s, u, a, another) and fault. Duplicate and blank ones have to go.
KINDS = "abcdefghijklmnop"
SOUND, CUT_SHORT, DUPLICATE, BLANK = KINDS[:4], KINDS[4:8], KINDS[8:12], KINDS[12:]


def _said(kind: str) -> int | None:
    return (SYSTEM, USER, ASSISTANT, None)[KINDS.index(kind) % 4]


def _moves(kind: str) -> list[list[tuple[float, str]]]:
    """The cheapest, then ASCII-least, edits that take one turn from each state to each other."""
    said, extra = _said(kind), TRUNCATED if kind in CUT_SHORT else 0
    table = [[(math.inf, "")] * 4 for _ in STATES]
    for first in STATES:
        state = first
        for inserted in range(3):
            found = [("D", DELETE, state)]
            if kind not in DUPLICATE + BLANK:
                found.append(("R", REROLE + extra, DUE[state]))
                if said == DUE[state] or (said == SYSTEM and state == START):
                    found.append(("K", KEEP + extra, said))
            for letter, cost, last in found:
                table[first][last] = min(table[first][last], (cost + inserted * INSERT, "I" * inserted + letter))
            state = DUE[state]
    return table


MOVES = {kind: _moves(kind) for kind in KINDS}


@lru_cache(100_000)
def forward(kinds: str, first: int) -> tuple[tuple[float, int], ...]:
    """For each state after the turns: the least cost to get there from the first, and its edits' place in ASCII order.

    No way to a state is the beginning of a way to another, as all take every turn; so the order never changes later.
    """
    reached = [(0 if s == first else math.inf, 0) for s in STATES]
    for kind in kinds:
        table = MOVES[kind]
        ways = [min((cost + table[s][t][0], rank, table[s][t][1]) for s, (cost, rank) in enumerate(reached)) for t in STATES]
        order = sorted(STATES, key=lambda t: ways[t][1:])
        reached = [(ways[t][0], order.index(t)) for t in STATES]
    return tuple(reached)


def _backward(kinds: str, last: int) -> list[float]:
    """For each state before the turns: the least cost to get from there to the last."""
    left = [0 if s == last else math.inf for s in STATES]
    for kind in reversed(kinds):
        left = [min(move[0] + cost for move, cost in zip(MOVES[kind][s], left)) for s in STATES]
    return left


@lru_cache(100_000)
def edits(kinds: str, first: int, last: int) -> str:
    """The cheapest, then ASCII-least, edits that take the turns from the first state to the last."""
    if len(kinds) == 1:
        return MOVES[kinds][first][last][1]
    middle = len(kinds) // 2
    before, after = kinds[:middle], kinds[middle:]
    crossing = min(STATES, key=lambda s, f=forward(before, first), b=_backward(after, last): (f[s][0] + b[s], f[s][1]))
    return edits(before, first, crossing) + edits(after, crossing, last)


def _borders(pieces: list[list[tuple[float, int]]]) -> list[int]:
    """The states between a conversation's pieces, the start and the end included; pieces: 16 (cost, rank) by first state."""
    reached, ways = [(0 if s == START else math.inf, 0) for s in STATES], []
    for piece in pieces:
        best = [min((reached[s][0] + piece[4 * s + t][0], reached[s][1], piece[4 * s + t][1], s) for s in STATES) for t in STATES]
        order = sorted(STATES, key=lambda t: best[t][1:3])
        reached = [(best[t][0], order.index(t)) for t in STATES]
        ways.append([b[3] for b in best])
    states = [min(STATES, key=lambda s: (reached[s][0] + INSERT * len(ENDING[s]), reached[s][1]))]
    for way in reversed(ways):
        states.append(way[states[-1]])
    return states[::-1]


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[way for s in STATES for way in forward(k, s)] for k in batch.column("kinds").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("piece"), pa.array([[float(c) for c, _ in f] for f in found], pa.list_(pa.float64())),
             pa.array([[r for _, r in f] for f in found], pa.list_(pa.int32()))], ["conv_id", "piece", "costs", "ranks"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        states = [_borders([list(zip(p["costs"], p["ranks"])) for p in pieces]) for pieces in batch.column("pieces").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(states, pa.list_(pa.int32()))], ["conv_id", "states"])


DONE = pa.schema([*((n, pa.int64()) for n in ("piece", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
                  ("edits", pa.list_(pa.struct([("edit", pa.string()), ("position", pa.int64()), ("speaker", pa.string())])))])


def _reconstruct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each piece's faults and list its edits: the turn that each takes, from 1, and the speaker that it gives."""
    for batch in batches:
        rows = []
        for r in batch.drop_columns("conv_id").to_pylist():
            kinds, first, last = r["kinds"], r["first"], r["last"]
            ending = ENDING[last] if r["final"] else ""
            audit = edits(kinds, first, last) + ending
            state, turn, steps = first, 0, []
            for letter in audit:
                if letter == "K":
                    state = _said(kinds[turn])
                elif letter != "D":
                    state = DUE[state]
                turn += letter != "I"
                steps.append({"edit": letter, "position": None if letter == "I" else turn,
                              "speaker": SPEAKER[state] if letter in "RI" else None})
            said = [_said(k) for k in r["previous"] + kinds]
            rows.append({**{n: sum(map(kinds.count, of)) for n, of in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", CUT_SHORT))},
                         "piece": r["piece"], "audit": audit, "edits": steps, "cost": int(forward(kinds, first)[last][0]) + INSERT * len(ending),
                         "illegal": sum(pair not in FITTING for pair in zip(said, said[1:]))})
        out = pa.RecordBatch.from_pylist(rows, DONE)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *out.columns], ["conv_id", *out.schema.names])


def repair_conversations(turns: DataFrame, piece_turns: int = 20_000) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest edits of every conversation, and the repaired turns.

    turns: conv_id (long), turn, role, text. A conversation is read by turn, nulls first, then role and text; a null role
    or text counts as one space, and rows without a conv_id are left out. No rows give no rows.

    Report: conv_id; gaps (turn numbers missing between the smallest and largest); blank, duplicate (equal to an earlier
    turn) and truncated turns, counted by their first fault in this order; illegal (neighbours other than system-user,
    user-assistant and assistant-user); cost and audit (the edits' letters). Repaired: conv_id, place (ascending), edit,
    role, text, without deleted turns.

    Deleting costs 3 and is a must for blank and duplicate turns; another speaker and an inserted turn cost 2, and a
    truncated turn that stays 1. Roles are told by their first letter, in lower case. piece_turns: turns worked on at once.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = positions_within(rows, "conv_id", [SortKey("turn", nulls_last=False), SortKey("role"), SortKey("text")])
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))), F.lit(0))
    marked = materialize(rows.select(
        "conv_id", "turn", "position", F.when(initial == 0, 3).otherwise(initial - 1).alias("initial"),
        F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("digest"),
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 3).when(F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 0).otherwise(1).alias("fault")))
    # joined by place and not by digest, as one message can make up much of a table
    first = marked.groupBy("conv_id", "digest").agg(F.min("position").alias("position")).select("conv_id", "position", F.lit(True).alias("new"))
    fault = F.when(F.col("new").isNull() & (F.col("fault") < 3), 2).otherwise(F.col("fault"))
    kind = F.substring(F.lit(KINDS), (F.col("initial") + 4 * fault + 1).cast("int"), F.lit(1))
    told = marked.join(first, ["conv_id", "position"], "left").select("conv_id", "position", kind.alias("kind"))

    in_order = lambda order, *c: F.sort_array(F.collect_list(F.struct(order, *c)))
    joined = lambda order, c: F.array_join(F.transform(in_order(order, c), lambda x: x[c]), "")
    along = Window.partitionBy("conv_id").orderBy("piece")
    pieces = materialize(told.groupBy("conv_id", F.floor((F.col("position") - 1) / piece_turns).alias("piece")).agg(joined("position", "kind").alias("kinds"))
                         .withColumn("previous", F.coalesce(F.lag(F.right("kinds", F.lit(1))).over(along), F.lit("")))
                         .withColumn("final", F.lead("piece").over(along).isNull()))
    states = (pieces.select("conv_id", "piece", "kinds").mapInArrow(_sum_up, "conv_id long, piece long, costs array<double>, ranks array<int>")
              .groupBy("conv_id").agg(in_order("piece", "costs", "ranks").alias("pieces"))
              .mapInArrow(_meet, "conv_id long, states array<int>"))
    at = lambda place: F.get("states", place.cast("int"))
    done = materialize(pieces.join(states, "conv_id").withColumn("first", at(F.col("piece"))).withColumn("last", at(F.col("piece") + 1)).drop("states")
                       .mapInArrow(_reconstruct, "conv_id long, piece long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                                 "audit string, edits array<struct<edit string, position long, speaker string>>"))

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    report = marked.groupBy("conv_id").agg(gaps.alias("gaps")).join(done.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")], joined("piece", "audit").alias("audit")), "conv_id")
    steps = done.select("conv_id", "piece", F.posexplode("edits").alias("step", "e")).where("e.edit <> 'D'").select(
        "conv_id", (F.col("piece") * 4 * piece_turns + F.col("step")).alias("place"),
        (F.col("piece") * piece_turns + F.col("e.position")).alias("position"), "e.edit", "e.speaker")
    repaired = steps.join(rows.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left").select(
        "conv_id", "place", "edit", F.coalesce("speaker", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, done = None, None, []
    for batch in batches:
        for conversation, line in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is None or conversation != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_pylist([{"conv_id": c, "sha256": d} for c, d in done], HASHED)
        done = []
    if digest:
        yield pa.RecordBatch.from_pylist([{"conv_id": current, "sha256": digest.hexdigest()}], HASHED)


HASHED = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines "role:text", joined by newlines: conv_id, sha256.

    turns: conv_id, place, role, text. Lines are read one after the other, so that no conversation is held as a whole.
    """
    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
            .mapInArrow(_hash_in_order, "conv_id long, sha256 string"))
