"""Repairing the structure of conversations with the fewest edits.

A repaired conversation may begin with a system turn and then alternates between user and assistant,
ending with the assistant. The cheapest edits are found in one pass over the turns in order: four
numbers say how costly it is to have reached each point of that pattern. Which edits led there is
noted in two bytes a turn, kept in a scratch file of the task once there are many, and read backwards
at the end. So conversations of any length need little memory.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1  # costs
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired turns so far end with
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
NOTES = 1 << 16  # turns noted in memory
HOPELESS = 5  # a point reached this much dearer than another can't be on the cheapest way


def _edits(point: int, initial: str, fault: str) -> Iterator[tuple[int, str, int]]:
    """(point reached, edits, cost) of each way to treat a turn; turns are inserted only before kept ones."""
    yield point, "D", DELETE
    if fault in ("blank", "duplicate"):
        return
    more = UNFINISHED if fault == "truncated" else 0
    for first, before, cost in ((point, "", more), (NEXT[point], "I", more + INSERT)):
        fits = {"s": first == START, "u": NEXT[first] == USER, "a": NEXT[first] == ASSISTANT}.get(initial, False)
        if fits:
            yield SYSTEM if initial == "s" else NEXT[first], before + "K", cost + KEEP
        yield NEXT[first], before + "R", cost + REROLE


@cache
def _step(points: tuple[tuple[int, int], ...], initial: str, fault: str) -> tuple:
    """The points after a turn, how much all of them cost more, and the way to each: (point, from, edits).

    ``points`` are (point, cost) with the edits that lead to them in ASCII order, which breaks ties. No
    point's edits start with those of another, as all end with the edit of the last turn.
    """
    best: dict[int, tuple] = {}
    for rank, (point, cost) in enumerate(points):
        for to, edits, more in _edits(point, initial, fault):
            best[to] = min(best.get(to, (float("inf"),)), (cost + more, rank, edits, point))
    least = min(way[0] for way in best.values())
    ways = sorted((way[1:3], to, way) for to, way in best.items() if way[0] <= least + HOPELESS)
    return tuple((to, way[0] - least) for _, to, way in ways), least, tuple((to, way[3], way[2]) for _, to, way in ways)


class _Repair:
    """The state carried through one conversation."""

    ways: dict[tuple, int] = {}  # every set of ways met so far has a number, which stands for it in the notes
    numbered: list[tuple] = []

    def __init__(self) -> None:
        self.points: tuple = ((START, 0),)
        self.cost = 0
        self.hashes = {START: hashlib.sha256()}
        self.begun = {START: False}
        self.notes = SpooledTemporaryFile(max_size=1 << 20)
        self.recent = array("H")
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.last_initial: str | None = None
        self.turns: list[int] = []  # first, last, number of different ones

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.last_initial is not None:
            self.counts["illegal"] += self.last_initial + initial not in ("su", "ua", "au")
        self.last_initial = initial
        if turn is not None:
            first, last, n = self.turns or (turn, None, 0)
            self.turns = [first, turn, n + (turn != last)]
        self.points, more, ways = _step(self.points, initial if initial in ("s", "u", "a") else "", fault)
        self.cost += more
        if ways not in self.ways:
            self.ways[ways] = len(self.numbered)
            self.numbered.append(ways)
        self.recent.append(self.ways[ways])
        if len(self.recent) == NOTES:
            self.notes.write(self.recent.tobytes())
            self.recent = array("H")
        before, begun = self.hashes, self.begun
        self.hashes, self.begun = {}, {}
        for to, point, edits in ways:
            self.hashes[to], self.begun[to] = before[point].copy(), begun[point]
            self._write(to, point, edits, role, text)

    def _write(self, to: int, point: int, edits: str, role: str = "", text: str = "") -> None:
        for line in _applied(point, edits, role, text):
            self.hashes[to].update((("\n" if self.begun[to] else "") + ":".join(line)).encode("utf-8", "surrogatepass"))
            self.begun[to] = True

    def end(self) -> tuple:
        """cost, edits and hash of the cheapest repair."""
        closed = [(cost + INSERT * len(CLOSING[point]), rank, point) for rank, (point, cost) in enumerate(self.points)]
        cost, _, point = min(closed)
        self._write(point, point, CLOSING[point])
        digest, edits = self.hashes[point].hexdigest(), [CLOSING[point]]
        with self.notes:
            left = self.notes.tell()
            while True:
                for note in reversed(self.recent):
                    point, made = next(way[1:] for way in self.numbered[note] if way[0] == point)
                    edits.append(made)
                if not left:
                    break
                left -= 2 * NOTES
                self.notes.seek(left)
                self.recent = array("H", self.notes.read(2 * NOTES))
        first, last, n = self.turns or (0, 0, 1)
        return last - first + 1 - n, *self.counts.values(), self.cost + cost, "".join(reversed(edits)), digest


def _applied(point: int, edits: str, role: str, text: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) that edits at one turn give, from a point of the pattern on."""
    for edit in edits:
        if edit == "D":
            continue
        kept_system = edit == "K" and role[:1] == "s"
        point = SYSTEM if kept_system else NEXT[point]
        yield (role, text) if edit == "K" else (NAMES[point], text if edit == "R" else "")


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in partitions, turns in order: a null turn first, equal ones by role and text."""
    return rows.sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text")


def _turns(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )


REPAIR = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that mend it.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role or
    text is empty. Turns are taken in order, null first, and those with equal numbers by role and text.
    ``conversations`` (conv_id) may name conversations that have no rows left; these get zeros, no
    edits and the hash of nothing. Empty tables give no rows. A null conv_id is a conversation of its own.

    Returns ``gaps``, how many turn numbers are missing; how many turns are ``blank``, ``duplicate``
    (role and text seen before in the conversation) or ``truncated`` (not ended by ``.``, ``!`` or ``?``),
    each counted under the first that applies; ``illegal``, neighbours whose roles don't follow each other;
    ``cost`` and ``audit``: an initial for each edit in order, Keep, Rerole, Delete or Insert, the
    ASCII-least of the cheapest; and ``repaired_sha256`` over the repaired ``role:text`` lines. Blank and
    duplicate turns are always deleted.
    """
    turns = _turns(rows).withColumn("listed", F.lit(False))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        turns = turns.unionByName(named.withColumn("listed", F.lit(True)), allowMissingColumns=True)
    again = Window.partitionBy("conv_id", "listed", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(F.col("listed"), F.lit("listed"))
        .when(~F.col("text").rlike(f"[^{SPACE}]"), F.lit("blank"))
        .when(F.row_number().over(again) > 1, F.lit("duplicate"))
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), F.lit("truncated")).otherwise(F.lit(""))
    )
    # one shuffle deals out conversations; both orders are made within partitions
    judged = turns.repartition("conv_id").withColumn("fault", fault)
    judged = judged.withColumns({"no_turn": F.col("turn").isNull(), "no_conv": F.col("conv_id").isNull()}).fillna(0, ["turn", "conv_id"])

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, done = None, _Repair(), []
        for batch in batches:
            for conv, none, turn, no_turn, role, text, why in zip(
                *(batch[c] for c in ("conv_id", "no_conv", "turn", "no_turn", "role", "text", "fault")), strict=True
            ):
                if current != (conv, none):
                    if current:
                        done.append((None if current[1] else current[0], *state.end()))
                    current, state = (conv, none), _Repair()
                if why != "listed":
                    state.add(None if no_turn else turn, role, text, why)
            if done:
                yield _frame(done)
                done = []
        if current:
            yield _frame([(None if current[1] else current[0], *state.end())])

    ordered = judged.sortWithinPartitions("no_conv", "conv_id", F.desc("no_turn"), "turn", "role", "text")
    return ordered.select("conv_id", "no_conv", "turn", "no_turn", "role", "text", "fault").mapInPandas(repair, REPAIR)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [column.split()[0] for column in REPAIR.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, position, role, text), positions from 0.

    ``rows`` are those that ``repairs``, the result of ``repair_conversations``, was made from.
    Conversations with a null conv_id are left out, as are those that nothing is left of.
    """
    plans = repairs.select("conv_id", F.col("audit").alias("text")).withColumn("plan", F.lit(True))
    both = _turns(rows).withColumn("plan", F.lit(False)).unionByName(plans, allowMissingColumns=True).where("conv_id is not null")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits = closing = ""
        at, point, position = 0, START, 0
        for batch in batches:
            out = []
            for conv, role, text, plan in zip(batch["conv_id"], batch["role"], batch["text"], batch["plan"], strict=True):
                if plan:
                    edits = text.rstrip("I")
                    closing = text[len(edits) :]
                    at, point, position = 0, START, 0
                    continue
                inserted = edits[at] == "I"
                own = edits[at : at + 1 + inserted]
                at += len(own)
                for edit in own + (closing if at == len(edits) else ""):
                    for line in _applied(point, edit, role, text):
                        out.append((conv, position, *line))
                        position += 1
                        point = SYSTEM if edit == "K" and role[:1] == "s" else NEXT[point]
            yield pd.DataFrame(out, columns=["conv_id", "position", "role", "text"])

    ordered = _in_order(both.repartition("conv_id"), F.desc("plan"))
    return ordered.select("conv_id", "role", "text", "plan").mapInPandas(apply, "conv_id long, position long, role string, text string")
