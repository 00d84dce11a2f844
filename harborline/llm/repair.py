"""Repair the turn structure of conversations at the least cost.

A sound conversation has an optional system turn and then pairs of user and assistant
turns.  Each turn is reduced to a symbol: the initial of its role and its fault.  The
symbols of all conversations are read from the end through one shared word graph.  Endings
after which every grammar state costs the same, but for a common amount, share a node; a
node holds the cost to go of each state, and the edge into it the edits that start the best
audit there.  So each ending is solved once for all conversations, and the graph stays
small however many and however long they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.llm.arrow import prepare

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: Grammar states: nothing yet, after a system, a user and an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: The role that a rewritten or an added turn takes in each state, and the state after it.
EXPECTED = [("user", AFTER_USER), ("user", AFTER_USER), ("assistant", AFTER_ASSISTANT), ("user", AFTER_USER)]
#: What may be missing at the end of a conversation, by state.
END_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)
SYMBOLS = [(initial, fault) for initial in ("s", "u", "a", "") for fault in (None, TRUNCATED)] + [("", BLANK)]

#: Characters that count as white space.
SPACE = " \t\n\x0b\f\r"
REPAIRED = ("conv_id {id}, position long, turn {turn}, given_role string, fault string, edit string, cost long, "
            "role string, text string")


def symbol(role: str, fault: str | None) -> tuple[str, str | None]:
    """What matters of a turn: nothing but its removal where it is blank or a duplicate."""
    if fault in (BLANK, DUPLICATE):
        return "", BLANK
    return (role[:1] if role[:1] in ("s", "u", "a") else ""), fault


def after_keeping(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role, None if the grammar has no such turn there."""
    if initial == "s":
        return AFTER_SYSTEM if state == START else None
    role, after = EXPECTED[state]
    return after if initial and initial == role[:1] else None


def edge(node: tuple, turn: tuple) -> tuple[tuple, str]:
    """The node before ``turn`` where ``node`` follows it, and the first edit in each state."""
    initial, fault = turn
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    best = []
    for state in range(4):
        edits = [(node[state] + DELETE_COST, DELETE)]
        if fault != BLANK:
            kept = after_keeping(state, initial)
            if kept is not None:
                edits.append((node[kept] + extra, KEEP))
            edits.append((node[EXPECTED[state][1]] + extra + REROLE_COST, REROLE))
        best.append(min(edits))
    for _ in range(4):  # an added turn leads to another state before the same turn
        best = [min(best[s], (best[EXPECTED[s][1]][0] + INSERT_COST, INSERT)) for s in range(4)]
    least = min(cost for cost, _ in best)
    return tuple(cost - least for cost, _ in best), "".join(edit for _, edit in best)


@cache
def word_graph() -> dict[tuple, tuple[tuple, str]]:
    """All edges by (node, symbol): a few hundred."""
    graph, open_nodes = {}, [END_COSTS]
    while open_nodes:
        node = open_nodes.pop()
        for turn in SYMBOLS:
            if (node, turn) not in graph:
                graph[node, turn] = edge(node, turn)
                if (graph[node, turn][0], SYMBOLS[0]) not in graph:
                    open_nodes.append(graph[node, turn][0])
    return graph


def with_faults(turns: DataFrame) -> DataFrame:
    """Each turn with its first fault and its place among equal turns, each conversation whole in a partition."""
    last = f"right(trim(TRAILING '{SPACE}' FROM text), 1)"
    return (turns.selectExpr("conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text")
            .repartition("conv_id")
            .selectExpr("*", "md5(text) AS digest", f"{last} AS last_character")
            .selectExpr("*", "row_number() OVER (PARTITION BY conv_id, role, digest ORDER BY turn) AS copy")
            .withColumn("fault", F.expr(f"""CASE WHEN last_character = '' THEN '{BLANK}' WHEN copy > 1 THEN '{DUPLICATE}'
                WHEN last_character NOT IN ('.', '!', '?') THEN '{TRUNCATED}' END""")).drop("last_character"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per given or added turn of ``conv_id, turn, role, text``, with the edit that it gets.

    The edits of a conversation cost as little as possible, and among equal costs their
    initials come first in ASCII order.  ``K`` keeps the turn, ``R`` gives it the role ``user``
    or ``assistant``, ``D`` deletes it (blank and repeated turns always), ``I`` adds an empty
    turn.  ``role`` and ``text`` are what the repaired conversation holds (null if deleted),
    ``given_role`` what came in.  Turns are ordered by ``turn`` (nulls first), equal ones by
    role and by a digest of their text.  A null role or text counts as empty, rows without
    conv_id form one conversation, and other columns are not returned.

    Rows stream through the tasks in order, once from the end and once from the start, so a
    conversation of any length needs the memory of one batch.
    """
    prepare(turns)
    types = {n: turns.schema[n].dataType.simpleString() for n in ("conv_id", "turn")}
    order = ["conv_id", "turn", "role", "digest", "copy"]

    def from_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, conversation, node = word_graph(), object(), END_COSTS
        for batch in batches:
            edits = []
            for own, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
                if own != conversation:
                    conversation, node = own, END_COSTS
                node, first = graph[node, symbol(role, fault)]
                edits.append(first)
            yield batch.append_column("edits", pa.array(edits, pa.string()))

    def from_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, position, rows = object(), START, 0, []

        def add(turn, given_role, fault, edit, cost, role, text) -> None:
            nonlocal position
            rows.append((conversation, position, turn, given_role, fault, edit, cost, role, text))
            position += 1

        def insert() -> None:
            nonlocal state
            role, state = EXPECTED[state]
            add(None, None, None, INSERT, INSERT_COST, role, "")

        def finish() -> None:
            while state in (AFTER_SYSTEM, AFTER_USER):
                insert()

        for batch in batches:
            kinds = [batch.column("conv_id").type, pa.int64(), batch.column("turn").type, pa.string(), pa.string(),
                     pa.string(), pa.int64(), pa.string(), pa.string()]
            names = ("conv_id", "turn", "role", "text", "fault", "edits")
            for own, turn, role, text, fault, edits in zip(*(batch.column(c).to_pylist() for c in names)):
                if own != conversation:
                    finish()
                    conversation, state, position = own, START, 0
                while edits[state] == INSERT:
                    insert()
                edit, extra = edits[state], TRUNCATED_COST if fault == TRUNCATED else 0
                if edit == DELETE:
                    add(turn, role, fault, edit, DELETE_COST, None, None)
                elif edit == KEEP:
                    state = after_keeping(state, role[:1])
                    add(turn, role, fault, edit, extra, role, text)
                else:
                    new_role, state = EXPECTED[state]
                    add(turn, role, fault, edit, REROLE_COST + extra, new_role, text)
            if rows:
                yield _batch(rows, kinds)
                rows = []
        finish()
        if rows:
            yield _batch(rows, kinds)

    judged = with_faults(turns)
    backward = judged.sortWithinPartitions(*[F.desc(c) for c in order])
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in judged.schema)
    forward = backward.mapInArrow(from_end, f"{fields}, edits string").sortWithinPartitions(*order)
    return forward.mapInArrow(from_start, REPAIRED.format(**{"id": types["conv_id"], "turn": types["turn"]}))


def _batch(rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
    arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays(arrays, names=[f.split()[0] for f in REPAIRED.split(", ")])


def summarise_repairs(repaired: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation from the output of ``repair_turns``, taken as that function leaves it.

    ``gaps`` counts the turn numbers missing between the first and the last one, ``blank``,
    ``duplicate`` and ``truncated`` the faults, ``illegal`` the neighbouring turns whose
    roles may not follow each other, all as given; ``cost`` and ``audit`` are the sum and
    the initials of the edits, ``repaired_sha256`` the digest of the repaired turns as lines
    ``role:text``.  Conversations of the column ``conv_id`` of ``conversations`` that have no
    turns come back with zeros.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id {id_type}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, id_arrow = None, None
        for batch in batches:
            id_arrow, done = batch.column("conv_id").type, []
            for row in zip(*(batch.column(c).to_pylist() for c in
                             ("conv_id", "position", "turn", "given_role", "fault", "edit", "cost", "role", "text"))):
                if row[1] == 0:
                    if tally:
                        done.append(tally.result())
                    tally = _Tally(row[0])
                tally.add(*row[2:])
            if done:
                yield _summary(done, id_arrow, counts)
        if tally:
            yield _summary([tally.result()], id_arrow, counts)

    found = repaired.mapInArrow(run, schema)
    if conversations is None:
        return found
    known = conversations.select(F.col("conv_id").alias("known")).distinct()
    return known.join(found, F.col("known").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("known").alias("conv_id"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


class _Tally:
    """The running summary of one conversation."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.lines, self.digest = 0, hashlib.sha256()

    def add(self, turn, given_role, fault, edit, cost, role, text) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if self.role is not None and self.role[:1] + given_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = given_role
            if fault:
                self.faults[fault] += 1
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode(errors="surrogatepass"))
            self.lines += 1

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def _summary(rows: list[tuple], id_arrow: pa.DataType, counts: list[str]) -> pa.RecordBatch:
    kinds = [id_arrow, *[pa.int64()] * len(counts), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                      names=["conv_id", *counts, "audit", "repaired_sha256"])
