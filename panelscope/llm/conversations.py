"""Repair of conversations whose turns are missing, repeated, cut short or given to the wrong speaker.

A sound conversation is an optional system turn, then user and assistant in
turn, ending with the assistant. Every turn is kept, given another role or
deleted, and empty turns may be inserted. The cheapest edits are found by
dynamic programming over the four states that a conversation can be in.

What a turn can do to the costs depends only on its symbol: the initial of its
role and its fault. Equal consecutive symbols are collapsed to runs. A symbol's
costs from state to state form a matrix in min-plus algebra, so a run of n turns
is crossed by the powers of two that make up n, which are computed once for each
symbol. Afterwards the choices are unrolled turn by turn.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a turn of the right role leads to from each state, if it isn't the system's.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLE = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REROLE, CUT = 3, 2, 2, 1
_FAR = 1 << 60
#: Costs of ending in each state: an unfinished exchange is completed by inserted turns.
_END = (0, 2 * INSERT, INSERT, 0)

Vector = tuple[int, ...]


def _product(a: tuple[Vector, ...], b: tuple[Vector, ...]) -> tuple[Vector, ...]:
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in zip(*b)) for row in a)


def _applied(step: tuple[Vector, ...], costs: Vector) -> Vector:
    return tuple([min([x + y for x, y in zip(row, costs)]) for row in step])


def kept_state(state: int, initial: str) -> int | None:
    """The state after a turn of a role with this initial, or None if it may not stand there."""
    if initial == "s":
        return SYSTEM if state == START else None
    return _NEXT[state] if _ROLE[_NEXT[state]][0] == initial else None


@cache
def _power(initial: str, fault: str, doublings: int) -> tuple[Vector, ...]:
    """Least costs from state to state over ``2 ** doublings`` turns of one symbol."""
    if doublings:
        half = _power(initial, fault, doublings - 1)
        return _product(half, half)
    inserts = [[_FAR] * 4 for _ in range(4)]
    edits = [[_FAR] * 4 for _ in range(4)]
    for state in range(4):
        once = _NEXT[state]
        inserts[state][_NEXT[once]] = 2 * INSERT
        inserts[state][once] = INSERT
        inserts[state][state] = 0
        if fault not in ("blank", "duplicate"):
            cut = CUT * (fault == "truncated")
            edits[state][once] = REROLE + cut
            if (kept := kept_state(state, initial)) is not None:
                edits[state][kept] = cut
        edits[state][state] = min(edits[state][state], DELETE)
    return _product(tuple(map(tuple, inserts)), tuple(map(tuple, edits)))


def _across(symbol: tuple[str, str], turns: int, costs: Vector) -> Vector:
    """The least costs before a run, given those after it."""
    for bit in range(turns.bit_length()):
        if turns >> bit & 1:
            costs = _applied(_power(*symbol, bit), costs)
    return costs


class Plan:
    """The cheapest edits of one conversation; of equally cheap ones, those whose initials sort first.

    Symbols are added in order, then ``edits`` gives the edits of each turn. A
    run takes some 40 bytes of memory, whatever the texts.
    """

    def __init__(self) -> None:
        self.symbols: dict[tuple[str, str], int] = {}
        self.kinds, self.turns, self.after = array("H"), array("q"), array("q")

    def add(self, initial: str, fault: str) -> None:
        initial = initial if initial in ("s", "u", "a") else ""
        kind = self.symbols.setdefault((initial, fault), len(self.symbols))
        if self.kinds and self.kinds[-1] == kind:
            self.turns[-1] += 1
        else:
            self.kinds.append(kind)
            self.turns.append(1)

    def edits(self) -> Iterator[list[tuple[str, str]]]:
        """For every turn the inserted turns before it and its own edit, then those inserted at the end.

        An edit is its initial (Delete, Insert, Keep or Rerole) and the new role, if it gives one.
        """
        symbols, costs = list(self.symbols), _END
        for kind, turns in zip(reversed(self.kinds), reversed(self.turns)):
            self.after.extend(costs)
            costs = _across(symbols[kind], turns, costs)
        state = START
        for run, (kind, turns) in enumerate(zip(self.kinds, self.turns)):
            at = 4 * (len(self.kinds) - 1 - run)
            state = yield from self._unrolled(symbols[kind], turns, state, tuple(self.after[at:at + 4]))
        last = []
        while _END[state]:
            state = _NEXT[state]
            last.append(("I", _ROLE[state]))
        yield last

    def _unrolled(self, symbol: tuple[str, str], turns: int, state: int, after: Vector) -> Iterator[list[tuple[str, str]]]:
        """The edits of a run, halved until a single turn is left; returns the state after it."""
        if turns > 1:
            second = turns // 2
            state = yield from self._unrolled(symbol, turns - second, state, _across(symbol, second, after))
            return (yield from self._unrolled(symbol, second, state, after))
        (initial, fault), before = symbol, _across(symbol, 1, after)
        cut, least, done = CUT * (fault == "truncated"), before[state], []
        while DELETE + after[state] != least:
            if INSERT + before[_NEXT[state]] == least:
                state = _NEXT[state]
                least -= INSERT
                done.append(("I", _ROLE[state]))
                continue
            kept = kept_state(state, initial)
            if kept is not None and cut + after[kept] == least:
                state = kept
                done.append(("K", ""))
            else:
                state = _NEXT[state]
                done.append(("R", _ROLE[state]))
            yield done
            return state
        yield [*done, ("D", "")]
        return state


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations turn by turn: ``conv_id, turn, was, fault, edit, role, text``.

    Turns are taken in order of ``turn``, NULL first, then of role and text.
    ``was`` is the role before the repair and ``role`` that after it. ``fault``
    is the first that holds of ``blank``, ``duplicate`` (role and text occurred
    earlier in the conversation) and ``truncated`` (the last character isn't one
    of ``.!?``), else empty. ``edit`` is D for deleted, I for inserted, K for
    kept or R for given to another role. Inserted turns have NULL in ``turn``
    and ``was``, deleted ones in ``role`` and ``text``. A NULL role or text is
    an empty one. Rows without a ``conv_id`` form one conversation. Other
    columns are not read.

    The rows of a conversation follow each other in order in one partition, so
    a narrow step after this one can go through them without another shuffle. A
    conversation is read as a stream: its texts are never held together.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    turn_kind = turns.schema["turn"].dataType.simpleString()
    ends = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = (F.when(ends == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(ends, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    placed = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("place", F.row_number().over(by_turn)).withColumn("copy", F.row_number().over(alike))
        .withColumn("fault", fault)
    )
    # Each conversation comes twice: its symbols alone, from which the edits are planned, then its turns.
    twice = F.explode(F.array(F.struct(F.lit(False).alias("full"), F.lit(None).cast("string").alias("text")),
                              F.struct(F.lit(True).alias("full"), F.col("text").alias("text"))))
    stream = (
        placed.withColumn("row", twice).select("conv_id", "row.full", "place", "turn", "role", "fault", "row.text")
        .sortWithinPartitions("conv_id", "full", "place")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, edits, current, types = None, None, None, None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              names=["conv_id", "turn", "was", "fault", "edit", "role", "text"])

        def inserted(edits: list[tuple[str, str]]) -> list[tuple]:
            return [(current, None, None, "", "I", role, "") for _, role in edits]

        for batch in batches:
            types = [batch.column(0).type, batch.column(3).type, *[pa.string()] * 5]
            rows: list[tuple] = []
            for conv, full, _, turn, role, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not full:
                    if edits is not None or plan is None:  # the turns of the conversation before are through
                        if edits is not None:
                            rows += inserted(next(edits))
                        plan, edits, current = Plan(), None, conv
                    plan.add(role[:1], fault)
                    continue
                if edits is None:
                    edits = plan.edits()
                *before, (edit, new) = next(edits)
                rows += inserted(before)
                rows.append((conv, turn, role, fault, edit, None, None) if edit == "D"
                            else (conv, turn, role, fault, edit, new or role, text))
            yield table(rows)
        if edits is not None:
            yield table(inserted(next(edits)))

    return stream.mapInArrow(
        run, f"conv_id {kind}, turn {turn_kind}, was string, fault string, edit string, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repaired_turns`: what was wrong and what the repair did.

    ``gaps`` counts the turn numbers that are missing between the least and the
    greatest, ``blank``, ``duplicate`` and ``truncated`` the turns by fault, and
    ``illegal`` the neighbours whose roles may not follow each other. ``cost``
    is that of all edits, ``audit`` their initials, and ``repaired_sha256`` a
    digest of the repaired turns, written as ``role:text`` on lines of their own.
    ``turns`` must come straight from the repair, as its order counts.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, int] = {}
        opened, current, last_turn, last_role, audit, digest, id_type = False, None, None, None, bytearray(), None, None

        def report() -> pa.RecordBatch:
            row = [current, *(found[c] for c in counts), audit.decode(), (digest or hashlib.sha256()).hexdigest()]
            types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                              names=["conv_id", *counts, "audit", "repaired_sha256"])

        done: list[pa.RecordBatch] = []
        for batch in batches:
            id_type = batch.column(0).type
            for conv, turn, was, fault, edit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not opened or conv != current:
                    if opened:
                        done.append(report())
                    found = dict.fromkeys(counts, 0)
                    opened, current, last_turn, last_role, audit, digest = True, conv, None, None, bytearray(), None
                if turn is not None:
                    found["gaps"] += max(0, turn - last_turn - 1) if last_turn is not None else 0
                    last_turn = turn
                if was is not None:
                    found["illegal"] += last_role is not None and last_role + was[:1] not in ("su", "ua", "au")
                    last_role = was[:1]
                if fault:
                    found[fault] += 1
                found["cost"] += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit]
                found["cost"] += CUT * (fault == "truncated" and edit != "D")
                audit += edit.encode()
                if edit != "D":
                    line = f"{role}:{text}".encode()
                    if digest is None:
                        digest = hashlib.sha256(line)
                    else:
                        digest.update(b"\n" + line)
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
                done = []
        if opened:
            yield report()

    return turns.mapInArrow(run, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
