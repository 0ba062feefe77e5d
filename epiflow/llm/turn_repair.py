"""Repair of conversations whose turns do not alternate.

A well-formed conversation is an optional system turn followed by pairs of a
user and an assistant turn, or empty.  The repair is a generalised LR parse:

* The parser of that grammar reduces a pair as soon as it ends, so the top of
  its stack says all that matters: ``START``, after the ``SYSTEM`` turn,
  ``ASKED`` (a user turn waits for its answer) or ``ANSWERED``.
* Every turn may be kept, given another role or deleted, and missing turns may
  be inserted, each at a cost.  All ways are followed at once in a
  graph-structured stack: one node per turn and top, linked to the node it came from.
* Ways with equal tops merge, and the one with the least (cost, edits) stays.
  Tops that have become too dear to win are dropped.

Turns stream through the parser in order.  As soon as all live tops come from
one node, everything before it is settled and leaves the stack, so memory holds
the few turns that are still open, not a whole conversation."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SYSTEM, ASKED, ANSWERED = range(4)
SHIFTS = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
EXPECTED = {START: "u", SYSTEM: "u", ASKED: "a", ANSWERED: "u"}
ENDINGS = {START: "", SYSTEM: "II", ASKED: "I", ANSWERED: ""}
EDITS = {"K": "Keep", "R": "Rerole", "D": "Delete", "I": "Insert"}
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}
MOST_INSERTS = 3  # more would come back to the same top
# whatever one top still leads to, any other reaches with two more inserts and a system turn deleted instead of kept
MOST_AHEAD = 2 * COSTS["I"] + COSTS["D"]
OPEN_TURNS = 64
BATCH_CHARS = 8_000_000
SPACE = " \t\n\x0b\x0c\r"

SCRIPT = "conv_id {}, place long, edit string, turn long, given_role string, role string, text string, fault string"
REPORT = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


@functools.cache
def moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """The cheapest edits (from top, to top, cost, edits) that take one turn, inserted turns before it included."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        top = start
        for inserts in range(MOST_INSERTS + 1):
            ways = [("D", top)]
            if fault not in ("blank", "duplicate"):
                ways += [("K", SHIFTS.get((top, initial))), ("R", SHIFTS[top, EXPECTED[top]])]
            for edit, end in ways:
                if end is not None:
                    cost = inserts * COSTS["I"] + COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
                    way = cost, "I" * inserts + edit
                    found[start, end] = min(found.get((start, end), way), way)
            top = SHIFTS[top, EXPECTED[top]]
    return [(start, end, *way) for (start, end), way in found.items()]


def fault_of(text: str, seen: bool) -> str | None:
    """The first fault of a turn: blank, duplicate or truncated."""
    end = text.rstrip(SPACE)[-1:]
    return "blank" if not end else "duplicate" if seen else None if end in ".!?" else "truncated"


class Repair:
    """The graph-structured stack of one conversation."""

    def __init__(self) -> None:
        self.tops = {START: (0, 0)}  # cost, and place in the order of all edits so far
        self.nodes: list[dict[int, tuple[int, str]]] = []  # by turn and top: the top before, and the edits since
        self.turns: list[tuple] = []
        self.begin, self.check_at = START, OPEN_TURNS

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        """Take the next turn; gives the edits that are settled by now."""
        best: dict[int, tuple[int, tuple[int, str], int]] = {}
        for start, end, cost, edits in moves(role[:1], fault):
            if start in self.tops:
                before, place = self.tops[start]
                way = before + cost, (place, edits), start
                best[end] = min(best.get(end, way), way)
        least = min(cost for cost, *_ in best.values())
        best = {end: way for end, way in best.items() if way[0] <= least + MOST_AHEAD}
        # edits of different tops never begin with one another, as each ends with what became of this turn
        order = {edits: i for i, edits in enumerate(sorted(edits for _, edits, _ in best.values()))}
        self.tops = {end: (cost, order[edits]) for end, (cost, edits, _) in best.items()}
        self.nodes.append({end: (start, edits[1]) for end, (_, edits, start) in best.items()})
        self.turns.append((turn, role, text, fault))
        if len(self.nodes) >= self.check_at:
            yield from self._settle(set(self.tops))
            self.check_at = 2 * len(self.nodes) + OPEN_TURNS

    def finish(self) -> Iterator[tuple]:
        """The remaining edits, with the turns that are missing at the end."""
        end = min(self.tops, key=lambda top: (self.tops[top][0] + len(ENDINGS[top]) * COSTS["I"], self.tops[top][1]))
        yield from self._settle({end})
        yield from self._written(ENDINGS[end], None)

    def _settle(self, tops: set[int]) -> Iterator[tuple]:
        last = len(self.nodes)
        while len(tops) > 1 and last:
            last -= 1
            tops = {self.nodes[last][top][0] for top in tops}
        if last:
            (top,), path = tops, []
            for node in reversed(self.nodes[:last]):
                top, edits = node[top]
                path.append(edits)
            for edits, turn in zip(reversed(path), self.turns[:last], strict=True):
                yield from self._written(edits, turn)
            del self.nodes[:last], self.turns[:last]

    def _written(self, edits: str, given: tuple | None) -> Iterator[tuple]:
        for edit in edits:
            turn, role, text, fault = (None, None, "", None) if edit == "I" else given
            new = role if edit in "KD" else ROLES[EXPECTED[self.begin]]
            if edit != "D":
                self.begin = SHIFTS[self.begin, new[:1]]
            yield EDITS[edit], turn, role, new, text, fault


def _scripts(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Edit scripts of conversations whose turns follow one another in order."""
    now, before, repair, place, rows, chars, kind = None, None, None, 0, [], 0, None

    def numbered(edits: Iterator[tuple]) -> Iterator[tuple]:
        nonlocal place
        for edit in edits:
            yield now[0], place, *edit
            place += 1

    def written() -> pa.RecordBatch:
        types = [kind, pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    for batch in batches:
        kind = batch["conv_id"].type
        for conv_id, turn, role, text, seen in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "seen")), strict=True):
            if now != (conv_id,):
                if repair:
                    rows.extend(numbered(repair.finish()))
                now, before, repair, place = (conv_id,), None, Repair(), 0
            # copies within one turn number follow one another
            fault = fault_of(text, seen or before == (turn, role, text))
            before = turn, role, text
            rows.extend(numbered(repair.add(turn, role, text, fault)))
            chars += len(text) + 100
            if rows and chars > BATCH_CHARS:
                yield written()
                rows, chars = [], 0
    if repair:
        rows.extend(numbered(repair.finish()))
        yield written()


def edit_script(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row per edit, in order:
    conv_id, place, edit (Keep, Rerole, Delete or Insert), turn, given_role, role,
    text and fault.  Without the deleted rows, role and text are the repaired conversation.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    Turns come in the order of turn (nulls first), then role and text.  A turn
    is blank without any character but white space, a duplicate if role and text
    came earlier, and truncated if it does not end with a full stop, exclamation
    or question mark; blank and duplicate turns are deleted.  A null role or text
    counts as one blank.  An empty table gives none."""
    given = turns.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    given = given.withColumn("digest", F.sha2("text", 256))
    # where a text came first is found by an aggregate, so a text that is repeated very often needs no task of its own
    when = F.struct(F.isnotnull("turn").alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"))
    firsts = given.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(F.min(when).alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    marked = given.join(firsts, same).select("conv_id", "turn", "role", "text", (when > F.col("first")).alias("seen"))
    schema = SCRIPT.format(given.schema["conv_id"].dataType.simpleString())
    names = [part.split(" ")[0] for part in schema.split(", ")]
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        lambda batches: _scripts(batches, names), schema)


class Report:
    """What one conversation's edits add up to."""

    def __init__(self) -> None:
        self.turns, self.first, self.last, self.previous = 0, None, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.audit, self.digest = 0, 0, bytearray(), None

    def add(self, edit: str, turn: int | None, given_role: str | None, role: str, text: str, fault: str | None) -> None:
        self.audit += edit[:1].encode()
        self.cost += COSTS[edit[:1]]
        if edit != "Insert":
            if turn is not None and turn != self.last:
                self.turns, self.first, self.last = self.turns + 1, turn if self.first is None else self.first, turn
            if self.previous is not None:
                self.illegal += self.previous[:1] + given_role[:1] not in ("su", "ua", "au")
            self.previous = given_role
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED_COST if fault == "truncated" and edit != "Delete" else 0
        if edit != "Delete":
            line = f"{role}:{text}".encode()
            if self.digest is None:
                self.digest = sha256(line)
            else:
                self.digest.update(b"\n" + line)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), (self.digest or sha256()).hexdigest()


def repair_report(script: DataFrame) -> DataFrame:
    """One row per conversation of an ``edit_script``: gaps (missing turn numbers),
    blank, duplicate and truncated turns, illegal neighbours, the cost, the edits'
    initials (``audit``), and a SHA-256 of the repaired conversation, whose lines
    are role:text.  Conversations are read in the order in which the script has them."""
    schema = REPORT.format(script.schema["conv_id"].dataType.simpleString())
    names = [part.split(" ")[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, report, rows, kind = None, None, [], pa.int64()
        for batch in chain(batches, [None]):
            for conv_id, place, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True) if batch is not None else ():
                if not place:
                    rows += [(now, *report.row())] if report else []
                    now, report = conv_id, Report()
                report.add(*edit)
            rows += [(now, *report.row())] if report and batch is None else []
            kind = kind if batch is None else batch["conv_id"].type
            if rows:
                types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                rows = []
    return script.mapInArrow(run, schema)
