"""Repairs the structure of conversations: ``system?`` and then ``user``, ``assistant`` in turns.

Repairing is a deduction.  An item says that the first so many turns are dealt
with and which role came last; every edit deduces one item from another at a
cost.  As in Knuth's generalisation of Dijkstra's method, an agenda gives out
the item with the least (cost, edits) first.  No edit makes that value smaller,
so an item's first value is final, and the search ends once the goal comes up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # what edits cost; keeping a turn is free
BLANKS = " \t\n\v\f\r"
# Which role may follow which, by initials; conversations start after "" and end after "" or "a".
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
AT_ONCE = 256  # turns of a long conversation in one agenda

EDIT_FIELDS = [("number", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()),
               ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()),
               ("illegal", pa.bool_()), ("cost", pa.int64())]
EDITS = ("number long, turn long, edit string, role string, text string, fault string, "
         "illegal boolean, cost long")
REPORT_FIELDS = [("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                 ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()),
                 ("audit", pa.string()), ("repaired_sha256", pa.string())]
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


@lru_cache(maxsize=100_000)
def lightest_edits(turns: str, known: tuple[tuple[int, str, str], ...] = ((0, "", ""),),
                   to_end: bool = True) -> tuple[tuple[int, str, str], ...]:
    """The cheapest edits of some turns, as (cost, edits, last role); equal costs go by the edits' text.

    A turn is its role's initial, upper case if its text is cut off, or ``-``
    if it must go.  ``known`` are the values before the first turn.  With
    ``to_end`` only the goal comes back, otherwise every last role's value.
    """
    agenda, final, found = [(cost, edits, 0, last) for cost, edits, last in known], set(), []
    agenda.sort()
    while agenda:
        cost, edits, at, last = heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        if at == len(turns):
            if not to_end:
                found.append((cost, edits, last))
            elif last in ("", "a"):
                return ((cost, edits, last),)
        else:
            heappush(agenda, (cost + DELETE, edits + "D", at + 1, last))
            if (turn := turns[at]) != "-":
                more = cost + TRUNCATED * turn.isupper()
                if turn.lower() in FOLLOWS[last]:
                    heappush(agenda, (more, edits + "K", at + 1, turn.lower()))
                role = FOLLOWS[last][-1]
                heappush(agenda, (more + RETYPE, edits + "R", at + 1, role))
        heappush(agenda, (cost + INSERT, edits + "I", at, FOLLOWS[last][-1]))
    return tuple(found)


class _Conversation:
    """One conversation as its turns come in; edits leave as soon as they are certain."""

    def __init__(self, conv_id: object):
        self.conv_id, self.seen, self.before = conv_id, set(), None
        self.rows, self.turns, self.known = [], "", ((0, "", ""),)
        self.number, self.last = 0, ""

    def add(self, turn: int | None, role: str | None, text: str | None) -> Iterator[tuple]:
        role, text = role or "", text or ""
        key, end = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}"), text.rstrip(BLANKS)[-1:]
        fault = ("blank" if not end else "duplicate" if key in self.seen
                 else None if end in ".!?" else "truncated")
        self.seen.add(key)
        initial = role[:1]
        illegal = self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        kind = initial if initial in ("s", "u", "a") else "x"
        self.turns += "-" if fault in ("blank", "duplicate") else kind.upper() if fault else kind
        self.rows.append((turn, role, text, fault, illegal))
        if len(self.turns) == AT_ONCE:
            self.known = lightest_edits(self.turns, self.known, False)
            self.turns = ""
            sure = commonprefix([edits for _, edits, _ in self.known])
            self.known = tuple((cost, edits[len(sure):], last) for cost, edits, last in self.known)
            yield from self._apply(sure)

    def finish(self) -> Iterator[tuple]:
        yield from self._apply(lightest_edits(self.turns, self.known)[0][1])

    def _apply(self, edits: str) -> Iterator[tuple]:
        used = 0
        for edit in edits:
            self.number += 1
            role = ROLES[FOLLOWS[self.last][-1]]
            if edit == "I":
                row, cost = (None, role, "", None, False), INSERT
            else:
                row, used = self.rows[used], used + 1
                cost = {"D": DELETE, "R": RETYPE, "K": 0}[edit] + TRUNCATED * (
                    edit != "D" and row[3] == "truncated")
                if edit == "R":
                    row = (row[0], role, *row[2:])
            if edit != "D":
                self.last = row[1][:1]
            yield self.conv_id, self.number, row[0], edit, *row[1:], cost
        del self.rows[:used]


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Edits of all conversations, from turns in order."""
    now = None
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if now is None or now.conv_id != conv_id:
                if now:
                    yield from now.finish()
                now = _Conversation(conv_id)
            yield from now.add(*turn)
    if now:
        yield from now.finish()


def _report(edits: Iterator[tuple]) -> tuple:
    """What the edits of one conversation add up to."""
    faults, illegal, total, audit = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0, []
    first = last = None
    distinct, digest, between = 0, hashlib.sha256(), ""
    for _, _, turn, edit, role, text, fault, follows_badly, cost in edits:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if fault:
            faults[fault] += 1
        illegal, total = illegal + follows_badly, total + cost
        audit.append(edit)
        if edit != "D":
            digest.update(f"{between}{role}:{text}".encode("utf-8", "replace"))
            between = "\n"
    gaps = last - first + 1 - distinct if distinct else 0
    return gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()


def _in_order(conversations: DataFrame) -> DataFrame:
    columns = conversations.select("conv_id", F.col("turn").cast("long"), "role", "text")
    return columns.repartition("conv_id").sortWithinPartitions(*columns.columns)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)],
            schema=schema)


def repair(conversations: DataFrame) -> DataFrame:
    """Every edit of every conversation, in order: the turns that stay make up the repaired ones.

    Turns go by ``turn``, null first, then by role and text.  A ``fault`` is blank
    (no text; null counts as empty), duplicate (role and text came before) or
    truncated (no ``.``, ``!`` or ``?`` at the end).  ``edit`` is K (keep), R (give another
    role), D (delete) or I (insert an empty turn); ``illegal`` marks roles that
    may not follow the turn before.  Turns are read one after another and leave
    once their edits are certain, so only turns still in doubt are held in
    memory.  Columns beside conv_id, turn, role and text are left out; an empty
    table gives an empty one.
    """
    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield from _batches(_edits(chain([first], batches)),
                                pa.schema([("conv_id", first.schema[0].type), *EDIT_FIELDS]))

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return _in_order(conversations).mapInArrow(edits, f"conv_id {kind}, {EDITS}")


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the edits of :func:`repair` and a digest of the outcome.

    ``gaps`` counts the numbers missing between its turns.  ``repaired_sha256`` is
    that of the repaired turns as ``role:text``, with line breaks between.
    """
    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            rows = groupby(_edits(chain([first], batches)), key=itemgetter(0))
            yield from _batches(((conv_id, *_report(edits)) for conv_id, edits in rows),
                                pa.schema([("conv_id", first.schema[0].type), *REPORT_FIELDS]))

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return _in_order(conversations).mapInArrow(reports, f"conv_id {kind}, {REPORT}")
