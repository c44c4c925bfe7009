"""Repair of the structure of conversations.

A sound conversation may open with a system message; then user and assistant take
turns, and the assistant has the last word.  Rows that are blank or repeat an earlier
row of the conversation must go, others may be kept, given to the other speaker
(user or assistant) or deleted, and empty messages may be inserted.  Each edit has a
price, keeping a text that stops in mid-sentence too, and the cheapest repair is
taken; of equally cheap ones that whose edits, written as letters, sort first.

The repair is a Viterbi search over who spoke last.  The best edits that lead to each
state form a tree.  Its branches count who still needs them; as soon as all surviving
paths share the start of the tree, those edits are final.  Equal prices are decided
by the whole open part of both paths: their order is carried along, so that no path is
ever read again.

A conversation's rows are in order of turn, NULL turns first, then role and text.  They
pass through a task twice, at first without their texts, so a task holds one letter
for each row of a single conversation and never its texts.

A NULL text is blank.  A NULL or unknown role can't be kept.  Rows without a ``conv_id``
form one conversation.  Turns may be missing or repeated.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Prices of a row that is deleted, given to another speaker, inserted, or kept though cut off.
DELETE, REROLE, INSERT, CUT_OFF = 4, 3, 3, 3

SPACE = " \t\n\x0b\x0c\r"
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Who spoke last (nobody yet, or the role's initial), and who may speak next.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
STATES = tuple(NEXT)
COMPLETE = ("", "a")

REPAIRED = (
    "conv_id long, step long, edit string, turn long, role string, text string, "
    "fault string, old_role string"
)
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)
_BATCH_ROWS = 2000
_BATCH_CHARS = 1 << 22


class Standing(NamedTuple):
    """How the best path to a state compares with the others: its price above the
    cheapest, its place in the order of edits up to the last row, and the number of
    inserts since."""

    price: int
    place: int
    inserts: int


Trellis = tuple[Standing | None, ...]


def _edits_of(state: str, initial: str, fault: str | None) -> Iterator[tuple[str, str, int]]:
    """What may be done with a row: the edit, who spoke last then, and the price."""
    yield "D", state, DELETE
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault == "truncated" else 0
        if initial == NEXT[state] or (initial == "s" and not state):
            yield "K", initial, extra
        if initial != NEXT[state]:
            yield "R", NEXT[state], REROLE + extra


@cache
def _step(trellis: Trellis, initial: str, fault: str | None) -> tuple[Trellis, tuple]:
    """The trellis after one more row, and for each state where its path comes from
    and which edits it adds.  Standings are relative, so few differ."""
    best: dict[str, tuple] = {}
    for at, standing in enumerate(trellis):
        if standing is None:
            continue
        for letter, state, price in _edits_of(STATES[at], initial, fault):
            for inserts in range(3):
                # two paths that part before the last row differ in their place
                key = (
                    standing.price + price + INSERT * inserts,
                    standing.place,
                    "I" * standing.inserts + letter + "I" * inserts,
                )
                if state not in best or key < best[state][0]:
                    best[state] = key, at, letter, inserts
                state = NEXT[state]
    # whoever has let the assistant finish can drop a system message and go on alike
    for state, price in (("", DELETE), ("s", 0)):
        if state in best and best["a"][0][0] + price < best[state][0][0]:
            del best[state]
    cheapest = min(key[0] for key, *_ in best.values())
    ahead = {
        state: (key[1], key[2][: len(key[2]) - inserts]) for state, (key, _, _, inserts) in best.items()
    }
    places = sorted(set(ahead.values()))
    after = tuple(
        Standing(best[s][0][0] - cheapest, places.index(ahead[s]), best[s][3]) if s in best else None
        for s in STATES
    )
    moves = tuple((best[s][1], best[s][2] + "I" * best[s][3]) if s in best else None for s in STATES)
    return after, moves


class Branch:
    """A stretch of edits that ``users`` paths or further branches build on."""

    __slots__ = ("edits", "parent", "users")

    def __init__(self, parent: Branch | None, edits: str):
        self.parent, self.edits, self.users = parent, bytearray(edits, "ascii"), 1


class EditSearch:
    """The cheapest edits of one conversation, row by row."""

    def __init__(self) -> None:
        self.trellis: Trellis = (Standing(0, 0, 0), None, Standing(INSERT, 0, 1), Standing(2 * INSERT, 0, 2))
        self.root = Branch(None, "")
        self.heads = [Branch(self.root, ""), None, Branch(self.root, "I"), Branch(self.root, "II")]
        self.root.users = 3
        self.final = bytearray()

    def add(self, initial: str, fault: str | None) -> None:
        self.trellis, moves = _step(self.trellis, initial, fault)
        old = self.heads
        self.heads = [None if move is None else Branch(old[move[0]], move[1]) for move in moves]
        for head in self.heads:
            if head:
                head.parent.users += 1
        for head in old:
            while head:
                head.users -= 1
                head = head.parent if not head.users else None
        for at in range(len(self.heads)):
            self._join_single(at)
        # every path starts at the root, so what is there can't change any more
        if self.root.edits:
            self.final += self.root.edits
            self.root.edits.clear()

    def _join_single(self, at: int) -> None:
        """Join branches on the way to a head that nobody else builds on."""
        node = self.heads[at]
        while node and node.parent:
            above = node.parent
            if above.users == 1:
                above.edits += node.edits
                above.users = node.users
                for place, head in enumerate(self.heads):
                    if head is node:
                        self.heads[place] = above
                    while head:
                        if head.parent is node:
                            head.parent = above
                        head = head.parent
            node = above

    def finish(self) -> bytearray:
        """All edits of the cheapest repair."""
        ends = [at for at, state in enumerate(STATES) if state in COMPLETE and self.trellis[at]]
        node, open_part = self.heads[min(ends, key=lambda at: self.trellis[at])], []
        while node:
            open_part.append(bytes(node.edits))
            node = node.parent
        self.final += b"".join(reversed(open_part))
        return self.final


class Edit(NamedTuple):
    """One edit: the message as repaired, and what was wrong with its row."""

    conv_id: int | None
    step: int
    edit: str
    turn: int | None
    role: str | None
    text: str | None
    fault: str | None
    old_role: str | None


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[Edit]:
    """Edits of whole conversations; of each, the rows without texts come first."""
    search, edits, at, step, last = None, b"", 0, 0, ""

    def inserted() -> Iterator[Edit]:
        nonlocal at, step, last
        while at < len(edits) and edits[at] == ord("I"):
            at, step, last = at + 1, step + 1, NEXT[last]
            yield Edit(conversation, step, "insert", None, ROLES[last], "", None, None)

    conversation = None
    for batch in batches:
        for conv_id, again, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not again:
                if edits or search is None:
                    yield from inserted()
                    search, edits, at, step, last = EditSearch(), b"", 0, 0, ""
                conversation = conv_id
                search.add((role or "")[:1], fault)
                continue
            edits = edits or search.finish()
            yield from inserted()
            letter = chr(edits[at])
            at, step = at + 1, step + 1
            new_role = role
            if letter == "R":
                new_role = ROLES[NEXT[last]]
            if letter != "D":
                last = new_role[:1]
            yield Edit(conv_id, step, EDITS[letter], turn, new_role, text, fault, role)
    yield from inserted()


def _ordered(conversations: DataFrame) -> DataFrame:
    """Every row twice, conversations one after the other, with the row's first fault."""
    content = F.coalesce(F.rtrim("text", F.lit(SPACE)), F.lit(""))
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text"
    ).repartition("conv_id")
    earlier = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    equal = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    fault = (
        F.when(content == "", "blank")
        .when(F.row_number().over(equal) > 1, "duplicate")
        .when(~F.right(content, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return (
        rows.withColumn("place", F.row_number().over(earlier))
        .withColumn("fault", fault)
        .withColumn("again", F.explode(F.array(F.lit(False), F.lit(True))))
        .sortWithinPartitions("conv_id", "again", "place")
        .select("conv_id", "again", "turn", "role", F.when(F.col("again"), F.col("text")).alias("text"), "fault")
    )


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(waiting) >= _BATCH_ROWS or size > _BATCH_CHARS:
            yield _as_batch(waiting, schema)
            waiting, size = [], 0
    if waiting:
        yield _as_batch(waiting, schema)


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
    )


def _arrow_schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per edit, in order of ``step``: what was done, the message's ``turn``,
    ``role`` and ``text`` afterwards, and the ``fault`` and ``old_role`` of the row before.
    Rows with the edit ``delete`` are not part of the repaired conversation."""
    schema = _arrow_schema(REPAIRED)
    return _ordered(conversations).mapInArrow(lambda batches: _batches(_repair(batches), schema), REPAIRED)


class _Report:
    """Running totals of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit = bytearray()
        self.digest, self.started = hashlib.sha256(), False

    def add(self, edit: Edit) -> None:
        letter = edit.edit[0].upper()
        self.audit += letter.encode()
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[letter]
        if letter != "I":
            self._add_row(edit, letter != "D")
        if letter != "D":
            message = f"{edit.role}:{edit.text}"
            self.digest.update((f"\n{message}" if self.started else message).encode())
            self.started = True

    def _add_row(self, edit: Edit, stays: bool) -> None:
        if edit.fault:
            self.faults[edit.fault] += 1
            self.cost += CUT_OFF * (edit.fault == "truncated" and stays)
        if edit.turn is not None and edit.turn != self.last:
            self.turns += 1
            self.last = edit.turn
            self.first = edit.turn if self.first is None else self.first
        initial = (edit.old_role or "")[:1]
        if self.role is not None and self.role + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = initial

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (
            self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost,
            self.audit.decode(), self.digest.hexdigest(),
        )


def _reports(edits: Iterable[Edit]) -> Iterator[tuple]:
    report = None
    for edit in edits:
        if edit.step == 1:
            if report:
                yield report.row()
            report = _Report(edit.conv_id)
        report.add(edit)
    if report:
        yield report.row()


def report_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers (``gaps``), rows per fault,
    ``illegal`` neighbours, the price and letters of the repair, and a digest of the
    repaired messages, each as ``role:text`` on a line of its own."""
    schema = _arrow_schema(REPORT)
    return _ordered(conversations).mapInArrow(
        lambda batches: _batches(_reports(_repair(batches)), schema), REPORT
    )
