"""Conversations brought back to ``system? (user assistant)+`` by the cheapest edits.

Every row may be kept, given another role or deleted, and empty turns may be
inserted anywhere. Rows and the role that must come next span a lattice with
integer costs. The auction algorithm finds the shortest ways through it: a path
grows along its cheapest step, and where that step costs more than the node's
price says, the price rises and the path draws back. At the end a node's price
is the cost of the way that remains, so the steps whose cost equals the
difference of two prices are those of all cheapest repairs, and the first in
alphabetical order is read off them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}

# States are what came before: nothing, the system row, a user row, an assistant row. For each: the state and the role that may follow, by initial.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
DONE = (0, 3)


def steps(rows: str, node: int) -> list[tuple[str, int, int]]:
    """Edits possible at a node (four per row, one for each state), as ``(initial, cost, next node)`` in alphabetical order.

    ``rows`` has a letter for each row: its role's initial, as a capital if the
    text is truncated, or ``-`` if the row must go.
    """
    at, state = divmod(node, 4)
    wanted = "a" if state == 2 else "u"
    after = FOLLOWS[state][wanted]
    found = [("I", INSERT, 4 * at + after)]
    if at == len(rows):
        return found
    found.insert(0, ("D", DELETE, node + 4))
    row = rows[at]
    if row != "-":
        extra = TRUNCATED if row.isupper() else 0
        if row.lower() in FOLLOWS[state]:
            found.append(("K", extra, 4 * at + 4 + FOLLOWS[state][row.lower()]))
        found.append(("R", REROLE + extra, 4 * at + 4 + after))
    return found


def prices(rows: str) -> list[int]:
    """The cost of the cheapest way from each node to the end.

    Paths start from the last row first; each ends at a node whose price is
    final, after which the prices along it are final too. No way from a row is
    cheaper than the cheapest from the next one, so its prices start there.
    """
    price = [0] * (4 * len(rows) + 4)
    final = [False] * len(price)
    for state in DONE:
        final[4 * len(rows) + state] = True
    for origin in reversed(range(len(price))):
        if origin % 4 == 3 and origin + 4 < len(price):
            price[origin - 3 : origin + 1] = [min(price[origin + 1 : origin + 5])] * 4
        path = [origin]
        while not final[path[-1]]:
            node = path[-1]
            cost, best = min((cost + price[other], other) for _, cost, other in steps(rows, node))
            if price[node] < cost:
                price[node] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        for node in path:
            final[node] = True
    return price


@lru_cache(10_000)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of several, the first in alphabetical order."""
    price = prices(rows)
    node, edits = 0, []
    while node < 4 * len(rows) or price[node]:
        edit, _, node = next(step for step in steps(rows, node) if price[node] == step[1] + price[step[2]])
        edits.append(edit)
    return price[0], "".join(edits)


class _Audit:
    """Faults of one conversation's rows, taken in order. It keeps a letter and a digest of each row, not its text."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.rows, self.before = conv_id, [], [], None
        self.seen: set[bytes] = set()
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)

    def add(self, turn: int | None, initial: str, last: str, digest: bytes) -> None:
        if turn is not None and (not self.turns or self.turns[-1] != turn):
            self.turns.append(turn)
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = initial
        fault = "blank" if not last else "duplicate" if digest in self.seen else "truncated" if last not in ".!?" else None
        self.seen.add(digest)
        if fault:
            self.counts[fault] += 1
        initial = initial if initial in ("s", "u", "a") else "x"
        self.rows.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)

    def result(self) -> dict:
        gaps = self.turns[-1] - self.turns[0] + 1 - len(self.turns) if self.turns else 0
        cost, edits = cheapest_edits("".join(self.rows))
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": cost, "audit": edits}


AUDIT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.result())
                current = _Audit(conv_id)
            current.add(*row)
        yield pa.RecordBatch.from_pylist(done, AUDIT)
    if current:
        yield pa.RecordBatch.from_pylist([current.result()], AUDIT)


def _in_order(rows: DataFrame) -> DataFrame:
    """Rows with those of a conversation together and in order; a conversation is streamed through a task, never held there."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", F.col("turn").asc_nulls_first(), "role", "text")


def _rows(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        F.col("conv_id").cast("long"),
        F.lit(1).alias("part"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def audits(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``conversations(conv_id, turn, role, text)``.

    Rows are taken by turn, those without one first, equal turns by role and
    text. ``gaps`` counts the turns missing between the first and the last.
    ``blank``, ``duplicate`` (role and text seen before) and ``truncated`` (no
    mark at the end of the last sentence) count rows by their first fault,
    ``illegal`` counts neighbours whose roles can't follow each other.
    ``audit`` has a letter for each edit (keep, give another role, delete,
    insert) and ``cost`` their price. Null texts are blank, a null or unknown
    role must change. Rows without an id are one conversation. Other columns are ignored.
    """
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    digest = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256))
    rows = _in_order(_rows(conversations)).select("conv_id", "turn", F.substring("role", 1, 1), last, digest)
    return rows.mapInArrow(_audits, ", ".join(f"{f.name} {'string' if f.name == 'audit' else 'long'}" for f in AUDIT))


REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


class _Repair:
    """Applies the edits of one conversation to its rows as they come."""

    def __init__(self, conv_id: int | None, edits: str):
        self.conv_id, self.edits, self.at = conv_id, edits, 0
        self.rows = len(edits) - edits.count("I")
        self.state, self.position = 0, 0

    def _turn(self, text: str, role: str | None = None) -> dict:
        initial = role[0] if role else "a" if self.state == 2 else "u"
        self.state = FOLLOWS[self.state][initial]
        self.position += 1
        return {"conv_id": self.conv_id, "position": self.position, "role": role or ROLES[initial], "text": text}

    def add(self, role: str, text: str) -> Iterator[dict]:
        """What the next row becomes, with turns inserted before it and, after the last row, behind it."""
        yield from self._inserted()
        edit = self.edits[self.at]
        self.at += 1
        self.rows -= 1
        if edit != "D":
            yield self._turn(text, role if edit == "K" else None)
        if not self.rows:
            yield from self._inserted()

    def _inserted(self) -> Iterator[dict]:
        while self.edits[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._turn("")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done: list[dict] = []
        for conv_id, part, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if part:
                done.extend(current.add(role, text))
            else:
                current = _Repair(conv_id, text)
        yield pa.RecordBatch.from_pylist(done, REPAIRED)


def repaired(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role`` and ``text`` of every turn after the edits in ``found``, which ``audits`` made of the same rows.

    Turns of a conversation come together and in order. One whose rows all go has none.
    """
    # A conversation's edits travel as a row ahead of its turns.
    edits = found.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _in_order(edits.union(_rows(conversations))).select("conv_id", "part", "role", "text")
    return rows.mapInArrow(_repaired, "conv_id long, position long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[tuple] = []
    current = digest = None
    for batch in batches:
        for conv_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if position == 1:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.string()))], names=["conv_id", "repaired_sha256"])
            done = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, from turns that lie in order, as ``repaired`` returns them."""
    return turns.mapInArrow(_digests, "conv_id long, repaired_sha256 string")
