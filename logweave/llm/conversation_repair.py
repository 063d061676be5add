"""Repairs conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or has user and assistant turns by turns, maybe after
one system turn. The cheapest edits that make one sound are found turn by turn:
keep (K), give another role (R), delete (D), insert an empty turn (I). For each role
that the repaired conversation may end in so far, the cheapest list of edits is kept.
Of equally cheap lists, the one that is least in alphabetical order wins.

Lists that begin alike share the nodes of their beginning, so a further edit costs one
node whatever the length. Nodes know a rolling hash of their list and an ancestor
further up, which finds the first edit in which two lists differ in a logarithmic
number of steps.

What all lists have in common is final and is given out at once. A task therefore
streams through a conversation of any length and holds the turns since the lists last
agreed, plus a digest of each distinct turn to find repeats.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from logweave.llm.arrow import batch_of, id_types

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF = 3  # for a truncated turn that stays
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\v\f\r"
PRIME, BASE = (1 << 61) - 1, 1_000_003


class Turn(NamedTuple):
    turn: int | None
    role: str | None
    text: str | None
    fault: str | None = None


class Edit(NamedTuple):
    edit: str
    turn: int | None
    role: str | None
    text: str | None
    fault: str | None


class EditLists:
    """Lists of edits that share their beginnings. Node 0 is the empty list."""

    def __init__(self) -> None:
        self.letter, self.parent, self.jump, self.depth, self.code = [""], [0], [0], [0], [0]

    def add(self, parent: int, letter: str) -> int:
        """The list that goes on from ``parent`` with one more edit."""
        far = self.jump[parent]
        # Jumps double their length where two of one length meet.
        doubles = self.depth[parent] - self.depth[far] == self.depth[far] - self.depth[self.jump[far]]
        self.jump.append(self.jump[far] if doubles else parent)
        self.letter.append(letter)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.code.append((self.code[parent] * BASE + ord(letter)) % PRIME)
        return len(self.letter) - 1

    def first(self, node: int, length: int) -> int:
        """The list of the first ``length`` edits."""
        while self.depth[node] > length:
            node = self.jump[node] if self.depth[self.jump[node]] >= length else self.parent[node]
        return node

    def apart(self, a: int, b: int) -> tuple[int, int]:
        """Both lists up to the first edit in which they differ; equal where one begins with the other."""
        length = min(self.depth[a], self.depth[b])
        a, b = start = self.first(a, length), self.first(b, length)
        if a == b:
            return start
        while self.code[self.parent[a]] != self.code[self.parent[b]]:
            if self.code[self.jump[a]] != self.code[self.jump[b]]:
                a, b = self.jump[a], self.jump[b]
            else:
                a, b = self.parent[a], self.parent[b]
        if self.parent[a] != self.parent[b]:  # equal hashes of different lists: go through them edit by edit
            a, b = start
            while self.parent[a] != self.parent[b]:
                a, b = self.parent[a], self.parent[b]
        return a, b

    def before(self, a: int, b: int) -> bool:
        """Whether ``a`` comes first in alphabetical order. Neither begins with the other."""
        a, b = self.apart(a, b)
        return self.letter[a] < self.letter[b]

    def path(self, node: int, after: int = 0) -> list[int]:
        """The nodes that lead from ``after`` to ``node``."""
        nodes = []
        while node != after:
            nodes.append(node)
            node = self.parent[node]
        return nodes[::-1]


def following(last: str) -> str:
    """The role that comes after ``last``, by initials."""
    return "a" if last == "u" else "u"


class Repair:
    """Cheapest edits of one conversation. States are initials of the last role so far, "" before the first."""

    def __init__(self, together: int = 256):
        self.lists = EditLists()
        self.cheapest: dict[str, tuple[int, int]] = {"": (0, 0)}
        self.settled = ""
        self.waiting: list[Turn] = []
        self.together = self.limit = together
        self._insert()

    def _best(self, ways: list[tuple[int, int, str]]) -> tuple[int, int]:
        """Of ways (cost, list, further edit or none) the cheapest, with its list."""
        cost = min(way[0] for way in ways)
        nodes = [self.lists.add(node, letter) if letter else node for c, node, letter in ways if c == cost]
        best = nodes[0]
        for node in nodes[1:]:
            if self.lists.before(node, best):
                best = node
        return cost, best

    def _insert(self) -> None:
        """Reach roles by inserted turns where that is cheaper."""
        for role in ("u", "a"):
            ways = [(cost + COSTS[INSERT], node, INSERT) for state, (cost, node) in self.cheapest.items()
                    if following(state) == role]
            if role in self.cheapest:
                ways.append((*self.cheapest[role], ""))
            self.cheapest[role] = self._best(ways)
        # From the other states nothing is reached that this one doesn't reach for 4, or for nothing, more.
        cost = self.cheapest["a"][0]
        for state, more in (("", COSTS[DELETE]), ("s", 0)):
            if state in self.cheapest and self.cheapest[state][0] > cost + more:
                del self.cheapest[state]

    def add(self, turn: Turn) -> Iterator[Edit]:
        """Take the next turn; gives edits that have become final."""
        ways: dict[str, list[tuple[int, int, str]]] = {}
        initial, cut = (turn.role or "")[:1], CUT_OFF * (turn.fault == TRUNCATED)
        for state, (cost, node) in self.cheapest.items():
            ways.setdefault(state, []).append((cost + COSTS[DELETE], node, DELETE))
            if turn.fault in (BLANK, DUPLICATE):
                continue
            role = following(state)
            ways.setdefault(role, []).append((cost + COSTS[REROLE] + cut, node, REROLE))
            if initial == role or (initial, state) == ("s", ""):
                ways.setdefault(initial, []).append((cost + cut, node, KEEP))
        self.cheapest = {state: self._best(found) for state, found in ways.items()}
        self._insert()
        self.waiting.append(turn)
        if len(self.waiting) >= self.limit:
            yield from self._settle()
            self.limit = max(self.together, 2 * len(self.waiting))

    def _settle(self) -> Iterator[Edit]:
        """Give out the edits that all lists begin with, and forget their nodes."""
        old, nodes = self.lists, [node for _, node in self.cheapest.values()]
        common = nodes[0]
        for node in nodes[1:]:
            a, b = old.apart(common, node)
            common = a if a == b else old.parent[a]
        yield from self._apply(common)
        self.lists, moved = EditLists(), {common: 0}
        for node in nodes:
            for at in old.path(node, common):
                if at not in moved:
                    moved[at] = self.lists.add(moved[old.parent[at]], old.letter[at])
        self.cheapest = {state: (cost, moved[node]) for state, (cost, node) in self.cheapest.items()}

    def _apply(self, node: int) -> Iterator[Edit]:
        used = 0
        for letter in map(self.lists.letter.__getitem__, self.lists.path(node)):
            turn = Turn(None, None, "") if letter == INSERT else self.waiting[used]
            used += letter != INSERT
            role = turn.role
            if letter in (REROLE, INSERT):
                self.settled = following(self.settled)
                role = ROLES[self.settled]
            elif letter == KEEP:
                self.settled = role[:1]
            yield Edit(letter, turn.turn, role, turn.text, turn.fault)
        del self.waiting[:used]

    def finish(self) -> Iterator[Edit]:
        """The remaining edits, after the last turn."""
        ends = [(*self.cheapest[state], "") for state in ("", "a") if state in self.cheapest]
        yield from self._apply(self._best(ends)[1])


def with_faults(turns: Iterable[tuple]) -> Iterator[Turn]:
    """Turns (turn, role, text) of a conversation in order, each with its first fault."""
    seen = set()
    for turn, role, text in turns:
        digest = hashlib.blake2b(repr((role, text)).encode(), digest_size=16).digest()
        ending = (text or "").rstrip(WHITE)[-1:]
        fault = (BLANK if not ending else DUPLICATE if digest in seen
                 else TRUNCATED if ending not in ".!?" else None)
        seen.add(digest)
        yield Turn(turn, role, text, fault)


def edits_of(turns: Iterable[Turn], together: int = 256) -> Iterator[Edit]:
    """The cheapest edits of one conversation in order."""
    repair = Repair(together)
    for turn in turns:
        yield from repair.add(turn)
    yield from repair.finish()


def report_of(turns: Iterable[tuple]) -> tuple:
    """Faults, cost and edits of one conversation, and a digest of what comes out."""
    faults: Counter[str | None] = Counter()
    numbers: list[int] = []  # least and greatest turn number, and how many there are
    illegal, before = 0, None

    def counted() -> Iterator[Turn]:
        nonlocal illegal, before
        for turn in with_faults(turns):
            faults[turn.fault] += 1
            if turn.turn is not None:
                if not numbers:
                    numbers[:] = [turn.turn, turn.turn, 1]
                elif turn.turn != numbers[1]:
                    numbers[1:] = [turn.turn, numbers[2] + 1]
            initial = (turn.role or "")[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            yield turn

    cost, audit, digest = 0, [], hashlib.sha256()
    first = True
    for edit in edits_of(counted()):
        audit.append(edit.edit)
        cost += COSTS[edit.edit]
        if edit.edit != DELETE:
            cost += CUT_OFF * (edit.fault == TRUNCATED)
            digest.update(f"{'' if first else chr(10)}{edit.role}:{edit.text}".encode())
            first = False
    gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
    return (gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, "".join(audit), digest.hexdigest())


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conversation, turns in groupby(rows, itemgetter(0)):
        yield conversation, (turn[1:] for turn in turns)


def _in_order(conversations: DataFrame) -> DataFrame:
    """All turns of a conversation after one another; equal turn numbers by role and text."""
    return (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def repair(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation: conv_id, step from 0, edit, turn, role, text, fault.

    Rows other than those with edit D, in order of ``step``, are the repaired conversation.

    Turns are taken by number, missing numbers first. A blank or repeated turn has to go,
    and one that stays although its text ends in none of ``.!?`` costs extra. A null text
    is blank; a null role fits nowhere and needs another. Inserted turns have no number
    and an empty text. Rows without conv_id form one conversation. Other columns are
    ignored.
    """
    kind, arrow_kind = id_types(conversations, "conv_id")
    schema = pa.schema([("conv_id", arrow_kind), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                        ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conversation, step, *edit) for conversation, turns in _conversations(batches)
                for step, edit in enumerate(edits_of(with_faults(turns))))
        while part := list(islice(rows, 4096)):
            yield batch_of(part, schema)

    return _in_order(conversations).mapInArrow(
        edits, f"conv_id {kind}, step long, edit string, turn long, role string, text string, fault string")


def repair_reports(conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair takes, one row per conversation.

    conv_id; gaps, turn numbers left out; blank, duplicate and truncated turns, each counted
    by its first fault; illegal, neighbours whose roles don't follow one another; cost;
    audit, the edits' letters in order; repaired_sha256 of the repaired turns as lines
    ``role:text``. Rules are those of ``repair``.
    """
    kind, arrow_kind = id_types(conversations, "conv_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", arrow_kind), *((name, pa.int64()) for name in counts),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conversation, *report_of(turns)) for conversation, turns in _conversations(batches))
        while part := list(islice(rows, 1024)):
            yield batch_of(part, schema)

    return _in_order(conversations).mapInArrow(
        reports, f"conv_id {kind}, {', '.join(f'{name} long' for name in counts)}, audit string, repaired_sha256 string")
