"""Repair conversations so that their turns alternate, with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an assistant turn.
Each turn is kept (K), given the role that is due (R) or deleted (D), and empty turns are inserted (I). The
letters of all edits in order are the conversation's audit. Of equally cheap audits the least one is taken:

1. Going backwards over the turns gives the cost of the rest from every place: a turn and what came before it.
   The edits on cheapest ways are the nodes of a graph, each with its letter and the place it leads to.
2. These nodes are ranked by the least audits of 1, 2, 4, ... letters that start with them. Each doubling joins
   a node's rank with that of the best node where its letters end, and doubles the pointer to that end.
3. The least way from the start follows the doubled pointers, longest first.

Only roles and digests of the turns are sorted for this; afterwards the texts, shuffled once, meet their edits.
"""

from __future__ import annotations

import hashlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, Window

from netpulse.llm.text import SPACES, whole
from netpulse.session import ship_package

FAULTS = [None, "blank", "duplicate", "truncated"]
RETOLD, DELETED, INSERTED, CUT_OFF = 2, 3, 2, 1  # costs of a new role, a deletion, an insertion and a truncated turn that stays
# What came before: nothing, a system turn, a user turn, an assistant turn. A conversation may end after the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
LETTERS = "DIKR"
STRETCH = 1 << 14  # turns ranked at once
END = ((0, 4, 2, 0), tuple((q, "I", DUE[q], 0) for q in (SYSTEM, USER)))


def _edits_before(turn: tuple[str, int], rest: tuple[int, ...]) -> tuple[tuple[int, ...], tuple]:
    """Costs from each place before a turn (initial of its role, fault), less the smallest, and the edits on cheapest ways.

    ``rest`` has the costs after the turn. An edit is (place, letter, next place, turns passed).
    """
    initial, fault = turn
    late = CUT_OFF if fault == 3 else 0
    ways = []
    for q in range(4):
        ways.append((q, "D", q, 1, DELETED + rest[q]))
        if fault not in (1, 2):
            ways.append((q, "R", DUE[q], 1, RETOLD + late + rest[DUE[q]]))
            if (q, initial) in KEPT:
                ways.append((q, "K", KEPT[q, initial], 1, late + rest[KEPT[q, initial]]))
    costs = [min(w[4] for w in ways if w[0] == q) for q in range(4)]
    for _ in range(3):  # an insertion may follow another
        costs = [min(costs[q], INSERTED + costs[DUE[q]]) for q in range(4)]
    ways += [(q, "I", DUE[q], 0, INSERTED + costs[DUE[q]]) for q in range(4)]
    least = min(costs)
    return tuple(c - least for c in costs), tuple(w[:4] for w in ways if w[4] == costs[w[0]])


class Planner:
    """Finds the audits of many conversations at once. What follows from a turn and the costs behind it is worked out once."""

    def __init__(self):
        self.known, self.costs, self.edits = {}, [END[0]], [END[1]]

    def _step(self, turn: tuple[str, int], rest: tuple[int, ...]) -> int:
        costs, edits = _edits_before(turn, rest)
        self.costs.append(costs)
        self.edits.append(edits)
        return self.known.setdefault((turn, rest), len(self.costs) - 1)

    def __call__(self, initials: list[str], faults: list[int], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The turn of every edit and its letter's number, in order. ``first`` marks each conversation's first turn; the last edits may follow the last turn."""
        kinds, after = [], 0
        for initial, fault, new in zip(reversed(initials), reversed(faults), first[::-1].tolist()):
            if not kinds or after < 0:
                kinds.append(0)
                after = 0
            turn, rest = (initial if initial in "sua" else "", fault), self.costs[after]
            after = self.known.get((turn, rest)) or self._step(turn, rest)
            kinds.append(after)
            after = -1 if new else after
        kinds = np.array(kinds[::-1])
        # Between the turns of a conversation, before its first and after its last one lies a border.
        starts = np.flatnonzero(first)
        opened = starts + np.arange(len(starts))
        turn_of = np.arange(len(kinds)) - np.searchsorted(opened, np.arange(len(kinds)), "right") + 1
        turn_of[np.append(opened[1:], len(kinds)) - 1] -= 1
        table = [(k, q, LETTERS.index(letter), to + 4 * passed) for k, edits in enumerate(self.edits) for q, letter, to, passed in edits]
        table = np.array(table)
        edges = np.searchsorted(table[:, 0], np.arange(len(self.edits) + 1))
        found, carried = [], np.zeros(0, np.int64)
        for a in range(0, len(kinds), STRETCH):
            own = kinds[a : a + STRETCH]
            n = edges[own + 1] - edges[own]
            rows = table[np.repeat(edges[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            border = np.repeat(np.arange(len(own)), n) * 4
            begin = np.concatenate([carried, 4 * (opened[(opened >= a) & (opened < a + len(own))] - a)])
            places, letters = least_ways(border + rows[:, 1], rows[:, 2], border + rows[:, 3], 4 * len(own) + 4, begin)
            inside = letters >= 0
            found.append((turn_of[places[inside] // 4 + a], letters[inside]))
            carried = places[places >= 4 * len(own)][:1] - 4 * len(own)  # a conversation that goes on
        return tuple(map(np.concatenate, zip(*found)))


def least_ways(source: np.ndarray, letter: np.ndarray, target: np.ndarray, n_places: int, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the least ways from ``begin``, one after the other, with the letter that leaves each; -1 at an end.

    Edges run from ``source`` to ``target``, without circles. No two edges of a place share a letter.
    """
    order = np.lexsort((letter, source))
    source, letter, end = source[order], letter[order], target[order]
    places = np.unique(source)
    first = np.searchsorted(source, places)
    rank, jumps = letter + 1, []
    while True:
        # The best edge of each place by what is ranked so far; places without edges rank lowest.
        best = np.full(n_places, -1)
        if len(source):
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(source))))
            at = np.flatnonzero(rank == least)[::-1]
            best[source[at]] = at
        jump = np.where(best >= 0, end[best] if len(end) else 0, np.arange(n_places))
        jumps.append(jump)
        following = best[end]
        if not (following >= 0).any():
            break
        pair = rank * (len(source) + 5) + np.where(following >= 0, rank[following], 0)
        rank = np.unique(pair, return_inverse=True)[1] + 1
        end = jump[end]
    way = begin
    for jump in reversed(jumps):
        further = jump[way]
        both = np.stack([way, further], axis=1)
        way = both[np.stack([np.ones(len(way), bool), further != way], axis=1)]
    return way, np.where(best[way] >= 0, letter[best[way]], -1)


def _plan(batches):
    """Adds ``edits`` to sorted turns: the letters of the edits up to each turn, and behind the last one."""
    planner, held = Planner(), []

    def settled(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        turns = pa.Table.from_batches(rows).combine_chunks()
        first = turns["place"].to_numpy() == 1
        turn, letters = planner(turns["initial"].to_pylist(), turns["fault"].to_pylist(), first)
        ends = np.searchsorted(turn, np.arange(len(first) + 1)).astype(np.int64)
        text = np.frombuffer(LETTERS.encode(), np.uint8)[letters].tobytes()
        edits = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(text)).cast(pa.string())
        keep = ["conv_id", "turn", "role", "digest", "place", "fault"]
        return pa.Table.from_arrays([*(turns[c] for c in keep), edits], [*keep, "edits"]).to_batches()

    for batch in batches:
        opened = np.flatnonzero(batch.column("place").to_numpy() == 1)
        if len(opened):  # all conversations but the last are complete
            whole_rows = [*held, batch.slice(0, opened[-1])] if opened[-1] else held
            if whole_rows:
                yield from settled(whole_rows)
            held = [batch.slice(opened[-1])]
        elif batch.num_rows:
            held.append(batch)
    if held:
        yield from settled(held)


LOG = pa.schema([
    ("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("fault", pa.string()), ("given_role", pa.string()), ("role", pa.string()), ("text", pa.string()),
])


def _apply(batches):
    """Rows of the edit log from turns that follow their own edits."""
    waiting, conversation, state = deque(), None, None
    for batch in batches:
        log = []
        for conv_id, turn, role, place, fault, edits, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "place", "fault", "edits", "text"))):
            if place is not None:
                waiting.append((fault, edits))
                continue
            if state is None or conv_id != conversation:
                conversation, state = conv_id, START
            fault, edits = waiting.popleft()
            for letter in edits:
                if letter in "IR":
                    state = DUE[state]
                elif letter == "K":
                    state = KEPT[state, role[:1]]
                new_role = role if letter in "KD" else ROLES[state]
                log.append((conv_id, None, letter, None, None, new_role, "") if letter == "I" else (conv_id, turn, letter, FAULTS[fault], role, new_role, text))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*log) if log else [[]] * len(LOG), LOG)], schema=LOG)


def repair(turns: DataFrame) -> DataFrame:
    """The edit log of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): one row per edit.

    ``edit`` is its letter; without the rows marked D, ``role`` and ``text`` are the repaired conversation.
    ``fault`` is a turn's first fault: ``blank`` (only white space), ``duplicate`` (role and text came
    before in the conversation) or ``truncated`` (no full stop, question or exclamation mark at the end).
    Blank and duplicate turns must go. ``given_role`` is the role before the repair; it, ``turn`` and
    ``fault`` are null for insertions. The rows of a conversation stand together and in order within one partition.

    Turns are taken by ``turn``, nulls first, then by role and a digest of the text. A null role or text counts
    as an empty one. A role is known by its first letter. A null ``conv_id`` is a conversation like others. An
    empty table gives an empty log. Other columns are left out. A task holds the roles and digests of one
    conversation at a time, never its texts.
    """
    ship_package()
    role, text = whole("role"), whole("text")
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.md5(text.cast("binary")).alias("digest"), text.alias("text"))
    trimmed = F.btrim("text", F.lit(SPACES))
    marked = turns.select("conv_id", "turn", "role", "digest", (trimmed == "").alias("blank"), (~F.substring(trimmed, -1, 1).isin(".", "?", "!")).alias("open"))
    marked = marked.repartition("conv_id")
    marked = marked.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")))
    marked = marked.withColumn("fault", F.when(F.col("blank"), 1).when(F.col("copy") > 1, 2).when(F.col("open"), 3).otherwise(0))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "digest", "copy"))
    marked = marked.select("conv_id", "turn", "role", "digest", place.alias("place"), "fault", F.substring("role", 1, 1).alias("initial"))
    planned = marked.sortWithinPartitions("conv_id", "place").mapInArrow(_plan, "conv_id long, turn long, role string, digest string, place int, fault int, edits string")
    both = planned.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", "turn", "role", "digest", F.col("place").asc_nulls_last())
    return both.mapInArrow(_apply, "conv_id long, turn long, edit string, fault string, given_role string, role string, text string")


class _Summary:
    """Running figures of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.faults, self.illegal, self.cost, self.audit = conv_id, [None, None, 0], dict.fromkeys(FAULTS, 0), 0, 0, []
        self.role_before, self.text, self.empty = None, hashlib.sha256(), True

    def add(self, turn: int | None, edit: str, fault: str | None, given_role: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": RETOLD, "D": DELETED, "I": INSERTED}[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            self.faults[fault] += 1
            self.illegal += self.role_before is not None and self.role_before[:1] + given_role[:1] not in ("su", "ua", "au")
            self.role_before = given_role
            if turn is not None and turn != self.turns[1]:
                self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
        if edit != "D":
            self.text.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        first, last, distinct = self.turns
        gaps = last - first + 1 - distinct if distinct else 0
        return self.conv_id, gaps, *(self.faults[f] for f in FAULTS[1:]), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


SUMMARY = pa.schema([*((c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def summaries(log: DataFrame) -> DataFrame:
    """One row per conversation of a log that comes straight from :func:`repair`.

    ``gaps``: turn numbers missing between the first and the last. ``blank``, ``duplicate`` and
    ``truncated``: turns by fault. ``illegal``: neighbouring turns whose roles can't follow each other.
    ``cost`` and ``audit`` of the edits, and a digest of the repaired ``role:text`` lines.
    """
    def sum_up(batches):
        running = None
        for batch in batches:
            ended = []
            for conv_id, *row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "edit", "fault", "given_role", "role", "text"))):
                if running is None or running.conv_id != conv_id:
                    ended += [running.row()] if running else []
                    running = _Summary(conv_id)
                running.add(*row)
            if ended:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ended), SUMMARY)], schema=SUMMARY)
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(running.row(), SUMMARY)], schema=SUMMARY)

    kinds = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return log.mapInArrow(sum_up, f"conv_id long, {kinds}")
