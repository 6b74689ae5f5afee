"""Repaired conversations against a search through all edits, on made-up chat turns."""

import functools
import hashlib

import numpy as np
import pytest

from netpulse.llm import conversation_repair
from netpulse.llm.conversation_repair import DUE, KEPT, LETTERS, ROLES


def cheapest(turns):
    """Cost and audit of the cheapest repair of (initial, fault) turns, of equal ones the least."""
    @functools.lru_cache(None)
    def rest(i, place, inserted):
        ways = [(0, "")] if i == len(turns) and place in (0, 3) else []
        if inserted < 3:
            ways.append((2, "I", *rest(i, DUE[place], inserted + 1)))
        if i < len(turns):
            initial, fault = turns[i]
            late = int(fault == 3)
            ways.append((3, "D", *rest(i + 1, place, 0)))
            if fault not in (1, 2):
                ways.append((2 + late, "R", *rest(i + 1, DUE[place], 0)))
                if (place, initial) in KEPT:
                    ways.append((late, "K", *rest(i + 1, KEPT[place, initial], 0)))
        return min(((w[0] + (w[2] if len(w) > 2 else 0), w[1] + (w[3] if len(w) > 2 else "")) for w in ways), default=(10**9, ""))
    return rest(0, 0, 0)


@pytest.mark.parametrize("stretch", [1 << 14, 7, 1])
def test_audits_are_the_least_of_the_cheapest(monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    draw, planner = np.random.default_rng(stretch), conversation_repair.Planner()
    for _ in range(20):
        talks = [[(str(draw.choice(list("suaux"))), int(draw.choice([0, 0, 0, 1, 2, 3]))) for _ in range(draw.integers(1, 12))] for _ in range(40)]
        first = np.concatenate([np.arange(len(t)) == 0 for t in talks])
        turn, letters = planner([i for t in talks for i, _ in t], [f for t in talks for _, f in t], first)
        talk = (np.cumsum(first) - 1)[turn]
        assert ["".join(LETTERS[x] for x in letters[talk == k]) for k in range(len(talks))] == [cheapest(tuple(t))[1] for t in talks]


# Made up for the test: turns as (turn, role, text).
TALKS = {
    1: [(0, "user", "Hi."), (1, "assistant", "Hello!"), (2, "user", "Why?"), (3, "assistant", "Because.")],
    2: [(0, "system", "Be kind."), (1, "user", "So"), (4, "user", "So"), (5, "assistant", " \t\n")],
    3: [(None, None, None), (None, "", "")],
    4: [(7, "assistant", "One."), (7, "user", "Two."), (7, "user", "Two."), (9, "tool", "x" * 3000)],
    None: [(0, "user", "Is it?"), (1, "user", "It is.")],
}


def test_figures_and_repaired_turns(spark):
    rows = [(talk, turn, role, text, "mine") for talk, turns in TALKS.items() for turn, role, text in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(4)
    log = conversation_repair.repair(turns)
    got = {r.conv_id: r for r in conversation_repair.summaries(log).collect()}
    assert set(got) == set(TALKS)
    for talk, own in TALKS.items():
        own = sorted(((t, r or "", x or "") for t, r, x in own), key=lambda v: (v[0] or 0, v[1], hashlib.md5(v[2].encode()).hexdigest()))
        seen, marked = set(), []
        for _, role, text in own:
            marked.append((role[:1], 1 if not text.strip() else 2 if (role, text) in seen else 3 if text.strip()[-1] not in ".?!" else 0))
            seen.add((role, text))
        cost, audit = cheapest(tuple(marked))
        lines, place, turn = [], 0, iter(own)
        for letter in audit:
            _, role, text = (None, None, "") if letter == "I" else next(turn)
            if letter != "D":
                place = KEPT[place, role[:1]] if letter == "K" else DUE[place]
                lines.append(f"{role if letter == 'K' else ROLES[place]}:{text}")
        numbers = {t for t, _, _ in own} - {None}
        r = got[talk]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert (r.blank, r.duplicate, r.truncated) == tuple(sum(f == k for _, f in marked) for k in (1, 2, 3))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(marked, marked[1:]))
    kept = [r for r in log.where("edit <> 'D'").collect() if r.conv_id == 2]
    assert [r.role for r in kept] == ["system", "user", "assistant"] and kept[-1].text == ""


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.summaries(conversation_repair.repair(turns)).count() == 0
