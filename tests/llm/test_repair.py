"""Repairs against a search of all edits. All conversations are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from loanbook.llm.repair import repair_conversations, summarize

TURNS = "conv_id long, turn long, role string, text string, summary string"
SOUND = re.compile("(s?(ua)+)?")


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def searched(rows, most_inserts=3):
    """Cost, audit and repaired turns, from every way to edit a short conversation."""
    options = []
    for (role, text), fault in zip(rows, faults(rows), strict=True):
        extra = 5 * (fault == "truncated")
        kept = [(extra, "K", role, text), (1 + extra, "R", "user", text), (1 + extra, "R", "assistant", text)]
        options.append([(2, "D", None, None)] + (kept if fault in ("", "truncated") else []))
    inserts = [[(5, "I", r, "") for r in roles] for n in range(most_inserts) for roles in product(("user", "assistant"), repeat=n)]
    best = None
    # Insertions go before any turn and after the last one.
    steps = [inserts if i % 2 == 0 else [[o] for o in options[i // 2]] for i in range(2 * len(rows) + 1)]
    partial = [((0, ""), "", [])]
    for step in steps:
        grown = {}
        for (cost, audit), initials, turns in partial:
            for edits in step:
                now = initials + "".join(r[:1] for _, _, r, _ in edits if r is not None)
                if any(r is not None and not r for _, _, r, _ in edits) or not re.fullmatch("(s?(ua)*u?)?", now):
                    continue
                weight = cost + sum(e[0] for e in edits), audit + "".join(e[1] for e in edits)
                more = turns + [f"{r}:{t}" for _, _, r, t in edits if r is not None]
                grown[now, weight[1]] = weight, now, more
        partial = list(grown.values())
    best = min((p for p in partial if SOUND.fullmatch(p[1])), key=lambda p: p[0])
    return *best[0], hashlib.sha256("\n".join(best[2]).encode()).hexdigest()


def made(rng, size):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    return [(rng.choice(roles), rng.choice(["yes.", "no!", "why?", "cut off", "", " \n", f"text {rng.random()}."])) for _ in range(size)]


def test_equals_a_search_of_all_edits(spark):
    rng = random.Random(3)
    conversations = {i: made(rng, i % 5) for i in range(150)}
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in summarize(repair_conversations(spark.createDataFrame(rows, TURNS))).collect()}
    assert set(found) == {c for c, turns in conversations.items() if turns}
    for c, row in found.items():
        turns = conversations[c]
        assert (row.cost, row.audit, row.sha256) == searched(turns), turns
        assert [row.blank, row.duplicate, row.truncated] == [faults(turns).count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))


def derived(rows):
    """Cost and audit over whole conversations, one turn after the other."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def insert(best):
        for _ in range(4):
            for last, (cost, audit) in list(best.items()):
                for to in follow[last].replace("s", ""):
                    best[to] = min(best.get(to, (10**9, "")), (cost + 5, audit + "I"))
        return best

    best = insert(best)
    for (role, _), fault in zip(rows, faults(rows), strict=True):
        new = {}
        for last, (cost, audit) in best.items():
            ways = [(last, 2, "D")]
            if fault in ("", "truncated"):
                extra = 5 * (fault == "truncated")
                ways += [(to, 1 + extra, "R") for to in follow[last].replace("s", "")]
                ways += [(role[:1], extra, "K")] if role[:1] and role[:1] in follow[last] else []
            for to, more, edit in ways:
                new[to] = min(new.get(to, (10**9, "")), (cost + more, audit + edit))
        best = insert(new)
    return min(best[end] for end in ("", "a") if end in best)


@pytest.mark.parametrize("roles", [["user", "assistant"], ["user", "assistant", "tool", "system"], ["tool"]])
def test_long_conversations(spark, roles):
    rng = random.Random(len(roles))
    turns = [(roles[i % len(roles)] if rng.random() < 0.9 else "user", f"{i}{rng.choice(['.', '.', '.', ''])}") for i in range(5000)]
    rows = [(7, i, *t, "x") for i, t in enumerate(turns)]
    row = summarize(repair_conversations(spark.createDataFrame(rows, TURNS))).first()
    assert (row.cost, row.audit) == derived(turns)


def test_odd_turns(spark):
    rows = [(1, 5, "user", "late."), (1, None, "system", "first."), (1, 9, "assistant", "x" * 300_000 + "."), (1, 9, "assistant", "x" * 300_000 + ".")]
    rows += [(2, None, None, None), (2, None, None, None), (None, 1, "user", "no conversation."), (3, 1, "assistant", "alone.")]
    repaired = repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], TURNS))
    found = {r.conv_id: r for r in summarize(repaired).collect()}
    assert set(found) == {1, 2, 3}
    assert (found[1].gaps, found[1].duplicate, found[1].cost, found[1].audit) == (3, 1, 2, "KKKD")
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].sha256) == (0, 2, "DD", hashlib.sha256().hexdigest())
    assert (found[3].cost, found[3].audit) == (2, "D")
    turns = repaired.filter("summary is null").orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.position, r.role, r.edit) for r in turns] == [(1, 0, "system", "K"), (1, 1, "user", "K"), (1, 2, "assistant", "K")]
    assert summarize(repair_conversations(spark.createDataFrame([], TURNS))).count() == 0
