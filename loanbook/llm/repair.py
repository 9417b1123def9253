"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn.
The edits are found as lightest derivations with Knuth's agenda. An item is (turns read, last
role) and its weight is (cost, audit), the audit being one letter per edit. Each edit deduces an
item from another, and never makes it lighter; so the lightest item on the agenda is final.
Of two derivations of one item with equal cost, neither audit is the start of the other.
Therefore whatever follows keeps their order, and long conversations can be derived in parts.

A task streams its conversations in order. A turn leaves as soon as all derivations that can
still win agree on its edit, so a very long conversation is not gathered.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
#: Last role and next role, by their initials.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
SOUND_ENDS = ("", "a")
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Pays for going on from any role as from any other: two insertions, and a system turn deleted.
CHANGE = 2 * INSERT + DELETE
PART = 32
SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@lru_cache(maxsize=1 << 16)
def lightest(turns: tuple[tuple[str, str], ...], last: str) -> dict[str, tuple[int, str]]:
    """The cost and audit of the lightest edits of ``turns`` (role initial, fault), for each role they can end on.

    ``last`` is the initial of the role before them, or empty.
    """
    agenda, final = [(0, 0, "", last)], {}
    while agenda:
        cost, read, audit, role = heappop(agenda)
        if (read, role) in final:
            continue
        final[read, role] = cost, audit
        follows = [b for a, b in NEXT if a == role and b != "s"]
        deduced = [(INSERT, 0, "I", to) for to in follows]
        if read < len(turns):
            initial, fault = turns[read]
            deduced.append((DELETE, 1, "D", role))
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault else 0
                deduced += [(REROLE + extra, 1, "R", to) for to in follows]
                if (role, initial) in NEXT:
                    deduced.append((extra, 1, "K", initial))
        for more, turn, edit, to in deduced:
            heappush(agenda, (cost + more, read + turn, audit + edit, to))
    return {role: weight for (read, role), weight in final.items() if read == len(turns)}


class Repair:
    """One conversation, turn by turn."""

    def __init__(self):
        self.open: deque[tuple[str, str]] = deque()
        self.underived: list[tuple[str, str]] = []
        self.best = {"": (0, "")}  # the audits of edits that are still open
        self.last, self.audit = "", []
        self.found = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.before: str | None = None
        self.turn: int | None = None

    def read(self, turn: int | None, role: str, text: str, repeated: bool) -> Iterator[tuple[str, str, str]]:
        """Take in a turn; gives the repaired turns (role, text, edit) that are now certain."""
        said = text.strip(SPACE)
        fault = "blank" if not said else "duplicate" if repeated else "" if said[-1] in ".!?" else "truncated"
        if fault:
            self.found[fault] += 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.found["illegal"] += 1
        if turn is not None:
            self.found["gaps"] += max(0, turn - self.turn - 1) if self.turn is not None else 0
            self.turn = turn
        self.before = role[:1]
        self.open.append((role, text))
        self.underived.append((role[:1], fault))
        if len(self.underived) == PART:
            self._derive()
            yield from self._settle(commonprefix([audit for _, audit in self.best.values()]))

    def close(self) -> Iterator[tuple[str, str, str]]:
        """The remaining turns; ``summary`` is complete after them."""
        self._derive()
        cost, audit = min(self.best[end] for end in SOUND_ENDS if end in self.best)
        yield from self._settle(audit)
        self.summary = {**self.found, "cost": cost, "audit": "".join(self.audit)}

    def _derive(self) -> None:
        reached: dict[str, tuple[int, str]] = {}
        for start, (cost, audit) in self.best.items():
            for role, (more, edits) in lightest(tuple(self.underived), start).items():
                weight = cost + more, audit + edits
                reached[role] = min(weight, reached.get(role, weight))
        least = min(cost for cost, _ in reached.values())
        self.best = {role: weight for role, weight in reached.items() if weight[0] <= least + CHANGE}
        self.underived = []

    def _settle(self, edits: str) -> Iterator[tuple[str, str, str]]:
        self.best = {role: (cost, audit[len(edits) :]) for role, (cost, audit) in self.best.items()}
        self.audit.append(edits)
        for edit in edits:
            role, text = ("", "") if edit == "I" else self.open.popleft()
            if edit != "D":
                role = role if edit == "K" else "assistant" if self.last == "u" else "user"
                self.last = role[:1]
                yield role, text, edit


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired turns of each conversation in order, and after them a row with its ``summary``.

    Rows are (id, position, role, text, edit, summary). Turns are taken by number, without a
    number first, then by role and text. An edit keeps a turn (K), changes its role to user or
    assistant (R, cost 1), deletes it (D, cost 2) or inserts an empty one (I, cost 5). Blank
    turns and those whose role and text came before have to go; a text that does not end in
    ``.``, ``!`` or ``?`` is truncated, and costs 5 unless it goes. Of the cheapest repairs that
    with the least audit wins. A turn's role counts by its first letter.

    ``summary`` counts missing turn numbers (``gaps``), each turn's first fault, and ``illegal``
    neighbours in the conversation as it came; it also has the ``cost`` and the ``audit`` with
    all edits. Null roles and texts are empty. Rows without an id belong to no conversation.
    One task streams a conversation; it holds the turns whose edit is not certain yet.
    """
    said = [F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))]
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), *said).filter("id is not null")
    order = [F.asc_nulls_first("turn"), "role", "text"]
    # Both sorts use this one exchange.
    rows = rows.repartition("id").withColumn("repeated", F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(order[0])) > 1)
    rows = rows.withColumn("numbered", F.col("turn").isNotNull()).withColumn("turn", F.coalesce("turn", F.lit(0)))
    rows = rows.sortWithinPartitions("id", "numbered", "turn", "role", "text", "repeated")
    columns = ["id", "position", "role", "text", "edit", "summary"]

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, current, position = None, None, 0
        for batch in batches:
            out = []

            def add(found: Iterator[tuple[str, str, str]]) -> None:
                nonlocal position
                for turn in found:
                    out.append((at, position, *turn, None))
                    position += 1

            for conversation, turn, role, text, repeated, numbered in batch.itertuples(index=False):
                if conversation != at or current is None:
                    if current:
                        add(current.close())
                        out.append((at, position, None, None, None, current.summary))
                    at, current, position = conversation, Repair(), 0
                add(current.read(turn if numbered else None, role, text, repeated))
            yield pd.DataFrame(out, columns=columns)
        if current:
            rest = list(current.close())
            out = [(at, position + i, *turn, None) for i, turn in enumerate(rest)]
            yield pd.DataFrame([*out, (at, position + len(rest), None, None, None, current.summary)], columns=columns)

    kind = turns.schema[id_col].dataType.simpleString()
    found = rows.mapInPandas(repair, f"id {kind}, position long, role string, text string, edit string, summary struct<{SUMMARY.replace(' ', ':').replace(',:', ',')}>")
    return found.withColumnRenamed("id", id_col)


def summarize(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its summary and ``sha256``, a digest of its repaired turns.

    Each turn is a line ``role:text``. ``repaired`` has to come as ``repair_conversations`` gives
    it, whose order this relies on.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        running = sha256()
        for batch in batches:
            out = []
            for conversation, position, role, text, summary in batch.itertuples(index=False):
                if summary is None:
                    running.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                else:
                    out.append({"id": conversation, **summary, "sha256": running.hexdigest()})
                    running = sha256()
            yield pd.DataFrame(out, columns=["id", *[c.split()[0] for c in SUMMARY.split(", ")], "sha256"])

    kind = repaired.schema[id_col].dataType.simpleString()
    rows = repaired.select(F.col(id_col).alias("id"), "position", "role", "text", "summary")
    return rows.mapInPandas(digest, f"id {kind}, {SUMMARY}, sha256 string").withColumnRenamed("id", id_col)
