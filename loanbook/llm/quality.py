"""Quality scores by weak supervision.

Each rule looks at one measure of a text and votes for quality, against it, or abstains.
No labels are needed: expectation-maximisation estimates how accurate each rule is from how
the rules agree, and the votes, weighed by accuracy, give a document's probability of being
of quality. How much a vote against weighs depends on the corpus: where good texts pass nearly
every rule, a single one outweighs all votes for, and the result is as if all rules had to pass.

Everything runs as DataFrame expressions. The estimation works on the counts of distinct
vote patterns, of which there are at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import UPPER, WORD, stored

SYMBOLS = "#*$%&|<>"
MARKS = ".,;:!?"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """Votes for quality at ``good`` or below and against it at ``bad`` or above; abstains between."""

    name: str
    measure: str
    good: float
    bad: float


RULES = (
    Rule("few symbols", "try_divide(n_symbols, n_words)", 0.02, 0.1),
    Rule("few repeated phrases", "try_divide(n_repeat_words, n_words)", 0.1, 0.3),
    Rule("few repeated lines", "try_divide(n_dup_lines, n_lines)", 0.2, 0.5),
    Rule("ordinary punctuation", "try_divide(n_marks, n_words)", 0.3, 0.6),
    Rule("few capitals", "try_divide(n_capitals, word_chars)", 0.2, 0.5),
    Rule("varied words", "1 - try_divide(n_distinct, n_words)", 0.5, 0.75),
    Rule("ordinary word length", "abs(try_divide(word_chars, n_words) - 6)", 3, 8),
)


def _repeated_words() -> Column:
    """Words inside 3-word windows that the text has twice or more; ``windows`` holds (hash, place) sorted."""
    at = lambda i: F.get("windows", i)["hash"]
    twice = F.filter("windows", lambda w, i: at(i - 1).eqNullSafe(w["hash"]) | at(i + 1).eqNullSafe(w["hash"]))
    places = F.array_sort(F.transform(twice, lambda w: w["place"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words"))
    return F.aggregate(places, start, lambda s, p: F.struct(p.alias("last"), (s["words"] + F.least(F.lit(3), p - s["last"])).alias("words")))["words"]


def measure(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Counts per text; a null text has no words and no lines."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), text.alias("text")).select(id_col, F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), F.split("text", "\n", -1).alias("lines"))
    rows = rows.select(id_col, "words", F.array_join("words", "").alias("joined"), F.filter("lines", lambda x: x.rlike(WORD)).alias("lines"))
    window = lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("place"))
    places = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("windows", F.sort_array(F.transform(places, window)))
    chars = F.length("joined")
    without = lambda these: chars - F.length(F.translate("joined", these, ""))
    counts = {
        "n_words": F.size("words"),
        "word_chars": chars,
        "n_symbols": without(SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(),
        "n_lines": F.size("lines"),
        "n_marks": without(MARKS),
        "n_capitals": without(UPPER),
        "n_distinct": F.size(F.array_distinct("words")),
    }
    return rows.select(id_col, *[c.cast("long").alias(n) for n, c in counts.items()])


def _vote(rule: Rule) -> Column:
    """1, -1 or 0; a measure that is undefined, as in a text without words, abstains."""
    value = F.expr(rule.measure)
    return F.when(value <= rule.good, 1).when(value >= rule.bad, -1).otherwise(0)


def _probability(passed: list[float], caught: list[float], prior: float) -> Column:
    """The probability of quality, given the array ``votes``."""
    log_odds = F.lit(math.log(prior / (1 - prior)))
    for i, (p, c) in enumerate(zip(passed, caught, strict=True)):
        vote = F.get("votes", F.lit(i))
        log_odds += F.when(vote > 0, math.log(p / (1 - c))).when(vote < 0, math.log((1 - p) / c)).otherwise(0.0)
    return 1 / (1 + F.exp(-log_odds))


def estimate_accuracy(votes: DataFrame, rules: int, rounds: int = 50, tolerance: float = 1e-4) -> tuple[list[float], list[float], float]:
    """How often each rule passes good texts and catches bad ones when it votes, and the share of good texts.

    A bad text usually has one fault, so most rules vote for it: the two rates differ, and a
    vote against weighs more. They start at 0.999 and 0.4, which also count as 100 votes each,
    so rules that hardly vote keep about those values. Rules are written to spare good texts,
    so a rule passes at least 99.8 % of them: without this bound, a common fault that no other
    rule sees would be taken for a trait of good texts. ``votes`` has an array of 1, -1 and 0
    per text.
    """
    patterns = stored(votes.groupBy("votes").count().coalesce(1))
    passed, caught, prior = [0.999] * rules, [0.4] * rules, 0.8
    for _ in range(rounds):
        good, bad = F.col("count") * F.col("p"), F.col("count") * (1 - F.col("p"))
        sums = [F.sum("count"), F.sum(good)]
        for i in range(rules):
            vote = F.get("votes", F.lit(i))
            sums += [F.sum(F.when(c, n).otherwise(0.0)) for c, n in ((vote > 0, good), (vote != 0, good), (vote < 0, bad), (vote != 0, bad))]
        row = patterns.withColumn("p", _probability(passed, caught, prior)).agg(*sums).first()
        if not row[0]:
            break
        seen = [row[i : i + 4] for i in range(2, len(row), 4)]
        new_passed = [min(0.9999, max(0.998, (n[0] + 99.9) / (n[1] + 100))) for n in seen]
        new_caught = [min(0.99, max(0.15, (n[2] + 40) / (n[3] + 100))) for n in seen]
        moved = max(abs(x - y) for x, y in zip(passed + caught, new_passed + new_caught, strict=True))
        passed, caught, prior = new_passed, new_caught, min(0.99, max(0.05, row[1] / row[0]))
        if moved < tolerance:
            break
    return passed, caught, prior


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """Per row of ``docs``: its id, the measures, ``quality`` (a probability), ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words and those with over half of their words in
    repeated 3-word windows; they are never kept. Of the others, those with a quality of at
    least ``threshold`` are. Null and empty texts fail the base.
    """
    votes = F.array(*[_vote(r) for r in rules])
    rows = stored(measure(docs, id_col, text_col).withColumn("votes", votes))
    estimates = estimate_accuracy(rows, len(rules))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumns({"quality": _probability(*estimates), "base_failed": failed})
    return rows.withColumn("kept", ~failed & (F.col("quality") >= threshold)).drop("votes")
