"""Quality classifier that learns a sparse ensemble of readable rules.

Boosted trees over statistics of labelled texts propose rules: each path from a root is a
conjunction of bounds on a few statistics. A logistic regression with an L1 penalty then weighs
all rules at once and drops most of them. What is left becomes one Spark column expression, so
scoring needs no model and no Python worker.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import UPPER, WORD, bring_back, set_aside, stored

#: A word that the next one repeats.
ECHO = r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)[\x20\x09-\x0D]+(?=\1(?![^\x20\x09-\x0D]))"
BRANCH = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def statistics(text: Column) -> dict[str, Column]:
    """What rules may bound, by name. Shares are per character or word; a text without any has zeros."""
    text = F.coalesce(text, F.lit(""))
    chars = F.length(text)
    share = lambda these: F.coalesce(F.try_divide(chars - F.length(F.translate(text, these, "")), chars), F.lit(0.0))
    words = F.regexp_count(text, F.lit(WORD))
    per_word = lambda count: F.coalesce(F.try_divide(count, words), F.lit(0.0))
    return {
        "log_chars": F.log1p(chars),
        "mean_word": per_word(chars),
        "echoes": per_word(F.regexp_count(text, F.lit(ECHO))),
        "symbols": share("#*$%&|<>@^~=+_\\{}[]"),
        "stops": share(".!?"),
        "pauses": share(",;:"),
        "digits": share("0123456789"),
        "capitals": share(UPPER),
        "lines": share("\n"),
    }


@dataclass(frozen=True)
class Rule:
    """Holds where each named statistic is above its lower and not above its upper bound."""

    bounds: tuple[tuple[str, float, float], ...]

    def condition(self) -> Column:
        limits = [F.col(n) > low for n, low, _ in self.bounds if low > -math.inf]
        return reduce(Column.__and__, limits + [F.col(n) <= high for n, _, high in self.bounds if high < math.inf])


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighed rules; their sum is the log odds of label 1."""

    rules: tuple[tuple[Rule, float], ...]
    base: float

    def score(self) -> Column:
        """The probability of label 1 (0 to 1) from columns named as in ``statistics``."""
        total = reduce(Column.__add__, [F.when(r.condition(), w).otherwise(0.0) for r, w in self.rules], F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def paths(model: GBTClassificationModel, names: list[str]) -> list[Rule]:
    """Each distinct path from a root to any node below it."""
    found = {}
    for tree in model.trees:
        branches: list[tuple[str, str, float]] = []
        for indent, feature, side, bound in BRANCH.findall(tree.toDebugString):
            branches = [*branches[: len(indent) - 2], (names[int(feature)], side, float(bound))]
            limits: dict[str, tuple[float, float]] = {}
            for name, kind, value in branches:
                low, high = limits.get(name, (-math.inf, math.inf))
                limits[name] = (max(low, value), high) if kind == ">" else (low, min(high, value))
            found[Rule(tuple((n, *limits[n]) for n in sorted(limits)))] = None
    return list(found)


def learn(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, trees: int, depth: int, penalty: float, max_rows: int, seed: int = 0) -> RuleEnsemble:
    """Rules for label 1 against 0, from the texts of about ``max_rows`` ids in ``labels`` (all, if fewer)."""
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    chance = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) < int((1 << 30) * min(1, max_rows / max(1, known.count())))
    picked = known.filter(chance).groupBy("id").agg(F.min("label").alias("label"))
    measures = statistics(F.col("text"))
    # The picked labels are few, so they go to the texts: no text is shuffled.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id").select("id", "label", *[c.alias(n) for n, c in measures.items()])
    sample = rows.groupBy("id").agg(F.min(F.struct("label", *measures)).alias("row")).select("id", "row.*")
    # One file of short rows, so that equal inputs give equal rules.
    sample = stored(sample.repartition(1).sortWithinPartitions("id"))
    total, mean = sample.agg(F.count("*"), F.avg("label")).first()
    if not total or mean in (0, 1):
        return RuleEnsemble((), 0.0 if not total else math.copysign(40, mean - 0.5))

    vectors = VectorAssembler(inputCols=list(measures), outputCol="features").transform(sample).coalesce(1).cache()
    proposed = paths(GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=256, seed=seed).fit(vectors), list(measures))
    vectors.unpersist()
    held = sample.select("label", *[r.condition().cast("double").alias(f"r{i}") for i, r in enumerate(proposed)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features").coalesce(1).cache()
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(held)
    held.unpersist()
    weighed = tuple((r, float(w)) for r, w in zip(proposed, fitted.coefficients, strict=True) if w)
    return RuleEnsemble(weighed, float(fitted.intercept))


def score_by_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    trees: int = 12,
    depth: int = 3,
    penalty: float = 1e-3,
    max_rows: int = 50_000,
) -> DataFrame:
    """``docs`` with ``score``: how likely label 1 is for each text, 0 to 1.

    ``labels`` names documents by id, with label 0 or 1; other labels and null ids are ignored.
    Rules are learned from the texts of about ``max_rows`` of them and see nothing but the text;
    an id that repeats counts once. Null and empty texts are scored like any other. With one
    label only every score is next to that label; with none it is 0.5.
    """
    ensemble = learn(docs, labels, id_col, text_col, label_col, trees, depth, penalty, max_rows)
    rows, names = set_aside(docs, text_col)
    measures = statistics(F.col(text_col))
    scored = rows.withColumns(measures).withColumn("score", ensemble.score()).drop(*measures)
    return bring_back(scored, docs, names)
