"""The learned rules against a plain reading of them. All texts are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from loanbook.llm import rules
from tests.llm.conftest import rows_by_id

NAMED = "doc_id long, text string, quality int, score string, symbols int"
WORDS = "calm water runs past old mills while people read books under tall trees near home".split()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(WORDS[(i * k) % 15] + ("$%&" if i % 4 == 0 else "") for k in range(1, 20 + i % 9)) + ".", int(i % 4 != 0), "x", 7) for i in range(200)]
    odd = [(300, None, None, "x", 7), (301, "", 5, "x", 7), (301, "", 5, "x", 7), (None, "calm water.", None, "x", 7), (302, "ha " * 200_000, None, "x", 7), (303, "x" * 500_000, None, "x", 7)]
    return spark.createDataFrame(rows + odd, NAMED)


def test_scores_follow_the_rules(docs):
    fit = {"label_col": "quality", "trees": 4, "depth": 3, "penalty": 1e-3, "max_rows": 1000}
    ensemble = rules.learn(docs, docs, "doc_id", "text", **fit)
    assert 0 < len(ensemble.rules) < 40
    assert ensemble == rules.learn(docs.repartition(5), docs, "doc_id", "text", **fit)
    measured = docs.drop("score", "symbols").withColumns(rules.statistics(F.col("text"))).withColumn("score", ensemble.score())
    for row in measured.collect():
        odds = ensemble.base + sum(w for r, w in ensemble.rules if all(low < row[n] <= high for n, low, high in r.bounds))
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-odds)))


def test_statistics(spark):
    row = spark.createDataFrame([("Ab ab ab\nc, 12 $",)], "text string").select(*[c.alias(n) for n, c in rules.statistics(F.col("text")).items()]).first()
    assert row["echoes"] == pytest.approx(1 / 6) and row["digits"] == pytest.approx(2 / 16) and row["symbols"] == row["capitals"] == row["lines"] == 1 / 16


def test_odd_rows(docs):
    found = rules.score_by_rules(docs, docs)
    assert found.columns == docs.columns  # a column named score is replaced
    rows = rows_by_id(found)
    assert len(rows) == 206 and all(0 <= r["score"] <= 1 and r["symbols"] == 7 for r in rows)
    assert all((r["score"] > 0.5) == (r["quality"] == 1) for r in rows if r["quality"] in (0, 1))


def test_one_label_or_none(docs):
    scores = lambda labelled: {r.score for r in rules.score_by_rules(docs, labelled).collect()}
    assert scores(docs.limit(0)) == {0.5}
    assert min(scores(docs.filter("quality = 1"))) > 0.99 and max(scores(docs.filter("quality = 0"))) < 0.01
    assert rules.score_by_rules(docs.limit(0), docs).count() == 0
