"""Hard negatives against a search of all rows. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from loanbook.llm.negatives import mine_negatives

NAMED = "vec_id long, embedding array<float>, label int"


def searched(rows, positives=5, negatives=3):
    rows = [(i, v, label) for i, v, label in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    expected = []
    for anchor in filter(lambda i: i % 50 == 0, whole):
        score = {i: sum(a * b for a, b in zip(whole[anchor], v)) for i, v in whole.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor]][:positives]:
            fits = [i for i in order if labels[i] != labels[anchor] and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            expected += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(fits[:negatives], 1)]
    return sorted(expected)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 1, (12, 8))
    made = [(i, (centres[i % 12] + rng.normal(0, 0.2, 8)).tolist(), int(rng.integers(4))) for i in range(900)]
    copied = [(i, made[100][1], i % 3) for i in range(900, 1300)]  # many equal vectors, so many ties
    zero = [(i, [0.0] * 8, i % 2) for i in range(1300, 1310)]
    broken = [(1350, None, 1), (1400, [math.nan] + [1.0] * 7, 1), (1450, [math.inf] * 8, 1), (1500, [1.0] * 8, None), (1550, [None] + [1.0] * 7, 1), (None, [1.0] * 8, 1)]
    return made + copied + zero + broken + [(1600, [1.0, 2.0], 1), (1650, [], 1)]


@pytest.mark.parametrize("piece_rows", [40, 100_000])
def test_equals_a_search_of_all_rows(spark, rows, piece_rows):
    found = mine_negatives(spark.createDataFrame(rows, NAMED), lambda i: i % 50 == 0, sample_rows=200, piece_rows=piece_rows)
    expected = searched(rows)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_tables_without_matches(spark):
    for rows in ([], [(0, [1.0], 1)], [(0, None, 1)], [(0, [1.0], 1), (1, [1.0], 1), (1, [0.8], 2), (1, [0.8], 2)]):
        found = mine_negatives(spark.createDataFrame(rows, NAMED), lambda i: i % 50 == 0)
        assert len(found.columns) == 6 and found.count() == (2 if len(rows) == 4 else 0)
