"""Exposure at risk against exact sums over every set of defaults, and its bounds on real tables."""

import math
import os
from itertools import product
from statistics import NormalDist

import numpy as np
import pytest

from loanbook.operators.outlook import exposure_at_risk
from loanbook.plans.outlook import default_exposure_at_risk
from tests.conftest import data_root

N = NormalDist()
STATES = [N.inv_cdf((i + 0.5) / 2000) for i in range(2000)]


def frames(spark, exposures, chances):
    """Made-up facilities, given as (bucket, exposure)."""
    rows = [(f"F{i}", bucket, float(e)) for i, (bucket, e) in enumerate(exposures)]
    facilities = spark.createDataFrame(rows, "facility_id string, dpd_bucket string, outstanding_exposure double")
    return facilities, spark.createDataFrame(list(chances.items()), "dpd_bucket string, chance double")


def chance_now(chance, state):
    return N.cdf((N.inv_cdf(chance) - math.sqrt(0.15) * state) / math.sqrt(0.85))


def check(rows, above):
    """``above(v)`` gives the chances that more than ``v``, and at least ``v``, defaults."""
    for r in rows:
        tail = 1 - r.level
        more, at_least = above(r.exposure_at_risk)
        assert more <= 4 * tail / 3 and at_least >= 2 * tail / 3


def test_few_facilities(spark):
    exposures, chances = [("30", 5), ("30", 7), ("60", 20), ("60", 1), ("30", 40), ("0", 100)], {"30": 0.1, "60": 0.3}
    found = exposure_at_risk(*frames(spark, exposures, chances)).collect()
    totals = {}
    for defaults in product((0, 1), repeat=5):
        odds = 1.0 * np.ones(len(STATES))
        for gone, (bucket, _) in zip(defaults, exposures):
            now = np.array([chance_now(chances[bucket], s) for s in STATES])
            odds = odds * (now if gone else 1 - now)
        lost = sum(e for gone, (_, e) in zip(defaults, exposures) if gone)
        totals[lost] = totals.get(lost, 0) + odds.mean()
    check(found, lambda v: (sum(p for t, p in totals.items() if t > v + 1e-6), sum(p for t, p in totals.items() if t >= v - 1e-6)))
    assert {(r.total_exposure, round(r.expected_exposure, 9)) for r in found} == {(173.0, 0.1 * 52 + 0.3 * 21)}
    assert found == exposure_at_risk(*frames(spark, exposures, chances)).collect()


def test_many_equal_facilities_follow_the_economy(spark):
    found = exposure_at_risk(*frames(spark, [("30", 1)] * 20_000, {"30": 0.05})).collect()
    shares = sorted(chance_now(0.05, s) * 20_000 for s in STATES)
    above = lambda v: sum(s > v for s in shares) / len(shares)
    check(found, lambda v: (above(v), above(v)))


def test_no_facilities_nothing_at_risk(spark):
    found = exposure_at_risk(*frames(spark, [], {"30": 0.1})).collect()
    assert [tuple(r) for r in found] == [(level, 0.0, 0.0, 0.0) for level in (0.9, 0.95, 0.99)]


def test_real_portfolio(spark):
    found = default_exposure_at_risk(spark, os.path.join(data_root(), "sf0.01")).orderBy("level").collect()
    amounts = [r.exposure_at_risk for r in found]
    assert 0 < amounts[0] < amounts[1] < amounts[2] < found[0].total_exposure
    assert found[0].expected_exposure == pytest.approx(found[2].expected_exposure) and found[0].expected_exposure < amounts[2]
