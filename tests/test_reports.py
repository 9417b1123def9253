import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loanbook.operators import history, reports
from loanbook.plans import features, validation
from loanbook.plans.arrivals import approx_distinct_facilities_monthly
from loanbook.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def built(spark):
    root = os.path.join(data_root(), "odd")
    feats = features.feature_table(spark, root).checkpoint()
    rolling = history.rolling_features(validation.valid_payments(spark, root))
    return feats, rolling


def test_forecast_keeps_the_portfolio_size(built):
    feats, rolling = built
    total = feats.count()
    steps = defaultdict(float)
    rows = reports.bucket_forecast(feats, history.roll_rates(rolling), 12).collect()
    for r in rows:
        steps[r.step] += r.expected_facilities
    assert sorted(steps) == list(range(13)) and len(rows) == 13 * 5
    assert all(v == pytest.approx(total) for v in steps.values())


def test_forecast_step_one_applies_the_matrix_once(spark, built):
    feats, rolling = built
    rates = history.roll_rates(rolling).collect()
    start = {r.dpd_bucket: r["count"] for r in feats.groupBy("dpd_bucket").count().collect()}
    share = defaultdict(float)
    leaving = {r.from_bucket for r in rates}
    for r in rates:
        share[(r.from_bucket, r.to_bucket)] = r.share
    for b in ("Current", "1-30", "31-60", "61-90", "90+"):
        if b not in leaving:
            share[(b, b)] = 1.0
    want = {
        to: sum(start.get(frm, 0) * share[(frm, to)] for frm in ("Current", "1-30", "31-60", "61-90", "90+"))
        for to in ("Current", "1-30", "31-60", "61-90", "90+")
    }
    got = {r.bucket: r.expected_facilities for r in reports.bucket_forecast(feats, history.roll_rates(rolling), 1).collect() if r.step == 1}
    assert got == pytest.approx(want)


def test_industry_shares_sum_to_one(built):
    feats, _ = built
    rows = reports.industry_concentration(feats).collect()
    assert sum(r.exposure_share for r in rows) == pytest.approx(1.0)
    assert min(r.exposure_rank for r in rows) == 1


def test_tier_matrix_rows_add_up(built):
    feats, _ = built
    per_tier = {r.risk_tier: r["count"] for r in feats.groupBy("risk_tier").count().collect()}
    for r in reports.tier_bucket_matrix(feats).collect():
        assert r.current + r.dpd_1_30 + r.dpd_31_60 + r.dpd_61_90 + r.dpd_90_plus == per_tier[r.risk_tier]


def test_quantiles_are_tier_values_near_their_rank(built):
    feats, _ = built
    values = defaultdict(list)
    for r in feats.filter(F.col("utilization_ratio").isNotNull()).select("risk_tier", "utilization_ratio").collect():
        values[r.risk_tier].append(r.utilization_ratio)
    for r in reports.utilization_quantiles(feats).collect():
        xs = sorted(values[r.risk_tier])
        n = len(xs)
        assert r.facilities == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r.risk_tier, q)


def test_approx_distinct_within_bound(spark):
    root = os.path.join(data_root(), "sf0.01")
    ph = read_table(spark, root, "payment_history").filter(F.col("period_end_date").isNotNull())
    exact = {
        r[0]: (r[1], r[2])
        for r in ph.groupBy(F.trunc("period_end_date", "month"))
        .agg(F.count(F.lit(1)), F.count_distinct("facility_id"))
        .collect()
    }
    got = approx_distinct_facilities_monthly(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, distinct = exact[r.period_month]
        assert r.rows == rows
        assert abs(r.approx_facilities - distinct) <= (1 if distinct < 20 else 0.05 * distinct)
