"""Drifting balances and scorecard bins against plain readings of their rules."""

import datetime as dt
import math
import os
import random
from itertools import groupby

import pytest

from loanbook.operators import retention, scorecard
from loanbook.operators.exposure import drift_alerts, exposure_timeline, peak_commitment
from loanbook.plans.risk import facility_retention_matrix, scorecard_bins, utilization_shift_alerts
from loanbook.plans.validation import validated
from loanbook.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from loanbook.sources.tables import read_table
from tests.conftest import data_root

DAY = dt.date(2024, 1, 31)


def alerts(rows, limit):
    """CUSUM alerts of one facility's (period, balance, paid) rows."""
    found, sums, started = [], {"up": 0.0, "down": 0.0}, {}
    for (_, before, _), (day, balance, paid) in zip(rows, rows[1:], strict=False):
        paid = paid if paid is not None and math.isfinite(paid) else 0.0
        drift = (balance - max(before - paid, 0.0)) / limit
        for name, sign in (("up", 1), ("down", -1)):
            if sums[name] == 0:
                started[name] = day
            sums[name] = max(0.0, sums[name] + sign * drift - 0.02)
            if sums[name] > 0.05:
                found.append((day, name, started[name], sums[name]))
                sums[name] = 0.0
    return found


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_drift_alerts(spark, dataset):
    root = os.path.join(data_root(), dataset)
    v = validated(spark, root)[1]
    limits = dict(v.valid_facilities.select("facility_id", "credit_limit").collect())
    rows = v.valid_payments.select("facility_id", "period_end_date", "outstanding_exposure", "actual_payment").orderBy("facility_id", "period_end_date").collect()
    expected = {}
    for facility, history in groupby(rows, lambda r: r[0]):
        for day, name, started, shift in alerts([tuple(r)[1:] for r in history], limits[facility]):
            expected[facility, day] = name, started, pytest.approx(shift)
    found = {(r.facility_id, r.period_end_date): (r.direction, r.started, r["shift"]) for r in utilization_shift_alerts(spark, root).collect()}
    assert found == expected and {d for d, _, _ in found.values()} == {"up", "down"}


def test_planted_draw_is_found_and_steady_repayment_is_not(spark):
    day = lambda i: DAY + dt.timedelta(30 * i)
    steady = [("F1", day(i), 1000.0 - 30 * i, 30.0, 0) for i in range(12)]
    drawn = [("F2", day(i), 500.0 + (200 if i >= 6 else 0), 0.0 if i % 2 else None, 0) for i in range(12)]
    payments = spark.createDataFrame(steady + drawn, "facility_id string, period_end_date date, outstanding_exposure double, actual_payment double, days_past_due int")
    facilities = spark.createDataFrame([("F1", 1000.0), ("F2", 1000.0)], "facility_id string, credit_limit double")
    found = drift_alerts(payments, facilities).collect()
    assert [(r.facility_id, r.period_end_date, r.direction, r.started) for r in found] == [("F2", day(6), "up", day(6))]
    assert found[0]["shift"] == pytest.approx(0.18)
    assert drift_alerts(payments.limit(0), facilities).count() == 0


def test_commitments_that_touch_and_never_open(spark):
    d = lambda n: DAY + dt.timedelta(n)
    rows = [("A", 5.0, d(0), d(9)), ("A", 7.0, d(10), d(20)), ("A", 1.0, d(20), None), ("B", 3.0, d(5), d(4)), ("C", 2.0, d(0), d(0))]
    found = peak_commitment(spark.createDataFrame(rows, "borrower_id string, credit_limit double, disbursement_date date, maturity_date date"))
    assert sorted(map(tuple, found.collect())) == [("A", 2, 8.0, d(20)), ("C", 1, 2.0, d(0))]


def test_last_values_are_carried_forward(spark):
    d = lambda n: DAY + dt.timedelta(n)
    payments = [("F1", d(0), 10.0, 0), ("F1", d(60), 8.0, 30), ("F2", d(30), 5.0, 90), ("F2", d(60), 4.0, 0)]
    payments = spark.createDataFrame(payments, "facility_id string, period_end_date date, outstanding_exposure double, days_past_due int")
    facilities = spark.createDataFrame([("F1", "B", 20.0), ("F2", "B", 10.0)], "facility_id string, borrower_id string, credit_limit double")
    found = [tuple(r)[1:5] + tuple(r)[6:] for r in exposure_timeline(payments, facilities).orderBy("reporting_date").collect()]
    assert found == [(d(0), 1, 20.0, 10.0, 0, d(0)), (d(30), 2, 30.0, 15.0, 90, d(0)), (d(60), 2, 30.0, 12.0, 30, d(60))]


def closest_monotone(points, falls):
    """Fit of (rows, bads) in order by the min-max formula, as (fit, rows, bads) runs of equal fit."""
    sign = -1 if falls else 1
    mean = lambda i, j: sign * sum(b for _, b in points[i : j + 1]) / sum(n for n, _ in points[i : j + 1])
    size = range(len(points))
    return [max(min(mean(i, j) for j in size[k:]) for i in size[: k + 1]) for k in size]


@pytest.mark.parametrize("seed", range(4))
def test_bins_are_the_closest_monotone_fit(spark, seed):
    rng = random.Random(seed)
    slope = (0.03, -0.03, 0, 0.01)[seed]
    rows = []
    for _ in range(600):
        x = rng.randrange(25)
        label = int(rng.random() < 0.4 + slope * (x - 12))
        rows.append((label, *[rng.choice("ba") if rng.random() < 0.9 else None for _ in CATEGORICAL_COLUMNS], *[float(x) if rng.random() < 0.95 else math.nan for _ in NUMERIC_COLUMNS]))
    df = spark.createDataFrame(rows, ["label", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS])
    bins = [r for r in scorecard.monotone_bins(df).orderBy("predictor", "bin").collect()]
    for place, name in enumerate(NUMERIC_COLUMNS, 1 + len(CATEGORICAL_COLUMNS)):
        pairs = [(r[place], r[0]) for r in rows if not math.isnan(r[place])]
        lead = sum((a > b) - (a < b) for a, bad in pairs if bad for b, good in pairs if not good)
        values = sorted({x for x, _ in pairs})
        points = [(sum(x == v for x, _ in pairs), sum(x == v and bad for x, bad in pairs)) for v in values]
        fit = [round(f, 12) for f in closest_monotone(points, lead < 0)]
        runs = [[v for v, f in zip(values, fit, strict=True) if f == level] for level in dict.fromkeys(fit)]
        found = [(r.lower, r.upper) for r in bins if r.predictor == name and r.bin]
        assert found == [(run[0], run[-1]) for run in runs]
    total = sum(r[0] for r in rows)
    for r in bins:
        assert r.bad_rate == r.bads / r.rows
        shares = [max(n, 0.0001) for n in ((r.rows - r.bads) / (len(rows) - total), r.bads / total)]
        assert r.woe == pytest.approx(math.log(shares[0] / shares[1]))
    named = [(r.bin, r.category) for r in bins if r.predictor == CATEGORICAL_COLUMNS[0]]
    assert named == [(0, None), (1, "a"), (2, "b")]


def reporting(payments):
    months = {}
    for facility, day in payments.select("facility_id", "period_end_date").distinct().collect():
        if facility is not None and day is not None:
            months.setdefault(day.replace(day=1), set()).add(facility)
    return months


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_retention_is_close_to_the_exact_counts(spark, dataset):
    root = os.path.join(data_root(), dataset)
    months = reporting(read_table(spark, root, "payment_history"))
    found = {(r.from_month, r.to_month): (r.approx_facilities, r.approx_retained) for r in facility_retention_matrix(spark, root).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a < b}
    for (a, b), (facilities, retained) in found.items():
        assert abs(facilities - len(months[a])) <= max(1, 0.05 * len(months[a]))
        assert abs(retained - len(months[a] & months[b])) <= max(1, 0.05 * len(months[a] | months[b]))


def test_new_months_and_repeated_batches_add_to_the_sketches(spark, scratch):
    payments = read_table(spark, os.path.join(data_root(), "sf0.01"), "payment_history")
    parts = [payments.filter("period_end_date < '2022-01-01'"), payments.filter("period_end_date >= '2021-12-01'")]
    retention.add_months(parts[0], f"{scratch}/parts", first=True)
    for part in (parts[1], parts[1]):
        retention.add_months(part, f"{scratch}/parts")
    retention.add_months(payments, f"{scratch}/whole", first=True)
    whole, added = (sorted(map(tuple, retention.retention_matrix(spark, f"{scratch}/{name}").collect())) for name in ("whole", "parts"))
    assert added == whole
