import datetime as dt

import pytest

from loanbook.operators import history
from loanbook.schema import PAYMENT_HISTORY

D = dt.date
AT = dt.datetime(2025, 1, 1)

# One facility's valid history; the 2024-06-30 row worsens within one bucket and the last row follows a gap.
HISTORY = [
    (D(2024, 1, 31), 100.0, 0.0, 90),
    (D(2024, 2, 29), 100.0, 100.0, 0),
    (D(2024, 3, 31), 100.0, 50.0, 10),
    (D(2024, 4, 30), 0.0, 25.0, 0),
    (D(2024, 5, 31), 100.0, None, 30),
    (D(2024, 6, 30), None, 80.0, 20),
    (D(2024, 10, 31), 100.0, 150.0, 60),
]
EXPECTED = [
    (0.0, None, 0, 0.0, 90),
    (1.0, None, 0, 0.5, 90),
    (0.5, None, 0, 0.5, 90),
    (1.0, 90, 0, 0.833333, 90),
    (None, 0, 1, 0.75, 90),
    (1.0, 10, 1, 1.0, 90),
    (1.5, 0, 1, 1.25, 60),
]


def payments(spark, rows, facility="F1"):
    data = [(facility, d, s, a, 1000.0, dpd, AT, "feed.csv") for d, s, a, dpd in rows]
    return spark.createDataFrame(data, PAYMENT_HISTORY)


def test_rolling_features_follow_rows_not_months(spark):
    got = history.rolling_features(payments(spark, HISTORY)).orderBy("period_end_date").collect()
    assert len(got) == len(EXPECTED)
    for row, (ratio, lag, rolled, avg3, max6) in zip(got, EXPECTED):
        assert row.payment_ratio == ratio
        assert row.dpd_3mo_ago == lag
        assert row.rolled_worse_3mo == rolled
        assert row.payment_ratio_trailing3_avg == pytest.approx(avg3, abs=1e-6)
        assert row.dpd_max_trailing6 == max6


def test_latest_snapshot_keeps_last_period_with_full_history_features(spark):
    other = payments(spark, HISTORY[:2], facility="F2")
    got = history.latest_snapshot(payments(spark, HISTORY).unionByName(other)).orderBy("facility_id").collect()
    assert [(r.facility_id, r.period_end_date) for r in got] == [("F1", D(2024, 10, 31)), ("F2", D(2024, 2, 29))]
    f1 = got[0]
    assert (f1.rolled_worse_3mo, f1.dpd_max_trailing6, f1.dpd_bucket) == (1, 60, "31-60")
    assert f1.payment_ratio_trailing3_avg == pytest.approx(1.25)


def test_gaps_and_history_stats_agree(spark):
    df = payments(spark, HISTORY)
    gaps = history.period_gaps(df).collect()
    assert [(g.previous_period, g.period_end_date, g.gap_days) for g in gaps] == [(D(2024, 6, 30), D(2024, 10, 31), 123)]
    stats = history.history_stats(df).first()
    assert (stats.periods, stats.gaps, stats.max_dpd) == (7, 1, 90)


def test_roll_rates_sum_to_one_per_from_bucket(spark):
    rates = history.roll_rates(history.rolling_features(payments(spark, HISTORY))).collect()
    total = {}
    for r in rates:
        total[r.from_bucket] = total.get(r.from_bucket, 0) + r.share
    assert all(abs(v - 1) < 1e-12 for v in total.values())
    assert sum(r.transitions for r in rates) == len(HISTORY) - 1
