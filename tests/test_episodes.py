"""Episodes that streamed snapshots tell: the same whatever the order and size of the batches."""

import datetime as dt
import os

import pytest

from loanbook.schema import PAYMENT_HISTORY
from loanbook.streaming import episodes as E
from loanbook.streaming.payments import current_version_updates

MONITORS = [
    (current_version_updates, E.KEYS, E.cure_alerts),
    (E.version_updates, [*E.KEYS, *E.VALUE_COLUMNS], E.restatement_bursts),
    (E.repayment_updates, [*E.KEYS, "reported_at"], E.prompt_repayments),
    (E.winner_updates, [*E.KEYS, "reported_at"], E.version_history),
]


def snapshots(spark, rows):
    """Made-up snapshots of one facility: (period month, days past due, day of arrival in 2020, paid)."""
    start = dt.datetime(2020, 1, 1)
    values = [("F1", dt.date(2019 + m // 12, m % 12 + 1, 28), 10.0, paid, 100.0, dpd, start + dt.timedelta(days=day), "f") for m, dpd, day, paid in rows]
    return spark.createDataFrame(values, PAYMENT_HISTORY)


def test_a_second_default_counts_within_a_year_of_the_cure(spark):
    periods = [(0, 90), (1, 120), (2, 30), (3, 0), (4, 60), (15, 90), (16, 0), (29, 90), (30, None)]
    rows = snapshots(spark, [(month, dpd, month, 0.0) for month, dpd in periods])
    got = E.cure_alerts(current_version_updates(rows)).orderBy("period_end_date").collect()
    assert [(r.alert, r.period_end_date.isoformat(), r.since.isoformat()) for r in got] == [
        ("cured", "2019-04-28", "2019-01-28"),
        ("defaulted_again", "2020-04-28", "2019-04-28"),
        ("cured", "2020-05-28", "2020-04-28"),
    ]


def test_corrections_thirty_days_apart_are_one_burst(spark):
    rows = snapshots(spark, [(0, 0, 0, 1.0), (0, 0, 5, 1.0), (0, 30, 10, 1.0), (1, 0, 1, 1.0), (1, 30, 40, 1.0), (0, 60, 71, 1.0)])
    got = E.restatement_bursts(E.version_updates(rows)).orderBy("burst_start").collect()
    assert [(r.restatements, r.periods, (r.burst_end - r.burst_start).days) for r in got] == [(2, 2, 30), (1, 1, 0)]


def test_a_payment_repays_up_to_the_last_moment(spark):
    rows = snapshots(spark, [(0, 30, 0, 0.0), (1, 30, 1, 0.0), (0, 0, 2, 5.0), (2, 0, 45, 5.0), (3, 0, 46, 0.0), (4, 0, 47, float("nan"))])
    got = E.prompt_repayments(E.repayment_updates(rows)).orderBy("period_end_date").collect()
    assert [(r.period_end_date.month, r.days_to_repay) for r in got] == [(1, 45), (2, 44)]


def test_a_return_to_old_values_is_a_new_version(spark):
    rows = snapshots(spark, [(0, 0, 0, 1.0), (0, 0, 1, 1.0), (0, 30, 2, 1.0), (0, 0, 3, 1.0), (0, 0, 4, 1.0)])
    got = E.version_history(E.winner_updates(rows)).orderBy("version").collect()
    assert [(r.version, r.days_past_due, r.known_from.day, r.known_to and r.known_to.day) for r in got] == [(1, 0, 1, 3), (2, 30, 3, 4), (3, 0, 4, None)]
