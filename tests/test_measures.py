import datetime as dt
import hashlib

from pyspark.sql import functions as F

from loanbook.functions import measures as M


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_dpd_bucket_edges(spark):
    dpd = [0, 1, 15, 30, 31, 45, 60, 61, 75, 90, 91, 120, -5, None]
    got = values(spark, [(d,) for d in dpd], "days_past_due int", M.dpd_bucket())
    assert got == [
        "Current", "1-30", "1-30", "1-30", "31-60", "31-60", "31-60",
        "61-90", "61-90", "61-90", "90+", "90+", "1-30", "90+",
    ]


def test_vintage_months(spark):
    rows = [
        (dt.date(2024, 1, 1), dt.date(2023, 1, 1)),
        (dt.date(2024, 2, 29), dt.date(2024, 1, 31)),
        (dt.date(2024, 2, 29), dt.date(2024, 1, 30)),
        (dt.date(2023, 12, 15), dt.date(2024, 1, 1)),
        (dt.date(2023, 11, 15), dt.date(2024, 1, 1)),
    ]
    got = values(spark, rows, "period_end_date date, disbursement_date date", M.vintage_months())
    assert got == [12, 1, 0, 0, -1]


def test_utilization_ratio(spark):
    rows = [(1000.0, 500.0), (1000.0, 0.0), (0.0, 100.0), (100.0, 150.0), (-100.0, 50.0), (None, 50.0)]
    got = values(spark, rows, "credit_limit double, outstanding_exposure double", M.utilization_ratio())
    assert got == [0.5, 0.0, None, 1.5, None, None]


def test_payment_ratio(spark):
    rows = [(0.0, 100.0), (50.0, 100.0), (25.0, 0.0), (None, 100.0), (80.0, None), (150.0, 100.0)]
    got = values(spark, rows, "actual_payment double, scheduled_payment double", M.payment_ratio())
    assert got == [0.0, 0.5, 1.0, None, 1.0, 1.5]


def test_proxy_label(spark):
    rows = [(59, 0), (60, 0), (10, 1), (None, 0), (None, None)]
    got = values(spark, rows, "days_past_due int, rolled_worse_3mo int", M.proxy_label())
    assert got == [0, 1, 1, 0, 0]


def test_holdout_flag_matches_md5_rule(spark):
    ids = [f"F{i:010d}" for i in range(200)] + ["f 1", None]
    got = values(spark, [(i,) for i in ids], "facility_id string", M.holdout_flag())
    want = [i is not None and hashlib.md5(f"42:{i}".encode()).hexdigest()[:8] >= "c0000000" for i in ids]
    assert got == want
    assert 20 < sum(got) < 80


def test_finite_checks(spark):
    rows = [(1.0,), (0.0,), (-1.0,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,)]
    got = values(spark, rows, "x double", M.positive_finite("x"))
    assert got == [True, False, False, False, False, False, False]


def test_delay_days_rounds_down_from_utc_midnight(spark):
    rows = [
        (dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0)),
        (dt.date(2024, 1, 1), dt.datetime(2024, 1, 31, 23, 59, 59)),
        (dt.date(2024, 1, 1), dt.datetime(2024, 2, 1, 0, 0, 0)),
        (dt.date(2024, 1, 2), dt.datetime(2024, 1, 1, 12, 0, 0)),
    ]
    got = values(spark, rows, "period_end_date date, reported_at timestamp", M.delay_days())
    assert got == [0, 30, 31, -1]


def test_month_start_and_quarter(spark):
    df = spark.createDataFrame([(dt.date(2021, 8, 17),)], "d date")
    row = df.select(M.month_start("d"), M.quarter_label(F.col("d"))).first()
    assert row[0] == dt.date(2021, 8, 1) and row[1] == "2021-Q3"
