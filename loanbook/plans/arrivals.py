"""Queries that describe the snapshot feed as it arrives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import arrivals
from loanbook.sources.tables import read_table

AS_OF = dt.datetime(2024, 6, 30, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
AS_OF_PERIOD = dt.date(2024, 6, 30)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per period month: snapshots received, those more than 30 days late, their share and the worst delay."""
    return arrivals.late_arrivals(read_table(spark, root, "payment_history"), 30)


def restatement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Facility periods reported with two or more distinct value versions, with arrival span and DPD range."""
    return arrivals.restatements(read_table(spark, root, "payment_history"))


def as_of_portfolio_snapshot(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, period_cutoff: dt.date = AS_OF_PERIOD) -> DataFrame:
    """Each facility's latest snapshot as it was known at the cut-off, ignoring later arrivals."""
    return arrivals.as_of_snapshot(read_table(spark, root, "payment_history"), as_of, period_cutoff)


def approx_distinct_facilities_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per period month: snapshot rows and a HyperLogLog estimate of distinct reporting facilities."""
    return arrivals.distinct_facilities_monthly(read_table(spark, root, "payment_history"))


# Reference SQL (DuckDB) over the raw payment_history view.
LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT date_trunc('month', period_end_date)::DATE AS period_month,
    CAST(floor((epoch_us(reported_at) - epoch_us(period_end_date::TIMESTAMP AT TIME ZONE 'UTC')) / 86400000000.0)
      AS INTEGER) AS delay
  FROM payment_history WHERE period_end_date IS NOT NULL
)
SELECT period_month, count(*) AS rows, count(*) FILTER (WHERE delay > 30) AS late_rows,
  count(*) FILTER (WHERE delay > 30) / count(*) AS late_share, max(delay) AS max_delay_days
FROM d GROUP BY period_month
"""

RESTATEMENT_AUDIT_SQL = """
SELECT facility_id, period_end_date, count(*) AS rows,
  count(DISTINCT (scheduled_payment, actual_payment, outstanding_exposure, days_past_due)) AS versions,
  min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at,
  min(days_past_due) AS min_dpd, max(days_past_due) AS max_dpd
FROM payment_history WHERE facility_id IS NOT NULL AND period_end_date IS NOT NULL
GROUP BY facility_id, period_end_date
HAVING count(DISTINCT (scheduled_payment, actual_payment, outstanding_exposure, days_past_due)) >= 2
"""

AS_OF_PORTFOLIO_SNAPSHOT_SQL = """
WITH known AS (
  SELECT * FROM payment_history
  WHERE reported_at <= TIMESTAMPTZ '2024-06-30 23:59:59.999999+00' AND facility_id IS NOT NULL
    AND period_end_date IS NOT NULL AND period_end_date <= DATE '2024-06-30'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY period_end_date DESC, reported_at DESC,
    scheduled_payment ASC NULLS LAST, actual_payment ASC NULLS LAST, outstanding_exposure ASC NULLS LAST,
    days_past_due ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
  FROM known
)
SELECT facility_id, period_end_date, days_past_due,
  CASE WHEN days_past_due = 0 THEN 'Current' WHEN days_past_due <= 30 THEN '1-30'
    WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' ELSE '90+' END AS dpd_bucket,
  outstanding_exposure, reported_at
FROM ranked WHERE rn = 1
"""
