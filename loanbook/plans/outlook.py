"""Forecasts for the portfolio as it stood at the last month end: cash flow, and exposure at risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import outlook
from loanbook.plans.early_warning import FORWARD_TRAINING_PANEL_SQL, build_panel
from loanbook.plans.validation import validated_snapshots
from loanbook.session import durable

#: The month end that forecasts start from, and the months that they cover.
TODAY, FORECAST_MONTHS = dt.date(2024, 12, 31), 84


def cash_flow_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per month to come, how much of today's exposure is repaid on schedule, falls due at maturity or stays open."""
    today = build_panel(spark, root, also=("scheduled_payment",)).filter(F.col("observation_date") == F.lit(TODAY))
    maturities = validated_snapshots(spark, root)[1].valid_facilities.select("facility_id", "maturity_date")
    return outlook.repayment_schedule(today.join(maturities, "facility_id"), TODAY + dt.timedelta(days=1), FORECAST_MONTHS)


def default_exposure_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """How much exposure could reach 90+ days past due within three months if many facilities default together."""
    columns = ("observation_date", "facility_id", "dpd_bucket", "outstanding_exposure", "label")
    panel = durable(build_panel(spark, root).filter("days_past_due < 90").select(*columns))
    return outlook.exposure_at_risk(panel.filter(F.col("observation_date") == F.lit(TODAY)), outlook.default_chances(panel))


# Reference SQL (DuckDB): every facility's balance, month after month.
CASH_FLOW_FORECAST_SQL = f"""
WITH RECURSIVE panel AS ({FORWARD_TRAINING_PANEL_SQL}),
known AS (
  SELECT * FROM payment_history WHERE reported_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY facility_id, period_end_date ORDER BY reported_at DESC, scheduled_payment NULLS LAST,
    actual_payment NULLS LAST, outstanding_exposure NULLS LAST, days_past_due NULLS LAST) = 1
),
matures AS (
  SELECT * FROM facilities WHERE facility_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY borrower_id NULLS LAST,
    facility_type NULLS LAST, credit_limit NULLS LAST, interest_rate NULLS LAST, disbursement_date NULLS LAST, maturity_date NULLS LAST) = 1
),
today AS (
  SELECT p.outstanding_exposure AS balance, CASE WHEN k.scheduled_payment > 0 AND NOT isnan(k.scheduled_payment) THEN k.scheduled_payment ELSE 0 END AS paid,
    greatest(date_trunc('month', maturity_date), DATE '2025-01-01') AS last, maturity_date
  FROM panel p JOIN known k USING (facility_id, period_end_date) JOIN matures USING (facility_id) WHERE observation_date = DATE '2024-12-31'
),
months AS (
  SELECT DATE '2025-01-01' AS due_month, balance AS opening, least(paid, balance) AS scheduled, paid, last, maturity_date FROM today
  UNION ALL
  SELECT CAST(due_month + INTERVAL 1 MONTH AS DATE), rest, least(paid, rest), paid, last, maturity_date
  FROM (SELECT *, CASE WHEN maturity_date IS NOT NULL AND due_month >= last THEN 0 ELSE opening - scheduled END AS rest FROM months)
  WHERE due_month < DATE '2031-12-01'
),
split AS (SELECT *, CASE WHEN maturity_date IS NOT NULL AND due_month = last THEN opening - scheduled ELSE 0 END AS due FROM months)
SELECT due_month, sum(opening) AS opening, sum(scheduled) AS scheduled, sum(due) AS due_at_maturity, sum(opening - scheduled - due) AS closing
FROM split GROUP BY due_month
"""
