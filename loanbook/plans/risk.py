"""Questions of credit risk over time: exposure, commitments, time to default, scorecard bins and drifting balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import disclosure, exposure, retention, scorecard, survival
from loanbook.plans.early_warning import build_panel, past_and_later
from loanbook.plans.features import build_features
from loanbook.plans.validation import VALIDATION_CTES, validated_snapshots
from loanbook.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from loanbook.session import durable, job_path
from loanbook.sources.tables import read_table


def borrower_exposure_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each borrower's facilities, limits, exposure and worst delinquency on every date one of them reported."""
    v = validated_snapshots(spark, root)[1]
    return exposure.exposure_timeline(v.valid_payments, v.valid_facilities)


def borrower_peak_commitment(spark: SparkSession, root: str) -> DataFrame:
    """The most credit and the most facilities each borrower ever had open at the same time, and since when."""
    return exposure.peak_commitment(validated_snapshots(spark, root)[1].valid_facilities)


def time_to_default_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per risk tier, the share of facilities that stay below 90 days past due up to each month on book."""
    v = validated_snapshots(spark, root)[1]
    return survival.time_to_default(v.valid_payments, v.valid_facilities, v.valid_borrowers)


def utilization_shift_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Facilities whose balance drifts away from what their payments explain, as when credit is suddenly drawn."""
    v = validated_snapshots(spark, root)[1]
    return exposure.drift_alerts(v.valid_payments, v.valid_facilities)


def scorecard_bins(spark: SparkSession, root: str) -> DataFrame:
    """Bins of every predictor with steadily rising or falling default rates, from the early-warning training rows."""
    training = past_and_later(build_panel(spark, root))[0]
    return scorecard.monotone_bins(durable(training.select(*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, "label")))


def facility_retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    """How many facilities that report in one month also do in any later one, estimated from stored sketches.

    The sketches lie in the query's state folder; ``retention.add_months`` adds later arrivals.
    """
    store = job_path(spark, "facility_retention_matrix", root)
    retention.add_months(read_table(spark, root, "payment_history"), store, first=True)
    return retention.retention_matrix(spark, store)


def protected_exposure_cube(spark: SparkSession, root: str) -> DataFrame:
    """Exposure for every mix of risk tier, industry and facility type, with totals, revealing no small group of borrowers."""
    return disclosure.protected_cube(build_features(spark, root))


# Reference SQL (DuckDB): each date looks its facilities up, each day counts what is open.

BORROWER_EXPOSURE_TIMELINE_SQL = VALIDATION_CTES + """,
rows AS (SELECT vp.*, vf.borrower_id, vf.credit_limit FROM vp JOIN vf USING (facility_id)),
dates AS (SELECT DISTINCT borrower_id, period_end_date AS reporting_date FROM rows),
standing AS (
  SELECT d.reporting_date, r.*, row_number() OVER (PARTITION BY d.borrower_id, d.reporting_date, facility_id ORDER BY period_end_date DESC) AS recency
  FROM dates d JOIN rows r ON r.borrower_id = d.borrower_id AND r.period_end_date <= d.reporting_date
)
SELECT borrower_id, reporting_date, count(*) AS facilities, sum(credit_limit) AS total_credit_limit, sum(outstanding_exposure) AS total_exposure,
  sum(outstanding_exposure) / sum(credit_limit) AS utilization, max(days_past_due) AS max_dpd, min(period_end_date) AS oldest_period
FROM standing WHERE recency = 1 GROUP BY ALL
"""
BORROWER_PEAK_COMMITMENT_SQL = VALIDATION_CTES + """,
used AS (SELECT * FROM vf WHERE maturity_date IS NULL OR maturity_date >= disbursement_date),
days AS (SELECT DISTINCT borrower_id, disbursement_date AS day FROM used),
totals AS (
  SELECT d.borrower_id, day, count(*) AS open, sum(credit_limit) AS total FROM days d JOIN used u
    ON u.borrower_id = d.borrower_id AND day >= disbursement_date AND (maturity_date IS NULL OR day <= maturity_date) GROUP BY ALL
),
peaks AS (SELECT *, max(total) OVER (PARTITION BY borrower_id) AS peak FROM totals)
SELECT borrower_id, max(open) AS peak_facilities, max(peak) AS peak_limit, min(CASE WHEN total >= peak * (1 - 1e-9) THEN day END) AS peak_limit_from
FROM peaks GROUP BY borrower_id
"""
TIME_TO_DEFAULT_CURVE_SQL = VALIDATION_CTES + """,
leaving AS (
  SELECT facility_id, min(period_end_date) FILTER (WHERE days_past_due >= 90) AS defaulted, max(period_end_date) AS last FROM vp GROUP BY facility_id
),
dated AS (
  SELECT risk_tier, defaulted, coalesce(defaulted, last) AS a, disbursement_date AS b
  FROM leaving JOIN vf USING (facility_id) JOIN vb ON vb.borrower_id = vf.borrower_id
),
timed AS (
  SELECT risk_tier, defaulted, CAST(trunc((year(a) - year(b)) * 12 + month(a) - month(b)
    + CASE WHEN a = last_day(a) AND b = last_day(b) THEN 0 ELSE (day(a) - day(b)) / 31.0 END) AS INTEGER) AS months_on_book
  FROM dated
),
counts AS (SELECT risk_tier, months_on_book, count(defaulted) AS defaults, count(*) - count(defaulted) AS censored FROM timed WHERE months_on_book >= 0 GROUP BY ALL),
risks AS (
  SELECT c.*, (SELECT sum(defaults + censored)::BIGINT FROM counts o WHERE o.risk_tier IS NOT DISTINCT FROM c.risk_tier AND o.months_on_book >= c.months_on_book) AS at_risk
  FROM counts c
)
SELECT risk_tier, months_on_book, at_risk, defaults, censored,
  product(1 - defaults / at_risk) OVER (PARTITION BY risk_tier ORDER BY months_on_book) AS survival
FROM risks
"""
