"""Facility history, feature table and the reports and metrics that need no model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import history, metrics, reports
from loanbook.operators.models import with_holdout
from loanbook.plans.validation import VALIDATION_CTES, validated_snapshots
from loanbook.session import job_path
from loanbook.sources.sinks import stored_rows


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Every valid snapshot with its bucket, payment ratio and trailing DPD and payment features."""
    return history.rolling_features(validated_snapshots(spark, root)[1].valid_payments)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each facility's last valid period with trailing features computed over its whole history."""
    return history.latest_snapshot(validated_snapshots(spark, root)[1].valid_payments)


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """The facility feature table over the raw tables under ``root``."""
    _, v = validated_snapshots(spark, root)
    return history.feature_table(history.latest_snapshot(v.valid_payments), v.valid_facilities, v.valid_borrowers)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per facility: latest snapshot, facility and borrower columns, vintage and utilization.

    Also written as Parquet to the query's state folder.
    """
    return stored_rows(build_features(spark, root), job_path(spark, "feature_table", root))


def proxy_label(spark: SparkSession, root: str) -> DataFrame:
    """The proxy high-risk label of each facility: DPD of 60 or more, or rolled worse over three periods."""
    return history.labelled(build_features(spark, root)).select("facility_id", "label")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Each facility's reproducible hold-out flag from a hash of its id."""
    return with_holdout(build_features(spark, root)).select("facility_id", "is_holdout")


def delinquency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Facilities per risk tier and delinquency bucket with mean utilization; needs no model."""
    return reports.delinquency_summary(build_features(spark, root))


def tier_bucket_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Facilities per risk tier across the five delinquency buckets in severity order."""
    return reports.tier_bucket_matrix(build_features(spark, root))


def borrower_exposure_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Facilities, limits, exposure, utilization and worst delinquency per borrower."""
    _, v = validated_snapshots(spark, root)
    # Every valid facility has a valid borrower, so the roll-up needs no borrower join: partial sums
    # form before the shuffle by borrower, and a borrower with very many facilities is no hot task.
    facilities = v.valid_facilities.select("facility_id", "borrower_id", "credit_limit")
    return reports.borrower_rollup(history.latest_snapshot(v.valid_payments).join(facilities, "facility_id"))


def industry_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Exposure per industry with its share of the portfolio and a rank."""
    return reports.industry_concentration(build_features(spark, root))


def top_exposures(spark: SparkSession, root: str) -> DataFrame:
    """The twenty largest facility exposures, ties by facility id."""
    return reports.top_exposures(build_features(spark, root), 20)


def utilization_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of utilization per risk tier."""
    return reports.utilization_quantiles(build_features(spark, root))


def forward_default_label(spark: SparkSession, root: str) -> DataFrame:
    """Per valid period: whether the facility reaches 90+ DPD within the next 12 valid periods (NULL if unknown)."""
    return history.forward_default(rolling_features(spark, root), 12, 90)


def facility_month_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each facility's last valid snapshot per calendar month."""
    return history.month_snapshots(validated_snapshots(spark, root)[1].valid_payments)


def month_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """Bucket transitions between consecutive calendar months, a month without a snapshot being 'Missing'."""
    return history.month_roll_rates(facility_month_snapshot(spark, root))


def exposure_rollforward(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change in exposure by new, returning, growing, shrinking, missing and ended facilities."""
    return history.exposure_rollforward(facility_month_snapshot(spark, root))


def bucket_exposure_profile(spark: SparkSession, root: str) -> DataFrame:
    """How much outstanding exposure sits in each delinquency bucket."""
    return reports.bucket_exposure_profile(build_features(spark, root))


def roll_rate_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Transitions between delinquency buckets from one valid period to the next, with shares."""
    return history.roll_rates(rolling_features(spark, root))


def bucket_roll_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The bucket mix twelve periods ahead from repeated application of the roll rates."""
    return reports.bucket_forecast(build_features(spark, root), roll_rate_matrix(spark, root), 12)


def vintage_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative share of facilities that reached 60+ DPD by disbursement quarter and months on book."""
    _, v = validated_snapshots(spark, root)
    return history.vintage_curve(history.rolling_features(v.valid_payments), v.valid_facilities)


def monthly_portfolio_trend(spark: SparkSession, root: str) -> DataFrame:
    """Reporting facilities, exposure and delinquent share per calendar month."""
    return history.monthly_trend(validated_snapshots(spark, root)[1].valid_payments)


def facility_history_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per facility: valid periods, first and last period, worst DPD and calendar gaps."""
    return history.history_stats(validated_snapshots(spark, root)[1].valid_payments)


def period_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Every gap of more than 45 days between consecutive valid periods of a facility."""
    return history.period_gaps(validated_snapshots(spark, root)[1].valid_payments)


def stand_in_scores(spark: SparkSession, root: str) -> DataFrame:
    """Held-out facilities scored by dpd_max_trailing6 / 120, a model-free score with many ties."""
    rows = with_holdout(history.labelled(build_features(spark, root)))
    return rows.filter("is_holdout").select((F.col("dpd_max_trailing6") / 120.0).alias("score"), "label")


def score_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative class shares by descending stand-in score, one row per distinct score."""
    return metrics.score_curve(stand_in_scores(spark, root))


def ks_statistic(spark: SparkSession, root: str) -> DataFrame:
    """Class totals and the Kolmogorov-Smirnov gap of held-out stand-in scores."""
    return metrics.ks_statistic(stand_in_scores(spark, root))


def auc_exact(spark: SparkSession, root: str) -> DataFrame:
    """Class totals and the exact AUC of held-out stand-in scores, ties counted half."""
    return metrics.auc_exact(stand_in_scores(spark, root))


def auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """AUC of held-out stand-in scores from a ROC curve of at most 1,000 points."""
    return metrics.auc_binned(stand_in_scores(spark, root))


# Reference SQL (DuckDB): the history windows, snapshot, joins and reports restated in SQL.

FEATURE_CTES = VALIDATION_CTES + """,
rf AS (
  SELECT *,
    CASE WHEN days_past_due = 0 THEN 'Current' WHEN days_past_due <= 30 THEN '1-30'
      WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' ELSE '90+' END AS dpd_bucket,
    CASE WHEN scheduled_payment > 0 THEN actual_payment / scheduled_payment ELSE 1.0 END AS payment_ratio,
    lag(days_past_due, 3) OVER w AS dpd_3mo_ago,
    row_number() OVER (PARTITION BY facility_id ORDER BY period_end_date DESC) AS recency
  FROM vp WINDOW w AS (PARTITION BY facility_id ORDER BY period_end_date)
),
rolling AS (
  SELECT *,
    CASE WHEN dpd_3mo_ago IS NOT NULL AND days_past_due > dpd_3mo_ago THEN 1 ELSE 0 END AS rolled_worse_3mo,
    avg(payment_ratio) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS payment_ratio_trailing3_avg,
    max(days_past_due) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS dpd_max_trailing6
  FROM rf WINDOW w AS (PARTITION BY facility_id ORDER BY period_end_date)
),
snap AS (SELECT * FROM rolling WHERE recency = 1),
ft AS (
  SELECT b.borrower_id, s.facility_id, s.period_end_date, b.risk_tier, b.industry, b.years_in_business,
    b.annual_revenue, f.facility_type, f.credit_limit, f.interest_rate, f.collateral_value,
    s.outstanding_exposure, s.days_past_due, s.dpd_bucket,
    CAST(trunc((year(s.period_end_date) - year(f.disbursement_date)) * 12
      + month(s.period_end_date) - month(f.disbursement_date)
      + CASE WHEN s.period_end_date = last_day(s.period_end_date) AND f.disbursement_date = last_day(f.disbursement_date)
          THEN 0 ELSE (day(s.period_end_date) - day(f.disbursement_date)) / 31.0 END) AS INTEGER) AS vintage_months,
    CASE WHEN f.credit_limit > 0 THEN s.outstanding_exposure / f.credit_limit END AS utilization_ratio,
    s.rolled_worse_3mo, s.payment_ratio_trailing3_avg, s.dpd_max_trailing6
  FROM snap s JOIN vf f ON s.facility_id = f.facility_id JOIN vb b ON f.borrower_id = b.borrower_id
),
labelled AS (
  SELECT *, CASE WHEN days_past_due >= 60 OR rolled_worse_3mo = 1 THEN 1 ELSE 0 END AS label,
    substr(md5('42:' || facility_id), 1, 8) >= 'c0000000' AS is_holdout
  FROM ft
)"""

ROLLING_FEATURES_SQL = FEATURE_CTES + """
SELECT facility_id, period_end_date, days_past_due, dpd_bucket, payment_ratio, dpd_3mo_ago, rolled_worse_3mo,
  payment_ratio_trailing3_avg, dpd_max_trailing6 FROM rolling
"""
LATEST_SNAPSHOT_SQL = FEATURE_CTES + """
SELECT facility_id, period_end_date, scheduled_payment, actual_payment, outstanding_exposure, days_past_due,
  dpd_bucket, rolled_worse_3mo, payment_ratio_trailing3_avg, dpd_max_trailing6 FROM snap
"""
FEATURE_TABLE_SQL = FEATURE_CTES + "SELECT * FROM ft"
PROXY_LABEL_SQL = FEATURE_CTES + "SELECT facility_id, label FROM labelled"
HOLDOUT_SPLIT_SQL = FEATURE_CTES + "SELECT facility_id, is_holdout FROM labelled"
DELINQUENCY_SUMMARY_SQL = FEATURE_CTES + """
SELECT risk_tier, dpd_bucket, count(*) AS facility_count, avg(utilization_ratio) AS avg_utilization
FROM ft GROUP BY risk_tier, dpd_bucket ORDER BY risk_tier ASC NULLS FIRST, dpd_bucket ASC NULLS FIRST
"""
TIER_BUCKET_MATRIX_SQL = FEATURE_CTES + """
SELECT risk_tier, count(*) FILTER (WHERE dpd_bucket = 'Current') AS current,
  count(*) FILTER (WHERE dpd_bucket = '1-30') AS dpd_1_30, count(*) FILTER (WHERE dpd_bucket = '31-60') AS dpd_31_60,
  count(*) FILTER (WHERE dpd_bucket = '61-90') AS dpd_61_90, count(*) FILTER (WHERE dpd_bucket = '90+') AS dpd_90_plus
FROM ft GROUP BY risk_tier
"""
BORROWER_EXPOSURE_ROLLUP_SQL = FEATURE_CTES + """
SELECT borrower_id, count(*) AS facilities, sum(credit_limit) AS total_credit_limit,
  sum(outstanding_exposure) AS total_exposure, sum(outstanding_exposure) / sum(credit_limit) AS utilization,
  max(days_past_due) AS max_dpd,
  CASE WHEN max(days_past_due) = 0 THEN 'Current' WHEN max(days_past_due) <= 30 THEN '1-30'
    WHEN max(days_past_due) <= 60 THEN '31-60' WHEN max(days_past_due) <= 90 THEN '61-90' ELSE '90+' END AS worst_bucket
FROM ft GROUP BY borrower_id
"""
INDUSTRY_CONCENTRATION_SQL = FEATURE_CTES + """
SELECT industry, count(*) AS facilities, sum(outstanding_exposure) AS total_exposure,
  sum(outstanding_exposure) / sum(sum(outstanding_exposure)) OVER () AS exposure_share,
  (rank() OVER (ORDER BY sum(outstanding_exposure) DESC))::INTEGER AS exposure_rank
FROM ft GROUP BY industry
"""
TOP_EXPOSURES_SQL = FEATURE_CTES + """
SELECT (row_number() OVER (ORDER BY outstanding_exposure DESC, facility_id ASC))::INTEGER AS exposure_rank,
  facility_id, borrower_id, risk_tier, outstanding_exposure, utilization_ratio
FROM ft ORDER BY outstanding_exposure DESC, facility_id ASC LIMIT 20
"""
BUCKET_EXPOSURE_PROFILE_SQL = FEATURE_CTES + """,
buckets AS (SELECT * FROM (VALUES (0, 'Current'), (1, '1-30'), (2, '31-60'), (3, '61-90'), (4, '90+')) b(severity, dpd_bucket)),
per AS (
  SELECT dpd_bucket, count(*) AS facilities, sum(outstanding_exposure) AS total_exposure,
    avg(utilization_ratio) AS avg_utilization
  FROM ft GROUP BY dpd_bucket
)
SELECT b.severity, b.dpd_bucket, coalesce(p.facilities, 0) AS facilities, coalesce(p.total_exposure, 0.0) AS total_exposure,
  coalesce(p.total_exposure, 0.0) / nullif(sum(coalesce(p.total_exposure, 0.0)) OVER (), 0) AS exposure_share,
  p.avg_utilization
FROM buckets b LEFT JOIN per p USING (dpd_bucket)
ORDER BY b.severity
"""
FORWARD_DEFAULT_LABEL_SQL = FEATURE_CTES + """,
ahead AS (
  SELECT facility_id, period_end_date, days_past_due,
    max(days_past_due) OVER (w ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS worst,
    count(*) OVER (w ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS later_periods
  FROM rolling WINDOW w AS (PARTITION BY facility_id ORDER BY period_end_date)
)
SELECT facility_id, period_end_date, days_past_due, later_periods,
  CASE WHEN later_periods >= 12 THEN (worst >= 90)::INT END AS default_within_horizon
FROM ahead
"""
FACILITY_MONTH_SNAPSHOT_SQL = FEATURE_CTES + """,
ranked AS (
  SELECT *, date_trunc('month', period_end_date)::DATE AS period_month,
    row_number() OVER (PARTITION BY facility_id, date_trunc('month', period_end_date)
      ORDER BY period_end_date DESC) AS rn,
    count(*) OVER (PARTITION BY facility_id, date_trunc('month', period_end_date)) AS snapshots
  FROM vp
)
SELECT facility_id, period_month, period_end_date, outstanding_exposure, days_past_due,
  CASE WHEN days_past_due = 0 THEN 'Current' WHEN days_past_due <= 30 THEN '1-30'
    WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' ELSE '90+' END AS dpd_bucket,
  snapshots
FROM ranked WHERE rn = 1
"""
MONTH_ROLL_RATES_SQL = FEATURE_CTES + """,
ms AS (
  SELECT facility_id, period_month, dpd_bucket FROM (
    SELECT facility_id, date_trunc('month', period_end_date)::DATE AS period_month,
      CASE WHEN days_past_due = 0 THEN 'Current' WHEN days_past_due <= 30 THEN '1-30'
        WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' ELSE '90+' END AS dpd_bucket,
      row_number() OVER (PARTITION BY facility_id, date_trunc('month', period_end_date)
        ORDER BY period_end_date DESC) AS rn
    FROM vp
  ) WHERE rn = 1
),
span AS (SELECT facility_id, min(period_month) AS first_month, max(period_month) AS last_month FROM ms GROUP BY 1),
months AS (
  SELECT facility_id, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS period_month
  FROM span
),
states AS (
  SELECT m.facility_id, m.period_month, coalesce(ms.dpd_bucket, 'Missing') AS state
  FROM months m LEFT JOIN ms ON m.facility_id = ms.facility_id AND m.period_month = ms.period_month
),
moves AS (
  SELECT lag(state) OVER (PARTITION BY facility_id ORDER BY period_month) AS from_state, state AS to_state FROM states
)
SELECT from_state, to_state, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share
FROM moves WHERE from_state IS NOT NULL GROUP BY from_state, to_state
"""
EXPOSURE_ROLLFORWARD_SQL = VALIDATION_CTES + """,
ms AS (
  SELECT facility_id, date_trunc('month', period_end_date)::DATE AS m, arg_max(outstanding_exposure, period_end_date) AS x
  FROM vp GROUP BY ALL
),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM ms),
span AS (SELECT facility_id, min(m) AS first_month, max(m) AS last_month FROM ms GROUP BY facility_id),
paired AS (
  SELECT months.m, s.first_month, s.last_month, now.x AS now, before.x AS before
  FROM months CROSS JOIN span s
  LEFT JOIN ms now ON now.facility_id = s.facility_id AND now.m = months.m
  LEFT JOIN ms before ON before.facility_id = s.facility_id AND before.m = months.m - INTERVAL 1 MONTH
)
SELECT m AS period_month, coalesce(sum(before), 0) AS opening,
  coalesce(sum(now) FILTER (before IS NULL AND m = first_month), 0) AS new_exposure,
  coalesce(sum(now) FILTER (before IS NULL AND m > first_month), 0) AS returned_exposure,
  coalesce(sum(now - before) FILTER (now > before), 0) AS increases,
  coalesce(sum(before - now) FILTER (now < before), 0) AS decreases,
  coalesce(sum(before) FILTER (now IS NULL AND m < last_month), 0) AS missing_exposure,
  coalesce(sum(before) FILTER (now IS NULL AND m > last_month), 0) AS ended_exposure,
  coalesce(sum(now), 0) AS closing
FROM paired GROUP BY m
"""
ROLL_RATE_MATRIX_SQL = FEATURE_CTES + """,
moves AS (
  SELECT lag(dpd_bucket) OVER (PARTITION BY facility_id ORDER BY period_end_date) AS from_bucket,
    dpd_bucket AS to_bucket FROM rolling
)
SELECT from_bucket, to_bucket, count(*) AS transitions,
  count(*) / sum(count(*)) OVER (PARTITION BY from_bucket) AS share
FROM moves WHERE from_bucket IS NOT NULL GROUP BY from_bucket, to_bucket
"""
MONTHLY_PORTFOLIO_TREND_SQL = FEATURE_CTES + """
SELECT date_trunc('month', period_end_date)::DATE AS period_month, count(DISTINCT facility_id) AS reporting_facilities,
  sum(outstanding_exposure) AS total_exposure,
  coalesce(sum(outstanding_exposure) FILTER (WHERE days_past_due > 30), 0) AS delinquent_exposure,
  CASE WHEN sum(outstanding_exposure) <> 0 THEN
    coalesce(sum(outstanding_exposure) FILTER (WHERE days_past_due > 30), 0) / sum(outstanding_exposure) END
    AS delinquent_share
FROM vp GROUP BY 1
"""
FACILITY_HISTORY_STATS_SQL = FEATURE_CTES + """,
paired AS (
  SELECT *, period_end_date - lag(period_end_date) OVER (PARTITION BY facility_id ORDER BY period_end_date) AS gap
  FROM vp
)
SELECT facility_id, count(*) AS periods, min(period_end_date) AS first_period, max(period_end_date) AS last_period,
  max(days_past_due) AS max_dpd, count(*) FILTER (WHERE gap > 45) AS gaps
FROM paired GROUP BY facility_id
"""
PERIOD_GAP_REPORT_SQL = FEATURE_CTES + """,
paired AS (
  SELECT facility_id, lag(period_end_date) OVER (PARTITION BY facility_id ORDER BY period_end_date) AS previous_period,
    period_end_date FROM vp
)
SELECT facility_id, previous_period, period_end_date, (period_end_date - previous_period)::INTEGER AS gap_days
FROM paired WHERE period_end_date - previous_period > 45
"""
VINTAGE_CURVE_SQL = FEATURE_CTES + """,
aged AS (
  SELECT r.facility_id, year(f.disbursement_date) || '-Q' || quarter(f.disbursement_date) AS cohort,
    CAST(trunc((year(r.period_end_date) - year(f.disbursement_date)) * 12
      + month(r.period_end_date) - month(f.disbursement_date)
      + CASE WHEN r.period_end_date = last_day(r.period_end_date) AND f.disbursement_date = last_day(f.disbursement_date)
          THEN 0 ELSE (day(r.period_end_date) - day(f.disbursement_date)) / 31.0 END) AS INTEGER) AS months_on_book,
    max(CASE WHEN r.days_past_due >= 60 THEN 1 ELSE 0 END) OVER (PARTITION BY r.facility_id ORDER BY r.period_end_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS defaulted
  FROM rolling r JOIN vf f ON r.facility_id = f.facility_id
)
SELECT cohort, months_on_book, count(DISTINCT facility_id) AS facilities,
  count(DISTINCT facility_id) FILTER (WHERE defaulted = 1) AS defaulted,
  count(DISTINCT facility_id) FILTER (WHERE defaulted = 1) / count(DISTINCT facility_id) AS default_rate
FROM aged WHERE months_on_book >= 0 GROUP BY cohort, months_on_book
"""
STAND_IN_CTES = FEATURE_CTES + """,
scored AS (SELECT dpd_max_trailing6 / 120.0 AS score, label FROM labelled WHERE is_holdout),
totals AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM scored),
per_score AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY score
),
curve AS (
  SELECT score, pos, neg,
    sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
    sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg
  FROM per_score
)"""
SCORE_CURVE_SQL = STAND_IN_CTES + """
SELECT score, pos, neg,
  CASE WHEN p > 0 THEN cum_pos / p ELSE 'NaN'::DOUBLE END AS cum_pos_share,
  CASE WHEN n > 0 THEN cum_neg / n ELSE 'NaN'::DOUBLE END AS cum_neg_share,
  abs(CASE WHEN p > 0 THEN cum_pos / p ELSE 'NaN'::DOUBLE END - CASE WHEN n > 0 THEN cum_neg / n ELSE 'NaN'::DOUBLE END)
    AS gap
FROM curve, totals
"""
KS_STATISTIC_SQL = STAND_IN_CTES + """
SELECT p AS pos_total, n AS neg_total,
  CASE WHEN p > 0 AND n > 0 THEN (SELECT max(abs(cum_pos / p - cum_neg / n)) FROM curve) ELSE 'NaN'::DOUBLE END AS ks
FROM totals
"""
AUC_EXACT_SQL = STAND_IN_CTES + """
SELECT p AS pos_total, n AS neg_total,
  CASE WHEN p > 0 AND n > 0 THEN (SELECT sum(neg * (cum_pos - pos + pos / 2.0)) FROM curve) / (p * n)
    ELSE 'NaN'::DOUBLE END AS auc
FROM totals
"""
