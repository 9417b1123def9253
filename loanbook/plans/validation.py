"""Deduplication, validation and data-quality queries over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import dedup, quality
from loanbook.schema import BORROWER_SPEC, FACILITY_SPEC, PAYMENT_SPEC, TRANSACTIONS
from loanbook.session import job_path
from loanbook.sources.sinks import stored_rows, write_csv
from loanbook.sources.tables import Portfolio, load_portfolio


def validated(spark: SparkSession, root: str) -> tuple[Portfolio, quality.Validated]:
    """The raw tables under ``root`` and their cascaded validation."""
    p = load_portfolio(spark, root)
    return p, quality.validate(p)


def validated_snapshots(spark: SparkSession, root: str) -> tuple[Portfolio, quality.Validated]:
    """As ``validated``, with payments that have no arrival time and feed file: most of a row's size, unused after deduplication."""
    p = load_portfolio(spark, root)
    return p, quality.validate(p, TRANSACTIONS.fieldNames())


def _quarantine(spark: SparkSession, root: str, name: str, checked: DataFrame) -> DataFrame:
    """Rejected rows, also written as headered CSV to the query's state folder."""
    out = job_path(spark, f"quarantine_{name}", root)
    rows = stored_rows(quality.quarantined_rows(checked), f"{out}/rows")
    write_csv(rows, f"{out}/csv")
    return rows


def borrower_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Borrower rows that lost deduplication on borrower_id."""
    return dedup.duplicates(load_portfolio(spark, root).borrowers, BORROWER_SPEC)


def facility_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Facility rows that lost deduplication on facility_id."""
    return dedup.duplicates(load_portfolio(spark, root).facilities, FACILITY_SPEC)


def payment_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Payment snapshots that lost deduplication on (facility_id, period_end_date)."""
    return dedup.duplicates(load_portfolio(spark, root).payments, PAYMENT_SPEC)


def dedup_payment_history(spark: SparkSession, root: str) -> DataFrame:
    """The latest-reported snapshot of each facility period."""
    return dedup.survivors(load_portfolio(spark, root).payments, PAYMENT_SPEC)


def valid_borrowers(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated borrowers that pass the borrower rule."""
    return validated(spark, root)[1].valid_borrowers


def quarantine_borrowers(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated borrowers that fail the borrower rule, with reasons."""
    return _quarantine(spark, root, "borrowers", validated(spark, root)[1].borrowers)


def valid_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated facilities that pass the facility rule and reference a valid borrower."""
    return validated(spark, root)[1].valid_facilities


def quarantine_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated facilities that fail the facility rule, with reasons."""
    return _quarantine(spark, root, "facilities", validated(spark, root)[1].facilities)


def valid_payments(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated snapshots that pass the snapshot rule and reference a valid facility."""
    return validated(spark, root)[1].valid_payments


def quarantine_payments(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated snapshots that fail the snapshot rule, with reasons."""
    return _quarantine(spark, root, "payments", validated(spark, root)[1].payments)


def validation_tally(spark: SparkSession, root: str) -> DataFrame:
    """Per table: input, duplicate, valid and quarantined rows."""
    p, v = validated(spark, root)
    return quality.validation_tally(p, v)


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per table and rejection reason."""
    return quality.reject_reason_counts(validated(spark, root)[1])


def ingest_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per table and key column: rows, NULL keys and duplicate keys."""
    return quality.ingest_profile(load_portfolio(spark, root))


def key_skew_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent values of each key column, with their share of rows."""
    return quality.key_skew(load_portfolio(spark, root), 10)


def conflicting_borrower_records(spark: SparkSession, root: str) -> DataFrame:
    """Borrower ids received with differing attribute values."""
    return quality.conflicting_borrowers(load_portfolio(spark, root).borrowers)


def reference_breaks(spark: SparkSession, root: str) -> DataFrame:
    """References that match no parent, and how many a trim and case fold would repair."""
    return quality.reference_breaks(load_portfolio(spark, root))


# Reference SQL (DuckDB) over the raw tables registered as views under their names.
# The chain restates deduplication as a ranked window and validation as plain predicates.
VALIDATION_CTES = """
WITH b_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY borrower_id ORDER BY industry ASC NULLS LAST,
    risk_tier ASC NULLS LAST, annual_revenue ASC NULLS LAST, years_in_business ASC NULLS LAST,
    onboarding_date ASC NULLS LAST) AS rn
  FROM borrowers
),
b_flagged AS (
  SELECT * EXCLUDE (rn), list_filter([
      CASE WHEN borrower_id IS NULL THEN 'null_key' END,
      CASE WHEN NOT coalesce(isfinite(annual_revenue) AND annual_revenue > 0, false) THEN 'revenue_invalid' END
    ], lambda x: x IS NOT NULL) AS reject_reasons
  FROM b_ranked WHERE rn = 1
),
vb AS (SELECT * EXCLUDE (reject_reasons) FROM b_flagged WHERE len(reject_reasons) = 0),
f_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY borrower_id ASC NULLS LAST,
    facility_type ASC NULLS LAST, credit_limit ASC NULLS LAST, interest_rate ASC NULLS LAST,
    disbursement_date ASC NULLS LAST, maturity_date ASC NULLS LAST, collateral_value ASC NULLS LAST) AS rn
  FROM facilities
),
f_flagged AS (
  SELECT f.* EXCLUDE (rn), list_filter([
      CASE WHEN f.facility_id IS NULL THEN 'null_key' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM vb WHERE vb.borrower_id = f.borrower_id) THEN 'borrower_unknown' END,
      CASE WHEN NOT coalesce(isfinite(f.credit_limit) AND f.credit_limit > 0, false) THEN 'limit_invalid' END,
      CASE WHEN f.disbursement_date IS NULL THEN 'disbursement_missing' END
    ], lambda x: x IS NOT NULL) AS reject_reasons
  FROM f_ranked f WHERE rn = 1
),
vf AS (SELECT * EXCLUDE (reject_reasons) FROM f_flagged WHERE len(reject_reasons) = 0),
p_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY facility_id, period_end_date ORDER BY reported_at DESC NULLS LAST,
    scheduled_payment ASC NULLS LAST, actual_payment ASC NULLS LAST, outstanding_exposure ASC NULLS LAST,
    days_past_due ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
  FROM payment_history
),
p_flagged AS (
  SELECT p.* EXCLUDE (rn), list_filter([
      CASE WHEN p.facility_id IS NULL OR p.period_end_date IS NULL THEN 'null_key' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM vf WHERE vf.facility_id = p.facility_id) THEN 'facility_unknown' END,
      CASE WHEN NOT coalesce(isfinite(p.outstanding_exposure) AND p.outstanding_exposure >= 0, false)
        THEN 'exposure_invalid' END,
      CASE WHEN p.days_past_due IS NULL THEN 'dpd_missing' END
    ], lambda x: x IS NOT NULL) AS reject_reasons
  FROM p_ranked p WHERE rn = 1
),
vp AS (SELECT * EXCLUDE (reject_reasons) FROM p_flagged WHERE len(reject_reasons) = 0)
"""

VALID_BORROWERS_SQL = VALIDATION_CTES + "SELECT * FROM vb"
QUARANTINE_BORROWERS_SQL = VALIDATION_CTES + "SELECT * FROM b_flagged WHERE len(reject_reasons) > 0"
BORROWER_DUPLICATES_SQL = VALIDATION_CTES + "SELECT * EXCLUDE (rn) FROM b_ranked WHERE rn > 1"
VALID_FACILITIES_SQL = VALIDATION_CTES + "SELECT * FROM vf"
QUARANTINE_FACILITIES_SQL = VALIDATION_CTES + "SELECT * FROM f_flagged WHERE len(reject_reasons) > 0"
FACILITY_DUPLICATES_SQL = VALIDATION_CTES + "SELECT * EXCLUDE (rn) FROM f_ranked WHERE rn > 1"
DEDUP_PAYMENT_HISTORY_SQL = VALIDATION_CTES + "SELECT * EXCLUDE (rn) FROM p_ranked WHERE rn = 1"
PAYMENT_DUPLICATES_SQL = VALIDATION_CTES + "SELECT * EXCLUDE (rn) FROM p_ranked WHERE rn > 1"
VALID_PAYMENTS_SQL = VALIDATION_CTES + "SELECT * FROM vp"
QUARANTINE_PAYMENTS_SQL = VALIDATION_CTES + "SELECT * FROM p_flagged WHERE len(reject_reasons) > 0"

VALIDATION_TALLY_SQL = VALIDATION_CTES + """
SELECT 'borrowers' AS table_name, (SELECT count(*) FROM borrowers) AS input_rows,
  (SELECT count(*) FROM b_ranked WHERE rn > 1) AS duplicate_rows,
  (SELECT count(*) FROM vb) AS valid_rows,
  (SELECT count(*) FROM b_flagged WHERE len(reject_reasons) > 0) AS quarantined_rows
UNION ALL
SELECT 'facilities', (SELECT count(*) FROM facilities), (SELECT count(*) FROM f_ranked WHERE rn > 1),
  (SELECT count(*) FROM vf), (SELECT count(*) FROM f_flagged WHERE len(reject_reasons) > 0)
UNION ALL
SELECT 'payment_history', (SELECT count(*) FROM payment_history), (SELECT count(*) FROM p_ranked WHERE rn > 1),
  (SELECT count(*) FROM vp), (SELECT count(*) FROM p_flagged WHERE len(reject_reasons) > 0)
"""

REJECT_REASON_COUNTS_SQL = VALIDATION_CTES + """
SELECT table_name, reason, count(*)::BIGINT AS rows FROM (
  SELECT 'borrowers' AS table_name, unnest(reject_reasons) AS reason FROM b_flagged
  UNION ALL SELECT 'facilities', unnest(reject_reasons) FROM f_flagged
  UNION ALL SELECT 'payment_history', unnest(reject_reasons) FROM p_flagged
) GROUP BY ALL
"""

INGEST_PROFILE_SQL = """
SELECT 'borrowers' AS table_name, 'borrower_id' AS key_column, count(*) AS row_count,
  count(*) FILTER (WHERE borrower_id IS NULL) AS null_count,
  count(*) FILTER (WHERE borrower_id IS NULL) / count(*) AS null_rate,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT borrower_id FROM borrowers)) AS duplicate_count
FROM borrowers
UNION ALL
SELECT 'facilities', 'facility_id', count(*), count(*) FILTER (WHERE facility_id IS NULL),
  count(*) FILTER (WHERE facility_id IS NULL) / count(*),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT facility_id FROM facilities))
FROM facilities
UNION ALL
SELECT 'payment_history', k, count(*), count(*) FILTER (WHERE CASE k WHEN 'facility_id' THEN facility_id IS NULL
    ELSE period_end_date IS NULL END),
  count(*) FILTER (WHERE CASE k WHEN 'facility_id' THEN facility_id IS NULL ELSE period_end_date IS NULL END) / count(*),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT facility_id, period_end_date FROM payment_history))
FROM payment_history, (VALUES ('facility_id'), ('period_end_date')) AS keys(k)
GROUP BY k
"""

KEY_SKEW_TOP10_SQL = """
WITH counts AS (
  SELECT 'borrowers' AS table_name, 'borrower_id' AS column_name, borrower_id AS value, count(*) AS row_count,
    (SELECT count(*) FROM borrowers) AS total
  FROM borrowers WHERE borrower_id IS NOT NULL GROUP BY borrower_id
  UNION ALL
  SELECT 'facilities', 'facility_id', facility_id, count(*), (SELECT count(*) FROM facilities)
  FROM facilities WHERE facility_id IS NOT NULL GROUP BY facility_id
  UNION ALL
  SELECT 'facilities', 'borrower_id', borrower_id, count(*), (SELECT count(*) FROM facilities)
  FROM facilities WHERE borrower_id IS NOT NULL GROUP BY borrower_id
  UNION ALL
  SELECT 'payment_history', 'facility_id', facility_id, count(*), (SELECT count(*) FROM payment_history)
  FROM payment_history WHERE facility_id IS NOT NULL GROUP BY facility_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY row_count DESC, value ASC) AS rank
  FROM counts
)
SELECT table_name, column_name, rank::INTEGER AS rank, value, row_count, row_count / total AS row_share
FROM ranked WHERE rank <= 10
"""

CONFLICTING_BORROWER_RECORDS_SQL = """
SELECT borrower_id, count(*) AS records,
  count(DISTINCT (industry, risk_tier, annual_revenue, years_in_business, onboarding_date)) AS distinct_records,
  list_sort(list_distinct(list(risk_tier))) AS risk_tiers
FROM borrowers WHERE borrower_id IS NOT NULL
GROUP BY borrower_id
HAVING count(DISTINCT (industry, risk_tier, annual_revenue, years_in_business, onboarding_date)) >= 2
"""

REFERENCE_BREAKS_SQL = """
WITH pb AS (SELECT DISTINCT borrower_id AS id FROM borrowers WHERE borrower_id IS NOT NULL),
pf AS (SELECT DISTINCT facility_id AS id FROM facilities WHERE facility_id IS NOT NULL),
fc AS (
  SELECT f.borrower_id AS ref,
    EXISTS (SELECT 1 FROM pb WHERE pb.id = f.borrower_id) AS exact,
    EXISTS (SELECT 1 FROM pb WHERE upper(trim(pb.id)) = upper(trim(f.borrower_id))) AS folded
  FROM facilities f WHERE f.borrower_id IS NOT NULL
),
pc AS (
  SELECT p.facility_id AS ref,
    EXISTS (SELECT 1 FROM pf WHERE pf.id = p.facility_id) AS exact,
    EXISTS (SELECT 1 FROM pf WHERE upper(trim(pf.id)) = upper(trim(p.facility_id))) AS folded
  FROM payment_history p WHERE p.facility_id IS NOT NULL
)
SELECT 'facilities' AS child_table, count(*) AS rows_checked, count(*) FILTER (WHERE NOT exact) AS unmatched_rows,
  count(*) FILTER (WHERE NOT exact AND folded) AS repairable_rows FROM fc
UNION ALL
SELECT 'payment_history', count(*), count(*) FILTER (WHERE NOT exact), count(*) FILTER (WHERE NOT exact AND folded)
FROM pc
"""
