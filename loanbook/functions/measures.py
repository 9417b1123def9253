"""Scalar measures as Spark Columns.

Each function returns a Column expression, so it stays inside whole-stage
codegen wherever it is used. Ratios are guarded with ``when`` because Spark's
ANSI mode raises on division by zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.schema import DPD_EDGES

HOLDOUT_SALT = "42:"
HOLDOUT_THRESHOLD = "c0000000"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True when the value is a number other than NaN or +/- infinity; NULL stays NULL."""
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def positive_finite(c: str | Column) -> Column:
    """Non-NULL, finite and above zero; never NULL."""
    x = _col(c)
    return F.coalesce(is_finite(x) & (x > 0), F.lit(False))


def dpd_bucket(dpd: str | Column = "days_past_due", edges=DPD_EDGES, last: str = "90+") -> Column:
    """Delinquency bucket, first match wins: 0 is Current, then each upper edge; NULL falls to the last bucket."""
    x = _col(dpd)
    (first_edge, first_label), *rest = edges
    expr = F.when(x == first_edge, F.lit(first_label))
    for edge, label in rest:
        expr = expr.when(x <= edge, F.lit(label))
    return expr.otherwise(F.lit(last))


def payment_ratio(actual: str | Column = "actual_payment", scheduled: str | Column = "scheduled_payment") -> Column:
    """actual / scheduled when scheduled is above zero, else 1.0 (also for NULL scheduled); uncapped."""
    a, s = _col(actual), _col(scheduled)
    return F.when(s > 0, a / s).otherwise(F.lit(1.0))


def utilization_ratio(exposure: str | Column = "outstanding_exposure", limit: str | Column = "credit_limit") -> Column:
    """exposure / limit when the limit is above zero, else NULL; may exceed 1."""
    e, lim = _col(exposure), _col(limit)
    return F.when(lim > 0, e / lim)


def vintage_months(snapshot: str | Column = "period_end_date", start: str | Column = "disbursement_date") -> Column:
    """Whole months from start to snapshot, truncated toward zero; negative when the snapshot is earlier.

    Spark's months_between counts whole months when both dates are month ends
    and otherwise adds the day difference over 31.
    """
    return F.months_between(_col(snapshot), _col(start)).cast("int")


def proxy_label(dpd: str | Column = "days_past_due", rolled: str | Column = "rolled_worse_3mo", threshold: int = 60) -> Column:
    """1 when DPD is at least the threshold or the facility rolled worse, else 0; never NULL."""
    return F.coalesce((_col(dpd) >= threshold) | (_col(rolled) == 1), F.lit(False)).cast("int")


def holdout_flag(key: str | Column = "facility_id", salt: str = HOLDOUT_SALT, threshold: str = HOLDOUT_THRESHOLD) -> Column:
    """Deterministic held-out flag: the first 8 hex digits of md5(salt || key) at or above the threshold.

    It depends on the key alone, never on row order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(salt), _col(key)))
    return F.coalesce(F.substring(digest, 1, 8) >= F.lit(threshold), F.lit(False))


def month_start(d: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")


def quarter_label(d: str | Column) -> Column:
    """Calendar quarter as 'YYYY-Qn'."""
    x = _col(d)
    return F.concat(F.year(x).cast("string"), F.lit("-Q"), F.quarter(x).cast("string"))


def delay_days(period_end: str | Column = "period_end_date", reported_at: str | Column = "reported_at") -> Column:
    """Whole days, rounded down, from the period end at 00:00 UTC to the arrival time."""
    day = F.lit(86_400_000_000)
    micros = F.unix_micros(_col(reported_at)) - F.unix_date(_col(period_end)).cast("long") * day
    return F.floor(micros / day).cast("int")
