"""Arrival-time views of the raw snapshot feed: lateness, restatements, as-of state, volumes.

These read payment_history as received, before validation, because they
describe the feed itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.measures import delay_days, dpd_bucket, month_start
from loanbook.operators import dedup
from loanbook.schema import PAYMENT_SPEC


def late_arrivals(payments: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per period month: rows, rows arriving more than ``late_after_days`` after period end, share, worst delay."""
    rows = payments.filter(F.col("period_end_date").isNotNull()).select(
        month_start("period_end_date").alias("period_month"), delay_days().alias("_delay")
    )
    return rows.groupBy("period_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_after_days).alias("late_rows"),
        F.max("_delay").alias("max_delay_days"),
    ).select(
        "period_month", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_delay_days"
    )


VALUE_COLUMNS = ("scheduled_payment", "actual_payment", "outstanding_exposure", "days_past_due")


def restatements(payments: DataFrame) -> DataFrame:
    """Facility periods reported with two or more distinct value tuples.

    Versions are counted after a grouped pre-count per (key, version), so the
    hot facility's resent copies collapse map-side.
    """
    keyed = payments.filter(F.col("facility_id").isNotNull() & F.col("period_end_date").isNotNull())
    per_version = keyed.groupBy("facility_id", "period_end_date", *VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("reported_at").alias("_first"),
        F.max("reported_at").alias("_last"),
    )
    return (
        per_version.groupBy("facility_id", "period_end_date")
        .agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_reported_at"),
            F.max("_last").alias("last_reported_at"),
            F.min("days_past_due").alias("min_dpd"),
            F.max("days_past_due").alias("max_dpd"),
        )
        .filter(F.col("versions") >= 2)
    )


def as_of_snapshot(payments: DataFrame, as_of: dt.datetime, period_cutoff: dt.date) -> DataFrame:
    """Each facility's latest snapshot as known at ``as_of``: later arrivals and restatements do not show.

    ``as_of`` must carry a time zone. Both cut-offs are plain comparisons with
    literals, so they reach the Parquet scan as pushed filters.
    """
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    known = payments.filter(
        (F.col("reported_at") <= F.lit(as_of))
        & F.col("facility_id").isNotNull()
        & F.col("period_end_date").isNotNull()
        & (F.col("period_end_date") <= F.lit(period_cutoff))
    )
    return latest_known(known)


def latest_known(known: DataFrame) -> DataFrame:
    """Per facility, its greatest period and that period's latest-reported row (ties as in dedup)."""
    order = (("period_end_date", True),) + PAYMENT_SPEC.order
    columns = ["facility_id", "period_end_date", "days_past_due", "outstanding_exposure", "reported_at"]
    picked = dedup.first_rows(known, ["facility_id"], order, columns)
    return picked.select(
        "facility_id",
        "period_end_date",
        "days_past_due",
        dpd_bucket().alias("dpd_bucket"),
        "outstanding_exposure",
        "reported_at",
    )


def distinct_facilities_monthly(payments: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Rows and an approximate (HyperLogLog++) distinct facility count per period month.

    The sketch merges map-side, so a month's state stays a few kilobytes
    however many rows it holds.
    """
    rows = payments.filter(F.col("period_end_date").isNotNull())
    return rows.groupBy(month_start("period_end_date").alias("period_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("facility_id", relative_sd).alias("approx_facilities"),
    )
