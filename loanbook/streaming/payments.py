"""Streaming views of the payment feed: latest state, default entries, arrivals, watermarked volumes.

Each monitor is a keyed streaming aggregation whose state the engine keeps
between micro-batches; late or restated rows update that state whatever
their arrival order. Results are read from the change log once the
available input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.measures import delay_days, dpd_bucket, month_start
from loanbook.operators.dedup import first_row
from loanbook.schema import PAYMENT_HISTORY, PAYMENT_SPEC
from loanbook.session import job_path
from loanbook.sources.streams import follow, payment_table_stream

# A facility's newest period wins, then the latest arrival, then the value order of deduplication.
LATEST_ORDER = (("period_end_date", True),) + PAYMENT_SPEC.order
LATEST_COLUMNS = ["facility_id", "period_end_date", "days_past_due", "outstanding_exposure", "reported_at"]


def latest_state_updates(stream: DataFrame) -> DataFrame:
    """Per facility: its newest period's latest-reported row, and all rows seen."""
    keyed = stream.filter(F.col("facility_id").isNotNull() & F.col("period_end_date").isNotNull())
    best, unpack = first_row(PAYMENT_HISTORY, ["facility_id"], LATEST_ORDER, LATEST_COLUMNS)
    return keyed.groupBy("facility_id").agg(best, F.count(F.lit(1)).alias("rows_seen")).select(*unpack, "rows_seen")


def latest_state(current: DataFrame) -> DataFrame:
    """Facility state rows from the change log, with the bucket of their DPD."""
    return current.select(
        "facility_id",
        "period_end_date",
        "days_past_due",
        dpd_bucket("days_past_due").alias("dpd_bucket"),
        "outstanding_exposure",
        "reported_at",
        "rows_seen",
    )


def current_version_updates(stream: DataFrame) -> DataFrame:
    """Per facility period: DPD of the latest-reported row, ties to the larger DPD."""
    keyed = stream.filter(
        F.col("facility_id").isNotNull() & F.col("period_end_date").isNotNull() & F.col("days_past_due").isNotNull()
    )
    version = F.struct(
        (-F.unix_micros("reported_at")).alias("r"), (-F.col("days_past_due")).alias("d"), F.col("days_past_due").alias("dpd")
    )
    return keyed.groupBy("facility_id", "period_end_date").agg(F.min(version).alias("v"))


def default_entries(current: DataFrame, threshold: int = 90) -> DataFrame:
    """Periods where a facility's DPD reaches ``threshold`` from below, or its first period already does."""
    w = Window.partitionBy("facility_id").orderBy("period_end_date")
    rows = current.select("facility_id", "period_end_date", F.col("v.dpd").alias("days_past_due"))
    marked = rows.withColumn("prior_dpd", F.lag("days_past_due").over(w))
    return marked.filter(
        (F.col("days_past_due") >= threshold) & (F.col("prior_dpd").isNull() | (F.col("prior_dpd") < threshold))
    )


def daily_arrival_updates(stream: DataFrame, late_after_days: int = 30, watermark: str | None = None) -> DataFrame:
    """Rows and late rows per arrival day and facility, on tumbling one-day windows of reported_at.

    With a ``watermark``, days that far behind are closed and their state is freed, which needs
    files in arrival order. Without one no row is lost, whatever the order.
    """
    late = F.coalesce(delay_days() > late_after_days, F.lit(False))
    return (
        (stream.withWatermark("reported_at", watermark) if watermark else stream)
        .groupBy(F.window("reported_at", "1 day").alias("w"), "facility_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
        .select(F.col("w.start").alias("window_start"), "facility_id", "rows", "late_rows")
    )


def daily_arrivals(current: DataFrame) -> DataFrame:
    """Per arrival day: rows, distinct facilities and late rows, from per-facility day counts."""
    return current.groupBy("window_start").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("facility_id").alias("facilities"),
        F.sum("late_rows").cast("long").alias("late_rows"),
    )


def period_watermark_updates(stream: DataFrame, delay: str = "35 days") -> DataFrame:
    """Accepted rows per period day, with rows behind the watermark on period time dropped."""
    # The period end at 00:00 UTC, whatever the session time zone.
    midnight = F.timestamp_micros(F.unix_date("period_end_date").cast("long") * F.lit(86_400_000_000))
    timed = stream.filter(F.col("period_end_date").isNotNull()).withColumn("event_time", midnight)
    return (
        timed.withWatermark("event_time", delay)
        .groupBy("event_time", month_start("period_end_date").alias("period_month"))
        .agg(F.count(F.lit(1)).alias("accepted_rows"))
    )


def period_volumes(current: DataFrame) -> DataFrame:
    """Accepted rows per period month, from per-day counts."""
    return current.groupBy("period_month").agg(F.sum("accepted_rows").cast("long").alias("accepted_rows"))


def monitor(spark: SparkSession, name: str, root: str, updates, keys: list[str], files_per_trigger: int | None = 1000) -> DataFrame:
    """The current rows of one monitor, once all snapshots under ``root`` have streamed through its aggregation."""
    stream = payment_table_stream(spark, root, files_per_trigger)
    return follow(spark, job_path(spark, f"stream_{name}", root), stream, updates, keys)


def streaming_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Each facility's latest snapshot and rows seen, maintained as snapshots stream in."""
    return latest_state(monitor(spark, "latest_state", root, latest_state_updates, ["facility_id"]))


def streaming_default_entries(spark: SparkSession, root: str) -> DataFrame:
    """Periods where a facility enters 90+ DPD, over the current version of every period."""
    return default_entries(monitor(spark, "default_entries", root, current_version_updates, ["facility_id", "period_end_date"]))


def streaming_daily_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots per arrival day on tumbling one-day windows."""
    return daily_arrivals(monitor(spark, "daily_arrivals", root, daily_arrival_updates, ["window_start", "facility_id"]))


def streaming_period_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots per period month on period time, behind a 35-day watermark."""
    # Part files need not follow arrival order, so one batch takes them all: no file moves the watermark past another.
    keys = ["event_time", "period_month"]
    return period_volumes(monitor(spark, "period_watermark", root, period_watermark_updates, keys, files_per_trigger=None))


# Reference SQL (DuckDB) over the raw payment_history view: the final results once every row has arrived.
STREAMING_LATEST_STATE_SQL = """
WITH keyed AS (SELECT * FROM payment_history WHERE facility_id IS NOT NULL AND period_end_date IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY period_end_date DESC, reported_at DESC,
    scheduled_payment ASC NULLS LAST, actual_payment ASC NULLS LAST, outstanding_exposure ASC NULLS LAST,
    days_past_due ASC NULLS LAST, source_file ASC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY facility_id) AS rows_seen
  FROM keyed
)
SELECT facility_id, period_end_date, days_past_due,
  CASE WHEN days_past_due = 0 THEN 'Current' WHEN days_past_due <= 30 THEN '1-30'
    WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' ELSE '90+' END AS dpd_bucket,
  outstanding_exposure, reported_at, rows_seen
FROM ranked WHERE rn = 1
"""

STREAMING_DEFAULT_ENTRIES_SQL = """
WITH keyed AS (
  SELECT * FROM payment_history
  WHERE facility_id IS NOT NULL AND period_end_date IS NOT NULL AND days_past_due IS NOT NULL
),
current AS (
  SELECT facility_id, period_end_date, days_past_due FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id, period_end_date
      ORDER BY reported_at DESC, days_past_due DESC) AS rn FROM keyed
  ) WHERE rn = 1
),
paired AS (
  SELECT *, lag(days_past_due) OVER (PARTITION BY facility_id ORDER BY period_end_date) AS prior_dpd FROM current
)
SELECT facility_id, period_end_date, days_past_due, prior_dpd FROM paired
WHERE days_past_due >= 90 AND (prior_dpd IS NULL OR prior_dpd < 90)
"""

STREAMING_DAILY_ARRIVALS_SQL = """
SELECT date_trunc('day', reported_at) AS window_start, count(*) AS rows, count(DISTINCT facility_id) AS facilities,
  count(*) FILTER (WHERE floor((epoch_us(reported_at) - epoch_us(period_end_date::TIMESTAMP AT TIME ZONE 'UTC'))
    / 86400000000.0) > 30) AS late_rows
FROM payment_history GROUP BY 1
"""
