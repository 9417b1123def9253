"""What happens to a facility over several snapshots, followed while they stream in.

Defaults that are cured and come back, bursts of corrections, late periods that are soon repaid,
and every version a period ever had. The stream keeps small keyed facts, such as when a
version first arrived. Episodes follow from the facts alone, so late and
restated rows lead to the same ones as rows that arrive in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.operators.arrivals import VALUE_COLUMNS
from loanbook.operators.dedup import first_row
from loanbook.schema import PAYMENT_HISTORY, PAYMENT_SPEC
from loanbook.streaming.payments import current_version_updates, monitor

KEYS = list(PAYMENT_SPEC.keys)
DAY_MICROS = 86_400_000_000


def cure_alerts(current: DataFrame, threshold: int = 90, relapse_months: int = 12) -> DataFrame:
    """Cures of defaulted facilities, and defaults within ``relapse_months`` of a cure.

    A default lasts from a period at or above ``threshold`` days past due to the first later
    one with none. ``since`` is where the default began, or the cure that did not last.
    """
    w = Window.partitionBy("facility_id").orderBy("period_end_date")
    dpd = F.col("v.dpd")
    marks = current.filter((dpd >= threshold) | (dpd <= 0)).select(*KEYS, (dpd >= threshold).alias("bad"))
    # Where the mark changes, starts and cures take turns; a facility's first turn is a start.
    turns = marks.withColumn("was_bad", F.coalesce(F.lag("bad").over(w), F.lit(False))).filter("bad != was_bad")
    turns = turns.withColumn("since", F.lag("period_end_date").over(w))
    relapsed = F.col("period_end_date") <= F.add_months("since", relapse_months)
    alert = F.when(~F.col("bad"), "cured").when(relapsed, "defaulted_again")
    return turns.select(*KEYS, alert.alias("alert"), "since").filter("alert IS NOT NULL")


def version_updates(stream: DataFrame) -> DataFrame:
    """When each distinct set of values of a facility period first arrived."""
    return stream.dropna(subset=KEYS).groupBy(*KEYS, *VALUE_COLUMNS).agg(F.min("reported_at").alias("first_at"))


def restatement_bursts(versions: DataFrame, gap_days: int = 30) -> DataFrame:
    """Corrections of a facility's periods, grouped where at most ``gap_days`` lie between them.

    They are first counted per day and period. A facility's ordered pass therefore sees rows
    bounded by the calendar, however many corrections it has.
    """
    original = versions.groupBy(*KEYS).agg(F.min("first_at").alias("original_at"))
    later = versions.join(original, KEYS).filter("first_at > original_at")
    day = F.floor(F.unix_micros("first_at") / F.lit(DAY_MICROS)).alias("day")
    daily = later.groupBy(*KEYS, day).agg(F.min("first_at").alias("start"), F.max("first_at").alias("end"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("facility_id").orderBy("start")
    reached = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.unix_micros("start") - F.unix_micros(reached) > gap_days * DAY_MICROS)
    bursts = daily.withColumn("opens", F.when(apart, F.col("start"))).withColumn("burst_start", F.max("opens").over(w))
    return bursts.groupBy("facility_id", "burst_start").agg(
        F.max("end").alias("burst_end"), F.sum("n").alias("restatements"), F.count_distinct("period_end_date").alias("periods")
    )


def repayment_updates(stream: DataFrame) -> DataFrame:
    """Per facility period and arrival time: whether a row was late, and whether one was paid and up to date."""
    late = F.coalesce(F.col("days_past_due") > 0, F.lit(False))
    paid = F.coalesce((F.col("days_past_due") <= 0) & (F.col("actual_payment") > 0) & ~F.isnan("actual_payment"), F.lit(False))
    rows = stream.dropna(subset=KEYS).select(*KEYS, "reported_at", late.alias("late"), paid.alias("paid")).filter("late OR paid")
    return rows.groupBy(*KEYS, "reported_at").agg(F.max("late").alias("late"), F.max("paid").alias("paid"))


def prompt_repayments(facts: DataFrame, within_days: int = 45) -> DataFrame:
    """Late periods with the first payment for a later period that arrives within ``within_days``.

    The newest period paid on each day tells on which day the payment came: that of the late
    report or the first later one with a newer period. Only those two days' payments are then
    compared by time, so a late period never meets all payments of its facility.
    """

    def day(at: str) -> Column:
        return F.floor(F.unix_micros(at) / F.lit(DAY_MICROS))

    late = facts.filter("late").groupBy(*KEYS).agg(F.min("reported_at").alias("late_at")).withColumn("late_day", day("late_at"))
    paid = facts.filter("paid").select("facility_id", F.col("period_end_date").alias("paid_period"), F.col("reported_at").alias("paid_at"))
    paid = paid.withColumn("day", day("paid_at"))
    # Days in blocks of the allowed span: a late report looks into its own block and the next.
    block = F.floor(F.col("late_day") / within_days)
    days = paid.groupBy("facility_id", "day").agg(F.max("paid_period").alias("newest")).withColumn("block", F.floor(F.col("day") / within_days))
    ahead = late.withColumn("block", F.explode(F.array(block, block + 1))).join(days, ["facility_id", "block"])
    ahead = ahead.filter(F.col("day").between(F.col("late_day") + 1, F.col("late_day") + within_days) & (F.col("newest") > F.col("period_end_date")))
    following = ahead.groupBy(*KEYS, "late_at").agg(F.min("day").alias("day"))
    candidates = following.unionByName(late.withColumnRenamed("late_day", "day"))
    waited = F.unix_micros("paid_at") - F.unix_micros("late_at")
    repaid = candidates.join(paid, ["facility_id", "day"]).filter(
        (F.col("paid_period") > F.col("period_end_date")) & (waited > 0) & (waited <= within_days * DAY_MICROS)
    )
    first = repaid.groupBy(*KEYS, "late_at").agg(F.min("paid_at").alias("repaid_at"))
    days_between = F.floor((F.unix_micros("repaid_at") - F.unix_micros("late_at")) / F.lit(DAY_MICROS)).cast("int")
    return first.select(*KEYS, "late_at", "repaid_at", days_between.alias("days_to_repay"))


def winner_updates(stream: DataFrame) -> DataFrame:
    """Per facility period and arrival time: the values that deduplication prefers among the rows of that moment."""
    keys = [*KEYS, "reported_at"]
    best, unpack = first_row(PAYMENT_HISTORY, keys, PAYMENT_SPEC.order[1:], [*keys, *VALUE_COLUMNS])
    return stream.dropna(subset=KEYS).groupBy(*keys).agg(best).select(*unpack)


def version_history(winners: DataFrame) -> DataFrame:
    """Every version of a facility period with the time it was current; equal values in a row are one version.

    Repeats go per day first, so that a period resent very often leaves few rows to order.
    """
    day = F.floor(F.unix_micros("reported_at") / F.lit(DAY_MICROS))
    values = F.struct(*VALUE_COLUMNS)

    def changes(rows: DataFrame, *parts) -> DataFrame:
        w = Window.partitionBy(*KEYS, *parts).orderBy("reported_at")
        return rows.withColumn("_same", F.lag(values).over(w).eqNullSafe(values)).filter("NOT _same").drop("_same")

    w = Window.partitionBy(*KEYS).orderBy("reported_at")
    return changes(changes(winners, day)).select(
        *KEYS, F.row_number().over(w).alias("version"), *VALUE_COLUMNS, F.col("reported_at").alias("known_from"), F.lead("reported_at").over(w).alias("known_to")
    )


def streaming_cure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Cured defaults, and defaults within a year of a cure, over the current version of every period."""
    return cure_alerts(monitor(spark, "cure_alerts", root, current_version_updates, KEYS))


def streaming_restatement_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of corrections per facility, at most 30 days apart."""
    return restatement_bursts(monitor(spark, "restatement_bursts", root, version_updates, [*KEYS, *VALUE_COLUMNS]))


def streaming_prompt_repayments(spark: SparkSession, root: str) -> DataFrame:
    """Late periods whose facility pays and is up to date within 45 days."""
    return prompt_repayments(monitor(spark, "prompt_repayments", root, repayment_updates, [*KEYS, "reported_at"]))


def payment_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each payment snapshot and when it was current, kept up as snapshots arrive."""
    return version_history(monitor(spark, "version_history", root, winner_updates, [*KEYS, "reported_at"]))


# Reference SQL (DuckDB) over the raw payment_history view: the final results once every row has arrived.

STREAMING_CURE_ALERTS_SQL = """
WITH RECURSIVE current AS (
  SELECT facility_id, period_end_date, days_past_due AS dpd, row_number() OVER (PARTITION BY facility_id ORDER BY period_end_date) AS n
  FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id, period_end_date ORDER BY reported_at DESC, days_past_due DESC) AS rn
    FROM payment_history WHERE facility_id IS NOT NULL AND period_end_date IS NOT NULL AND days_past_due IS NOT NULL
  ) WHERE rn = 1
),
walk AS (
  SELECT facility_id, period_end_date, n, CASE WHEN dpd >= 90 THEN period_end_date END AS open, CAST(NULL AS DATE) AS cured,
    CAST(NULL AS VARCHAR) AS alert, CAST(NULL AS DATE) AS since
  FROM current WHERE n = 1
  UNION ALL
  SELECT c.facility_id, c.period_end_date, c.n,
    CASE WHEN open IS NULL AND dpd >= 90 THEN c.period_end_date WHEN dpd > 0 THEN open END,
    CASE WHEN open IS NOT NULL AND dpd <= 0 THEN c.period_end_date ELSE cured END,
    CASE WHEN open IS NOT NULL AND dpd <= 0 THEN 'cured'
      WHEN open IS NULL AND dpd >= 90 AND c.period_end_date <= cured + INTERVAL 12 MONTH THEN 'defaulted_again' END,
    CASE WHEN open IS NOT NULL THEN open ELSE cured END
  FROM walk w JOIN current c ON c.facility_id = w.facility_id AND c.n = w.n + 1
)
SELECT facility_id, period_end_date, alert, since FROM walk WHERE alert IS NOT NULL
"""

STREAMING_RESTATEMENT_BURSTS_SQL = """
WITH versions AS (
  SELECT facility_id, period_end_date, min(reported_at) AS seen FROM payment_history
  WHERE facility_id IS NOT NULL AND period_end_date IS NOT NULL
  GROUP BY facility_id, period_end_date, scheduled_payment, actual_payment, outstanding_exposure, days_past_due
),
later AS (SELECT * FROM (SELECT *, min(seen) OVER (PARTITION BY facility_id, period_end_date) AS original FROM versions) WHERE seen > original),
gaps AS (SELECT *, coalesce(seen - lag(seen) OVER w > INTERVAL 720 HOUR, true) AS opens FROM later WINDOW w AS (PARTITION BY facility_id ORDER BY seen)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY facility_id ORDER BY seen) AS burst FROM gaps)
SELECT facility_id, min(seen) AS burst_start, max(seen) AS burst_end, count(*) AS restatements, count(DISTINCT period_end_date) AS periods
FROM numbered GROUP BY facility_id, burst
"""

STREAMING_PROMPT_REPAYMENTS_SQL = """
WITH late AS (
  SELECT facility_id, period_end_date, min(reported_at) AS late_at FROM payment_history
  WHERE facility_id IS NOT NULL AND period_end_date IS NOT NULL AND days_past_due > 0 GROUP BY ALL
)
SELECT l.facility_id, l.period_end_date, late_at, min(reported_at) AS repaid_at,
  CAST((epoch_us(min(reported_at)) - epoch_us(late_at)) // 86400000000 AS INTEGER) AS days_to_repay
FROM late l JOIN payment_history p ON p.facility_id = l.facility_id AND p.period_end_date > l.period_end_date
  AND p.reported_at > late_at AND p.reported_at <= late_at + INTERVAL 1080 HOUR
WHERE days_past_due <= 0 AND actual_payment > 0 AND NOT isnan(actual_payment)
GROUP BY l.facility_id, l.period_end_date, late_at
"""

PAYMENT_VERSION_HISTORY_SQL = """
WITH winners AS (
  SELECT * FROM payment_history WHERE facility_id IS NOT NULL AND period_end_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY facility_id, period_end_date, reported_at ORDER BY scheduled_payment NULLS LAST,
    actual_payment NULLS LAST, outstanding_exposure NULLS LAST, days_past_due NULLS LAST) = 1
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR scheduled_payment IS DISTINCT FROM lag(scheduled_payment) OVER w
    OR actual_payment IS DISTINCT FROM lag(actual_payment) OVER w OR outstanding_exposure IS DISTINCT FROM lag(outstanding_exposure) OVER w
    OR days_past_due IS DISTINCT FROM lag(days_past_due) OVER w AS changed
  FROM winners WINDOW w AS (PARTITION BY facility_id, period_end_date ORDER BY reported_at)
)
SELECT facility_id, period_end_date, CAST(row_number() OVER w AS INTEGER) AS version, scheduled_payment, actual_payment, outstanding_exposure,
  days_past_due, reported_at AS known_from, lead(reported_at) OVER w AS known_to
FROM marked WHERE changed WINDOW w AS (PARTITION BY facility_id, period_end_date ORDER BY reported_at)
"""
