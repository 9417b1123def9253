"""Per-facility history: trailing features, the latest snapshot and the feature table.

All windows partition by facility and order by period. After deduplication a
facility has at most one row per period date, and periods lie in a fixed
calendar span, so every window partition is bounded by the number of days in
that span whatever the data volume. Offsets count rows, not months: a missing
period stretches the trailing windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.measures import (
    dpd_bucket,
    month_start,
    payment_ratio,
    proxy_label,
    quarter_label,
    utilization_ratio,
    vintage_months,
)
from loanbook.schema import FEATURE_COLUMNS

ROLLING_COLUMNS = (
    "facility_id",
    "period_end_date",
    "days_past_due",
    "dpd_bucket",
    "payment_ratio",
    "dpd_3mo_ago",
    "rolled_worse_3mo",
    "payment_ratio_trailing3_avg",
    "dpd_max_trailing6",
)

SNAPSHOT_COLUMNS = (
    "facility_id",
    "period_end_date",
    "scheduled_payment",
    "actual_payment",
    "outstanding_exposure",
    "days_past_due",
    "dpd_bucket",
    "rolled_worse_3mo",
    "payment_ratio_trailing3_avg",
    "dpd_max_trailing6",
)


def facility_window(*keys: str, order: str = "period_end_date"):
    return Window.partitionBy(*(keys or ("facility_id",))).orderBy(order)


def with_rolling_features(
    payments: DataFrame, lag_rows: int = 3, ratio_rows: int = 3, max_rows: int = 6, keys: tuple[str, ...] = ("facility_id",)
) -> DataFrame:
    """Adds bucket, payment ratio and trailing features to every valid history row.

    All features share one window ordering, so Spark computes them after a
    single shuffle and sort. ``is_latest`` marks each facility's last period
    from the same sort (a following row does not exist). ``keys`` name what one
    history is, where a table holds several of a facility.
    """
    w = facility_window(*keys)
    dpd = F.col("days_past_due")
    lagged = F.lag(dpd, lag_rows).over(w)
    return payments.select(
        *payments.columns,
        dpd_bucket(dpd).alias("dpd_bucket"),
        payment_ratio().alias("payment_ratio"),
        lagged.alias("dpd_3mo_ago"),
        F.coalesce(dpd > lagged, F.lit(False)).cast("int").alias("rolled_worse_3mo"),
        F.avg(payment_ratio()).over(w.rowsBetween(-(ratio_rows - 1), 0)).alias("payment_ratio_trailing3_avg"),
        F.max(dpd).over(w.rowsBetween(-(max_rows - 1), 0)).alias("dpd_max_trailing6"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_latest"),
    )


def rolling_features(valid_payments: DataFrame) -> DataFrame:
    return with_rolling_features(valid_payments).select(*ROLLING_COLUMNS)


def latest_snapshot(valid_payments: DataFrame) -> DataFrame:
    """Each facility's last valid period, with trailing features computed over its full history first."""
    return with_rolling_features(valid_payments).filter("is_latest").select(*SNAPSHOT_COLUMNS)


def feature_table(snapshot: DataFrame, valid_facilities: DataFrame, valid_borrowers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Latest snapshot joined to its facility and borrower, with vintage and utilization.

    Columns of ``snapshot`` that ``keep`` names come first.

    Facilities meet their borrowers first, so that snapshots, of which there can be many per
    facility, stay where their history was computed. Both parents are unique per key and grow
    with the data, so Spark chooses the join strategy from runtime sizes; the hot borrower's
    facilities are split by adaptive skew handling.
    """
    facilities = valid_facilities.select(
        "facility_id",
        "borrower_id",
        "facility_type",
        "credit_limit",
        "interest_rate",
        "collateral_value",
        "disbursement_date",
    )
    borrowers = valid_borrowers.select("borrower_id", "risk_tier", "industry", "years_in_business", "annual_revenue")
    joined = snapshot.join(facilities.join(borrowers, "borrower_id", "inner"), "facility_id", "inner")
    derived = joined.select(
        *[c for c in joined.columns if c != "disbursement_date"],
        vintage_months("period_end_date", "disbursement_date").alias("vintage_months"),
        utilization_ratio().alias("utilization_ratio"),
    )
    return derived.select(*keep, *FEATURE_COLUMNS)


def labelled(features: DataFrame) -> DataFrame:
    """Feature rows with the proxy high-risk label."""
    return features.withColumn("label", proxy_label())


def history_stats(valid_payments: DataFrame, gap_days: int = 45) -> DataFrame:
    """Per facility: periods, first and last period, worst DPD and calendar gaps above ``gap_days``."""
    w = facility_window()
    gap = F.datediff("period_end_date", F.lag("period_end_date").over(w)) > gap_days
    flagged = valid_payments.select("facility_id", "period_end_date", "days_past_due", gap.alias("_gap"))
    return flagged.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("periods"),
        F.min("period_end_date").alias("first_period"),
        F.max("period_end_date").alias("last_period"),
        F.max("days_past_due").alias("max_dpd"),
        F.count_if(F.col("_gap")).alias("gaps"),
    )


def period_gaps(valid_payments: DataFrame, gap_days: int = 45) -> DataFrame:
    """Every consecutive pair of a facility's periods more than ``gap_days`` apart."""
    w = facility_window()
    prev = F.lag("period_end_date").over(w)
    pairs = valid_payments.select(
        "facility_id", prev.alias("previous_period"), "period_end_date"
    ).withColumn("gap_days", F.datediff("period_end_date", "previous_period"))
    return pairs.filter(F.col("gap_days") > gap_days)


def roll_rates(rolling: DataFrame) -> DataFrame:
    """Bucket-to-bucket transition counts between consecutive periods and their share per from-bucket."""
    w = facility_window()
    moves = rolling.select(F.lag("dpd_bucket").over(w).alias("from_bucket"), F.col("dpd_bucket").alias("to_bucket"))
    counts = moves.filter(F.col("from_bucket").isNotNull()).groupBy("from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    # At most 25 bucket pairs remain, so this window is small whatever the input.
    leaving = Window.partitionBy("from_bucket")
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(leaving))


def vintage_curve(rolling: DataFrame, valid_facilities: DataFrame, threshold: int = 60) -> DataFrame:
    """Cumulative share of facilities that reached ``threshold``+ DPD, by disbursement quarter and age."""
    w = facility_window()
    fac = valid_facilities.select("facility_id", "disbursement_date")
    rows = rolling.select("facility_id", "period_end_date", "days_past_due").join(fac, "facility_id", "inner")
    late = F.coalesce(F.col("days_past_due") >= threshold, F.lit(False)).cast("int")
    age = vintage_months("period_end_date", "disbursement_date")
    aged = rows.select(
        quarter_label("disbursement_date").alias("cohort"),
        age.alias("months_on_book"),
        F.lead(age).over(w).alias("_next"),
        F.max(late).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_d"),
    ).filter(F.col("months_on_book") >= 0)
    # A facility may hold several rows at one age. The last of them counts: it has defaulted if any has.
    per_facility = aged.filter(F.col("_next").isNull() | (F.col("_next") != F.col("months_on_book")))
    return per_facility.groupBy("cohort", "months_on_book").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.sum("_d").cast("long").alias("defaulted"),
    ).withColumn("default_rate", F.col("defaulted") / F.col("facilities"))


def monthly_trend(valid_payments: DataFrame, delinquent_dpd: int = 30) -> DataFrame:
    """Exposure and delinquent share per calendar month of valid snapshots."""
    month = month_start("period_end_date")
    rows = valid_payments.select(
        month.alias("period_month"),
        F.lead(month).over(facility_window()).alias("_next"),
        "outstanding_exposure",
        F.when(F.col("days_past_due") > delinquent_dpd, F.col("outstanding_exposure")).alias("_late"),
    )
    # A facility counts in its last row of a month: no group per facility and month is needed.
    return rows.groupBy("period_month").agg(
        F.count_if(F.col("_next").isNull() | (F.col("_next") != F.col("period_month"))).alias("reporting_facilities"),
        F.sum("outstanding_exposure").alias("total_exposure"),
        F.coalesce(F.sum("_late"), F.lit(0.0)).alias("delinquent_exposure"),
    ).withColumn(
        "delinquent_share",
        F.when(F.col("total_exposure") != 0, F.col("delinquent_exposure") / F.col("total_exposure")),
    )


def forward_default(rolling: DataFrame, horizon: int = 12, threshold: int = 90) -> DataFrame:
    """Forward-looking default flag per valid period: does DPD reach ``threshold`` within the next ``horizon`` rows?

    1 when one of the next ``horizon`` periods reaches the threshold, 0 when none
    does, and NULL while fewer later periods exist. An early default does not
    count before the horizon is complete: recent periods would be positives only.
    """
    ahead = facility_window().rowsBetween(1, horizon)
    worst = F.max("days_past_due").over(ahead)
    later = F.count(F.lit(1)).over(ahead)
    flag = F.when(later >= horizon, F.when(worst >= threshold, 1).otherwise(0))
    return rolling.select(
        "facility_id",
        "period_end_date",
        "days_past_due",
        later.alias("later_periods"),
        flag.cast("int").alias("default_within_horizon"),
    )


def month_snapshots(valid_payments: DataFrame) -> DataFrame:
    """Each facility's last valid snapshot in every calendar month it reported."""
    order = F.struct("period_end_date", "outstanding_exposure", "days_past_due")
    per_month = valid_payments.groupBy("facility_id", month_start("period_end_date").alias("period_month")).agg(
        F.max(order).alias("_last"), F.count(F.lit(1)).alias("snapshots")
    )
    return per_month.select(
        "facility_id",
        "period_month",
        F.col("_last.period_end_date").alias("period_end_date"),
        F.col("_last.outstanding_exposure").alias("outstanding_exposure"),
        F.col("_last.days_past_due").alias("days_past_due"),
        dpd_bucket(F.col("_last.days_past_due")).alias("dpd_bucket"),
        "snapshots",
    )


MISSING = "Missing"


def month_roll_rates(month_snapshots: DataFrame) -> DataFrame:
    """Bucket transitions between consecutive calendar months of each facility's reporting span.

    Every month from a facility's first to its last reported month is a state:
    its bucket, or 'Missing' when no valid snapshot fell in it. Missing months are
    counted from the gap between neighbouring snapshots, so no month is made up as a row.
    """
    w = Window.partitionBy("facility_id").orderBy("period_month")
    state = F.coalesce(F.col("dpd_bucket"), F.lit(MISSING))
    gap = F.months_between("period_month", F.lag("period_month").over(w)).cast("int")
    pairs = month_snapshots.select(F.lag(state).over(w).alias("before"), state.alias("now"), gap.alias("gap"))

    def move(start: Column, end: Column, times: Column) -> Column:
        return F.struct(start.alias("from_state"), end.alias("to_state"), times.alias("times"))

    before, now, missing, once = F.col("before"), F.col("now"), F.lit(MISSING), F.lit(1)
    through = F.array(move(before, missing, once), move(missing, missing, F.col("gap") - 2), move(missing, now, once))
    moves = pairs.filter("gap is not null").select(F.inline(F.when(F.col("gap") == 1, F.array(move(before, now, once))).otherwise(through)))
    counts = moves.filter("times > 0").groupBy("from_state", "to_state").agg(F.sum("times").alias("transitions"))
    # At most 36 state pairs remain, so this window is small whatever the input.
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_state")))


FLOWS = ("opening", "new_exposure", "returned_exposure", "increases", "decreases", "missing_exposure", "ended_exposure", "closing")


def exposure_rollforward(month_snapshots: DataFrame) -> DataFrame:
    """What changed the portfolio's exposure in each calendar month, from its opening to its closing balance.

    A facility's month counts where it stands (new, returned, grown or shrunk) and in the
    month after, which it opens and where it may be missing or ended. Months without any
    snapshot between the first and the last one have zeros.
    """
    w = Window.partitionBy("facility_id").orderBy("period_month")
    month, balance = F.col("period_month"), F.col("outstanding_exposure")
    rows = month_snapshots.select(
        month,
        balance.alias("balance"),
        F.months_between(month, F.lag(month).over(w)).cast("int").alias("since"),
        (balance - F.lag(balance).over(w)).alias("rise"),
        F.months_between(F.lead(month).over(w), month).cast("int").alias("until"),
    )

    def entry(at: Column, present: int, **amounts: Column) -> Column:
        flows = [F.coalesce(amounts.get(name, F.lit(0.0)), F.lit(0.0)).alias(name) for name in FLOWS]
        return F.struct(at.alias("period_month"), F.lit(present).alias("present"), *flows)

    balance, since, rise, until = (F.col(c) for c in ("balance", "since", "rise", "until"))
    here = entry(
        month,
        1,
        closing=balance,
        new_exposure=F.when(since.isNull(), balance),
        returned_exposure=F.when(since > 1, balance),
        increases=F.when((since == 1) & (rise > 0), rise),
        decreases=F.when((since == 1) & (rise < 0), -rise),
    )
    after = entry(
        F.add_months(month, 1), 0, opening=balance, missing_exposure=F.when(until > 1, balance), ended_exposure=F.when(until.isNull(), balance)
    )
    months = rows.select(F.inline(F.array(here, after))).groupBy("period_month").agg(F.sum("present").alias("present"), *[F.sum(c).alias(c) for c in FLOWS])
    # One row per calendar month reaches this window.
    later = months.withColumn("following", F.lead("period_month").over(Window.orderBy("period_month")))
    later = later.filter((F.col("present") > 0) | F.col("following").isNotNull())
    until_next = F.sequence(month, F.coalesce(F.add_months("following", -1), month), F.expr("interval 1 month"))
    filled = later.withColumn("m", F.explode(until_next))
    return filled.select(F.col("m").alias("period_month"), *[F.when(F.col("m") == month, F.col(c)).otherwise(0.0).alias(c) for c in FLOWS])
