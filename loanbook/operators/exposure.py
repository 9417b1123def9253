"""Exposure and commitments over time: per borrower on every date, at its peak, and where balances drift.

A history has at most one row per date in a fixed calendar span, so whatever is gathered here
per facility, or per borrower and date, is bounded whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.measures import is_finite, utilization_ratio


def exposure_timeline(valid_payments: DataFrame, valid_facilities: DataFrame) -> DataFrame:
    """Each borrower's totals on every date that one of its facilities reports, others at their last value.

    A snapshot stands until the facility's next one, and the last stands for good. It is laid on
    the borrower's dates in that time. The totals form before the shuffle by borrower and date,
    so a borrower with very many facilities is no hot task.
    """
    following = F.lead("period_end_date").over(Window.partitionBy("facility_id").orderBy("period_end_date"))
    spans = valid_payments.select("facility_id", "period_end_date", "outstanding_exposure", "days_past_due", following.alias("until"))
    spans = spans.join(valid_facilities.select("facility_id", "borrower_id", "credit_limit"), "facility_id")
    dates = spans.groupBy("borrower_id").agg(F.array_sort(F.collect_set("period_end_date")).alias("dates"))
    stands = lambda d: (d >= F.col("period_end_date")) & (F.col("until").isNull() | (d < F.col("until")))
    laid = spans.join(dates, "borrower_id").withColumn("reporting_date", F.explode(F.filter("dates", stands)))
    totals = laid.groupBy("borrower_id", "reporting_date").agg(
        F.count("*").alias("facilities"),
        F.sum("credit_limit").alias("total_credit_limit"),
        F.sum("outstanding_exposure").alias("total_exposure"),
        F.max("days_past_due").alias("max_dpd"),
        F.min("period_end_date").alias("oldest_period"),
    )
    utilization = utilization_ratio("total_exposure", "total_credit_limit").alias("utilization")
    return totals.select("borrower_id", "reporting_date", "facilities", "total_credit_limit", "total_exposure", utilization, "max_dpd", "oldest_period")


def peak_commitment(valid_facilities: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The most facilities and the highest summed limit each borrower has open on one day, and the first such day.

    A sweep over the days on which something opens or closes. The changes of a day are summed
    before the shuffle by borrower. Facilities without a maturity stay open; those that mature
    before they are disbursed never open. Sums within ``tolerance`` of the peak count as equal.
    """
    start, end = F.col("disbursement_date"), F.col("maturity_date")
    opens = F.struct(start.alias("day"), F.lit(1).alias("more"), F.col("credit_limit").alias("change"))
    closes = F.struct(F.date_add(end, 1).alias("day"), F.lit(-1).alias("more"), (-F.col("credit_limit")).alias("change"))
    ever_open = valid_facilities.filter(end.isNull() | (end >= start))
    events = ever_open.select("borrower_id", F.inline(F.when(end.isNull(), F.array(opens)).otherwise(F.array(opens, closes))))
    days = events.groupBy("borrower_id", "day").agg(F.sum("more").alias("more"), F.sum("change").alias("change"))
    borrower = Window.partitionBy("borrower_id")
    so_far = borrower.orderBy("day")
    days = days.select("borrower_id", "day", F.sum("more").over(so_far).alias("open"), F.sum("change").over(so_far).alias("limit"))
    days = days.withColumn("peak", F.max("limit").over(borrower))
    return days.groupBy("borrower_id").agg(
        F.max("open").alias("peak_facilities"),
        F.max("peak").alias("peak_limit"),
        F.min(F.when(F.col("limit") >= F.col("peak") * (1 - tolerance), F.col("day"))).alias("peak_limit_from"),
    )


def drift_alerts(valid_payments: DataFrame, valid_facilities: DataFrame, allowance: float = 0.02, threshold: float = 0.05) -> DataFrame:
    """Where a facility's balance moves away from what its payments explain (CUSUM, both directions).

    A period's drift is how far the balance lies from the last one less the payment, as a share of
    the limit. Drifts beyond ``allowance`` add up per direction; a sum above ``threshold`` gives a
    row and starts again. A payment that is no finite number counts as none.
    """
    paid = F.when(is_finite("actual_payment"), F.col("actual_payment")).otherwise(0.0)
    row = F.struct("period_end_date", F.col("outstanding_exposure").alias("balance"), F.coalesce(paid, F.lit(0.0)).alias("paid"))
    histories = valid_payments.groupBy("facility_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    histories = histories.join(valid_facilities.select("facility_id", "credit_limit"), "facility_id")

    alert = "struct<period_end_date:date,direction:string,started:date,shift:double>"
    total = "struct<sum:double,started:date>"
    state = f"struct<balance:double,up:{total},down:{total},alerts:array<{alert}>>"
    start = F.struct(F.lit(None), *[F.struct(F.lit(0.0), F.lit(None))] * 2, F.array()).cast(state)

    def added(before: Column, drift: Column, date: Column) -> Column:
        more = F.greatest(F.lit(0.0), before["sum"] + drift - allowance)
        return F.struct(more.alias("sum"), F.when(before["sum"] > 0, before["started"]).otherwise(date).alias("started"))

    def step(s: Column, r: Column) -> Column:
        expected = F.greatest(s["balance"] - r["paid"], F.lit(0.0))
        drift = F.coalesce((r["balance"] - expected) / F.col("credit_limit"), F.lit(0.0))  # none for the first row
        first = s["balance"].isNull()
        moved = [F.when(first, s[name]).otherwise(added(s[name], sign * drift, r["period_end_date"])) for name, sign in (("up", 1), ("down", -1))]
        found = [F.when(m["sum"] > threshold, F.struct(r["period_end_date"], F.lit(name), m["started"], m["sum"]).cast(alert)) for m, name in zip(moved, ("up", "down"), strict=True)]
        kept = [F.when(m["sum"] > threshold, F.struct(F.lit(0.0), F.lit(None)).cast(total)).otherwise(m) for m in moved]
        return F.struct(r["balance"], *kept, F.concat(s["alerts"], F.array_compact(F.array(*found)))).cast(state)

    return histories.select("facility_id", F.inline(F.aggregate("rows", start, step)["alerts"]))
