"""How long facilities stay out of default, with those whose history ends early counted fairly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.measures import vintage_months


def time_to_default(valid_payments: DataFrame, valid_facilities: DataFrame, valid_borrowers: DataFrame, threshold: int = 90, by: str = "risk_tier") -> DataFrame:
    """Kaplan-Meier curve per ``by``: the share of facilities below ``threshold`` DPD up to each month on book.

    A facility leaves at its first period at or above ``threshold`` (a default), else at its last
    one (censored: it was at risk until then, and what follows is unknown). Those that leave
    before they were disbursed are left out.
    """
    late = F.min(F.when(F.col("days_past_due") >= threshold, F.col("period_end_date")))
    leaving = valid_payments.groupBy("facility_id").agg(late.alias("defaulted"), F.max("period_end_date").alias("last"))
    facilities = valid_facilities.select("facility_id", "borrower_id", "disbursement_date")
    rows = leaving.join(facilities, "facility_id").join(valid_borrowers.select("borrower_id", by), "borrower_id")
    months = vintage_months(F.coalesce("defaulted", "last"), "disbursement_date")
    rows = rows.select(by, months.alias("months_on_book"), F.col("defaulted").isNotNull().alias("default")).filter("months_on_book >= 0")
    counts = rows.groupBy(by, "months_on_book").agg(F.count_if("default").alias("defaults"), F.count_if(~F.col("default")).alias("censored"))
    # One row per group and month on book reaches these windows.
    group = Window.partitionBy(by)
    at_risk = F.sum(F.col("defaults") + F.col("censored")).over(group.orderBy(F.desc("months_on_book")))
    counts = counts.withColumn("at_risk", at_risk)
    survival = F.product(1 - F.col("defaults") / F.col("at_risk")).over(group.orderBy("months_on_book"))
    return counts.select(by, "months_on_book", "at_risk", "defaults", "censored", survival.alias("survival"))
