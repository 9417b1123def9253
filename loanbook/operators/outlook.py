"""What today's portfolio may bring: scheduled repayments, and losses when many facilities default together."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.measures import positive_finite
from loanbook.operators.observation import month_number

AMOUNTS = ("opening", "scheduled", "due_at_maturity", "closing")


def repayment_schedule(facilities: DataFrame, start: dt.date, months: int) -> DataFrame:
    """Summed balances and repayments for ``months`` months from ``start``, the first day of a month.

    A facility repays its ``scheduled_payment`` every month and what is left in the month of its
    ``maturity_date``, or at once if that has passed. Without a maturity the rest stays open.
    A month's amounts follow from its number, and are summed before the shuffle.
    """
    first = 12 * start.year + start.month
    matures = F.when(F.col("maturity_date").isNotNull(), F.greatest(month_number("maturity_date") - first, F.lit(0)))
    paid = F.when(positive_finite("scheduled_payment"), F.col("scheduled_payment")).otherwise(0.0)
    rows = facilities.select(F.col("outstanding_exposure").alias("balance"), paid.alias("paid"), matures.alias("matures"))
    rows = rows.withColumn("month", F.explode(F.sequence(F.lit(0), F.least("matures", F.lit(months - 1)))))
    rows = rows.withColumn("opening", F.greatest(F.col("balance") - F.col("month") * F.col("paid"), F.lit(0.0)))
    rows = rows.withColumn("scheduled", F.least("paid", "opening"))
    left = F.col("opening") - F.col("scheduled")
    due = F.coalesce(F.col("month") == F.col("matures"), F.lit(False))
    rows = rows.withColumns({"due_at_maturity": F.when(due, left).otherwise(0.0), "closing": F.when(due, 0.0).otherwise(left)})
    totals = rows.groupBy("month").agg(*[F.sum(c).alias(c) for c in AMOUNTS])
    calendar = facilities.sparkSession.range(months).select(F.col("id").cast("int").alias("month"))
    amounts = [F.coalesce(c, F.lit(0.0)).alias(c) for c in AMOUNTS]
    return calendar.join(totals, "month", "left").select(F.add_months(F.lit(start), F.col("month")).alias("due_month"), *amounts)


def default_chances(history: DataFrame) -> DataFrame:
    """Per delinquency bucket, the share of its labelled rows with label 1."""
    return history.filter("label IS NOT NULL").groupBy("dpd_bucket").agg(F.avg("label").alias("chance"))


def exposure_at_risk(
    facilities: DataFrame, chances: DataFrame, levels: tuple[float, ...] = (0.9, 0.95, 0.99), link: float = 0.15, single: int = 1000, scenarios: int = 40_000
) -> DataFrame:
    """Quantiles of the exposure that defaults when one state of the economy moves all facilities.

    Each scenario draws the economy (weight ``link``), which sets every bucket's chance of
    default. The ``single`` largest exposures then default one by one. The many small ones
    together are close to a normal amount, whose mean and variance their sums give. So a scenario
    costs the same for any number of facilities. Scenarios have seeds of their own: reruns agree.
    """
    spark = facilities.sparkSession
    rows = facilities.join(F.broadcast(chances), "dpd_bucket", "left")  # one row per bucket
    rows = rows.select("facility_id", F.coalesce("chance", F.lit(0.0)).alias("chance"), F.col("outstanding_exposure").alias("exposure"))
    large = rows.orderBy(F.desc("exposure"), "facility_id").limit(single).collect()
    e = F.col("exposure")
    sums = rows.groupBy("chance").agg(F.sum(e).alias("total"), F.sum(e * e).alias("squares")).collect()  # one row per chance

    chance = np.array([r.chance for r in sums])
    place = {r.chance: i for i, r in enumerate(sums)}
    exposure, of = np.array([r.exposure for r in large]), np.array([place[r.chance] for r in large], dtype=int)
    total = np.array([r.total for r in sums])
    rest = np.maximum(total - np.bincount(of, exposure, len(sums)), 0.0)
    squares = np.maximum(np.array([r.squares for r in sums]) - np.bincount(of, exposure**2, len(sums)), 0.0)
    limits = np.array([NormalDist().inv_cdf(c) if 0 < c < 1 else math.copysign(math.inf, c - 0.5) for c in chance])
    if len(large) < single:  # all facilities are drawn one by one; the differences above are rounding errors
        rest, squares = rest * 0, squares * 0

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lost = []
            for scenario in batch["id"]:
                random = np.random.default_rng(int(scenario))
                shifted = (limits - math.sqrt(link) * random.standard_normal()) / math.sqrt(1 - link)
                now = np.array([NormalDist().cdf(x) for x in shifted])
                singles = exposure[random.random(len(exposure)) < now[of]].sum()
                others = random.normal(now @ rest, math.sqrt((now * (1 - now)) @ squares))
                lost.append(singles + min(max(others, 0.0), rest.sum()))
            yield pd.DataFrame({"lost": lost})

    if large:
        quantiles = spark.range(scenarios).mapInPandas(draw, "lost double").agg(F.percentile("lost", F.array(*map(F.lit, levels)))).first()[0]
    else:
        quantiles = [0.0] * len(levels)
    known = (float(total.sum()), float(chance @ total))
    found = [(level, *known, float(q)) for level, q in zip(levels, quantiles)]
    return spark.createDataFrame(found, "level double, total_exposure double, expected_exposure double, exposure_at_risk double")
