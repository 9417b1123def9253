"""How many facilities keep reporting, from one small stored sketch per month.

A theta sketch stands for a set of ids. Sketches of two months give their union and what they
share, so any pair of months is compared without the rows behind it. Adding ids again changes
nothing: a batch that runs twice, or rows that arrive twice, leave every estimate as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.measures import month_start

#: Sketches keep up to 2**14 hashes (128 KB); the standard error is then 0.8 % of the ids in both months.
LOG_SIZE = 14


def month_sketches(payments: DataFrame) -> DataFrame:
    """(month, sketch) of the facilities with a period end in each month; rows without either are ignored."""
    rows = payments.dropna(subset=["facility_id", "period_end_date"])
    return rows.groupBy(month_start("period_end_date").alias("month")).agg(F.theta_sketch_agg("facility_id", F.lit(LOG_SIZE)).alias("sketch"))


def add_months(payments: DataFrame, path: str, first: bool = False) -> None:
    """Add the sketches of newly arrived rows to the store at ``path``; ``first`` starts it anew.

    Older rows are not read again. Late rows of a month add a second sketch of it.
    """
    month_sketches(payments).coalesce(1).write.mode("overwrite" if first else "append").parquet(path)


def retention_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Per pair of stored months: estimated facilities of the earlier one, and how many report in both."""
    months = spark.read.parquet(path).groupBy("month").agg(F.theta_union_agg("sketch", F.lit(LOG_SIZE)).alias("sketch"))
    last = months.agg(F.max("month")).scalar()
    later = F.when(F.col("month") < last, F.sequence(F.add_months("month", 1), last, F.expr("interval 1 month")))
    pairs = months.select(F.col("month").alias("from_month"), F.col("sketch").alias("before"), F.explode(later).alias("month"))
    pairs = pairs.join(months, "month")
    shared = F.theta_sketch_estimate(F.theta_intersection("before", "sketch"))
    return pairs.select("from_month", F.col("month").alias("to_month"), F.theta_sketch_estimate("before").alias("approx_facilities"), shared.alias("approx_retained"))
