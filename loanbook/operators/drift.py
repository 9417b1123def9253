"""How far predictors have moved from the data that a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from loanbook.session import durable

BIN = ("predictor", "category", "bin")


def predictor_values(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per row and predictor: its ``category``, or its ``number`` to six decimals (NaN is NULL)."""

    def value(name: str, category, number):
        return F.struct(F.lit(name).alias("predictor"), category.cast("string").alias("category"), number.cast("double").alias("number"))

    none = F.lit(None)
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.round(F.col(c).cast("double"), 6))
    values = [value(c, F.col(c), none) for c in CATEGORICAL_COLUMNS] + [value(c, none, number(c)) for c in NUMERIC_COLUMNS]
    return rows.select(*keep, F.inline(F.array(*values)))


def cut_points(values: DataFrame, parts: int = 10, ranges: int = 256) -> DataFrame:
    """Per predictor, the distinct numbers at the exact ranks ceil(k * n / parts), ascending, as ``cuts``.

    Distinct numbers are cut into ordered ranges of about equal size. Running sums over the
    range totals, and inside each range, give the exact ranks without one large sort.
    """
    counts = durable(values.filter("number is not null").groupBy("predictor", "number").agg(F.count("*").alias("n")))
    edges = counts.groupBy("predictor").agg(F.percentile_approx("number", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("edges"))
    # One row per numeric predictor, and then at most ``ranges`` of each, are broadcast.
    ranged = counts.join(F.broadcast(edges), "predictor")
    ranged = ranged.select("predictor", "number", "n", F.size(F.filter("edges", lambda e: e < F.col("number"))).alias("range"))
    predictor = Window.partitionBy("predictor")
    totals = ranged.groupBy("predictor", "range").agg(F.sum("n").alias("inside"))
    before = F.sum("inside").over(predictor.orderBy("range")) - F.col("inside")
    totals = totals.select("predictor", "range", before.alias("before"), F.sum("inside").over(predictor).alias("total"))
    rank = F.col("before") + F.sum("n").over(Window.partitionBy("predictor", "range").orderBy("number"))
    placed = ranged.join(F.broadcast(totals), ["predictor", "range"]).withColumn("rank", rank)
    wanted = F.transform(F.sequence(F.lit(1), F.lit(parts - 1)), lambda k: F.ceil(k * F.col("total") / parts))
    held = F.exists(wanted, lambda at: (at <= F.col("rank")) & (at > F.col("rank") - F.col("n")))
    return placed.filter(held).groupBy("predictor").agg(F.array_sort(F.collect_set("number")).alias("cuts"))


def stability_index(baseline: DataFrame, compared: DataFrame, by: str, floor: float = 0.0001) -> DataFrame:
    """Population stability index of every predictor, per value of ``by`` in ``compared``, against ``baseline``.

    Each category is a bin, numbers fall into tenths of the baseline, and missing values are a
    bin of their own. Shares below ``floor`` count as ``floor``. ``by`` has few values.
    """
    base = predictor_values(baseline)
    cuts = cut_points(base)

    def counted(values: DataFrame, *keys: str) -> DataFrame:
        below = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda c: c < F.col("number")))
        binned = values.join(F.broadcast(cuts), "predictor", "left").withColumn("bin", F.when(F.col("number").isNotNull(), below))
        return binned.groupBy(*keys, *BIN).agg(F.count("*").alias("n"))

    zero = F.lit(0).cast("long")
    months = compared.agg(F.collect_set(by)).scalar()
    expected = counted(base).withColumn("months", months).select(F.explode("months").alias(by), *BIN, zero.alias("p"), F.col("n").alias("q"))
    found = counted(predictor_values(compared, by), by).select(by, *BIN, F.col("n").alias("p"), zero.alias("q"))
    bins = found.unionByName(expected).groupBy(by, *BIN).agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    # One row per bin of a predictor reaches this window.
    whole = Window.partitionBy(by, "predictor")
    share = lambda c: F.greatest(F.try_divide(F.col(c), F.sum(c).over(whole)), F.lit(floor))
    shares = bins.select(by, "predictor", F.col("p").alias("n"), share("p").alias("p"), share("q").alias("q"))
    psi = F.sum((F.col("p") - F.col("q")) * F.ln(F.col("p") / F.col("q")))
    return shares.groupBy(by, "predictor").agg(F.sum("n").alias("rows"), psi.alias("psi"))
