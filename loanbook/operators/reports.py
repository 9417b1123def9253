"""Portfolio reports over the feature table and the scored portfolio.

Group keys are raw strings: tier or industry values that differ in case or
spacing are separate groups, and NULL is its own group. Every report reduces
to a number of rows bounded by its group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.measures import dpd_bucket
from loanbook.schema import DPD_BUCKETS

BUCKET_COLUMNS = ("current", "dpd_1_30", "dpd_31_60", "dpd_61_90", "dpd_90_plus")


def delinquency_summary(features: DataFrame) -> DataFrame:
    """Facilities and mean utilization per risk tier and delinquency bucket, ordered as strings, NULL first."""
    return (
        features.groupBy("risk_tier", "dpd_bucket")
        .agg(F.count(F.lit(1)).alias("facility_count"), F.avg("utilization_ratio").alias("avg_utilization"))
        .orderBy(F.col("risk_tier").asc_nulls_first(), F.col("dpd_bucket").asc_nulls_first())
    )


SUMMARY_ORDER = ("risk_tier", "dpd_bucket")  # ascending, NULL first


def portfolio_summary(scored: DataFrame) -> DataFrame:
    """Per risk tier and bucket: facilities, mean risk score and mean utilization, in report order."""
    return (
        scored.groupBy("risk_tier", "dpd_bucket")
        .agg(
            F.count(F.lit(1)).alias("facility_count"),
            F.avg("risk_score").alias("avg_risk_score"),
            F.avg("utilization_ratio").alias("avg_utilization"),
        )
        .orderBy(*SUMMARY_ORDER)
    )


def summary_preview(summary: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the ordered summary."""
    return summary.limit(n)


def tier_breakdown(scored: DataFrame) -> DataFrame:
    """Per risk tier: facilities, mean score, mean utilization and high-risk count."""
    return scored.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.avg("utilization_ratio").alias("avg_utilization"),
        F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("high_risk"),
    )


def tier_bucket_matrix(features: DataFrame) -> DataFrame:
    """Facility counts per tier across the five buckets in severity order, zero-filled.

    Conditional counts in one aggregate instead of a pivot: the bucket set is
    fixed, so no distinct-value job is needed.
    """
    counts = [
        F.count_if(F.col("dpd_bucket") == b).alias(name) for b, name in zip(DPD_BUCKETS, BUCKET_COLUMNS)
    ]
    return features.groupBy("risk_tier").agg(*counts)


def borrower_rollup(features: DataFrame) -> DataFrame:
    """Facilities, limits, exposure, utilization and worst delinquency per borrower."""
    return (
        features.groupBy("borrower_id")
        .agg(
            F.count(F.lit(1)).alias("facilities"),
            F.sum("credit_limit").alias("total_credit_limit"),
            F.sum("outstanding_exposure").alias("total_exposure"),
            F.max("days_past_due").alias("max_dpd"),
        )
        .select(
            "borrower_id",
            "facilities",
            "total_credit_limit",
            "total_exposure",
            F.when(F.col("total_credit_limit") != 0, F.col("total_exposure") / F.col("total_credit_limit")).alias(
                "utilization"
            ),
            "max_dpd",
            dpd_bucket("max_dpd").alias("worst_bucket"),
        )
    )


def industry_concentration(features: DataFrame) -> DataFrame:
    """Exposure per raw industry value with its share of the total and a rank that ties share."""
    per = features.groupBy("industry").agg(
        F.count(F.lit(1)).alias("facilities"), F.sum("outstanding_exposure").alias("total_exposure")
    )
    # One row per industry value remains; the whole-table window runs over that small result.
    everything = Window.partitionBy()
    grand = F.sum("total_exposure").over(everything)
    return per.select(
        "industry",
        "facilities",
        "total_exposure",
        F.when(grand != 0, F.col("total_exposure") / grand).alias("exposure_share"),
        F.rank().over(Window.orderBy(F.col("total_exposure").desc())).cast("int").alias("exposure_rank"),
    )


def top_exposures(features: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest exposures, ties by facility id; a per-partition top-k merged once."""
    top = features.select(
        "facility_id", "borrower_id", "risk_tier", "outstanding_exposure", "utilization_ratio"
    ).orderBy(F.col("outstanding_exposure").desc(), F.col("facility_id").asc()).limit(n)
    w = Window.orderBy(F.col("outstanding_exposure").desc(), F.col("facility_id").asc())
    return top.select(
        F.row_number().over(w).alias("exposure_rank"),
        "facility_id",
        "borrower_id",
        "risk_tier",
        "outstanding_exposure",
        "utilization_ratio",
    )


def utilization_quantiles(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of utilization per tier (Greenwald-Khanna sketches)."""
    q = F.percentile_approx("utilization_ratio", [0.5, 0.9, 0.99], accuracy)
    return (
        features.filter(F.col("utilization_ratio").isNotNull())
        .groupBy("risk_tier")
        .agg(F.count(F.lit(1)).alias("facilities"), q.alias("_q"))
        .select("risk_tier", "facilities", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def bucket_forecast(features: DataFrame, roll_rates: DataFrame, steps: int = 12) -> DataFrame:
    """Bucket mix ``steps`` periods ahead by repeated application of the observed roll rates.

    Both inputs reduce to aggregates of fixed size: a 5-vector of bucket counts
    and a 5 x 5 share matrix (0 for pairs never seen; a bucket with no outgoing
    transitions keeps its amount). They are packed into one row, and the steps
    run as higher-order array functions inside that row.
    """
    n = len(DPD_BUCKETS)
    names = F.array(*[F.lit(b) for b in DPD_BUCKETS])

    def index(c):
        return (F.array_position(names, c) - 1).cast("int")

    counts = (
        features.groupBy(index(F.col("dpd_bucket")).alias("i"))
        .agg(F.count(F.lit(1)).cast("double").alias("amount"))
        .agg(F.map_from_entries(F.collect_list(F.struct("i", "amount"))).alias("counts"))
    )
    cells = (
        roll_rates.select(index(F.col("from_bucket")).alias("i"), index(F.col("to_bucket")).alias("j"), "share")
        .agg(F.map_from_entries(F.collect_list(F.struct((F.col("i") * n + F.col("j")).alias("ij"), "share"))))
        .scalar()
    )
    packed = counts.select("counts", cells.alias("cells"))
    start = "transform(sequence(0, {m}), i -> coalesce(counts[i], 0D))".format(m=n - 1)
    outgoing = "exists(sequence(0, {m}), j -> cells[i * {n} + j] IS NOT NULL)".format(m=n - 1, n=n)
    share = "CASE WHEN {out} THEN coalesce(cells[i * {n} + j], 0D) WHEN i = j THEN 1D ELSE 0D END".format(
        out=outgoing, n=n
    )
    step = (
        "transform(sequence(0, {m}), j -> aggregate(sequence(0, {m}), 0D, "
        "(s, i) -> s + element_at(acc, -1)[i] * ({share})))"
    ).format(m=n - 1, share=share)
    path = "aggregate(sequence(1, {k}), array({start}), (acc, x) -> concat(acc, array({step})))".format(
        k=steps, start=start, step=step
    )
    per_step = packed.select(F.posexplode(F.expr(path)).alias("step", "mix"))
    return per_step.select(
        F.col("step").cast("int").alias("step"),
        F.posexplode("mix").alias("i", "expected_facilities"),
    ).select("step", names[F.col("i")].alias("bucket"), "expected_facilities")


def run_kpis(rows: DataFrame, validated, comparison: DataFrame) -> DataFrame:
    """One-row run report from labelled, split feature rows, the validation and the model comparison."""
    held = F.col("is_holdout")
    facts = rows.agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count_if(held).alias("test_size"),
        F.avg(F.when(held, F.col("label"))).alias("high_risk_rate"),
        F.avg(F.when(held, F.col("utilization_ratio"))).alias("mean_utilization"),
    )
    quarantined = None
    for annotated in (validated.borrowers, validated.facilities, validated.payments):
        part = annotated.agg(F.count_if(F.size("reject_reasons") > 0).alias("_q"))
        quarantined = part if quarantined is None else quarantined.unionByName(part)
    quarantined = quarantined.agg(F.sum("_q").cast("long")).scalar()
    best = comparison.agg(F.max(F.when(~F.isnan("auc"), F.col("auc")))).scalar()
    return facts.select(
        "facilities",
        quarantined.alias("quarantined_records"),
        "test_size",
        "high_risk_rate",
        "mean_utilization",
        best.alias("best_auc"),
    )


def bucket_exposure_profile(features: DataFrame) -> DataFrame:
    """Per delinquency bucket, in severity order: facilities, exposure, share of all exposure, mean utilization.

    The five buckets always appear, zero-filled, so the profile lines up across runs.
    """
    per = features.groupBy("dpd_bucket").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.sum("outstanding_exposure").alias("total_exposure"),
        F.avg("utilization_ratio").alias("avg_utilization"),
    )
    buckets = features.sparkSession.createDataFrame([(i, b) for i, b in enumerate(DPD_BUCKETS)], "severity int, dpd_bucket string")
    # Five rows at most: the grand total is a window over that small result.
    grand = F.sum("total_exposure").over(Window.partitionBy())
    return (
        buckets.join(per, "dpd_bucket", "left")
        .select(
            "severity",
            "dpd_bucket",
            F.coalesce("facilities", F.lit(0)).alias("facilities"),
            F.coalesce("total_exposure", F.lit(0.0)).alias("total_exposure"),
            "avg_utilization",
        )
        .select(
            "severity",
            "dpd_bucket",
            "facilities",
            "total_exposure",
            F.when(grand != 0, F.col("total_exposure") / grand).alias("exposure_share"),
            "avg_utilization",
        )
        .orderBy("severity")
    )
