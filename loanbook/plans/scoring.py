"""Model input, classifiers, scores and the scored-portfolio reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import metrics, models, reports
from loanbook.plans.features import build_features
from loanbook.plans.validation import validated_snapshots
from loanbook.session import durable, job_path
from loanbook.sources.sinks import stored_rows, write_parquet, write_single_csv


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Training-frequency index of each categorical value, plus the shared index for NULL and unseen."""
    rows = models.model_rows(build_features(spark, root))
    return models.category_index(rows.filter(~F.col("is_holdout")))


def feature_vector(spark: SparkSession, root: str) -> DataFrame:
    """Each facility's model input: one-hot blocks, then ten median-imputed numerics."""
    rows = durable(models.model_rows(build_features(spark, root)))
    encoding = models.fit_encoding(rows.filter(~F.col("is_holdout")))
    return models.feature_vectors(rows, encoding)


def lr_scores(spark: SparkSession, root: str) -> DataFrame:
    """Logistic-regression probabilities of every facility, fitted on training rows only."""
    fitted = models.fit_models(models.model_rows(build_features(spark, root)), {"lr": models.logistic_regression()})
    return fitted.scores("lr").select("facility_id", "is_holdout", "label", "risk_score")


def scored_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest scores of every facility under ``root``."""
    return models.score_portfolio(build_features(spark, root))


def score_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest probabilities of every facility with its report columns and hold-out flag.

    Also written as Parquet, partitioned by risk_tier, to the query's state folder.
    """
    out = job_path(spark, "score_portfolio", root)
    rows = stored_rows(scored_portfolio(spark, root), f"{out}/rows")
    write_parquet(rows, f"{out}/by_tier", partition_by="risk_tier")
    return rows


def compare_models(fitted: models.FittedModels, scored: dict[str, DataFrame] | None = None) -> DataFrame:
    """Training and held-out counts with exact AUC and KS of each model on held-out rows.

    ``scored`` holds scores that are already stored, by model name.
    """
    counts = fitted.encoded.agg(
        F.count_if(~F.col("is_holdout")).alias("train_rows"), F.count_if(F.col("is_holdout")).alias("test_rows")
    )
    counts = durable(counts)
    out = None
    for name in fitted.models:
        rows = (scored or {}).get(name)
        held = (fitted.scores(name) if rows is None else rows).filter("is_holdout")
        ranked = metrics.rank_metrics(held, score="risk_score").select(F.struct("*")).scalar()
        part = counts.select(F.lit(name).alias("model"), "*", ranked.alias("ranked")).select("model", "train_rows", "test_rows", "ranked.*")
        out = part if out is None else out.unionByName(part)
    return out


def both_models(spark: SparkSession, root: str) -> models.FittedModels:
    """Logistic regression and random forest fitted on the training rows under ``root``."""
    return models.fit_models(
        models.model_rows(build_features(spark, root)),
        {"logistic_regression": models.logistic_regression(), "random_forest": models.random_forest()},
    )


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Training and test counts with exact AUC and KS of both models on held-out rows."""
    return compare_models(both_models(spark, root))


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Scored facilities per risk tier and bucket: count, mean score, mean utilization.

    Also written as one headered CSV file to the query's state folder.
    """
    out = job_path(spark, "portfolio_summary", root)
    rows = stored_rows(reports.portfolio_summary(scored_portfolio(spark, root)), f"{out}/rows")
    write_single_csv(rows.orderBy(*reports.SUMMARY_ORDER), f"{out}/csv")
    return rows.orderBy(*reports.SUMMARY_ORDER)


def holdout_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """The portfolio summary over held-out facilities only."""
    return reports.portfolio_summary(scored_portfolio(spark, root).filter("is_holdout"))


def tier_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per risk tier over held-out facilities: count, mean score, mean utilization, high-risk count."""
    return reports.tier_breakdown(scored_portfolio(spark, root).filter("is_holdout"))


def summary_top20(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty rows of the ordered portfolio summary."""
    return reports.summary_preview(reports.portfolio_summary(scored_portfolio(spark, root)), 20)


def run_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row: facilities, quarantined records, test size, high-risk rate, mean utilization, best AUC."""
    _, v = validated_snapshots(spark, root)
    fitted = both_models(spark, root)
    return reports.run_kpis(fitted.encoded, v, compare_models(fitted))
