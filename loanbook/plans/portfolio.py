"""End-to-end batch jobs: validate the portfolio, and the whole load-to-report run.

Jobs write every output with overwrite semantics and read their own
intermediate tables back before the next step, so each stage starts from
durable files: a lost executor costs a stage retry, not the lineage back to
the raw feeds, and a rerun after a stop rewrites every output with the same rows.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import dedup, history, models, quality, reports
from loanbook.plans.scoring import compare_models
from loanbook.plans.validation import VALIDATION_TALLY_SQL
from loanbook.schema import BORROWER_SPEC, FACILITY_SPEC, PAYMENT_SPEC
from loanbook.session import job_path
from loanbook.sources.sinks import write_csv, write_parquet, write_single_csv
from loanbook.sources.tables import Portfolio, load_portfolio, load_portfolio_csv


@dataclass(frozen=True)
class Layout:
    """Where a job's outputs go below its output folder."""

    root: str

    def __call__(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)


def _persisted(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and continue from the written files."""
    write_parquet(df, path)
    return spark.read.parquet(path)


def _compared_payments(spark: SparkSession, payments: DataFrame, valid_facilities: DataFrame, at: Layout) -> tuple[DataFrame, DataFrame]:
    """The annotated survivors of the payments, and the rows that lost to them.

    Only rows whose key comes again are compared with others; the rest pass through once.
    """
    spec = PAYMENT_SPEC
    checked = quality.check_payments(dedup.mark_repeated(payments, spec), valid_facilities, (*spec.columns, dedup.REPEATED))
    checked = _persisted(spark, checked, at("_stage", "checked", spec.name))
    once = checked.filter(~F.col(dedup.REPEATED)).drop(dedup.REPEATED)
    repeated = checked.filter(dedup.REPEATED).drop(dedup.REPEATED)
    kept = _persisted(spark, dedup.first_rows(repeated, spec.keys, spec.order), at("_stage", "kept", spec.name))
    return once.unionByName(kept), dedup.surplus(dedup.copies(repeated, spec), kept, spec)


def validate_portfolio_to(spark: SparkSession, p: Portfolio, out: str) -> tuple[quality.Validated, DataFrame]:
    """Deduplicate and validate the three tables in cascade order, writing every output.

    Writes valid tables (Parquet), quarantines with reasons (headered CSV,
    overwritten even when empty) and dedup losers (Parquet). Returns the
    validated frames read back from disk and the tally.
    """
    at = Layout(out)
    annotated = {}
    parent = None
    for spec, raw in ((BORROWER_SPEC, p.borrowers), (FACILITY_SPEC, p.facilities), (PAYMENT_SPEC, p.payments)):
        if spec is PAYMENT_SPEC:
            flagged, lost = _compared_payments(spark, raw, parent, at)
        else:
            flagged = quality.annotate_borrowers(raw) if spec is BORROWER_SPEC else quality.annotate_facilities(raw, parent)
            flagged, lost = _persisted(spark, flagged, at("_stage", "annotated", spec.name)), dedup.duplicates(raw, spec)
        annotated[spec.name] = flagged
        write_parquet(quality.valid_rows(flagged), at("valid", spec.name))
        parent = spark.read.parquet(at("valid", spec.name))
        write_csv(quality.quarantined_rows(flagged), at("quarantine", spec.name))
        write_parquet(lost, at("duplicates", spec.name))
    v = quality.Validated(annotated["borrowers"], annotated["facilities"], annotated["payment_history"])
    return v, quality.validation_tally(p, v)


def validate_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """The validation job over the tables under ``root``; returns the tally."""
    out = job_path(spark, "validate_portfolio", root)
    return validate_portfolio_to(spark, load_portfolio(spark, root), out)[1]


def run_portfolio_batch(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The whole batch over the Parquet tables under ``root``."""
    return run_batch(spark, load_portfolio(spark, root), out)


def run_portfolio_batch_csv(spark: SparkSession, raw_dir: str, out: str) -> DataFrame:
    """The whole batch over ``borrowers.csv``, ``facilities.csv`` and ``transactions.csv`` in ``raw_dir``."""
    return run_batch(spark, load_portfolio_csv(spark, raw_dir), out)


def run_batch(spark: SparkSession, p: Portfolio, out: str) -> DataFrame:
    """Load, validate and quarantine, build features, score, compare models and report.

    Returns the portfolio summary read from the written scores.
    """
    at = Layout(out)
    v, tally = validate_portfolio_to(spark, p, out)
    write_parquet(tally, at("validation_tally"))

    valid_b = spark.read.parquet(at("valid", "borrowers"))
    valid_f = spark.read.parquet(at("valid", "facilities"))
    valid_p = spark.read.parquet(at("valid", "payment_history"))
    features = history.feature_table(history.latest_snapshot(valid_p), valid_f, valid_b)
    features = _persisted(spark, features, at("feature_table"))

    fitted = models.fit_models(
        models.model_rows(features),
        {"logistic_regression": models.logistic_regression(), "random_forest": models.random_forest()},
    )
    scored = _persisted(spark, fitted.scores("random_forest").select(*models.SCORE_COLUMNS), at("_stage", "scores"))
    write_parquet(scored, at("scores"), partition_by="risk_tier")
    write_parquet(compare_models(fitted, {"random_forest": scored}), at("model_comparison"))

    summary = _persisted(spark, reports.portfolio_summary(scored), at("_stage", "summary"))
    write_single_csv(summary, at("portfolio_summary"))
    return summary.orderBy(F.col("risk_tier").asc_nulls_first(), F.col("dpd_bucket").asc_nulls_first())


def portfolio_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch over the tables under ``root``, writing to the job's state folder."""
    out = job_path(spark, "portfolio_batch_job", root)
    return run_portfolio_batch(spark, root, out)


# Reference SQL (DuckDB): the job returns the validation tally.
VALIDATE_PORTFOLIO_SQL = VALIDATION_TALLY_SQL
