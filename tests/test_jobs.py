import datetime as dt
import os

from pyspark.sql import functions as F

from loanbook.operators import dedup
from loanbook.plans import features
from loanbook.plans.portfolio import run_portfolio_batch, validate_portfolio_to
from loanbook.schema import BORROWERS, FACILITIES, PAYMENT_HISTORY
from loanbook.sources.tables import Portfolio, load_portfolio
from tests.compare import assert_same_rows
from tests.conftest import data_root


def test_validation_job_writes_and_reruns(spark, scratch):
    root = os.path.join(data_root(), "odd")
    p = load_portfolio(spark, root)
    _, tally = validate_portfolio_to(spark, p, scratch)
    first = tally.collect()
    for t in ("borrowers", "facilities", "payment_history"):
        quarantine = spark.read.option("header", True).csv(os.path.join(scratch, "quarantine", t))
        assert "reject_reasons" in quarantine.columns and quarantine.count() > 0
        assert spark.read.parquet(os.path.join(scratch, "valid", t)).count() > 0
    _, again = validate_portfolio_to(spark, p, scratch)
    assert_same_rows(again.collect(), first, "rerun")
    for row in first:
        dups = spark.read.parquet(os.path.join(scratch, "duplicates", row.table_name)).count()
        assert dups == row.duplicate_rows
        assert row.input_rows == row.duplicate_rows + row.valid_rows + row.quarantined_rows


def test_validation_job_compares_payments_of_repeated_keys_only(spark, scratch, monkeypatch):
    """Made-up payments: the first period comes once, the second in two versions, the third as exact copies, and some have no facility."""
    day, at = dt.date(2020, 1, 1), dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc)
    borrowers = spark.createDataFrame([("B1", "Retail", "Prime", 1e6, 5, day)], BORROWERS)
    facilities = spark.createDataFrame([("F1", "B1", "Revolver", 1e6, 0.08, day, dt.date(2026, 1, 1), 2e6)], FACILITIES)
    rows = [("F1", 1, 10.0), ("F1", 2, 20.0), ("F1", 2, 10.0), ("F1", 3, 10.0), ("F1", 3, 10.0), ("F1", 3, 10.0), (None, 4, 20.0), (None, 4, 10.0)]
    payments = [(f, dt.date(2022, month, 28), paid, paid, 5e5, 0, at, "a.csv") for f, month, paid in rows]
    p = Portfolio(borrowers, facilities, spark.createDataFrame(payments, PAYMENT_HISTORY))
    compared, first_rows = [], dedup.first_rows

    def watched(df, *args):
        if "period_end_date" in df.columns:
            compared.extend(r.period_end_date.month for r in df.collect())
        return first_rows(df, *args)

    monkeypatch.setattr(dedup, "first_rows", watched)
    _, tally = validate_portfolio_to(spark, p, scratch)
    assert set(compared) == {2, 3, 4}
    assert tuple(tally.filter("table_name = 'payment_history'").first())[1:] == (8, 4, 3, 1)
    found = {part: spark.read.parquet(f"{scratch}/{part}/payment_history").collect() for part in ("valid", "duplicates")}
    found = {part: sorted((r.period_end_date.month, r.actual_payment) for r in rows) for part, rows in found.items()}
    assert found == {"valid": [(1, 10.0), (2, 10.0), (3, 10.0)], "duplicates": [(2, 20.0), (3, 10.0), (3, 10.0), (4, 20.0)]}


def test_batch_job_outputs(spark, scratch):
    root = os.path.join(data_root(), "sf0.001")
    summary = run_portfolio_batch(spark, root, scratch).collect()
    feature_rows = features.feature_table(spark, root).count()
    assert sum(r.facility_count for r in summary) == feature_rows
    scores = spark.read.parquet(os.path.join(scratch, "scores"))
    assert scores.count() == feature_rows and "risk_tier" in scores.columns
    csv = spark.read.option("header", True).csv(os.path.join(scratch, "portfolio_summary"))
    assert csv.count() == len(summary)
    assert len([f for f in os.listdir(os.path.join(scratch, "portfolio_summary")) if f.endswith(".csv")]) == 1
    comparison = spark.read.parquet(os.path.join(scratch, "model_comparison")).collect()
    assert {r.model for r in comparison} == {"logistic_regression", "random_forest"}
    delinquency = features.delinquency_summary(spark, root).collect()
    assert [(r.risk_tier, r.dpd_bucket, r.facility_count) for r in delinquency] == [
        (r.risk_tier, r.dpd_bucket, r.facility_count) for r in summary
    ]
    assert spark.read.parquet(os.path.join(scratch, "feature_table")).filter(F.col("facility_id").isNull()).count() == 0
