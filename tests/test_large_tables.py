"""Large tables: columns and groups that a result does not need are neither sorted nor stored."""

import datetime as dt

import pytest

from loanbook.plans import arrivals, features, outlook, risk, upkeep
from loanbook.schema import BORROWERS, FACILITIES, PAYMENT_HISTORY

D = dt.date


@pytest.fixture()
def root(spark, scratch):
    """One made-up borrower and facility, with two periods of which one came in two files."""
    at = dt.datetime(2022, 3, 2, tzinfo=dt.timezone.utc)
    rows = {
        "borrowers": ([("B1", "Retail", "Prime", 1e6, 5, D(2020, 1, 1))], BORROWERS),
        "facilities": ([("F1", "B1", "Revolver", 1e6, 0.08, D(2021, 1, 1), D(2026, 1, 1), 2e6)], FACILITIES),
        "payment_history": (
            [("F1", D(2022, month, 28), 1000.0, 1000.0, 5e5, month, at, file) for month, file in ((1, "a.csv"), (2, "a.csv"), (2, "b.csv"))],
            PAYMENT_HISTORY,
        ),
    }
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def steps(df):
    """The optimized plan's lines above the table scans."""
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", 1000)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    df.sparkSession.conf.unset("spark.sql.debug.maxToStringFields")
    return "\n".join(line for line in plan.splitlines() if "Relation [" not in line)


class Stored(Exception):
    """Stops a query where it stores rows."""


def stored_columns(monkeypatch, module, query, *args):
    def stop(df):
        raise Stored(df.columns)

    monkeypatch.setattr(module, "durable", stop)
    with pytest.raises(Stored) as stopped:
        query(*args)
    return set(stopped.value.args[0])


def test_as_of_snapshot_sorts_no_file_names(spark, root):
    found = arrivals.as_of_portfolio_snapshot(spark, root)
    assert "source_file" not in steps(found)
    assert [(r.period_end_date, r.days_past_due) for r in found.collect()] == [(D(2022, 2, 28), 2)]


def test_vintage_curve_has_no_group_per_facility_and_age(spark, root):
    found = features.vintage_curve(spark, root)
    assert "source_file" not in steps(found)
    assert "Aggregate [cohort" in steps(found)
    assert not [line for line in steps(found).splitlines() if "Aggregate [cohort" in line and "facility_id" in line.split("]")[0]]
    assert sorted((r.months_on_book, r.facilities, r.defaulted) for r in found.collect()) == [(12, 1, 0), (13, 1, 0)]


def test_file_lineage_has_no_group_per_facility_and_file(spark, root):
    found = upkeep.source_file_lineage(spark, root)
    assert not [line for line in steps(found).splitlines() if "Aggregate [facility_id" in line and ", source_file" in line.split("]")[0]]
    assert {r.source_file: (r.received_rows, r.superseded_rows, r.valid_rows, r.current_rows) for r in found.collect()} == {
        "a.csv": (2, 0, 2, 1),
        "b.csv": (1, 1, 0, 0),
    }


def test_monthly_trend_has_no_group_per_facility_and_month(spark, root):
    found = features.monthly_portfolio_trend(spark, root)
    assert not [line for line in steps(found).splitlines() if "Aggregate [period_month" in line and "facility_id" in line.split("]")[0]]
    assert sorted((r.period_month, r.reporting_facilities, r.total_exposure) for r in found.collect()) == [(D(2022, 1, 1), 1, 5e5), (D(2022, 2, 1), 1, 5e5)]


def test_exposure_timeline_sorts_no_file_names(spark, root):
    assert "source_file" not in steps(risk.borrower_exposure_timeline(spark, root))


def test_cash_flow_forecast_sorts_no_file_names(spark, root):
    assert "source_file" not in steps(outlook.cash_flow_forecast(spark, root))


def test_exposure_at_risk_stores_few_columns(spark, root, monkeypatch):
    stored = stored_columns(monkeypatch, outlook, outlook.default_exposure_at_risk, spark, root)
    assert stored == {"observation_date", "facility_id", "dpd_bucket", "outstanding_exposure", "label"}


def test_scorecard_bins_store_predictors_and_label_only(spark, root, monkeypatch):
    stored = stored_columns(monkeypatch, risk, risk.scorecard_bins, spark, root)
    assert "label" in stored and not stored & {"borrower_id", "facility_id", "observation_date", "dpd_bucket"}
