"""Plan shape: no Python in the hot path, filters reach the scan, no unbounded single-partition window."""

import os
import re

import pytest
from loanbook.plans import arrivals, features, validation
from tests.conftest import data_root

QUERIES = [
    validation.valid_payments,
    validation.payment_duplicates,
    features.feature_table,
    features.auc_exact,
    features.vintage_curve,
    arrivals.as_of_portfolio_snapshot,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_udf(spark, query):
    text = plan(query(spark, os.path.join(data_root(), "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_as_of_filter_reaches_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    text = plan(arrivals.as_of_portfolio_snapshot(spark, os.path.join(data_root(), "sf0.001")))
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "LessThanOrEqual(reported_at" in pushed and "LessThanOrEqual(period_end_date" in pushed


def test_feature_windows_partition_by_facility(spark):
    df = features.build_features(spark, os.path.join(data_root(), "sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [" in text and "facility_id" in text
    assert "SinglePartition" not in plan(df)


def test_dedup_combines_map_side(spark):
    """Survivors come from a partial aggregate below the shuffle, so hot keys and copies shrink before it."""
    df = validation.dedup_payment_history(spark, os.path.join(data_root(), "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in text and "Window" not in text
    lines = text.split("\n")
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(facility_id" in line)
    assert any("partial_min" in line for line in lines[exchange:])
