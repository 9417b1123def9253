"""Queries that also write their result, and where a later session finds it."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from loanbook.operators import history
from loanbook.plans import feeds, features, scoring
from loanbook.schema import FEED_LINES
from loanbook.session import job_path
from tests.compare import assert_same_rows
from tests.conftest import data_root

SESSION = """
import sys
from pyspark.sql import SparkSession
from loanbook.plans.feeds import feed_ingest_job
from loanbook.plans.merge import incremental_payment_merge
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.sql.session.timeZone", "UTC").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
print("ROWS", feed_ingest_job(spark, sys.argv[1]).count(), incremental_payment_merge(spark, sys.argv[1]).count())
"""


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def test_a_second_session_resumes(scratch, root):
    def run():
        out = subprocess.run([sys.executable, "-c", SESSION, root, scratch], capture_output=True, text=True, check=True)
        state = os.path.join(scratch, "loanbook-state")
        commits = sorted(d for d, _, files in os.walk(state) if "/commits/" in d or "/manifest/batch=" in d)
        return [x for x in out.stdout.splitlines() if x.startswith("ROWS")], commits

    first, again = run(), run()
    assert first == again and first[1]


def test_run_kpis(spark, root):
    kpis = scoring.run_kpis(spark, root).first().asDict()
    facilities = features.feature_table(spark, root).count()
    assert facilities in kpis.values()


def test_written_features_and_problems(spark, root):
    table = features.feature_table(spark, root)
    assert_same_rows(spark.read.parquet(job_path(spark, "feature_table", root)).collect(), table.collect())
    problems = feeds.feed_parse_errors(spark, root).count()
    assert spark.read.parquet(f"{job_path(spark, 'feed_parse_errors', root)}/parse_errors").count() == problems


def test_borrower_rollup_sums_before_its_shuffle(spark, root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = features.borrower_exposure_rollup(spark, root)._jdf.queryExecution().sparkPlan().toString()
        executed = features.borrower_exposure_rollup(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "partial_sum(outstanding_exposure" in plan
    assert executed.index("hashpartitioning(borrower_id") < executed.index("partial_sum(outstanding_exposure")


def test_an_early_default_waits_for_its_horizon(spark):
    rows = [("F", i, 95 if i == 2 else 0) for i in range(6)]
    periods = spark.createDataFrame(rows, "facility_id string, i int, days_past_due int").withColumn("period_end_date", F.date_add(F.lit("2024-01-01").cast("date"), F.col("i")))
    flags = [r.default_within_horizon for r in history.forward_default(periods, horizon=3).orderBy("period_end_date").collect()]
    assert flags == [1, 1, 0, None, None, None]


def test_an_empty_feed_reports_zeros(spark, scratch):
    found = feeds.run_feed_ingest(spark, spark.createDataFrame([], FEED_LINES), scratch).collect()
    assert len(found) == 3 and all(r.files == r.typed_rows == 0 for r in found)
