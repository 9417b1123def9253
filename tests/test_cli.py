import os

from loanbook.__main__ import run
from tests.conftest import data_root


def test_validate_command(spark, scratch):
    root = os.path.join(data_root(), "sf0.001")
    rows = run(spark, ["validate", "--input", root, "--output", scratch]).collect()
    assert {r.table_name for r in rows} == {"borrowers", "facilities", "payment_history"}
    assert os.path.isdir(os.path.join(scratch, "quarantine", "facilities"))


def test_ingest_command_is_rerunnable(spark, scratch):
    root = os.path.join(data_root(), "sf0.001")
    first = run(spark, ["ingest-feeds", "--input", root, "--output", scratch]).collect()
    again = run(spark, ["ingest-feeds", "--input", root, "--output", scratch]).collect()
    assert sorted(first) == sorted(again) and len(first) == 3


def test_merge_command_resumes(spark, scratch):
    root = os.path.join(data_root(), "sf0.001")
    folder = os.path.join(scratch, "snapshots")
    spark.read.parquet(os.path.join(root, "payment_history.parquet")).coalesce(1).write.parquet(folder)
    out = os.path.join(scratch, "state")
    first = run(spark, ["merge-payments", "--input", folder, "--output", out]).collect()
    again = run(spark, ["merge-payments", "--input", folder, "--output", out]).collect()
    assert len(first) == len(again) > 0
    assert sorted(r.versions for r in first) == sorted(r.versions for r in again)
