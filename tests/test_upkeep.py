"""Jobs that keep stored tables up to date, and the early-warning model."""

import datetime as dt
import os

import pytest

from loanbook.plans import features, upkeep, validation
from loanbook.session import job_path
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


def test_refreshed_features_equal_a_full_run(spark, root):
    changes = upkeep.refresh_feature_table(spark, root)
    out = job_path(spark, "refresh_feature_table", root)
    table = features.build_features(spark, root).collect()
    assert_same_rows(spark.read.parquet(f"{out}/features").collect(), table)
    new = {r.facility_id: r for r in table}
    old = {r.facility_id: r for r in spark.read.parquet(f"{out}/as_of").collect()}
    found = {r.facility_id: r for r in changes.collect()}
    assert {f for f, r in found.items() if r.change == "added"} == new.keys() - old.keys()
    assert {f for f, r in found.items() if r.change == "removed"} == old.keys() - new.keys()
    moved = {f for f in new.keys() & old.keys() if new[f].period_end_date != old[f].period_end_date}
    assert moved and moved <= {f for f, r in found.items() if r.change == "changed"}
    for f in found.keys() & new.keys():
        assert found[f].new_period == new[f].period_end_date and found[f].new_bucket == new[f].dpd_bucket


def test_doubles_may_differ_in_the_last_digits(spark):
    row = "facility_id string, period_end_date date, dpd_bucket string, x double"
    day = dt.date(2024, 1, 31)
    nan = float("nan")
    old = spark.createDataFrame([("same", day, "Current", 0.1 + 0.2), ("nan", day, "Current", nan), ("null", day, "Current", None), ("gone", day, "90+", 1.0)], row)
    new = spark.createDataFrame([("same", day, "Current", 0.3), ("nan", day, "Current", nan), ("null", day, "Current", 0.0), ("new", day, "1-30", 1.0)], row)
    found = {tuple(r) for r in upkeep.feature_changes(old, new).collect()}
    assert found == {("null", "changed", day, day, "Current", "Current"), ("gone", "removed", day, None, "90+", None), ("new", "added", None, day, None, "1-30")}


def test_released_facilities_join_the_valid_tables_once(spark, root):
    out = job_path(spark, "release_repaired_facilities", root)
    for _ in range(2):
        released = upkeep.release_repaired_facilities(spark, root).collect()
        facilities, payments = (spark.read.parquet(f"{out}/{t}") for t in ("facilities", "payments"))
        assert released and facilities.filter("released = true").count() == len(released)
        assert payments.filter("released = true").count() == sum(r.released_periods for r in released)
        valid = facilities.filter("status = 'valid'")
        assert valid.count() == validation.valid_facilities(spark, root).count() + len(released)
        assert valid.join(validation.valid_borrowers(spark, root), "borrower_id", "left_anti").isEmpty()
        assert payments.filter("status = 'valid'").join(valid, "facility_id", "left_anti").isEmpty()
