import datetime as dt
import os
from collections import Counter

import pytest

from loanbook.operators import dedup, quality
from loanbook.schema import BORROWER_SPEC, BORROWERS, FACILITIES, FACILITY_SPEC, PAYMENT_HISTORY, PAYMENT_SPEC
from loanbook.sources.tables import load_portfolio
from tests.conftest import data_root

D = dt.date
NAN = float("nan")


# Made-up portfolio rows for the tests, one rule broken per row.
def borrower(bid, revenue=1e6, tier="Prime"):
    return (bid, "Retail", tier, revenue, 5, D(2020, 1, 1))


def facility(fid, bid="B1", limit=1e6, disbursed=D(2021, 1, 1), collateral=2e6):
    return (fid, bid, "Revolver", limit, 0.08, disbursed, D(2025, 1, 1), collateral)


def payment(fid, period=D(2022, 1, 31), exposure=5e5, dpd=0, at=dt.datetime(2022, 2, 2)):
    return (fid, period, 1000.0, 1000.0, exposure, dpd, at, "feed.csv")


@pytest.fixture()
def portfolio(spark):
    borrowers = [
        borrower("B1"), borrower("B2", revenue=10.0), borrower("B2", revenue=20.0), borrower(None),
        borrower("B3", revenue=0.0), borrower("B4", revenue=-1.0), borrower("B5", revenue=None),
        borrower("B6", revenue=NAN), borrower("B7", revenue=float("inf")),
    ]
    facilities = [
        facility("F1"), facility("F2", bid="B404"), facility("F3", bid="B3"), facility("F4", limit=0.0),
        facility("F5", disbursed=None), facility(None), facility("F6", collateral=None), facility("F7", bid=" b1"),
        facility("F8", limit=NAN),
    ]
    payments = [
        payment("F1"), payment("F1", exposure=0.0, period=D(2022, 2, 28)), payment("F1", dpd=-5, period=D(2022, 3, 31)),
        payment("F1", exposure=-1.0, period=D(2022, 4, 30)), payment("F1", dpd=None, period=D(2022, 5, 31)),
        payment("F2"), payment("F999"), payment("F1", period=None), payment(None),
        payment("F6"), payment("F6"),
    ]
    return (
        spark.createDataFrame(borrowers, BORROWERS),
        spark.createDataFrame(facilities, FACILITIES),
        spark.createDataFrame(payments, PAYMENT_HISTORY),
    )


def reasons(annotated, key):
    return {r[key]: r.reject_reasons for r in annotated.collect()}


def test_borrower_rules(portfolio):
    b, _, _ = portfolio
    got = reasons(quality.annotate_borrowers(b), "borrower_id")
    assert got["B1"] == [] and got["B2"] == []
    assert got[None] == ["null_key"]
    for bid in ("B3", "B4", "B5", "B6", "B7"):
        assert got[bid] == ["revenue_invalid"], bid
    survivor = [r for r in quality.annotate_borrowers(b).collect() if r.borrower_id == "B2"][0]
    assert survivor.annual_revenue == 10.0
    assert [r.annual_revenue for r in dedup.duplicates(b, BORROWER_SPEC).collect()] == [20.0]


def test_facility_rules_cascade(portfolio):
    b, f, _ = portfolio
    vb = quality.valid_rows(quality.annotate_borrowers(b))
    got = reasons(quality.annotate_facilities(f, vb), "facility_id")
    assert got["F1"] == [] and got["F6"] == []
    assert got["F2"] == ["borrower_unknown"]
    assert got["F3"] == ["borrower_unknown"]
    assert got["F7"] == ["borrower_unknown"]
    assert got["F4"] == ["limit_invalid"] and got["F8"] == ["limit_invalid"]
    assert got["F5"] == ["disbursement_missing"]
    assert got[None] == ["null_key"]


def test_payment_rules(portfolio):
    b, f, p = portfolio
    vb = quality.valid_rows(quality.annotate_borrowers(b))
    vf = quality.valid_rows(quality.annotate_facilities(f, vb))
    rows = quality.annotate_payments(p, vf).collect()
    got = {(r.facility_id, r.period_end_date): r.reject_reasons for r in rows}
    assert got[("F1", D(2022, 1, 31))] == []
    assert got[("F1", D(2022, 2, 28))] == []
    assert got[("F1", D(2022, 3, 31))] == []
    assert got[("F1", D(2022, 4, 30))] == ["exposure_invalid"]
    assert got[("F1", D(2022, 5, 31))] == ["dpd_missing"]
    assert got[("F2", D(2022, 1, 31))] == ["facility_unknown"]
    assert got[("F999", D(2022, 1, 31))] == ["facility_unknown"]
    assert got[("F1", None)] == ["null_key"]
    assert got[(None, D(2022, 1, 31))] == ["null_key", "facility_unknown"]
    assert len(rows) == 10


def multiset(rows):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("spec", [BORROWER_SPEC, FACILITY_SPEC, PAYMENT_SPEC], ids=lambda s: s.name)
def test_survivors_plus_losers_equal_input(spark, dataset, spec):
    p = load_portfolio(spark, os.path.join(data_root(), dataset))
    raw = {"borrowers": p.borrowers, "facilities": p.facilities, "payment_history": p.payments}[spec.name]
    survivors = dedup.survivors(raw, spec).collect()
    losers = dedup.duplicates(raw, spec).collect()
    assert multiset(survivors) + multiset(losers) == multiset(raw.collect())
    keys = [tuple(r[k] for k in spec.keys) for r in survivors]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_every_input_row_lands_once(spark, dataset):
    p = load_portfolio(spark, os.path.join(data_root(), dataset))
    v = quality.validate(p)
    for row in quality.validation_tally(p, v).collect():
        assert row.input_rows == row.duplicate_rows + row.valid_rows + row.quarantined_rows
        assert row.quarantined_rows > 0


def test_only_rows_of_repeated_keys_are_searched_for_duplicates(spark):
    rows = spark.createDataFrame([borrower("B1"), borrower("B1", 2e6), borrower("B1", 2e6), borrower("B2"), borrower(None), borrower(None)], BORROWERS)
    found = dedup.duplicates(rows, BORROWER_SPEC)
    assert "Join LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
    assert Counter((r.borrower_id, r.annual_revenue) for r in found.collect()) == {("B1", 2e6): 2, (None, 1e6): 1}
