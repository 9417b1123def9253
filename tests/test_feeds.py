import os

from pyspark.sql import functions as F

from loanbook.operators import feeds
from loanbook.plans.feeds import FeedStore, run_feed_ingest
from loanbook.schema import FEED_LINES
from loanbook.sources.tables import read_table
from tests.conftest import data_root

B_HEADER = "borrower_id,industry,risk_tier,annual_revenue,years_in_business,onboarding_date"
T_HEADER = "facility_id,period_end_date,scheduled_payment,actual_payment,outstanding_exposure,days_past_due"

# Made-up feed files for the test: a BOM and CR header, a renamed header, odd fields and line shapes.
LINES = [
    ("inbound/borrowers/2024-01-01/a.csv", 1, "﻿" + B_HEADER + "\r"),
    ("inbound/borrowers/2024-01-01/a.csv", 2, 'B1,"Retail, Online",Prime,1.5e6,12,2020-02-29\r'),
    ("inbound/borrowers/2024-01-01/a.csv", 3, "\r"),
    ("inbound/borrowers/2024-01-01/a.csv", 4, "B2,,N/A,NaN,+7,2021-02-29"),
    ("inbound/borrowers/2024-01-01/a.csv", 5, 'B3,Energy,Prime,"1,000",99999999999,2021-1-5,extra'),
    ("inbound/borrowers/2024-01-01/a.csv", 6, "B4,Energy,Prime,$5,-3"),
    ("inbound/borrowers/2024-01-02/b.csv", 1, "BorrowerId,Industry,RiskTier,AnnualRevenue,YearsInBusiness,OnboardingDate"),
    ("inbound/borrowers/2024-01-02/b.csv", 2, "B9,Energy,Prime,1,1,2020-01-01"),
    ("inbound/transactions/2024-01-03/c.csv", 1, T_HEADER),
    ("inbound/transactions/2024-01-03/c.csv", 2, "F1,2024-01-31,100,null,-,30"),
]


def lines(spark):
    return spark.createDataFrame(LINES, FEED_LINES)


def test_header_check(spark):
    got = {r.file_name: (r.layout, r.header_ok, r.data_lines) for r in feeds.header_check(lines(spark)).collect()}
    assert got["inbound/borrowers/2024-01-01/a.csv"] == ("borrowers", True, 4)
    assert got["inbound/borrowers/2024-01-02/b.csv"] == ("borrowers", False, 1)
    assert got["inbound/transactions/2024-01-03/c.csv"] == ("transactions", True, 1)


def test_borrower_scan_is_permissive(spark):
    rows = {r.line_number: r for r in feeds.scans(lines(spark))["borrowers"].collect()}
    assert sorted(rows) == [2, 4, 5, 6]
    r2 = rows[2]
    assert (r2.industry, r2.annual_revenue, r2.years_in_business, str(r2.onboarding_date)) == (
        "Retail, Online", 1.5e6, 12, "2020-02-29"
    )
    r4 = rows[4]
    assert r4.industry is None and r4.risk_tier == "N/A" and r4.annual_revenue != r4.annual_revenue
    assert r4.years_in_business == 7 and r4.onboarding_date is None
    r5 = rows[5]
    assert r5.annual_revenue is None and r5.years_in_business is None and r5.onboarding_date is None
    r6 = rows[6]
    assert r6.annual_revenue is None and r6.years_in_business == -3 and r6.onboarding_date is None


def test_parse_errors(spark):
    got = sorted(
        (r.file_name[-5:], r.line_number, r.problem, r.column_name, r.raw_value)
        for r in feeds.parse_errors(lines(spark)).collect()
    )
    assert got == sorted(
        [
            ("a.csv", 4, "bad_value", "onboarding_date", "2021-02-29"),
            ("a.csv", 5, "field_count", None, None),
            ("a.csv", 5, "bad_value", "annual_revenue", "1,000"),
            ("a.csv", 5, "bad_value", "years_in_business", "99999999999"),
            ("a.csv", 5, "bad_value", "onboarding_date", "2021-1-5"),
            ("a.csv", 6, "field_count", None, None),
            ("a.csv", 6, "bad_value", "annual_revenue", "$5"),
            ("c.csv", 2, "bad_value", "actual_payment", "null"),
            ("c.csv", 2, "bad_value", "outstanding_exposure", "-"),
        ]
    )


def split_reference(line):
    """Plain-Python reading of the split rule: commas outside double quotes, enclosing quotes removed."""
    line = line[:-1] if line.endswith("\r") else line
    fields, current, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append(current)
            current = ""
        else:
            current += ch
    fields.append(current)
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def test_split_matches_reference_on_real_lines(spark):
    df = read_table(spark, os.path.join(data_root(), "sf0.01"), "feed_lines")
    got = df.select("line", feeds.split_fields(F.col("line")).alias("f")).collect()
    for row in got:
        assert list(row.f) == split_reference(row.line), row.line


def test_ingest_loads_each_file_once(spark, scratch):
    first = {r.layout: r for r in run_feed_ingest(spark, lines(spark), scratch).collect()}
    again = {r.layout: r for r in run_feed_ingest(spark, lines(spark), scratch).collect()}
    assert first == again
    assert (first["borrowers"].files, first["borrowers"].accepted_files, first["borrowers"].typed_rows) == (2, 1, 4)
    assert first["borrowers"].problem_lines == 3
    more = lines(spark).unionByName(
        spark.createDataFrame([("inbound/transactions/2024-02-01/d.csv", 1, T_HEADER),
                               ("inbound/transactions/2024-02-01/d.csv", 2, "F2,2024-01-31,1,1,1,0")], FEED_LINES)
    )
    third = {r.layout: r for r in run_feed_ingest(spark, more, scratch).collect()}
    assert (third["transactions"].files, third["transactions"].typed_rows) == (2, 2)
    assert FeedStore(spark, scratch).typed("transactions").count() == 2


def test_lines_with_very_many_quotes_are_problems(spark):
    fields = 100_000
    made_up = [
        ",".join(['"a,b"'] * fields),
        '"' + ",".join(['a"b'] * fields),  # the last quote never closes
        '"' * fields,
        'B1,"Retail, Online",Prime,5,' + "9" * fields + ",2020-02-29",
    ]
    name = "inbound/borrowers/2024-01-01/long.csv"
    rows = [(name, 1, B_HEADER), *((name, n, line) for n, line in enumerate(made_up, 2))]
    df = spark.createDataFrame(rows, FEED_LINES)
    problems = sorted((r.line_number, r.problem, r.column_name) for r in feeds.parse_errors(df).collect() if r.problem == "field_count" or r.line_number == 5)
    assert problems == [(2, "field_count", None), (3, "field_count", None), (4, "field_count", None), (5, "bad_value", "years_in_business")]
    typed = {r.line_number: r for r in feeds.scans(df)["borrowers"].collect()}
    assert typed[2].borrower_id == "a,b" and typed[5].industry == "Retail, Online" and typed[5].annual_revenue == 5
