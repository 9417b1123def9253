import os

import pytest
from pyspark.sql import functions as F

from loanbook.operators import quality
from loanbook.plans.portfolio import run_portfolio_batch, run_portfolio_batch_csv
from loanbook.schema import BORROWERS
from loanbook.sources.tables import Portfolio, load_portfolio, load_portfolio_csv, read_csv
from tests.conftest import data_root


def export_csv(spark, root, raw_dir):
    """Writes the Parquet tables as one headered CSV file each, the layout the CSV loader reads."""
    p = load_portfolio(spark, root)
    tables = {
        "borrowers": p.borrowers,
        "facilities": p.facilities,
        "transactions": p.payments.drop("reported_at", "source_file"),
    }
    for name, df in tables.items():
        folder = os.path.join(raw_dir, f"_{name}")
        (
            df.coalesce(1)
            .write.option("header", True)
            .option("dateFormat", "yyyy-MM-dd")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(folder)
        )
        part = [f for f in os.listdir(folder) if f.endswith(".csv")][0]
        os.rename(os.path.join(folder, part), os.path.join(raw_dir, f"{name}.csv"))


def test_typed_csv_scan_binds_declared_schema(spark, scratch):
    path = os.path.join(scratch, "b.csv")
    with open(path, "w") as fh:
        fh.write(",".join(BORROWERS.fieldNames()) + "\n")
        fh.write("B1,Retail,Prime,1000.5,7,2024-02-29\n")
        fh.write("B2,Retail,Prime,oops,x,2024-13-01\n")
    rows = read_csv(spark, path, BORROWERS).orderBy("borrower_id").collect()
    assert rows[0].annual_revenue == 1000.5 and str(rows[0].onboarding_date) == "2024-02-29"
    assert rows[1].annual_revenue is None and rows[1].years_in_business is None and rows[1].onboarding_date is None


def test_typed_csv_scan_rejects_wrong_header(spark, scratch):
    path = os.path.join(scratch, "b.csv")
    with open(path, "w") as fh:
        fh.write("id,industry,tier,revenue,years,onboarded\nB1,Retail,Prime,1,1,2020-01-01\n")
    with pytest.raises(Exception):
        read_csv(spark, path, BORROWERS).collect()


def test_csv_portfolio_validates_like_parquet(spark, scratch):
    root = os.path.join(data_root(), "sf0.001")
    export_csv(spark, root, scratch)
    from_csv = quality.validate(load_portfolio_csv(spark, scratch))
    p = load_portfolio(spark, root)
    # CSV snapshots carry no arrival time, so compare with the same tables without one.
    untimed = Portfolio(p.borrowers, p.facilities, p.payments.withColumn("reported_at", F.lit(None).cast("timestamp")))
    from_parquet = quality.validate(untimed)
    assert from_csv.valid_borrowers.count() == from_parquet.valid_borrowers.count()
    assert from_csv.valid_facilities.count() == from_parquet.valid_facilities.count()
    keys = ["facility_id", "period_end_date"]
    assert from_csv.valid_payments.select(*keys).distinct().count() == from_parquet.valid_payments.select(*keys).distinct().count()


def test_batch_job_over_csv_files(spark, scratch):
    root = os.path.join(data_root(), "sf0.001")
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    export_csv(spark, root, raw)
    summary = run_portfolio_batch_csv(spark, raw, os.path.join(scratch, "out")).collect()
    parquet = run_portfolio_batch(spark, root, os.path.join(scratch, "out_parquet")).collect()
    assert sum(r.facility_count for r in summary) == sum(r.facility_count for r in parquet)
    assert spark.read.parquet(os.path.join(scratch, "out", "scores")).filter(F.col("risk_score").isNull()).count() == 0
