"""Declared schemas, natural keys and survivor orders of the portfolio tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BORROWERS = StructType(
    [
        StructField("borrower_id", StringType()),
        StructField("industry", StringType()),
        StructField("risk_tier", StringType()),
        StructField("annual_revenue", DoubleType()),
        StructField("years_in_business", IntegerType()),
        StructField("onboarding_date", DateType()),
    ]
)

FACILITIES = StructType(
    [
        StructField("facility_id", StringType()),
        StructField("borrower_id", StringType()),
        StructField("facility_type", StringType()),
        StructField("credit_limit", DoubleType()),
        StructField("interest_rate", DoubleType()),
        StructField("disbursement_date", DateType()),
        StructField("maturity_date", DateType()),
        StructField("collateral_value", DoubleType()),
    ]
)

# The periodic snapshot columns as a feed file carries them.
TRANSACTIONS = StructType(
    [
        StructField("facility_id", StringType()),
        StructField("period_end_date", DateType()),
        StructField("scheduled_payment", DoubleType()),
        StructField("actual_payment", DoubleType()),
        StructField("outstanding_exposure", DoubleType()),
        StructField("days_past_due", IntegerType()),
    ]
)

# Snapshots as stored: the feed columns plus arrival time and feed file.
PAYMENT_HISTORY = StructType(
    TRANSACTIONS.fields
    + [
        StructField("reported_at", TimestampType()),
        StructField("source_file", StringType()),
    ]
)

FEED_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_number", LongType()),
        StructField("line", StringType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """How one raw table is keyed and which duplicate survives.

    ``order`` lists (column, descending) pairs; the first row of a key group in
    that order, NULLs last, survives deduplication.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    order: tuple[tuple[str, bool], ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


BORROWER_SPEC = TableSpec(
    "borrowers",
    BORROWERS,
    ("borrower_id",),
    tuple((c, False) for c in BORROWERS.fieldNames()[1:]),
)

FACILITY_SPEC = TableSpec(
    "facilities",
    FACILITIES,
    ("facility_id",),
    tuple((c, False) for c in FACILITIES.fieldNames()[1:]),
)

# The latest-reported version of a facility period wins; ties fall back to the values.
PAYMENT_SPEC = TableSpec(
    "payment_history",
    PAYMENT_HISTORY,
    ("facility_id", "period_end_date"),
    (
        ("reported_at", True),
        ("scheduled_payment", False),
        ("actual_payment", False),
        ("outstanding_exposure", False),
        ("days_past_due", False),
        ("source_file", False),
    ),
)

SPECS = {s.name: s for s in (BORROWER_SPEC, FACILITY_SPEC, PAYMENT_SPEC)}

# Delinquency buckets in severity order, with the upper DPD edge of each bounded bucket.
DPD_BUCKETS = ("Current", "1-30", "31-60", "61-90", "90+")
DPD_EDGES = ((0, "Current"), (30, "1-30"), (60, "31-60"), (90, "61-90"))

CATEGORICAL_COLUMNS = ("risk_tier", "industry", "facility_type")
NUMERIC_COLUMNS = (
    "years_in_business",
    "annual_revenue",
    "credit_limit",
    "interest_rate",
    "collateral_value",
    "outstanding_exposure",
    "vintage_months",
    "utilization_ratio",
    "payment_ratio_trailing3_avg",
    "dpd_max_trailing6",
)

FEATURE_COLUMNS = (
    "borrower_id",
    "facility_id",
    "period_end_date",
    "risk_tier",
    "industry",
    "years_in_business",
    "annual_revenue",
    "facility_type",
    "credit_limit",
    "interest_rate",
    "collateral_value",
    "outstanding_exposure",
    "days_past_due",
    "dpd_bucket",
    "vintage_months",
    "utilization_ratio",
    "rolled_worse_3mo",
    "payment_ratio_trailing3_avg",
    "dpd_max_trailing6",
)
