"""Validation, quarantine and data-quality profiles of the raw portfolio tables.

Validation runs after deduplication. Each survivor is annotated once with the
ordered list of checks it fails (``reject_reasons``); valid rows are those with
an empty list and quarantined rows the rest, so the two outputs partition the
survivors exactly. A check that evaluates to NULL counts as failed. Parent
checks cascade: a facility must reference a *valid* borrower, a payment a
*valid* facility, with exact, case- and space-sensitive ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.measures import is_finite, positive_finite
from loanbook.operators import dedup
from loanbook.schema import BORROWER_SPEC, FACILITY_SPEC, PAYMENT_SPEC, TableSpec
from loanbook.sources.tables import Portfolio

PARENT_OK = "_parent_ok"


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Array of the failing checks' names, in check order. Most rows pass, so the array is only put together for others."""
    flagged = [F.when(F.coalesce(fails, F.lit(True)), F.lit(name)) for name, fails in checks]
    return F.when(passes(checks), F.array().cast("array<string>")).otherwise(F.filter(F.array(*flagged), lambda r: r.isNotNull()))


def _with_parent_flag(df: DataFrame, parent_ids: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Left join to the unique valid parent ids, adding a boolean match flag.

    The parent side is unique per key, so the join never multiplies rows.
    Spark picks broadcast or sort-merge from runtime sizes; a hot child key is
    split by adaptive skew handling.
    """
    marker = parent_ids.select(F.col(parent_col).alias("_parent_key")).withColumn(PARENT_OK, F.lit(True))
    joined = df.join(marker, df[child_col] == marker["_parent_key"], "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce(F.col(PARENT_OK), F.lit(False)).alias(PARENT_OK))


def borrower_checks() -> list[tuple[str, Column]]:
    return [
        ("null_key", F.col("borrower_id").isNull()),
        ("revenue_invalid", ~positive_finite("annual_revenue")),
    ]


def facility_checks() -> list[tuple[str, Column]]:
    return [
        ("null_key", F.col("facility_id").isNull()),
        ("borrower_unknown", ~F.col(PARENT_OK)),
        ("limit_invalid", ~positive_finite("credit_limit")),
        ("disbursement_missing", F.col("disbursement_date").isNull()),
    ]


def payment_checks() -> list[tuple[str, Column]]:
    exposure_ok = F.coalesce(is_finite("outstanding_exposure") & (F.col("outstanding_exposure") >= 0), F.lit(False))
    return [
        ("null_key", F.col("facility_id").isNull() | F.col("period_end_date").isNull()),
        ("facility_unknown", ~F.col(PARENT_OK)),
        ("exposure_invalid", ~exposure_ok),
        ("dpd_missing", F.col("days_past_due").isNull()),
    ]


def annotate(survivors: DataFrame, spec: TableSpec, checks: list[tuple[str, Column]], columns=None) -> DataFrame:
    """The survivors with ``columns`` (default: all) unchanged plus ``reject_reasons``."""
    return survivors.select(*(columns or spec.columns), _reasons(checks).alias("reject_reasons"))


def passes(checks: list[tuple[str, Column]]) -> Column:
    """Whether a row fails none of ``checks``."""
    return reduce(and_, [~F.coalesce(fails, F.lit(True)) for _, fails in checks])


def valid_rows(annotated: DataFrame) -> DataFrame:
    return annotated.filter(F.size("reject_reasons") == 0).drop("reject_reasons")


def quarantined_rows(annotated: DataFrame) -> DataFrame:
    return annotated.filter(F.size("reject_reasons") > 0)


def check_payments(rows: DataFrame, valid_facilities: DataFrame, columns=None) -> DataFrame:
    """``rows`` with the checks that each fails."""
    return annotate(_with_parent_flag(rows, valid_facilities, "facility_id", "facility_id"), PAYMENT_SPEC, payment_checks(), columns)


def annotate_borrowers(borrowers: DataFrame) -> DataFrame:
    return annotate(dedup.survivors(borrowers, BORROWER_SPEC), BORROWER_SPEC, borrower_checks())


def annotate_facilities(facilities: DataFrame, valid_borrowers: DataFrame) -> DataFrame:
    kept = _with_parent_flag(dedup.survivors(facilities, FACILITY_SPEC), valid_borrowers, "borrower_id", "borrower_id")
    return annotate(kept, FACILITY_SPEC, facility_checks())


def annotate_payments(payments: DataFrame, valid_facilities: DataFrame, columns=None) -> DataFrame:
    return check_payments(dedup.survivors(payments, PAYMENT_SPEC, columns), valid_facilities, columns)


@dataclass(frozen=True)
class Validated:
    """Annotated survivors of the three tables; valid and quarantined views derive from them."""

    borrowers: DataFrame
    facilities: DataFrame
    payments: DataFrame

    @property
    def valid_borrowers(self) -> DataFrame:
        return valid_rows(self.borrowers)

    @property
    def valid_facilities(self) -> DataFrame:
        return valid_rows(self.facilities)

    @property
    def valid_payments(self) -> DataFrame:
        return valid_rows(self.payments)


def validate(p: Portfolio, payment_columns=None) -> Validated:
    """Cascade validation: borrowers, then facilities against valid borrowers, then payments.

    ``payment_columns`` names the payment columns to keep (default: all), with at least those of ``TRANSACTIONS``.
    """
    b = annotate_borrowers(p.borrowers)
    f = annotate_facilities(p.facilities, valid_rows(b))
    t = annotate_payments(p.payments, valid_rows(f), payment_columns)
    return Validated(b, f, t)


def tally(name: str, raw: DataFrame, annotated: DataFrame) -> DataFrame:
    """Input, duplicate, valid and quarantined row counts of one table; duplicates = input - survivors."""
    inputs = raw.agg(F.count(F.lit(1))).scalar()
    split = annotated.agg(
        F.count_if(F.size("reject_reasons") == 0).alias("valid_rows"),
        F.count_if(F.size("reject_reasons") > 0).alias("quarantined_rows"),
    )
    return split.select(F.lit(name).alias("table_name"), inputs.alias("input_rows"), "*").select(
        "table_name",
        "input_rows",
        (F.col("input_rows") - F.col("valid_rows") - F.col("quarantined_rows")).alias("duplicate_rows"),
        "valid_rows",
        "quarantined_rows",
    )


def validation_tally(p: Portfolio, v: Validated) -> DataFrame:
    return (
        tally("borrowers", p.borrowers, v.borrowers)
        .unionByName(tally("facilities", p.facilities, v.facilities))
        .unionByName(tally("payment_history", p.payments, v.payments))
    )


def reject_reason_counts(v: Validated) -> DataFrame:
    """Quarantined rows per table and reason; a row failing several checks counts under each."""
    parts = [
        quarantined_rows(a).select(F.lit(name).alias("table_name"), F.explode("reject_reasons").alias("reason"))
        for name, a in (("borrowers", v.borrowers), ("facilities", v.facilities), ("payment_history", v.payments))
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def key_profile(name: str, df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Row count, NULLs per key column and duplicate keys (rows minus distinct whole keys, NULL a value).

    The distinct keys are counted by a grouped count, so the work is one
    partially aggregated shuffle on the key.
    """
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(k).isNull()).alias(f"_null_{k}") for k in keys],
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        *[F.coalesce(F.sum(f"_null_{k}"), F.lit(0)).alias(f"_null_{k}") for k in keys],
    )
    rows = F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(f"_null_{k}").alias("null_count")) for k in keys])
    return totals.select(
        F.lit(name).alias("table_name"),
        F.inline(rows),
        F.col("row_count").cast("long").alias("row_count"),
        F.col("distinct_keys"),
    ).select(
        "table_name",
        "key_column",
        "row_count",
        F.col("null_count").cast("long").alias("null_count"),
        F.when(F.col("row_count") > 0, F.col("null_count") / F.col("row_count")).alias("null_rate"),
        (F.col("row_count") - F.col("distinct_keys")).alias("duplicate_count"),
    )


def ingest_profile(p: Portfolio) -> DataFrame:
    return (
        key_profile("borrowers", p.borrowers, BORROWER_SPEC.keys)
        .unionByName(key_profile("facilities", p.facilities, FACILITY_SPEC.keys))
        .unionByName(key_profile("payment_history", p.payments, PAYMENT_SPEC.keys))
    )


def top_values(name: str, df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The k most frequent non-NULL values of a column, ties by value, with their share of all rows."""
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    top = counts.orderBy(F.col("row_count").desc(), F.col(column).asc()).limit(k)
    return top.select(
        F.lit(name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).alias("value"),
        "row_count",
        (F.col("row_count") / total).alias("row_share"),
    )


def key_skew(p: Portfolio, k: int = 10) -> DataFrame:
    """Hot keys per table and key column, ranked 1..k."""
    parts = [
        top_values("borrowers", p.borrowers, "borrower_id", k),
        top_values("facilities", p.facilities, "facility_id", k),
        top_values("facilities", p.facilities, "borrower_id", k),
        top_values("payment_history", p.payments, "facility_id", k),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    # At most 4 * k rows reach this window.
    w = Window.partitionBy("table_name", "column_name").orderBy(F.col("row_count").desc(), F.col("value").asc())
    return out.select(
        "table_name", "column_name", F.row_number().over(w).alias("rank"), "value", "row_count", "row_share"
    )


def conflicting_borrowers(borrowers: DataFrame) -> DataFrame:
    """Borrower ids received with more than one distinct whole row.

    Exact copies collapse in a first grouped count, so the per-id step sees
    distinct rows only.
    """
    cols = BORROWER_SPEC.columns
    distinct_rows = (
        borrowers.filter(F.col("borrower_id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        distinct_rows.groupBy("borrower_id")
        .agg(
            F.sum("_n").alias("records"),
            F.count(F.lit(1)).alias("distinct_records"),
            F.array_sort(F.collect_set("risk_tier")).alias("risk_tiers"),
        )
        .filter(F.col("distinct_records") >= 2)
        .select("borrower_id", F.col("records").cast("long").alias("records"), "distinct_records", "risk_tiers")
    )


def _normalized(c: Column) -> Column:
    return F.upper(F.trim(c))


def reference_break(name: str, child: DataFrame, ref: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose reference matches no parent id, and how many a trim plus upper-case would repair."""
    refs = child.filter(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    exact = parent.filter(F.col(key).isNotNull()).select(F.col(key).alias("_exact")).distinct()
    folded = parent.filter(F.col(key).isNotNull()).select(_normalized(F.col(key)).alias("_folded")).distinct()
    marked = (
        refs.join(exact, refs["_ref"] == exact["_exact"], "left")
        .join(folded, _normalized(refs["_ref"]) == folded["_folded"], "left")
    )
    unmatched = F.col("_exact").isNull()
    return marked.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_checked"),
        F.coalesce(F.sum(F.when(unmatched, F.col("_n"))), F.lit(0)).cast("long").alias("unmatched_rows"),
        F.coalesce(F.sum(F.when(unmatched & F.col("_folded").isNotNull(), F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("repairable_rows"),
    ).select(F.lit(name).alias("child_table"), "rows_checked", "unmatched_rows", "repairable_rows")


def reference_breaks(p: Portfolio) -> DataFrame:
    return reference_break("facilities", p.facilities, "borrower_id", p.borrowers, "borrower_id").unionByName(
        reference_break("payment_history", p.payments, "facility_id", p.facilities, "facility_id")
    )


def file_lineage(payments: DataFrame, checked: DataFrame) -> DataFrame:
    """What became of each feed file's rows: superseded, quarantined, valid, or a facility's latest snapshot.

    ``checked`` holds the deduplicated ``payments`` with their reject reasons.
    """
    good = F.size("reject_reasons") == 0
    # At most one row per period of a facility reaches this window.
    newest = F.max(F.when(good, F.col("period_end_date"))).over(Window.partitionBy("facility_id"))
    fates = checked.select("source_file", good.alias("good"), (good & (F.col("period_end_date") == newest)).alias("current"))
    counted = ("quarantined_rows", "valid_rows", "current_rows")
    fates = fates.groupBy("source_file").agg(*[F.count_if(c).alias(name) for c, name in zip((~F.col("good"), F.col("good"), F.col("current")), counted, strict=True)])
    received = payments.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("received_rows"), F.min("reported_at").alias("first_reported_at"), F.max("reported_at").alias("last_reported_at")
    )
    both = received.unionByName(fates, allowMissingColumns=True).groupBy("source_file")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("received_rows", *counted)]
    out = both.agg(*sums, F.min("first_reported_at").alias("first_reported_at"), F.max("last_reported_at").alias("last_reported_at"))
    superseded = F.col("received_rows") - F.col("quarantined_rows") - F.col("valid_rows")
    return out.select(
        "source_file", "received_rows", superseded.alias("superseded_rows"), *counted, "first_reported_at", "last_reported_at"
    )


def misspelt_borrowers(facilities: DataFrame, borrowers: DataFrame, valid_borrowers: DataFrame) -> DataFrame:
    """Quarantined facilities whose only fault is the case or outer spaces of their borrower_id.

    ``facilities`` carry their reject reasons. The id must match no received borrower as it is,
    and exactly one valid borrower once both are trimmed and upper-cased; that id is ``borrower_id``.
    """
    broken = facilities.filter((F.array_join("reject_reasons", ",") == "borrower_unknown") & F.col("borrower_id").isNotNull())
    broken = broken.join(borrowers.select("borrower_id"), "borrower_id", "left_anti")
    broken = broken.select("facility_id", F.col("borrower_id").alias("received_borrower_id"), _normalized(F.col("borrower_id")).alias("_id"))
    known = valid_borrowers.groupBy(_normalized(F.col("borrower_id")).alias("_id")).agg(F.min("borrower_id").alias("borrower_id"), F.count("*").alias("_n"))
    return broken.join(known.filter("_n = 1"), "_id").select("facility_id", "received_borrower_id", "borrower_id")
