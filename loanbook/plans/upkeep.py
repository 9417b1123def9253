"""Keeping stored tables right as data arrives: incremental features, repaired references, file lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loanbook.functions.measures import is_finite
from loanbook.operators import history, quality
from loanbook.plans.arrivals import AS_OF
from loanbook.plans.features import FEATURE_CTES
from loanbook.plans.validation import VALIDATION_CTES, validated
from loanbook.schema import TRANSACTIONS
from loanbook.session import job_path
from loanbook.sources.sinks import stored_rows, write_parquet
from loanbook.sources.tables import Portfolio, load_portfolio


def source_file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per payment feed file: rows received, superseded, quarantined, valid, and in use as latest snapshots."""
    p, v = validated(spark, root)
    return quality.file_lineage(p.payments, v.payments)


def _features(p: Portfolio, payments: DataFrame) -> DataFrame:
    v = quality.validate(Portfolio(p.borrowers, p.facilities, payments), TRANSACTIONS.fieldNames())
    return history.feature_table(history.latest_snapshot(v.valid_payments), v.valid_facilities, v.valid_borrowers)


def _differs(old: Column, new: Column, kind) -> Column:
    """Whether two values differ; doubles may by one part in a billion."""
    same = old.eqNullSafe(new)
    if isinstance(kind, DoubleType):
        near = is_finite(old) & is_finite(new) & (F.abs(old - new) <= 1e-9 * F.greatest(F.abs(old), F.abs(new)))
        same |= F.coalesce(near, F.lit(False))
    return ~same


def feature_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Facilities whose feature row was added, removed or changed between two states."""
    sides = [df.select("facility_id", F.struct(*df.columns).alias(side)) for df, side in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], "facility_id", "full")
    changed = F.lit(False)
    for f in new.schema.fields:
        changed |= _differs(F.col(f"old.{f.name}"), F.col(f"new.{f.name}"), f.dataType)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(changed, "changed")
    named = {f"{side}_{name}": F.col(f"{side}.{c}") for name, c in (("period", "period_end_date"), ("bucket", "dpd_bucket")) for side in ("old", "new")}
    return both.select("facility_id", change.alias("change"), *[c.alias(n) for n, c in named.items()]).filter("change is not null")


def refresh_feature_table(spark: SparkSession, root: str, cutoff: dt.datetime = AS_OF) -> DataFrame:
    """Bring the feature table as of ``cutoff`` up to date with later arrivals; return the facilities that changed.

    Only facilities with later arrivals are computed anew; all others keep their stored row. The
    state as of the cut-off stays as it is, so an update that was stopped can simply run again.
    """
    out = job_path(spark, "refresh_feature_table", root)
    p = load_portfolio(spark, root)
    before = stored_rows(_features(p, p.payments.filter(F.col("reported_at") <= F.lit(cutoff))), f"{out}/as_of")
    touched = p.payments.filter(F.col("reported_at") > F.lit(cutoff)).select("facility_id").distinct()
    touched = stored_rows(touched, f"{out}/touched")
    again = stored_rows(_features(p, p.payments.join(touched, "facility_id", "left_semi").select(*p.payments.columns)), f"{out}/recomputed")
    write_parquet(before.join(touched, "facility_id", "left_anti").select(*before.columns).unionByName(again), f"{out}/features")
    return feature_changes(before.join(touched, "facility_id", "left_semi").select(*before.columns), again)


def release_repaired_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Release facilities whose borrower_id is only misspelt in case or outer spaces, with their payments.

    Writes ``facilities`` and ``payments`` to the query's state folder, each partitioned by
    ``status`` (valid or quarantined) and ``released``, and the replaced ids as ``replacements``.
    All of it is rebuilt from the raw tables, so a rerun adds nothing twice.
    """
    out = job_path(spark, "release_repaired_facilities", root)
    p, v = validated(spark, root)
    repairs = stored_rows(quality.misspelt_borrowers(v.facilities, p.borrowers, v.valid_borrowers), f"{out}/replacements")

    def write(checked: DataFrame, reason: str, **replaced: str) -> str:
        joined = checked.join(repairs.select("facility_id", F.col("borrower_id").alias("repaired")), "facility_id", "left")
        released = F.col("repaired").isNotNull() & (F.array_join("reject_reasons", ",") == reason)
        columns = [F.when(F.col("released"), F.col(replaced[c])).otherwise(F.col(c)).alias(c) if c in replaced else c for c in checked.columns]
        rows = joined.withColumn("released", released).select(*columns, "released")
        good = F.col("released") | (F.size("reject_reasons") == 0)
        reasons = F.when(~F.col("released"), F.col("reject_reasons")).otherwise(F.array().cast("array<string>"))
        rows = rows.withColumns({"status": F.when(good, "valid").otherwise("quarantined"), "reject_reasons": reasons})
        write_parquet(rows, path := f"{out}/{'facilities' if replaced else 'payments'}", partition_by=["status", "released"])
        return path

    write(v.facilities, "borrower_unknown", borrower_id="repaired")
    path = write(v.payments, "facility_unknown")
    schema = v.payments.withColumns({"status": F.lit(""), "released": F.lit(True)}).schema
    freed = spark.read.schema(schema).parquet(path).filter("released")
    last = F.max_by("outstanding_exposure", "period_end_date")
    periods = freed.groupBy("facility_id").agg(F.count("*").alias("n"), F.max("period_end_date").alias("latest_period"), last.alias("latest_exposure"))
    released_periods = F.coalesce("n", F.lit(0)).cast("long").alias("released_periods")
    columns = ["facility_id", "received_borrower_id", "borrower_id", released_periods, "latest_period", "latest_exposure"]
    return repairs.join(periods, "facility_id", "left").select(*columns)


# Reference SQL (DuckDB) over the raw tables.
SOURCE_FILE_LINEAGE_SQL = FEATURE_CTES + """,
received AS (
  SELECT source_file, count(*) AS received_rows, min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at
  FROM payment_history GROUP BY source_file
),
lost AS (SELECT source_file, count(*) AS n FROM p_ranked WHERE rn > 1 GROUP BY source_file),
bad AS (SELECT source_file, count(*) AS n FROM p_flagged WHERE len(reject_reasons) > 0 GROUP BY source_file),
good AS (SELECT source_file, count(*) AS n FROM vp GROUP BY source_file),
used AS (SELECT source_file, count(*) AS n FROM snap GROUP BY source_file)
SELECT r.source_file, received_rows, coalesce(lost.n, 0) AS superseded_rows, coalesce(bad.n, 0) AS quarantined_rows,
  coalesce(good.n, 0) AS valid_rows, coalesce(used.n, 0) AS current_rows, first_reported_at, last_reported_at
FROM received r LEFT JOIN lost USING (source_file) LEFT JOIN bad USING (source_file) LEFT JOIN good USING (source_file)
LEFT JOIN used USING (source_file)
"""
RELEASE_REPAIRED_FACILITIES_SQL = VALIDATION_CTES + """,
matched AS (
  SELECT f.facility_id, f.borrower_id AS received_borrower_id, min(vb.borrower_id) AS borrower_id
  FROM f_flagged f JOIN vb ON upper(trim(vb.borrower_id, ' ')) = upper(trim(f.borrower_id, ' '))
  WHERE f.reject_reasons = ['borrower_unknown'] AND f.borrower_id NOT IN (SELECT borrower_id FROM borrowers WHERE borrower_id IS NOT NULL)
  GROUP BY ALL HAVING count(*) = 1
)
SELECT m.facility_id, received_borrower_id, m.borrower_id, count(p.facility_id) AS released_periods,
  max(p.period_end_date) AS latest_period, arg_max(p.outstanding_exposure, p.period_end_date) AS latest_exposure
FROM matched m LEFT JOIN p_flagged p ON p.facility_id = m.facility_id AND p.reject_reasons = ['facility_unknown']
GROUP BY ALL
"""
