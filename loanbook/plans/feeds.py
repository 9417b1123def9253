"""Inbound feed queries and the restart-safe feed ingest job."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import feeds
from loanbook.session import job_path
from loanbook.sources.sinks import stored_rows, write_parquet
from loanbook.sources.tables import read_existing, read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed lines under ``root``."""
    return read_table(spark, root, "feed_lines")


def feed_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Each feed file's layout, whether its header is exact, and its count of data lines."""
    return feeds.header_check(_lines(spark, root)).select("file_name", "layout", "header_ok", "data_lines")


def csv_scan_borrowers(spark: SparkSession, root: str) -> DataFrame:
    """Typed borrower rows from accepted borrower feed files."""
    return feeds.scans(_lines(spark, root))["borrowers"]


def csv_scan_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Typed facility rows from accepted facility feed files."""
    return feeds.scans(_lines(spark, root))["facilities"]


def csv_scan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed snapshot rows from accepted transaction feed files."""
    return feeds.scans(_lines(spark, root))["transactions"]


def feed_parse_errors(spark: SparkSession, root: str) -> DataFrame:
    """Wrong field counts and unreadable typed values of accepted feed lines, with raw text.

    Writes the typed rows per layout, and the problems beside them, to the job's state folder.
    """
    out = job_path(spark, "feed_parse_errors", root)
    split = stored_rows(feeds.split_accepted(lines := _lines(spark, root), feeds.header_check(lines)), f"{out}/split")
    for layout, rows in feeds.scans_of(split).items():
        write_parquet(rows, f"{out}/typed/{layout}")
    return stored_rows(feeds.errors_of(split), f"{out}/parse_errors")


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Typed feed rows of accepted files compared per key with the stored tables under ``root``."""
    lines = _lines(spark, root)
    parts = [
        feeds.reconcile(layout, rows, read_table(spark, root, feeds.STORED[layout][0]))
        for layout, rows in feeds.scans(lines).items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


class FeedStore:
    """Output folder of the feed ingest job.

    Every run is a numbered batch. Typed rows, parse problems and rejected files
    are written under the batch number first; the batch's entries in the file
    manifest are written last and commit it. Readers see committed batches
    only, and a run skips files the manifest already holds, so a restart or a
    second run loads no file twice and loses none.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _p(self, *parts: str) -> str:
        return posixpath.join(self.path, *parts)

    def _read(self, *parts: str) -> DataFrame | None:
        return read_existing(self.spark, self._p(*parts))

    def manifest(self) -> DataFrame | None:
        return self._read("manifest")

    def committed(self, *parts: str) -> DataFrame | None:
        """An output restricted to committed batches."""
        out, manifest = self._read(*parts), self.manifest()
        if out is None or manifest is None:
            return None
        done = manifest.select("batch").distinct()
        return out.join(done, "batch", "left_semi")

    def ingest(self, lines: DataFrame) -> None:
        manifest = self.manifest()
        if manifest is not None:
            lines = lines.join(manifest.select("file_name"), "file_name", "left_anti")
            batch = manifest.agg(F.max("batch")).first()[0] + 1
        else:
            batch = 0
        tag = f"batch={batch}"
        write_parquet(feeds.header_check(lines), self._p("_staging", tag, "headers"))
        headers = self.spark.read.parquet(self._p("_staging", tag, "headers"))
        if headers.isEmpty():
            return
        # The accepted lines are split once and staged; typed rows and problems both read the staged split.
        write_parquet(feeds.split_accepted(lines, headers), self._p("_staging", tag, "split"))
        split = self.spark.read.parquet(self._p("_staging", tag, "split"))
        for layout, rows in feeds.scans_of(split).items():
            write_parquet(rows, self._p("typed", layout, tag))
        write_parquet(feeds.errors_of(split), self._p("parse_errors", tag))
        rejected = headers.filter(~F.col("header_ok")).select("file_name", "layout", F.col("header").alias("header_found"))
        write_parquet(rejected, self._p("rejected_files", tag))
        write_parquet(headers.select("file_name", "layout", "header_ok"), self._p("manifest", tag))

    def summary(self) -> DataFrame:
        """Per layout: files, accepted files, typed rows and lines with at least one problem."""
        layouts = self.spark.createDataFrame([(name,) for name in feeds.LAYOUTS], "layout string")
        manifest = self.manifest()
        if manifest is None:
            zero = F.lit(0).cast("long")
            return layouts.select("layout", *[zero.alias(c) for c in ("files", "accepted_files", "typed_rows", "problem_lines")])
        files = manifest.groupBy("layout").agg(
            F.count(F.lit(1)).alias("files"), F.count_if("header_ok").alias("accepted_files")
        )
        typed = None
        for layout in feeds.LAYOUTS:
            part = self.committed("typed", layout)
            if part is None:
                continue
            part = part.agg(F.count(F.lit(1)).alias("typed_rows")).select(F.lit(layout).alias("layout"), "typed_rows")
            typed = part if typed is None else typed.unionByName(part)
        errors = self.committed("parse_errors")
        problems = (
            errors.select("file_name", "line_number")
            .distinct()
            .groupBy(feeds.layout_of(F.col("file_name")).alias("layout"))
            .agg(F.count(F.lit(1)).alias("problem_lines"))
        )
        out = layouts.join(files, "layout", "left").join(typed, "layout", "left").join(problems, "layout", "left")
        return out.select(
            "layout",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("files", "accepted_files", "typed_rows", "problem_lines")],
        )

    def typed(self, layout: str) -> DataFrame | None:
        return self.committed("typed", layout)


def run_feed_ingest(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Load every file not yet loaded, then report the committed totals."""
    store = FeedStore(spark, out)
    store.ingest(lines)
    return store.summary()


def feed_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """The ingest job over the feed lines under ``root``, writing to the job's state folder."""
    return run_feed_ingest(spark, _lines(spark, root), job_path(spark, "feed_ingest", root))


# Reference SQL (DuckDB) over the raw feed_lines view.
FEED_HEADER_CHECK_SQL = """
WITH per_file AS (
  SELECT file_name,
    max(CASE WHEN line_number = 1 THEN regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') END) AS header,
    count(*) FILTER (WHERE line_number > 1 AND regexp_replace(line, '\\r$', '') <> '') AS data_lines
  FROM feed_lines GROUP BY file_name
)
SELECT file_name, nullif(regexp_extract(file_name, '^inbound/([^/]+)/', 1), '') AS layout,
  coalesce(header = CASE nullif(regexp_extract(file_name, '^inbound/([^/]+)/', 1), '')
    WHEN 'borrowers' THEN 'borrower_id,industry,risk_tier,annual_revenue,years_in_business,onboarding_date'
    WHEN 'facilities' THEN 'facility_id,borrower_id,facility_type,credit_limit,interest_rate,disbursement_date,maturity_date,collateral_value'
    WHEN 'transactions' THEN 'facility_id,period_end_date,scheduled_payment,actual_payment,outstanding_exposure,days_past_due'
  END, false) AS header_ok,
  data_lines
FROM per_file
"""
