"""Read the portfolio tables with their declared schemas."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook import schema as S

TABLE_SCHEMAS = {
    "borrowers": S.BORROWERS,
    "facilities": S.FACILITIES,
    "payment_history": S.PAYMENT_HISTORY,
    "feed_lines": S.FEED_LINES,
}


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table under ``root`` read with its declared schema; a column that the files lack is NULL."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_existing(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet files at ``path``, or None where nothing has been written yet."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class Portfolio:
    """The three raw portfolio tables."""

    borrowers: DataFrame
    facilities: DataFrame
    payments: DataFrame


def load_portfolio(spark: SparkSession, root: str) -> Portfolio:
    """Lazy scans of borrowers, facilities and payment_history under ``root``."""
    return Portfolio(
        read_table(spark, root, "borrowers"),
        read_table(spark, root, "facilities"),
        read_table(spark, root, "payment_history"),
    )


def read_csv(spark: SparkSession, path: str, schema, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Typed CSV scan: headered files bound to a declared schema.

    Unparseable fields become NULL; a header whose names differ from the schema
    fails the read instead of binding columns silently by position.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("dateFormat", date_format)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


CSV_FILES = {"borrowers": "borrowers.csv", "facilities": "facilities.csv", "transactions": "transactions.csv"}


def load_portfolio_csv(spark: SparkSession, raw_dir: str, date_format: str = "yyyy-MM-dd") -> Portfolio:
    """The three headered CSV files of a raw folder as a portfolio.

    ``transactions.csv`` carries the snapshot columns only: each row gets its
    file path as ``source_file`` and a NULL ``reported_at``, so deduplication
    falls back to the value order for repeated periods.
    """
    borrowers = read_csv(spark, posixpath.join(raw_dir, CSV_FILES["borrowers"]), S.BORROWERS, date_format)
    facilities = read_csv(spark, posixpath.join(raw_dir, CSV_FILES["facilities"]), S.FACILITIES, date_format)
    snapshots = read_csv(spark, posixpath.join(raw_dir, CSV_FILES["transactions"]), S.TRANSACTIONS, date_format)
    payments = snapshots.select(
        *S.TRANSACTIONS.fieldNames(),
        F.lit(None).cast("timestamp").alias("reported_at"),
        F.input_file_name().alias("source_file"),
    )
    return Portfolio(borrowers, facilities, payments)
