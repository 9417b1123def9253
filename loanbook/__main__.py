"""Command line: run a loanbook job with the session that spark-submit provides.

    spark-submit --py-files loanbook.zip loanbook/__main__.py batch --input s3://bucket/portfolio --output s3://bucket/runs/2024-06-30
    python -m loanbook batch --csv --input raw/ --output out/
    python -m loanbook validate --input tables/ --output out/
    python -m loanbook ingest-feeds --input tables/ --output feeds/
    python -m loanbook merge-payments --input snapshots/ --output state/

Every job prints its result table and writes its outputs below ``--output``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from loanbook.plans import feeds, merge, portfolio
from loanbook.sources.streams import payment_stream
from loanbook.sources.tables import load_portfolio, read_table


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="loanbook", description="Loan-portfolio jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch", help="validate, build features, score and report")
    batch.add_argument("--csv", action="store_true", help="read borrowers.csv, facilities.csv and transactions.csv")
    for name, text in (
        ("validate", "deduplicate and validate the three tables"),
        ("ingest-feeds", "load inbound CSV feed lines, each file once"),
        ("merge-payments", "merge payment snapshot files into the keyed current-state table"),
    ):
        sub.add_parser(name, help=text)
    for command in sub.choices.values():
        command.add_argument("--input", required=True, help="folder of input tables or files")
        command.add_argument("--output", required=True, help="folder for the job's outputs")
    return p


def run(spark: SparkSession, argv: list[str]) -> DataFrame:
    args = parser().parse_args(argv)
    if args.command == "batch":
        if args.csv:
            return portfolio.run_portfolio_batch_csv(spark, args.input, args.output)
        return portfolio.run_portfolio_batch(spark, args.input, args.output)
    if args.command == "validate":
        return portfolio.validate_portfolio_to(spark, load_portfolio(spark, args.input), args.output)[1]
    if args.command == "ingest-feeds":
        return feeds.run_feed_ingest(spark, read_table(spark, args.input, "feed_lines"), args.output)
    return merge.run_incremental_merge(spark, payment_stream(spark, args.input), args.output)


def main(argv: list[str] | None = None) -> None:
    spark = SparkSession.builder.appName("loanbook").getOrCreate()
    run(spark, sys.argv[1:] if argv is None else argv).show(100, truncate=False)


if __name__ == "__main__":
    main()
