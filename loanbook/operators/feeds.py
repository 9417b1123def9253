"""Inbound CSV feed files held as text lines: header checks, typed scans and parse problems.

A file is accepted or rejected whole by its header before any of its rows are
typed. Accepted lines are split and bound to the layout's declared schema by
position; values that do not parse become NULL and are reported as problems
with their raw text, so no row is dropped for a bad value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructType

from loanbook.functions.csvfields import parse_date, parse_double, parse_int, split_fields, strip_bom, strip_cr
from loanbook.schema import BORROWERS, FACILITIES, TRANSACTIONS

LAYOUTS: dict[str, StructType] = {"borrowers": BORROWERS, "facilities": FACILITIES, "transactions": TRANSACTIONS}

PARSERS = {DoubleType(): parse_double, IntegerType(): parse_int, DateType(): parse_date}


def layout_of(file_name: Column) -> Column:
    """The path segment after 'inbound/'."""
    return F.nullif(F.regexp_extract(file_name, r"^inbound/([^/]+)/", 1), F.lit(""))


def expected_header(layout: Column) -> Column:
    expr = None
    for name, schema in LAYOUTS.items():
        header = F.lit(",".join(schema.fieldNames()))
        expr = F.when(layout == name, header) if expr is None else expr.when(layout == name, header)
    return expr


def is_blank(line: Column) -> Column:
    return strip_cr(line) == ""


def header_check(lines: DataFrame) -> DataFrame:
    """One row per file: layout, header_ok and the count of non-blank data lines.

    Each file's header and line count come from one partially aggregated
    group-by, so even a very large file is combined map-side.
    """
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_number") == 1, strip_cr(strip_bom(F.col("line"))))).alias("header"),
        F.count_if((F.col("line_number") > 1) & ~is_blank(F.col("line"))).alias("data_lines"),
    )
    layout = layout_of(F.col("file_name"))
    return per_file.select(
        "file_name",
        layout.alias("layout"),
        F.coalesce(F.col("header") == expected_header(layout), F.lit(False)).alias("header_ok"),
        "data_lines",
        "header",
    )


def split_accepted(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-blank data lines of every accepted file, with the file's layout and the line's fields split.

    One pass serves all layouts; the accepted-file list has one row per file,
    so Spark can broadcast it when it is small and shuffle otherwise.
    """
    accepted = headers.filter(F.col("header_ok")).select("file_name", "layout")
    return (
        lines.filter((F.col("line_number") > 1) & ~is_blank(F.col("line")))
        .join(accepted, "file_name", "inner")
        .select("file_name", "line_number", "layout", split_fields(F.col("line")).alias("fields"))
    )


def _field(i: int) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(i + 1))


def _typed(raw: Column, data_type) -> Column:
    value = F.nullif(raw, F.lit(""))
    if isinstance(data_type, StringType):
        return value
    return PARSERS[data_type](value)


def typed_scan(split: DataFrame, schema: StructType) -> DataFrame:
    """file_name, line_number and the schema's columns bound by position; missing fields are NULL."""
    cols = [_typed(_field(i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return split.select("file_name", "line_number", *cols)


def line_problems(schema: StructType) -> Column:
    """The problems of one line: a wrong field count, or non-empty typed fields that parsed to NULL."""
    problem = "struct<problem:string,column_name:string,raw_value:string>"
    found = [
        F.when(
            F.size("fields") != len(schema.fields),
            F.struct(F.lit("field_count").alias("problem"), F.lit(None).cast("string"), F.lit(None).cast("string")),
        )
    ]
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, StringType):
            continue
        raw = _field(i)
        found.append(
            F.when((raw != "") & _typed(raw, f.dataType).isNull(), F.struct(F.lit("bad_value"), F.lit(f.name), raw))
        )
    return F.filter(F.array(*[x.cast(problem) for x in found]), lambda p: p.isNotNull())


def scans_of(split: DataFrame) -> dict[str, DataFrame]:
    """Typed rows per layout from split accepted lines."""
    return {name: typed_scan(split.filter(F.col("layout") == name), s) for name, s in LAYOUTS.items()}


def errors_of(split: DataFrame) -> DataFrame:
    """Problems of split accepted lines, one row each; one pass binds every line to its layout's schema."""
    problems = F.coalesce(*[F.when(F.col("layout") == name, line_problems(schema)) for name, schema in LAYOUTS.items()])
    return split.select("file_name", "line_number", F.inline(problems))


def scans(lines: DataFrame, headers: DataFrame | None = None) -> dict[str, DataFrame]:
    """Typed rows per layout."""
    headers = header_check(lines) if headers is None else headers
    return scans_of(split_accepted(lines, headers))


def parse_errors(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Problems of every layout's accepted lines."""
    headers = header_check(lines) if headers is None else headers
    return errors_of(split_accepted(lines, headers))


# Stored table and key of each feed layout.
STORED = {
    "borrowers": ("borrowers", ("borrower_id",)),
    "facilities": ("facilities", ("facility_id",)),
    "transactions": ("payment_history", ("facility_id", "period_end_date")),
}


def reconcile(layout: str, typed: DataFrame, stored: DataFrame) -> DataFrame:
    """Typed feed rows of one layout against the stored table, per key.

    Feed rows with a NULL key part are left out. A row is ``identical`` when
    some stored row of its key holds the same values in every feed column
    (NULL equal to NULL), ``conflicting`` when the key is stored but no stored
    row matches, and ``missing`` when the key is not stored at all. Both sides
    are reduced to distinct rows first, so repeated rows and resent snapshots
    collapse before the joins.
    """
    _, keys = STORED[layout]
    cols = LAYOUTS[layout].fieldNames()
    feed = typed
    for k in keys:
        feed = feed.filter(F.col(k).isNotNull())
    rows = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    stored_rows = stored.select(*cols).distinct().withColumn("_same", F.lit(True))
    stored_keys = stored.select(*keys).distinct().withColumn("_known", F.lit(True))
    same = [rows[c].eqNullSafe(stored_rows[c]) for c in cols]
    marked = rows.join(stored_rows, same, "left").select(*[rows[c] for c in cols], "_n", "_same")
    marked = marked.join(stored_keys, list(keys), "left")
    return marked.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("feed_rows"),
        F.coalesce(F.sum(F.when(F.col("_same"), F.col("_n"))), F.lit(0)).cast("long").alias("identical_rows"),
        F.coalesce(F.sum(F.when(F.col("_known") & F.col("_same").isNull(), F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("conflicting_rows"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("missing_rows"),
    ).select(F.lit(layout).alias("layout"), "*")
