"""Permissive CSV field parsing as Spark Columns.

A line is split on commas outside double quotes, each field loses its
enclosing quotes, and typed fields accept only their strict textual form;
anything else becomes NULL rather than failing the row. Everything runs as
built-in expressions, so parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOUBLE_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INT_PATTERN = r"^[+-]?\d+$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
BOM = "﻿"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    """The line without one leading byte-order mark."""
    return F.regexp_replace(line, "^" + BOM, "")


def split_fields(line: Column) -> Column:
    """Array of fields: split on commas outside double quotes, enclosing quotes removed.

    A comma lies outside quotes if an even number of them follows, so the parts between quotes
    are looked at from the last. Their separators become newlines, which no line contains. The
    work grows in step with the line, however many quotes it has.
    """
    from_last = F.reverse(F.split(strip_cr(line), '"', -1))
    marked = F.transform(from_last, lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", "\n")).otherwise(part))
    return F.transform(F.split(F.array_join(F.reverse(marked), '"'), "\n", -1), unquote)


def unquote(f: Column) -> Column:
    """The field without one pair of enclosing double quotes."""
    return F.when(
        (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'), f.substr(F.lit(2), F.length(f) - 2)
    ).otherwise(f)


def parse_double(f: Column) -> Column:
    """Decimal or exponent notation, or 'NaN'; anything else is NULL."""
    return F.when(f == "NaN", F.lit(float("nan"))).when(f.rlike(DOUBLE_PATTERN), f.try_cast("double"))


def parse_int(f: Column) -> Column:
    """An optional sign and digits within the 32-bit range; anything else is NULL."""
    return F.when(f.rlike(INT_PATTERN), f.try_cast("int"))


def parse_date(f: Column) -> Column:
    """Exactly yyyy-MM-dd and a real calendar day; anything else is NULL."""
    return F.when(f.rlike(DATE_PATTERN), F.try_to_date(f, "yyyy-MM-dd"))
