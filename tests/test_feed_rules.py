"""Typed feed scans and parse problems against a plain-Python reading of the typing rules, on real feed lines."""

import datetime as dt
import math
import os
import re

import pytest

from loanbook.operators import feeds
from loanbook.plans.feeds import feed_reconciliation
from loanbook.sources.tables import read_table
from tests.conftest import data_root
from tests.test_feeds import split_reference

DOUBLE = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
INT = re.compile(r"^[+-]?\d+$")
DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def as_double(s):
    if s == "NaN":
        return float("nan")
    return float(s) if DOUBLE.match(s) else None


def as_int(s):
    if not INT.match(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def as_date(s):
    if not DATE.match(s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
    except ValueError:
        return None


def typer(data_type):
    name = data_type.simpleString()
    return {"double": as_double, "int": as_int, "date": as_date}.get(name, lambda s: s)


def expected(lines):
    headers = {}
    for f, n, line in lines:
        if n == 1:
            headers[f] = line.removeprefix("﻿").removesuffix("\r")
    rows, problems = {}, set()
    for f, n, line in lines:
        layout = f.split("/")[1] if f.startswith("inbound/") else None
        schema = feeds.LAYOUTS.get(layout)
        if schema is None or n == 1 or headers.get(f) != ",".join(schema.fieldNames()):
            continue
        if line.removesuffix("\r") == "":
            continue
        fields = split_reference(line)
        if len(fields) != len(schema.fields):
            problems.add((f, n, "field_count", None, None))
        values = []
        for i, field in enumerate(schema.fields):
            raw = fields[i] if i < len(fields) else None
            value = typer(field.dataType)(raw) if raw not in (None, "") else None
            if raw not in (None, "") and value is None:
                problems.add((f, n, "bad_value", field.name, raw))
            values.append(value)
        rows.setdefault(layout, {})[(f, n)] = tuple(values)
    return rows, problems


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_scans_and_problems_follow_the_rules(spark, dataset):
    df = read_table(spark, os.path.join(data_root(), dataset), "feed_lines")
    lines = [(r.file_name, r.line_number, r.line) for r in df.collect()]
    want_rows, want_problems = expected(lines)
    for layout, scan in feeds.scans(df).items():
        got = {(r.file_name, r.line_number): tuple(r)[2:] for r in scan.collect()}
        want = want_rows.get(layout, {})
        assert set(got) == set(want), layout
        for k, values in want.items():
            assert all(same(a, b) for a, b in zip(got[k], values)), (layout, k, got[k], values)
    got_problems = {tuple(r) for r in feeds.parse_errors(df).collect()}
    assert got_problems == want_problems


def norm(row):
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in row)


def test_reconciliation_against_plain_python(spark):
    root = os.path.join(data_root(), "sf0.01")
    df = read_table(spark, root, "feed_lines")
    typed, _ = expected([(r.file_name, r.line_number, r.line) for r in df.collect()])
    got = {r.layout: r for r in feed_reconciliation(spark, root).collect()}
    for layout, (table, keys) in feeds.STORED.items():
        cols = feeds.LAYOUTS[layout].fieldNames()
        stored = read_table(spark, root, table).select(*cols).collect()
        stored_rows = {norm(r) for r in stored}
        index = [cols.index(k) for k in keys]
        stored_keys = {tuple(r[i] for i in index) for r in stored}
        counts = {"feed": 0, "same": 0, "conflict": 0, "missing": 0}
        for values in typed.get(layout, {}).values():
            key = tuple(values[i] for i in index)
            if any(k is None for k in key):
                continue
            counts["feed"] += 1
            if norm(values) in stored_rows:
                counts["same"] += 1
            elif key in stored_keys:
                counts["conflict"] += 1
            else:
                counts["missing"] += 1
        row = got[layout]
        assert (row.feed_rows, row.identical_rows, row.conflicting_rows, row.missing_rows) == (
            counts["feed"], counts["same"], counts["conflict"], counts["missing"]
        ), layout
