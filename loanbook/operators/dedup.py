"""Deterministic deduplication on a natural key.

The survivor of each key group is its first row in a declared total order
(NULLs last). It is found with ``min`` over a struct sort key, which Spark
plans as a partial aggregate before the shuffle: hot keys and piles of exact
copies are combined map-side, so no group is ever collected into one task.
Grouping treats NULL keys as one value.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampType

from loanbook.schema import TableSpec

REPEATED = "_repeated"


def sort_key(schema: StructType, order) -> Column:
    """Struct whose ascending order is the given (column, descending) order, NULLs last.

    Doubles order NaN above every number and strings compare by code point, as
    Spark's own ordering does. Descending columns must be numeric, date or timestamp.
    """
    types = {f.name: f.dataType for f in schema.fields}
    fields = []
    for i, (c, desc) in enumerate(order):
        x = F.col(c)
        if desc:
            if isinstance(types[c], TimestampType):
                x = -F.unix_micros(x)
            elif isinstance(types[c], DateType):
                x = -F.unix_date(x)
            else:
                x = -x
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(x.alias(f"v{i}"))
    return F.struct(*fields)


def first_row(schema: StructType, keys, order, columns):
    """An aggregate picking each group's first row in ``order`` (NULLs last), and the columns that unpack it.

    The aggregated struct carries each ordering column once: ascending sort
    fields are the values themselves, so only descending columns and columns
    outside the order travel as extra payload. Use the aggregate under the
    name ``_best`` and select the returned columns afterwards.
    """
    ascending = {c for c, desc in order if not desc}
    payload = [c for c in columns if c not in keys and c not in ascending]
    fields = [sort_key(schema, order).alias("k")]
    if payload:
        fields.append(F.struct(*payload).alias("p"))
    position = {c: i for i, (c, _) in enumerate(order)}

    def value(c):
        if c in keys:
            return F.col(c)
        if c in ascending:
            return F.col(f"_best.k.v{position[c]}")
        return F.col(f"_best.p.{c}")

    return F.min(F.struct(*fields)).alias("_best"), [value(c).alias(c) for c in columns]


def deciding(keys, order, columns):
    """``order`` without last columns that can't change ``columns``: rows that tie before them have the same values there."""
    order = tuple(order)
    if set(columns) <= {*keys, *(c for c, _ in order)}:
        while order and order[-1][0] not in columns:
            order = order[:-1]
    return order


def first_rows(df: DataFrame, keys, order, columns=None) -> DataFrame:
    """Per key group, the first row in ``order`` (NULLs last), with ``columns`` (default: all) unchanged.

    Name the columns that are needed: whole rows are sorted before the shuffle, so each further one takes memory there.
    """
    columns = list(columns or df.columns)
    best, unpack = first_row(df.schema, keys, deciding(keys, order, columns) or order, columns)
    return df.groupBy(*keys).agg(best).select(*unpack)


def survivors(df: DataFrame, spec: TableSpec, columns=None) -> DataFrame:
    """One row per key group: the first row in the spec's order, with ``columns`` (default: all) unchanged."""
    return first_rows(df, spec.keys, spec.order, columns or spec.columns)


def _repeated_keys(df: DataFrame, keys) -> DataFrame:
    """The keys that come more than once, as ``_repeated_<column>``."""
    return df.groupBy(*[F.col(k).alias(f"_repeated_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")


def mark_repeated(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Every row with a flag that is false if its key comes once, so that the row is its own survivor.

    Counting keys is far cheaper than sorting whole rows, and most keys come once. Rows with a NULL
    in their key are flagged too. The repeated keys are hashed, so the rows are not sorted to meet them.
    """
    repeated = _repeated_keys(df, spec.keys).hint("shuffle_hash")
    joined = df.join(repeated, [df[k] == repeated[f"_repeated_{k}"] for k in spec.keys], "left")
    flag = reduce(or_, [df[k].isNull() for k in spec.keys], repeated["_rows"].isNotNull())
    return joined.select(*[df[c] for c in spec.columns], flag.alias(REPEATED))


def duplicates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Every row that is not its group's survivor, as a multiset (a group of k rows gives k - 1).

    Keys that come once have no such row, so only rows of repeated keys go on.
    """
    repeated = _repeated_keys(df, spec.keys)
    df = df.join(repeated, [df[k].eqNullSafe(repeated[f"_repeated_{k}"]) for k in spec.keys], "left_semi")
    counted = copies(df, spec)
    return surplus(counted, first_rows(counted, spec.keys, spec.order, spec.columns), spec)


def copies(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The distinct rows, with the number of exact copies of each (map-side combined)."""
    return df.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_copies"))


def surplus(counted: DataFrame, kept: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of ``counted`` copies without one copy of each in ``kept``, the survivors of all their keys.

    Each distinct row is re-emitted as often as it is surplus. The join is on the key only, so
    adaptive execution can split a hot key on the large side.
    """
    cols = spec.columns
    best = kept.select(*[F.col(k).alias(f"_key_{k}") for k in spec.keys], F.struct(*cols).alias("_survivor"))
    cond = [counted[k].eqNullSafe(best[f"_key_{k}"]) for k in spec.keys]
    joined = counted.join(best, cond, "inner")
    is_survivor = F.struct(*[joined[c] for c in cols]).eqNullSafe(F.col("_survivor"))
    extra = F.col("_copies") - F.when(is_survivor, 1).otherwise(0)
    return (
        joined.select(*[joined[c] for c in cols], extra.alias("_surplus"))
        .filter(F.col("_surplus") > 0)
        .select(*cols, F.explode(F.sequence(F.lit(1), F.col("_surplus").cast("int"))).alias("_copy"))
        .drop("_copy")
    )
