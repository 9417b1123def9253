"""Bins of predictors for a scorecard, each numeric predictor's with steadily rising or falling default rates.

The bins are the steps of the monotone function closest to the outcomes by least squares. It is
found by merging neighbours that break the order (pool adjacent violators), first inside ranges
of values, then over what is left of each predictor. The order of merges does not change it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.drift import predictor_values

BLOCKS = "predictor string, falls boolean, lower double, upper double, rows long, bads long, lead double"


class Block(NamedTuple):
    """Neighbouring values. ``lead``: pairs of a bad and a good row where the bad one's value is higher, less those where it is lower."""

    lower: float
    upper: float
    rows: int
    bads: int
    lead: float

    def join(self, above: Block) -> Block:
        pairs = above.bads * (self.rows - self.bads) - self.bads * (above.rows - above.bads)
        return Block(self.lower, above.upper, self.rows + above.rows, self.bads + above.bads, self.lead + above.lead + pairs)


def pool(blocks: Iterator[Block], falls: bool) -> list[Block]:
    """Merge ascending ``blocks`` until their bad rates strictly rise, or strictly fall."""
    out: list[Block] = []
    for block in blocks:
        out.append(block)
        while len(out) > 1 and (out[-2].bads * out[-1].rows - out[-1].bads * out[-2].rows) * (-1 if falls else 1) >= 0:
            above = out.pop()
            out[-1] = out[-1].join(above)
    return out


def _predictors(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple[str, bool], Iterator[Block]]]:
    """Sorted rows of ``BLOCKS`` as one run per predictor and direction. Each run has to be read before the next."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    ahead = next(rows, None)

    def run(of: tuple[str, bool]) -> Iterator[Block]:
        nonlocal ahead
        while ahead is not None and ahead[:2] == of:
            yield Block(*ahead[2:])
            ahead = next(rows, None)

    while ahead is not None:
        yield tuple(ahead[:2]), run(tuple(ahead[:2]))


def _pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for (predictor, falls), blocks in _predictors(batches):
        yield pd.DataFrame([(predictor, falls, *b) for b in pool(blocks, falls)], columns=[c.split()[0] for c in BLOCKS.split(", ")])


def _chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bins of the direction that most pairs of a bad and a good row agree with."""
    for (predictor, falls), blocks in _predictors(batches):
        bins = pool(blocks, falls)
        whole = bins[0]
        for block in bins[1:]:
            whole = whole.join(block)
        if (whole.lead < 0) == falls:
            yield pd.DataFrame([(predictor, i, b.lower, b.upper, b.rows, b.bads) for i, b in enumerate(bins, 1)], columns=["predictor", "bin", "lower", "upper", "rows", "bads"])


def monotone_bins(rows: DataFrame, label: str = "label", floor: float = 0.0001) -> DataFrame:
    """Bins of every predictor in ``rows`` with their default rate and weight of evidence.

    ``label`` is 1 for a default and 0 for none. Each category is a bin of its own, in code-point
    order; missing values are bin 0. ``woe`` is the log of the bin's share of all rows without a
    default over its share of those with one; shares below ``floor`` count as ``floor``.
    """
    values = predictor_values(rows, F.col(label).alias("label"))
    counts = values.groupBy("predictor", "category", "number").agg(F.count("*").alias("rows"), F.sum("label").cast("long").alias("bads"))

    directions = F.explode(F.array(F.lit(False), F.lit(True))).alias("falls")
    blocks = counts.filter("number is not null").select("predictor", directions, F.col("number").alias("lower"), F.col("number").alias("upper"), "rows", "bads", F.lit(0.0).alias("lead"))
    order = ["predictor", "falls", "lower"]
    blocks = blocks.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_pooled, BLOCKS)
    # Few blocks are left of each range of values, so one task per predictor and direction joins them.
    blocks = blocks.repartition("predictor", "falls").sortWithinPartitions(*order)
    numeric = blocks.mapInPandas(_chosen, "predictor string, bin int, lower double, upper double, rows long, bads long")

    by_name = Window.partitionBy("predictor", F.col("category").isNull()).orderBy("category")
    place = F.when(F.col("category").isNull(), 0).otherwise(F.row_number().over(by_name)).cast("int")
    others = counts.filter("number is null").select("predictor", place.alias("bin"), "category", "rows", "bads")
    bins = others.unionByName(numeric, allowMissingColumns=True)

    whole = Window.partitionBy("predictor")
    share = lambda part: F.greatest(F.coalesce(F.try_divide(part, F.sum(part).over(whole)), F.lit(0.0)), F.lit(floor))
    woe = F.ln(share(F.col("rows") - F.col("bads")) / share(F.col("bads")))
    return bins.select("predictor", "bin", "category", "lower", "upper", "rows", "bads", (F.col("bads") / F.col("rows")).alias("bad_rate"), woe.alias("woe"))
