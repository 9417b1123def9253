"""Exposure by every mix of categories, published so that no small group of borrowers is revealed.

Hiding small cells is not enough: a total less its other parts gives a hidden part away. A
cell is therefore published only while no sum or difference of published cells, of any
length, equals a small cell or the small parts of one total taken together.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.session import durable

#: Categories that are published by name, in order; all other values count as OTHER.
CATEGORIES = {
    "risk_tier": ["Prime", "Near-Prime", "Subprime"],
    "industry": ["Manufacturing", "Retail", "Healthcare", "Technology", "Real Estate", "Logistics", "Hospitality", "Energy"],
    "facility_type": ["Term Loan", "Revolver", "ABL"],
}
ALL, OTHER = "All", "Other"
TOLERANCE = 1e-7


def named(column: str, names: list[str]) -> Column:
    """The category that a value means, whatever its case and outer spaces."""
    plain = F.regexp_replace(F.lower(F.trim(F.col(column))), "[ -]+", " ")
    found = F.lit(OTHER)
    for name in names:
        found = F.when(plain == name.lower().replace("-", " "), name).otherwise(found)
    return found.alias(column)


def exposure_cube(features: DataFrame, min_borrowers: int, max_share: float) -> DataFrame:
    """Every mix of categories, ``All`` for any, with its totals and whether it is ``small``.

    It is small with fewer than ``min_borrowers``, or if one holds more than ``max_share`` of
    its exposure. Amounts are summed per borrower first, so no borrower is a hot group.
    """
    rows = features.select("borrower_id", *[named(c, names) for c, names in CATEGORIES.items()], "credit_limit", "outstanding_exposure")
    dims = list(CATEGORIES)
    finest = rows.groupBy("borrower_id", *dims).agg(
        F.count(F.lit(1)).alias("n"), F.sum("credit_limit").alias("limit"), F.sum("outstanding_exposure").alias("exposure")
    )
    mixes = finest
    for c in dims:
        mixes = mixes.withColumn(c, F.explode(F.array(F.col(c), F.lit(ALL))))
    per_borrower = mixes.groupBy("borrower_id", *dims).agg(*[F.sum(c).alias(c) for c in ("n", "limit", "exposure")])
    cells = per_borrower.groupBy(*dims).agg(
        F.sum("n").alias("facilities"),
        F.count(F.lit(1)).alias("borrowers"),
        F.sum("limit").alias("total_credit_limit"),
        F.sum("exposure").alias("total_exposure"),
        F.max("exposure").alias("largest"),
    )
    small = (F.col("borrowers") < min_borrowers) | (F.col("largest") > max_share * F.col("total_exposure"))
    return cells.withColumn("small", small).drop("largest")


def publishable(cells: dict[tuple, tuple[int, bool]]) -> list[tuple]:
    """The cells of a cube, given as mix -> (facilities, small), that together give no secret away.

    A cell is a vector of the finest cells that it sums. Published cells give away the space
    that they span, so no secret may lie in it. Broad and large cells are published first.
    """
    finest = [mix for mix in cells if ALL not in mix]

    def vector(*mixes: tuple) -> list[float]:
        return [float(any(all(m in (ALL, p) for m, p in zip(mix, part)) for mix in mixes)) for part in finest]

    parts_of = defaultdict(list)
    for mix in cells:
        for i, value in enumerate(mix):
            if value != ALL:
                parts_of[i, mix[:i] + (ALL,) + mix[i + 1 :]].append(mix)
    secrets = [vector(mix) for mix, (_, small) in cells.items() if small]
    for parts in parts_of.values():
        little = [mix for mix in parts if cells[mix][1]]
        if 1 < len(little) < len(parts):
            secrets.append(vector(*little))

    unknown = np.array(secrets).reshape(len(secrets), len(finest))  # what published cells do not tell of each secret
    axes = np.zeros((0, len(finest)))
    published = []
    for mix in sorted((m for m in cells if not cells[m][1]), key=lambda m: (-m.count(ALL), -cells[m][0], m)):
        new = np.array(vector(mix))
        for _ in range(2):  # the second pass removes the rounding errors of the first
            new = new - (axes @ new) @ axes
        length = np.linalg.norm(new)
        if length > TOLERANCE:
            axis = new / length
            remaining = unknown - np.outer(unknown @ axis, axis)
            if (np.linalg.norm(remaining, axis=1) < TOLERANCE).any():
                continue
            unknown, axes = remaining, np.vstack([axes, axis])
        published.append(mix)
    return published


def protected_cube(features: DataFrame, min_borrowers: int = 10, max_share: float = 0.8) -> DataFrame:
    """The cells of the exposure cube that can be published; hidden and empty mixes are both absent.

    The categories bound the cube to 250 cells, whatever the data volume, so the choice is made in
    one place. It guards against sums and differences, not against estimates from neighbouring cells.
    """
    dims = list(CATEGORIES)
    cube = durable(exposure_cube(features, min_borrowers, max_share))
    chosen = publishable({tuple(r[c] for c in dims): (r.facilities, r.small) for r in cube.collect()})
    mixes = features.sparkSession.createDataFrame(chosen, ", ".join(f"{c} string" for c in dims))
    return cube.drop("small").join(F.broadcast(mixes), dims, "left_semi")
