"""What a published exposure cube gives away, checked by solving for the hidden cells."""

import os
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from loanbook.operators.disclosure import ALL, CATEGORIES, OTHER, publishable
from loanbook.plans.features import build_features
from loanbook.plans.risk import protected_exposure_cube
from tests.conftest import data_root

DIMS = list(CATEGORIES)


def category(value, names):
    plain = (value or "").strip(" ").lower().replace("-", " ")
    return next((n for n in names if n.lower().replace("-", " ") == plain), OTHER)


def cube(rows):
    """mix -> rows of the mix, by adding each row to its eight mixes."""
    found = defaultdict(list)
    for r in rows:
        for mix in product(*[(category(r[c], names), ALL) for c, names in CATEGORIES.items()]):
            found[mix].append(r)
    return found


def is_small(rows):
    held = defaultdict(float)
    for r in rows:
        held[r.borrower_id] += r.outstanding_exposure
    return len(held) < 10 or max(held.values()) > 0.8 * sum(held.values())


def solvable(published, wanted, finest):
    """Whether some combination of the published cells equals the cell ``wanted``."""
    column = lambda mix: [float(all(m in (ALL, p) for m, p in zip(mix, part))) for part in finest]
    a, b = np.array([column(m) for m in published]).T, np.array(column(wanted))
    return np.allclose(a @ np.linalg.lstsq(a, b, rcond=None)[0], b, atol=1e-6)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_published_cells_are_right_and_hide_small_groups(spark, dataset):
    root = os.path.join(data_root(), dataset)
    cells = cube(build_features(spark, root).select("borrower_id", *DIMS, "credit_limit", "outstanding_exposure").collect())
    found = {tuple(r[c] for c in DIMS): r for r in protected_exposure_cube(spark, root).collect()}
    assert (ALL, ALL, ALL) in found
    for mix, r in found.items():
        rows = cells[mix]
        assert (r.facilities, r.borrowers) == (len(rows), len({x.borrower_id for x in rows}))
        assert r.total_exposure == pytest.approx(sum(x.outstanding_exposure for x in rows))
        assert r.total_credit_limit == pytest.approx(sum(x.credit_limit for x in rows))
    finest = [mix for mix in cells if ALL not in mix]
    small = [mix for mix, rows in cells.items() if is_small(rows)]
    assert small and not any(solvable(found, mix, finest) for mix in small)


def test_one_small_cell_hides_another_in_each_of_its_lines():
    sizes = {("a", "x"): 3, ("a", "y"): 50, ("b", "x"): 40, ("b", "y"): 60, ("c", "x"): 70, ("c", "y"): 80}
    cells = defaultdict(int)
    for (first, second), n in sizes.items():
        for mix in product((first, ALL), (second, ALL)):
            cells[mix] += n
    published = publishable({mix: (n, n < 10) for mix, n in cells.items()})
    assert set(cells) - set(published) == {("a", "x"), ("a", "y"), ("b", "x"), ("b", "y")}


def test_without_small_cells_all_is_published():
    cells = {("a",): (50, False), ("b",): (60, False), (ALL,): (110, False)}
    assert sorted(publishable(cells)) == sorted(cells)
    assert publishable({}) == []
