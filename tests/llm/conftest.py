import os

import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def corpus(spark, request):
    """The small corpus and its dirty copy, with documents as rows and as a DataFrame."""
    root = os.path.join(data_root(), request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root


def rows_by_id(df, id_col="doc_id"):
    """Rows as dictionaries, sorted by id (null last)."""
    return sorted((r.asDict(recursive=True) for r in df.collect()), key=lambda r: (r[id_col] is None, r[id_col] or 0, str(r)))
