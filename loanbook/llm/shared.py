"""What several corpus operators share: word patterns and stored intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.session import work_path

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, UPPER, LOWER)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder, and read back.

    Executors that are lost later do not lose it, and compressed columns take
    far less room than checkpointed rows.
    """
    path = work_path(df.sparkSession, "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with all columns but ``used`` renamed, so that no name meets one an operator uses."""
    names = {c: f"__aside_{i}_{len(c)}" for i, c in enumerate(docs.columns) if c not in used}
    return docs.withColumnsRenamed(names), names


def bring_back(out: DataFrame, docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns of ``docs`` in their order, then new ones; a new column replaces an old one of its name."""
    new = [c for c in out.columns if c not in names.values()]
    old = [F.col(names[c]).alias(c) if c not in new else F.col(c) for c in docs.columns]
    return out.select(*old, *[c for c in new if c not in docs.columns])
