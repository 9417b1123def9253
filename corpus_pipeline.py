"""Turns raw documents into a training mix, one stored stage after another.

``STAGES`` lists the stages in order. Each is a function (spark, docs, root) that works on
all documents its predecessor kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import decontaminate, language, lines, mixing, simhash
from loanbook.llm.queries import source_weights
from loanbook.llm.shared import bring_back, set_aside
from loanbook.session import work_path


def apart(docs: DataFrame, used: list[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` keeps of ``docs``, with their columns only; those not ``used`` stay as they are."""
    rows, names = set_aside(docs, *used)
    return bring_back(operator(rows).select(rows.columns), docs, names)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that can have a language, labelled or not; null texts and texts without a letter go."""
    can_have = (F.col("lang_pred") != language.UNKNOWN) | F.col("text").rlike(r"\p{L}")
    return apart(docs, ["text", "lang"], lambda rows: language.identify_languages(rows, rows).filter(can_have))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without repeats of the lines that ten or more share; the first document with such a line keeps it.

    Lines under 16 characters stay: what many documents have there is a word or two of their own
    text. A document that has only such lines left is a copy of others, and goes.
    """
    own = F.expr("n_dropped = 0") | F.col("text").rlike(r"[^\n]{16}")
    return apart(docs, ["doc_id", "text"], lambda rows: lines.drop_repeated_lines(rows, min_chars=16, keep_first=True).filter(own))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return apart(docs, ["doc_id", "text"], simhash.keep_one_per_class)


def uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return apart(docs, ["text"], lambda rows: decontaminate.find_benchmark(rows, benchmark).filter("found.n_hit = 0"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The shuffled training mix: documents drawn to their sources' weights, with their shard."""
    return mixing.draw_mix(mixing.plan_mix(docs, source_weights(docs)))


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", uncontaminated),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read back for the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, "pipeline", uuid.uuid4().hex, str(number))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
