"""The corpus operators applied to the tables of a folder, each over its whole table.

Every function takes (spark, root); ``root`` holds ``documents.parquet`` (doc_id, text,
lang, source), ``pages.parquet`` (page_id, url, html), ``benchmark.parquet`` (item_id, text) and
``labels.parquet`` (doc_id, quality).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm import decontaminate, language, lines, mixing, passages, quality, rules, simhash, urls, warc
from loanbook.llm.shared import stored
from loanbook.session import work_path

#: Host, path and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in seekable WARC bundles, read them back, and list the records.

    The bundles go to a new folder below the shared checkpoint folder. Pages with equal html
    are stored once; the others revisit the one with the largest page_id.
    """
    records = warc.mark_revisits(table(spark, root, "pages"), "page_id", "url", "html")
    folder = work_path(spark, "archives", uuid.uuid4().hex)
    index = stored(warc.write_bundles(records, folder, date="2024-01-01T00:00:00Z"))
    read = warc.read_bundles(index)
    page = {"page_id": F.col("record_id").cast("long"), "refers_to": F.col("refers_to").cast("long")}
    return read.withColumns(page).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def source_weights(docs: DataFrame) -> DataFrame:
    """The sources of ``docs`` in code-point order, null last, with weights 5, 2, 1 in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().withColumn("weight", F.array(F.lit(5), F.lit(2), F.lit(1))[(place % 3).cast("int")])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weights takes from each document, in all and for each output shard."""
    docs = table(spark, root, "documents").select("doc_id", "text", "source")
    plan = mixing.plan_mix(docs, source_weights(docs))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda s, d: s + d["words"])
    shares = F.transform("draws", lambda d: F.struct(d["shard"].alias("shard"), d["words"].alias("words")))
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", shares.alias("shares"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its near-duplicate class."""
    classes = simhash.near_duplicate_classes(table(spark, root, "documents").select("doc_id", "text"))
    return classes.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def held_out() -> Column:
    """Whether a document is kept from training: a third of all ids, and rows without one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled documents."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs.select("doc_id", "text"), docs.filter(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document as part of a passage that an earlier one has."""
    found = passages.drop_repeated_passages(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from each document because ten documents or more have them."""
    found = lines.drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality measures and whether the weighed rules keep it."""
    found = quality.score_quality(table(spark, root, "documents"))
    return found.select("doc_id", *quality.MEASURES, "base_failed", "kept", "quality")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality by learned rules, from two thirds of the labelled documents."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = rules.score_by_rules(docs, table(spark, root, "labels").filter(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how many words they cover."""
    found = decontaminate.find_benchmark(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    items = F.col("found.items")
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))
