"""Near-duplicate classes from 64-bit SimHash fingerprints.

Fingerprints within ``max_bits`` differing bits differ in at most that many of
their eight bytes, so they share at least ``8 - max_bits`` bytes in place. The
inverted index therefore keys a fingerprint by each choice of that many byte
positions with their values: single positions would have posting lists that
hold 1/256 of the corpus, while these hold at most 256**max_bits distinct
fingerprints at any corpus size. Pairs from a list are tallied for the bytes
they share, and those that reach the minimum are verified bit by bit.

Copies have one fingerprint and enter the index once, so a group of any size
costs one entry.

Joins are sort-merge joins throughout: stored columns are small and posting lists
grow from them, so an estimated size would let tables be broadcast that no driver holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import bring_back, set_aside, stored

SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    A-Z are lower-cased, repeated shingles count each time, and a bit is set if it is in
    over half of the shingle hashes. A text shorter than a shingle is one shingle; a text
    without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [n + i for i, n in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[shingle_words - 1 :] or ends[-1:], strict=False)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
    bits = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65536):
        bits += np.unpackbits(hashes[part : part + 65536].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bits > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return of(text)


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a < b) of the distinct fingerprints in column ``fp`` that differ in 1 to ``max_bits`` bits."""
    bytes_at = [0xFF << (8 * i) for i in range(8)]
    masks = [~sum(bytes_at[i] for i in gone) & (2**64 - 1) for gone in combinations(range(8), max_bits)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    postings = prints.select("fp", F.explode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("positions"))
    postings = postings.withColumn("values", F.col("fp").bitwiseAND(F.col("positions")))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    tally = sum(F.when(differ.bitwiseAND(F.lit(m if m < 2**63 else m - 2**64).cast("long")) == 0, 1).otherwise(0) for m in bytes_at)
    pairs = postings.withColumnRenamed("fp", "a").join(postings.withColumnRenamed("fp", "b").hint("merge"), ["positions", "values"])
    pairs = pairs.filter((F.col("a") < F.col("b")) & (tally >= 8 - max_bits) & (F.bit_count(differ) <= max_bits))
    return pairs.select("a", "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), root being its component's smallest node.

    Alternates the large-star and small-star steps until the edges stay the same. Each step
    is an aggregate and a join over the remaining edges, stored in the shared folder.
    """
    edges, seen = stored(edges.select("a", "b")), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least.hint("merge"), "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least.hint("merge"), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.filter("a != b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        seen = state


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: its id, ``text_key``, ``fp`` and ``component_id``.

    Fingerprints link at ``max_bits`` or fewer differing bits, and ``component_id`` is the
    smallest id that links reach (null if the class has no id at all). ``text_key`` hashes
    the text, to tell rows apart that repeat an id or have none. Null and empty texts have
    fingerprint zero and link like any other. An empty table gives an empty result.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), fingerprints(F.col(text_col), shingle_words).alias("fp")))
    first = rows.groupBy("fp").agg(F.min("id").alias("first"))
    roots = components(links(first, max_bits))
    linked = first.join(roots.hint("merge"), F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = linked.select("fp", "root").join(smallest.hint("merge"), "root")
    return rows.join(classes.hint("merge"), "fp").select(F.col("id").alias(id_col), "text_key", "fp", "root", "component_id")


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: that with the smallest id.

    Among rows without an id, or that repeat one, the smallest text hash decides, and of
    rows equal in both one stays. Columns are unchanged.
    """
    rows = near_duplicate_classes(docs, id_col, text_col, shingle_words, max_bits)
    order = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.col("text_key").alias("key"))
    kept = rows.groupBy("root").agg(F.min(order).alias("kept_row")).select("kept_row")
    given = docs
    docs, names = set_aside(given, id_col, text_col)
    same = F.struct(docs[id_col].isNull().alias("last"), docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("key"))
    found = docs.withColumn("kept_row", same).join(kept.hint("merge"), "kept_row", "left_semi")
    return bring_back(found.dropDuplicates(["kept_row"]).drop("kept_row"), given, names)
