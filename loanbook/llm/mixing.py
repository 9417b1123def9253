"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source's documents stand in a hashed order and are cut into blocks of about
``block_words`` words. A source's quota is the exact number of blocks that reaches its
target. The tree divides the quotas among the output shards: each node halves its blocks,
and draws how many of each source go left without replacement, so every shard gets its
exact size and a random share of every source. A shard then takes the next blocks of each
source's order, disjoint from all other shards, and shuffles them.

Only per-source totals are gathered; documents meet in cells of 1/65536 of a source, about
half a gigabyte of a source of 30 TB.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.shared import WORD, bring_back, set_aside, stored

BUCKETS = 1 << 16


def source_targets(totals: DataFrame, max_repeats: int) -> DataFrame:
    """``totals`` (source, weight, source_size) with ``target``: the words each source should give.

    The targets share the sum of all sizes by weight. None exceeds ``max_repeats`` times its
    source's size; what that cuts off is shared again by weight among the others.
    """
    limit = F.col("source_size") * max_repeats
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / rest
    levels = totals.withColumn("level", F.when(limit / F.col("weight") >= level, level))
    share = F.max("level").over(everything) * F.col("weight")
    return levels.withColumn("target", F.least(limit.cast("double"), share)).drop("level")


def _uniform(*parts: Column) -> Column:
    return (F.pmod(F.xxhash64(*parts), F.lit(2**52)) + F.lit(0.5)) / F.lit(float(2**52))


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``marked`` among ``total`` items are in a random draw of ``drawn`` items.

    Inverts the distribution at ``uniform``, over ten standard deviations and more around
    the mean; what lies outside has a probability below 1e-20.
    """
    mean = drawn * marked / F.greatest(total, F.lit(1))
    spread = 10 * F.sqrt(mean) + 10
    low = F.greatest(F.lit(0), drawn - (total - marked), F.floor(mean - spread)).cast("long")
    high = F.least(drawn, marked, F.ceil(mean + spread)).cast("long")

    def next_p(p: Column, k: Column) -> Column:
        up = (marked - k).cast("double") * (drawn - k)
        return p * up / ((k + 1).cast("double") * (total - marked - drawn + k + 1))

    steps = F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<long>"))

    def add(s: Column, k: Column) -> Column:
        p = next_p(s["p"], k)
        return F.struct(p.alias("p"), (s["sum"] + p).alias("sum"))

    mass = F.aggregate(steps, F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum")), add)["sum"]

    def seek(s: Column, k: Column) -> Column:
        p, on = next_p(s["p"], k), s["sum"] < s["goal"]
        return F.struct(p.alias("p"), F.when(on, s["sum"] + p).otherwise(s["sum"]).alias("sum"), s["goal"].alias("goal"), F.when(on, k + 1).otherwise(s["k"]).alias("k"))

    start = F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum"), (uniform * mass).alias("goal"), low.alias("k"))
    return F.aggregate(steps, start, seek)["k"]


def _total(blocks: Column) -> Column:
    return F.aggregate(blocks, F.lit(0).cast("long"), lambda a, b: a + b)


def _left_share(seed: int, wanted: Column) -> Column:
    """How many of each entry in ``blocks`` are among the ``wanted`` ones that go to the left half of a node's ``shards``."""

    def draw(s: Column, blocks: Column) -> Column:
        chance = _uniform(F.lit(seed), F.col("part"), F.col("first"), F.col("shards"), F.size(s["out"]))
        taken = F.array(hypergeometric(s["rest"], blocks, s["wanted"], chance))
        return F.transform(
            taken, lambda n: F.struct((s["rest"] - blocks).alias("rest"), (s["wanted"] - n).alias("wanted"), F.concat(s["out"], F.array(n)).alias("out"))
        )[0]

    start = F.struct(_total(F.col("blocks")).alias("rest"), wanted.cast("long").alias("wanted"), F.array().cast("array<long>").alias("out"))
    return F.aggregate("blocks", start, draw)["out"]


def _divide(rows: DataFrame, shards: int, seed: int, wanted: Column) -> DataFrame:
    """One row per row of ``rows`` (part, all, blocks, ...) and ``shard``, with the ``blocks`` that the shard gets."""
    kept = [c for c in rows.columns if c != "blocks"]
    nodes = rows.select(*kept, F.lit(0).alias("first"), F.lit(shards).alias("shards"), "blocks")
    for _ in range(math.ceil(math.log2(shards))):
        half = F.floor(F.col("shards") / 2).cast("int")
        parts = nodes.withColumn("left", F.when(F.col("shards") > 1, _left_share(seed, wanted)))
        right = F.zip_with("blocks", "left", lambda a, b: a - b)
        leaf = F.struct("first", "shards", "blocks")
        pair = F.array(
            F.struct("first", half.alias("shards"), F.col("left").alias("blocks")),
            F.struct((F.col("first") + half).alias("first"), (F.col("shards") - half).alias("shards"), right.alias("blocks")),
        )
        nodes = parts.select(*kept, F.explode(F.when(F.col("shards") > 1, pair).otherwise(F.array(leaf))).alias("n")).select(*kept, "n.*")
    return nodes.withColumnRenamed("first", "shard").drop("shards")


def split_quotas(quotas: DataFrame, shards: int, seed: int, part_sources: int = 64) -> DataFrame:
    """Divide each source's ``quota`` of blocks among ``shards``; adds ``bounds``.

    ``bounds`` holds each shard with the end of its blocks in the source's order, so that
    shard s takes the blocks from the end of shard s - 1 to its own.

    Sources form parts of about ``part_sources``. The tree first divides the totals of the parts,
    then each part's share of a shard among its sources, all parts at once. This draws from the
    same distribution as one tree over all sources, and no row holds them all.
    """
    parts = -(-quotas.count() // part_sources) or 1
    entry = F.struct(F.col("source").isNull().alias("last"), F.col("source").alias("source"), F.col("quota").alias("quota"))
    part = F.pmod(F.xxhash64("source"), F.lit(parts)).cast("int").alias("part")
    members = stored(quotas.groupBy(part).agg(F.array_sort(F.collect_list(entry)).alias("all")).withColumn("blocks", F.transform("all", lambda x: x["quota"])))

    totals = members.agg(F.array_sort(F.collect_list(F.struct("part", _total(F.col("blocks")).alias("quota")))).alias("all"))
    totals = totals.select(F.lit(-1).alias("part"), "all", F.transform("all", lambda x: x["quota"]).alias("blocks"))
    half = F.floor(F.col("shards") / 2)
    by_part = _divide(totals, shards, seed, F.floor(_total(F.col("blocks")) * half / F.col("shards")))
    by_part = by_part.select("shard", F.explode(F.arrays_zip("all", "blocks")).alias("p")).groupBy("p.all.part").agg(F.array_sort(F.collect_list(F.struct("shard", "p.blocks"))).alias("shares"))
    inside = F.slice("shares", F.col("first") + 1, half.cast("int"))
    by_source = _divide(members.join(by_part, "part"), shards, seed, _total(F.transform(inside, lambda x: x["blocks"])))

    each = by_source.select("shard", F.explode(F.arrays_zip("all", "blocks")).alias("s")).select("shard", "s.all.source", "s.blocks")
    end = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard"))
    ends = each.withColumn("end", end).groupBy("source").agg(F.array_sort(F.collect_list(F.struct("end", "shard"))).alias("bounds"))
    return quotas.join(ends, quotas["source"].eqNullSafe(ends["source"])).drop(ends["source"])


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_repeats: int = 3,
    shards: int = 16,
    block_words: int = 4096,
    seed: int = 1,
) -> DataFrame:
    """``docs`` with what the mix takes of each: ``size``, ``source_size``, ``target``, ``draws``.

    ``weights`` has one positive ``weight`` per ``source`` (null is a source of its own); rows
    of other sources are left out. ``draws`` is an array of (shard, position, words), one per
    copy taken: all words of the document, but for the one document where its source's target
    is reached. No document is taken more than ``max_repeats`` times. Sizes count words; a null
    text has none, and documents without words are never drawn. Equal inputs give equal mixes.
    """
    given = docs
    docs, names = set_aside(given, id_col, text_col, source_col)
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    bucket = F.pmod(F.shiftright(place, 32), F.lit(BUCKETS)).cast("int")
    rows = docs.withColumns({"size": size, "place": place, "cell": F.struct(F.col(source_col).alias("source"), bucket.alias("bucket"))})
    cells = stored(rows.groupBy("cell").agg(F.sum("size").alias("words")))

    totals = cells.groupBy(F.col("cell.source").alias("source")).agg(F.sum("words").alias("source_size"))
    totals = totals.join(weights.withColumnRenamed("source", "weighed"), F.col("source").eqNullSafe(F.col("weighed"))).drop("weighed")
    quotas = source_targets(totals, max_repeats).withColumn("goal", F.round("target").cast("long"))
    quotas = quotas.withColumn("quota", F.ceil(F.col("goal") / block_words).cast("long"))
    plan = split_quotas(quotas, shards, seed)
    plan = stored(plan.select(F.col("source").alias("planned"), "source_size", "target", "goal", "bounds"))
    # At most BUCKETS short rows per source, whatever its size.
    ahead = Window.partitionBy("cell.source").orderBy("cell.bucket").rowsBetween(Window.unboundedPreceding, 0)
    starts = stored(cells.select("cell", (F.sum("words").over(ahead) - F.col("words")).alias("cell_start")))

    order = Window.partitionBy("cell").orderBy("place", id_col, "size").rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.withColumn("start", F.sum("size").over(order) - F.col("size")).join(starts, "cell")
    joined = joined.withColumn("start", F.col("start") + F.col("cell_start"))
    joined = joined.join(plan, F.col("cell.source").eqNullSafe(F.col("planned")))

    def take(copy: Column) -> Column:
        at = copy * F.col("source_size") + F.col("start")
        shard = F.filter("bounds", lambda b: b["end"] > F.floor(at / block_words))[0]["shard"]
        words = F.least(F.col("size"), F.col("goal") - at)
        return F.struct(shard.alias("shard"), F.xxhash64(F.lit(seed), F.col("place"), copy).alias("position"), words.alias("words"))

    copies = F.filter(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda c: (F.col("size") > 0) & (c * F.col("source_size") + F.col("start") < F.col("goal")))
    joined = joined.withColumn("draws", F.transform(copies, take)).drop("place", "cell", "cell_start", "planned", "goal", "bounds", "start")
    return bring_back(joined, given, names)


def draw_mix(plan: DataFrame, text_col: str = "text") -> DataFrame:
    """The mixed documents of ``plan_mix``: one row per copy, with its ``shard``, shuffled within it.

    The text of the one copy per source that is taken in part is its first words, joined by spaces.
    Columns named ``shard``, ``position`` or ``words`` are replaced.
    """
    drawn = plan.withColumn("draw", F.explode("draws")).withColumns({"shard": F.col("draw.shard"), "position": F.col("draw.position"), "words": F.col("draw.words")})
    part = F.array_join(F.slice(F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0)), F.lit(1), F.col("words").cast("int")), " ")
    drawn = drawn.withColumn(text_col, F.when(F.col("words") < F.col("size"), part).otherwise(F.col(text_col)))
    return drawn.drop("draw", "draws").repartitionByRange("shard", "position").sortWithinPartitions("shard", "position")
