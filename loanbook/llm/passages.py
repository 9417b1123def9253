"""Removes passages that an earlier document already has, by seed and extend.

The unit is a window of ``window`` words: a word goes if a window over it also starts in a
document with a smaller id. Documents meet on winnowed anchors: of the ``SEED_WORDS``-word
seeds in a window the one with the smallest hash, so equal windows always have equal
anchors. Neighbouring windows with one anchor form a stretch, the anchor extended both ways
as far as it rules.

1. Equal stretches need no comparison: all but the first document's are repeats.
2. Where one anchor stands in different stretches, the matches end inside them. Only the
   windows of those stretches are compared one by one.
3. Overlapping windows join into maximal repeats, whose words are removed.

A task sends each stretch once, however often its documents repeat it, so a passage that a
third of the corpus shares costs one entry per task. Where it sees ``CROWD`` different stretches
of one anchor, as for a common phrase in ever new surroundings, it knows itself that they need
step 2, and sends only so many on to tell other tasks. Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import bring_back, set_aside, stored

SEED_WORDS = 5
#: Rows without an id have numbers from here on: they come last, and all at once.
NO_ID = 2**62
CROWD = 32
ENTRY = np.dtype([("stretch", "<u8"), ("id", "<i8"), ("anchor", "<u4")])
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _runs(x: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive values."""
    out = x[: len(x) - size + 1].copy()
    for i in range(1, size):
        out = out * FACTOR + x[i : len(x) - size + 1 + i]
    return _mix(out)


class Stretches:
    """The windows of some texts, and the stretches they form.

    ``windows`` hashes each window, ``at`` is its first word's place in the joined texts and
    ``first``/``size`` say which windows a stretch has; ``text`` is the text it is in.
    """

    def __init__(self, texts: list[list[bytes]], window: int):
        counts = np.array([len(t) for t in texts], dtype=np.int64)
        self.starts = np.concatenate([[0], np.cumsum(counts)])
        words = np.fromiter((xxhash.xxh3_64_intdigest(w) for t in texts for w in t), dtype=np.uint64, count=int(self.starts[-1]))
        owner = np.repeat(np.arange(len(texts)), np.maximum(counts - window + 1, 0))
        before = np.cumsum(np.maximum(counts - window + 1, 0)) - np.maximum(counts - window + 1, 0)
        self.at = np.arange(len(owner)) - before[owner] + self.starts[:-1][owner]
        if not len(owner):
            self.windows = self.anchor = self.stretch = np.zeros(0, dtype=np.uint64)
            self.first = self.size = self.text = np.zeros(0, dtype=np.int64)
            return
        self.windows = _runs(words, window)[self.at]
        seeds = _runs(words, SEED_WORDS)
        least, reach, width = seeds, 1, window - SEED_WORDS + 1
        while reach < width:
            step = min(reach, width - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        ruling = least[self.at]
        new = np.concatenate([[True], (ruling[1:] != ruling[:-1]) | (owner[1:] != owner[:-1])])
        begun = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        new |= (np.arange(len(new)) - begun) % window == 0  # a repeated seed can rule on; a stretch's end windows must cover it
        self.first = np.flatnonzero(new)
        self.size = np.diff(np.append(self.first, len(new)))
        self.text = owner[self.first]
        self.anchor = _mix(ruling[self.first] ^ FACTOR)
        last = self.windows[self.first + self.size - 1]
        self.stretch = _mix(self.windows[self.first] * FACTOR + _mix(last + self.size.astype(np.uint64)))


def _packed(repeats: np.ndarray, mixed: np.ndarray | None = None) -> pd.DataFrame:
    """One row per id with the stretches to drop and those whose windows need comparison."""
    rows = {}
    for name, found in (("repeats", repeats), ("mixed", mixed)):
        if found is not None and len(found):
            found = found[np.argsort(found["id"], kind="stable")]
            cuts = np.flatnonzero(np.diff(found["id"])) + 1
            for part in np.split(found, cuts):
                rows.setdefault(int(part["id"][0]), {})[name] = part["stretch"].tobytes()
    return pd.DataFrame({"id": list(rows), **{n: [r.get(n) for r in rows.values()] for n in ("repeats", "mixed")}}).astype({"id": "int64"})


def _split_first(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries sorted by (stretch, id): the first of each stretch, and those of larger ids."""
    new = np.concatenate([[True], entries["stretch"][1:] != entries["stretch"][:-1]]) if len(entries) else np.zeros(0, bool)
    lead = entries[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] if len(entries) else entries
    return entries[new], entries[np.minimum(entries["id"], NO_ID) > lead["id"]]


def _crowded(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries sorted by anchor: ``CROWD`` at most of each anchor, and all entries of anchors that have more."""
    new = np.concatenate([[True], first["anchor"][1:] != first["anchor"][:-1]])
    starts = np.flatnonzero(new)
    place = np.arange(len(first)) - np.repeat(starts, np.diff(np.append(starts, len(first))))
    crowd = np.repeat(np.diff(np.append(starts, len(first))) > CROWD, np.diff(np.append(starts, len(first))))
    return first[place < CROWD], first[crowd]


def _anchored(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Each task's stretches by anchor bucket, and (bucket -1) the repeats and mixed stretches that it finds itself."""

    def anchor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gathered, held = [], 0

        def flush() -> Iterator[pd.DataFrame]:
            entries = np.concatenate(gathered)
            first, later = _split_first(entries[np.lexsort((entries["id"], entries["stretch"]))])
            first, crowded = _crowded(first[np.argsort(first["anchor"], kind="stable")])
            yield _packed(later, crowded).assign(bucket=-1).rename(columns={"repeats": "entries"})
            bucket = first["anchor"] % buckets
            order = np.argsort(bucket, kind="stable")
            first, bucket = first[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            parts = np.split(first, cuts)
            yield pd.DataFrame({"bucket": bucket[np.concatenate([[0], cuts])].astype("int32"), "id": 0, "entries": [p.tobytes() for p in parts], "mixed": None})

        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at : at + 512]
                found = Stretches([(t or "").encode().split() for t in part["text"]], window)
                rows = np.zeros(len(found.first), dtype=ENTRY)
                rows["stretch"], rows["anchor"], rows["id"] = found.stretch, found.anchor & np.uint64(0xFFFFFFFF), part["id"].to_numpy()[found.text]
                gathered.append(rows)
                held += len(rows)
                if held > 3_000_000:
                    yield from flush()
                    gathered, held = [], 0
        if held:
            yield from flush()

    return docs.mapInPandas(anchor, "bucket int, id long, entries binary, mixed binary")


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per id, the stretches that an earlier document has, and those whose anchor has others too."""
    gathered: dict[int, list[bytes]] = {}
    for batch in batches:
        for bucket, entries in zip(batch["bucket"], batch["entries"], strict=True):
            gathered.setdefault(bucket, []).append(entries)
    while gathered:
        entries = np.frombuffer(b"".join(gathered.popitem()[1]), dtype=ENTRY)
        first, later = _split_first(entries[np.lexsort((entries["id"], entries["stretch"]))])
        first = first[np.argsort(first["anchor"], kind="stable")]
        same = first["anchor"][1:] == first["anchor"][:-1]
        mixed = first[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
        yield _packed(later, mixed)


def _members(found: Stretches, packed: list[bytes] | None) -> np.ndarray:
    """Which windows are in the stretches named in ``packed``."""
    named = b"".join(() if packed is None else packed)
    return np.repeat(np.isin(found.stretch, np.frombuffer(named, dtype="<u8")), found.size)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, bucket_bytes: int = 1 << 24) -> DataFrame:
    """``docs`` with the words of repeated passages removed; adds ``n_words`` and ``n_removed``.

    A word goes if a window of ``window`` words (5 or more) over it also starts in a document
    with a smaller id; windows are judged on the texts as they came. The words that stay are
    joined by single spaces. Ids are integers below 2**62. Rows with equal ids do not remove each other's
    words, and rows without an id count as last. A null text has no words; shorter texts than a
    window stay whole. ``bucket_bytes`` is how much text one comparison task stands for.
    """
    given = docs
    docs, names = set_aside(given, id_col, text_col)
    # Numbers of their own for rows without an id, so that these do not meet under one key.
    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID) + F.pmod(F.xxhash64(text_col), F.lit(NO_ID)))
    rows = docs.select(ids.alias("id"), F.col(text_col).alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    buckets = int(size // bucket_bytes + 1)
    entries = stored(_anchored(rows, window, buckets))
    shared = entries.filter("bucket >= 0").repartition(buckets, "bucket").mapInPandas(_compared, "id long, repeats binary, mixed binary")
    local = entries.filter("bucket < 0").select("id", F.col("entries").alias("repeats"), "mixed")
    gathered = [F.collect_list(name).alias(name) for name in ("repeats", "mixed")]
    marks = stored(shared.union(local).groupBy("id").agg(*gathered))

    windows = stored(rows.join(marks.filter(F.size("mixed") > 0).select("id", "mixed"), "id").mapInPandas(_mixed_windows(window), "window long, id long"))
    first = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").select("window", "first")
    first = stored(first)  # read back, so that Spark can split a window that very many documents have
    later = windows.join(first, "window").filter(F.least("id", F.lit(NO_ID)) > F.col("first")).groupBy("id").agg(F.collect_set("window").alias("hits"))
    none = F.lit(None)
    found = marks.filter(F.size("repeats") > 0).select("id", "repeats", none.cast("array<long>").alias("hits"))
    found = found.union(later.select("id", none.cast("array<binary>"), "hits"))
    found = found.groupBy("id").agg(F.first("repeats", ignorenulls=True).alias("repeats"), F.first("hits", ignorenulls=True).alias("hits"))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cleaned(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_without(*row, window) for row in zip(*batch, strict=True)], columns=["text", "n_words", "n_removed"])

    joined = docs.withColumn("row_id", ids).join(found.withColumnRenamed("id", "row_id"), "row_id", "left")
    joined = joined.withColumn("found", cleaned(F.col(text_col), F.col("repeats"), F.col("hits"))).drop("row_id", "repeats", "hits")
    joined = joined.withColumns({text_col: F.col("found.text"), "n_words": F.col("found.n_words"), "n_removed": F.col("found.n_removed")})
    return bring_back(joined.drop("found"), given, names)


def _mixed_windows(window: int):
    """The distinct windows of each text's mixed stretches."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row_id, text, mixed in zip(batch["id"], batch["text"], batch["mixed"], strict=True):
                found = Stretches([(text or "").encode().split()], window)
                hashes = np.unique(found.windows[_members(found, mixed)]).view(np.int64)
                yield pd.DataFrame({"window": hashes, "id": row_id})

    return windows


def _without(text: str | None, repeats: list[bytes] | None, hits: list[int] | None, window: int) -> tuple[str, int, int]:
    words = (text or "").encode().split()
    gone = np.zeros(len(words) + 1, dtype=np.int64)
    if repeats is not None or hits is not None:
        found = Stretches([words], window)
        at = found.at[_members(found, repeats) | np.isin(found.windows, np.array(() if hits is None else hits, dtype=np.int64).view(np.uint64))]
        gone[at] += 1
        np.subtract.at(gone, at + window, 1)
    kept = [w for w, n in zip(words, np.cumsum(gone[:-1]), strict=True) if not n] if gone.any() else words
    return b" ".join(kept).decode(), len(words), len(words) - len(kept)
