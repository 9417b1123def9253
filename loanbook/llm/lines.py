"""Removes lines that many documents repeat, such as menus, notices and licence texts.

Two Bloom filters hold the hashes of lines seen in one document and in two. Most lines of a
corpus occur once, so they never leave their task: only lines that the second filter suspects
are shuffled, under a 128-bit digest, for the exact count. The filters grow with the number of
lines, at eight bits or more for each, and then suspect one in twenty wrongly. ``max_filter_bits``
bounds what a task holds. Where it leaves fewer than five bits for each line (beyond 200 million
lines, as set), ever more lines are shuffled, at 16 bytes each; results stay the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import bring_back, set_aside, stored

PARTS = 64


def line_keys(text: str | None, min_chars: int = 1) -> list[bytes | None]:
    """The key of each line: trimmed of ASCII white space, A-Z lower-cased; None if under ``min_chars``."""
    keys = [line.strip().lower() for line in (text or "").encode().split(b"\n")]
    return [k if len(k) >= min_chars and (min_chars < 2 or len(k.decode()) >= min_chars) else None for k in keys]


def _digests(text: str | None, min_chars: int) -> list[bytes | None]:
    return [None if k is None else xxhash.xxh3_128_digest(k) for k in line_keys(text, min_chars)]


def _places(digests: list[bytes], bits: int) -> np.ndarray:
    """The two filter bits of each digest."""
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2) % np.uint64(bits)


def _has(packed: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which rows of ``places`` have both bits set."""
    return (packed[places >> np.uint64(3)] & _bit(places)).all(axis=1)


def _set(packed: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(packed, places >> np.uint64(3), _bit(places))


def _bit(places: np.ndarray) -> np.ndarray:
    return np.uint8(1) << (places & np.uint64(7)).astype(np.uint8)


def filter_size(docs: DataFrame, text_col: str, most: int) -> int:
    """Filter bits for the lines of ``docs``: a power of two, ``most`` at the highest."""
    breaks = F.length(text_col) - F.length(F.translate(text_col, "\n", ""))
    lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    return min(most, max(1 << 16, 1 << (8 * lines - 1).bit_length()))


def twice_seen(docs: DataFrame, text_col: str, min_chars: int, bits: int) -> np.ndarray:
    """The filter of line keys that occur in two documents or more, as packed bits."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(bits // 8, dtype=np.uint8), np.zeros(bits // 8, dtype=np.uint8)
        for batch in batches:
            for at in range(0, len(batch), 256):
                digests = [d for t in batch["text"][at : at + 256] for d in {*_digests(t, min_chars)} if d]
                if digests:
                    keys, count = np.unique(_places(digests, bits), axis=0, return_counts=True)
                    _set(twice, keys[(count > 1) | _has(once, keys)])
                    _set(once, keys)
        parts = [[zlib.compress(x.tobytes(), 1) for x in packed.reshape(PARTS, -1)] for packed in (once, twice)]
        yield pd.DataFrame({"part": range(PARTS), "once": parts[0], "twice": parts[1]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, a, b in batch.itertuples(index=False):
                once, twice = total.setdefault(part, [np.zeros(bits // 8 // PARTS, dtype=np.uint8) for _ in range(2)])
                seen = np.frombuffer(zlib.decompress(a), dtype=np.uint8)
                twice |= np.frombuffer(zlib.decompress(b), dtype=np.uint8) | (once & seen)
                once |= seen
        yield pd.DataFrame({"part": list(total), "twice": [t[1].tobytes() for t in total.values()]})

    filters = docs.select(F.col(text_col).alias("text")).mapInPandas(fill, "part int, once binary, twice binary")
    merged = filters.repartition(PARTS, "part").mapInPandas(merge, "part int, twice binary").collect()
    found = {r["part"]: r["twice"] for r in merged}
    return np.frombuffer(b"".join(bytes(found.get(i, bytes(bits // 8 // PARTS))) for i in range(PARTS)), dtype=np.uint8)


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    max_filter_bits: int = 1 << 30,
) -> DataFrame:
    """``docs`` without the lines whose key is in at least ``min_docs`` documents (2 or more).

    Adds ``n_lines`` (before) and ``n_dropped``. Keys ignore A-Z case and surrounding white
    space; lines shorter than ``min_chars`` always stay. With ``keep_first`` the document with
    the smallest id keeps the first such line. Every row is a document, repeated rows too. A
    null or empty text is one empty line and becomes an empty text. A task holds two filters of
    at most ``max_filter_bits`` bits (a power of two, 512 or more).
    """
    given = docs
    docs, names = set_aside(given, id_col, text_col)
    filter_bits = filter_size(docs, text_col, max_filter_bits)
    known = docs.sparkSession.sparkContext.broadcast(twice_seen(docs, text_col, min_chars, filter_bits))

    @F.pandas_udf("array<binary>")
    def suspects(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for text in batch:
                digests = [d for d in {*_digests(text, min_chars)} if d]
                hit = _has(known.value, _places(digests, filter_bits)) if digests else ()
                out.append([d for d, h in zip(digests, hit, strict=True) if h])
            yield pd.Series(out)

    key = {"row_id": F.col(id_col), "row_text": F.xxhash64(text_col)}
    seen = docs.select(*[c.alias(n) for n, c in key.items()], F.explode(suspects(F.col(text_col))).alias("line"))
    seen = stored(seen)
    common = seen.groupBy("line").agg(F.count("*").alias("n"), F.min("row_id").alias("owner")).filter(F.col("n") >= min_docs).drop("n")
    common = stored(common)  # read back, the join shuffles both sides anew, so that Spark can split a very common line
    entry = F.struct("line", (F.lit(keep_first) & F.col("row_id").eqNullSafe(F.col("owner"))).alias("keep"))
    drops = seen.join(common, "line").groupBy("row_id", "row_text").agg(F.collect_set(entry).alias("drops"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cleaned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, lists in batches:
            yield pd.DataFrame([_without(t, d, min_chars) for t, d in zip(texts, lists, strict=True)], columns=["text", "n_lines", "n_dropped"])

    # Without this, Spark would clean every text once more to filter by the results.
    cleaned = cleaned.asNondeterministic()
    joined = docs.join(drops, docs[id_col].eqNullSafe(drops["row_id"]) & (F.xxhash64(docs[text_col]) == drops["row_text"]), "left")
    joined = joined.withColumn("drops", cleaned(F.col(text_col), F.col("drops"))).drop("row_id", "row_text")
    joined = joined.withColumns({text_col: F.col("drops.text"), "n_lines": F.col("drops.n_lines"), "n_dropped": F.col("drops.n_dropped")})
    return bring_back(joined.drop("drops"), given, names)


def _without(text: str | None, drops: list[dict] | None, min_chars: int) -> tuple[str, int, int]:
    lines = (text or "").split("\n")
    if drops is None:
        return text or "", len(lines), 0
    keep = {bytes(d["line"]): d["keep"] for d in drops}
    kept = []
    for line, digest in zip(lines, _digests(text, min_chars), strict=True):
        if digest not in keep:
            kept.append(line)
        elif keep[digest]:
            kept.append(line)
            keep[digest] = False
    return "\n".join(kept), len(lines), len(lines) - len(kept)
