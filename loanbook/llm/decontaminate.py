"""Finds benchmark questions and answers inside documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words, and every run of ``window`` benchmark words is a
pattern. One scan of a document finds all patterns; word offsets map matches back to the
original text. The automaton reads two characters for each word, not its letters, so it has at
most two nodes per word of a pattern, and no node has many branches. A benchmark whose automaton would exceed ``max_bytes`` is scanned for in
several passes, so that no task holds more than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from math import isqrt

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import stored

#: Bytes that end a word become spaces and A-Z become a-z; bytes above 0x7F belong to words.
FOLD = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()
FOUND = "n_words: long, n_hit: long, items: array<string>, runs: array<struct<first:int,last:int>>, spans: array<struct<start:int,end:int>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


#: Memory of an automaton node, and of a word's code and owners.
NODE_BYTES, WORD_BYTES = 45, 400
UNKNOWN = "\0\0"
Patterns = tuple[dict[bytes, str], ahocorasick.Automaton]


@lru_cache(maxsize=2)
def automaton(items: tuple[tuple[str | None, str], ...], window: int) -> Patterns:
    """Word codes, and the windows of all items as patterns; each leads to its word count and the ids of items that have it."""
    vocabulary = sorted({w for _, text in items for w in normal_words(text)})
    base = isqrt(len(vocabulary)) + 1
    # First and second characters differ, so that patterns only match from a word's start.
    codes = {w: chr(1 + n % base) + chr(1 + base + n // base) for n, w in enumerate(vocabulary)}
    found = ahocorasick.Automaton()
    for item, text in items:
        words = [codes[w] for w in normal_words(text)]
        alone = min(len(words), window), () if item is None else (item,)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            pattern = "".join(words[i : i + window])
            size, owners = found.get(pattern, alone)
            found.add_word(pattern, alone if owners == alone[1] else (size, tuple({*owners, *alone[1]})))
    found.make_automaton()
    return codes, found


def original_spans(text: str, runs: list[tuple[int, int]]) -> list[dict]:
    """Character ranges in ``text`` of runs of words (first, one past the last)."""
    data = text.encode()
    folded, at, places = data.translate(FOLD), 0, []
    for word in folded.split():
        at = folded.index(word, at)
        places.append((at, at + len(word)))
        at += len(word)
    return [{"start": len(data[: places[a][0]].decode()), "end": len(data[: places[b - 1][1]].decode())} for a, b in runs]


def scan(text: str | None, patterns: Patterns, items: list[str] = (), runs: list[dict] = ()) -> tuple:
    """The fields of ``FOUND`` for one text; ``items`` and ``runs`` are what earlier passes found."""
    words, (codes, found) = normal_words(text), patterns
    covered = [(r["first"], r["last"]) for r in runs]
    known = set(items)
    for end, (size, owners) in found.iter("".join(map(codes.get, words, repeat(UNKNOWN)))) if words and len(found) else ():
        last = (end + 1) // 2
        covered.append((last - size, last))
        known.update(owners)
    merged: list[list[int]] = []
    for first, last in sorted(covered):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    spans = original_spans(text, merged) if merged else []
    return len(words), sum(b - a for a, b in merged), sorted(known), [{"first": a, "last": b} for a, b in merged], spans


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", window: int = 10, max_bytes: int = 1 << 28) -> DataFrame:
    """``docs`` with ``found``: n_words, n_hit, the ``items`` found and the ``spans`` they cover.

    A window is ``window`` consecutive words of an item; an item of fewer words, but not
    none, is one window. ``n_hit`` counts the words inside any occurrence of a window, and
    ``spans`` are character ranges of the original text. Items are named by their id as a
    string; those without an id count in ``n_hit`` and ``spans`` only. Items without words are
    never found; a null text has no words. A column named ``found`` is replaced. A task's
    automaton takes up to ``max_bytes``, enough for about one megabyte of items with windows of
    ten words. Each further pass reads and stores the documents once more.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).dropna(subset=["text"])
    total = items.agg(F.coalesce(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))), F.lit(0))).first()[0]
    passes = total * (WORD_BYTES + 2 * window * NODE_BYTES) // max_bytes + 1
    docs = docs.withColumn("found", F.lit(None).cast(f"struct<{FOUND}>"))
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        known = tuple(sorted((tuple(r) for r in part.collect()), key=lambda r: (r[0] is None, r)))
        docs = docs.withColumn("found", _scanner(known, window)(F.col(text_col), F.col("found.items"), F.col("found.runs")))
        if passes > 1:
            docs = stored(docs)
    return docs


def _scanner(known: tuple[tuple[str | None, str], ...], window: int):
    @F.pandas_udf(FOUND)
    def found(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        patterns = automaton(known, window)
        for batch in batches:
            rows = [scan(text, patterns, () if items is None else items, () if runs is None else runs) for text, items, runs in zip(*batch, strict=True)]
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "runs", "spans"])

    return found
