"""Language identification with a small byte convolutional network.

Filters of two, three and four bytes slide over fixed-length windows of UTF-8 text,
the strongest response of each filter in a window is kept, and a softmax layer turns them
into language probabilities. The network is trained in numpy on a bounded sample of
labelled excerpts, and applied to every window of every text.

For prediction a filter's response is read from two tables of byte pairs (the pair at a
position and the pair two bytes later), so a window costs two lookups and a maximum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import bring_back, set_aside

WIDTHS, FILTERS, SPAN = (2, 3, 4), 8, 4
UNKNOWN = "und"
PREDICTED = "lang_pred string, score double"


@dataclass
class ByteNetwork:
    languages: list[str]
    filters: np.ndarray  # (offset in the filter, byte, filter)
    bias: np.ndarray
    weights: np.ndarray  # (filter, language)
    prior: np.ndarray
    window: int

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.filters
        near = (a[:, None] + b[None] + self.bias).reshape(65536, -1)
        return near.astype(np.float32), (c[:, None] + d[None]).reshape(65536, -1).astype(np.float32)


def _windows(data: bytes, size: int) -> np.ndarray:
    """``data`` in rows of ``size`` bytes, each followed by the next row's first ones; spaces fill up."""
    count = max(1, -(-len(data) // size))
    whole = np.frombuffer(data.ljust(count * size + SPAN - 1), dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(whole, size + SPAN - 1)[::size]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], window: int = 256, epochs: int = 12, seed: int = 0) -> ByteNetwork:
    """Fit the network by stochastic gradient descent with Adagrad steps on one window per text."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    data = np.stack([_windows(t.encode(), window)[0] for t in texts])
    n = FILTERS * len(WIDTHS)
    inside = np.array([[offset < width for width in WIDTHS for _ in range(FILTERS)] for offset in range(SPAN)])[:, None, :]
    filters = rng.normal(0, 0.3, (SPAN, 256, n)) * inside
    params = [filters, np.zeros(n), rng.normal(0, 0.3, (n, len(languages))), np.zeros(len(languages))]
    squares = [np.full_like(p, 1e-6) for p in params]
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), 32):
            pick = order[at : at + 32]
            x, y = data[pick], target[pick]
            filters, bias, weights, prior = params
            response = sum(filters[o][x[:, o : o + window]] for o in range(SPAN)) + bias
            best = response.argmax(axis=1)
            top = np.take_along_axis(response, best[:, None], axis=1)[:, 0]
            hidden = np.tanh(top)
            error = _softmax(hidden @ weights + prior)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ weights.T) * (1 - hidden**2)
            slopes = [np.zeros_like(filters), back.sum(axis=0), hidden.T @ error + 1e-4 * weights, error.sum(axis=0)]
            for o in range(SPAN):
                np.add.at(slopes[0][o], (np.take_along_axis(x, best + o, axis=1), np.arange(n)), back)
            slopes[0] *= inside
            for p, s, q in zip(params, slopes, squares, strict=True):
                q += s**2
                p -= 0.1 * s / np.sqrt(q)
    return ByteNetwork(languages, *params, window)


def predict(text: str | None, net: ByteNetwork, tables: tuple[np.ndarray, np.ndarray]) -> tuple[str, float]:
    """The language with the highest mean probability over all windows of a text, and that mean."""
    if text is None or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    data, sums, count = text.encode(), np.zeros(len(net.languages)), 0
    near, far = tables
    step = net.window * 64
    for at in range(0, len(data), step):
        rows = _windows(data[at : at + step + SPAN - 1] if at + step < len(data) else data[at:], net.window)[: step // net.window]
        pairs = rows[:, :-1].astype(np.int32) * 256 + rows[:, 1:]
        response = near.take(pairs[:, : net.window], axis=0)
        response += far.take(pairs[:, 2 : net.window + 2], axis=0)
        sums += _softmax(np.tanh(response.max(axis=1)) @ net.weights + net.prior).sum(axis=0)
        count += len(rows)
    best = int(sums.argmax())
    return net.languages[best], float(min(1.0, sums[best] / count))


def sample_excerpts(labelled: DataFrame, text_col: str, lang_col: str, per_language: int, window: int) -> list[tuple[str, str]]:
    """About ``per_language`` excerpts of each language (all it has, if fewer), from hashed places in the texts.

    Twice ``per_language`` rows are the most that one language gives.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return []
    chance = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    place = F.pmod(F.xxhash64(F.lit(7), "text"), F.greatest(F.length("text") - window, F.lit(1))) + 1
    picked = rows.filter(draw < chance[F.col("lang")]).select("lang", F.substring(F.col("text"), place.cast("int"), F.lit(window)).alias("text")).distinct()
    return [(r["text"], r["lang"]) for r in picked.orderBy("lang", "text").limit(2 * per_language * len(counts)).collect()]


def predictor(net: ByteNetwork | None):
    """A column function that gives ``lang_pred`` and ``score`` of a text."""

    @F.pandas_udf(PREDICTED)
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = net and net.pair_tables()
        for batch in batches:
            rows = [predict(t, net, tables) if net else (UNKNOWN, 0.0) for t in batch]
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predicted


def identify_languages(docs: DataFrame, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 500, window: int = 256) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), learned from the rows of ``labelled``.

    Training sees about ``per_language`` excerpts of ``window`` characters per language;
    prediction reads all of every text. Null texts and texts without a letter are ``und`` with
    score 0, and so is every text if nothing is labelled.
    """
    sample = sample_excerpts(labelled, text_col, lang_col, per_language, window)
    net = train(*map(list, zip(*sample, strict=True)), window=window) if sample else None
    found: Column = predictor(net)(F.col(text_col))
    rows, names = set_aside(docs, text_col)
    rows = rows.withColumn("found", found).withColumns({"lang_pred": F.col("found.lang_pred"), "score": F.col("found.score")})
    return bring_back(rows.drop("found"), docs, names)
