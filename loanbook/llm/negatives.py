"""Hard negatives for contrastive training, found exactly with a multiway hyperplane tree.

An anchor's positives are the rows of its own label that score highest against it. Its hard
negatives score almost as high but have another label: they lie in a window of scores below
each positive. Scores are inner products. One more coordinate gives all vectors the same
length, and a window of scores is then an annulus around the anchor.

Each node of the tree has ``FANOUT`` split points, and a row goes to the nearest. A split
point also keeps how near and how far each sibling subtree's rows are to it. Where that range
and the annulus cannot meet, the subtree is passed over. What remains is compared row by row,
so results are exact. In many dimensions few subtrees can be passed over, and the work then
grows with anchors times rows.

Leaves are dealt out in pieces of bounded size. A piece's rows are sorted ahead of the anchors
that visit it, so a task holds one piece and lets any number of anchors pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.shared import stored

FANOUT, MAX_DEPTH = 8, 4
#: The greatest squared length of a scaled vector; scores up to it are exact.
MAX_SQUARE = 2.0**46
ROW = "id long, label long, vector binary"
VISIT = f"{ROW}, windows array<struct<of:long,low:double,high:double>>"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype="<i4").reshape(len(vectors), -1).astype(float)


def _distance(squares: np.ndarray, products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squares - 2 * products, 0))


class Tree:
    """Split points per level, and the ranges of distances from them to each sibling subtree."""

    def __init__(self, sample: np.ndarray, square: float, depth: int):
        self.square, self.points = square, []
        nodes = [self.lifted(sample)]
        for _ in range(depth):
            self.points.append(np.stack([self._apart(rows) for rows in nodes]))
            nearest = [(rows @ points.T).argmax(axis=1) for rows, points in zip(nodes, self.points[-1], strict=True)]
            nodes = [rows[near == j] for rows, near in zip(nodes, nearest, strict=True) for j in range(FANOUT)]
        shapes = [(FANOUT**level, FANOUT, FANOUT) for level in range(depth)]
        self.near, self.far = [np.full(s, np.inf) for s in shapes], [np.full(s, -np.inf) for s in shapes]

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` with a coordinate that gives each the squared length ``square``."""
        return np.column_stack([rows, np.sqrt(np.maximum(self.square - (rows**2).sum(axis=1), 0))])

    def _apart(self, rows: np.ndarray) -> np.ndarray:
        """Split points far from each other, each the row farthest from those before it."""
        if not len(rows):
            return np.zeros((FANOUT, rows.shape[1]))
        picked, closest = [0], rows @ rows[0]
        while len(picked) < FANOUT:
            picked.append(int(closest.argmin()))
            closest = np.maximum(closest, rows @ rows[picked[-1]])
        return rows[picked]

    def place(self, rows: np.ndarray, widen: bool = False) -> np.ndarray:
        """Each row's leaf; with ``widen``, the ranges are widened to take the rows in."""
        rows, node = self.lifted(rows), np.zeros(len(rows), dtype=np.int64)
        for points, near, far in zip(self.points, self.near, self.far, strict=True):
            products = np.einsum("nd,nkd->nk", rows, points[node])
            child = products.argmax(axis=1)
            if widen:
                at = (node[:, None], np.arange(FANOUT)[None], child[:, None])
                distance = _distance(2 * self.square, products)
                np.minimum.at(near, at, distance)
                np.maximum.at(far, at, distance)
            node = node * FANOUT + child
        return node

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves (columns) can hold rows that score from ``low`` to ``high`` against each anchor."""
        squares = (anchors**2).sum(axis=1) + self.square
        inner, outer = _distance(squares, high)[:, None, None], _distance(squares, low)[:, None, None]
        slack, alive = 1e-6 * (1 + np.sqrt(self.square)), np.ones((len(anchors), 1), dtype=bool)
        for points, near, far in zip(self.points, self.near, self.far, strict=True):
            flat = points.reshape(-1, points.shape[2])[:, :-1]
            to_point = _distance(squares[:, None], anchors @ flat.T).reshape(len(anchors), *points.shape[:2])
            least = np.maximum(inner - to_point, to_point - outer)[..., None]
            most = (to_point + outer)[..., None]
            meets = (most >= near - slack) & (least <= far + slack)
            alive = (alive[:, :, None] & meets.all(axis=2)).reshape(len(anchors), -1)
        return alive


class Rows:
    """Some rows to compare anchors with."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels, self.vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])

    def first(self, anchors: pd.DataFrame, same_label: bool, count: int) -> Iterator[pd.DataFrame]:
        """For each window of each anchor, its ``count`` highest rows; ``row`` and ``place`` name the window, ``rank`` is from 0."""
        scores = _matrix(anchors["vector"]) @ self.vectors.T
        allowed = (anchors["label"].to_numpy()[:, None] == self.labels) == same_label
        allowed &= anchors["id"].to_numpy()[:, None] != self.ids
        for place in range(max(map(len, anchors["windows"]))):
            bounds = [(w[place]["low"], w[place]["high"]) if place < len(w) else (np.inf, -np.inf) for w in anchors["windows"]]
            low, high = np.array(bounds).T[:, :, None]
            row, column = np.nonzero(allowed & (scores >= low) & (scores <= high))
            score, ids = scores[row, column], self.ids[column]
            order = np.lexsort((ids, -score, row))
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            kept = order[rank < count]
            yield pd.DataFrame({"row": row[kept], "place": place, "rank": rank[rank < count], "id": ids[kept], "score": score[kept]})


def _blocks(rows: pd.DataFrame, size: int = 128) -> Iterator[pd.DataFrame]:
    for at in range(0, len(rows), size):
        yield rows.iloc[at : at + size].reset_index(drop=True)


def packed(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """The rows that take part, with ``vector`` as the whole numbers floor(scale * x)."""
    given = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")).dropna()
    size = given.agg(F.max(F.size("vector"))).first()[0] or 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = np.zeros((len(batch), size))
            for row, vector in zip(whole, batch["vector"], strict=True):
                row[: len(vector)] = vector
            whole = np.floor(scale * whole)
            square = (whole**2).sum(axis=1)
            fits = square <= MAX_SQUARE  # false for NaN and infinity
            vectors = [v.tobytes() for v in whole[fits].astype("<i4")]
            yield batch[["id", "label"]][fits].assign(vector=vectors, square=square[fits])

    return stored(given.mapInPandas(pack, f"{ROW}, square double"))


def grow(rows: DataFrame, sample: pd.DataFrame, square: float, depth: int) -> Tree:
    """A tree with split points from ``sample`` and ranges over all ``rows``."""
    tree = Tree(_matrix(sample["vector"]), square, depth)

    def widen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _blocks(batch, 2048):
                tree.place(_matrix(part["vector"]), widen=True)
        for level, (near, far) in enumerate(zip(tree.near, tree.far, strict=True)):
            at = np.flatnonzero(far >= 0)
            yield pd.DataFrame({"level": level, "at": at, "near": near.flat[at], "far": far.flat[at]})

    ranges = rows.select("vector").mapInPandas(widen, "level int, at long, near double, far double")
    for r in ranges.groupBy("level", "at").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
        tree.near[r["level"]].flat[r["at"]], tree.far[r["level"]].flat[r["at"]] = r["near"], r["far"]
    return tree


def dealt(rows: DataFrame, tree: Tree, piece_rows: int) -> DataFrame:
    """``rows`` with their ``leaf``, the number of ``pieces`` it has, and the ``piece`` they are in."""

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _blocks(batch, 2048):
                yield part.assign(leaf=tree.place(_matrix(part["vector"])))

    leaves = stored(rows.select("id", "label", "vector").mapInPandas(placed, f"{ROW}, leaf long"))
    pieces = leaves.groupBy("leaf").agg(F.ceil(F.count("*") / piece_rows).cast("int").alias("pieces"))
    # One short row per leaf, FANOUT**MAX_DEPTH at most.
    return leaves.join(F.broadcast(pieces), "leaf").withColumn("piece", F.pmod(F.xxhash64("id", "vector"), "pieces").cast("int"))


def first_matches(pieces: DataFrame, anchors: DataFrame, tree: Tree, sample: pd.DataFrame, same_label: bool, count: int) -> DataFrame:
    """The ``count`` highest rows in each window of ``anchors``, as (anchor, of, rank, id, score).

    ``anchors`` has the columns of ``VISIT``; ``of`` names a window, and its ends are scores.
    """
    context = pieces.sparkSession.sparkContext.broadcast((tree, sample))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The leaves each anchor has to visit. Matches in the sample already raise the lower ends of its windows."""
        tree, known = context.value[0], Rows(context.value[1])
        for batch in batches:
            for part in _blocks(batch):
                windows = [[dict(zip(("of", "low", "high"), (w["of"], w["low"], w["high"]), strict=True)) for w in ws] for ws in part["windows"]]
                for found in known.first(part, same_label, count):
                    for row, place, score in found.loc[found["rank"] == count - 1, ["row", "place", "score"]].itertuples(index=False):
                        windows[row][place]["low"] = score
                low, high = (np.array([end(w[name] for w in ws) for ws in windows]) for name, end in (("low", min), ("high", max)))
                reached = tree.reached(_matrix(part["vector"]), low, high)
                yield part.assign(windows=windows, leaf=[np.flatnonzero(r) for r in reached])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, gathered, known = None, [], None
        for batch in batches:
            for (*piece, visiting), part in batch.groupby(["leaf", "piece", "visiting"], sort=False):
                if piece != at:
                    at, gathered, known = piece, [], None
                if not visiting:
                    gathered.append(part)
                    continue
                known = known or Rows(pd.concat(gathered))
                for block in _blocks(part):
                    for found in known.first(block, same_label, count):
                        of = [block["windows"][row][place]["of"] for row, place in zip(found["row"], found["place"], strict=True)]
                        anchor = block["id"].to_numpy()[found["row"]]
                        yield pd.DataFrame({"anchor": anchor, "of": of, "id": found["id"], "score": found["score"].astype("int64")})

    guests = anchors.mapInPandas(visits, f"{VISIT}, leaf array<long>").withColumn("leaf", F.explode("leaf"))
    guests = guests.join(F.broadcast(pieces.select("leaf", "pieces").distinct()), "leaf")
    guests = guests.withColumns({"piece": F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)), "visiting": F.lit(True)})
    both = pieces.withColumn("visiting", F.lit(False)).unionByName(guests, allowMissingColumns=True).drop("pieces")
    both = both.repartition("leaf", "piece").sortWithinPartitions("leaf", "piece", "visiting")
    found = both.mapInPandas(search, "anchor long, of long, id long, score long")
    order = Window.partitionBy("anchor", "of").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_negatives(
    rows: DataFrame,
    is_anchor: Callable[[Column], Column],
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
    sample_rows: int = 8192,
    piece_rows: int = 32768,
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A vector's components become floor(``scale`` * x), and scores are inner products, exact and
    equal on every machine. An anchor (a row whose id fulfils ``is_anchor``)
    has the first ``positives`` other rows of its label, highest score first and ties by smaller
    id. Each positive has the first ``negatives`` rows of other labels that score from
    ``low_percent`` to ``high_percent`` of it; below a negative score there are none.

    Rows without id, label or vector, with a component that is null, NaN or infinite, or of a
    scaled length over 2**23 take no part. Shorter vectors end in zeros.
    Rows that repeat an id are never each other's match. The tree's split points come from about
    ``sample_rows`` rows, its ranges from all. ``piece_rows`` is how many rows a task holds.
    """
    named = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = packed(rows, id_col, vector_col, label_col, scale)
    total, square = rows.agg(F.count("*"), F.max("square")).first()
    if not total:
        return rows.sparkSession.createDataFrame([], named)
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1, sample_rows / total))
    sample = rows.filter(chance).select("id", "label", "vector").orderBy("id", "vector").limit(2 * sample_rows).toPandas()
    depth = min(MAX_DEPTH, max(0, round(np.log(total / piece_rows * FANOUT) / np.log(FANOUT))))
    tree = grow(rows, sample, square, depth)
    pieces = stored(dealt(rows, tree, piece_rows))

    window = lambda of, low, high: F.struct(of.cast("long").alias("of"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    anchors = rows.filter(is_anchor(F.col("id"))).select("id", "label", "vector")
    every = anchors.withColumn("windows", F.array(window(F.lit(0), F.lit("-Infinity"), F.lit("Infinity"))))
    near = stored(first_matches(pieces, every, tree, sample, True, positives).select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    score = F.col("positive_score")
    below = near.groupBy("anchor").agg(F.collect_list(window(F.col("positive_id"), score * low_percent / 100, score * high_percent / 100)).alias("windows"))
    found = first_matches(pieces, anchors.join(below, F.col("id") == F.col("anchor")).drop("anchor"), tree, sample, False, negatives)
    found = found.select(F.col("anchor").alias("anchor_id"), F.col("of").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    scores = near.withColumnRenamed("anchor", "anchor_id")
    return found.join(scores, ["anchor_id", "positive_id"]).select(*[c.split()[0] for c in named.split(", ")])
