"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

Both halves of the vectors are quantised by centroids of their own, so a pair of centroids names a
cell. A query visits cells by the sum of its halves' distances to the two centroids, taken from a heap,
until they hold a set share of all vectors; it then ranks their entries by exact inner products. The
share is measured on the sample that the centroids are fitted on. Every vector is indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.sampling import choose
from matchday.llm.storage import stored

CENTROIDS = 16
PART_VECTORS = 40_000
# A task compares queries with a cell's vectors in pieces of so many numbers, however many queries visit the cell.
HELD_NUMBERS = 1_000_000


def centroids(points: np.ndarray, k: int, rounds: int = 15, seed: int = 3) -> np.ndarray:
    """k-means; an empty cluster keeps its centre."""
    rng = np.random.default_rng(seed)
    centre = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        near = (points @ centre.T - (centre ** 2).sum(axis=1) / 2).argmax(axis=1)
        size = np.bincount(near, minlength=len(centre))
        total = np.stack([np.bincount(near, x, len(centre)) for x in points.T], axis=1)
        centre = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centre)
    return centre


class MultiIndex:
    """Centroids of both halves, and the share of vectors that a query has to visit."""

    def __init__(self, sample: np.ndarray, k: int = CENTROIDS, neighbours: int = 20, recall: float = 0.97,
                 trials: int = 300):
        self.half = sample.shape[1] // 2
        self.centres = [centroids(x, k) for x in (sample[:, :self.half], sample[:, self.half:])]
        self.weight = np.bincount(self.cell(sample), minlength=self.cells).astype(float)
        self.share = self._needed(sample, neighbours, recall, trials)

    @property
    def cells(self) -> int:
        return len(self.centres[0]) * len(self.centres[1])

    def cell(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector: its nearest centroid of each half."""
        a, b = ((x @ c.T - (c ** 2).sum(axis=1) / 2).argmax(axis=1)
                for x, c in zip((vectors[:, :self.half], vectors[:, self.half:]), self.centres))
        return a * len(self.centres[1]) + b

    def visit(self, query: np.ndarray, enough: float) -> list[int]:
        """Cells by summed distance of their centroids, until they weigh `enough`."""
        far = [-(c @ x) for c, x in zip(self.centres, (query[:self.half], query[self.half:]))]
        order = [np.argsort(f, kind="stable") for f in far]
        far = [f[o].tolist() for f, o in zip(far, order)]
        heap, seen, found, weight = [(far[0][0] + far[1][0], 0, 0)], {(0, 0)}, [], 0.0
        while heap and weight < enough:
            _, i, j = heapq.heappop(heap)
            found.append(int(order[0][i] * len(far[1]) + order[1][j]))
            weight += self.weight[found[-1]]
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(far[0]) and b < len(far[1]) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (far[0][a] + far[1][b], a, b))
        return found

    def _needed(self, sample: np.ndarray, neighbours: int, recall: float, trials: int) -> float:
        """Share of the sample to visit so that its own queries find `recall` of their neighbours."""
        cell, used = self.cell(sample), []
        for query in np.unique(np.linspace(0, len(sample) - 1, trials).astype(int)):
            near = sample @ sample[query]
            near[query] = -np.inf
            best = np.argsort(-near, kind="stable")[:min(neighbours, len(sample) - 1)]
            visited = np.array(self.visit(sample[query], np.inf))
            upto = np.empty(self.cells)
            upto[visited] = np.cumsum(self.weight[visited])
            used.append(upto[cell[best]])
        return float(np.quantile(np.concatenate(used), recall) / len(sample)) if len(sample) > 1 else 1.0


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The `k` best entries of each query among the cells that it visits."""
    ask, size = np.stack(queries["vector"]).astype(float), len(queries)
    score, entry = np.full((size, k), -np.inf), np.full((size, k), -1)
    table = np.stack(vectors["vector"]).astype(float)
    first = np.append(vectors["ids"].str[0].to_numpy(np.int64), np.iinfo(np.int64).max)  # last: no entry yet
    visits = queries["cells"].to_numpy()
    row = np.repeat(np.arange(size), [len(v) for v in visits])
    asked = pd.Series(row).groupby(np.concatenate(visits)).indices
    for cell, entries in vectors.groupby("cell").indices.items():
        if cell not in asked:
            continue
        inside = table[entries].T
        for rows in _pieces(row[asked[cell]], len(entries)):
            every = np.concatenate([score[rows], ask[rows] @ inside], axis=1)
            at, col = np.nonzero(every >= np.partition(every, -k, axis=1)[:, -k, None])
            name = np.where(col < k, entry[rows[at], np.minimum(col, k - 1)], entries[np.maximum(col - k, 0)])
            value = every[at, col]
            order = np.lexsort((first[name], -value, at))
            order = order[np.searchsorted(at, np.arange(len(rows)))[:, None] + np.arange(k)]
            score[rows], entry[rows] = value[order], name[order]
    query, nth = np.nonzero(entry >= 0)
    found = entry[query, nth]
    exact = [np.einsum("ij,ij->i", ask[query[i]], table[found[i]]) for i in _pieces(np.arange(len(found)), table.shape[1])]
    return pd.DataFrame({"query_id": queries["id"].to_numpy()[query], "vec_id": vectors["ids"].to_numpy()[found],
                         "score": np.concatenate(exact)})


def _pieces(rows: np.ndarray, width: int) -> list[np.ndarray]:
    """`rows` in pieces of which a table `width` wide has at most about `HELD_NUMBERS` numbers."""
    return np.array_split(rows, max(1, -(-len(rows) * width // HELD_NUMBERS)))


def search(df: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding",
           sample: int = 10_000, recall: float = 0.97) -> DataFrame:
    """The `k` nearest rows of `df` found for each row of `queries`, but for the query's own id.

    Returns `query_id`, `rank` (from 1), `vec_id` and `score`, the inner product in double precision; ties
    go to the smaller id. The index is fitted on at most `sample` distinct vectors. Equal vectors are one entry that
    keeps as many ids as a query can need. Vectors that are null, empty, zero or hold a null or a
    number that isn't finite take no part, nor do null ids. Rows that repeat an id and vector count once.
    Vectors must be equally long.
    """
    def usable(rows: DataFrame) -> DataFrame:
        v = F.col(embedding)
        finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (rows.where(F.col(vec_id).isNotNull() & v.isNotNull()).where(finite & F.exists(v, lambda x: x != 0))
                .select(F.col(vec_id).cast("long").alias("id"), v.alias("vector")).distinct())

    order = Window.partitionBy("vector").orderBy("id")
    entries = (usable(df).withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
               .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    entries = stored(entries, "distinct-vectors")
    hashes = entries.select(F.lit(0).alias("grp"), F.xxhash64("vector").alias("h"))
    rows = (entries.join(F.broadcast(choose(hashes, sample)), F.xxhash64("vector") == F.col("h"))
            .orderBy("h").select("vector").toPandas())
    empty = df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not len(rows):
        return empty
    index = MultiIndex(np.stack(rows["vector"]).astype(float), neighbours=k, recall=recall)
    shared = df.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=shared.value.cell(np.stack(batch["vector"]).astype(float)))

    kind = entries.schema["vector"].dataType.simpleString()
    placed = stored(entries.mapInPandas(place, f"vector {kind}, ids array<long>, cell int"), "inverted-lists")
    sizes = placed.groupBy("cell").count().toPandas()
    weight = np.zeros(index.cells)
    weight[sizes["cell"]] = sizes["count"]
    index.weight = weight
    parts = np.maximum(np.ceil(weight / PART_VECTORS), 1).astype(int)
    begins, filled, part = np.zeros(index.cells, int), 0.0, 0
    for cell, size in enumerate(weight):
        if filled and filled + size > PART_VECTORS:
            part, filled = part + 1, 0.0
        begins[cell] = part
        part, filled = part + parts[cell] - 1, filled + size if parts[cell] == 1 else PART_VECTORS
    shared = df.sparkSession.sparkContext.broadcast((index, begins, parts, index.share * weight.sum()))
    asked = usable(queries)
    blocks = max(1, -(-asked.count() // PART_VECTORS))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, begins, parts, enough = shared.value
        for batch in batches:
            found = []
            for i, vector in zip(batch["id"], batch["vector"]):
                cells = np.array(index.visit(np.asarray(vector, float), enough))
                own = np.repeat(cells, parts[cells])
                to = np.repeat(begins[cells], parts[cells]) + np.arange(len(own)) - np.repeat(
                    np.cumsum(parts[cells]) - parts[cells], parts[cells])
                found += [(i, vector, int(p), own[to == p]) for p in np.unique(to)]
            yield pd.DataFrame(found, columns=["id", "vector", "part", "cells"])

    going = (asked.mapInPandas(send, f"id long, vector {kind}, part int, cells array<int>")
             .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")))
    homes = F.broadcast(df.sparkSession.createDataFrame(
        pd.DataFrame({"cell": np.arange(index.cells), "begin": begins, "parts": parts})))
    lists = (placed.join(homes, "cell")
             .withColumn("part", (F.col("begin") + F.pmod(F.xxhash64("vector"), F.col("parts"))).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select("part", "block", "cell", "ids", "vector"))

    def answer(ask: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(ask) or not len(vectors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        found = _best(ask, vectors, k + 1).explode("vec_id").astype({"vec_id": "int64"})
        found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"],
                                                                         ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    found = going.groupBy("part", "block").cogroup(lists.groupBy("part", "block")).applyInPandas(
        answer, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
