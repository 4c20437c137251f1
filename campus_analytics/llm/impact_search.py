"""Exact top-k search by inner product over impact-ordered postings.

Vectors of whole numbers are indexed in blocks. For every dimension a block holds its vectors in segments of one
quantised value. For a query, the segments are processed by falling impact (what the quantised value adds to the
score), and each adds a lower bound to the scores of its vectors. After every batch of segments the k-th largest lower
bound is compared with the most that any other vector can still reach. Vectors that can't be ruled out are scored
exactly, so the result never depends on the quantisation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Vectors of a block, queries of a block, and quantised values of a dimension.
BLOCK_ROWS, BLOCK_QUERIES, LEVELS = 1 << 15, 1 << 10, 16
#: Segments between two looks at the bounds.
_BATCH = 64


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Whole-number components floor(scale * x); null for a vector that is null or has a null or non-finite one."""
    plain = F.transform(vector, lambda x: x.cast("double"))
    broken = F.exists(plain, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~F.coalesce(broken, F.lit(True)), F.transform(plain, lambda x: F.floor(x * scale)))


class ImpactIndex:
    """Postings of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0)
        self.step = np.maximum(1, -(-(vectors.max(axis=0) - self.low + 1) // LEVELS))
        level = ((vectors - self.low) // self.step).astype(np.uint8)
        self.order = [np.argsort(column, kind="stable").astype(np.int32) for column in level.T]
        self.cuts = np.stack([np.searchsorted(column[o], np.arange(LEVELS + 1)) for column, o in zip(level.T, self.order)])

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` vectors other than ``own``, ties to smaller ids."""
        # What a dimension adds lies between `least` and `least + step * |q|` for a vector of the segment.
        weight = np.abs(query)
        edges = np.where(query[:, None] >= 0, self.low[:, None] + np.arange(LEVELS) * self.step[:, None], self.low[:, None] + np.arange(1, LEVELS + 1) * self.step[:, None] - 1)
        least = edges * query[:, None]
        floor = least.min(axis=1)
        impact = least - floor[:, None]
        slack = int(((self.step - 1) * weight).sum())
        turn = np.argsort(-impact, axis=None, kind="stable")
        dims, levels = np.divmod(turn, LEVELS)
        gains = impact[dims, levels]
        reached = np.zeros(len(self.ids), np.int64)
        mine = self.ids == own
        possible = ~mine
        open_ = impact.max(axis=1)
        falling = np.sort(impact, axis=1)[:, ::-1]
        done = np.zeros(len(query), np.int64)
        for first in range(0, len(turn), _BATCH):
            for d, level, gain in zip(dims[first : first + _BATCH].tolist(), levels[first : first + _BATCH].tolist(), gains[first : first + _BATCH].tolist()):
                reached[self.order[d][self.cuts[d, level] : self.cuts[d, level + 1]]] += gain
            done += np.bincount(dims[first : first + _BATCH], minlength=len(query))
            open_ = np.where(done < LEVELS, falling[np.arange(len(query)), np.minimum(done, LEVELS - 1)], 0)
            others = reached[~mine]
            if len(others) <= k:
                break
            bound = np.partition(others, len(others) - k)[len(others) - k]
            possible = (reached + int(open_.sum()) + slack >= bound) & ~mine
            if not open_.any() or possible.sum() <= 4 * k:
                break
        rows = np.flatnonzero(possible)
        scores = self.vectors[rows] @ query
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][best], scores[best]


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack rows of ``id`` and ``vector`` into blocks of one dimension, at most ``rows`` each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, data = zip(*held.pop(size))
            return pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()), "ids": [np.concatenate(ids).tobytes()], "vectors": [np.concatenate(data).tobytes()]})

        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            ids = batch.column(0).to_numpy()
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                data = batch.column(1).take(pa.array(own)).flatten().to_numpy().reshape(-1, size)
                for a in range(0, len(own), rows):
                    held.setdefault(size, []).append((ids[own[a : a + rows]], data[a : a + rows]))
                    if sum(len(x) for x, _ in held[size]) >= rows:
                        yield block(size)
        for size in list(held):
            yield block(size)

    return vectors.mapInArrow(run, "size int, ids binary, vectors binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best vectors for each query; both tables have ``id`` (long) and ``vector`` (whole numbers).

    Null vectors and ids take no part, nor do vectors without components. Vectors are compared with queries of
    their own length. Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller id, and a
    query has fewer rows if there are fewer other vectors.
    """
    vectors, queries = (x.where("id IS NOT NULL AND size(vector) > 0").select("id", "vector") for x in (vectors, queries))
    groups = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    asked = _blocks(queries.repartition(groups), BLOCK_QUERIES).select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    parts = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    stored = _blocks(vectors.repartition(parts), BLOCK_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                index = ImpactIndex(ids, np.frombuffer(row["vectors"], np.int64).reshape(-1, row["size"]))
                found = [index.search(q, own, k) for own, q in zip(query_ids.tolist(), np.frombuffer(row["queries"], np.int64).reshape(-1, row["size"]))]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(query_ids, [len(x) for x, _ in found]), "id": np.concatenate([x for x, _ in found]), "score": np.concatenate([x for _, x in found])})

    pairs = stored.join(asked, "size").repartition(parts * groups).mapInArrow(run, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return pairs.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
