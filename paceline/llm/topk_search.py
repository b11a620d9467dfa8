"""Exact top-k search by inner product, with MaxScore pruning.

Every vector component is a term. In each shard, a term's postings list the
vectors that it can raise a score of, and its bound is the most it can add. For
each query, the terms with the smallest bounds are non-essential: together they
cannot lift a vector over the k-th best score so far. Only the postings of the
other terms are traversed; the vectors that stay competitive are then probed
for the remaining terms, and dropped once they can no longer catch up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Vectors of a shard and queries of a block, on average. A task holds one of each.
SHARD = 8192
BLOCK = 4096
#: Terms probed at once.
_PROBE = 8


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    flat = vectors.combine_chunks()
    lengths = np.diff(flat.offsets.to_numpy())
    out = np.zeros((len(flat), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat.flatten().to_numpy()
    return out


class Shard:
    """A block of vectors with its postings: per component and sign, the rows of that sign, largest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        self.postings = []
        for column in self.vectors.T:
            by_value = np.argsort(column, kind="stable")
            below, above = np.searchsorted(column[by_value], [0, 1])
            self.postings.append((by_value[:below], by_value[above:][::-1]))
        self.low = self.vectors.min(axis=0, initial=0)
        self.high = self.vectors.max(axis=0, initial=0)

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but `own`, ties by smaller id."""
        bounds = np.maximum(query * self.low, query * self.high)
        terms = np.argsort(bounds, kind="stable")
        rising = np.cumsum(bounds[terms])
        seeds = self._postings(query, terms[-1])[: 4 * k] if len(terms) else np.zeros(0, np.int64)
        seeds = seeds[self.ids[seeds] != own]
        known = np.sort(self.vectors[seeds] @ query)
        # the k-th best score of some vectors; anything strictly below it can go
        enough = known[-k] if len(known) >= k else np.iinfo(np.int64).min

        spare = int(np.searchsorted(rising, enough))
        rest = rising[spare - 1] if spare else 0
        essential = terms[spare:]
        reached = np.zeros(len(self.ids), np.int64)
        for term in essential[::-1]:
            rows = self._postings(query, term)
            reached[rows] += query[term] * self.vectors[rows, term]
        found = np.flatnonzero((reached + rest >= enough) & (self.ids != own))
        scores = self.vectors[np.ix_(found, essential)] @ query[essential]
        for end in range(spare, 0, -_PROBE):
            keep = scores + rising[end - 1] >= enough
            found, probed = found[keep], terms[max(0, end - _PROBE) : end]
            scores = scores[keep] + self.vectors[np.ix_(found, probed)] @ query[probed]
        best = np.argsort(-scores, kind="stable")[:k]
        return self.ids[found[best]], scores[best]

    def _postings(self, query: np.ndarray, term: int) -> np.ndarray:
        return self.postings[term][int(query[term] > 0)] if query[term] else np.zeros(0, np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int, id_column: str, vector_column: str) -> DataFrame:
    """The k vectors with the largest inner product for each query row: (query_id, rank, id, score).

    Components are integers. Queries are the rows where `is_query` holds;
    every row but the query's own is a candidate. Equal scores rank by smaller
    id, and a query with fewer than k candidates gets them all. Rows with a null
    id or vector, or a null component, take no part. An id that occurs more
    than once counts once, with its largest vector in array order. Shorter
    vectors count as if they ended in zeros. Other columns are ignored.

    Queries are dealt to blocks and vectors to shards of bounded size, and each
    pair of a block and a shard is searched by itself.
    """
    whole = F.col(vector_column).isNotNull() & F.forall(vector_column, lambda x: x.isNotNull())
    rows = vectors.where(whole & F.col(id_column).isNotNull()).withColumn("_asks", is_query)
    rows = rows.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.max(F.col(vector_column).cast("array<long>")).alias("vector"), F.max("_asks").alias("asks"))
    size = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.col("asks").cast("long")), F.lit(0)).alias("q"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    shards, blocks, width = size["n"] // SHARD + 1, size["q"] // BLOCK + 1, size["width"]

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    queries = rows.where("asks").select("id", "vector", dealt(blocks).alias("block"), every(shards).alias("shard"))
    candidates = rows.select("id", "vector", dealt(shards).alias("shard"), every(blocks).alias("block"))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if len(asked) and len(given):
            shard = Shard(given["id"].to_numpy(), _matrix(given["vector"], width))
            for own, query in zip(asked["id"].to_numpy(), _matrix(asked["vector"], width), strict=True):
                ids, scores = shard.search(query, own, k)
                for into, values in zip(out, (np.full(len(ids), own), ids, scores), strict=True):
                    into.append(values)
        columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in out]
        return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))

    grid = ("block", "shard")
    found = queries.groupBy(*grid).cogroup(candidates.groupBy(*grid)).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
