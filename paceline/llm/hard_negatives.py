"""Hard negatives for contrastive training, by a vertical scan of columnar vectors.

For an anchor, the nearest vectors of its own label are its positives. The hard
negatives of a positive are the nearest vectors of other labels whose score lies
in a window below the positive's.

Vectors are stored by component. For each anchor, components are read in order
of their size in the anchor, largest first. After every few of them, each
candidate's score lies between its sum so far plus the least and plus the most
that the components still to come can add. Candidates that can no longer fall
in a window, or that enough others in it are sure to beat, are struck out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from paceline.llm.stored import stored
from paceline.llm.vectors import matrix, meet

#: Components read between two looks at the bounds.
_STEP = 8
_LOWEST, _HIGHEST = -(2**62), 2**62


@dataclass
class Columns:
    """Vectors of a shard by component, with the extremes of each; ids rise."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    #: components of candidates read so far
    read: int = 0

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Columns:
        order = np.argsort(ids)
        values = np.ascontiguousarray(vectors[order].T)
        return cls(ids[order], labels[order], values, values.min(axis=1, initial=0), values.max(axis=1, initial=0))

    def scan(self, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, ids and scores of the k best of `rows` in it, ties by smaller id."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.low, anchor * self.high
        # what the components from each place in the order on add at least and at most
        least, most = (np.append(np.cumsum(e[order][::-1])[::-1], 0) for e in (np.minimum(*ends), np.maximum(*ends)))
        scores = np.zeros(len(rows), np.int64)
        for at in range(0, len(order), _STEP):
            part = order[at : at + _STEP]
            scores += anchor[part] @ self.values[np.ix_(part, rows)]
            self.read += len(part) * len(rows)
            done = min(at + _STEP, len(order))
            keep = np.zeros(len(rows), bool)
            for low, high in windows:
                keep |= self._competitive(scores + least[done], scores + most[done], low, high, k)
            rows, scores = rows[keep], scores[keep]
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            best = inside[np.argsort(-scores[inside], kind="stable")[:k]]
            found.append((self.ids[rows[best]], scores[best]))
        return found

    @staticmethod
    def _competitive(at_least: np.ndarray, at_most: np.ndarray, low: int, high: int, k: int) -> np.ndarray:
        """Candidates that may be among the k best of a window, given the bounds of their scores."""
        sure = at_least[(at_least >= low) & (at_most <= high)]
        if len(sure) >= k:
            low = max(low, int(np.partition(sure, -k)[-k]))
        return (at_most >= low) & (at_least <= high)


def _shard(given: pa.Table, width: int) -> Columns:
    return Columns.of(given["id"].to_numpy(), given["label"].to_numpy(), matrix(given["vector"], width))


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int, negatives: int, window: tuple[int, int],
    id_column: str, vector_column: str, label_column: str,
) -> DataFrame:
    """Hard negatives: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Vectors hold integers and scores are inner products. Anchors are the rows
    where `is_anchor` holds. An anchor's positives are the `positives` best
    other rows of its label. For each positive, the `negatives` best rows of
    other labels are returned whose score is between the two percentages
    `window` of the positive's; a positive with a score below zero has none.
    Fewer are returned where there are no more. Equal scores rank by smaller id.

    Rows with a null id, label, vector or component take no part. An id that
    occurs more than once counts once, with its largest vector in array order.
    Shorter vectors count as if they ended in zeros. Other columns are ignored.
    """
    whole = F.col(vector_column).isNotNull() & F.forall(vector_column, lambda x: x.isNotNull()) & F.col(id_column).isNotNull() & F.col(label_column).isNotNull()
    row = F.struct(F.col(vector_column).cast("array<long>").alias("vector"), F.col(label_column).cast("long").alias("label"), is_anchor.alias("anchor"))
    rows = vectors.where(whole).groupBy(F.col(id_column).cast("long").alias("id")).agg(F.max(row).alias("row")).select("id", "row.*")
    rows = stored(rows, "vectors")
    width = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    anchors, candidates = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def nearest(asked: pa.Table, given: pa.Table) -> pa.Table:
        shard, out = _shard(given, width), [[], [], []]
        for own, label, anchor in zip(asked["id"].to_numpy(), asked["label"].to_numpy(), matrix(asked["vector"], width), strict=True):
            same = np.flatnonzero((shard.labels == label) & (shard.ids != own))
            ((ids, scores),) = shard.scan(anchor, same, [(_LOWEST, _HIGHEST)], positives)
            for into, part in zip(out, (np.full(len(ids), own), ids, scores), strict=True):
                into.append(part)
        return _table(["id", "positive_id", "positive_score"], out)

    def best(found: DataFrame, keys: list[str], name: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    found = best(meet(anchors, candidates, nearest, "id long, positive_id long, positive_score long"), ["id"], "positive", positives)
    paired = found.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("pairs"))
    asking = anchors.join(paired, "id").select("id", "label", "vector", F.col("pairs.positive_id").alias("positive_ids"), F.col("pairs.positive_score").alias("positive_scores"))
    asking = stored(asking, "anchors")

    def hard(asked: pa.Table, given: pa.Table) -> pa.Table:
        shard, out = _shard(given, width), [[], [], [], [], []]
        columns = (asked[c].to_pylist() for c in ("id", "label", "positive_ids", "positive_scores"))
        for own, label, ids, scores, anchor in zip(*columns, matrix(asked["vector"], width), strict=True):
            windows = [(-(-window[0] * s // 100), window[1] * s // 100) for s in scores]
            other = np.flatnonzero(shard.labels != label)
            for positive, score, (hits, values) in zip(ids, scores, shard.scan(anchor, other, windows, negatives), strict=True):
                parts = np.full(len(hits), own), np.full(len(hits), positive), np.full(len(hits), score), hits, values
                for into, part in zip(out, parts, strict=True):
                    into.append(part)
        return _table(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], out)

    mined = meet(asking, candidates, hard, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    mined = best(mined, ["anchor_id", "positive_id"], "negative", negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(names: list[str], columns: list[list[np.ndarray]]) -> pa.Table:
    return pa.table({n: np.concatenate([np.zeros(0, np.int64), *c]) for n, c in zip(names, columns, strict=True)})
