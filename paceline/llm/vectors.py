"""Integer vectors in blocks: every query meets every vector, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Vectors of a shard and queries of a block, on average. A task holds one of each.
SHARD = 8192
BLOCK = 4096


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    flat = vectors.combine_chunks()
    lengths = np.diff(flat.offsets.to_numpy())
    out = np.zeros((len(flat), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat.flatten().to_numpy()
    return out


def whole_steps(vector: Column, steps: int) -> Column:
    """Components in whole steps of 1/steps, rounded down; null if any is null or not finite."""
    exact = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(exact, lambda x: F.floor(steps * x)))


def meet(queries: DataFrame, vectors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call `search` for every block of queries and every shard of vectors; both have a column `id`."""
    blocks, shards = queries.count() // BLOCK + 1, vectors.count() // SHARD + 1

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    asked = queries.withColumn("_block", dealt(blocks)).withColumn("_shard", every(shards))
    given = vectors.withColumn("_shard", dealt(shards)).withColumn("_block", every(blocks))
    return asked.groupBy("_block", "_shard").cogroup(given.groupBy("_block", "_shard")).applyInArrow(search, schema)
