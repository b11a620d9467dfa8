"""Shards that are balanced in bytes, tokens and rows at once, by vector bin packing.

Documents with equal texts form a group, which is placed as a whole. Each group
goes to the shard where the dot product of its needs with the shard's remaining
capacity is highest, large groups first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from paceline.llm.stored import stored

NEEDS = ("bytes", "tokens", "rows")
#: A group with over one part in so many of any need is placed before all others.
_LARGE = 8192
#: Groups that one task places, on average.
_LOT = 2000


def place(needs: np.ndarray, free: np.ndarray, start: int = 0) -> np.ndarray:
    """The shard of each group, in the order given; `free` (shards, needs) is reduced in place.

    Bytes weigh double, so that they end up most even. Ties go to the first
    shard from `start` on.
    """
    weight = np.array([2.0, 1.0, 1.0])
    turn = np.roll(np.arange(len(free)), -start)
    out = np.empty(len(needs), np.int32)
    for k, need in enumerate(needs):
        out[k] = turn[(free @ (need * weight))[turn].argmax()]
        free[out[k]] -= need
    return out


def shard_documents(documents: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A shard and a place in it for every row: (id, size, text_crc32, shard, slot).

    size is the text's UTF-8 length plus one, and slot counts from 0 in each
    shard without gaps. Equal texts share a shard, unless they make up over
    a quarter of a shard's bytes or rows: then they are cut by the hash of their ids.
    Null and empty texts are alike. Repeated rows are kept, each with its own
    slot; other columns are ignored.
    """
    text = F.coalesce(text_column, F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("bytes"), F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("hash"),
    )
    rows = stored(rows, "rows")
    key = ["hash", "crc", "bytes"]
    total = rows.agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens")).first()
    sums = np.array([float(total[n] or 0) for n in NEEDS])

    count = F.count("*")
    share = F.greatest(count / max(total["rows"], 1), count * F.col("bytes") / max(total["bytes"] or 0, 1))
    # fewer than eight groups for each shard can have so large a share
    cut = rows.groupBy(*key).agg(F.ceil(share * 4 * shards).alias("parts")).where("parts > 1")
    part = F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(0))
    rows = stored(rows.join(F.broadcast(cut), key, "left").withColumn("part", part).drop("parts"), "parts")

    key = [*key, "part"]
    groups = rows.groupBy(*key).agg(F.sum("tokens").alias("tokens"), count.alias("rows"))
    groups = groups.withColumn("need", F.array(*((n / max(s, 1)).cast("double") for n, s in zip((F.col("bytes") * F.col("rows"), F.col("tokens"), F.col("rows")), sums, strict=True))))
    groups = stored(groups.select(*key, "need"), "groups")

    large = F.array_max("need") > 1 / _LARGE
    first = groups.where(large).toPandas().sort_values(["need", *key], ascending=False, key=lambda c: c.map(max) if c.name == "need" else c)
    free = np.full((shards, len(NEEDS)), 1 / shards)
    first["shard"] = place(np.array(first["need"].tolist()).reshape(-1, len(NEEDS)), free)
    lots = groups.count() // _LOT + 1
    rest = 1 - np.array(first["need"].tolist()).reshape(-1, len(NEEDS)).sum(axis=0)

    def place_lot(lot: pd.DataFrame) -> pd.DataFrame:
        needs = np.array(lot["need"].tolist())
        order = np.lexsort((lot["hash"], -needs.max(axis=1)))
        # the lot's share of what the large groups left free
        own = free * (needs.sum(axis=0) / np.maximum(rest, 1e-12))
        shard = np.empty(len(lot), np.int32)
        shard[order] = place(needs[order], own, start=int(lot["lot"].iloc[0]) % shards)
        return lot[key].assign(shard=shard)

    kinds = "hash long, crc long, bytes long, part long, shard int"
    placed = groups.where(~large).withColumn("lot", F.pmod(F.xxhash64(*key), F.lit(lots))).groupBy("lot").applyInPandas(place_lot, kinds)
    placed = stored(placed.unionByName(documents.sparkSession.createDataFrame(first[[*key, "shard"]], kinds)), "placed")
    return _numbered(rows.join(placed, key), total["rows"], shards).select(
        F.col("id").alias(id_column), F.col("bytes").alias("size"), F.col("crc").alias("text_crc32"), "shard", "slot")


def _numbered(rows: DataFrame, count: int, shards: int) -> DataFrame:
    """Number the rows of each shard from 0: within small runs, offset by the sizes of the runs before."""
    runs: Column = F.pmod(F.xxhash64("id", "hash"), F.lit(count // (shards * 500) + 1))
    rows = stored(rows.withColumn("run", runs), "sharded")
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "run").count().withColumn("offset", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id", "hash"))
    return rows.withColumn("within", within).join(offsets.select("shard", "run", "offset"), ["shard", "run"]).withColumn("slot", F.col("within") - 1 + F.col("offset"))
