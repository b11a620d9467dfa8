"""Hard negatives against a plain scan of all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paceline.llm import hard_negatives, queries


def plain(rows, anchors, positives, negatives, window):
    out = []
    for a in anchors:
        label, vector = rows[a]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in rows.items() if i != a)
        for s, p, _ in [r for r in ranked if r[2] == label][:positives]:
            fit = [r for r in ranked if r[2] != label and -window[0] * s <= -100 * r[0] <= -window[1] * s]
            out += [(a, p, k, i, -s, -n) for k, (n, i, _) in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(8192, 4096), (64, 10)])
def test_negatives_equal_a_plain_scan(spark, monkeypatch, blocks):
    monkeypatch.setattr("paceline.llm.vectors.SHARD", blocks[0])
    monkeypatch.setattr("paceline.llm.vectors.BLOCK", blocks[1])
    rng = np.random.default_rng(2)
    # small components give many ties; half of all rows share a label, and one label has a single row
    rows = {i: (int(rng.integers(4)) if i % 2 else 9, rng.integers(-4, 6, 20).tolist()) for i in range(400)}
    rows[14] = (77, rows[14][1])
    rows[21] = (9, [0] * 20)
    rows[22] = (9, rows[35][1])
    odd = [(None, 1, [1]), (500, None, [1]), (501, 1, None), (502, 1, [1, None]), (3, *rows[3])]
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()] + odd, "n long, kind int, v array<long>").withColumn("id", F.lit("own"))
    got = hard_negatives.mine(table, F.col("n") % 7 == 0, 5, 10, (30, 90), "n", "v", "kind")
    assert sorted(map(tuple, got.collect())) == plain(rows, range(0, 400, 7), 5, 10, (30, 90))
    assert hard_negatives.mine(table.where("false"), F.lit(True), 5, 10, (30, 90), "n", "v", "kind").count() == 0


def test_the_scan_strikes_out_candidates_early():
    rng = np.random.default_rng(6)
    unit = rng.normal(size=(8000, 64))
    vectors = np.floor(256 * unit / np.linalg.norm(unit, axis=1, keepdims=True)).astype(np.int64)
    shard = hard_negatives.Columns.of(np.arange(8000), np.zeros(8000, int), vectors)
    shard.scan(vectors[0], np.arange(1, 8000), [(-(2**62), 2**62)], 5)
    assert shard.read < 0.8 * vectors.size


def test_rows_without_a_whole_vector_take_no_part(spark, sf001):
    table = queries.table(spark, sf001, "embeddings")
    broken = table.where("vec_id % 100 = 0").select((F.col("vec_id") + 10**6).alias("vec_id"), F.array(F.lit(float("nan")), F.lit(1.0)).alias("embedding"), "label")
    want = sorted(map(tuple, queries.mined_negatives(table).collect()))
    got = queries.mined_negatives(table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label").unionByName(broken))
    assert sorted(map(tuple, got.collect())) == want and want
