"""Near copies by MinHash against all pairs of full sets."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paceline.llm import minhash_dedup, queries


def plain_sets(texts, size):
    out = []
    for text in texts:
        words = (text or "").encode().lower().split()
        out.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    return out


def plain_components(ids, sets, percent):
    """The smallest id reachable from each document over pairs of similar sets."""
    root = dict(zip(ids, ids))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    at = {}
    for i, s in zip(ids, sets, strict=True):
        for shingle in s:
            at.setdefault(shingle, []).append(i)
    by_id = dict(zip(ids, sets))
    for i, s in by_id.items():
        for j in {j for shingle in s for j in at[shingle] if j > i}:
            both = len(s & by_id[j])
            if 100 * both >= percent * (len(s) + len(by_id[j]) - both):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in ids}


def edited(rng, words, edits):
    words = list(words)
    for at in rng.choice(len(words), edits, replace=False):
        words[at] = f"new{rng.integers(10**9)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    """Copies edited from one text are often similar to it but not to each other."""
    rng = np.random.default_rng(4)
    texts = [None, "", " \t\n", "one", "ONE ", "one two", "One two", "one two three", "a\x00b c", "a b c", "日本語 text", "x " * 30_000]
    for length, edits, copies in ((12, 1, 9), (40, 2, 30), (100, 5, 60), (300, 15, 40), (300, 17, 40)):
        original = [f"w{length}x{rng.integers(10**6)}" for _ in range(length)]
        texts += [edited(rng, original, int(rng.integers(edits + 1))) for _ in range(copies)]
    texts += ["shared words here " + " ".join(f"u{rng.integers(10**6)}" for _ in range(4)) for _ in range(50)]
    ids = rng.permutation(len(texts)).tolist()
    rows = [(i, t, "own") for i, t in zip(ids, texts, strict=True)]
    got = minhash_dedup.near_duplicates(spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, root string"), 2).collect()
    sets = plain_sets(texts, 2)
    want = plain_components(ids, sets, 80)
    assert len(got) == len(texts) + 1
    assert {r["doc_id"]: r["n_shingles"] for r in got} == dict(zip(ids, map(len, sets)))
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_groups_of_a_corpus(spark, sf001):
    documents = queries.table(spark, sf001, "documents").select("doc_id", "text").toPandas()
    want = plain_components(documents["doc_id"].tolist(), plain_sets(documents["text"], 2), 80)
    assert {r["doc_id"]: r["component_id"] for r in queries.similar_documents(spark, sf001).collect()} == want


def test_repeated_and_null_ids_and_empty_tables(spark):
    rows = [(None, "a b c"), (5, "a b c"), (5, "other text"), (7, "other text"), (3, None), (None, None)]
    got = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 2, 5, False), (5, 2, 5, True), (5, 1, 5, True), (7, 1, 5, False), (3, 0, 3, True), (None, 0, None, False)], key=str)
    assert minhash_dedup.near_duplicates(got.select("doc_id", F.lit("").alias("text")).where("false"), 2).count() == 0


@pytest.mark.parametrize(("size", "common"), [(5, 4), (50, 45), (2000, 1900)])
def test_bins_agree_as_often_as_sets_are_similar(size, common):
    hasher, rng = minhash_dedup.BandHasher(), np.random.default_rng(1)
    share = []
    for _ in range(300):
        values = rng.integers(0, 2**63, 2 * size - common, dtype=np.uint64) * np.uint64(2)
        both = [np.sort(values[:size]), np.sort(values[size - common :])]
        signature = hasher.signatures(np.concatenate(both), np.array([0, size, 2 * size]))
        share.append((signature[0] == signature[1]).mean())
    assert np.mean(share) == pytest.approx(common / (2 * size - common), abs=0.02)


def test_shingles_are_sets_of_word_runs():
    texts = ["a b a b a", "A  b\nc", "b c", "one", "", None]
    hashes, offsets = minhash_dedup.shingle_sets(pa.array(texts), 2)
    sets = [set(hashes[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
    assert list(map(len, sets)) == [2, 2, 1, 1, 0, 0]
    assert len(sets[0] & sets[1]) == 1 and sets[2] < sets[1]
