"""Near-duplicate documents by one-permutation MinHash and banded buckets.

A document's set of word shingles is hashed once. The top bits of a hash choose
its bin, and each bin keeps its lowest hash. An empty bin borrows the value of
the first filled one in an order of its own (optimal densification), so any two
documents agree in a bin with a chance equal to the similarity of their sets.
Runs of bins form bands, and documents that agree in a whole band share a bucket.

In a bucket only the links to one centre are tried, so n documents make n - 1
candidates. The centre is the document that shares the most buckets, which for
edited copies is the text they were made from. Every candidate is confirmed on
the full sets. A bucket whose documents then still belong to different
components is split by further bands into finer ones, each with a centre of its
own, so that documents which aren't similar to the first centre meet others.
The number of candidates stays in proportion to the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from paceline.llm.components import connected_components
from paceline.llm.stored import stored
from paceline.llm.words import hash_words, mix, text_bytes

#: Bands and bins of a band: of two sets with similarity 0.8, one pair in 70,000 shares no bucket.
BANDS = 28
BAND_BINS = 5
#: Documents, and bytes of text, that a task hashes at once.
_ROWS, _BYTES = 1000, 1 << 23
#: How many ways a bucket is split if its documents aren't all linked.
_SPLITS = 4

# White space ends words and A-Z count as a-z; all other bytes, zero included, are told apart.
_WORDS = np.arange(1, 257).astype(np.uint8)
_WORDS[65:91] += 32
_WORDS[list(b" \t\n\v\f\r")] = 0


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as rising 64-bit hashes, and the rows' len+1 offsets into them.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words, _, first = hash_words(*text_bytes(texts), _WORDS)
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    row = np.repeat(np.arange(len(counts)), shingles)
    at = np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles - first[:-1], shingles)
    hashes = np.zeros(len(row), np.uint64)
    for k in range(size):
        inside = np.flatnonzero(at + k < first[1:][row])
        hashes[inside] = mix(hashes[inside] + np.uint64(k + 1)) + words[at[inside] + k]
    hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


class BandHasher:
    """Bucket keys of shingle sets: one per band, from densified one-permutation signatures."""

    def __init__(self, bands: int = BANDS, band_bins: int = BAND_BINS) -> None:
        self.shape = (bands, band_bins)
        bins = bands * band_bins
        rng = np.random.default_rng(20)
        #: for each bin, the order in which it looks at all bins when it is empty
        self.order = rng.permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)
        self.place = np.argsort(self.order, axis=1)
        self.factors = rng.integers(1, 2**63, self.shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The value of every bin (columns) for every non-empty set (rows)."""
        bins = len(self.order)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        cell = row * bins + ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        # hashes rise within a set, and so do their bins: the first hash in a bin is its lowest
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        out = np.zeros((len(offsets) - 1, bins), np.uint64)
        full = np.zeros(out.shape, bool)
        out.flat[cell[first]], full.flat[cell[first]] = hashes[first], True
        rows, empty = np.nonzero(~full)
        for look in self.order.T[:16]:
            source = look[empty]
            found = full[rows, source]
            out[rows[found], empty[found]] = out[rows[found], source[found]]
            rows, empty = rows[~found], empty[~found]
        # sets with few filled bins: find the first of them in each empty bin's order directly
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        for lo, hi in zip(starts, [*starts[1:], len(rows)]):
            own, bins_left = rows[lo], empty[lo:hi]
            filled = np.flatnonzero(full[own])
            out[own, bins_left] = out[own, filled[self.place[bins_left][:, filled].argmin(axis=1)]]
        return out

    def keys(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The bucket key of every band (columns) for every non-empty set (rows)."""
        signature = self.signatures(hashes, offsets).reshape(-1, *self.shape)
        return mix((mix(signature) * self.factors).sum(axis=2, dtype=np.uint64)).view(np.int64)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of bounded size; a longer text is a range by itself."""
    _, ends = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = min(at + _ROWS, max(at + 1, int(np.searchsorted(ends, ends[at] + _BYTES, "right")) - 1))
        yield at, to
        at = to


def _set_key(hashes: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).view(np.int64))


def _hashed(documents: DataFrame, shingle_words: int, kind: str) -> DataFrame:
    """id, n_shingles, set_key (null for empty sets) and bucket keys of every row of (id, text)."""
    hasher = BandHasher()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in _slices(batch.column(1)):
                hashes, offsets = shingle_sets(batch.column(1).slice(at, to - at), shingle_words)
                sizes = np.diff(offsets)
                some = sizes > 0
                keys = hasher.keys(hashes, np.append(offsets[:-1][some], len(hashes)))
                sets = [_set_key(hashes[a:b]) if b > a else None for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
                bands = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(some * keys.shape[1])]).astype(np.int32), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), pa.array(sizes), pa.array(sets, pa.int64()), bands], ["id", "n_shingles", "set_key", "bands"])

    return documents.mapInArrow(rows, f"id {kind}, n_shingles long, set_key long, bands array<long>")


def _full_sets(documents: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """set_key and shingles (hashes as bytes) of the wanted sets, from the documents with the ids given for them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in _slices(batch.column(1)):
                hashes, offsets = shingle_sets(batch.column(1).slice(at, to - at), shingle_words)
                sets = [hashes[a:b] for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
                asked = batch.column(0).slice(at, to - at).to_pylist()
                # an id may come with other texts too
                kept = [(key, s.tobytes()) for key, s in zip(asked, sets, strict=True) if len(s) and _set_key(s) == key]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in kept], pa.int64()), pa.array([s for _, s in kept], pa.binary())], ["set_key", "shingles"])

    found = documents.join(wanted, "id").select("set_key", "text")
    return found.mapInArrow(rows, "set_key long, shingles binary").dropDuplicates(["set_key"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose intersection has at least `percent` per cent of the size of their union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("of_a")), "a")
    with_both = with_a.join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("of_b")), "b")
    return with_both.select("a", "b", "of_a", "of_b").mapInArrow(check, "a long, b long")


def _links(documents: DataFrame, classes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The component (node, root) of every set that is linked with another."""
    buckets = classes.select("set_key", "n_shingles", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(buckets.join(shared, "bucket"), "buckets")
    wanted = classes.join(members.select("set_key").distinct(), "set_key").select(F.col("first").alias("id"), "set_key")
    sets = stored(_full_sets(documents, wanted, shingle_words), "sets")
    popular = members.groupBy("set_key").agg(F.sum("size").alias("rank"))
    first = stored(_stars(members.join(popular, "set_key").withColumn("root", F.col("set_key")), percent), "candidates")
    links = stored(_similar(first, sets, percent), "links")
    roots = stored(connected_components(links), "roots")

    # two documents that share a bucket have been compared, as one of them was the centre
    labelled = members.where("size > 2").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    labelled = stored(labelled.withColumn("root", F.coalesce("root", "set_key")), "labelled")
    apart = labelled.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    open_ = labelled.join(apart.select("bucket"), "bucket", "left_semi").join(classes.select("set_key", "bands"), "set_key")
    further = [F.get("bands", F.pmod(F.col("bucket") + k * BANDS // _SPLITS, F.lit(BANDS)).cast("int")) for k in range(_SPLITS)]
    finer = open_.select("set_key", "n_shingles", "root", "bucket", F.explode(F.array(*further)).alias("band"))
    finer = finer.select("set_key", "n_shingles", "root", F.xxhash64("bucket", "band").alias("bucket")).withColumn("rank", F.xxhash64("bucket", "set_key"))
    second = stored(_stars(finer, percent).join(first, ["a", "b"], "left_anti"), "candidates")
    return connected_components(links.unionByName(_similar(second, sets, percent)))


def _stars(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each bucket's member of the highest rank and those of other components that may be similar by size."""
    top = members.groupBy("bucket").agg(F.max(F.struct("rank", "n_shingles", "set_key", "root")).alias("top"))
    centres = top.select("bucket", F.col("top.set_key").alias("centre"), F.col("top.n_shingles").alias("of_centre"), F.col("top.root").alias("centre_root"))
    near = 100 * F.least("n_shingles", "of_centre") >= percent * F.greatest("n_shingles", "of_centre")
    pairs = members.join(centres, "bucket").where(near & (F.col("root") != F.col("centre_root")))
    return pairs.select(F.least("set_key", "centre").alias("a"), F.greatest("set_key", "centre").alias("b")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of near copies: (id, n_shingles, component_id, kept), one row per input row.

    Documents are linked where the intersection of their sets of word shingles
    has at least `percent` per cent of the size of their union. component_id is
    the smallest id that links lead to, the document's own included, and kept
    marks the document with that id. Words end at ASCII white space and A-Z
    count as a-z; a text with fewer words than a shingle is one shingle.

    Null and empty texts and texts of white space have no shingles and are
    linked with nothing. Repeated rows stay and are all kept or all not. A null
    id is passed over when the smallest is sought; its row has kept false. Sets
    are told apart by 64-bit hashes. Other columns are ignored.
    """
    kind = dict(documents.dtypes)[id_column]
    documents = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = stored(_hashed(documents, shingle_words, kind), "hashed")
    classes = rows.where("set_key is not null and id is not null").groupBy("set_key").agg(F.min("id").alias("first"), F.max("n_shingles").alias("n_shingles"), F.max("bands").alias("bands"))
    classes = stored(classes, "classes")
    roots = _links(documents, classes, shingle_words, percent)
    rooted = classes.select("set_key", "first").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    rooted = stored(rooted.withColumn("root", F.coalesce("root", "set_key")), "rooted")
    lowest = stored(rooted.groupBy("root").agg(F.min("first").alias("lowest")), "components")
    groups = stored(rooted.join(lowest, "root").select("set_key", "lowest"), "groups")
    component = F.coalesce("lowest", "id")
    found = rows.select("id", "n_shingles", "set_key").join(groups, "set_key", "left")
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
