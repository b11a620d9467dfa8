"""Near-duplicate documents by SimHash fingerprints and meeting Hamming balls.

Two fingerprints within `max_distance` bits of each other can both be turned
into one value by flipping at most half of those bits in each. Every
fingerprint therefore emits all values in its ball of half the radius, and
fingerprints that emit the same value are linked.

For an odd distance 2k + 1, one side must flip k + 1 bits. The two
fingerprints then differ in parity, so only those of odd parity do; and as at
least k + 1 of the differing bits lie in one half of the word, they flip those
within a half only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from paceline.llm.components import connected_components
from paceline.llm.stored import stored

_BITS = 64
#: Variants that one task holds while it looks for equal ones.
_GROUP = 3_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words end at ASCII white space and A-Z count as a-z. A text with fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans), np.uint64)
    ones = np.zeros(_BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _flips(max_distance: int) -> tuple[np.ndarray, int]:
    """Masks of the bits to flip, and how many of them every fingerprint uses.

    The rest, for odd distances, are for fingerprints of odd parity.
    """
    def masks(bits: range, size: int) -> list[int]:
        return [sum(1 << b for b in chosen) for chosen in combinations(bits, size)]

    near = [m for size in range(max_distance // 2 + 1) for m in masks(range(_BITS), size)]
    far = []
    if max_distance % 2:
        size, half = max_distance // 2 + 1, _BITS // 2
        far = masks(range(half), size) + masks(range(half, _BITS), size)
    return np.array(near + far, np.uint64), len(near)


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `max_distance` bits of each other.

    `fingerprints` has one column of distinct longs. Among fingerprints that
    share a value, all are linked to one that reached it by at most half of
    the distance, so a group of n near copies gives a number of links in
    proportion to n; the distance of each link is checked.
    """
    (column,) = fingerprints.columns
    flips, near = _flips(max_distance)
    groups = fingerprints.count() * (near + len(flips)) // 2 // _GROUP + 1

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            odd = np.bitwise_count(values) % 2 == 1
            for part, used in ((values[~odd], near), (values[odd], len(flips))):
                for at in range(0, len(part), 1000):
                    variants = (part[at : at + 1000, None] ^ flips[:used]).ravel()
                    which = np.tile(np.arange(used, dtype=np.uint16), len(variants) // used)
                    group = (((variants * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(groups)).astype(np.int32)
                    order = np.argsort(group, kind="stable")
                    group, variants, which = group[order], variants[order], which[order]
                    cuts = np.flatnonzero(np.diff(group, prepend=-1))
                    bounds = [*cuts.tolist(), len(group)]
                    packed = [
                        (variants[a:b].tobytes(), which[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group[cuts]), pa.array([v for v, _ in packed], pa.binary()), pa.array([w for _, w in packed], pa.binary())],
                        ["group", "variants", "flips"],
                    )

    def meet(table: pa.Table) -> pa.Table:
        variants = np.frombuffer(b"".join(table["variants"].to_pylist()), np.uint64)
        which = np.frombuffer(b"".join(table["flips"].to_pylist()), np.uint16)
        order = np.argsort(variants)
        variants, which = variants[order], which[order]
        same = np.concatenate([[False], variants[1:] == variants[:-1]])
        shared = same | np.append(same[1:], False)
        variants, which, same = variants[shared], which[shared], same[shared]
        if not len(variants):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        members = variants ^ flips[which]
        run = np.cumsum(~same) - 1
        last = np.uint64(2**64 - 1)
        starts = np.flatnonzero(~same)
        centre = np.minimum.reduceat(np.where(which < near, members, last), starts)[run]
        met = np.minimum.reduceat(np.where(which < near, 0, 1), starts)[run] == 0
        links = np.unique(np.column_stack([members, centre])[met & (members != centre)], axis=0)
        return pa.table({"a": links[:, 0].view(np.int64), "b": links[:, 1].view(np.int64)}) if len(links) else pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})

    variants = fingerprints.mapInArrow(emit, "group int, variants binary, flips binary")
    links = variants.groupBy("group").applyInArrow(meet, "a long, b long").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(documents: DataFrame, shingle_words: int, max_distance: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of near copies: (id, fingerprint, component_id), one row per input row.

    Documents whose fingerprints differ in at most `max_distance` bits are
    linked; component_id is the smallest id that links lead to, the document's
    own included. The fingerprint is given as 16 hexadecimal digits. Null and
    empty texts and texts of white space have fingerprint 0 and are linked
    like others. Repeated rows stay; other columns are ignored.
    """
    kind = dict(documents.dtypes)[id_column]

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "print"])

    rows = documents.select(id_column, text_column).mapInArrow(prints, f"id {kind}, print long")
    rows = stored(rows, "fingerprints")
    first = stored(rows.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(first.select("print"), max_distance))
    rooted = first.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    rooted = stored(rooted, "rooted")
    lowest = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    groups = stored(rooted.join(lowest, "root").select("print", "component_id"), "groups")
    return rows.join(groups, "print").select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
