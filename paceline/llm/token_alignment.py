"""Aligning the tokens of two tokenizers, by the places where both end one.

A byte-level tokenizer (A) reads a space and the text; a SentencePiece model (B)
reads the text and puts that space before it itself. Offsets at which tokens of
both end cut a text into groups: the tokens of A and of B in a group cover the
same bytes. The last token of A and the last of B in a group are linked.

Both libraries tell which characters a token covers. Where every character is
one byte, these spans are the cuts. Tokens that hold a part of a character share
its span, so in other words the tokens' own bytes refine the cuts.

No token of either vocabulary goes on past a single space between two words.
A text is therefore aligned word by word, and each distinct word only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from paceline.llm.tokens import byte_signs

#: A space between two words; other white space stays within a part.
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
#: Distinct words that a task remembers, and characters of the longest one.
_REMEMBERED, _LONGEST = 350_000, 40
#: Characters of words that are tokenized at once, and of texts that are aligned at once.
_SLICE, _TEXTS = 1 << 16, 1 << 20

#: Tokens of A and of B in a part of a text, its groups as text (in a part, a semicolon ends each), and the linked pairs as bytes.
Aligned = tuple[int, int, str, bytes]


def _parts(text: str) -> list[str]:
    """The text cut at each space between two words."""
    parts = text.split(" ")
    # without white space beside a space, every space is such a cut
    plain = "" not in parts and sum(map(len, map(str.strip, parts))) + len(parts) - 1 == len(text)
    return parts if plain else _BETWEEN.split(text)


def _joined(table: pa.Array, rows: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The chosen values of a text or binary column as one, and where each of them ends."""
    taken = table.take(pa.array(rows))
    ends = np.frombuffer(taken.buffers()[1], np.int32)[1 : len(rows) + 1]
    return taken.buffers()[2].to_pybytes()[: ends[-1] if len(ends) else 0], ends


class Aligner:
    """Aligns texts by the vocabulary files of both tokenizers."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        signs = {ord(s): b for b, s in enumerate(byte_signs())}
        named = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        self.a_bytes = pa.array([bytes(signs[ord(c)] for c in t) if all(ord(c) in signs for c in t) else t.encode() for t in named], pa.binary())
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("a piece goes on past a space")
        self.b_bytes = pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.binary())
        #: every id as text within a group and at the end of its side: first those of A, then those of B
        self.written = pa.array([f"{i}{mark}" for ids, marks in ((named, ",|"), (pieces, ",;")) for mark in marks for i in range(len(ids))])
        self.sizes = len(named), len(pieces)
        #: links are numbers a * factor + b
        self.factor = len(pieces)
        self.kind = np.min_scalar_type(len(named) * self.factor)
        self.known: dict[str, Aligned | None] = {}

    def _words(self, words: list[str]) -> list[Aligned | None]:
        """Align words, given to the tokenizers as one text; None for a word that one of them changes."""
        text = " ".join(words)
        a = self.a.encode(f" {text}", add_special_tokens=False)
        b = self.b.encode(text, return_type="offset_mapping") if text.isascii() else {"ids": self.b.encode(text)}
        a_ids, b_ids = np.array(a.ids), np.array(b["ids"])
        (a_bytes, a_ends), (b_bytes, b_ends) = _joined(self.a_bytes, a_ids), _joined(self.b_bytes, b_ids)
        whole = b" " + text.encode()
        if a_bytes != whole or b_bytes != whole:
            return [None] if len(words) == 1 else [x for w in words for x in self._words([w])]
        if text.isascii():
            a_ends, b_ends = np.array([end for _, end in a.offsets]), np.array([end for _, end in b["offsets"]]) + 1
            sizes = map(len, words)
        else:
            sizes = (len(w.encode()) for w in words)
        _, last_a, last_b = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        links = (a_ids[last_a] * self.factor + b_ids[last_b]).astype(self.kind)
        # both tokenizers end a token with every word, so each word has whole groups
        groups_to = np.searchsorted(a_ends[last_a], np.cumsum([n + 1 for n in sizes]), "right")
        a_to, b_to = last_a + 1, last_b + 1
        # a group's tokens of A are written before its tokens of B
        order = np.empty(len(a_ids) + len(b_ids), np.int64)
        in_a, in_b = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
        size_a, size_b = self.sizes
        a_ids[last_a] += size_a
        b_ids[last_b] += size_b
        order[np.arange(len(a_ids)) + np.repeat(b_to - in_b, in_a)] = a_ids
        order[np.arange(len(b_ids)) + np.repeat(a_to, in_b)] = b_ids + 2 * size_a
        written, ends = _joined(self.written, order)
        written = written.decode()
        columns = [np.diff(c[groups_to - 1], prepend=0).tolist() for c in (a_to, b_to)]
        text_to = ends[(a_to + b_to)[groups_to - 1] - 1].tolist()
        linked, width = links.tobytes(), self.kind.itemsize
        link_to = (groups_to * width).tolist()
        texts = [written[at:to] for at, to in zip([0, *text_to], text_to)]
        return list(zip(*columns, texts, [linked[at:to] for at, to in zip([0, *link_to], link_to)], strict=True))

    def _learn(self, words: list[str]) -> dict[str, Aligned | None]:
        """Align distinct words, in slices of bounded size."""
        found = {}
        # white space at a word's end would run together with the space between words
        alone, ascii_, other = [], [], []
        for w in words:
            (alone if w != w.strip() else ascii_ if w.isascii() else other).append(w)
        found |= {w: self._words([w])[0] for w in alone}
        for group in (ascii_, other):
            slices = np.cumsum([len(w) + 1 for w in group]) // _SLICE
            cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(group)]
            for at, to in zip(cuts, cuts[1:]):
                if to > at:
                    found |= zip(group[at:to], self._words(group[at:to]), strict=True)
        return found

    def align(self, texts: list[str | None]) -> list[Aligned]:
        """Null and empty texts, and those that a tokenizer doesn't give back byte by byte, have no tokens."""
        split = [_parts(t) if t else [] for t in texts]
        words = {p for parts in split for p in parts}
        if len(self.known) + len(words) > _REMEMBERED:
            # what occurs again is worth keeping
            self.known = {p: self.known[p] for p in words if p in self.known}
        found = self._learn(list(words.difference(self.known)))
        self.known |= found
        out = []
        for parts in split:
            aligned = list(map(self.known.__getitem__, parts))
            if not aligned or not all(aligned):
                out.append((0, 0, "", b""))
            else:
                n_a, n_b, groups, links = zip(*aligned)
                out.append((sum(n_a), sum(n_b), "".join(groups)[:-1], b"".join(links)))
        for word in found:
            if len(word) > _LONGEST:
                del self.known[word]
        return out


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of bounded size; a longer text is a range by itself."""
    sizes, at = np.cumsum([len(t) if t else 0 for t in texts.to_pylist()]), 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + _TEXTS, "right")))
        yield at, to
        at = to


def align_tokens(documents: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Both tokenizers' tokens of every text, aligned: (id, n_a, n_b, groups, links), one row per input row.

    `groups` reads a1,a2|b1;a3|b2,b3 with the ids of A and B in order. `links`
    holds the linked pairs for `count_links`. A text that is null or empty, or
    that one of the tokenizers changes, has no tokens: zeros and empty values.
    Repeated rows and null ids stay; other columns are ignored.
    """
    kind = dict(documents.dtypes)[id_column]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_file, piece_file)
        for batch in batches:
            for at, to in _slices(batch.column(1)):
                part = batch.slice(at, to - at)
                found = aligner.align(part.column(1).to_pylist())
                kinds = pa.int64(), pa.int64(), pa.string(), pa.binary()
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], [id_column, "n_a", "n_b", "groups", "links"])

    return documents.select(id_column, text_column).mapInArrow(rows, f"`{id_column}` {kind}, n_a long, n_b long, groups string, links binary")


def count_links(aligned: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How often each pair of ids is linked in the whole corpus: (a, b, count).

    Of two linked tokens, one's bytes end with the other's. So there can't be
    more pairs than bytes in both vocabularies, however large the corpus is.
    """
    aligner = Aligner(byte_file, piece_file)
    factor, kind = aligner.factor, aligner.kind

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, counts = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "count"])

    counted = aligned.select("links").mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    return counted.select(F.expr(f"pair div {factor}").alias("a"), (F.col("pair") % factor).alias("b"), "count")


def with_link_scores(aligned: DataFrame, counts: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Add n_groups, n_links, n_best (links whose pair is the most frequent one of its B id, ties included) and count_sum."""
    aligner = Aligner(byte_file, piece_file)
    kind = aligner.kind
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = counts.join(highest, "b").select((F.col("a") * aligner.factor + F.col("b")).alias("pair"), "count", (F.col("count") == F.col("highest")).alias("best"))
    # bounded by the vocabularies, see count_links
    known = pairs.toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast([known["pair"].to_numpy(), known["count"].to_numpy(), known["best"].to_numpy().astype(np.int64)])

    @F.arrow_udf("n_groups long, n_links long, n_best long, count_sum long")
    def score(links: pa.Array) -> pa.Array:
        pair, count, best = shared.value
        values = links.to_pylist()
        sizes = np.array([len(v) // kind.itemsize for v in values], np.int64)
        at = np.searchsorted(pair, np.frombuffer(b"".join(values), kind))
        ends = np.append(0, np.cumsum(sizes))
        sums = [np.diff(np.append(0, np.cumsum(column[at]))[ends]) for column in (best, count)]
        return pa.StructArray.from_arrays([pa.array(c) for c in (sizes, sizes, *sums)], ["n_groups", "n_links", "n_best", "count_sum"])

    return aligned.withColumn("_scores", score("links")).select(*aligned.columns, "_scores.*")
