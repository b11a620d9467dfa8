"""Language identification by unigrams over all segmentations of a text.

A language is a probability for each piece of a fixed public vocabulary. The
probability of a word is the sum over every way to write it as pieces, which a
forward pass over its bytes computes; a text is the product of its words. Any
word may be a quotation from another language, so a passage in one doesn't outweigh
the text around it.
Piece probabilities are fitted by expectation-maximisation on word counts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from paceline.llm.samples import even_sample
from paceline.llm.words import LETTERS, hash_words, mix, power_tables, text_bytes, word_ends

#: Words are summed over together by length in bytes: up to so many, how many at a time, and with which numbers.
_BATCHES = ((24, 40_000, np.float64), (96, 4_000, np.longdouble), (1500, 200, np.longdouble))
#: Bytes of a still longer word that are looked at at once.
_STRETCH = 1 << 16
#: The chance that a word is quoted from any of the languages.
_QUOTED = 0.05


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: the rising hashes of its pieces, and the length of the longest in bytes."""

    hashes: np.ndarray
    longest: int

    def find(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashed spans are pieces, and which pieces they are."""
        hit = np.flatnonzero(self._likely[spans >> np.uint64(44)])
        piece = np.minimum(np.searchsorted(self.hashes, spans[hit]), len(self.hashes) - 1)
        true = self.hashes[piece] == spans[hit]
        return hit[true], piece[true]

    @cached_property
    def _likely(self) -> np.ndarray:
        out = np.zeros(1 << 20, bool)
        out[self.hashes >> np.uint64(44)] = True
        return out


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the probability of each piece (rows, as in `pieces`) in each of them (columns)."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray


def vocabulary(rank_file: str) -> Pieces:
    """The pieces of a rank file (lines of a base64 piece and its rank) that can occur in a word.

    Pieces are matched in lower case. A leading space marks a word's start; those
    with other characters that aren't in words are of no use.
    """
    with open(rank_file, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]).lower() for line in lines if line.strip()}
    separators = bytes(np.flatnonzero(LETTERS == 0).tolist())
    return _hashed(sorted(p for p in pieces if p and p.removeprefix(b" ").translate(None, separators) == p.removeprefix(b" ")))


def _hashed(pieces: list[bytes]) -> Pieces:
    data = np.frombuffer(b"".join(pieces), np.uint8)
    starts = np.cumsum([0, *map(len, pieces)])
    return Pieces(np.unique(_spans(_running_hash(data), starts[:-1], starts[1:])), max(map(len, pieces)))


def _running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which `_spans` gets the hash of any byte range."""
    up, _ = power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return total


def _spans(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end)."""
    _, down = power_tables(len(total))
    return mix((total[ends] - total[starts]) * down[starts])


def _batches(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, type]]:
    """Words of similar length, and the kind of number that their chances need; those over the last bound are left out."""
    least = -1
    for most, count, kind in _BATCHES:
        words = np.flatnonzero((lengths > least) & (lengths <= most))
        yield from ((words[at : at + count], kind) for at in range(0, len(words), count))
        least = most


def _long_word(pieces: Pieces, word: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The logarithm of a word's chance in each language, position by position."""
    text = np.concatenate([[32], word]).astype(np.uint8)
    # chances of the last prefixes, the newest at the end; what lies before the word has none
    prefixes = np.full((pieces.longest, logs.shape[1]), -np.inf)
    prefixes[-1] = 0
    for at in range(0, len(text), _STRETCH):
        first = max(0, at - pieces.longest)
        part = text[first : at + _STRETCH]
        total, ends, lengths, found = _running_hash(part), [], [], []
        for length in range(1, min(pieces.longest, len(part)) + 1):
            starts = np.arange(max(0, at - first - length + 1), len(part) - length + 1)
            hit, piece = pieces.find(_spans(total, starts, starts + length))
            ends.append(starts[hit] + length - (at - first))
            lengths.append(np.full(len(hit), length))
            found.append(piece)
        end, length, piece = (np.concatenate(x) for x in (ends, lengths, found))
        order = np.argsort(end, kind="stable")
        # row longest - 1 + n holds the prefix that ends n bytes into this stretch
        known = np.concatenate([prefixes, np.full((len(part) - (at - first), logs.shape[1]), -np.inf)])
        start, steps = (pieces.longest - 1 + end - length)[order], logs[piece[order]]
        bounds = np.searchsorted(end[order], np.arange(1, len(known) - pieces.longest + 2)).tolist()
        for n, (lo, hi) in enumerate(zip(bounds, bounds[1:]), pieces.longest):
            if hi > lo:
                known[n] = np.logaddexp.reduce(known[start[lo:hi]] + steps[lo:hi], axis=0)
        prefixes = known[-pieces.longest :]
    return prefixes[-1]


def word_logs(model: LanguageModel, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The logarithm of each whole word's chance (rows) in each language (columns), over all its segmentations."""
    out = np.zeros((len(starts), len(model.languages)))
    for words, kind in _batches(lengths):
        lattice = _Lattice(model.pieces, data, starts[words], lengths[words])
        out[words] = np.log(np.maximum(lattice.words(lattice.forward(model.chances.astype(kind))), np.finfo(kind).tiny))
    for word in np.flatnonzero(lengths > _BATCHES[-1][0]):
        out[word] = _long_word(model.pieces, data[starts[word] : starts[word] + lengths[word]], np.log(np.maximum(model.chances, 1e-300)))
    return out


class _Lattice:
    """Every piece that fits somewhere in the given words, grouped by its start and end in the word."""

    def __init__(self, pieces: Pieces, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """A space is put before each word, so positions run from 0 to length + 1."""
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order] + 1
        begin = np.concatenate([[0], np.cumsum(self.lengths)])
        at = np.arange(begin[-1]) - np.repeat(begin[:-1], self.lengths)
        source = np.repeat(starts[self.order], self.lengths) + at - 1
        spaced = np.where(at == 0, 32, data[np.maximum(source, 0)]).astype(np.uint8)
        total = _running_hash(spaced)
        self.edges = []
        for end in range(1, int(self.lengths.max(initial=0)) + 1):
            rows = begin[:-1][: np.searchsorted(-self.lengths, -end, "right")]
            for start in range(max(0, end - pieces.longest), end):
                self.edges.append((start, end, *pieces.find(_spans(total, rows + start, rows + end))))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """The chance of each prefix of each word: (positions, words, languages)."""
        out = np.zeros((int(self.lengths.max(initial=0)) + 1, len(self.lengths), chances.shape[1]), chances.dtype)
        out[0] = 1
        for start, end, word, piece in self.edges:
            out[end, word] += out[start, word] * chances[piece]
        return out

    def words(self, forward: np.ndarray) -> np.ndarray:
        """The chance of each whole word, in the order given at first."""
        out = np.empty(forward.shape[1:], forward.dtype)
        out[self.order] = forward[self.lengths, np.arange(len(self.lengths))]
        return out

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, summed over all segmentations by their chance."""
        forward = self.forward(chances)
        whole = forward[self.lengths, np.arange(len(self.lengths))]
        backward = np.zeros_like(forward)
        backward[self.lengths, np.arange(len(self.lengths))] = counts[self.order] / np.maximum(whole, np.finfo(whole.dtype).tiny)
        used = np.zeros_like(chances)
        for start, end, word, piece in reversed(self.edges):
            step = backward[end, word] * chances[piece]
            backward[start, word] += step
            np.add.at(used, piece, forward[start, word] * step)
        return used


def train(pieces: Pieces, words: pa.Table, rounds: int = 4, smoothing: float = 0.05) -> LanguageModel:
    """Fit piece probabilities to word counts per language (columns word, lang, count).

    A run of over 1,500 bytes without a separator is learned from in parts.
    """
    languages = sorted(set(words["lang"].to_pylist()))
    count = len(pieces.hashes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((count, 0)))
    distinct = words["word"].combine_chunks().dictionary_encode()
    data, offsets = text_bytes(distinct.dictionary)
    counts = np.zeros((len(offsets) - 1, len(languages)))
    column = np.searchsorted(languages, words["lang"].to_pylist())
    np.add.at(counts, (distinct.indices.to_numpy(), column), words["count"].to_numpy())
    longest = _BATCHES[-1][0]
    parts = np.maximum(1, -(-np.diff(offsets) // longest))
    word = np.repeat(np.arange(len(parts)), parts)
    starts = offsets[word] + (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)) * longest
    lengths = np.minimum(offsets[word + 1] - starts, longest)
    chances = np.full((count, len(languages)), 1 / count)
    lattices = [(_Lattice(pieces, data, starts[c], lengths[c]), counts[word[c]], kind) for c, kind in _batches(lengths)]
    for _ in range(rounds):
        used = sum(lattice.expected(chances.astype(kind), n).astype(float) for lattice, n, kind in lattices) + smoothing
        chances = used / used.sum(axis=0)
    return LanguageModel(languages, pieces, chances)


def language_of(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language's index and its probability, for each text."""
    data, offsets = text_bytes(texts)
    hashes, starts, first = hash_words(data, offsets, LETTERS)
    folded = LETTERS[data]
    _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    begin = starts[sample]
    logs = word_logs(model, folded, begin, word_ends(folded, offsets)[sample] - begin)
    chance = np.exp(logs - logs.max(axis=1, keepdims=True))
    logs = np.log((1 - _QUOTED) * chance + _QUOTED * chance.mean(axis=1, keepdims=True))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    total = np.column_stack([np.bincount(owner, column[which], minlength=len(first) - 1) for column in logs.T])
    chance = np.exp(total - total.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    best = chance.argmax(axis=1)
    return best, chance[np.arange(len(best)), best]


def count_words(documents: DataFrame, may_learn: Column, per_language: int) -> pa.Table:
    """Word counts per language of a bounded sample of documents: (word, lang, count).

    About `per_language` documents of each language are taken by the hash of
    their id, whole, with all their words.
    """
    known = documents.select("doc_id", "text", "lang").where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = even_sample(known, "lang", per_language, "language")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = chosen.select("lang", F.explode(F.split(F.translate("text", upper, lower), r"[\x00-\x60\x7B-\x7F]+")).alias("word"))
    counts = words.where("word != ''").groupBy("lang", "word").count().withColumnRenamed("count", "n")
    return counts.select("word", "lang", F.col("n").alias("count")).orderBy("word", "lang").toArrow()


def with_language(documents: DataFrame, model: LanguageModel, text_column: str = "text", column: str = "language") -> DataFrame:
    """Add the language of every whole text as a struct (name, score); rows and other columns stay as they are.

    A null text, or one without a letter, is `und` with score 0, as is every
    text if the model knows no language. Otherwise the score is the
    probability of the language, all being equally likely beforehand; ties go
    to the first by name. Repeated rows are scored alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("name string, score double")
    def identify(texts: pa.Array, letter: pa.Array) -> pa.Array:
        names = np.array([*shared.value.languages, "und"], object)
        best, scores = np.full(len(texts), -1), np.zeros(len(texts))
        for at in range(0, len(texts) if shared.value.languages else 0, 1000):
            best[at : at + 1000], scores[at : at + 1000] = language_of(shared.value, texts.slice(at, 1000))
        known = letter.to_numpy(zero_copy_only=False).astype(bool) & (best >= 0)
        return pa.StructArray.from_arrays([pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, scores, 0.0))], ["name", "score"])

    letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    return documents.withColumn(column, identify(text_column, letter))
