"""Toxic texts by a small convolutional network over hashed words.

Each word has the sum of three hashed embeddings: of the whole word and of its
first four and six bytes, so that inflected forms of a stem look alike. Filters over one, two and three words are max-pooled
over the whole text, and a linear layer turns the pooled values into a log-odds.
The text's own function words tell its likely language, whose decision
threshold, calibrated on training texts that the weights did not see, is
subtracted: a score of 0.5 is the threshold in every language.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from paceline.llm.words import ALNUM, hash_prefixes, hash_word, hash_words, text_bytes

#: Function words that tell the languages whose thresholds are calibrated apart.
FUNCTION_WORDS = {
    "de": "der die und das nicht ist ein eine den mit von für auf dem des im sich auch zu",
    "en": "the and of to is that it was for are with be this from by have not at",
    "es": "el los las del y que una por con para es como más pero sus al se lo",
    "fr": "les des et est une dans pour que qui sur pas au avec ce il sont du le",
    "it": "il di che è della per una sono con non gli anche del alla nel",
    "pt": "o os da do em não uma para com mais dos como mas foi ao das",
}
WIDTHS = (1, 2, 3)
_FILTERS = 8
_SIZE = 8
_BUCKETS = 1 << 17
_PREFIXES = (4, 6)
#: Each embedding table begins with a zero row, for pads.
_PADS = np.arange(1 + len(_PREFIXES)) * (_BUCKETS + 1)
_BLOCK = 1 << 17


@dataclass(frozen=True)
class ToxicityNet:
    """Trained weights; thresholds has one entry per language and a last one for the rest."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    thresholds: np.ndarray


def _language_table() -> tuple[np.ndarray, np.ndarray]:
    words = [(hash_word(w), k) for k, text in enumerate(FUNCTION_WORDS.values()) for w in text.split()]
    words.sort()
    return np.array([w for w, _ in words], np.uint64), np.array([k for _, k in words])


def _languages(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The language whose function words are most frequent in each text; the last index if none occurs."""
    known, language = _language_table()
    lo, hi = np.searchsorted(known, hashes, "left"), np.searchsorted(known, hashes, "right")
    hit = np.flatnonzero(hi > lo)
    owner = np.searchsorted(first, hit, "right") - 1
    kinds, documents = len(FUNCTION_WORDS), len(first) - 1
    votes = np.zeros((documents, kinds + 1))
    for extra in range(int((hi - lo).max(initial=0))):
        more = hit[(hi - lo)[hit] > extra]
        at = owner[(hi - lo)[hit] > extra]
        votes[:, :kinds] += np.bincount(at * kinds + language[lo[more] + extra], minlength=documents * kinds).reshape(documents, kinds)
    votes[:, kinds] = 0.5
    return votes.argmax(axis=1)


@dataclass(frozen=True)
class _Words:
    """Hashed words of a batch: embedding rows of each position, with a pad before and two after every text."""

    rows: np.ndarray
    start: np.ndarray
    language: np.ndarray

    @property
    def last(self) -> np.ndarray:
        """The position after each text's last word."""
        return np.append(self.start[1:], self.rows.shape[1]) - 2


def _hashed(texts: pa.Array) -> _Words:
    data, offsets = text_bytes(texts)
    hashes, at, first = hash_words(data, offsets, ALNUM)
    documents = len(first) - 1
    place = np.arange(len(hashes)) + 3 * np.repeat(np.arange(documents), np.diff(first)) + 1
    rows = np.repeat(_PADS[:, None], len(hashes) + 3 * documents, axis=1)
    for k, h in enumerate([hashes, *(hash_prefixes(data, offsets, ALNUM, at, size) for size in _PREFIXES)]):
        rows[k, place] = (h & np.uint64(_BUCKETS - 1)).astype(np.int64) + 1 + _PADS[k]
    return _Words(rows, first[:-1] + 3 * np.arange(documents), _languages(hashes, first))


def _convolved(net: ToxicityNet, x: np.ndarray) -> np.ndarray:
    """All filters at every position whose widest window fits: (positions, widths * filters)."""
    n = len(x) - max(WIDTHS) + 1
    parts = x @ net.filters
    out = np.empty((n, len(WIDTHS) * _FILTERS), np.float32)
    column = 0
    for k, width in enumerate(WIDTHS):
        into = out[:, k * _FILTERS : (k + 1) * _FILTERS]
        into[:] = parts[:n, column : column + _FILTERS]
        for j in range(1, width):
            column += _FILTERS
            into += parts[j : n + j, column : column + _FILTERS]
        column += _FILTERS
    return out


def _pooled(net: ToxicityNet, words: _Words) -> np.ndarray:
    """Each text's largest value of every filter, in blocks of positions, however long a text is."""
    start, last = words.start, words.last
    pooled = np.full((len(start), len(WIDTHS) * _FILTERS), -np.inf, np.float32)
    for lo in range(0, words.rows.shape[1] - 2, _BLOCK):
        hi = min(lo + _BLOCK, words.rows.shape[1] - 2)
        values = _convolved(net, _embedded(net.vectors, words.rows[:, lo : hi + 2]))
        texts = np.arange(np.searchsorted(last, lo, "right"), np.searchsorted(start, hi))
        cuts = np.column_stack([np.maximum(start[texts], lo), np.minimum(last[texts], hi)]).ravel() - lo
        if len(cuts) and cuts[-1] == len(values):
            cuts = cuts[:-1]
        if len(cuts):
            pooled[texts] = np.maximum(pooled[texts], np.maximum.reduceat(values, cuts)[::2])
    return pooled


def _embedded(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    x = vectors[rows[0]]
    for more in rows[1:]:
        x += vectors[more]
    return x


def _log_odds(net: ToxicityNet, words: _Words) -> np.ndarray:
    if not len(words.start):
        return np.zeros(0)
    hidden = np.maximum(_pooled(net, words) + net.bias, 0)
    return (hidden @ net.output[:-1] + net.output[-1]).astype(np.float64)


def _threshold(odds: np.ndarray, toxic: np.ndarray) -> float:
    """The log-odds at which fewest texts fall on the wrong side, both labels weighing alike; the middle of ties."""
    order = np.argsort(odds)
    odds, toxic = odds[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(toxic)]) / max(toxic.sum(), 1)
    false = 1 - np.concatenate([[0], np.cumsum(~toxic)]) / max((~toxic).sum(), 1)
    edges = np.concatenate([[odds[0] - 1], odds, [odds[-1] + 1]])
    best = np.flatnonzero(missed + false <= (missed + false).min() + 1e-9)
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def train(sample: pa.Table, batches: int = 500, seed: int = 7) -> ToxicityNet:
    """Fit the network to labelled texts; a quarter of them only calibrates the thresholds.

    A sample that lacks one of the labels gives a network that scores every
    text alike: 1 if all are toxic, else about 0.
    """
    rng = np.random.default_rng(seed)
    words = _hashed(sample["text"].combine_chunks())
    toxic = sample["label"].to_numpy().astype(bool)
    total = sum(WIDTHS) * _FILTERS
    vectors = rng.normal(0, 0.1, (len(_PADS) * (_BUCKETS + 1), _SIZE)).astype(np.float32)
    vectors[_PADS] = 0
    filters = rng.normal(0, 0.5, (_SIZE, total)).astype(np.float32)
    hidden = len(WIDTHS) * _FILTERS
    output = np.append(rng.normal(0, 0.3, hidden), 0).astype(np.float32)
    net = ToxicityNet(vectors, filters, np.zeros(hidden, np.float32), output, np.zeros(len(FUNCTION_WORDS) + 1))
    if toxic.all() or not toxic.any():
        output[:] = 0
        output[-1] = 9 if len(toxic) and toxic.all() else -9
        return net

    start, last = words.start, words.last
    fit = rng.random(len(toxic)) < 0.75
    squares = [np.full_like(p, 1e-2) for p in (vectors, filters, net.bias, output)]
    # the first column of each filter's window offsets among the columns of `filters`
    columns = np.concatenate([[0], np.cumsum(WIDTHS)[:-1]]) * _FILTERS
    for _ in range(-(-batches * 32 // max(fit.sum(), 32))):
        for batch in np.array_split(rng.permutation(np.flatnonzero(fit)), max(1, fit.sum() // 32)):
            slopes = [np.zeros_like(filters), np.zeros_like(net.bias), np.zeros_like(output)]
            rows, pushes = [], []
            for d in batch:
                span = slice(start[d], last[d] + 2)
                seen = np.where(rng.random(span.stop - span.start) > 0.1, words.rows[:, span], _PADS[:, None])
                x = _embedded(vectors, seen)
                values = _convolved(net, x)
                top = values.argmax(axis=0)
                before = values[top, np.arange(hidden)] + net.bias
                z = np.maximum(before, 0)
                error = 1 / (1 + np.exp(-np.clip(z @ output[:-1] + output[-1], -30, 30))) - toxic[d]
                slopes[2][:-1] += error * z
                slopes[2][-1] += error
                back = error * output[:-1] * (before > 0)
                slopes[1] += back
                for k, width in enumerate(WIDTHS):
                    own = slice(k * _FILTERS, (k + 1) * _FILTERS)
                    for j in range(width):
                        into = slice(columns[k] + j * _FILTERS, columns[k] + (j + 1) * _FILTERS)
                        at = top[own] + j
                        slopes[0][:, into] += (x[at] * back[own, None]).T
                        push = filters[:, into].T * back[own, None]
                        rows += [r[at] for r in seen]
                        pushes += [push] * len(seen)
            touched, where = np.unique(np.concatenate(rows), return_inverse=True)
            push = np.zeros((len(touched), _SIZE), np.float32)
            np.add.at(push, where, np.concatenate(pushes))
            push[np.isin(touched, _PADS)] = 0
            squares[0][touched] += push**2
            vectors[touched] -= 0.1 * push / np.sqrt(squares[0][touched])
            for p, s, g in zip((filters, net.bias, output), squares[1:], slopes, strict=True):
                s += g**2
                p -= 0.05 * g / np.sqrt(s)

    odds, language, held = _log_odds(net, words), words.language, ~fit
    if toxic[held].all() or not toxic[held].any():
        held = np.ones_like(fit)
    thresholds = np.full(len(FUNCTION_WORDS) + 1, _threshold(odds[held], toxic[held]))
    for k in range(len(FUNCTION_WORDS)):
        own = held & (language == k)
        if min(toxic[own].sum(), (~toxic[own]).sum()) >= 20:
            thresholds[k] = _threshold(odds[own], toxic[own])
    return replace(net, thresholds=thresholds)


def toxicity_of(net: ToxicityNet, texts: pa.Array) -> np.ndarray:
    """The toxicity, 0 to 1, of each text; 0.5 is the threshold of the text's language."""
    words = _hashed(texts)
    odds = _log_odds(net, words) - net.thresholds[words.language]
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def with_toxicity(documents: DataFrame, net: ToxicityNet, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the toxicity, 0 to 1, of every whole text as `score_column`; rows and other columns stay as they are.

    A null or empty text is scored as one without words. Repeated rows are
    scored alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        parts = [toxicity_of(shared.value, texts.slice(at, 1000)) for at in range(0, len(texts), 1000)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return documents.withColumn(score_column, toxicity(text_column))
