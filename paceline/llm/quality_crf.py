"""Document quality from a linear-chain conditional random field over lines.

Every line is described by its own character make-up and repeated words, and
those of the lines before and after it. The field labels each line good or bad; forward-backward
gives the probability of each label given the whole document, and a
document's quality is the mean probability of "good", weighted by the length
of its lines and calibrated on the training documents.

Training lines carry the label of their document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from paceline.llm.words import ALNUM, hash_words, text_bytes

#: Character classes counted per line; bytes from 128 up belong to non-ASCII letters.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t\r\x0b\x0c",
    "stop": b".,;:'\"?()-",
    "shout": b"!",
    "bar": b"|",
    "symbol": b"#$%&*<>@[]\\^_`{}~=+/",
}
_CLASS_OF = np.full(256, len(CLASSES), np.uint8)
for _k, _chars in enumerate(CLASSES.values()):
    _CLASS_OF[list(_chars)] = _k
_OWN = len(CLASSES) + 6


@dataclass(frozen=True)
class LineField:
    """Trained weights: per-feature weights of "good", label transitions, calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    calibration: tuple[float, float]


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and each document's offsets into them.

    Each document has one line at least; an empty text is one empty line.
    """
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10) + 1
    documents = len(offsets) - 1
    starts = np.concatenate([offsets[:-1], breaks])
    owner = np.concatenate([np.arange(documents), np.searchsorted(offsets, breaks - 1, "right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    first = np.searchsorted(owner, np.arange(documents + 1))
    ends = np.append(starts[1:], len(data))
    length = (ends - starts).astype(np.float64)

    kinds = _CLASS_OF[data]
    filled = np.flatnonzero(length > 0)
    counts = np.zeros((len(starts), len(CLASSES) + 1))
    if len(filled):
        for k in range(len(CLASSES) + 1):
            counts[filled, k] = np.add.reduceat(kinds == k, starts[filled], dtype=np.int64)
    size = np.maximum(length, 1)
    space = counts[:, list(CLASSES).index("space")]
    hashes, at, _ = hash_words(data, offsets, ALNUM)
    line = np.searchsorted(ends, at, "right")
    words = np.bincount(line, minlength=len(starts))
    same = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    stutter = np.bincount(line[same], minlength=len(starts)) / np.maximum(words, 1)
    own = np.column_stack([counts / size[:, None], np.log1p(length), size / (space + 1) / 10, length == 0, stutter, stutter > 0.1])
    around = np.zeros((len(starts), 2 * _OWN))
    inner = np.ones(len(starts), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    around[at, :_OWN] = own[at - 1]
    around[at - 1, _OWN:] = own[at]
    edges = np.column_stack([~inner, np.append(~inner[1:], True)])
    return np.column_stack([own, around, edges]), length, first


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents by falling number of lines, and how many of them have a t-th line."""
    lines = np.diff(first)
    order = np.argsort(-lines, kind="stable")
    alive = len(lines) - np.searchsorted(np.sort(lines), np.arange(lines.max(initial=0)), "right")
    return order, first[:-1][order], alive


def marginals(potentials: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all documents at once.

    Returns every line's label probabilities (bad, good) and the expected
    number of each transition.
    """
    _, begin, alive = _chains(first)
    emit = np.exp(potentials - potentials.max(axis=1, keepdims=True))
    move = np.exp(transitions - transitions.max())
    forward, backward = emit.copy(), np.ones_like(emit)
    if len(alive):
        rows = begin[: alive[0]]
        forward[rows] /= forward[rows].sum(axis=1, keepdims=True)
    for t in range(1, len(alive)):
        rows = begin[: alive[t]] + t
        step = (forward[rows - 1] @ move) * emit[rows]
        forward[rows] = step / step.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(alive) - 1, 0, -1):
        rows = begin[: alive[t]] + t
        ahead = emit[rows] * backward[rows]
        pairs = forward[rows - 1][:, :, None] * move * ahead[:, None, :]
        expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        step = ahead @ move.T
        backward[rows - 1] = step / step.sum(axis=1, keepdims=True)
    joint = forward * backward
    return joint / joint.sum(axis=1, keepdims=True), expected


def _weighted(good: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean probability of "good" per document, lines weighted by length + 1."""
    if len(first) < 2:
        return np.zeros(0)
    weight = length + 1
    return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def train(sample: pa.Table, steps: int = 120, penalty: float = 1e-3) -> LineField:
    """Fit the field to labelled texts by penalised maximum likelihood.

    A sample that lacks one of the labels gives a field that scores every
    document with the sample's mean label (0.5 for an empty sample).
    """
    labels = sample["label"].to_numpy().astype(np.int64)
    if len(np.unique(labels)) < 2:
        rate = float(labels.mean()) if len(labels) else 0.5
        size = 3 * _OWN + 2
        return LineField(np.zeros(size), np.ones(size), np.zeros(size + 1), np.zeros((2, 2)), (0.0, float(_logit(np.array(rate)))))
    features, length, first = line_features(sample["text"].combine_chunks())
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    y = np.repeat(labels, np.diff(first))
    inner = np.ones(len(y), bool)
    inner[first[:-1]] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[np.flatnonzero(inner) - 1], y[inner]), 1)

    size = len(y)
    theta = np.zeros(x.shape[1] + 4)
    momentum, velocity = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, transitions = theta[:-4], theta[-4:].reshape(2, 2)
        chance, expected = marginals(np.column_stack([np.zeros(size), x @ weights]), transitions, first)
        slope = np.concatenate([x.T @ (y - chance[:, 1]), (seen - expected).ravel()]) / size - penalty * theta
        momentum = 0.9 * momentum + 0.1 * slope
        velocity = 0.99 * velocity + 0.01 * slope**2
        theta = theta + 0.1 * (momentum / (1 - 0.9**step)) / (np.sqrt(velocity / (1 - 0.99**step)) + 1e-8)

    model = LineField(mean, scale, theta[:-4], theta[-4:].reshape(2, 2), (1.0, 0.0))
    raw = _logit(_quality(model, features, length, first))
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(a * raw + b)))
        curve = p * (1 - p) + 1e-6
        hessian = np.array([[(curve * raw**2).sum() + 1, (curve * raw).sum()], [(curve * raw).sum(), curve.sum() + 1]])
        da, db = np.linalg.solve(hessian, [((labels - p) * raw).sum() - (a - 1), (labels - p).sum() - b])
        a, b = a + np.clip(da, -1, 1), b + np.clip(db, -1, 1)
    return LineField(mean, scale, model.weights, model.transitions, (float(max(a, 0.05)), float(b)))


def _quality(model: LineField, features: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    potential = ((features - model.mean) / model.scale) @ model.weights[:-1] + model.weights[-1]
    chance, _ = marginals(np.column_stack([np.zeros(len(potential)), potential]), model.transitions, first)
    return _weighted(chance[:, 1], length, first)


def quality_of(model: LineField, texts: pa.Array) -> np.ndarray:
    """The calibrated quality, 0 to 1, of each text."""
    a, b = model.calibration
    return 1 / (1 + np.exp(-(a * _logit(_quality(model, *line_features(texts))) + b)))


def with_quality(documents: DataFrame, model: LineField, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the quality, 0 to 1, of every whole text as `score_column`; rows and other columns stay as they are.

    A null text counts as empty; an empty text is one empty line and gets a
    score like any other. Repeated rows are scored alike.
    """

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        parts = [quality_of(model, texts.slice(at, 1000)) for at in range(0, len(texts), 1000)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return documents.withColumn(score_column, quality(text_column))
