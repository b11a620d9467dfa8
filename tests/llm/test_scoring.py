"""Trained scores on held-out documents, and on odd ones."""

import base64
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from paceline.llm import language_id, quality_crf, queries, toxicity_cnn

#: Null, empty, blank, single-character, very long and non-Latin texts, some repeated.
ODD = [None, "", "", "  \n\n ", "a", "1 2 3", "日本語のテキスト", "word " * 200_000, "a\n" * 5000, "x" * 300_000, "a"]


def test_chain_marginals_match_all_labelings():
    rng = np.random.default_rng(1)
    potentials, moves = rng.normal(size=(9, 2)), rng.normal(size=(2, 2))
    first = np.array([0, 4, 5, 9])
    got, _ = quality_crf.marginals(potentials, moves, first)
    for a, b in zip(first, first[1:]):
        weights = np.zeros((b - a, 2))
        for code in range(2 ** (b - a)):
            labels = [code >> t & 1 for t in range(b - a)]
            weight = np.exp(sum(potentials[a + t, y] for t, y in enumerate(labels)) + sum(moves[x, y] for x, y in zip(labels, labels[1:])))
            weights[np.arange(b - a), labels] += weight
        assert np.allclose(got[a:b], weights / weights.sum(axis=1, keepdims=True))


def _plain_chance(word, chances, longest):
    """Logarithm of the sum over all segmentations of a space and the word, by the last piece of each prefix."""
    text, out = b" " + word, [0.0]
    for end in range(1, len(text) + 1):
        ways = [out[start] + chances[text[start:end]] for start in range(max(0, end - longest), end) if text[start:end] in chances]
        out.append(max(ways) + math.log(sum(math.exp(w - max(ways)) for w in ways)) if ways else -math.inf)
    return out[-1]


@pytest.fixture(scope="module")
def two_languages():
    """Random chances for every piece of the public vocabulary, as a model and by piece."""
    with open(queries.vocabulary_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        pieces = sorted({base64.b64decode(x.split()[0]).lower() for x in lines if x.strip()})
    pieces = [p for p in pieces if all(b >= 128 or chr(b).isalpha() for b in p.removeprefix(b" "))]
    known = language_id.vocabulary(queries.vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    assert len(known.hashes) == len(pieces) and known.longest == max(map(len, pieces))
    chances = np.random.default_rng(3).dirichlet(np.full(len(pieces), 0.5), 2).T + 1e-12
    found = [int(np.searchsorted(known.hashes, language_id._hashed([p]).hashes[0])) for p in pieces]
    ordered = np.empty_like(chances)
    ordered[found] = chances
    return language_id.LanguageModel(["x", "y"], known, ordered), [dict(zip(pieces, np.log(c).tolist())) for c in chances.T]


def test_words_sum_over_all_segmentations(two_languages):
    model, plain = two_languages
    words = ["a", "the", "internationalisation", "государственного", "日本語" * 12, "ab" * 60, "donaudampfschifffahrt" * 20, "né" * 900, "государство" * 400]
    data = [w.encode() for w in words]
    starts = np.cumsum([0, *map(len, data)])
    got = language_id.word_logs(model, np.frombuffer(b"".join(data), np.uint8), starts[:-1], np.diff(starts))
    assert np.allclose(got, [[_plain_chance(w, chances, model.pieces.longest) for chances in plain] for w in data], rtol=1e-9)


def test_stretches_of_a_long_word_join(two_languages, monkeypatch):
    model, _ = two_languages
    word, logs = np.frombuffer(("données" * 300).encode(), np.uint8), np.log(model.chances)
    whole = language_id._long_word(model.pieces, word, logs)
    monkeypatch.setattr(language_id, "_STRETCH", 100)
    assert np.allclose(language_id._long_word(model.pieces, word, logs), whole, rtol=1e-12)


def test_a_text_is_scored_by_the_product_of_its_words(two_languages):
    model, plain = two_languages
    texts = ["The state, государство and données!", "x" * 5000 + " ab", "one Two one"]
    best, scores = language_id.language_of(model, pa.array(texts))
    for k, text in enumerate(texts):
        total = np.zeros(2)
        for word in re.findall(r"[a-z\x80-\U0010FFFF]+", text.lower()):
            logs = np.array([_plain_chance(word.encode(), chances, model.pieces.longest) for chances in plain])
            chance = np.exp(logs - logs.max())
            total += np.log((1 - language_id._QUOTED) * chance + language_id._QUOTED * chance.mean())
        share = np.exp(total - total.max()) / np.exp(total - total.max()).sum()
        assert best[k] == share.argmax() and scores[k] == pytest.approx(share.max())


def test_odd_texts_get_defined_scores(spark):
    good, bad = "The cat sat on the mat, and it was fine.\nThen it left.", "BUY!! NOW!! CHEAP!!\nBUY!! NOW!!"
    sample = pa.table({"text": [good, bad] * 20, "label": [1, 0] * 20})
    documents = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id long, text string, score string")
    field, net = quality_crf.train(sample, steps=20), toxicity_cnn.train(sample, batches=10)
    for scored in (quality_crf.with_quality(documents, field, score_column="s"), toxicity_cnn.with_toxicity(documents, net, score_column="s")):
        rows = scored.orderBy("doc_id").collect()
        assert [r["score"] for r in rows] == ["kept"] * len(ODD)
        assert all(0 <= r["s"] <= 1 for r in rows)
        assert rows[0]["s"] == pytest.approx(rows[1]["s"]) == rows[2]["s"] and rows[4]["s"] == pytest.approx(rows[-1]["s"])


def test_odd_texts_get_defined_languages(spark):
    words = pa.table({"word": ["the", "and", "der", "und"], "lang": ["en", "en", "de", "de"], "count": [5, 3, 5, 3]})
    model = language_id.train(language_id.vocabulary(queries.vocabulary_file("byte_bpe_multi_50k.tiktoken")), words)
    documents = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, "the and", "der und"])], "doc_id long, text string")
    rows = language_id.with_language(documents, model).orderBy("doc_id").collect()
    names = [r["language"]["name"] for r in rows]
    assert names[:4] == ["und"] * 4 and names[5] == "und" and names[-2:] == ["en", "de"]
    assert all(0 <= r["language"]["score"] <= 1 for r in rows)
    quoting = spark.createDataFrame([("the and " * 6 + "undderundder " * 8,)], "text string")
    assert language_id.with_language(quoting, model).first()["language"]["name"] == "en"
    none = language_id.train(model.pieces, words.slice(0, 0))
    assert {r["language"]["name"] for r in language_id.with_language(documents, none).collect()} == {"und"}


def test_training_without_both_labels():
    for labels in ([], [1, 1]):
        sample = pa.table({"text": pa.array(["some words"] * len(labels), pa.string()), "label": pa.array(labels, pa.int64())})
        assert 0 <= quality_crf.quality_of(quality_crf.train(sample), pa.array(["text"]))[0] <= 1
        assert (toxicity_cnn.toxicity_of(toxicity_cnn.train(sample), pa.array(["text"]))[0] > 0.5) == bool(labels)
