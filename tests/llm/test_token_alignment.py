"""Token alignment of whole texts against both libraries' tokens of the undivided text."""

import hashlib
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paceline.llm import queries, token_alignment
from paceline.llm.tokens import byte_signs

TEXTS = [
    None, "", " ", "a", "Hello there, world.", "  two  spaces \n and\tmore ", "It's he'll 's x", "日本語 text 😀😀 é é", "▁ mark", "a▁b", "nul \x00 byte",
    "<|endoftext|> <s> </s> <unk> <0x41>", "line one\nline two\n\nend\n", "no break 　 wide line", "x" * 3000, "12 345,678 €£ &&& ((()))", "word " * 5000,
]


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(queries.vocabulary_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=queries.vocabulary_file("piece_bpe_32k.model"))


def plain(text, a, b):
    """(ids of A, ids of B, groups, links) from the tokens of the whole text at once."""
    value = {s: n for n, s in enumerate(byte_signs())}
    whole = (" " + (text or "")).encode()
    a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
    ends = []
    for parts in ([bytes(value[c] for c in a.id_to_token(i)) for i in a_ids],
                  [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]):
        if not text or b"".join(parts) != whole:
            return [], [], "", []
        ends.append(list(accumulate(map(len, parts))))
    at_a, at_b = ({e: k for k, e in enumerate(x)} for x in ends)
    groups, links, i, j = [], [], 0, 0
    for end in sorted(at_a.keys() & at_b.keys()):
        to_i, to_j = at_a[end] + 1, at_b[end] + 1
        groups.append(",".join(map(str, a_ids[i:to_i])) + "|" + ",".join(map(str, b_ids[j:to_j])))
        links.append((a_ids[to_i - 1], b_ids[to_j - 1]))
        i, j = to_i, to_j
    return a_ids, b_ids, ";".join(groups), links


def check(rows, texts, libraries):
    want = {i: plain(t, *libraries) for i, t in texts.items()}
    counts = Counter(link for *_, links in want.values() for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for r in rows:
        a_ids, b_ids, groups, links = want[r["doc_id"]]
        numbers = len(a_ids), len(b_ids), len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links)
        assert tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")) == numbers, texts[r["doc_id"]]
        assert r["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if a_ids else "")
    assert len(rows) == len(texts)


def test_alignment_of_odd_texts(spark, libraries, tmp_path):
    rows = [(i, t, "own") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, groups string").write.parquet(f"{tmp_path}/documents.parquet")
    check(queries.aligned_tokens(spark, str(tmp_path)).collect(), dict(enumerate(TEXTS)), libraries)


def test_alignment_of_a_corpus(spark, libraries, sf001):
    texts = {r["doc_id"]: r["text"] for r in queries.table(spark, sf001, "documents").collect()}
    check(queries.aligned_tokens(spark, sf001).collect(), texts, libraries)


def test_forgetting_words_changes_nothing(monkeypatch):
    files = queries.vocabulary_file("byte_bpe_50k.json"), queries.vocabulary_file("piece_bpe_32k.model")
    want = token_alignment.Aligner(*files).align(TEXTS)
    monkeypatch.setattr(token_alignment, "_REMEMBERED", 3)
    small = token_alignment.Aligner(*files)
    assert [x for t in TEXTS for x in small.align([t])] == want


def test_repeated_rows_and_an_empty_table(spark):
    files = queries.vocabulary_file("byte_bpe_50k.json"), queries.vocabulary_file("piece_bpe_32k.model")
    table = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    for rows, total in ((table, 3), (table.where("false"), 0)):
        aligned = token_alignment.align_tokens(rows, *files)
        scored = token_alignment.with_link_scores(aligned, token_alignment.count_links(aligned, *files), *files)
        assert scored.where(F.col("count_sum") == 6).count() == total
