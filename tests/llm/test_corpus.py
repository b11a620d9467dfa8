"""Corpus operators against brute force, exact round trips and odd rows."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from paceline.llm import components, license_rules, license_scan, mixing, packing, quality_divergence, queries, sharding, simhash_dedup, topk_search
from paceline.llm.tokens import BatchTokenizer

REPEAT = "one two three four five six seven eight nine ten "
TEXTS = [
    None, "", " \t\n", "a", "Same text here", "Same text here", "two words", REPEAT * 3 + "end", "line one\nline two\nline one\n\n",
    "It's 12,000 ÉCOLE × 3 <|endoftext|> ok", "日本語 text", "don't STOP\x0bnow $5 & <b>", "w " * 30_000, "ß ÿ Þ á", "x" * 20_000,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 2 else None, "s", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, source string, end int")


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-9, 9, 12).tolist() for i in range(300)}
    vectors[7], vectors[8], vectors[9] = [0] * 12, vectors[5], [3, 4]
    rows = [*vectors.items(), (5, vectors[5]), (400, None), (401, [1, None]), (None, [1])]
    found = topk_search.top_k(spark.createDataFrame(rows, "n long, v array<long>"), F.col("n") % 7 == 0, 5, "n", "v")
    got = defaultdict(list)
    for query, _, other, score in found.orderBy("query_id", "rank").collect():
        got[query].append((-score, other))
    full = {i: np.array(v + [0] * (12 - len(v))) for i, v in vectors.items()}
    want = {q: sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:5] for q in full if q % 7 == 0}
    assert dict(got) == want


def test_near_copies_equal_brute_force(documents):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_dedup.near_duplicates(documents, 3, 3).collect()}
    assert {i: f for i, (f, _) in got.items()} == {i: f"{plain(t):016x}" for i, t in enumerate(TEXTS)}
    assert [got[i][1] for i in (0, 1, 2, 4, 5)] == [0, 0, 0, 4, 4]


def test_links_connect_everything_within_the_distance(spark):
    rng = np.random.default_rng(5)
    values = {int(v) for v in rng.integers(0, 2**63, 40)}
    for v in list(values):
        for flips in (1, 2, 3, 4):
            values.add(v ^ sum(1 << int(b) for b in rng.choice(63, flips, replace=False)))
    values = sorted(values)
    links = simhash_dedup.link_fingerprints(spark.createDataFrame([(v,) for v in values], "p long"), 3)
    found = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    want = {v: v for v in values}
    for _ in values:
        for a in values:
            want[a] = min(want[b] for b in values if (a ^ b).bit_count() <= 3)
        if all(want[a] == want[b] for a in values for b in values if (a ^ b).bit_count() <= 3):
            break
    assert {v: found.get(v, v) for v in values} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (None, 3)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}


def test_rule_counts_equal_plain_counts(documents):
    references = quality_divergence.language_references(documents)
    got = {r["doc_id"]: r for r in quality_divergence.judge_documents(documents, references).collect()}
    for i, text in enumerate(t or "" for t in TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        twice = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if twice[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        assert [got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == want
        assert got[i]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (got[i]["kept"] and got[i]["base_failed"])


def test_class_distance_is_jensen_shannon(spark):
    text = "Hello there 42!"
    reference = quality_divergence.Reference([0.1, 0.1, 0.2, 0.1, 0.0, 0.0, 0.5], {})
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = quality_divergence.judge_documents(frame, {"en": reference}).first()["class_distance"]
    p, q = np.array([1, 2, 2, 0, 1, 0, 9]) / 15, np.array(reference.classes)
    m = (p + q) / 2
    part = lambda x: (x[x > 0] * np.log2(x[x > 0] / m[x > 0])).sum()
    assert got == pytest.approx(np.sqrt((part(p) + part(q)) / 2))


def test_quality_rules_tell_labelled_documents_apart(spark, sf001):
    rows = queries.document_rules(spark, sf001).join(queries.table(spark, sf001, "labels"), "doc_id").where("not base_failed").toPandas()
    assert rows.loc[rows["quality"] == 1, "kept"].mean() > 0.99
    assert rows.loc[rows["quality"] == 0, "kept"].mean() < 0.35


@pytest.mark.parametrize(("text", "labels", "phrases"), [
    ("Released under the MIT License.", {"mit"}, 1),
    ("under the mit license under the MIT license", {"mit"}, 2),
    ("Licensed under CC BY-NC-SA 4.0", {"cc-by-nc-sa"}, 1),
    ("GNU Lesser General Public License version 2.1 or later", {"lgpl-2.1"}, 0),
    ("This program is under the GNU General Public License", {"gpl"}, 0),
    ("Creative Commons Attribution-Noncommercial-No Derivative Works 3.0", {"cc-by-nc-nd"}, 0),
    ("Creative Commons Attribution-No Derivatives 4.0", {"cc-by-nd"}, 0),
    ("Licence Ouverte / Open Licence version 2.0", {"etalab-2"}, 0),
    ("GNU General Public License version 2 with the Classpath Exception", {"gpl-2-classpath"}, 0),
    ("GNU GPL v2 with Classpath exception", {"gpl-2-classpath"}, 0),
    ("GNU GPL version 2", {"gpl-2"}, 0), ("GPL version 3", {"gpl-3"}, 0), ("LGPL version 2.1", {"lgpl-2.1"}, 0),
    ("dual licensed under MIT and Apache-2.0", {"mit", "apache-2"}, 0),
    ("Apache License, Version 2.0 or the MIT license", {"mit", "apache-2"}, 1),
    ("an emitted license", set(), 0), ("", set(), 0), (None, set(), 0),
])
def test_license_rules(text, labels, phrases):
    _, fixed, matches, score = license_scan.scan(text)
    assert {m[2] for m in matches} == labels and len(fixed) == phrases
    assert (score > 0) == bool(labels)


def test_fixed_phrases_are_found_wherever_their_words_stand(spark, data_root):
    folder = f"{data_root}/odd"
    phrases = [(phrase.split(), label) for phrase, label in license_scan.PHRASES.items()]
    expected = {}
    for doc_id, text in queries.table(spark, folder, "documents").select("doc_id", "text").collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        found = [(i, label) for i in range(len(words)) for phrase, label in phrases if words[i : i + len(phrase)] == phrase]
        starts = [i for i, _ in found] or [None]
        expected[doc_id] = (len(words), len(found), min(starts), max(starts), ",".join(sorted({label for _, label in found})))
    rows = queries.document_licenses(spark, folder).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == expected
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) for r in rows)


def _written_out(pattern):
    """Texts that a rule's pattern matches, with and without each optional part and for each alternative."""
    def texts(parts):
        out = [""]
        for kind, value in parts:
            name = str(kind)
            if name == "LITERAL":
                ends = [chr(value)]
            elif name == "ANY":
                ends = ["."]
            elif name == "IN":
                ends = [chr(x if str(k) == "LITERAL" else x[0]) for k, x in value]
            elif name == "BRANCH":
                ends = [t for branch in value[1] for t in texts(branch)]
            elif name == "SUBPATTERN":
                ends = texts(value[3])
            else:
                least, _, repeated = value
                assert name in ("MAX_REPEAT", "MIN_REPEAT")
                ends = [t * n for n in (least, least + 1) for t in texts(repeated)]
            out = [a + b for a in out for b in dict.fromkeys(ends)]
        return out

    return texts(re._parser.parse(pattern))


def test_every_match_of_a_license_rule_contains_its_keyword():
    for line in filter(None, license_rules.RULES.splitlines()):
        _, keyword, pattern = line.split(" | ", 2)
        pattern = pattern.lstrip("~")
        for text in _written_out(pattern):
            assert re.fullmatch(pattern, text) and keyword in text, line


def test_a_long_text_with_many_licenses():
    words, fixed, matches, _ = license_scan.scan("Released under the MIT license. " * 30_000)
    assert words == 150_000 and len(fixed) == 30_000 and fixed[-1] == (149_996, 149_999, "mit")
    assert len(matches) == 30_000 and {m[2] for m in matches} == {"mit"}


def test_license_scan_keeps_every_row(documents):
    assert license_scan.scan_licenses(documents).count() == documents.count()
    assert len(license_scan.rules()) > 150


def test_batch_tokens_equal_the_library(sf001, spark):
    path = queries.vocabulary_file("word_bpe_49k.json")
    texts = [*TEXTS, *(r[0] for r in queries.table(spark, sf001, "documents").select("text").limit(200).collect())]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [list(x) for x in BatchTokenizer(path).encode(pa.array(texts))] == want


def test_packing_round_trip(documents):
    pieces = packing.pack_documents(documents, queries.vocabulary_file("word_bpe_49k.json"), end_id=2, longest=256).collect()
    library = Tokenizer.from_file(queries.vocabulary_file("word_bpe_49k.json"))
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p["doc_id"]].append((p["start"], p["ids"]))
        sequences[p["sequence_id"]].append((p["offset"], len(p["ids"]) // 4, p["context"]))
    for i, text in enumerate(TEXTS):
        if i != 3:
            ids = np.frombuffer(b"".join(x for _, x in sorted(texts[i])), np.uint32).tolist()
            assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    assert len(texts[3]) == 2
    for rows in sequences.values():
        end = 0
        for offset, length, context in sorted(rows):
            assert offset == end
            end += length
        assert end == context <= 256 and context & (context - 1) == 0


def test_shards_are_even_and_complete(spark, sf001, documents):
    rows = sharding.shard_documents(queries.table(spark, sf001, "documents"), 16).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() < 1.05 * sizes.min()
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    odd = sharding.shard_documents(documents, 4).collect()
    assert len(odd) == documents.count()
    assert {(r["size"], r["text_crc32"]) for r in odd} == {(len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in TEXTS}


def test_a_group_of_copies_with_a_third_of_all_rows_is_split(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "the same text").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    counts = sharding.shard_documents(rows, 8).groupBy("shard").count().toPandas()["count"]
    assert len(counts) == 8 and counts.max() < 1.1 * counts.min()


@pytest.mark.parametrize("shards", [8, 64, 128])
def test_a_common_text_leaves_any_number_of_shards_even(spark, shards):
    rows = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 40 == 0, "the same text").otherwise(F.format_string("text %08d", "id")).alias("text"))
    counts = sharding.shard_documents(rows, shards).groupBy("shard").count().toPandas()["count"]
    assert len(counts) == shards and counts.max() < 1.1 * counts.min()


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("x", "a", 10.0), ("x", "b", 500.0), ("y", "a", 500.0), ("y", "b", 500.0), ("z", "a", 20.0)], "d string, l string, capacity double")
    rows = mixing.allocate(leaves, ["d", "l"], [{"x": 1, "y": 1, "z": 1}, {"a": 1, "b": 3}], 300.0).collect()
    got = {(r["d"], r["l"]): round(r["budget"], 6) for r in rows}
    # z is short by 80, which x and y share; inside x, b takes what a lacks
    assert got == {("z", "a"): 20, ("x", "a"): 10, ("x", "b"): 130, ("y", "a"): 35, ("y", "b"): 105}


def _shared_out(tree, weights, budget):
    """Budgets of a tree's leaves: raise all children's levels together until the budget is used up."""
    if not isinstance(tree, dict):
        return budget
    def capacity(node, depth):
        return node if not isinstance(node, dict) else sum(capacity(n, depth + 1) for k, n in node.items() if weights[depth].get(k, 1))

    depth = len(weights) - _depth(tree)
    own = {k: 0.0 for k in tree}
    open_ = {k for k in tree if weights[depth].get(k, 1)}
    while open_ and budget > 1e-9:
        rate = budget / sum(weights[depth].get(k, 1) for k in open_)
        for k in list(open_):
            more = min(rate * weights[depth].get(k, 1), capacity(tree[k], depth + 1) - own[k])
            own[k], budget = own[k] + more, budget - more
            if own[k] >= capacity(tree[k], depth + 1) - 1e-9:
                open_.remove(k)
    return {k: _shared_out(tree[k], weights, own[k]) for k in tree}


def _depth(tree):
    return 1 + _depth(next(iter(tree.values()))) if isinstance(tree, dict) else 0


@pytest.mark.parametrize("seed", range(3))
def test_budgets_of_random_trees(spark, seed):
    rng = np.random.default_rng(seed)
    tree = {a: {b: {c: float(rng.integers(1, 200)) for c in "xyz"} for b in "pqr"} for a in "abcd"}
    weights = [{k: int(rng.integers(0, 4)) for k in names} for names in ("abcd", "pqr", "xyz")]
    weights[0]["a"] = weights[1]["p"] = weights[2]["x"] = 1
    rows = [(a, b, c, size) for a, x in tree.items() for b, y in x.items() for c, size in y.items()]
    leaves = spark.createDataFrame(rows, "l0 string, l1 string, l2 string, capacity double")
    for budget in (100.0, 700.0, 10_000.0):
        want = _shared_out(tree, weights, budget)
        for r in mixing.allocate(leaves, ["l0", "l1", "l2"], weights, budget).collect():
            assert r["budget"] == pytest.approx(want[r["l0"]][r["l1"]][r["l2"]], abs=1e-4)


def test_the_mix_has_the_wanted_tokens_of_each_language(spark, data_root):
    documents = queries.table(spark, f"{data_root}/sf0.1", "documents")
    mixed = queries.mixed_documents(documents, share=0.2, epochs=1).select("lang", "text").toPandas()
    library = Tokenizer.from_file(queries.vocabulary_file("word_bpe_49k.json"))
    mixed["tokens"] = [len(e.ids) for e in library.encode_batch(mixed["text"].fillna("").tolist(), add_special_tokens=False)]
    # enough of these lengths is there in every language, so none stands in for another
    articles = mixed[mixed["tokens"].between(250, 2500)].groupby("lang")["tokens"].sum()
    assert (articles / articles.sum()).to_dict() == pytest.approx({"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}, rel=0.02)


def test_mix_meets_its_budget(spark, documents):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("lang"), F.lit(5).alias("end"))
    mixed = mixing.mix_documents(rows, {"lang": F.col("lang")}, {"lang": {"a": 3, "b": 1}}, F.lit(2), share=0.5, epochs=2)
    counts = {(r["lang"], r["epoch"]): r["count"] for r in mixed.groupBy("lang", "epoch").count().collect()}
    assert counts == {("a", 1): 5000, ("a", 2): 2500, ("b", 1): 2500}
    odd = mixing.mix_documents(documents, {"lang": F.col("lang")}, {}, F.octet_length("text"), share=1.0)
    assert odd.count() == documents.count() and odd.columns == [*documents.columns, "epoch"]


def test_a_mix_stops_nearest_to_its_budget(spark):
    # the budgets are half of each leaf: 5 of 10 in one document, 10 of 20, 4.5 of 9 and 50 of 100
    sizes = {"a": [10], "b": [7, 7, 6], "c": [3, 3, 3], "d": [1] * 100}
    rows = spark.createDataFrame([(i, k, n) for i, (k, n) in enumerate((k, n) for k, all in sizes.items() for n in all)], "doc_id long, leaf string, n int")
    settings = {"levels": {"leaf": F.col("leaf")}, "weights": {"leaf": {k: sum(v) for k, v in sizes.items()}}, "tokens": F.col("n"), "share": 0.5}
    mixed = mixing.mix_documents(rows, **settings)
    got = {r["leaf"]: (round(r["target"], 6), r["selected"]) for r in mixing.mix_totals(rows, mixed, **settings).collect()}
    assert got["a"] == (5, 0) and got["d"] == (50, 50)
    assert got["b"][0] == 10 and got["b"][1] in (6, 7, 13)
    assert got["c"][0] == 4.5 and got["c"][1] in (3, 6)
    assert got[None] == (69.5, sum(got[k][1] for k in sizes))
    one = rows.where("leaf = 'a'")
    assert mixing.mix_documents(one, **settings | {"share": 0.4}).count() == 0
    assert mixing.mix_documents(one, **settings | {"share": 0.6}).count() == 1


def test_empty_tables(spark, documents):
    none = documents.where("false")
    assert simhash_dedup.near_duplicates(none, 3, 3).count() == 0
    assert topk_search.top_k(spark.createDataFrame([], "n long, v array<long>"), F.lit(True), 5, "n", "v").count() == 0
    assert quality_divergence.judge_documents(none, quality_divergence.language_references(none)).count() == 0
    assert sharding.shard_documents(none, 4).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert queries.packed_pieces(none).count() == 0
    assert queries.mixed_documents(none, 0.5, 1).count() == 0
