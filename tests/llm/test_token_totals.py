"""Token totals against the tokenizer library's own tokens."""

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paceline.llm import queries, token_totals

# made up for the test
TEXTS = [
    None, "", " ", "a", "Hello there, world.", "  two  spaces \n and\tmore ", "It's he'll 's x DON'T", "日本語 text 😀😀 é", "<|endoftext|> <s>a<|endoftext|>b",
    "x" * 3000, "12 345,678 €£ &&& ((()))", "unbelievablyextraordinary" * 40, "Straße ÀÉ Привет мир नमस्ते", "-" * 500 + "=" * 77, " no break　wide",
]


def test_every_document_counts_towards_the_token_rates(spark):
    library = Tokenizer.from_file(queries.vocabulary_file("word_bpe_49k.json"))
    # one long text among many short ones of its language
    texts = ["one and two"] * 600 + ["zxqj 1234567890 " * 5000]
    rates = queries.tokens_per_byte(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string"))
    tokens = sum(len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False))
    assert rates == {None: tokens / sum(map(len, texts)), "en": tokens / sum(map(len, texts))}


def test_totals_equal_the_tokenizers(spark):
    file = queries.vocabulary_file("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r["group"]: r["tokens"] for r in token_totals.count_tokens(rows, F.col("doc_id"), file).collect()}
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert got == {i: n for i, n in want.items() if n}


def test_the_merge_list_is_not_planned_again_with_later_steps(spark, capsys):
    rows = spark.createDataFrame([(1, "one and two")], "doc_id long, text string")
    token_totals.count_tokens(rows, F.col("doc_id"), queries.vocabulary_file("word_bpe_49k.json")).explain()
    # the list alone has 49,000 pairs
    assert 0 < len(capsys.readouterr().out) < 10_000


def test_the_merge_list_is_not_written_out_in_any_plan(spark, capsys):
    runs = spark.createDataFrame([("one", 1)], "run string, count long")
    token_totals._run_tokens(runs, queries.vocabulary_file("word_bpe_49k.json")).explain(extended=True)
    assert 0 < len(capsys.readouterr().out) < 50_000
