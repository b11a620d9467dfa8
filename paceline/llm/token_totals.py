"""Numbers of tokens in a whole corpus, for a word-level byte-pair tokenizer, by DataFrame operations alone.

The corpus is reduced to its distinct words before anything is tokenized. A
tokenizer merges pairs of neighbouring tokens in the order of its merge list.
Only merges whose result occurs in a word can apply to it; a count vectorizer
finds them, and the word's tokens follow by replacing each pair in turn.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, functions as F

from paceline.llm.stored import stored
from paceline.llm.tokens import byte_signs

#: What the tokenizer never merges across: contractions, runs of letters, digits, runs of other signs.
_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{IsWhite_Space}\p{L}\p{N}]+"
#: Bytes of a long run that are searched for merges at a time.
_WINDOW = 256
_DIGITS, _LAST_DIGITS = "0123456789ABCDEF", "ghijklmnopqrstuv"
_LAST = str.maketrans(_DIGITS, _LAST_DIGITS)


def _merges(tokenizer_file: str) -> list[tuple[str, str]]:
    """The pairs of the merge list in order, as `_written` has them."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = json.load(file)["model"]
    end = model["end_of_word_suffix"]
    digits = {sign: f"{byte:02X}" for byte, sign in enumerate(byte_signs())}

    def written(token: str) -> str:
        signs = [digits[s] for s in token.removesuffix(end)]
        return "".join(signs[:-1]) + (signs[-1].translate(_LAST) if token.endswith(end) else signs[-1])

    pairs = [tuple(written(t) for t in (m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    made: set[str] = set()
    for a, b in pairs:
        # only then does one pass over the list apply every merge
        if a + b in made or any(len(t) > 2 and t not in made for t in (a, b)):
            raise ValueError("the merge list uses a token before it is made, or makes one twice")
        made.add(a + b)
    return pairs


def _written(run: str) -> Column:
    """A run's bytes as two digits each; the last byte has digits of its own."""
    digits = F.hex(F.encode(run, "UTF-8"))
    last = F.translate(F.right(digits, F.lit(2)), _DIGITS, _LAST_DIGITS)
    return F.concat(F.left(digits, F.length(digits) - 2), last)


def _run_tokens(runs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace each `run` by `tokens`, the number of its tokens.

    The merge list is a table of one row, which a subquery reads. As a literal it
    would be written out in every text that Spark's driver makes of the plan.
    """
    pairs = _merges(tokenizer_file)
    wholes = [a + b for a, b in pairs]
    longest = max(map(len, wholes)) // 2
    # the vocabulary is in the order of the merge list, and indices come sorted
    lookup = CountVectorizerModel.from_vocabulary(wholes, inputCol="_parts", outputCol="_found")

    def with_merges(rows: DataFrame) -> DataFrame:
        size = (F.length("_bytes") / 2).cast("int")

        def parts_at(at: Column) -> Column:
            lengths = F.sequence(F.lit(2), F.least(size - at, F.lit(longest)))
            return F.transform(lengths, lambda n: F.substring("_bytes", 2 * at + 1, 2 * n))

        parts = F.when(size > 1, F.flatten(F.transform(F.sequence(F.lit(0), size - 2), parts_at))).otherwise(F.array().cast("array<string>"))
        found = lookup.transform(rows.withColumn("_parts", parts))
        return found.withColumn("_merges", F.unwrap_udt("_found")["indices"]).drop("_parts", "_found")

    runs = runs.withColumn("_bytes", _written("run"))
    short, long = (runs.where(c) for c in (F.length("_bytes") <= 2 * _WINDOW, F.length("_bytes") > 2 * _WINDOW))
    # windows overlap, so that each token lies in one as a whole
    starts = F.sequence(F.lit(1), F.length("_bytes"), F.lit(2 * _WINDOW))
    windows = long.select(F.xxhash64("run").alias("_key"), F.explode(F.transform(starts, lambda at: F.substring("_bytes", at, F.lit(2 * (_WINDOW + longest))))).alias("_bytes"))
    found = with_merges(windows).select("_key", F.explode("_merges").alias("_merge")).groupBy("_key").agg(F.sort_array(F.collect_set("_merge")).alias("_merges"))
    long = stored(long.withColumn("_key", F.xxhash64("run")).join(found, "_key", "left").drop("_key"), "long_runs")

    listed = stored(runs.sparkSession.createDataFrame(pa.table({"pairs": [[f"<{a}><{b}>" for a, b in pairs]]})), "merge_list")
    # used only once, the list is looked up where it is and not copied into every row
    rows = with_merges(short).unionByName(long).withColumn("_pairs", listed.scalar())
    usable = F.transform(F.coalesce("_merges", F.array().cast("array<int>")), lambda rank: F.get("_pairs", rank))
    merged = F.aggregate(usable, F.regexp_replace("_bytes", "(..)", "<$1>"), lambda text, pair: F.replace(text, pair, F.replace(pair, F.lit("><"), F.lit(""))))
    opened = F.length(F.translate(merged, f">{_DIGITS}{_LAST_DIGITS}", ""))
    kept = [c for c in runs.columns if c not in ("run", "_bytes")]
    return rows.select(*kept, opened.cast("long").alias("tokens"))


def count_tokens(documents: DataFrame, group: Column, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """The tokens of all texts of each group: (group, tokens).

    Groups whose texts have no token are missing. Counts equal the tokenizer's
    own for texts in composed form (NFC), which it would bring others into.
    """
    words = documents.select(group.alias("group"), F.explode(F.split(text_column, " ")).alias("word")).groupBy("group", "word").count()
    # a special token is one token, as a control character by itself is
    plain = F.lower(F.regexp_replace("word", r"<\|(?:start|end)oftext\|>", " \u0001 "))
    runs = words.select("group", "count", F.explode(F.regexp_extract_all(plain, F.lit(_RUNS), F.lit(0))).alias("run"))
    runs = stored(runs.groupBy("group", "run").agg(F.sum("count").alias("count")), "runs")
    counted = stored(_run_tokens(runs, tokenizer_file), "run_tokens")
    return counted.groupBy("group").agg(F.sum(F.col("count") * F.col("tokens")).alias("tokens"))
