"""Quality rules from the distance of a text's make-up to that of its language.

A reference holds, for each language of a corpus, the shares of character
classes and of its most common words. A document is compared with every
language, and its smallest Jensen-Shannon distance counts. Texts too short for
a fair histogram are let through. Before that, plain counts of words, symbols
and repeats rule out short and repetitive texts.

Everything is built from column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

WORD = r"[^\x20\x09-\x0D]"
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Character classes that are counted; all other characters form one more class.
#: Letters and digits are counted as A and 0, which stand for their kind.
CLASSES = {"upper": "A", "digit": "0", "space": SPACE, "stop": ".,;:", "mark": "!?", "symbol": SYMBOLS + "@=+^~_/{}[]"}
WINDOW = 8


@dataclass(frozen=True)
class Reference:
    """A language's shares of the character classes and of its common words."""

    classes: list[float]
    words: dict[str, float]


@dataclass(frozen=True)
class Limits:
    """Largest distances (0 to 1), and the characters and words from which on they apply."""

    classes: float = 0.27
    words: float = 0.365
    min_chars: int = 200
    min_words: int = 100


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _signs(text: Column) -> Column:
    """The text without a-z, with A for A-Z and 0 for digits: what is left to count is short."""
    return F.replace(F.mask(text, F.lit("A"), F.lit("a"), F.lit("0")), F.lit("a"), F.lit(""))


def _count(signs: Column, characters: str) -> Column:
    """How many of the given ASCII characters there are."""
    found = [F.octet_length(signs) - F.octet_length(F.replace(signs, F.lit(c), F.lit(""))) for c in characters]
    return sum(found[1:], found[0])


def _class_counts(text: Column, signs: Column) -> Column:
    """An array with the count of each class, the rest last."""
    counts = F.array(*(_count(signs, c) for c in CLASSES.values()))
    return _let(counts, lambda c: F.concat(c, F.array(F.length(text) - F.aggregate(c, F.lit(0), lambda a, b: a + b))))


def language_references(documents: DataFrame, common_words: int = 60) -> dict[str, Reference]:
    """References of all languages in column lang, counted over all documents.

    The result is small: one entry per language. Null texts and languages are
    left out. The shares of common words come from a frequent-items sketch.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    names = [f"c{k}" for k in range(len(CLASSES) + 1)]
    classes = known.withColumn("signs", _signs(F.col("text"))).select("lang", _class_counts(F.col("text"), F.col("signs")).alias("counts"))
    classes = classes.groupBy("lang").agg(*(F.sum(F.col("counts")[k]).alias(n) for k, n in enumerate(names)))
    sums = {r["lang"]: [float(r[n]) for n in names] for r in classes.collect()}
    words = known.select("lang", F.explode(_words(F.lower("text"))).alias("word"))
    top = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {common_words}, 4096)").alias("top"), F.count("*").alias("n")).collect()
    shares = {r["lang"]: {t["item"]: t["count"] / r["n"] for t in r["top"]} for r in top}
    return {lang: Reference([c / max(sum(counts), 1) for c in counts], shares.get(lang, {})) for lang, counts in sorted(sums.items())}


def _gap(p: Column, q: Column) -> Column:
    """One outcome's part of twice the Jensen-Shannon divergence, in bits."""
    middle = (p + q) / 2

    def part(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)

    return part(p) + part(q)


def _total(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)


def _distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence / 2, F.lit(0.0)))


def _class_distance(text: Column, signs: Column, references: dict[str, Reference]) -> Column:
    """Smallest distance between a text's character classes and a language's."""
    known = F.array(*(F.array(*map(F.lit, r.classes)) for r in references.values()))
    shares = F.transform(_class_counts(text, signs), lambda c: c / F.greatest(F.length(text), F.lit(1)))
    return _let(shares, lambda p: F.array_min(F.transform(known, lambda q: _distance(_total(F.zip_with(p, q, _gap))))))


def _word_distance(words: Column, references: dict[str, Reference]) -> Column:
    """Distance between a text's common words, all others being one outcome, and its language's.

    The text's language is the one whose common words make up most of it.
    """
    shares = [r.words for r in references.values() if r.words]
    size = F.greatest(F.size(words), F.lit(1))

    def to(reference: dict[str, float], hits: Column) -> Column:
        chances = F.create_map(*(F.lit(x) for pair in reference.items() for x in pair))
        own = F.filter(hits, lambda w: w.isin(list(reference)))

        def sum_up(found: Column) -> Column:
            def add(total: Column, word: Column) -> Column:
                p, q = (F.size(found) - F.size(F.array_remove(found, word))) / size, F.element_at(chances, word)
                return _let(F.struct(p.alias("p"), q.alias("q")), lambda x: total + _gap(x["p"], x["q"]) - x["q"])

            # a common word that the text lacks adds its own share
            met = F.aggregate(F.array_distinct(found), F.lit(sum(reference.values())), add)
            return _distance(met + _gap(1 - F.size(found) / size, F.lit(1 - sum(reference.values()))))

        return _let(own, sum_up)

    def nearest(hits: Column) -> Column:
        counts = F.array(*(F.size(F.filter(hits, lambda w: w.isin(list(x)))) for x in shares))

        def choose(c: Column) -> Column:
            most = F.array_position(c, F.array_max(c))
            chosen = F.when(most == 1, to(shares[0], hits))
            for k, reference in enumerate(shares[1:], 2):
                chosen = chosen.when(most == k, to(reference, hits))
            return chosen

        return _let(counts, choose)

    common = sorted({w for x in shares for w in x})
    return _let(F.filter(F.transform(words, F.lower), lambda w: w.isin(common)), nearest)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight found twice or more in the text."""
    def doubled(codes: Column, size: int) -> Column:
        """Codes of windows of twice the size."""
        later = lambda c: F.zip_with(F.slice(c, 1, F.size(c) - size), F.slice(c, size + 1, F.size(c)), lambda a, b: F.xxhash64(a, b))
        return _let(codes, later)

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("at"))))

        def twice(s: Column) -> Column:
            same = F.filter(s, lambda x, i: F.coalesce(x["hash"] == F.get(s, i - 1)["hash"], F.lit(False)) | F.coalesce(x["hash"] == F.get(s, i + 1)["hash"], F.lit(False)))
            return F.array_sort(F.transform(same, lambda x: x["at"]))

        start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("sum"))
        step = lambda s, at: F.struct((at + WINDOW).alias("end"), (s["sum"] + at + WINDOW - F.greatest(at, s["end"])).alias("sum"))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), F.aggregate(_let(placed, twice), start, step, lambda s: s["sum"])).otherwise(0)

    codes = doubled(doubled(doubled(words, 1), 2), 4)
    return F.when(F.size(words) > WINDOW, _let(codes, covered)).otherwise(0).cast("long")


def judge_documents(documents: DataFrame, references: dict[str, Reference], limits: Limits = Limits(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure and judge every whole text, one row per input row.

    Columns: id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, class_distance, word_distance and kept. A null text counts as
    empty and so fails for having under 20 words. Without references, the
    distances are null and don't count. Repeated rows are judged alike; other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    far = any(r.words for r in references.values())

    def of_words(words: Column) -> Column:
        distance = _word_distance(words, references) if far else F.lit(None).cast("double")
        return F.struct(F.size(words).cast("long").alias("n_words"), _repeated_words(words).alias("n_repeat_words"), distance.alias("word_distance"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def of_signs(signs: Column) -> Column:
        distance = _class_distance(text, signs, references) if references else F.lit(None).cast("double")
        return F.struct(_count(signs, SPACE).alias("spaces"), _count(signs, SYMBOLS).cast("long").alias("n_symbols"), distance.alias("class_distance"))

    measured = documents.select(
        F.col(id_column), F.length(text).alias("chars"), _let(_words(text), of_words).alias("w"), _let(_signs(text), of_signs).alias("s"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    rows = measured.select(id_column, "chars", "w.n_words", (F.col("chars") - F.col("s.spaces")).cast("long").alias("word_chars"), "s.n_symbols", "n_dup_lines", "w.n_repeat_words", "s.class_distance", "w.word_distance")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    odd = (F.col("chars") >= limits.min_chars) & (F.col("class_distance") > limits.classes)
    strange = (F.col("n_words") >= limits.min_words) & (F.col("word_distance") > limits.words)
    kept = ~failed & ~F.coalesce(odd, F.lit(False)) & ~F.coalesce(strange, F.lit(False))
    return rows.select(id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), kept.alias("kept"), "class_distance", "word_distance")
