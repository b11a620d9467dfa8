"""Licenses named in texts, found by ordered signature rules.

A text is reduced to its lower-case words. Rules whose keyword occurs are run
as regular expressions. Where matches overlap, the rule that comes first in the
order wins over those whose match lies inside its own or shares a part of it, and
a longer match wins over those of the same license inside it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paceline.llm.license_rules import RULES
from paceline.llm.words import ALNUM

#: Phrases that always count, in each place, whatever other rules find there.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
_FOLD = bytes(b or 32 for b in ALNUM.tolist())
_SCHEMA = "words long, phrases array<struct<first: long, last: long, label: string>>, matches array<struct<first: long, last: long, label: string>>, score double"


@dataclass(frozen=True)
class Rule:
    order: int
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    mention: bool


@cache
def rules(table: str = RULES) -> list[Rule]:
    """The rules of a table, in order; see its module for the format."""
    out = []
    for line in filter(None, table.splitlines()):
        label, keyword, pattern = line.split(" | ", 2)
        regex = re.compile(b"(?<= )(?:" + pattern.lstrip("~").encode() + b")(?= )")
        out.append(Rule(len(out), label, keyword.encode(), regex, pattern[0] == "~"))
    return out


@cache
def _keywords() -> frozenset[bytes]:
    return frozenset(rule.keyword for rule in rules())


def _stretches(found: list[tuple[int, int, Rule]]) -> Iterator[list[tuple[int, int, Rule]]]:
    """Matches in groups that overlap, directly or through others; so a long text with many takes no longer per match."""
    stretch: list[tuple[int, int, Rule]] = []
    reach = 0
    for match in sorted(found, key=lambda f: f[:2]):
        if stretch and match[0] >= reach:
            yield stretch
            stretch = []
        stretch.append(match)
        reach = max(reach, match[1])
    if stretch:
        yield stretch


def _standing(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """The matches left after those that a stronger one holds or cuts into are taken away."""
    stands: list[tuple[int, int, Rule]] = []
    # full names and grants before mentions, then by the order of the rules
    for start, end, rule in sorted(found, key=lambda f: (f[2].mention, f[2].order, f[0])):
        overlapping = [(a, b) for a, b, _ in stands if a < end and start < b]
        if all(start <= a and b <= end and (start, end) != (a, b) for a, b in overlapping):
            stands = [s for s in stands if not (start <= s[0] and s[1] <= end and s[2].label == rule.label)]
            stands.append((start, end, rule))
    return stands


def scan(text: str | None) -> tuple[int, list[tuple[int, int, str]], list[tuple[int, int, str]], float]:
    """Number of words, places of the fixed phrases, matches of the rules that stand, and score.

    Places are (first word, last word, label), words counted from 0.
    """
    words = (text or "").encode().translate(_FOLD).split(b" ")
    words = [w for w in words if w]
    line = b" " + b" ".join(words) + b" "

    phrases = []
    for phrase, label in PHRASES.items():
        at = line.find(sought := f" {phrase} ".encode())
        while at >= 0:
            phrases.append((at + 1, at + len(sought) - 1, label))
            at = line.find(sought, at + 1)

    present = {k for k in _keywords() if k in line}
    found = [(m.start(), m.end(), r) for r in rules() if r.keyword in present for m in r.pattern.finditer(line)] if present else []
    stands = [match for stretch in _stretches(found) for match in _standing(stretch)]
    sure = bool(phrases) or any(not rule.mention for _, _, rule in stands)

    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32) if phrases or stands else []
    word = lambda at: bisect_left(spaces, at) - 1
    places = lambda spans: sorted((word(start), word(end), label) for start, end, label in spans)
    return len(words), places(phrases), places((a, b, label) for a, b, r in stands for label in r.label.split("+")), 1.0 if sure else 0.5 if stands else 0.0


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scan every whole text: (id, words, phrases, matches, score), one row per input row.

    words counts runs of letters, digits and non-ASCII characters. phrases and
    matches list the places (first and last word, label) of the fixed phrases
    and of the rules that stand. The score is 1 for a license's name or grant,
    0.5 for a mere mention, 0 without either. Null and empty texts have no
    words. Repeated rows are scanned alike; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string())]))
        named = lambda places: [dict(zip(("first", "last", "label"), p, strict=True)) for p in places]
        for batch in batches:
            rows = [scan(t.as_py()) for t in batch.column(1)]
            columns = [
                batch.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([named(r[1]) for r in rows], place),
                pa.array([named(r[2]) for r in rows], place), pa.array([r[3] for r in rows], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "words", "phrases", "matches", "score"])

    rows = documents.select(id_column, text_column)
    return rows.mapInArrow(run, f"`{id_column}` {rows.dtypes[0][1]}, {_SCHEMA}")
