"""Page bodies and field texts in every valid JSON form, and long chains of runs."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from paceline.operators.replay import run_verdicts
from paceline.schema import ACTIVITY_SCHEMA
from paceline.sources.pages import parse_bodies, records


def test_number_text_is_kept_as_written(spark):
    body = '\t[ {"id": 7, "distance": 5000.50, "elapsed_time":1e3, "moving_time" : 123456789012345678.123456789,' \
        ' "total_elevation_gain": "12", "name": "a \\"distance\\": 5 b", "athlete": {"id": 42}} ]\r\n'
    pages = spark.createDataFrame([(1, 1, 200, body)], "run_id long, page_no int, http_status int, body string")
    row = records(parse_bodies(pages)).first()
    assert (row["id"], row["distance"], row["elapsed_time"]) == ("7", "5000.50", "1e3")
    assert row["moving_time"] == "123456789012345678.123456789"
    assert (row["total_elevation_gain"], row["name"], row["athlete_ref"]) == ("12", 'a "distance": 5 b', "42")


def test_every_run_of_a_long_chain_is_decided(spark):
    """Run k repeats an id that run k - 1 holds once, so each outcome waits for the one before."""
    rows = []
    for k in range(1, 15):
        rows += [(k, k), (k, k - 1), (k, k - 1)] if k > 1 else [(k, k)]
    day = datetime(2025, 1, 1)
    batches = spark.createDataFrame([(r, i, day) for r, i in rows], "run_id long, id long, start_date timestamp")
    got = {r["run"]: r["ok"] for r in run_verdicts(spark.createDataFrame([], ACTIVITY_SCHEMA), batches).collect()}
    held, want = set(), {}
    for k in range(1, 15):
        ids = [i for r, i in rows if r == k]
        want[k] = not any(ids.count(i) > 1 and i in held for i in ids)
        held |= set(ids) if want[k] else set()
    assert got == want


# Made-up page bodies: valid arrays, and texts that are none though some begin and end like one.
BODIES = [
    "[]", '[{"id": 1}]', ' [1, "a"] \n', "[[[]]]", "[null]", "[1e5, -0.5]", '["{\\"id\\": 1}", {"id": 2}]', '[{"id": 1, "id": 2}]',
    '[{"id": 1}] [{"id": 2}]', "[] []", "[],[]", "[]] [[]", '[1], "b": [2]', '[1]}, {"a": [1]', "[1] x]", "[]\x00", "﻿[]",
    '[{"id": 01}]', '[{"id": 5-3}]', '[{"id": --1}]', '[{"id": NaN}]', "[Infinity]", "[+1]", "[1.]", "[.5]", "[0x1]", "[-]",
    "[{'id': 1}]", "[{id: 1}]", "[1,]", '[{"id": 1,}]', '[{"id" 1}]', '[{"id": 1}{"id": 2}]', "[tru]", '["a\tb"]', '["\\x"]', '["a',
    "[/* 1 */]", "[[]", "[} ]", "[", "]", "", "null", '{"a": []}', '"[]"', "Bad Gateway",
]


def _whole_array(body):
    def no_number(name):
        raise ValueError(name)

    try:
        value = json.loads(body, parse_constant=no_number)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def test_only_bodies_that_are_one_valid_array_count(spark):
    pages = spark.createDataFrame([(i, 1, 200, b) for i, b in enumerate(BODIES)], "run_id long, page_no int, http_status int, body string")
    parsed = parse_bodies(pages)
    sizes = {r["run_id"]: r["n"] for r in parsed.select("run_id", F.size("elements").alias("n")).collect() if r["n"] is not None and r["n"] >= 0}
    arrays = {i: a for i, b in enumerate(BODIES) if (a := _whole_array(b)) is not None}
    assert sizes == {i: len(a) for i, a in arrays.items()} and len(arrays) == 8
    ids = sorted((r["run_id"], r["position"], r["id"]) for r in records(parsed).collect())
    assert ids == [(i, k, str(e["id"])) for i, a in arrays.items() for k, e in enumerate(a) if isinstance(e, dict)]
