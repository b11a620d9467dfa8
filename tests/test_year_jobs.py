"""Yearly reviews, goal chances, change ledger and resync plans against plain rules."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from paceline.operators import chance, coverage, ledger
from paceline.operators.replay import run_verdicts
from paceline.plans import coverage as coverage_jobs
from paceline.plans import history, upsert
from paceline.schema import ACTIVITY_SCHEMA, ATHLETE_SCHEMA, STAGED_SCHEMA
from tests import bruteforce as bf
from tests.compare import assert_same_rows
from tests.tables import activity, instant, write_activities, write_athletes

PERIOD = (dt.date(2020, 1, 1), dt.date(2025, 7, 1))


def test_year_in_review_ties_and_missing_values(spark, tmp_path):
    rows = [
        activity(1, "2025-01-01T20:00:00Z", 5_000),  # Wednesday: its week began in the year before
        activity(2, "2025-01-02T20:00:00Z", None),
        activity(3, "2025-02-03T20:00:00Z", 5_000),
        activity(4, "2025-02-04T20:00:00Z", 0),
        activity(5, "2024-03-01T20:00:00Z", None),
    ]
    write_activities(spark, str(tmp_path), rows)
    write_athletes(spark, str(tmp_path), [])
    found = {r["year"]: r for r in history.year_in_review(spark, str(tmp_path)).collect()}
    assert (found[2025]["best_week"], found[2025]["best_week_km"]) == (dt.date(2024, 12, 30), 5.0)
    assert (found[2025]["streak_days"], found[2025]["streak_start"]) == (2, dt.date(2025, 1, 1))
    assert (found[2024]["km"], found[2024]["best_week"], found[2024]["streak_days"]) == (None, None, 1)


def exact_odds(daily: list[int], draws: int) -> np.ndarray:
    """Probability of every total of `draws` draws from whole-numbered days."""
    one = np.bincount(daily) / len(daily)
    total = np.ones(1)
    for _ in range(draws):
        total = np.convolve(total, one)
    return total


@pytest.mark.parametrize("daily", [[0] * 364 + [40], [0] * 200 + [5] * 100 + [12] * 65, [0] * 365, list(range(10)) * 36 + [30] * 5])
def test_goal_odds_match_the_exact_distribution(daily):
    total = exact_odds(daily, 183)
    below = np.concatenate([[0], np.cumsum(total)])  # below[v] = P(total < v)
    for goal in (0, 1, 40, int((total * np.arange(len(total))).sum())):
        found, low, high = chance.goal_odds(np.array([daily], float), np.array([7.0]), np.array([goal + 7.0]), 183)[0]
        assert found == pytest.approx(1 - below[min(goal, len(total))], abs=0.02)
        for value, q in ((int(low) - 7, 0.1), (int(high) - 7, 0.9)):
            assert below[value] <= q + 0.02 and below[value + 1] >= q - 0.02


def test_goal_chance_covers_every_athlete(spark, odd):
    rows = history.goal_chance(spark, odd).collect()
    everyone = {r["athlete_id"] for name in ("activities", "athletes") for r in bf.load(odd, name)}
    assert sorted(r["athlete_id"] for r in rows) == sorted(everyone)
    totals = {r["athlete_id"]: r["km"] for r in history.year_in_review(spark, odd).where("year = 2025").collect()}
    for r in rows:
        assert r["total_km"] == pytest.approx(totals.get(r["athlete_id"]) or 0.0)
        assert r["low_km"] <= r["high_km"] and 0 <= r["chance"] <= 1


def replayed_changes(table: list[dict], staged: list[dict]) -> list[tuple]:
    """The ledger by applying one run after another to a list of rows."""

    def years(rows):
        sums = defaultdict(Decimal)
        for r in rows:
            if r["activity_type"] != "Run" or r["distance"] is None or r["start_date"] is None:
                continue
            day = r["start_date"].replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("US/Pacific")).date()
            if PERIOD[0] <= day < PERIOD[1]:
                sums[r["athlete_id"], day.year] += r["distance"]
        return sums

    by_id, runs, out = defaultdict(list), defaultdict(list), []
    total = years(table)
    for r in table:
        by_id[r["id"]].append(r)
    for r in staged:
        if r["id"] is not None:
            runs[r["run_id"]].append(r)
    for run in sorted(runs):
        copies = Counter(r["id"] for r in runs[run])
        if any(n > 1 and i in by_id for i, n in copies.items()):
            continue
        new, edited = defaultdict(Decimal), defaultdict(Decimal)
        inserted = defaultdict(list)
        for r in runs[run]:
            if r["id"] in by_id:
                for k, v in years(by_id[r["id"]]).items():
                    edited[k] -= v
                by_id[r["id"]] = [r] * len(by_id[r["id"]])
                for k, v in years(by_id[r["id"]]).items():
                    edited[k] += v
            else:
                inserted[r["id"]].append(r)
                for k, v in years([r]).items():
                    new[k] += v
        by_id.update(inserted)
        for k in new.keys() | edited.keys():
            total[k] += new[k] + edited[k]
            if new[k] or edited[k]:
                out.append((run, *k, new[k], edited[k], total[k]))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_ledger(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = replayed_changes(bf.load(data_dir, "activities"), bf.load(data_dir, "staged_activities"))
    assert expected
    assert_same_rows(upsert.distance_change_ledger(spark, data_dir).collect(), expected)


def test_change_ledger_with_copies_and_rejected_runs(spark):
    at = "2024-05-05T12:00:00Z"
    table = [activity(1, at, 10), activity(1, at, 30, athlete_id=2), activity(None, at, 1)]
    runs = {
        1: [activity(1, at, 7), activity(5, at, 2), activity(5, at, 4, athlete_id=2)],  # 5 begins with two copies
        2: [activity(5, at, 9), activity(5, at, 9)],  # rejected: 5 exists by now
        3: [activity(5, at, 3), activity(None, at, 99)],
        4: [activity(5, at, 3, "Ride"), activity(1, "2023-01-01T12:00:00Z", 7)],
        5: [activity(5, at, None)],
    }
    staged = [(run, instant(at), *row) for run, rows in runs.items() for row in rows]
    table_, staged_ = spark.createDataFrame(table, ACTIVITY_SCHEMA), spark.createDataFrame(staged, STAGED_SCHEMA)
    applied = run_verdicts(table_, staged_).where("ok").selectExpr("run as run_id")
    found = ledger.distance_changes(table_, staged_.join(applied, "run_id", "left_semi"), "Run", "US/Pacific", PERIOD).collect()
    names = [f.name for f in ACTIVITY_SCHEMA.fields]
    as_dict = lambda row: dict(zip(names, row)) | {"start_date": row[1].replace(tzinfo=None)}
    expected = replayed_changes([as_dict(r) for r in table], [as_dict(r[2:]) | {"run_id": r[0]} for r in staged])
    assert {r[0] for r in expected} == {1, 3, 4}
    assert_same_rows(found, expected)


def planned(rows: list[dict], athletes: list[dict], period, capacity: int) -> list[tuple]:
    """Windows by walking over every date of every athlete."""
    counts = defaultdict(Counter)
    dated = [(r["athlete_id"], r["id"], r["start_date"].date()) for r in rows if r["start_date"]]
    for owner, _, day in [r for r in dated if r[1] is None] + list({r for r in dated if r[1] is not None}):
        counts[owner][day] += 1
    out = []
    for owner in {r["athlete_id"] for r in rows} | {r["athlete_id"] for r in athletes}:
        day = period[0]
        while day < period[1]:
            start, held = day, counts[owner][day]
            day += dt.timedelta(days=1)
            while day < period[1] and held + counts[owner][day] <= capacity:
                held += counts[owner][day]
                day += dt.timedelta(days=1)
            out.append((owner, start, day, held, held <= capacity))
    return out


@pytest.mark.parametrize("capacity", [1, 3, 50])
def test_resync_windows(spark, odd, capacity):
    read = lambda name, schema: spark.read.schema(schema).parquet(f"{odd}/{name}.parquet")
    found = coverage.fitting_windows(read("activities", ACTIVITY_SCHEMA), read("athletes", ATHLETE_SCHEMA), PERIOD, capacity)
    assert_same_rows(found.collect(), planned(bf.load(odd, "activities"), bf.load(odd, "athletes"), PERIOD, capacity))


def test_full_resync_plan(spark, sf001):
    expected = planned(bf.load(sf001, "activities"), bf.load(sf001, "athletes"), PERIOD, 9_900)
    assert_same_rows(coverage_jobs.full_resync_plan(spark, sf001).collect(), expected)
