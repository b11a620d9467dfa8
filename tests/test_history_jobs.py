"""Outings, repairs, pace history and run coverage against plain SQL and Python rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paceline.operators import coverage, outings, pace, repair
from paceline.plans import coverage as coverage_jobs
from paceline.plans import history, quality, streams, upsert
from paceline.schema import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA, PAGE_SCHEMA, SYNC_RUN_SCHEMA
from tests import bruteforce as bf
from tests.compare import assert_same_rows, duck
from tests.tables import activity, instant, write_activities, write_athletes

COLUMNS = ", ".join(ACTIVITY_COLUMNS)

OUTINGS = """
with rec as (
  select distinct * from activities where activity_type = 'Run' and start_date is not null and elapsed_time > 0
), timed as (
  select *, epoch_us(start_date)::hugeint * 1000 as s, epoch_us(start_date)::hugeint * 1000 + (elapsed_time * 1000000000)::hugeint as e from rec
), marked as (
  select *, coalesce(s >= max(e) over (partition by athlete_id order by s, e rows between unbounded preceding and 1 preceding), true) as opens from timed
), numbered as (
  select *, sum(opens::int) over (partition by athlete_id order by s, e rows unbounded preceding) as outing from marked
)
select athlete_id, min(start_date), count(*), sum(distance), sum(distance) - max(distance)
from numbered group by athlete_id, outing having count(*) > 1
"""


def test_repeated_outings(spark, odd):
    assert_same_rows(quality.double_recorded_runs(spark, odd).collect(), duck(odd, OUTINGS))


def test_outing_over_midnight_and_touching_runs(spark):
    day = lambda text: f"2025-01-{text}Z"
    rows = [
        (1, instant(day("01T23:00:00")), Decimal(9), Decimal(200_000), None, None, "Run", 7),  # lasts beyond 3 January
        activity(2, day("02T10:00:00"), 5, athlete_id=7),
        activity(3, day("04T05:00:00"), 4, athlete_id=7),
        activity(4, day("10T10:00:00"), 5, athlete_id=7),
        activity(5, day("10T10:10:00"), 5, athlete_id=7),  # starts as the one before ends
    ]
    found = outings.repeated_outings(spark.createDataFrame(rows, ACTIVITY_SCHEMA)).collect()
    assert [(r["recordings"], r["total_distance"], r["extra_distance"]) for r in found] == [(3, 18, 9)]


def test_repair(spark, odd):
    expected = f"""
    with rows as (select distinct {COLUMNS} from activities),
    disputed as (select id from rows where id is not null group by id having count(*) > 1),
    newest as (select distinct {COLUMNS} from staged_activities s
               where id in (from disputed) and run_id = (select max(run_id) from staged_activities t where t.id = s.id)),
    agreed as (select id from newest group by id having count(*) = 1)
    select {COLUMNS}, coalesce(id in (from disputed), false) from rows where id is null or id not in (from agreed)
    union all select {COLUMNS}, false from newest where id in (from agreed)
    """
    table = upsert.repair_activity_table(spark, odd)
    assert_same_rows(table.collect(), duck(odd, expected))
    staged = spark.read.parquet(f"{odd}/staged_activities.parquet")
    again = repair.repaired(table, staged)
    assert_same_rows(again.collect(), table.collect())


def test_pace_history(spark):
    rows = [activity(1, "2024-01-03T12:00:00Z", 10_000), activity(2, "2024-12-30T12:00:00Z", 5_000), activity(3, "2025-06-29T12:00:00Z", None)]
    runs = spark.createDataFrame(rows, ACTIVITY_SCHEMA).withColumn("goal_km", F.lit(100.0))
    period = (dt.date(2020, 1, 1), dt.date(2025, 7, 1))
    found = {r["report_date"]: tuple(r)[2:] for r in pace.weekly_history(runs, "UTC", period, ["athlete_id"]).collect()}
    assert len(found) == 53 + 26
    assert found[dt.date(2024, 1, 1)] == (None, None, None)
    assert found[dt.date(2024, 1, 8)] == (10.0, 10 * 365 / 8, 90 / 357)
    assert found[dt.date(2024, 12, 30)] == (10.0, 10.0, None)  # day 365 of a leap year, its own run not yet counted
    assert found[dt.date(2025, 6, 30)] == (None, None, None)


def test_pace_history_ends_at_the_yearly_total(spark, odd):
    last = history.goal_pace_history(spark, odd).where("report_date = '2025-06-30'").select("athlete_id", "total_km")
    half_year = history.local_totals(spark, odd).where("metres is not null").select("athlete_id", (F.col("metres") / 1000).cast("double").alias("km"))
    # 30 June itself is a report day and counts from the next one on
    assert last.join(half_year, "athlete_id").where("total_km > km + 1e-9").isEmpty()
    assert last.count() >= half_year.count()


def test_uncovered_ranges(spark):
    runs = spark.createDataFrame(
        [(1, 7, instant("2020-01-03T00:00:00Z"), instant("2020-01-05T00:00:00Z")),
         (2, 7, instant("2020-01-04T00:00:00Z"), instant("2020-01-06T00:00:00Z")),
         (3, 7, instant("2020-01-09T00:00:00Z"), instant("2020-01-08T00:00:00Z")),  # an empty window
         (4, 8, instant("2019-01-01T00:00:00Z"), instant("2021-01-01T00:00:00Z"))],
        "run_id bigint, athlete_id bigint, window_start timestamp, window_end timestamp",
    )
    athletes = spark.createDataFrame([(7,), (8,), (9,)], "athlete_id bigint")
    day = lambda d: dt.date(2020, 1, d)
    found = coverage.uncovered_ranges(runs, athletes, (day(1), day(11))).collect()
    assert sorted(map(tuple, found)) == [(7, day(1), day(3)), (7, day(6), day(11)), (9, day(1), day(11))]


def test_run_outcomes_and_vanished_activities(spark, odd):
    outcomes = coverage_jobs.sync_run_outcomes(spark, odd).collect()
    status, _ = bf.sync_batches(odd)
    assert {r["run_id"]: r["status"] for r in outcomes} == status
    assert all((r["result"] is None) == (r["status"] != "ok") for r in outcomes)

    pages = bf.load(odd, "activity_pages")
    ends = {run: walked[2] for run, walked in bf.walk(pages, list(status)).items()}
    returned = {(r["run_id"], bf.to_bigint(r["id"])) for r in bf.records(pages) if status.get(r["run_id"]) == "ok" and r["page_no"] < ends[r["run_id"]]}
    sound = [r for r in outcomes if r["status"] == "ok"]
    expected = []
    for row in bf.load(odd, "activities"):
        start = row["start_date"]
        if row["id"] is None or start is None:
            continue
        at = start.replace(tzinfo=None)
        covering = [r["run_id"] for r in sound if r["athlete_id"] == row["athlete_id"] and r["window_start"] <= at < r["window_end"]]
        if covering and (max(covering), row["id"]) not in returned:
            expected.append((row["id"], max(covering)))
    gone = coverage_jobs.activities_gone_upstream(spark, odd).select("id", "run_id").collect()
    assert sorted(map(tuple, gone)) == sorted(expected)


def test_a_run_that_repeats_a_known_id_covers_nothing(spark, tmp_path):
    folder = str(tmp_path)
    write_activities(spark, folder, [activity(1, "2024-01-09T12:00:00Z", 5_000, athlete_id=7)])
    write_athletes(spark, folder, [(7, None, None)])
    started = {1: instant("2024-01-10T09:00:00Z"), 2: instant("2024-05-05T09:00:00Z")}
    # feeds made up for this test: the first returns the known activity twice
    record = '{"id": %d, "start_date": "%s", "distance": 5000, "type": "Run"}'
    bodies = {1: [record % (1, "2024-01-09T12:00:00Z")] * 2, 2: [record % (2, "2024-05-04T12:00:00Z")]}
    pages = [(run, page, at, 200, body) for run, at in started.items() for page, body in ((1, f"[{', '.join(bodies[run])}]"), (2, "[]"))]
    spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(f"{folder}/activity_pages.parquet")
    spark.createDataFrame([(run, 7, None, None, at) for run, at in started.items()], SYNC_RUN_SCHEMA).write.parquet(f"{folder}/sync_runs.parquet")

    outcomes = {r["run_id"]: r for r in coverage_jobs.sync_run_outcomes(spark, folder).collect()}
    assert {run: (r["status"], r["result"]) for run, r in outcomes.items()} == {1: ("ok", "repeated_id"), 2: ("ok", "applied")}
    covered = [outcomes[2][edge].date() for edge in ("window_start", "window_end")]
    plan = sorted(map(tuple, coverage_jobs.backfill_plan(spark, folder).collect()))
    assert plan == [(7, dt.date(2020, 1, 1), covered[0]), (7, covered[1], dt.date(2025, 7, 1))]


def test_quarantine_report_restarts_without_repeats(spark, odd, tmp_path):
    first = streams.streaming_quarantine_report(spark, odd, str(tmp_path / "job")).collect()
    again = streams.streaming_quarantine_report(spark, odd, str(tmp_path / "job")).collect()
    assert_same_rows(first, again)
    status, _ = bf.sync_batches(odd)
    landed = {r["run_id"] for r in bf.load(odd, "activity_pages")}
    failed = {r["run_id"]: r["reason"] for r in first if r["source"] == "pages"}
    assert failed == {run: status.get(run, "unknown_run") for run in landed if status.get(run) != "ok"}
    nulls = [r for r in bf.load(odd, "staged_activities") if r["id"] is None]
    assert sum(r["reason"] == "null_id" for r in first) == len(nulls)
