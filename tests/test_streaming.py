"""Streaming jobs: order-independent results, several micro-batches and restarts.

Staged runs and landed pages are copied from the odd test tables into
per-run files in a scratch folder, landed in a shuffled order, so micro-batches
hold several runs and some runs arrive after newer ones.
"""

import os
import random

import pyarrow.parquet as pq
import pyarrow.compute as pc
import pytest

from pyspark.sql import functions as F

from paceline.plans import streams
from paceline.schema import ACTIVITY_SCHEMA
from paceline.sources.tables import read_table, table_path
from paceline.streaming.page_stream import PageIngest
from paceline.streaming.sources import stream_folder
from paceline.streaming.upsert_stream import StagedUpsert, run_stream
from paceline.streaming.weekly_refresh import WeeklyRefresh, weekly_by_athlete
from tests import bruteforce as bf
from tests.compare import assert_same_rows
from tests.tables import activity, instant, write_activities, write_athletes


def land_by_run(src: str, dest: str, runs: list[int], start: int = 0) -> None:
    """Write each run's rows of table file `src` as its own file in `dest`, in the given order."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    for i, run in enumerate(runs):
        part = table.filter(pc.equal(table["run_id"], run))
        path = os.path.join(dest, f"part-{start + i:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + start + i, 1_000_000 + start + i))


def expected_stream_table(data_dir: str) -> list[tuple]:
    table = bf.table_rows(data_dir)
    runs = {}
    for r in bf.load(data_dir, "staged_activities"):
        if r["id"] is not None:
            runs.setdefault(r["run_id"], []).append(tuple(r[c] for c in bf.COLS))
    for _, rows in sorted(runs.items()):
        table, _ = bf.merge(table, rows)
    return table


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


def staged_run_ids(data_dir):
    return sorted({r["run_id"] for r in bf.load(data_dir, "staged_activities")})


def test_upsert_stream_out_of_order_and_restart(spark, odd_dir, tmp_path):
    runs = staged_run_ids(odd_dir)
    random.Random(7).shuffle(runs)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    handler = StagedUpsert(root, table_path(odd_dir, "activities"))
    half = len(runs) // 2
    land_by_run(table_path(odd_dir, "staged_activities"), landing, runs[:half])
    run_stream(stream_folder(spark, landing, "staged_activities", 3), handler, f"{root}/checkpoint").awaitTermination()
    land_by_run(table_path(odd_dir, "staged_activities"), landing, runs[half:], start=half)
    run_stream(stream_folder(spark, landing, "staged_activities", 3), handler, f"{root}/checkpoint").awaitTermination()
    assert_same_rows(handler.table(spark).read().collect(), expected_stream_table(odd_dir))
    assert handler.table(spark).step() >= 2
    quarantined = handler.quarantine(spark)
    nulls = sum(1 for r in bf.load(odd_dir, "staged_activities") if r["id"] is None)
    assert quarantined.where("reason = 'null_id'").count() == nulls


def test_replayed_epoch_is_not_applied_twice(spark, odd_dir, tmp_path):
    root = str(tmp_path / "job")
    handler = StagedUpsert(root, table_path(odd_dir, "activities"))
    staged = read_table(spark, odd_dir, "staged_activities")
    handler(staged, 0)
    once = handler.table(spark).read().collect()
    handler(staged, 0)
    assert len(list((tmp_path / "job" / "table").glob("rows-*"))) == 1
    assert_same_rows(handler.table(spark).read().collect(), once)
    assert_same_rows(once, expected_stream_table(odd_dir))


def test_weekly_refresh_matches_recomputation(spark, odd_dir, tmp_path):
    runs = staged_run_ids(odd_dir)
    random.Random(11).shuffle(runs)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    land_by_run(table_path(odd_dir, "staged_activities"), landing, runs)
    handler = WeeklyRefresh(root, table_path(odd_dir, "activities"), table_path(odd_dir, "athletes"))
    run_stream(stream_folder(spark, landing, "staged_activities", 5), handler, f"{root}/checkpoint").awaitTermination()
    final = handler.table(spark).read()
    want = weekly_by_athlete(final, read_table(spark, odd_dir, "athletes")).collect()
    assert_same_rows(handler.weekly(spark).collect(), want)


def test_a_lost_catalog_loses_no_rows(spark, odd_dir, tmp_path):
    """Without a metastore, a new application doesn't know the current table; the log still has every run."""
    handler = StagedUpsert(str(tmp_path / "job"), table_path(odd_dir, "activities"))
    staged = read_table(spark, odd_dir, "staged_activities")
    middle = staged.agg({"run_id": "avg"}).first()[0]
    handler(staged.where(staged["run_id"] < middle), 0)
    spark.sql(f"DROP VIEW {handler.table(spark).name}")
    handler(staged.where(staged["run_id"] >= middle), 1)
    assert_same_rows(handler.table(spark).read().collect(), expected_stream_table(odd_dir))


class StopsBeforeRefresh(WeeklyRefresh):
    def after_switch(self, *_):
        raise RuntimeError("stopped")


def test_weekly_refresh_catches_up_after_a_stop(spark, odd_dir, tmp_path):
    """A job that stops between switching the table and refreshing the weeks loses neither weeks nor quarantine."""
    args = str(tmp_path / "job"), table_path(odd_dir, "activities"), table_path(odd_dir, "athletes")
    staged = read_table(spark, odd_dir, "staged_activities")
    middle = staged.agg({"run_id": "avg"}).first()[0]
    handler = WeeklyRefresh(*args)
    handler(staged.where(staged["run_id"] < middle), 0)
    with pytest.raises(RuntimeError):
        StopsBeforeRefresh(*args)(staged.where(staged["run_id"] >= middle), 1)
    handler(staged.where(staged["run_id"] >= middle), 1)
    want = weekly_by_athlete(handler.table(spark).read(), read_table(spark, odd_dir, "athletes")).collect()
    assert_same_rows(handler.weekly(spark).collect(), want)
    assert handler.quarantine(spark).where("reason = 'null_id'").count() == staged.where("id is null").count()


def test_a_late_run_overturns_a_newer_one(spark, tmp_path):
    day = "2025-03-03T12:00:00Z"
    base = [activity(i, day, 1000, athlete_id=i // 20) for i in range(2, 200, 2)]
    write_activities(spark, str(tmp_path), base)
    write_athletes(spark, str(tmp_path), [(i, "UTC", 100) for i in range(10)])
    handler = WeeklyRefresh(str(tmp_path / "job"), table_path(str(tmp_path), "activities"), table_path(str(tmp_path), "athletes"))

    def staged(run, rows):
        columns = {"run_id": F.lit(run).cast("bigint"), "staged_at": F.lit(instant(day))}
        return spark.createDataFrame(rows, ACTIVITY_SCHEMA).withColumns(columns)

    # run 5 inserts id 51 twice and gives id 150 to another athlete; run 3 comes late and inserts 51 first, so run 5 fails
    newer = [activity(51, day, 7000, athlete_id=2), activity(51, day, 7000, athlete_id=2), activity(150, day, 9000, athlete_id=3)]
    handler(staged(5, newer), 0)
    late = [activity(51, day, 3000, athlete_id=2)]
    handler(staged(3, late), 1)

    assert_same_rows(handler.table(spark).read().collect(), base + late)
    want = weekly_by_athlete(spark.createDataFrame(base + late, ACTIVITY_SCHEMA), read_table(spark, str(tmp_path), "athletes"))
    assert_same_rows(handler.weekly(spark).collect(), want.collect())
    assert handler.quarantine(spark).select("run_id").distinct().collect() == [(5,)]


def test_page_bodies_are_parsed_once_for_all_results(spark, odd, tmp_path, monkeypatch):
    plans, write = [], PageIngest._write

    def planned(self, df, kind, epoch):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(self, df, kind, epoch)

    monkeypatch.setattr(PageIngest, "_write", planned)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    streams.streaming_page_ingest(spark, odd, str(tmp_path / "job"))
    assert len(plans) == 2 and all("InMemoryRelation" in p for p in plans)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
