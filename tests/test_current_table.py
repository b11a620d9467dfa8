"""The current activity table: merges, failures and repeated starts."""

import pytest
from pyspark.sql import functions as F

from paceline.operators.replay import merge_runs
from paceline.plans import upsert
from paceline.schema import ACTIVITY_SCHEMA
from paceline.sources.current_table import CurrentTable
from paceline.sources.tables import read_table
from tests import bruteforce as bf
from tests.compare import assert_same_rows
from tests.tables import activity, write_activities


def test_runs_one_by_one(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    current = CurrentTable(spark, str(tmp_path / "t"), read_table(spark, data_dir, "activities"))
    staged = read_table(spark, data_dir, "staged_activities")
    runs = sorted(r["run_id"] for r in staged.select("run_id").distinct().collect())[:8]
    table = bf.table_rows(data_dir)
    by_run = {}
    for r in bf.load(data_dir, "staged_activities"):
        by_run.setdefault(r["run_id"], []).append(tuple(r[c] for c in bf.COLS))
    for run in runs:
        _, changed = merge_runs(current, staged.where(F.col("run_id") == run), run)
        table, applied = bf.merge(table, by_run[run])
        assert changed == applied or not by_run[run]
        assert current.step() == run
    assert_same_rows(current.read().collect(), table)


def test_a_failed_merge_changes_nothing(spark, tmp_path):
    rows = [activity(1, "2025-01-01T00:00:00Z", 100)]
    current = CurrentTable(spark, str(tmp_path / "t"), spark.createDataFrame(rows, ACTIVITY_SCHEMA))
    # A batch that repeats an id already in the table (made-up rows).
    repeated = [activity(1, "2025-01-02T00:00:00Z", 111), activity(1, "2025-01-02T00:00:00Z", 112)]
    batch = spark.createDataFrame(repeated, ACTIVITY_SCHEMA).withColumn("run_id", F.lit(7))
    verdicts, changed = merge_runs(current, batch, 7)
    assert not changed and current.step() == 7
    assert_same_rows(current.read().collect(), rows)
    assert [tuple(r) for r in verdicts.collect()] == [(7, False, "repeated_id_in_table")]


def test_rows_stay_readable_and_a_failed_write_is_not_current(spark, tmp_path):
    current = CurrentTable(spark, str(tmp_path / "t"), spark.range(3))
    assert not current.exists() and current.step() is None and current.read().count() == 3
    current.replace(spark.range(5), 1)
    before = current.read()
    current.replace(before.where("id > 0"), 2)
    assert (before.count(), current.read().count(), current.step()) == (5, 4, 2)
    with pytest.raises(Exception, match="broken"):
        current.replace(current.read().select(F.raise_error(F.lit("broken")).cast("long").alias("id")), 3)
    # another object, as after a new start
    again = CurrentTable(spark, str(tmp_path / "t"), spark.range(3))
    assert (again.read().count(), again.step()) == (4, 2)
    assert spark.sql(f"SELECT count(*) FROM {again.name}").first()[0] == 4


def test_a_replay_resumes_after_the_last_run(spark, data_root, tmp_path):
    data_dir, root = f"{data_root}/odd", str(tmp_path / "t")
    once = upsert.replay_sync_runs(spark, data_dir, root).collect()
    folders = len(list((tmp_path / "t").glob("rows-*")))
    assert_same_rows(upsert.replay_sync_runs(spark, data_dir, root).collect(), once)
    assert len(list((tmp_path / "t").glob("rows-*"))) == folders


def test_missing_activity_table_is_created_typed_and_empty(spark, tmp_path):
    from paceline.schema import ACTIVITY_SCHEMA
    from paceline.sources.tables import ensure_activity_table

    path = str(tmp_path / "new" / "activities.parquet")
    df = ensure_activity_table(spark, path)
    assert df.count() == 0 and [f.name for f in df.schema] == [f.name for f in ACTIVITY_SCHEMA]
    assert spark.read.parquet(path).schema.simpleString() == df.schema.simpleString()
