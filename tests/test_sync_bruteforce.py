"""Sync, staging and merge jobs agree with the plain-Python rules on the test tables."""

import pytest
from pyspark.sql import functions as F

from paceline.plans import upsert
from tests import bruteforce as bf
from tests.compare import assert_same_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_replay_sync_runs(spark, data_dir, tmp_path):
    status, batches = bf.sync_batches(data_dir)
    table = bf.table_rows(data_dir)
    for run in sorted(batches):
        table, _ = bf.merge(table, batches[run])
    got = upsert.replay_sync_runs(spark, data_dir, store_root=str(tmp_path / "store")).collect()
    assert_same_rows(got, table)


def test_replay_resumes_without_reapplying(spark, data_dir, tmp_path):
    root = str(tmp_path / "store")
    first = upsert.replay_sync_runs(spark, data_dir, store_root=root).collect()
    again = upsert.replay_sync_runs(spark, data_dir, store_root=root).collect()
    assert_same_rows(again, first)


def test_incremental_sync_first_run(spark, data_dir, tmp_path):
    status, batches = bf.sync_batches(data_dir)
    first = min(status)
    table = bf.table_rows(data_dir)
    if first in batches:
        table, _ = bf.merge(table, batches[first])
    got, outcome = upsert.sync_once(spark, data_dir, store_root=str(tmp_path / "s"))
    assert outcome["status"] in (status[first], "repeated_id_in_table")
    assert_same_rows(got.collect(), table)


def _staged_runs(data_dir):
    staged = bf.load(data_dir, "staged_activities")
    runs = {}
    for r in staged:
        runs.setdefault(r["run_id"], []).append(tuple(r[c] for c in bf.COLS))
    return runs


def test_upsert_activities_smallest_run(spark, data_dir, tmp_path):
    runs = _staged_runs(data_dir)
    table, _ = bf.merge(bf.table_rows(data_dir), runs[min(runs)])
    got = upsert.upsert_activities(spark, data_dir, store_root=str(tmp_path / "u")).collect()
    assert_same_rows(got, table)


def test_merge_row_actions_match_upsert(spark, data_dir, tmp_path):
    runs = _staged_runs(data_dir)
    table, applied = bf.merge(bf.table_rows(data_dir), runs[min(runs)])
    actions = upsert.merge_row_actions(spark, data_dir)
    if not applied:
        assert actions.count() == 0
        return
    assert_same_rows(actions.drop("action").collect(), table)
    ids = {r[0] for r in runs[min(runs)] if r[0] is not None}
    updates = actions.where(F.col("action") == "update").collect()
    assert all(r["id"] in ids for r in updates)


def test_every_staged_run_in_order(spark, data_root, tmp_path):
    """Applying all staged runs one merge at a time equals the set-based replay."""
    from paceline.operators.replay import apply_runs
    from paceline.sources.tables import read_table

    data_dir = f"{data_root}/odd"
    table = bf.table_rows(data_dir)
    for run, rows in sorted(_staged_runs(data_dir).items()):
        table, _ = bf.merge(table, rows)
    staged = read_table(spark, data_dir, "staged_activities")
    final, _ = apply_runs(read_table(spark, data_dir, "activities"), staged, "run_id", insert_null_ids=True)
    assert_same_rows(final.collect(), table)
