"""Keyed upserts into the activity table: single batches, syncs and replays.

Jobs that change the table write the changed table to a new folder under the
shared work folder (or `store_root`) and then make it the current one. The
input table is never modified. A failed check leaves the table as it was.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators import feed
from paceline.operators import merge as merge_ops
from paceline.operators.replay import merge_runs, run_verdicts
from paceline.functions.calendar import local_date
from paceline.operators import ledger, repair
from paceline.operators.rollups import km
from paceline.schema import ACTIVITY_COLUMNS
from paceline.session import job_dir
from paceline.settings import DASHBOARD_YEAR_DAYS, DASHBOARD_ZONE, FROZEN_DAYS_ELAPSED, HALF_YEAR, HISTORY, RUN_TYPE
from paceline.sources.current_table import CurrentTable
from paceline.sources.tables import ensure_activity_table, read_table, table_path

log = logging.getLogger(__name__)


def activity_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed activity table if absent, then read it with the fixed schema."""
    return ensure_activity_table(spark, table_path(data_dir, "activities"))


def _staged_run(spark: SparkSession, data_dir: str, run_id: int | None) -> tuple[int | None, DataFrame]:
    """The staged run `run_id` (default the smallest): run_id plus the activity columns."""
    staged = read_table(spark, data_dir, "staged_activities")
    if run_id is None:
        run_id = staged.agg(F.min("run_id")).first()[0]
    return run_id, staged.where(F.col("run_id") == F.lit(run_id)).select("run_id", *ACTIVITY_COLUMNS)


def merge_row_actions(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Every row the merge of staged run `run_id` writes, labelled update, keep or insert.

    Empty when the merge would fail (a repeated batch id that exists in the table).
    """
    target = read_table(spark, data_dir, "activities")
    _, batch = _staged_run(spark, data_dir, run_id)
    batch = batch.drop("run_id")
    actions = merge_ops.merge_actions(target, batch)
    if merge_ops.has_conflict(target, batch):
        return actions.limit(0)
    return actions


def _table(spark: SparkSession, data_dir: str, store_root: str | None, name: str) -> CurrentTable:
    return CurrentTable(spark, store_root or job_dir(spark, name), read_table(spark, data_dir, "activities"))


def upsert_activities(
    spark: SparkSession, data_dir: str, run_id: int | None = None, store_root: str | None = None
) -> DataFrame:
    """Merge staged run `run_id` (default the smallest) into the table; return the current table."""
    table = _table(spark, data_dir, store_root, "upsert")
    run_id, batch = _staged_run(spark, data_dir, run_id)
    if run_id is None:
        return table.read()
    _, changed = merge_runs(table, batch, run_id)
    if not changed:
        log.warning("staged run %s not applied: a repeated id already exists in the table", run_id)
    return table.read()


def activity_change_log(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Which columns each matched row would change if staged run `run_id` were merged."""
    target = read_table(spark, data_dir, "activities")
    _, batch = _staged_run(spark, data_dir, run_id)
    return merge_ops.change_log(target, batch.drop("run_id"))


def distance_change_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metres that each staged run adds to and changes in every athlete's Pacific-time years.

    Runs are applied in ascending number. Rows with a null id are skipped, and a
    run that repeats an id already in the table changes nothing. A year's total
    before all runs plus its changes is its final total.
    """
    table, staged = read_table(spark, data_dir, "activities"), read_table(spark, data_dir, "staged_activities")
    applied = run_verdicts(table, staged).where("ok").select(F.col("run").alias("run_id"))
    batches = staged.join(applied, "run_id", "left_semi")
    return ledger.distance_changes(table, batches, RUN_TYPE, DASHBOARD_ZONE, HISTORY)


def latest_staged_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest staged version of every id across staged runs."""
    return merge_ops.latest_versions(read_table(spark, data_dir, "staged_activities"))


def _stage(batches: DataFrame, table: CurrentTable) -> DataFrame:
    """Write typed batches beside the table, in a new folder, and read them back."""
    path = f"{table.root}/staged/{uuid.uuid4().hex}"
    batches.write.parquet(path)
    return batches.sparkSession.read.schema(batches.schema).parquet(path)


def sync_once(
    spark: SparkSession, data_dir: str, run_id: int | None = None, store_root: str | None = None
) -> tuple[DataFrame, dict]:
    """One windowed sync end to end; returns (current table, outcome).

    The run is checked (arguments, feed completeness, every value typed)
    before anything is merged, and its in-window or null-start records are
    merged by id. A failed check or a repeated id that exists in the table
    leaves the table unchanged. The typed batch is staged before the merge, and
    the outcome is recorded beside the table, failures included.
    """
    runs = read_table(spark, data_dir, "sync_runs")
    if run_id is None:
        run_id = runs.agg(F.min("run_id")).first()[0]
    table = _table(spark, data_dir, store_root, "sync")
    this_run = F.col("run_id") == F.lit(run_id)

    def record() -> None:
        row = [(run_id, outcome["status"], outcome["records"], outcome["in_window"])]
        rows = spark.createDataFrame(row, "run_id bigint, status string, records bigint, in_window bigint")
        rows.write.mode("append").parquet(f"{table.root}/outcomes")

    def record_verdict(verdicts: DataFrame) -> None:
        if not verdicts.where(~F.col("ok")).isEmpty():
            outcome["status"] = "repeated_id_in_table"
        record()

    pages = read_table(spark, data_dir, "activity_pages").where(this_run)
    ev = feed.RunEvaluation(pages, runs.where(this_run), persist=True)
    report = ev.outcomes.first()
    outcome = {"run_id": run_id, "status": report["status"] if report else "unknown_run",
               "records": report["records"] if report else None, "in_window": report["in_window"] if report else None}
    try:
        if outcome["status"] != "ok":
            log.warning("sync run %s failed: %s", run_id, outcome["status"])
            record()
            return table.read(), outcome
        batch = _stage(ev.batches.drop("page_no", "position"), table)
        merge_runs(table, batch, run_id, before_switch=record_verdict)
        if outcome["status"] != "ok":
            log.warning("sync run %s failed: a repeated id already exists in the table", run_id)
        return table.read(), outcome
    finally:
        ev.release()


def incremental_sync(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Run one windowed sync (default the first run) and return the activity table after it."""
    table, outcome = sync_once(spark, data_dir, run_id)
    log.info("sync outcome %s", outcome)
    return table


def replay_sync_runs(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply every sync run in run order, skipping failed runs; return the final table.

    The table records the last run applied, so calling again with the same
    `store_root` resumes after it and applies no run twice. The typed batches
    and each run's outcome are written beside the table.
    """
    table = _table(spark, data_dir, store_root, "replay")
    done = table.step()
    pages = read_table(spark, data_dir, "activity_pages")
    runs = read_table(spark, data_dir, "sync_runs")
    if done is not None:
        pages = pages.where(F.col("run_id") > F.lit(done))
        runs = runs.where(F.col("run_id") > F.lit(done))
    last = runs.agg(F.max("run_id")).first()[0]
    if last is None:
        return table.read()
    ev = feed.RunEvaluation(pages, runs, persist=True)
    outcomes = ev.outcomes
    batches = _stage(ev.batches.drop("page_no", "position"), table)

    def record(verdicts: DataFrame) -> None:
        recorded = outcomes.join(verdicts.select(F.col("run").alias("run_id"), "ok"), "run_id", "left").select(
            "run_id", "athlete_id",
            F.when((F.col("status") == "ok") & (F.col("ok") == F.lit(False)), F.lit("repeated_id_in_table"))
            .otherwise(F.col("status")).alias("status"),
            "records", "in_window",
        )
        # a replay that stopped before its table was current writes the same outcomes again
        recorded.write.mode("overwrite").parquet(f"{table.root}/outcomes/after_{last}")

    merge_runs(table, batches, last, before_switch=record)
    ev.release()
    return table.read()


def sync_and_report(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply every sync run, then compare each athlete's half-year km before and after, with the projection."""
    before = read_table(spark, data_dir, "activities").withColumn("_after", F.lit(False))
    after = replay_sync_runs(spark, data_dir, store_root).withColumn("_after", F.lit(True))
    day = local_date("start_date", DASHBOARD_ZONE)
    counts = (F.col("activity_type") == RUN_TYPE) & (day >= F.lit(HALF_YEAR[0])) & (day < F.lit(HALF_YEAR[1]))
    metres = F.when(counts, F.col("distance"))
    sums = before.unionByName(after).groupBy("athlete_id").agg(
        km(F.sum(F.when(~F.col("_after"), metres))).alias("km_before"),
        km(F.sum(F.when(F.col("_after"), metres))).alias("km_after"),
        F.max("_after").alias("_stays"),
    )
    projection = F.col("km_after") * DASHBOARD_YEAR_DAYS / FROZEN_DAYS_ELAPSED
    return sums.where("_stays").select("athlete_id", "km_before", "km_after", projection.alias("projection"))


def repair_activity_table(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Make a table without repeated rows and ids the current one; return it with `unresolved` marks."""
    activities = read_table(spark, data_dir, "activities")
    table = CurrentTable(spark, store_root or job_dir(spark, "repair"), activities)
    table.replace(repair.repaired(activities, read_table(spark, data_dir, "staged_activities")), 0)
    return table.read()
