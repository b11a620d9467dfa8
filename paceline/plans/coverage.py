"""What the sync runs did and what they left: outcomes, backfills, vanished activities."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators import coverage, feed
from paceline.operators.replay import run_verdicts
from paceline.plans.common import activities, athletes
from paceline.session import work_root
from paceline.settings import HISTORY, MAX_PAGES, PAGE_SIZE
from paceline.sources.tables import read_table


def _evaluated(spark: SparkSession, data_dir: str) -> feed.RunEvaluation:
    work_root(spark)  # results below are checkpointed to the shared folder
    return feed.RunEvaluation(read_table(spark, data_dir, "activity_pages"), read_table(spark, data_dir, "sync_runs"), persist=True)


def sync_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's window, first failed check, record counts, and whether a replay of all runs applied it.

    result is 'applied' or 'repeated_id' for runs that pass every check, else null.
    """
    runs = _evaluated(spark, data_dir)
    verdicts = run_verdicts(activities(spark, data_dir), runs.batches).select(F.col("run").alias("run_id"), "ok")
    # a run without any record in its window applies trivially
    result = F.when(F.col("status") == "ok", F.when(F.coalesce("ok", F.lit(True)), "applied").otherwise("repeated_id"))
    outcomes = runs.outcomes.join(verdicts, "run_id", "left").select(
        "run_id", "athlete_id", "window_start", "window_end", "status", "records", "in_window", result.alias("result")
    ).checkpoint()
    runs.release()
    return outcomes


def backfill_plan(spark: SparkSession, data_dir: str, period: tuple[date, date] = HISTORY) -> DataFrame:
    """Start and end arguments of the syncs still needed to cover `period` for every athlete."""
    applied = sync_run_outcomes(spark, data_dir).where("result = 'applied'")
    return coverage.uncovered_ranges(applied, athletes(spark, data_dir), period)


def full_resync_plan(spark: SparkSession, data_dir: str, period: tuple[date, date] = HISTORY) -> DataFrame:
    """Start and end arguments of the fewest syncs that fetch every athlete's whole history again.

    A feed ends with an empty page within its page limit, so one page fewer can hold records.
    """
    capacity = (MAX_PAGES - 1) * PAGE_SIZE
    return coverage.fitting_windows(activities(spark, data_dir), athletes(spark, data_dir), period, capacity)


def activities_gone_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities that the newest sound run covering their start didn't return, with that run."""
    runs = _evaluated(spark, data_dir)
    sound = runs.outcomes.where("status = 'ok'").checkpoint()
    records = runs.records.where("id is not null").select("run_id", "id").distinct().checkpoint()
    runs.release()
    gone = coverage.gone_upstream(activities(spark, data_dir), sound, records)
    return gone.select("id", "athlete_id", "start_date", "distance", "activity_type", "run_id")
