"""Streaming jobs run to completion over the landed tables of a data folder.

Each job reads its input table as a stream, processes whatever has landed
(trigger availableNow) and returns its result. Its state (tables, logs,
stream checkpoint) lives in a new folder under the shared work folder,
or under `root` to resume an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators.replay import REPEATED_ID
from paceline.session import job_dir
from paceline.sources.tables import table_path
from paceline.streaming.page_stream import PageIngest
from paceline.streaming.sources import stream_table
from paceline.streaming.upsert_stream import StagedUpsert, run_stream
from paceline.streaming.weekly_refresh import WeeklyRefresh


def _run(spark: SparkSession, data_dir: str, table: str, handler, root: str) -> None:
    query = run_stream(stream_table(spark, data_dir, table), handler, f"{root}/checkpoint")
    query.awaitTermination()


def streaming_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply staged batches as they land, newest run winning; return the final table."""
    root = root or job_dir(spark, "stream-upsert")
    handler = StagedUpsert(root, table_path(data_dir, "activities"))
    _run(spark, data_dir, "staged_activities", handler, root)
    return handler.table(spark).read()


def streaming_weekly_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-athlete local weekly km, refreshed after each applied staged batch."""
    root = root or job_dir(spark, "stream-weekly")
    handler = WeeklyRefresh(root, table_path(data_dir, "activities"), table_path(data_dir, "athletes"))
    _run(spark, data_dir, "staged_activities", handler, root)
    return handler.weekly(spark)


def streaming_page_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validated in-window batches of complete sync runs, from pages read as a stream."""
    root = root or job_dir(spark, "stream-pages")
    handler = PageIngest(root, table_path(data_dir, "sync_runs"))
    _run(spark, data_dir, "activity_pages", handler, root)
    return handler.result(spark)


def streaming_quarantine_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What the page and upsert streams set aside, each entry with its reason.

    source 'pages': one row per run whose feed fails or still misses a page.
    source 'staged': one 'repeated_id' row per rejected run, and every staged
    row without an id ('null_id') with its values.
    """
    root = root or job_dir(spark, "stream-quarantine")
    pages = PageIngest(f"{root}/pages", table_path(data_dir, "sync_runs"))
    staged = StagedUpsert(f"{root}/staged", table_path(data_dir, "activities"))
    _run(spark, data_dir, "activity_pages", pages, pages.root)
    _run(spark, data_dir, "staged_activities", staged, staged.root)

    rows = staged.quarantine(spark)
    nulls = rows.where("reason = 'null_id'").drop("id")
    rejected = rows.where(F.col("reason") == REPEATED_ID).select("run_id", F.lit("repeated_id").alias("reason")).distinct()
    runs = pages.quarantine(spark).select(F.lit("pages").alias("source"), "run_id", "reason")
    found = nulls.unionByName(rejected, allowMissingColumns=True).withColumn("source", F.lit("staged"))
    found = found.unionByName(runs, allowMissingColumns=True)
    return found.select(
        "source", "run_id", "reason", "start_date", "distance", "elapsed_time", "moving_time", "total_elevation_gain",
        "activity_type", "athlete_id",
    )
