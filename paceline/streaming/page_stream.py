"""Validated in-window batches from landed pages read as a stream.

Pages land one row per fetch, in any order and sometimes late. Each
micro-batch is appended to a page log (one folder per epoch, overwritten if
the epoch is replayed); then only the runs it touched are re-evaluated over
their whole logged feed with the batch rules (arguments, page walk, typing,
window). A run is emitted once its feed is complete and every check passes;
any other is quarantined with its reason, and leaves the quarantine if a page
that lands later completes it. If a late page turns an emitted run into a
failure (a conflicting copy of one of its pages), its rows are no longer part
of the result. Verdicts are remembered in the job root, so a restart from the
checkpoint emits no run twice.

The page log is partitioned by run bucket (`run_id div RUN_BUCKET_WIDTH`).
Run ids are issued in sequence, so the runs a micro-batch touches fall in a
few recent buckets, and re-reading their feeds reads only those partitions
instead of the whole log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.operators import feed
from paceline.schema import PAGE_SCHEMA, SYNC_RUN_SCHEMA

EMITTED_SCHEMA = (
    "run_id bigint, page_no int, position int, id bigint, start_date timestamp, distance decimal(38,9), "
    "elapsed_time decimal(38,9), moving_time decimal(38,9), total_elevation_gain decimal(38,9), "
    "activity_type string, athlete_id bigint"
)
_RUNS_SCHEMA = "run_id bigint, reason string, epoch bigint"
RUN_BUCKET_WIDTH = 1000
_LOGGED_PAGES = T.StructType(
    list(PAGE_SCHEMA.fields) + [T.StructField("epoch", T.LongType()), T.StructField("run_bucket", T.LongType())]
)


def _run_bucket():
    return F.expr(f"run_id div {RUN_BUCKET_WIDTH}").cast("bigint")


class PageIngest:
    """foreachBatch handler turning landed pages into per-run batches."""

    def __init__(self, root: str, sync_runs_path: str):
        self.root = root.rstrip("/")
        self.sync_runs_path = sync_runs_path

    def _read(self, spark: SparkSession, kind: str, schema, before_epoch: int | None = None) -> DataFrame:
        try:
            df = spark.read.schema(schema).option("basePath", f"{self.root}/{kind}").parquet(f"{self.root}/{kind}/epoch=*")
        except AnalysisException:
            return spark.createDataFrame([], schema)
        if before_epoch is not None:
            df = df.where(F.col("epoch") < before_epoch)
        return df.drop("epoch") if "epoch" in df.columns and kind != "decided" else df

    def _write(self, df: DataFrame, kind: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{kind}/epoch={epoch}")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        logged = batch.select(*PAGE_SCHEMA.fieldNames()).withColumn("run_bucket", _run_bucket())
        logged.write.mode("overwrite").partitionBy("run_bucket").parquet(f"{self.root}/pages/epoch={epoch}")
        touched = batch.select("run_id").distinct()
        buckets = [r[0] for r in touched.select(_run_bucket()).distinct().collect()]
        pages = (
            self._read(spark, "pages", _LOGGED_PAGES)
            .where(F.col("run_bucket").isin(buckets))
            .drop("run_bucket")
            .join(touched, "run_id", "left_semi")
        )
        runs = spark.read.schema(SYNC_RUN_SCHEMA).parquet(self.sync_runs_path).join(touched, "run_id", "left_semi")
        # both writes below need them, and parsing page bodies is most of the work
        evaluation = feed.RunEvaluation(pages, runs, persist=True)
        try:
            outcomes, batches = evaluation.outcomes, evaluation.batches
            decided = self._read(spark, "decided", _RUNS_SCHEMA, before_epoch=epoch)
            emitted_before = decided.where(F.col("reason") == "ok").select("run_id")
            fresh_ok = outcomes.where(F.col("status") == "ok").join(emitted_before, "run_id", "left_anti")
            failed = outcomes.where(F.col("status") != "ok")
            not_in_runs = touched.join(runs, "run_id", "left_anti").select("run_id", F.lit("unknown_run").alias("reason"))
            self._write(batches.join(fresh_ok.select("run_id"), "run_id", "left_semi"), "emitted", epoch)
            verdicts = (
                fresh_ok.select("run_id", F.lit("ok").alias("reason"))
                .unionByName(failed.select("run_id", F.col("status").alias("reason")))
                .unionByName(not_in_runs)
            )
            self._write(verdicts, "decided", epoch)
        finally:
            evaluation.release()

    def result(self, spark: SparkSession) -> DataFrame:
        """Rows of every emitted run that no later page has turned into a failure."""
        failed = self.quarantine(spark).select("run_id")
        emitted = self._read(spark, "emitted", EMITTED_SCHEMA + ", epoch bigint")
        return emitted.join(failed, "run_id", "left_anti").select(*[c.split()[0] for c in EMITTED_SCHEMA.split(", ")])

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """run_id, reason for runs that fail or still miss a page (latest verdict per run)."""
        decided = self._read(spark, "decided", _RUNS_SCHEMA)
        latest = decided.groupBy("run_id").agg(F.max_by("reason", "epoch").alias("reason"))
        return latest.where(F.col("reason") != "ok")
