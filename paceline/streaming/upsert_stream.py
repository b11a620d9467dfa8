"""Continuous upsert of staged batches into the activity table.

Staged rows arrive as a stream. Each micro-batch is applied with
`foreachBatch`:

* its rows are first appended to a staged log under the job root (one folder
  per epoch, overwritten if the epoch is replayed);
* rows with a null id are quarantined and never applied;
* if every run in the micro-batch is newer than all runs before, the runs are
  merged onto the current table in run order; a run that arrives late makes
  every run seen so far be applied again, from the base table and the staged
  log, so the result never depends on arrival order or on how runs group into
  micro-batches;
* a run whose repeated id already exists in the table is rejected whole and
  quarantined with its reason;
* the new table becomes current only after it is written, together with its
  epoch, so a replayed epoch is recognised and not applied twice.

Which epochs and runs came before is known from the stream's checkpoint and the
staged log. If the session's catalog has lost the current table, it is built
again from the base table and the log.

No watermark is used: late runs and edits of old activities are never
dropped. The table and logs live under a root in the shared work folder;
the stream's checkpoint sits beside them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.operators.replay import REPEATED_ID, apply_runs, run_verdicts
from paceline.schema import ACTIVITY_COLUMNS, STAGED_SCHEMA
from paceline.sources.current_table import CurrentTable
from paceline.sources.tables import read_activities


class StagedUpsert:
    """foreachBatch handler applying staged runs to the activity table."""

    def __init__(self, root: str, base_table: str):
        self.root = root.rstrip("/")
        self.base_table = base_table

    def table(self, spark: SparkSession) -> CurrentTable:
        return CurrentTable(spark, f"{self.root}/table", read_activities(spark, self.base_table))

    def staged_log(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows of all logged micro-batches, or of those before an epoch."""
        schema = T.StructType([*STAGED_SCHEMA.fields, T.StructField("epoch", T.LongType())])
        try:
            rows = spark.read.schema(schema).option("basePath", f"{self.root}/staged_log").parquet(f"{self.root}/staged_log/epoch=*")
        except AnalysisException:
            return spark.createDataFrame([], STAGED_SCHEMA)
        return (rows if before is None else rows.where(F.col("epoch") < before)).drop("epoch")

    def _write_epoch(self, df: DataFrame, kind: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{kind}/epoch={epoch:09d}")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        table = self.table(spark)
        applied = table.step()
        if applied is not None and applied >= epoch:
            self.after_replay(spark, epoch)
            return
        self._write_epoch(batch.select(*STAGED_SCHEMA.fieldNames()), "staged_log", epoch)
        first = batch.agg(F.min("run_id")).first()[0]
        if first is None:
            return
        newest = self.staged_log(spark, before=epoch).agg(F.max("run_id")).first()[0]
        late = newest is not None and (first <= newest or applied is None)
        runs = self.staged_log(spark) if late else batch
        keyed = runs.where(F.col("id").isNotNull())
        previous = table.read()
        start = table.base if late else previous
        verdicts = run_verdicts(start, keyed)
        ids = self._redone(keyed, verdicts, batch, epoch) if late else keyed.select("id").distinct()
        self._set_aside(runs, verdicts, epoch)
        if verdicts.where("ok").isEmpty() and not late:
            table.keep(epoch)
        else:
            final, _ = apply_runs(start, keyed, insert_null_ids=False, verdicts=verdicts)
            table.replace(final, epoch)
        self.after_switch(spark, epoch, previous, table.read(), ids)

    def _set_aside(self, runs: DataFrame, verdicts: DataFrame, epoch: int) -> None:
        """Quarantine rows without an id and rejected runs."""
        nulls = runs.where(F.col("id").isNull()).select("run_id", F.lit("null_id").alias("reason"), *ACTIVITY_COLUMNS)
        rejected = runs.join(verdicts.where(~F.col("ok")).select(F.col("run").alias("run_id"), "reason"), "run_id")
        # a row without a reason says that the run was looked at again
        seen = runs.select("run_id").distinct()
        rows = nulls.unionByName(rejected.select("run_id", "reason", *ACTIVITY_COLUMNS)).unionByName(seen, allowMissingColumns=True)
        self._write_epoch(rows, "quarantine", epoch)

    def _redone(self, log: DataFrame, verdicts: DataFrame, batch: DataFrame, epoch: int) -> DataFrame:
        """Ids that late runs can have changed: their own, and those of runs that are now decided differently."""
        rejected = verdicts.where(~F.col("ok")).select(F.col("run").alias("run_id"))
        before = self.quarantine(batch.sparkSession, epoch).where(F.col("reason") == REPEATED_ID).select("run_id").distinct()
        turned = rejected.exceptAll(before).unionByName(before.exceptAll(rejected))
        runs = turned.unionByName(batch.select("run_id")).distinct()
        # kept, as the quarantine it depends on is about to be written
        return log.join(runs, "run_id", "left_semi").select("id").distinct().checkpoint()

    def after_switch(
        self, spark: SparkSession, epoch: int, previous: DataFrame, current: DataFrame, ids: DataFrame
    ) -> None:
        """Hook for jobs that keep results derived from the table current.

        `previous` and `current` are the table before this batch and now. Only rows
        with one of `ids` can have changed.
        """

    def after_replay(self, spark: SparkSession, epoch: int) -> None:
        """Hook called when an epoch that is already applied comes again."""

    def quarantine(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """run_id, reason and the rows that were not applied, as of now or of the epoch `before` began.

        A rebuild re-evaluates earlier runs, so each run is reported as the
        latest epoch that evaluated it saw it (repeated rows stay repeated).
        """
        schema = "run_id bigint, reason string, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in STAGED_SCHEMA.fields if f.name in ACTIVITY_COLUMNS
        ) + ", epoch bigint"
        try:
            rows = spark.read.schema(schema).option("basePath", f"{self.root}/quarantine").parquet(
                f"{self.root}/quarantine/epoch=*"
            )
        except AnalysisException:
            return spark.createDataFrame([], schema).drop("epoch")
        if before is not None:
            rows = rows.where(F.col("epoch") < before)
        latest = F.max("epoch").over(Window.partitionBy("run_id"))
        current = rows.withColumn("_latest", latest).where(F.col("epoch") == F.col("_latest"))
        return current.where(F.col("reason").isNotNull()).drop("epoch", "_latest")


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Start `stream` into `handler` with a checkpoint; returns the query."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
