"""Applying many runs to the activity table at once, as if one after another.

Runs are applied in ascending run number. Applying them one by one would
rewrite the whole table per run; instead the final table is derived in one
set-based pass, which gives the same rows:

1. A run can fail only through a non-null id it holds twice that already
   exists when the run is applied: in the starting table, or inserted by an
   earlier successful run. Ids never disappear, so this is decided from the
   starting table's ids and, per id, the first successful run holding it.
   Runs whose outcome depends on other such runs are resolved in rounds;
   each round settles at least the earliest open run.
2. For each id held by successful runs, the last such run supplies the final
   values. An id already in the table keeps its number of copies and takes
   those values. A new id is inserted by the first successful run holding it,
   with that run's copies; if a later run holds it, the copies take the later
   values.
3. Rows with a null id never match: they are inserted (syncs) or skipped
   (streams) as the caller asks.

Every step is a join or aggregation over ids; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.operators.merge import VALUE_COLUMNS, ids_in_table
from paceline.schema import ACTIVITY_COLUMNS
from paceline.session import work_root
from paceline.sources.current_table import CurrentTable

OK = "ok"
FAILED = "failed"
PENDING = "pending"
REPEATED_ID = "repeated_id_in_table"


def run_verdicts(target: DataFrame, batches: DataFrame, run_col: str = "run_id") -> DataFrame:
    """run, ok, reason for every run present in `batches`.

    A run k that holds a non-null id x more than once fails when x is in the
    table already, or when some successful run before k holds x. Runs without
    repeated ids always succeed. A run whose repeated ids first occur in the
    run itself depends only on the table and is decided at once. Any other is
    decided in rounds: per id, the first successful and the first undecided
    run holding it are aggregated, and each open run becomes failed, ok, or
    stays open. The earliest open run always settles, so the rounds end when
    none is open; a round that settled nothing would be an error and raises.
    Every step is an aggregation per id or per run; no pairs of runs are
    formed.
    """
    spark = batches.sparkSession
    work_root(spark)  # rounds are checkpointed to the shared folder
    runs = batches.select(F.col(run_col).alias("run")).distinct()
    per = batches.where(F.col("id").isNotNull()).groupBy(F.col(run_col).alias("run"), "id").agg(
        F.count(F.lit(1)).alias("n")
    )
    # The runs with repeats, the ids they repeat and where those ids occur are few;
    # they are kept (recomputable from their inputs) so every later step is small.
    rep = per.where(F.col("n") > 1).select(F.col("run").alias("k"), F.col("id").alias("x")).persist()
    if rep.isEmpty():
        rep.unpersist()
        return runs.select("run", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("reason"))
    ids_x = rep.select("x").distinct()
    occ = per.join(ids_x, per["id"] == ids_x["x"]).select(F.col("run").alias("j"), "x").persist()
    in_table = (
        ids_in_table(target, ids_x.withColumnRenamed("x", "id"))
        .select(F.col("id").alias("x"), F.lit(True).alias("_in_table"))
        .persist()
    )
    first = occ.groupBy("x").agg(F.min("j").alias("_first"))
    direct = (
        rep.join(first, "x")
        .join(in_table, "x", "left")
        .groupBy("k")
        .agg(
            F.max(F.coalesce(F.col("_in_table"), F.lit(False))).alias("_fail"),
            F.max(F.col("_first") < F.col("k")).alias("_depends"),
        )
    )
    status = (
        runs.join(direct, runs["run"] == direct["k"], "left")
        .select(
            "run",
            F.when(F.col("k").isNull(), F.lit(OK))
            .when(F.col("_fail"), F.lit(FAILED))
            .when(F.col("_depends"), F.lit(PENDING))
            .otherwise(F.lit(OK))
            .alias("s"),
        )
        .checkpoint()
    )
    kept = [rep, occ, in_table]
    open_before = None
    while open_runs := status.where(F.col("s") == PENDING).count():
        if open_runs == open_before:
            raise RuntimeError(f"{open_runs} runs cannot be decided")
        open_before = open_runs
        firsts = (
            occ.join(status.select(F.col("run").alias("j"), "s"), "j")
            .groupBy("x")
            .agg(
                F.min(F.when(F.col("s") == OK, F.col("j"))).alias("_first_ok"),
                F.min(F.when(F.col("s") == PENDING, F.col("j"))).alias("_first_open"),
            )
            .join(in_table, "x", "left")
        )
        signals = rep.join(firsts, "x", "left").groupBy("k").agg(
            F.max(F.coalesce(F.col("_in_table"), F.lit(False)) | (F.col("_first_ok") < F.col("k"))).alias("_fail"),
            F.max(F.col("_first_open") < F.col("k")).alias("_wait"),
        )
        nxt = (
            F.when(F.col("s") != PENDING, F.col("s"))
            .when(F.coalesce(F.col("_fail"), F.lit(False)), F.lit(FAILED))
            .when(F.coalesce(F.col("_wait"), F.lit(False)), F.lit(PENDING))
            .otherwise(F.lit(OK))
        )
        status = status.join(signals, status["run"] == signals["k"], "left").select("run", nxt.alias("s"))
        # each round uses the one before twice, so its plan must not be carried on
        status = status.checkpoint()
    verdicts = status.select(
        "run", (F.col("s") == OK).alias("ok"), F.when(F.col("s") == FAILED, F.lit(REPEATED_ID)).alias("reason")
    ).checkpoint()
    for df in kept:
        df.unpersist()
    return verdicts


def apply_runs(
    target: DataFrame, batches: DataFrame, run_col: str = "run_id", insert_null_ids: bool = True,
    verdicts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(final table, verdicts) after applying every run of `batches` in run order.

    Pass `verdicts` to apply a part of the ids of runs that were decided as a whole.
    """
    if verdicts is None:
        verdicts = run_verdicts(target, batches, run_col)
    good = batches.join(verdicts.where("ok").select(F.col("run").alias(run_col)), run_col)
    nn = good.where(F.col("id").isNotNull())
    per_id = nn.groupBy("id").agg(
        F.min(run_col).alias("_first"),
        F.max(run_col).alias("_last"),
        F.max_by(F.struct(*VALUE_COLUMNS), F.col(run_col)).alias("_v"),
    )
    t = target.select(*ACTIVITY_COLUMNS)
    hit = F.col("_last").isNotNull()
    updated = (
        t.where(F.col("id").isNotNull())
        .join(per_id.select("id", "_last", "_v"), "id", "left")
        .select("id", *[F.when(hit, F.col(f"_v.{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS])
    )
    kept_null = t.where(F.col("id").isNull())
    new_ids = per_id.join(ids_in_table(t, per_id), "id", "left_anti")
    later = F.col("_last") != F.col("_first")
    inserted = (
        nn.join(new_ids, "id")
        .where(F.col(run_col) == F.col("_first"))
        .select("id", *[F.when(later, F.col(f"_v.{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS])
    )
    final = updated.unionByName(kept_null).unionByName(inserted)
    if insert_null_ids:
        final = final.unionByName(good.where(F.col("id").isNull()).select(*ACTIVITY_COLUMNS))
    return final.select(*ACTIVITY_COLUMNS), verdicts


def merge_runs(
    table: CurrentTable, batches: DataFrame, step: int, run_col: str = "run_id", insert_null_ids: bool = True,
    before_switch: Callable[[DataFrame], None] | None = None,
) -> tuple[DataFrame, bool]:
    """Apply `batches` to a table and make the result current; returns (verdicts, changed).

    The rows stay as they are when no run applies. `before_switch` is called
    with the verdicts before the result is current, so what it records isn't
    lost if the job stops in between.
    """
    final, verdicts = apply_runs(table.read(), batches, run_col, insert_null_ids)
    if before_switch:
        before_switch(verdicts)
    if verdicts.where("ok").isEmpty():
        table.keep(step)
        return verdicts, False
    table.replace(final, step)
    return verdicts, True
