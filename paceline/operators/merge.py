"""Keyed merge of a batch into the activity table.

Semantics, for one batch:

* a target row whose non-null id equals a batch id takes all eight of the
  batch row's values, nulls included; every copy of a repeated target id is
  updated;
* every other target row is kept, null ids included;
* every batch row whose id is null or absent from the target is inserted,
  every copy;
* a non-null id that repeats in the batch and exists in the target makes the
  merge fail before anything is written;
* nothing is deleted.

The target is the large side. It is scanned once for its ids (one column)
and once for the rewrite; rows with a null id bypass the join, so they cannot
pile up in one join partition. The batch side is whatever size it is; Spark
broadcasts it only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.schema import ACTIVITY_COLUMNS

VALUE_COLUMNS = [c for c in ACTIVITY_COLUMNS if c != "id"]


class MergeConflict(RuntimeError):
    """A batch repeats an id that already exists in the target table."""


def batch_id_counts(batch: DataFrame) -> DataFrame:
    """id, copies for the non-null ids of a batch."""
    return batch.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("copies"))


def ids_in_table(target: DataFrame, ids: DataFrame) -> DataFrame:
    """The distinct non-null ids of `ids` that the table holds.

    The table is the streamed side: where `ids` are few, they are sent to its
    scan and no column of the table is shuffled.
    """
    return target.select("id").join(ids.select("id").distinct(), "id", "left_semi").distinct()


def conflicting_ids(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch ids that repeat in the batch and exist in the target."""
    return ids_in_table(target, batch_id_counts(batch).where(F.col("copies") > 1))


def has_conflict(target: DataFrame, batch: DataFrame) -> bool:
    return not conflicting_ids(target, batch).isEmpty()


def merge_actions(target: DataFrame, batch: DataFrame) -> DataFrame:
    """action ('update' | 'keep' | 'insert') plus the eight columns of every merged row.

    Assumes no conflict (see `has_conflict`).
    """
    b = batch.select(*ACTIVITY_COLUMNS)
    unique = batch_id_counts(b).where(F.col("copies") == 1).select("id")
    hits = b.join(unique, "id").select("id", F.lit(True).alias("_hit"), *[F.col(c).alias(f"_b_{c}") for c in VALUE_COLUMNS])
    t = target.select(*ACTIVITY_COLUMNS)
    matched = t.where(F.col("id").isNotNull()).join(hits, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    upd_keep = matched.select(
        F.when(hit, F.lit("update")).otherwise(F.lit("keep")).alias("action"),
        "id",
        *[F.when(hit, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS],
    )
    keep_null = t.where(F.col("id").isNull()).select(F.lit("keep").alias("action"), *ACTIVITY_COLUMNS)
    inserts = b.join(ids_in_table(t, b), "id", "left_anti").select(F.lit("insert").alias("action"), *ACTIVITY_COLUMNS)
    return upd_keep.unionByName(keep_null).unionByName(inserts)


def merge(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The merged table; raises MergeConflict when a matched id repeats in the batch."""
    if has_conflict(target, batch):
        raise MergeConflict("a batch id repeats and already exists in the table")
    return merge_actions(target, batch).drop("action")


def change_log(target: DataFrame, batch: DataFrame) -> DataFrame:
    """id, changed (column names in table order), old_distance, new_distance.

    One row per pair of a target row and a batch row with equal non-null id
    that differ in at least one value column; null equals null, decimals
    compare by value and text exactly.
    """
    t = target.where(F.col("id").isNotNull()).select("id", *[F.col(c).alias(f"_o_{c}") for c in VALUE_COLUMNS])
    b = batch.where(F.col("id").isNotNull()).select("id", *[F.col(c).alias(f"_n_{c}") for c in VALUE_COLUMNS])
    pairs = t.join(b, "id")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")), F.lit(c)) for c in VALUE_COLUMNS])
    )
    return (
        pairs.select("id", changed.alias("changed"), F.col("_o_distance").alias("old_distance"), F.col("_n_distance").alias("new_distance"))
        .where(F.size("changed") > 0)
    )


def latest_versions(staged: DataFrame, run_col: str = "run_id") -> DataFrame:
    """id, run_id, copies and the newest run's values for every non-null staged id.

    The newest run is the highest run number holding the id; when it holds the
    id more than once its values are ambiguous and reported as null.
    """
    per_run = staged.where(F.col("id").isNotNull()).groupBy("id", run_col).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.struct("start_date", "distance", "activity_type", "athlete_id")).alias("_v"),
    )
    newest = per_run.groupBy("id").agg(F.max_by(F.struct(run_col, "copies", "_v"), F.col(run_col)).alias("_n"))
    single = F.col("_n.copies") == 1
    return newest.select(
        "id",
        F.col(f"_n.{run_col}").alias("run_id"),
        F.col("_n.copies").cast("bigint").alias("copies"),
        *[F.when(single, F.col(f"_n._v.{c}")).alias(c) for c in ("start_date", "distance", "activity_type", "athlete_id")],
    )
