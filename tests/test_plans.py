"""Physical plans: filters reach the Parquet scan, scans read only needed columns, no Python."""

import contextlib
import io

import pytest

from paceline.operators import merge
from paceline.plans import adhoc, athletes, dashboard, rows, upsert


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_dashboard_range_is_pushed_to_the_scan(spark, sf001):
    plan = formatted(dashboard.weekly_distance_local(spark, sf001))
    assert "EqualTo(activity_type,Run)" in plan
    assert "GreaterThanOrEqual(start_date," in plan and "LessThan(start_date," in plan
    assert "ReadSchema: struct<start_date:timestamp,distance:decimal(38,9),activity_type:string>" in plan


def test_utc_bound_is_pushed_to_the_scan(spark, sf001):
    plan = formatted(adhoc.year_to_date_total(spark, sf001))
    assert "GreaterThanOrEqual(start_date,2025-01-01 00:00:00.0)" in plan


def test_per_athlete_zone_filter_keeps_a_pushed_bound(spark, sf001):
    plan = formatted(athletes.weekly_distance_by_athlete(spark, sf001))
    assert "GreaterThanOrEqual(start_date," in plan
    assert "ReadSchema: struct<athlete_id:bigint,time_zone:string>" in plan


def test_merge_reads_only_ids_for_the_anti_join(spark, sf001):
    plan = formatted(upsert.merge_row_actions(spark, sf001))
    assert "ReadSchema: struct<id:bigint>" in plan


def test_a_small_batch_looks_its_ids_up_without_shuffling_the_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/activities.parquet")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        merge.ids_in_table(table, spark.range(100)).explain()
    join, scan = out.getvalue().index("BroadcastHashJoin"), out.getvalue().index("FileScan")
    assert join < scan and "Exchange" not in out.getvalue()[join:scan]
