"""Properties of the merge and the rollups, on generated and on test tables."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paceline.operators import merge as merge_ops
from paceline.operators import rollups
from paceline.plans import athletes, dashboard
from paceline.schema import ACTIVITY_SCHEMA
from paceline.settings import HALF_YEAR
from tests import bruteforce as bf
from tests.compare import assert_same_rows

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# Generated rows: a few ids (so matches and repeats are common), null ids and null distances.
row = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.integers(0, 5000).map(Decimal)),
    st.integers(1, 3),
)


def to_rows(items, hour):
    return [(i, T0 + dt.timedelta(hours=hour), d, Decimal(1), Decimal(1), Decimal(0), "Run", a) for i, d, a in items]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=8), st.lists(row, max_size=6))
def test_merge_matches_the_rules(spark, target_items, batch_items):
    target, batch = to_rows(target_items, 1), to_rows(batch_items, 2)
    want, applied = bf.merge(target, batch)
    t = spark.createDataFrame(target, ACTIVITY_SCHEMA)
    b = spark.createDataFrame(batch, ACTIVITY_SCHEMA)
    assert merge_ops.has_conflict(t, b) == (not applied)
    if applied:
        assert_same_rows(merge_ops.merge(t, b).collect(), want)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=8), st.lists(st.tuples(st.integers(1, 9), st.integers(0, 500).map(Decimal), st.integers(1, 3)), max_size=5, unique_by=lambda r: r[0]))
def test_merging_unique_ids_twice_changes_nothing(spark, target_items, batch_items):
    t = spark.createDataFrame(to_rows(target_items, 1), ACTIVITY_SCHEMA)
    b = spark.createDataFrame(to_rows(batch_items, 2), ACTIVITY_SCHEMA)
    once = merge_ops.merge(t, b)
    twice = merge_ops.merge(once, b)
    assert_same_rows(twice.collect(), once.collect())


def test_weekly_period_and_cumulative_totals_agree(spark, sf001):
    weekly = sum(r["weekly_distance"] or 0 for r in dashboard.weekly_distance_local(spark, sf001).collect())
    (total,) = dashboard.period_total(spark, sf001).first()
    cum = dashboard.cumulative_distance_local(spark, sf001).where("year = 2025").agg(F.max_by("cumulative_distance", "day_of_year")).first()[0]
    assert abs(weekly - total) < 1e-6 * max(1, total)
    assert abs(cum - total) < 1e-6 * max(1, total)


def test_keyed_run_equals_one_athlete_alone(spark, sf001):
    keyed = athletes.weekly_distance_by_athlete(spark, sf001)
    some = keyed.select("athlete_id").distinct().orderBy("athlete_id").first()["athlete_id"]
    profiled = athletes.local_runs(spark, sf001, HALF_YEAR).where(F.col("athlete_id") == some)
    alone = rollups.weekly_distance(profiled, F.col("zone"), "monday")
    assert_same_rows(keyed.where(F.col("athlete_id") == some).drop("athlete_id").collect(), alone.collect())
