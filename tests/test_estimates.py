"""Approximate and learned queries: error bounds and held-out accuracy."""

import math

import pytest

from paceline.plans import history
from tests.compare import duck

FOLDERS = ["sf0.01", "odd"]

_ZONED_HALF_YEAR = """
with prof as (
  select athlete_id,
         case when time_zone in (select name from pg_timezone_names()) then time_zone else 'US/Pacific' end as zone
  from athletes),
local as (
  select a.athlete_id, cast(timezone(coalesce(p.zone, 'US/Pacific'), a.start_date) as date) as day, a.distance
  from activities a left join prof p using (athlete_id)
  where a.activity_type = 'Run' and a.start_date is not null)
select athlete_id, cast(sum(distance) * 0.001 as double) as t from local
where day >= date '2025-01-01' and day < date '2025-07-01' group by 1 having sum(distance) is not null
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_weekly_active_athletes_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = dict(duck(data_dir, """
        select cast(date_trunc('week', cast(timezone('UTC', start_date) as date)) as date), count(distinct athlete_id)
        from activities where activity_type = 'Run' and start_date is not null group by 1"""))
    got = dict(history.weekly_active_athletes_approx(spark, data_dir).collect())
    assert set(got) == set(exact)
    for week, n in exact.items():
        assert abs(got[week] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_percentiles_hit_the_nearest_rank(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    totals = sorted(t for _, t in duck(data_dir, _ZONED_HALF_YEAR))
    n = len(totals)
    got = history.ytd_distance_percentiles(spark, data_dir).collect()
    assert [r["percentile"] for r in got] == [0.5, 0.9, 0.99]
    for p, value in got:
        target = math.ceil(p * n)
        ranks = [i + 1 for i, t in enumerate(totals) if math.isclose(t, value, rel_tol=1e-9, abs_tol=1e-9)]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_a_fixed_ratio_on_a_held_out_year(spark, data_root, folder):
    row = history.year_end_forecast_error(spark, f"{data_root}/{folder}").first()
    assert row["athlete_years"] > 0
    assert row["model_mae"] <= row["naive_mae"]


def test_forecast_covers_every_athlete(spark, data_root):
    data_dir = f"{data_root}/odd"
    ids = {r[0] for r in duck(data_dir, "select athlete_id from athletes union select athlete_id from activities")}
    got = history.year_end_forecast(spark, data_dir).collect()
    assert {r["athlete_id"] for r in got} == ids
    assert all(r["forecast_km"] >= r["ytd_km"] for r in got)
