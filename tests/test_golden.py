"""Report semantics on fifteen hand-made activities covering the calendar edges.

The rows are made up for the test: one athlete, instants chosen on year,
week, daylight-saving, leap-day and report-cutoff boundaries, a null
distance, a null type and near-miss types. Expected values are worked out
by hand for the as-of date 2025-07-01 and a 2000 km goal.
"""

from datetime import date

import pytest

from paceline.plans import adhoc, athletes, dashboard, rows
from tests.tables import activity, write_activities, write_athletes

GOLDEN = [
    activity(1, "2019-12-31T20:00:00Z", 4000),      # before 2020 in both zones
    activity(2, "2020-01-01T03:00:00Z", 5000),      # 2020 in UTC, 2019 in Pacific time
    activity(3, "2024-02-29T18:00:00Z", 10000),     # leap day
    activity(4, "2024-12-31T20:00:00Z", 8000),      # day 366
    activity(5, "2025-01-01T07:59:59Z", 3000),      # last Pacific second of 2024
    activity(6, "2025-01-01T08:00:00Z", 5000.5),    # first Pacific second of 2025
    activity(7, "2025-01-05T18:00:00Z", 21097.5),   # a Sunday
    activity(8, "2025-01-06T07:30:00Z", 2000),      # Pacific Sunday, UTC Monday
    activity(9, "2025-01-06T16:00:00Z", 40000, "Ride"),
    activity(10, "2025-01-07T16:00:00Z", 9000, "TrailRun"),
    activity(11, "2025-03-10T07:30:00Z", 6007),     # Monday only with daylight saving applied
    activity(12, "2025-04-15T15:00:00Z", None),     # a week whose sum is null
    activity(13, "2025-05-01T15:00:00Z", 1000, None),
    activity(14, "2025-07-01T06:59:59Z", 10000),    # last second before the Pacific cutoff
    activity(15, "2025-07-01T07:00:00Z", 7000),     # exactly on the cutoff
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_activities(spark, folder, GOLDEN)
    write_athletes(spark, folder, [(1, "US/Pacific", 2000)])
    return folder


def rounded(rows, ndigits=6):
    return [tuple(round(v, ndigits) if isinstance(v, float) else v for v in r) for r in rows]


def test_weekly_local_monday(spark, golden):
    got = dashboard.weekly_distance_local(spark, golden).collect()
    assert rounded(got) == [
        (date(2024, 12, 30), 28.098),
        (date(2025, 3, 10), 6.007),
        (date(2025, 4, 14), None),
        (date(2025, 6, 30), 10.0),
    ]


def test_weekly_utc_sunday(spark, golden):
    got = adhoc.weekly_distance_utc_sunday(spark, golden).collect()
    assert rounded(got) == [
        (date(2024, 12, 29), 8.0005),
        (date(2025, 1, 5), 23.0975),
        (date(2025, 3, 9), 6.007),
        (date(2025, 4, 13), None),
        (date(2025, 6, 29), 17.0),
    ]


def test_period_and_year_to_date_totals(spark, golden):
    assert rounded(dashboard.period_total(spark, golden).collect()) == [(44.105,)]
    assert rounded(adhoc.year_to_date_total(spark, golden).collect()) == [(54.105, 181, 184)]


def test_cumulative_local(spark, golden):
    got = sorted(rounded(dashboard.cumulative_distance_local(spark, golden).collect()))
    assert got == [
        (2024, 60, 10.0), (2024, 366, 21.0),
        (2025, 1, 5.0005), (2025, 5, 28.098), (2025, 69, 34.105), (2025, 105, 34.105), (2025, 181, 44.105),
    ]


def test_cumulative_utc(spark, golden):
    got = {(y, d): c for y, d, _, c in rounded(adhoc.cumulative_distance_utc(spark, golden).collect())}
    assert got == {
        (2020, 1): 5.0, (2024, 60): 10.0, (2024, 366): 18.0,
        (2025, 1): 8.0005, (2025, 5): 29.098, (2025, 6): 31.098, (2025, 69): 37.105,
        (2025, 105): 37.105, (2025, 182): 54.105,
    }


def test_goal_line(spark, golden):
    got = rounded(dashboard.cumulative_with_goal(spark, golden).collect())
    assert ("Target", 0, 0.0) in got and ("Target", 365, 2000.0) in got
    assert len(got) == 9 and ("2025", 181, 44.105) in got


def test_progress_report_half_even(spark, golden):
    (report,) = dashboard.progress_report(spark, golden).first()
    assert report.split("\n") == [
        "Current year KMs: 44.10 KM",
        "Current end of year KM pace: 88.45 KM",
        "",
        "Daily needed KMs for twΩm: 10.69 KM (183 days left) at 7 runs per week",
        "\t12.47 KM at 6 runs per week",
        "\t14.96 KM at 5 runs per week",
        "\t18.70 KM at 4 runs per week",
        "Weekly needed KMs for twΩm: 74.82 KM (26.14 weeks left)",
        "Monthly needed KMs for twΩm: 325.98 KM (6.00 months left)",
    ]


def test_status_text_half_up(spark, golden):
    (status,) = adhoc.status_text(spark, golden).first()
    assert status.split("\n") == [
        "Current KMs: 54.11KM",
        "Current end of year KM pace: 109.11KM",
        "",
        "Daily needed KMs for twΩm: 10.58KM (184 days left)",
        "Weekly needed KMs for twΩm: 74.03KM (26.29 weeks left)",
        "Monthly needed KMs for twΩm: 322.55KM (6.03 months left)",
    ]


def test_pace_figures(spark, golden):
    p = dashboard.goal_pace(spark, golden).first()
    assert p["total_km"] == pytest.approx(44.105)
    assert p["projection"] == pytest.approx(44.105 * 365 / 182)
    assert p["daily_needed"] == pytest.approx((2000 - 44.105) / 183)
    per_run = dict(dashboard.needed_per_run(spark, golden).collect())
    assert per_run[6] == pytest.approx((2000 - 44.105) * 7 / (183 * 6))
    c = adhoc.calendar_pace(spark, golden).first()
    assert c["end_of_year_pace"] == pytest.approx(54.105 / 181 * 184 + 54.105)


def test_first_of_january_has_no_daily_average(spark, golden):
    c = adhoc.calendar_pace(spark, golden, as_of=date(2025, 1, 1)).first()
    assert c["day_of_year"] == 0 and c["daily_average"] is None and c["end_of_year_pace"] is None
    assert c["daily_needed_km"] is not None
    assert adhoc.status_text(spark, golden, as_of=date(2025, 1, 1)).first()["status"] is None


def test_leap_year_counters(spark, golden):
    c = adhoc.year_to_date_total(spark, golden, as_of=date(2024, 7, 1)).first()
    assert (c["day_of_year"], c["days_remaining"]) == (182, 184)


def test_goal_passed_gives_negative_needs(spark, golden):
    p = dashboard.goal_pace(spark, golden, goal_km=10).first()
    assert p["daily_needed"] < 0
    report = dashboard.progress_report(spark, golden, goal_km=10).first()["report"]
    assert "-0.19 KM (183 days left)" in report


def test_pace_on_other_dates(spark, golden):
    """1 January, the last day of a year, and day 366, which is past the fixed 365-day year."""
    assert dashboard.progress_report(spark, golden, as_of=date(2025, 1, 1)).collect() == [(None,)]
    last = dashboard.goal_pace(spark, golden, as_of=date(2025, 12, 31)).first()
    assert (last["total_km"], last["projection"], last["daily_needed"]) == (pytest.approx(51.105), pytest.approx(51.105), None)
    report = dashboard.progress_report(spark, golden, as_of=date(2025, 12, 31)).first()["report"]
    assert report.strip().split("\n") == ["Current year KMs: 51.10 KM", "Current end of year KM pace: 51.10 KM"]
    leap = athletes.goal_pace_by_athlete(spark, golden, as_of=date(2024, 12, 31)).first()
    assert (leap["total_km"], leap["daily_needed"]) == (10.0, -1990.0)
    assert leap["projection"] == pytest.approx(10 * 365 / 366)


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path)
    write_activities(spark, folder, [])
    write_athletes(spark, folder, [])
    assert dashboard.period_total(spark, folder).collect() == [(None,)]
    assert dashboard.progress_report(spark, folder).collect() == [(None,)]
    assert dashboard.weekly_distance_local(spark, folder).collect() == []
    assert dashboard.goal_pace(spark, folder).first()["weeks_left"] == pytest.approx(183 / 7)


def test_filters(spark, golden):
    ids = sorted(r["id"] for r in rows.filter_local_range(spark, golden).collect())
    assert ids == [6, 7, 8, 11, 12, 14]
    ids = sorted(r["id"] for r in rows.filter_year_to_date(spark, golden).collect())
    assert ids == [5, 6, 7, 8, 11, 12, 14, 15]
    assert len(rows.filter_activity_type(spark, golden).collect()) == 12


def test_calendar_fields(spark, golden):
    got = {r["id"]: r for r in rows.calendar_fields(spark, golden).collect()}
    assert got[4]["utc_day_of_year"] == 366 and got[4]["utc_days_in_year"] == 366
    assert got[5]["local_year"] == 2024 and got[5]["utc_year"] == 2025
    assert got[11]["local_week"] == date(2025, 3, 10)
    assert got[8]["local_date"] == date(2025, 1, 5) and got[8]["utc_sunday_week"] == date(2025, 1, 5)


def test_number_texts(spark, golden):
    (row,) = rows.number_formatting(spark, golden).collect()
    assert row["even_text"] == "81.10" and row["up_text"] == "81.11"


def test_own_zone_and_goal(spark, tmp_path):
    folder = str(tmp_path)
    write_activities(spark, folder, [
        activity(1, "2025-01-01T03:00:00Z", 5000, athlete_id=1),   # Tokyo: 1 January; Pacific: 31 December
        activity(2, "2025-01-01T03:00:00Z", 5000, athlete_id=2),   # invalid zone falls back to Pacific
        activity(3, "2025-03-01T03:00:00Z", 2500, athlete_id=3),   # no profile at all
    ])
    write_athletes(spark, folder, [(1, "Asia/Tokyo", 10), (2, "us/pacific", None), (4, None, 3000)])
    totals = dict(athletes.period_total_by_athlete(spark, folder).collect())
    assert totals == {1: 5.0, 2: None, 3: 2.5, 4: None}
    goals = {r["athlete_id"]: r["goal_km"] for r in athletes.goal_pace_by_athlete(spark, folder).collect()}
    assert goals == {1: 10.0, 2: 2000.0, 3: 2000.0, 4: 3000.0}
    track = {r["athlete_id"]: r["on_track"] for r in athletes.goal_on_track_by_athlete(spark, folder).collect()}
    assert track == {1: True, 2: None, 3: False, 4: None}


def test_audits_on_an_empty_table(spark, tmp_path):
    from paceline.plans import quality

    folder = str(tmp_path)
    write_activities(spark, folder, [])
    write_athletes(spark, folder, [])
    counts = dict(quality.validate_activity_table(spark, folder).collect())
    assert len(counts) == 10 and set(counts.values()) == {0}
    assert quality.duplicate_activity_ids(spark, folder).collect() == []
    assert athletes.period_total_by_athlete(spark, folder).collect() == []
