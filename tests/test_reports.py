"""Test report semantics against hand-calculated results for a small set of activities."""

from datetime import date

import pytest

from daybook import schemas
from daybook.operators import occupancy
from daybook.operators.activities import (
    count_by_location,
    count_by_start_hour,
    daily_totals,
    day_boundary_histogram,
)
from tests.support import (
    activities,
    make_activity,
    assert_same_rows,
    make_timestamp,
    make_calendar_rows,
    make_df,
    collect_tuples,
)

TODAY = date(2021, 1, 7)


@pytest.fixture(scope="module")
def stored(spark):
    return activities(
        spark,
        make_activity(1, "2020-12-29", "06:00", "23:00"),
        make_activity(2, "2020-12-30", "09:29", "10:30"),
        make_activity(3, "2020-12-30", "09:30", "10:00", location="sala A"),
        make_activity(4, "2020-12-31", "22:00", "23:30"),
        make_activity(5, "2020-12-31", "23:45", "00:15"),
        make_activity(6, "2021-01-01", "08:00", "20:00", location="Anexo, 2"),
        make_activity(7, "2021-01-03", "08:00", "21:29", location=None),
        make_activity(8, "2021-01-05", "10:00", "10:00"),
    )


@pytest.fixture(scope="module")
def daily(stored):
    return daily_totals(stored)


@pytest.fixture(scope="module")
def calendar(spark):
    rows = make_calendar_rows(
        "2020-12-30", "2021-02-02", lambda day: day == date(2021, 1, 1)
    )
    return make_df(spark, reversed(rows), schemas.WORK_CALENDAR)


def collect_column(df, column, order_by):
    return [value for (value,) in collect_tuples(df.orderBy(order_by).select(column))]


def hours_to_minutes(hours):
    return [round(value * 60) for value in hours]


def test_counts_by_hour_and_location(stored):
    by_hour = dict(collect_tuples(count_by_start_hour(stored).drop("schedule_id")))
    by_location = dict(collect_tuples(count_by_location(stored).drop("schedule_id")))
    assert by_hour == {0: 1, 6: 1, 8: 2, 9: 1, 10: 2, 22: 1}
    assert by_location == {"Anexo, 2": 1, "Sala A": 5, "sala A": 1}


def test_day_boundaries_use_rounded_hours(daily):
    histogram_df = day_boundary_histogram(daily)
    assert collect_column(histogram_df, "day_hour", "day_hour") == [
        0,
        6,
        8,
        9,
        10,
        11,
        20,
        21,
        23,
    ]
    assert collect_column(histogram_df, "first_days", "day_hour") == [
        1,
        1,
        2,
        1,
        1,
        0,
        0,
        0,
        0,
    ]
    assert collect_column(histogram_df, "last_days", "day_hour") == [
        1,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
    ]


def test_identical_intervals_overlap_but_adjacent_intervals_do_not(spark):
    activities_df = activities(
        spark,
        make_activity(1, "2020-01-06", "09:00", "11:00"),
        make_activity(2, "2020-01-06", "09:00", "11:00"),
        make_activity(3, "2020-01-06", "10:30", "12:00"),
        make_activity(4, "2020-01-06", "12:00", "13:00"),
        make_activity(5, "2020-01-06", "10:00", "09:30"),
        make_activity(6, "2020-01-07", "10:00", "10:00"),
    )
    assert_same_rows(
        occupancy.overlapping_activities(activities_df),
        [(1, 1, 2, 2.5), (2, 1, 2, 2.5), (3, 1, 2, 1.0)],
    )
    assert_same_rows(
        occupancy.net_busy_hours(activities_df),
        [
            (1, date(2020, 1, 6), 6.0, 4.0, 2.5, 3),
            (1, date(2020, 1, 7), 0.0, 0.0, 0.0, 0),
        ],
    )


def test_recurring_series_ends_at_missed_week_and_ignores_other_time_slots(spark):
    days = ["01-06", "01-13", "01-13", "01-14", "01-20", "02-03", "02-10"]
    rows = [
        make_activity(n, f"2020-{day}", "09:00", "10:00") for n, day in enumerate(days)
    ]
    assert collect_tuples(occupancy.recurring_activities(activities(spark, *rows))) == [
        (
            1,
            "Despacho",
            make_timestamp("2020-01-06", "09:00"),
            make_timestamp("2020-01-20", "09:00"),
            3,
        )
    ]
