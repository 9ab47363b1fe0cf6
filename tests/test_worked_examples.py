"""Small test cases with hand-calculated expected results. All input rows are synthetic."""

import math
from datetime import date

import pytest

from daybook.queries import ingest, reports, titles
from tests.odd_tables import write_tables
from tests.support import (
    make_activity,
    assert_same_rows,
    make_timestamp,
    make_calendar_rows,
    make_fetch,
    collect_tuples,
)

JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)


@pytest.fixture(scope="module")
def week(spark, tmp_path_factory):
    """Write tables for Thu 30 Jan to Mon 3 Feb. Friday is a holiday; the calendar omits Sunday."""
    calendar_rows = make_calendar_rows(
        "2020-01-30", "2020-02-03", lambda day: day.day == 31
    )
    *late_activity, _ = make_activity(
        9, "2020-01-30", "10:00", "12:00", "", "sala-a", schedule=3
    )
    tables = {
        "work_calendar": [row for row in calendar_rows if row[0].day != 2],
        "schedules": [
            (schedule_id, "Obras", "https://agenda.example/", None)
            for schedule_id in (1, 2)
        ],
        "activities": [
            make_activity(1, "2020-01-30", "09:30", "11:00"),
            make_activity(2, "2020-01-30", "09:30", "11:00"),
            make_activity(3, "2020-01-31", "23:30", "22:30", location=None),
            make_activity(4, "2020-02-01", "08:00", "08:00", None, " SALA Á"),
            make_activity(5, "2020-02-02", "10:15", "10:45", " ", "Pátio"),
            make_activity(6, "2020-02-03", "14:00", "18:00", schedule=2),
            make_activity(7, "2020-01-30", "14:00", "15:00", schedule=2),
            (*late_activity, make_timestamp("2020-03-01", "08:00")),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("week"), tables)


def write_title_tables(tables_dir, rows):
    activity_rows = [
        make_activity(
            activity_id, "2020-01-06", "09:00", "10:00", title, schedule=schedule_id
        )
        for activity_id, (schedule_id, title) in enumerate(rows)
    ]
    return write_tables(
        tables_dir, {"activities": activity_rows, "stop_words": [("de",)]}
    )


def test_agency_rollup(spark, week):
    assert_same_rows(
        reports.agency_rollup(spark, week),
        [
            ("agency_month", "Obras", "2020-01", 2, 3, 4, 3.0, 1.0),
            ("agency_month", "Obras", "2020-02", 2, 3, 3, 4.5, 1.5),
            ("agency_month", "(unknown)", "2020-01", 1, 1, 1, 2.0, 2.0),
            ("agency", "Obras", "(all)", 2, 6, 7, 7.5, 1.25),
            ("agency", "(unknown)", "(all)", 1, 1, 1, 2.0, 2.0),
            ("month", "(all)", "2020-01", 3, 4, 5, 5.0, 1.25),
            ("month", "(all)", "2020-02", 2, 3, 3, 4.5, 1.5),
            ("all", "(all)", "(all)", 3, 7, 8, 9.5, 9.5 / 7),
        ],
    )


def test_utilization_ranking(spark, week):
    assert_same_rows(
        reports.utilization_ranking(spark, week),
        [
            (JANUARY, 1, "Obras", 2.0, 0.25, 1, 1),
            (JANUARY, 3, None, 2.0, 0.25, 1, 1),
            (JANUARY, 2, "Obras", 1.0, 0.125, 3, 2),
            (FEBRUARY, 2, "Obras", 4.0, 0.5, 1, 1),
            (FEBRUARY, 1, "Obras", 0.0, 0.0, 2, 2),
        ],
    )


def test_hour_of_week_load(spark, week):
    expected = [
        (1, 5, 9, 1.0, 2),
        (1, 5, 10, 2.0, 2),
        (1, 1, 10, 0.5, 1),
        (2, 5, 14, 1.0, 1),
    ]
    expected += [(2, 2, hour, 1.0, 1) for hour in (14, 15, 16, 17)]
    expected += [(3, 5, hour, 1.0, 1) for hour in (10, 11)]
    assert_same_rows(reports.hour_of_week_load(spark, week), expected)


def test_location_variants(spark, week):
    counts = {"Sala A": 4, " SALA Á": 1, "sala-a": 1}
    expected = [
        (variant, "sala a", "Sala A", count, 6) for variant, count in counts.items()
    ]
    assert_same_rows(reports.location_variants(spark, week), expected)


def test_activity_audit(spark, week):
    assert_same_rows(
        reports.activity_audit(spark, week),
        [
            (1, 5, 1, 1, 1, 1, 1, 1, 1, 0),
            (2, 2, 0, 0, 0, 0, 0, 0, 0, 0),
            (3, 1, 0, 0, 0, 1, 0, 0, 0, 1),
        ],
    )


def test_reconcile_reports(spark, week):
    assert_same_rows(
        reports.reconcile_reports(spark, week),
        [
            (1, 5, 4, 150, 120, 120, 120, 2, 1, False, False, False),
            (2, 2, 2, 300, 300, 300, 300, 2, 2, True, True, True),
            (3, 1, 1, 120, 120, 120, 120, 1, 1, True, True, True),
        ],
    )


def test_crawl_gaps(spark, tmp_path):
    responses = [(1, 500), (2, 404), (2, 500), (4, None), (4, 503), (6, 200), (9, 200)]
    fetches = [
        make_fetch(i, 1, date(2020, 3, day), None, status)
        for i, (day, status) in enumerate(responses)
    ]
    tables_dir = write_tables(tmp_path, {"page_fetches": fetches + fetches[3:4]})
    gaps = [(1, 1, 1, 0, 1), (3, 5, 3, 2, 2), (7, 8, 2, 2, 0)]
    expected = [
        (1, date(2020, 3, start), date(2020, 3, end), *counts)
        for start, end, *counts in gaps
    ]
    assert_same_rows(ingest.crawl_gaps(spark, tables_dir), expected)


def test_top_terms_by_schedule(spark, tmp_path):
    rows = [
        (1, "Posse"),
        (1, "Posse"),
        (1, "Posse de juiz"),
        (2, "de"),
        (3, "aa bb cc dd ee"),
    ]
    common_idf = math.log(6 / 4) + 1
    rare_idf = math.log(6 / 2) + 1
    l2_norm = math.hypot(common_idf, rare_idf, rare_idf)
    top_terms = (
        "aa,aa bb,aa bb cc,aa bb cc dd,bb,bb cc,bb cc dd,bb cc dd ee,cc,cc dd".split(
            ","
        )
    )
    assert_same_rows(
        titles.top_terms_by_schedule(spark, write_title_tables(tmp_path, rows)),
        [
            (1, 1, "posse", 2 + common_idf / l2_norm, 3),
            (1, 2, "juiz", rare_idf / l2_norm, 1),
            (1, 3, "posse juiz", rare_idf / l2_norm, 1),
            *((3, rank, term, 14**-0.5, 1) for rank, term in enumerate(top_terms, 1)),
        ],
        tolerance=1e-6,
    )


def test_approx_frequent_terms(spark, tmp_path):
    texts = (
        ["Visita visita"] * 5
        + ["Posse"] * 3
        + ["Obra"] * 4
        + ["Obra nova"] * 2
        + [None] * 986
    )
    tables_dir = write_title_tables(tmp_path, [(1, text) for text in texts])
    term_counts = dict(collect_tuples(titles.approx_frequent_terms(spark, tables_dir)))
    assert term_counts == {"visita": 5, "visita visita": 5, "obra": 6}


def test_similar_title_pairs(spark, tmp_path):
    base_title = "aa bb cc dd ee ff"
    tables_dir = write_title_tables(
        tmp_path,
        [
            (1, t)
            for t in (base_title, base_title.upper(), f"{base_title} gg", "gg", "de")
        ],
    )
    # The six-word base title yields 18 n-grams, each with document frequency 3. "gg" has document
    # frequency 2, and appending it adds three n-grams unique to that title.
    shared_idf, suffix_idf, unique_idf = (
        math.log(6 / (1 + doc_freq)) + 1 for doc_freq in (3, 2, 1)
    )
    cosine = math.sqrt(
        18 * shared_idf**2 / (18 * shared_idf**2 + suffix_idf**2 + 3 * unique_idf**2)
    )
    expected = [
        (base_title.upper(), base_title, 1.0),
        *((t, f"{base_title} gg", cosine) for t in (base_title.upper(), base_title)),
    ]
    assert_same_rows(
        titles.similar_title_pairs(spark, tables_dir), expected, tolerance=1e-6
    )
