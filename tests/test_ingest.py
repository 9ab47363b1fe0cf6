"""Test page extraction and ingestion jobs against a brute-force reference and handwritten pages."""

from datetime import date, timedelta

import pytest

from daybook import schemas
from daybook.queries import ingest as queries
from daybook.sources.tables import read_table
from tests import brute_force
from tests.support import (
    activities,
    assert_same_rows,
    make_df,
    read_table_rows,
)


def get_distinct_pages(data_dir):
    return brute_force.sort_fetches(
        brute_force.readable_fetches(read_table_rows(data_dir, "page_fetches"))
    )


def test_page_revisions(spark, data_dir):
    expected = brute_force.revisions(read_table_rows(data_dir, "page_fetches"))
    assert expected
    assert_same_rows(queries.page_revisions(spark, data_dir), expected)


FIRST_DATE = date(2020, 3, 2)


def day(offset):
    return FIRST_DATE + timedelta(offset)


def schedules(spark, *schedule_ids):
    rows = [
        (schedule_id, None, f"https://agenda.example/{schedule_id}/", FIRST_DATE)
        for schedule_id in schedule_ids
    ]
    return make_df(spark, rows, schemas.SCHEDULES)
