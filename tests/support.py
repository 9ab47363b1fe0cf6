"""Test data builders and row comparison helpers."""

import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.functions.times import WEEKDAYS


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(result):
    rows = collect_dicts(result) if isinstance(result, DataFrame) else result
    return [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, allowing floats to differ by ``tolerance``."""

    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = sorted(collect_tuples(actual), key=sort_key)
    expected = sorted(collect_tuples(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    row_counts = len(actual), len(expected)
    assert row_counts[0] == row_counts[1]


def make_timestamp(day, time_of_day):
    return datetime.fromisoformat(f"{day} {time_of_day}")


def make_activity(
    activity_id, day, begin, end, title="Despacho", location="Sala A", schedule=1
):
    return (
        activity_id,
        schedule,
        make_timestamp(day, begin),
        make_timestamp(day, end),
        title,
        location,
        make_timestamp(day, "23:59"),
    )


def activities(spark, *rows):
    return make_df(spark, rows, schemas.ACTIVITIES)


def activities_from_titles(spark, titles, get_schedule_id=lambda activity_id: 1):
    """Create a DataFrame with one activity per title, all in the same time slot, with IDs starting at 1."""
    rows = (
        make_activity(
            activity_id,
            "2020-01-06",
            "09:00",
            "10:00",
            title,
            schedule=get_schedule_id(activity_id),
        )
        for activity_id, title in enumerate(titles, 1)
    )
    return activities(spark, *rows)


def date_range(start_date, end_date):
    return [
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    ]


def make_calendar_rows(start_date, end_date, is_holiday=lambda day: False):
    """Build calendar rows with Monday to Friday as business days, excluding holidays."""
    return [
        (
            day,
            day.replace(day=1),
            WEEKDAYS[day.isoweekday() % 7],
            int(day.isoweekday() < 6 and not is_holiday(day)),
            int(is_holiday(day)),
            day.isocalendar().week,
            day.month,
            day.year,
        )
        for day in date_range(
            date.fromisoformat(start_date), date.fromisoformat(end_date)
        )
    ]


def appointment_html(begin="09h00", end="10h00", title="Despacho", location="Sala A"):
    """Render one appointment as HTML, omitting fields that are None."""
    fields = {"inicio": begin, "fim": end, "titulo": title, "local": location}
    elements = (
        f'<p class="compromisso-{k}">{v}</p>'
        for k, v in fields.items()
        if v is not None
    )
    return f'<li class="item-compromisso">{"".join(elements)}</li>'


def make_fetch(fetch_id, schedule, day, html, status=200, fetched_at=None):
    """Build a fetch log row. ``fetched_at`` defaults to 22:00 on ``day``."""
    timestamp = (
        datetime.fromisoformat(fetched_at)
        if fetched_at
        else make_timestamp(day, "22:00")
    )
    url = f"https://agenda.example/{schedule}/{day}"
    error = "timed out" if status is None else None
    return (
        fetch_id,
        schedule,
        date.fromisoformat(str(day)),
        url,
        timestamp,
        status,
        html,
        error,
    )


def corrupt_files(table, pattern):
    """Corrupt the table's files in partitions matching ``pattern`` so that any job reading them fails."""
    files = list(Path(table.folder.path).glob(f"batch=*/change=*/{pattern}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"corrupted for the test")


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_before_publishing(table):
    """Inject and expect a job failure after a batch of ``table`` is written but before it is published."""
    with mock.patch.object(
        table, "publish", side_effect=SimulatedJobFailure("stopped on purpose")
    ):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
