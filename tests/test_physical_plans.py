"""Test the physical plan properties that the reports rely on at scale."""

import re
from unittest import mock

import pytest
from daybook.operators.activities import daily_totals
from daybook.plans.reports import time_reports
from daybook.queries import TODAY
from daybook.queries.catalog import all_queries
from daybook.session import changed_settings
from daybook.sources.tables import read_table

QUERIES = all_queries()

# Maximum number of hash shuffles allowed per report, including calendar shuffles.
EXPECTED_SHUFFLE_COUNTS = {
    "enriched_activities": 0,
    "activities_with_calendar": 0,
    "count_by_start_hour": 1,
    "count_by_location": 1,
    "high_water_mark": 1,
    "hour_of_week_load": 1,
    "title_ngrams": 1,
    "day_boundary_histogram": 2,
    "net_busy_hours": 2,
    "recurring_activities": 2,
    "activity_audit": 2,
}


def get_physical_plan(spark, name, data_dir, capsys):
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with changed_settings(spark, large_table_conf):
        QUERIES[name](spark, data_dir).explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_reports_run_in_jvm_within_shuffle_limit(spark, small_dir, capsys, name):
    plan = get_physical_plan(spark, name, small_dir, capsys)
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SortMergeJoin", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    assert plan.count("Exchange hashpartitioning") <= EXPECTED_SHUFFLE_COUNTS[name]


def test_time_reports_counts_calendar_once(spark, small_dir):
    activities_df, calendar_df = (
        read_table(spark, small_dir, n) for n in ("activities", "work_calendar")
    )
    df_class = type(calendar_df)
    with mock.patch.object(
        df_class, "count", autospec=True, side_effect=df_class.count
    ) as spy:
        time_reports(activities_df, calendar_df, TODAY)
    spy.assert_called_once_with(calendar_df)
