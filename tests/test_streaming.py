"""Test that streaming results are independent of arrival order and restarts."""

from datetime import date

import pytest

from daybook import schemas
from daybook.queries import streams
from daybook.sources.tables import read_table
from daybook.streaming.activities import DailyHours, HeadlineFigures, WorkBlocks
from daybook.streaming.crawl import FetchHealth, PageIngest, RecordAppend
from tests import brute_force
from tests.support import (
    make_activity,
    appointment_html,
    assert_same_rows,
    make_timestamp,
    make_calendar_rows,
    date_range,
    make_fetch,
    make_df,
    corrupt_files,
    stopped_before_publishing,
    read_table_rows,
    collect_tuples,
)


def feed_and_run_job(job, *rows):
    """Append rows to the job's input directory and run it until all input is processed."""
    input_dir = f"{job.folder.path}/inbox"
    if rows:
        make_df(job.spark, rows, job.input_schema).write.mode("append").parquet(
            input_dir
        )
    job.start(job.watch(input_dir)).awaitTermination()


@pytest.mark.parametrize(
    ("job_type", "inputs", "failing_table"),
    [
        (DailyHours, ["activities"], "days"),
        (HeadlineFigures, ["activities", "work_calendar"], "figures"),
        (WorkBlocks, ["activities"], "blocks"),
        (PageIngest, ["page_fetches"], "bad_pages"),
        (RecordAppend, ["scraped_records"], "bad_records"),
        (FetchHealth, ["page_fetches", "schedules"], "hours"),
    ],
)
def test_mid_batch_failures_cause_no_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, job_type, inputs, failing_table
):
    static_dfs = [read_table(spark, odd_dir, name) for name in inputs[1:]]
    rows = read_table_rows(odd_dir, inputs[0])
    baseline_job = job_type(spark, tmp_path / "undisturbed", *static_dfs)
    feed_and_run_job(baseline_job, *rows)

    class FailAfterStoreJob(job_type):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise RuntimeError("stopped after storing")

    job = job_type(spark, tmp_path / "job", *static_dfs)
    feed_and_run_job(job, *rows[1::2])
    with stopped_before_publishing(getattr(job, failing_table)):
        feed_and_run_job(job, *rows[::2])
    with pytest.raises(Exception, match="stopped after storing"):
        feed_and_run_job(FailAfterStoreJob(spark, tmp_path / "job", *static_dfs))
    feed_and_run_job(job)
    assert_same_rows(job.result(), baseline_job.result())


def test_page_ingest_keeps_latest_valid_fetch(spark, data_dir):
    fetches = brute_force.readable_fetches(read_table_rows(data_dir, "page_fetches"))
    valid_fetches = [
        page for page in fetches if brute_force.page_activities(page) is not None
    ]
    expected = [
        (schedule_id, day, pos, page["fetch_id"], *content[1:])
        for (day, schedule_id), page in brute_force.latest_fetch_per_page(
            valid_fetches
        ).items()
        for pos, content in brute_force.page_activities(page).items()
    ]
    assert_same_rows(streams.stream_page_ingest(spark, data_dir), expected)


def test_stale_or_invalid_pages_do_not_repopulate_cleared_day(spark, tmp_path):
    job = PageIngest(spark, tmp_path)
    day = date(2020, 3, 2)
    bad_page = make_fetch(4, 1, day, appointment_html("25h00"))
    feed_and_run_job(job, make_fetch(1, 1, day, appointment_html()), bad_page)
    assert job.result().count() == 1
    feed_and_run_job(job, make_fetch(3, 1, day, "<p>Nada marcado</p>"))
    feed_and_run_job(job, make_fetch(2, 1, day, appointment_html()), bad_page)
    assert job.result().count() == 0
    assert collect_tuples(job.bad_pages.read().select("fetch_id", "html")) == [
        (4, appointment_html("25h00"))
    ]


def test_late_arriving_activity_merges_blocks_across_midnight(spark, tmp_path):
    job = WorkBlocks(spark, tmp_path)
    feed_and_run_job(
        job,
        make_activity(1, "2020-01-06", "22:00", "23:00"),
        make_activity(2, "2020-01-07", "00:00", "01:00"),
        make_activity(3, "2020-01-07", "01:16", "02:16"),
    )
    assert job.result().count() == 3
    feed_and_run_job(job, make_activity(4, "2020-01-06", "23:15", "23:45"))
    assert_same_rows(
        job.result(),
        [
            (
                1,
                make_timestamp("2020-01-06", "22:00"),
                make_timestamp("2020-01-07", "01:00"),
                3,
                2.5,
            ),
            (
                1,
                make_timestamp("2020-01-07", "01:16"),
                make_timestamp("2020-01-07", "02:16"),
                1,
                1.0,
            ),
        ],
    )


def test_new_activity_extends_block_spanning_multiple_months(spark, tmp_path):
    job = WorkBlocks(spark, tmp_path)
    job.compact_after = 2
    days = date_range(date(2020, 1, 30), date(2020, 3, 9))
    feed_and_run_job(
        job, *(make_activity(i, day, "00:00", "23:59") for i, day in enumerate(days))
    )
    feed_and_run_job(job, make_activity(99, "2020-03-10", "00:10", "01:00"))
    assert collect_tuples(job.result().select("block_begin", "block_end")) == [
        (make_timestamp("2020-01-30", "00:00"), make_timestamp("2020-03-10", "01:00"))
    ]
    assert list(tmp_path.glob("blocks/batch=1/change=snapshot"))


@pytest.mark.parametrize(
    ("job_type", "static", "table"),
    [
        (HeadlineFigures, ["work_calendar"], "days"),
        (WorkBlocks, [], "blocks"),
        (PageIngest, [], "days"),
        (FetchHealth, ["schedules"], "hours"),
    ],
)
def test_single_day_batch_prunes_unrelated_month_partitions(
    spark, odd_dir, tmp_path, job_type, static, table
):
    def make_input_row(row_id, day):
        if job.input_schema == schemas.ACTIVITIES:
            return make_activity(row_id, day, "09:00", "10:00")
        return make_fetch(row_id, 1, day, appointment_html())

    job = job_type(
        spark, tmp_path, *(read_table(spark, odd_dir, name) for name in static)
    )
    feed_and_run_job(
        job, make_input_row(1, "2019-12-16"), make_input_row(2, "2020-03-10")
    )
    corrupt_files(getattr(job, table), "part=201912")
    feed_and_run_job(job, make_input_row(3, "2020-03-10"))
    assert [path.name for path in tmp_path.glob(f"{table}/batch=1/*/part=*")] == [
        "part=202003"
    ]


def test_headline_figures_use_extended_calendar_after_restart(spark, tmp_path):
    def make_job(end_date):
        calendar_df = make_df(
            spark, make_calendar_rows("2020-01-06", end_date), schemas.WORK_CALENDAR
        )
        return HeadlineFigures(spark, tmp_path, calendar_df)

    feed_and_run_job(
        make_job("2020-01-06"), make_activity(1, "2020-01-07", "09:00", "13:00")
    )
    feed_and_run_job(
        restarted_job := make_job("2020-01-31"),
        make_activity(2, "2020-01-09", "09:00", "13:00"),
    )
    assert collect_tuples(restarted_job.result()) == [
        (1, date(2020, 1, 9), 4.0, 4.0, 2, 0.25)
    ]
