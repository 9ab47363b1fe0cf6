"""Test stored tables, scratch tables, CSV reports and databases."""

import csv
import random
import sqlite3
from contextlib import closing
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F
from daybook.concurrency import run_concurrently
from daybook.operators.activities import enrich_activities
from daybook.plans.reports import time_reports
from daybook.queries import reports
from daybook.sources.files import Folder
from daybook.sources.scratch import create_scratch_folder, scratch_scope, stage
from daybook.sources.sqlite_stores import read_sqlite_stores
from daybook.sources.stored_table import StoredTable, SummarySpec
from tests.support import (
    activities,
    assert_same_rows,
    make_df,
    collect_tuples,
)

KEY_VALUE_SCHEMA = "k BIGINT, v STRING"
MAX_KEY_SUMMARY = SummarySpec([], {"k": F.max})


def make_key_value_df(spark, mapping):
    return make_df(spark, mapping.items(), KEY_VALUE_SCHEMA)


@pytest.mark.parametrize(("compact_after", "part"), [(2, "int(k % 2)"), (100, None)])
def test_merge_upserts_deletes_and_reinserts_keys(spark, tmp_path, compact_after, part):
    table = StoredTable(
        Folder(spark, tmp_path / "t"), KEY_VALUE_SCHEMA, ["k"], part, MAX_KEY_SUMMARY
    )
    assert collect_tuples(table.read()) == []
    expected = {}
    batches = [
        ({1: "a", 2: "b"}, []),
        ({2: "c"}, [1]),
        ({}, []),
        ({1: "d"}, []),
        ({}, [1, 2]),
    ]
    for upserts, deletes in [*batches, ({3: "e"}, []), ({3: "f", 1: "g"}, [9])]:
        merge_result = table.merge(
            make_key_value_df(spark, upserts),
            make_key_value_df(spark, dict.fromkeys(deletes)),
        )
        table.compact(compact_after)
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert merge_result.row_count == len(upserts) + len(deletes)
        assert sorted(collect_tuples(table.read())) == sorted(expected.items())
        assert collect_tuples(table.summary()) == [(max(expected, default=None),)]
    assert bool(list(tmp_path.glob("t/*/change=snapshot"))) == (compact_after == 2)


def test_append_is_idempotent_per_batch_id_and_reads_are_snapshots(spark, tmp_path):
    table = StoredTable(
        Folder(spark, tmp_path / "t"), KEY_VALUE_SCHEMA, skip_repeats=True
    )
    counts = [
        table.append(make_key_value_df(spark, {1: "a"}), batch=7).row_count
        for _ in range(2)
    ]
    snapshot_df = table.read()
    assert counts == [1, 0]
    assert table.append(make_key_value_df(spark, {2: "b"})).number == 8
    assert collect_tuples(snapshot_df) == [(1, "a")]
    assert collect_tuples(table.read_batch(8)) == [(2, "b")]


def test_append_commits_nothing_on_task_failure(spark, tmp_path):
    table = StoredTable(Folder(spark, tmp_path / "t"), KEY_VALUE_SCHEMA)
    value = F.when(F.col("id") == 99, F.raise_error("lost on purpose")).otherwise("v")
    with pytest.raises(Exception, match="lost on purpose"):
        table.append(spark.range(100).select(F.col("id").alias("k"), value.alias("v")))
    assert (collect_tuples(table.read()), table.next_batch()) == ([], 0)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    staged = stage(spark.range(5), total=F.sum("id"))
    assert (staged.count, staged.measures) == (5, {"total": 10})
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged.rows.inputFiles()
    )


def test_scratch_scope_deletes_its_staged_tables_across_threads(spark):
    unscoped_table = stage(spark.range(2))
    with scratch_scope():
        scoped_tables = [
            stage(spark.range(3)),
            *run_concurrently(spark, lambda: stage(spark.range(4))),
        ]
        files = [path for table in scoped_tables for path in table.rows.inputFiles()]
    assert files and not any(Folder(spark, path).exists() for path in files)
    assert unscoped_table.rows.count() == 2


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "test")


def read_csv_rows(csv_dir):
    rows = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file, strict=True)
    return rows


def test_read_sqlite_stores_derives_schedule_id_from_filename(spark, tmp_path):
    timestamp = str(datetime(2018, 3, 5, 9, 30))
    expected = []
    for schedule_id in (3, 17):
        rows = [
            (1, timestamp, timestamp, "Posse", None),
            (2, None, "sem hora", "", f"Sala {schedule_id}"),
        ]
        with closing(sqlite3.connect(tmp_path / f"{schedule_id}.db")) as conn, conn:
            columns = (
                "MEETING_ID, BEGIN_HOUR, END_HOUR, MEETING_TITLE, MEETING_LOCATION"
            )
            conn.execute(f"CREATE TABLE meetings ({columns})")
            conn.executemany("INSERT INTO meetings VALUES (?, ?, ?, ?, ?)", rows)
        expected += [(schedule_id, *row) for row in rows]
    assert_same_rows(
        read_sqlite_stores(spark, f"{tmp_path}/*.db", "meetings"), expected
    )
