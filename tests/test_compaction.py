"""Tests for compaction: row preservation, file sizing and crash recovery."""

import pyarrow.parquet as pq
import pytest
from daybook.sources.stored_table import FileSizes
from tests.support import activities, make_activity

JANUARY_ACTIVITIES = [
    make_activity(activity_id, "2020-01-06", "09:00", "10:00")
    for activity_id in range(100)
]
FEBRUARY_ACTIVITIES = [
    make_activity(activity_id, "2020-02-03", "09:00", "10:00")
    for activity_id in range(100, 110)
]


def test_rejects_max_rows_below_twice_target_rows():
    with pytest.raises(ValueError, match="twice"):
        FileSizes(target_rows=100, max_rows=100)
