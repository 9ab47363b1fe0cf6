"""Explicit schemas for the input tables. Schemas are never inferred from files.

All timestamps are wall-clock times without a time zone. An activity's begin and end share the
same date, so an activity that runs past midnight has an end earlier than its begin.
"""

SCHEDULES = "schedule_id BIGINT, agency STRING, base_url STRING, first_date DATE"

ACTIVITY_VALUES = (
    "schedule_id BIGINT, begin_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ, "
    "title STRING, location STRING"
)

ACTIVITIES = f"activity_id BIGINT, {ACTIVITY_VALUES}, loaded_at TIMESTAMP_NTZ"

PAGE_FETCHES = (
    "fetch_id BIGINT, schedule_id BIGINT, page_date DATE, url STRING, "
    "fetched_at TIMESTAMP_NTZ, status INT, html STRING, error STRING"
)

RECORD = "record_class STRING, pos INT, fields ARRAY<STRUCT<field_class STRING, field_text STRING>>"

SCRAPED_RECORDS = f"record_id BIGINT, schedule_id BIGINT, page_date DATE, {RECORD}"

LEGACY_MEETINGS = (
    "schedule_id BIGINT, meeting_id BIGINT, begin_hour STRING, end_hour STRING, "
    "meeting_title STRING, meeting_location STRING"
)

WORK_CALENDAR = (
    "cal_date DATE, month_start DATE, weekday STRING, is_business_day INT, is_holiday INT, "
    "week_of_year INT, month_no INT, year_no INT"
)

CALENDAR_FILES = "file_id BIGINT, file_name STRING, csv_text STRING"

STOP_WORDS = "word STRING"

INPUT_TABLES = {
    "schedules": SCHEDULES,
    "activities": ACTIVITIES,
    "page_fetches": PAGE_FETCHES,
    "scraped_records": SCRAPED_RECORDS,
    "legacy_meetings": LEGACY_MEETINGS,
    "work_calendar": WORK_CALENDAR,
    "calendar_files": CALENDAR_FILES,
    "stop_words": STOP_WORDS,
}

# An activity's content, excluding its ID. Activities that match on these columns are equal.
CONTENT_COLUMNS = ("schedule_id", "begin_ts", "end_ts", "title", "location")

# A page covers one day of one schedule.
PAGE_KEY = ("schedule_id", "page_date")

# A single fetch of a page, and the appointments parsed from it.
PAGE_VERSION = (
    "schedule_id BIGINT, page_date DATE, fetched_at TIMESTAMP_NTZ, fetch_id BIGINT"
)
PAGE_ACTIVITIES = (
    "activities ARRAY<STRUCT<pos INT, begin_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ, "
    "title STRING, location STRING>>"
)

CALENDAR_COLUMNS = (
    "cal_date",
    "month_start",
    "weekday",
    "is_business_day",
    "is_holiday",
    "week_of_year",
    "month_no",
    "year_no",
)
