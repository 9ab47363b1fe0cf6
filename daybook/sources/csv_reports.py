"""Read and write reports as standard UTF-8 CSV with a header, one folder per report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook import schemas

# CSV files with multiline fields are not splittable, so cap the rows per file.
MAX_ROWS_PER_FILE = 1_000_000

# Quotes are doubled and whitespace is preserved, so any non-empty string round-trips.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class ReportLayout:
    """A report's schema and optional sort columns."""

    schema: str
    order: tuple[str, ...] = ()


_ENRICHED_SCHEMA = (
    f"activity_id BIGINT, {schemas.ACTIVITY_VALUES}, begin_hour INT, end_hour INT, "
    "activity_date DATE, hours DOUBLE"
)
_MONTH_SCHEMA = "schedule_id BIGINT, month_start DATE"
_WEEKDAY_SCHEMA = "schedule_id BIGINT, weekday STRING, weekday_no INT"
_CAPACITY_SCHEMA = "business_days BIGINT, capacity_hours BIGINT"
_DATE_SORT_KEY = ("schedule_id", "cal_date")
_MONTH_SORT_KEY = ("schedule_id", "month_start")
_WEEKDAY_SORT_KEY = ("schedule_id", "weekday_no", "weekday")

REPORT_LAYOUTS = {
    "similarity_map": ReportLayout(
        f"{_ENRICHED_SCHEMA}, dimension_0 DOUBLE, dimension_1 DOUBLE"
    ),
    "enriched_activities": ReportLayout(_ENRICHED_SCHEMA),
    "hours_by_month": ReportLayout(f"{_MONTH_SCHEMA}, hours DOUBLE", _MONTH_SORT_KEY),
    "hours_by_weekday": ReportLayout(
        f"{_WEEKDAY_SCHEMA}, hours DOUBLE", _WEEKDAY_SORT_KEY
    ),
    "capacity_by_month": ReportLayout(
        f"{_MONTH_SCHEMA}, {_CAPACITY_SCHEMA}", _MONTH_SORT_KEY
    ),
    "capacity_by_weekday": ReportLayout(
        f"{_WEEKDAY_SCHEMA}, {_CAPACITY_SCHEMA}", _WEEKDAY_SORT_KEY
    ),
    "calendar_days": ReportLayout(
        f"schedule_id BIGINT, {schemas.WORK_CALENDAR}, hours DOUBLE", _DATE_SORT_KEY
    ),
    "cumulative_hours": ReportLayout(
        "schedule_id BIGINT, cal_date DATE, hours DOUBLE, is_business_day INT, "
        "cum_hours DOUBLE, cum_capacity_hours BIGINT, utilization DOUBLE",
        _DATE_SORT_KEY,
    ),
    "count_by_start_hour": ReportLayout(
        "schedule_id BIGINT, begin_hour INT, activity_count BIGINT",
        ("schedule_id", "begin_hour"),
    ),
    "count_by_location": ReportLayout(
        "schedule_id BIGINT, location STRING, activity_count BIGINT",
        ("schedule_id", "location"),
    ),
    "day_boundary_histogram": ReportLayout(
        "schedule_id BIGINT, day_hour INT, first_days BIGINT, last_days BIGINT",
        ("schedule_id", "day_hour"),
    ),
}

# Reports with one row per activity, or per schedule and day. They dominate an edition's size.
LARGE_REPORTS = (
    "similarity_map",
    "enriched_activities",
    "calendar_days",
    "cumulative_hours",
)


def write_report(
    report: DataFrame, folder: str, name: str, compress: bool = False
) -> None:
    """Write the report to ``folder/name``, which must not exist yet.

    Sort order is preserved across part files when they are read in file name order. With
    ``compress``, the output is written as ``.csv.gz`` files.
    """
    layout = REPORT_LAYOUTS[name]
    df = report.select(*StructType.fromDDL(layout.schema).names)
    if layout.order:
        df = df.orderBy(*map(F.asc_nulls_last, layout.order))
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE)
    writer.csv(f"{folder}/{name}", compression="gzip" if compress else None)


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a saved report with its declared schema. Malformed files raise an error."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(REPORT_LAYOUTS[name].schema).csv(f"{folder}/{name}")
