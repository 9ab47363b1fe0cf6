"""Onboard a site with custom CSS classes and weekday ordering."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators import capacity
from daybook.operators.activities import daily_totals
from daybook.operators.records import AppointmentSpec
from daybook.plans.day_refresh import refresh_changed_days
from daybook.plans.ingest import backfill, ingest_increment
from daybook.plans.reports import export_reports
from daybook.sources.editions import Editions
from daybook.sources.pages import PageSource
from daybook.sources.scratch import stage
from daybook.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


class CrawlConfig(NamedTuple):
    """The page source for a load and the last date to request."""

    source: PageSource
    today: date


@dataclass(frozen=True)
class OnboardingResult:
    """Changed row counts per stage and the path of the published reports.

    ``set_aside`` lists, by ``stage`` and ``reason``, the schedules that were put on hold and
    those that still need an initial load.
    """

    rows_changed: dict[str, int]
    set_aside: DataFrame
    edition: str


def onboard_site(
    schedules: DataFrame,
    calendar: DataFrame,
    *,
    first_load: CrawlConfig,
    daily_run: CrawlConfig,
    later_fetches: DataFrame,
    target: Warehouse,
    reports: Editions,
    spec: AppointmentSpec,
    weekdays: Sequence[str],
) -> OnboardingResult:
    """Backfill a site, run an incremental load, merge edits and publish both weekday reports.

    Each stage parses pages using ``spec`` and commits independently, so an interrupted run is
    safe to retry.
    """
    initial = backfill(schedules, first_load.source, target, first_load.today, spec)
    incremental = ingest_increment(
        schedules, daily_run.source, target, daily_run.today, spec
    )
    changes = refresh_changed_days(later_fetches, target, daily_run.today, spec)

    daily = stage(daily_totals(target.activities.read())).rows
    weekday_reports = {
        "hours_by_weekday": capacity.hours_by_weekday(daily, calendar, weekdays),
        "capacity_by_weekday": capacity.capacity_by_weekday(
            daily, calendar, weekdays=weekdays
        ),
    }
    rows_changed = {
        "first_load": initial.appended_count,
        "daily_run": incremental.appended_count,
        "refresh": changes.count(),
    }
    _log.info("rows changed per stage: %s", rows_changed)
    skipped = initial.set_aside.withColumn("stage", F.lit("first_load")).unionByName(
        incremental.set_aside.withColumn("stage", F.lit("daily_run"))
    )
    return OnboardingResult(
        rows_changed, skipped, export_reports(weekday_reports, reports)
    )
