"""Naive single-machine reference implementations of the jobs that SQL cannot express."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from functools import cache
from html.parser import HTMLParser

import numpy as np
import regex

from tests.support import date_range

FIELDS = (
    "compromisso-inicio",
    "compromisso-fim",
    "compromisso-titulo",
    "compromisso-local",
)
CONTENT_COLUMNS = ("schedule_id", "begin_ts", "end_ts", "title", "location")


class Element:
    def __init__(self, tag="", classes=()):
        self.tag = tag
        self.classes = classes
        self.children = []

    def find_all(self, class_name):
        for child in self.children:
            if isinstance(child, Element):
                if class_name in child.classes:
                    yield child
                yield from child.find_all(class_name)

    def value(self):
        if len(self.children) != 1:
            return None
        (child,) = self.children
        return child.value() if isinstance(child, Element) else child


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element()]
        self.in_text = False

    def add(self, child, is_text=False):
        children = self.path[-1].children
        if is_text and self.in_text:
            children[-1] += child
        else:
            children.append(child)
        self.in_text = is_text
        return child

    def handle_startendtag(self, tag, attrs):
        return self.add(Element(tag, (dict(attrs).get("class") or "").split()))

    def handle_starttag(self, tag, attrs):
        element = self.handle_startendtag(tag, attrs)
        if tag not in ("br", "img", "meta", "hr", "input", "link"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            self.in_text = False
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.add(data, is_text=True)

    def handle_comment(self, data):
        self.add(data)


@cache
def records(html, record_class="item-compromisso", fields=FIELDS):
    """Parse a page into one dict per record, containing the fields that are present."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return [
        {
            name: element.value()
            for name in fields
            if (element := next(record.find_all(name), None))
        }
        for record in builder.path[0].find_all(record_class)
    ]


def complete_records(html):
    return [
        tuple(record[name] for name in FIELDS)
        for record in records(html)
        if len(record) == 4
    ]


def parse_time(day, text):
    match = re.fullmatch(r"([0-9]{1,2})h([0-9]{1,2})", text or "")
    if match and int(match[1]) < 24 and int(match[2]) < 60:
        return datetime.combine(day, time(int(match[1]), int(match[2])))
    return None


def page_activities(fetch, fields=FIELDS):
    """Return ``{pos: content}`` for a fetched page, or None if it contains an invalid time."""
    activities = {}
    for pos, record in enumerate(records(fetch["html"], fields=fields)):
        if len(record) == 4:
            begin, end, title, location = (record[name] for name in fields)
            times = parse_time(fetch["page_date"], begin), parse_time(
                fetch["page_date"], end
            )
            if None in times:
                return None
            activities[pos] = (fetch["schedule_id"], *times, title, location)
    return activities


def sort_fetches(fetches):
    distinct = {fetch["fetch_id"]: fetch for fetch in fetches}.values()
    return sorted(distinct, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]))


def latest_fetch_per_page(fetches):
    return {
        (fetch["page_date"], fetch["schedule_id"]): fetch
        for fetch in sort_fetches(fetches)
    }


def readable_fetches(fetches):
    return [fetch for fetch in fetches if fetch["status"] == 200 and fetch["html"]]


def last_days(stored):
    sorted_rows = sorted(stored, key=lambda row: row["begin_ts"])
    return {row["schedule_id"]: row["begin_ts"].date() for row in sorted_rows}


def load(start_dates, fetches, today, last_id, fields=FIELDS):
    """Return the rows appended by loading each schedule from its start date."""
    pages, loaded = latest_fetch_per_page(fetches), {}
    for schedule_id, start_date in start_dates.items():
        rows = {}
        for day in date_range(start_date, today):
            fetch = pages.get((day, schedule_id))
            if fetch is None or fetch["status"] == 404:
                continue
            activities = (
                page_activities(fetch, fields) if fetch["status"] == 200 else None
            )
            if activities is None:
                break
            rows.update(
                {
                    (day, schedule_id, pos): content
                    for pos, content in activities.items()
                }
            )
        else:
            loaded.update(rows)
    return [
        (activity_id, *loaded[key])
        for activity_id, key in enumerate(sorted(loaded), last_id + 1)
    ]


def incremental_load(schedules, stored, fetches, today, fields=FIELDS):
    schedule_ids = {row["schedule_id"] for row in schedules}
    start_dates = {
        key: day + timedelta(1)
        for key, day in last_days(stored).items()
        if key in schedule_ids
    }
    return load(
        start_dates, fetches, today, max(row["activity_id"] for row in stored), fields
    )


def refresh(stored, fetches, fields=FIELDS):
    """Return the deletes and inserts that reconcile stored days with their latest pages."""
    by_day = defaultdict(list)
    for row in sorted(stored, key=lambda row: row["activity_id"]):
        content = tuple(row[name] for name in CONTENT_COLUMNS)
        by_day[row["begin_ts"].date(), row["schedule_id"]].append(
            (row["activity_id"], content)
        )
    last_dates, changes = last_days(stored), []
    last_id = max(row["activity_id"] for row in stored)
    for (day, schedule_id), fetch in sorted(
        latest_fetch_per_page(readable_fetches(fetches)).items()
    ):
        activities = page_activities(fetch, fields)
        if (
            schedule_id not in last_dates
            or day > last_dates[schedule_id]
            or activities is None
        ):
            continue
        unmatched = by_day[day, schedule_id]
        for content in activities.values():
            if matched_row := next(
                (row for row in unmatched if row[1] == content), None
            ):
                unmatched.remove(matched_row)
            else:
                last_id += 1
                changes.append((last_id, *content, "inserted"))
        changes += [(old_id, *content, "deleted") for old_id, content in unmatched]
    return changes


def history(fetches):
    """Return every appointment with its validity period by replaying usable fetches in order."""
    rows, open_rows = [], defaultdict(dict)
    for fetch in sort_fetches(readable_fetches(fetches)):
        if (activities := page_activities(fetch)) is None:
            continue
        page_key = (fetch["schedule_id"], fetch["page_date"])
        occurrences = Counter()
        current_rows = {}
        for pos, content in activities.items():
            occurrences[content] += 1
            if (
                row := open_rows[page_key].pop((content, occurrences[content]), None)
            ) is None:
                rows.append(
                    row := [fetch["fetch_id"], pos, *content, fetch["fetched_at"], None]
                )
            current_rows[content, occurrences[content]] = row
        for row in open_rows[page_key].values():
            row[-1] = fetch["fetched_at"]
        open_rows[page_key] = current_rows
    return rows


def revisions(fetches):
    previous_by_page, rows = {}, []
    for fetch in sort_fetches(readable_fetches(fetches)):
        page_key = (fetch["schedule_id"], fetch["page_date"])
        new = Counter(complete_records(fetch["html"]))
        previous_id, old = previous_by_page.get(page_key, (None, new))
        if old != new:
            counts = (new - old).total(), (old - new).total()
            rows.append(
                (
                    fetch["fetch_id"],
                    previous_id,
                    *page_key,
                    fetch["fetched_at"],
                    *counts,
                )
            )
        previous_by_page[page_key] = fetch["fetch_id"], new
    return rows


def calendar_file(text):
    """Return the validation status and the eight parsed values of each data row."""
    columns = "DATA MES_REFERENCIA DIA_DA_SEMANA DIA_UTIL FERIADO SEMANA_DO_ANO MES ANO".split()
    lines = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header, *rows = list(filter(None, csv.reader(lines))) or [[]]

    def parse_row(row):
        status = "bad_shape"
        try:
            cells = dict(zip(header, row, strict=True))
            day, reference_month, weekday, *numbers = (cells[name] for name in columns)
            status = "bad_date"
            dates = [
                datetime.strptime(
                    cell.strip(), "%d/%m/%Y" if "/" in cell else "%Y-%m-%d"
                ).date()
                for cell in (day, reference_month)
            ]
            status = "bad_number"
            values = [
                int(np.int32(int(cell))) if cell.strip() else None for cell in numbers
            ]
        except (KeyError, ValueError, OverflowError):
            return status, *[None] * 8
        return "ok", *dates, weekday or None, *values

    return [parse_row(row) for row in rows]


def terms(title, stop_words):
    words = regex.findall(r"[\p{L}\p{N}_]{2,}", (title or "").lower())
    words = [word for word in words if word not in stop_words]
    spans = (
        (start, start + n) for n in range(1, 5) for start in range(len(words) - n + 1)
    )
    return Counter(" ".join(words[start:stop]) for start, stop in spans)


class DenseTfidf:
    """Dense TF-IDF matrix with one row per title and one column per term, in code point order."""

    def __init__(self, titles, stop_words):
        self.stop_words = stop_words
        doc_freqs = Counter(
            term for title in titles for term in terms(title, stop_words)
        )
        self.columns = {term: column for column, term in enumerate(sorted(doc_freqs))}
        frequencies = np.array([doc_freqs[term] for term in self.columns])
        self.idf = np.log((1 + len(titles)) / (1 + frequencies)) + 1
        self.matrix = self.vectors(titles)

    def vectors(self, titles):
        counts = np.zeros((len(titles), len(self.columns)))
        for row, title in zip(counts, titles):
            for term, count in terms(title, self.stop_words).items():
                if term in self.columns:
                    row[self.columns[term]] = count
        raw = counts * self.idf
        return raw / np.maximum(np.linalg.norm(raw, axis=1, keepdims=True), 1e-300)

    def principal_axes(self):
        """Return the mean, the top two sign-normalized axes as rows, and all variances."""
        mean = self.matrix.mean(axis=0)
        centred = self.matrix - mean
        eigenvalues, eigenvectors = np.linalg.eigh(centred @ centred.T)
        variances = np.append(eigenvalues[::-1], [0, 0]) / max(len(centred) - 1, 1)
        variances[variances < 1e-12] = 0
        axes = np.zeros((2, len(mean)))
        for component in np.flatnonzero(variances[:2]):
            axis = centred.T @ eigenvectors[:, -1 - component]
            axis /= np.linalg.norm(axis)
            axes[component] = axis * np.sign(axis[np.abs(axis).round(9).argmax()])
        return mean, axes, variances
