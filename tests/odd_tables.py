"""Small synthetic tables that combine all known data quality issues."""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from daybook import schemas
from tests.support import (
    make_activity,
    appointment_html,
    make_arrow_table,
    make_timestamp,
    make_calendar_rows,
    date_range,
    make_fetch,
)

TEXTS = [
    *(
        None,
        "",
        " ",
        "\n",
        "N/A",
        "null",
        "de a",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "#nota",
        "—",
    ),
    *(
        "um\r\ndois",
        "só\rretorno",
        " margem ",
        "\N{BYTE ORDER MARK}marca",
        "nulo\0dentro",
        "📌",
    ),
    *(
        "Reunião de equipe",
        "reunião, de EQUIPE!",
        "Reunia\N{COMBINING TILDE}o de equipe",
    ),
    *(
        "Reunião de equipe técnica",
        "Reunião de equipe técnica ampliada",
        "Visita à obra",
    ),
    *(
        "Visita à obra norte",
        "Visita à obra sul",
        "ata ata ata ata ata",
        "Ｚ𝒜 sala",
        "𝒜Ｚ sala",
    ),
    "Pauta longa: " + "; ".join(f"item {number % 70}" for number in range(4_000)),
]
CLOCK_TIMES = [
    "00:00",
    "00:10",
    "08:29",
    "08:30",
    "09:00",
    "09:15",
    "09:31",
    "12:00",
    "23:30",
    "23:59",
]
DAYS = [
    date(2018, 11, 4),
    *date_range(date(2019, 12, 28), date(2020, 1, 3)),
    *(date(2020, 2, day) for day in (1, 8, 15, 16, 22, 29)),
    *date_range(date(2020, 3, 2), date(2020, 3, 4)),
]
HEADER = "DATA,MES_REFERENCIA,DIA_DA_SEMANA,DIA_UTIL,FERIADO,SEMANA_DO_ANO,MES,ANO"
CALENDAR_FILES = [
    f"\N{BYTE ORDER MARK}{HEADER}\r\n\r\n 4/11/2018 ,2018-11-01, Domingo,1,, ,11,2018\r\n{HEADER}",
    f'NOTA,{HEADER}\n"a,\n""b""",5/11/2018,1/11/2018,,1,0,45,11,2018\n'
    "x,4/11/2018,1/1/2000,,0,0,1,1,1",
    f"{HEADER}\n6/11/2018,1/11/2018,,sim,0,1,1,1\n6/11/2018,1/11/2018,,1,0,1,1,1\n7/11/2018\n \n",
    f"{HEADER}\n31/11/2018,1/11/2018,,x,0,1,1,1\n8/11/2018,1/11/2018,,1,0,1,1,99999999999\n",
    "DATA,ANO\n9/11/2018,2018\n",
    "",
]


def write_tables(data_dir, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    activities = _make_activities(rng)
    return {
        "schedules": [
            (schedule_id, agency, f"https://agenda.example/{schedule_id}/", first_date)
            for schedule_id, agency, first_date in [
                (1, "Obras", date(2020, 3, 15)),
                (2, None, None),
                (3, "(unknown)", date(2020, 3, 8)),
                (5, "Obras", None),
                (6, "(all)", date(2020, 3, 17)),
                (8, "", date(2020, 3, 12)),
            ]
        ],
        "activities": activities,
        "page_fetches": _make_fetches(rng),
        "scraped_records": _make_records(rng),
        "legacy_meetings": _make_meetings(rng, activities),
        "work_calendar": _make_calendar(rng),
        "calendar_files": [
            (n, "dias.csv", text) for n, text in enumerate(CALENDAR_FILES)
        ],
        "stop_words": [("de",), ("à",), ("de",), ("um",)],
    }


def _make_activities(rng):
    def make_row(schedule_id, day):
        begin, end = (make_timestamp(day, rng.choice(CLOCK_TIMES)) for _ in range(2))
        loaded_at = begin + timedelta(days=rng.choice([0, 30, 31, 200]))
        return (
            schedule_id,
            begin,
            end,
            rng.choice(TEXTS),
            rng.choice(TEXTS[:-1]),
            loaded_at,
        )

    rows = [
        make_row(rng.choice([1, 1, 1, 2, 3, -4]), rng.choice(DAYS)) for _ in range(400)
    ]
    rows += [
        make_row(6, date(2018, 11, 4)),
        make_row(7, date(2020, 3, 18)),
        *rng.sample(rows, 30),
    ]
    for day in DAYS:
        rows += [make_activity(0, day, "09:00", "10:00", schedule=2)[1:]] * 3
    ids = rng.sample(range(-50, 5_000), len(rows))
    return [(activity_id, *values) for activity_id, values in zip(ids, rows)]


def _make_calendar(rng):
    rows = []
    for day, month, weekday, is_business_day, *rest in make_calendar_rows(
        "2019-12-29", "2020-04-10"
    ):
        if rng.random() > 0.1:
            month = date(2020, 1, 1) if day.year == 2019 and day.day > 29 else month
            weekday = rng.choice([weekday] * 8 + [None, "", " Segunda\n"])
            rows.append(
                (day, month, weekday, rng.choice([is_business_day] * 9 + [None]), *rest)
            )
    return rng.sample(rows, len(rows))


def _make_fetches(rng):
    valid_records = [
        appointment_html(),
        appointment_html(title=""),
        appointment_html("23h45", "0h5"),
    ]
    valid_records.append(appointment_html(end=None))
    rows = []
    for fetch_id in rng.sample(range(1_000), 260):
        schedule_id = rng.choice([1, 2, 2, 3, 5, 8, 9])
        day = date(2020, 3, rng.randint(1, 17))
        inject_errors = schedule_id in (1, 9)
        records = rng.choices(
            valid_records + [appointment_html("24h00")] * inject_errors,
            k=rng.randint(0, 4),
        )
        html = rng.choice([f"<ul>{''.join(records)}</ul>"] * 6 + ["", None])
        status = rng.choice([200] * 6 + [404] + [None, 503, 301] * inject_errors)
        fetched_at = make_timestamp(day, "22:00") + timedelta(
            days=rng.choice([0, 0, 4])
        )
        rows.append(
            make_fetch(fetch_id, schedule_id, day, html, status, str(fetched_at))
        )
    return rows + rng.sample(rows, 40)


def _make_records(rng):
    def random_fields():
        clock_times = ["09h00", "0h5", "23h59"] * 4 + ["24h00", " 9h00", None]
        entries = [
            (f"compromisso-{name}", rng.choice(clock_times))
            for name in ("inicio", "fim", "fim")
        ]
        entries += [
            (f"compromisso-{name}", rng.choice(TEXTS)) for name in ("titulo", "local")
        ]
        entries += [(None, "x"), None]
        return rng.choice(
            [rng.sample(entries, rng.choice([7, 7, 7, 5]))] * 9 + [[], None]
        )

    css_classes = ["item-compromisso"] * 9 + ["item-aviso"]
    rows = [
        (
            n,
            rng.randint(1, 3),
            rng.choice(DAYS[:2]),
            rng.choice(css_classes),
            n % 3,
            random_fields(),
        )
        for n in range(150)
    ]
    return rows + rng.sample(rows, 40)


def _make_meetings(rng, activities):
    def format_noisy_timestamp(timestamp: datetime):
        variants = [
            f"{timestamp}.000000",
            str(timestamp),
            timestamp.isoformat(),
            f"{timestamp}.5",
        ]
        return rng.choice(variants * 3 + [None, "2018-02-30 09:00:00", "sem hora"])

    rows = [
        (
            rng.choice([schedule_id, 9]),
            rng.randint(1, 5),
            format_noisy_timestamp(begin),
            format_noisy_timestamp(end),
            title,
            location,
        )
        for _, schedule_id, begin, end, title, location, _ in rng.sample(
            activities, 120
        )
    ]
    return rows + rows[:20]
