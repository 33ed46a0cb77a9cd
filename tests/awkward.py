"""Generate a small random snapshot dense with edge cases. All content, including the corrupted JSON, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.builders import (
    approach,
    catalog_page,
    entry,
    feed_document,
    run,
    staged,
    write_snapshot,
)

IDS = ["hot"] * 12 + [
    None,
    None,
    "",
    " ",
    "7",
    "7 ",
    "é",
    "é",
    "\U0001f6f0",
    "￿",
    *map(str, range(10, 24)),
]
NAMES = [
    None,
    "",
    "  ",
    "Ceres",
    " ceres ",
    "CERES",
    'a "quoted": name\\',
    "Éos",
    "Éos",
    "x" * 40_000,
]
BODIES = ["Earth", "Earth", "earth", " EARTH ", "Earth\t", "Mars", "", None]
FLAGS = [True, False, False, None]
NUMBERS = [
    1.5,
    24.0,
    26.0,
    140.0,
    999.0,
    5e6,
    7.5e6,
    9e7,
    None,
    0.0,
    -0.0,
    -3.0,
    math.nan,
    math.inf,
    -math.inf,
]
NUMBER_TEXTS = [
    "1.5",
    "15e-1",
    " +24 ",
    "5000000",
    "7.5E6",
    ".5",
    "9e7",
    "3.",
    "0",
    "-3",
    "nan",
    " NaN",
] * 4
BAD_NUMBER_TEXTS = [
    None,
    "",
    "abc",
    "1d",
    "1_000",
    "0x10",
    "Infinity",
    "-nan",
    "1\n",
    "\t1",
    "1e",
    "١٢",
]
VALID_DAYS = [
    *(
        "2015-08-20",
        "2015-09-06",
        "2015-09-07",
        "2015-09-08",
        "2020-02-29",
        "2020-12-27",
        "2020-12-28",
        "2023-01-01",
    ),
    *(
        "2024-12-31",
        "2025-01-01",
        "2025-03-29",
        "2025-03-30",
        "2025-04-02",
        "2025-06-23",
        "2025-06-24",
        "2025-06-25",
    ),
]
EXTREME_DAYS = ["0001-01-01", "1582-10-10", "2199-12-31", "9999-12-31"]
BAD_DAYS = [
    "",
    "unknown",
    "2023-02-29",
    "2024-1-1",
    "2025-01-01 ",
    "2025-01-01\n",
    "2025-01-01T00",
    "0000-01-01",
]
TIMES = [
    datetime(2015, 1, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 10, 26, 22, 30),
    datetime(2025, 3, 29, 23, 30),
    datetime(2025, 3, 30, 2, 30),
]
DURATIONS = [timedelta(hours=hours) for hours in (-1, 0, 0.5, 3, 6, 6.001, 50)]
MESSAGES = [None, "", "Timeout  after 30 s ", "timeout after 5 s\nTraceback"]
MESSAGES += ["\U0001f6f0" * 250, "Échec 12" + "." * 300]


def write_edge_case_snapshot(folder, seed=1, mode="Delta"):
    """Write the snapshot. Low-cardinality values produce duplicate keys, timestamp ties and skew towards one id."""
    rng = random.Random(seed)
    fetch_ids = rng.sample(range(-50, 500), 200)
    runs = [_random_run(rng, f"run-{i}") for i in range(40)]
    runs.append(run("recent", "IN PROGRESS", datetime(2025, 6, 23, 19), None))
    run_updates = [
        _random_run(rng, f"run-{rng.randrange(10, 45)}", ended=True) for _ in range(50)
    ]
    daily_rows = [_random_daily_row(rng) for _ in range(260)]
    catalog_rows = [_random_catalog_row(rng) for _ in range(110)]
    return write_snapshot(
        folder,
        feed_documents=[
            _maybe_corrupt(rng, _random_feed_document(rng, fetch_id))
            for fetch_id in fetch_ids[:150]
        ],
        catalog_pages=[
            _maybe_corrupt(rng, _random_catalog_page(rng, fetch_id))
            for fetch_id in fetch_ids[150:]
        ],
        neo_daily=daily_rows + daily_rows[:30],
        neo_catalog=catalog_rows + catalog_rows[:10],
        run_ledger=runs,
        run_updates=run_updates + run_updates[:15],
        load_params=[
            {"param_name": name, "param_value": value}
            for name, values in {
                "EXECUTION_MODE": [mode, mode.upper(), None],
                "s_full_refresh_date_ts": [
                    "2024-12-31 08:00:00",
                    "2020-12-28",
                    "2019-02-30 00:00:00",
                    "soon",
                    None,
                ],
                None: ["FULL"],
            }.items()
            for value in values
        ],
    )


def _random_entry(rng, approaches):
    record = entry(
        rng.choice(IDS),
        diameters=[
            rng.choice([0, 10, 24.0, 140.0, 1e3] * 4 + [None]) for _ in range(2)
        ],
        hazardous=rng.choice(FLAGS),
        name=rng.choice(NAMES[:-1]),
        absolute_magnitude_h=rng.choice([None, 18, 22.25]),
        close_approach_data=rng.choice([approaches] * 12 + [None, [], [None]]),
    )
    if rng.random() < 0.2:
        record["Extra"] = rng.choice(
            [
                None,
                {},
                [[{"deep": None}], {"deep": [1, "null"]}],
                {"note": 'a":{"b'},
                "true",
            ]
        )
    if rng.random() < 0.15:
        del record[rng.choice(sorted(record))]
    return rng.choice([record] * 30 + [None])


def _random_feed_document(rng, fetch_id):
    start_date = date.fromisoformat(rng.choice(VALID_DAYS))
    end_date = start_date + timedelta(days=rng.choice([0, 6]))
    requested_days = [
        day
        for day in VALID_DAYS
        if start_date.isoformat() <= day <= end_date.isoformat()
    ]

    def generate_entries(day):
        number_texts = NUMBER_TEXTS * 2 + BAD_NUMBER_TEXTS
        for _ in range(rng.randrange(6)):
            approaches = [
                approach(
                    day,
                    rng.choice(number_texts),
                    rng.choice(number_texts),
                    rng.choice(BODIES),
                )
                for _ in range(2)
            ]
            yield _random_entry(rng, approaches)

    entries_by_day = {
        day: list(generate_entries(day))
        for day in requested_days + rng.sample(VALID_DAYS + BAD_DAYS, rng.randrange(2))
    }
    entries_by_day = rng.choice([entries_by_day] * 15 + [{}, {requested_days[0]: None}])
    return feed_document(
        fetch_id,
        entries_by_day,
        start_date=start_date,
        end_date=end_date,
        fetched_ts=rng.choice(TIMES),
    )


def _random_catalog_page(rng, fetch_id):
    def generate_approaches():
        days = rng.choices(
            VALID_DAYS + EXTREME_DAYS + BAD_DAYS + [None], k=rng.randrange(14)
        )
        return [
            {"close_approach_date": day, "orbiting_body": rng.choice(BODIES)}
            for day in days
        ]

    entries = [
        _random_entry(rng, generate_approaches()) for _ in range(rng.randrange(9))
    ]
    page_no = rng.choice([0, 0, 1, 2, 3, 5, 6, 12])
    total_pages = rng.choice([7, 8, 8, 9, None])
    return catalog_page(
        fetch_id, page_no, entries, total_pages, fetched_ts=rng.choice(TIMES)
    )


def _maybe_corrupt(rng, document):
    body = document["body"]
    variants = [
        {
            "body": json.dumps(
                json.loads(body), indent=2, ensure_ascii=False, sort_keys=True
            )
            + "\n"
        },
        {"http_status": None, "body": None},
        {"http_status": 429},
        {"http_status": 503, "body": "<html>closed</html>"},
        *(
            {"body": text}
            for text in (
                None,
                "",
                body[:-1],
                body + "}",
                body + body,
                f"[{body}]",
                "null",
            )
        ),
        {"body": body.replace('"near_earth_objects"', "'near_earth_objects'")},
        {"body": '{"near_earth_objects": "none", "page": {"total_pages": 3}}'},
    ]
    return {**document, **rng.choice(variants + variants[:1] * 5 + [{}] * 25)}


def _random_lineage(rng):
    return {"run_id": f"run-{rng.randrange(45)}", "run_created_d": rng.choice(TIMES)}


def _random_attributes(rng, *numeric_columns):
    name = rng.choice(NAMES + [f"name {i}" for i in range(400)] + [None] * 200)
    values = {
        column: rng.choice(NUMBERS)
        for column in ("est_diameter_min", "est_diameter_max", *numeric_columns)
    }
    return {
        "name": name,
        "is_potentially_hazardous": rng.choice(FLAGS),
        **values,
        **_random_lineage(rng),
    }


def _random_daily_row(rng):
    day = rng.choice(VALID_DAYS[:-3] * 4 + EXTREME_DAYS + BAD_DAYS)
    approach_fields = {
        "close_approach_date": rng.choice([day, day, VALID_DAYS[0], None]),
        "orbiting_body": rng.choice(BODIES),
    }
    return staged(
        rng.choice(IDS),
        day,
        **approach_fields,
        **_random_attributes(rng, "velocity_kph", "miss_distance_km"),
    )


def _random_catalog_row(rng):
    attributes = _random_attributes(rng, "absolute_magnitude_h")
    return staged(
        rng.choice([*IDS[:-8], "unlisted"]),
        n_close_approaches=rng.randrange(3),
        **attributes,
    )


def _random_run(rng, run_id, ended=False):
    start = rng.choice(TIMES)
    end = start + rng.choice(DURATIONS)
    message = rng.choice(MESSAGES)
    return run(
        run_id,
        rng.choice(["SUCCESS", "SUCCESS", "FAILED", "FAILED", "IN PROGRESS", "failed"]),
        start,
        end if ended or rng.random() < 0.85 else None,
        rng.choice(["DAILY_LOAD", "DAILY_LOAD", "CATALOG_LOAD", "daily_load"]),
        run_message=message if ended else message and message[:200],
        records_inserted=rng.randrange(12),
    )
