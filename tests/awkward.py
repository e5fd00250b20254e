"""Generators for small input tables with a high proportion of edge cases.

All data here, including the malformed text and the error messages, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from blotter import schemas
from tests.rows import make_attempt, make_page, make_record, drop_keys, write_parquet

AREAS = [-2, 0, 3, 7, 12, 43, 100, 5_000_000_000]
TYPES = [
    "THEFT",
    "THEFT",
    "THEFT",
    "theft",
    "THEFT ",
    "",
    "CAF\u00c9",
    "CAFE\u0301",
    "\U0001f6b2",
]
FLAGS = [True, False, None]
# Local times that are nonexistent and ambiguous, respectively, in some time zones.
DST_TRANSITIONS = [datetime(2026, 3, 8, 2, 30), datetime(2025, 11, 2, 1, 30)]

TIMESTAMP_STRINGS = [
    "2026-03-01T06:00:00.000",
    "2026-03-01T05:59:59.999",
    "2026-03-02T06:00:00",
    "2026-03-02 05:59:59.999999",
    " 2026-03-01T23:59:59.5 ",
    "2026-03-02",
    "2026-03-08T02:30:00.000",
    "2026-02-23T06:00:00.000",
    "2025-10-03T06:00:00.000",
    "2025-10-03T05:59:59.000",
    "2024-02-29",
]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2026",
    "2026-3-1",
    "2026-02-30T00:00:00.000",
    "2026-03-01T24:00:00",
    "2026-03-01T10:00:60",
    "2026-03-01T10:00",
    "2026-03-01T10:00:00Z",
    "03/04/2026",
]
CODE_STRINGS = ["7", "007", "+7", " 12 ", "12.0", "43", "43.", "-2"]
MALFORMED_NUMBERS = [None, "", "n/a", "NaN", "Infinity", "24,5", "1d", "0x1F", "12.5"]


def _weighted_choice(chance: random.Random, common: list, rare: list) -> object:
    return chance.choice(common if chance.random() < 0.8 else rare)


def _generate_incidents(chance: random.Random) -> list[dict]:
    def generate_timestamp() -> datetime:
        base_time = datetime(2026, 3, 1, 6) - timedelta(
            days=chance.choice([0, 1, 7, 30, 37, 60, 150])
        )
        offset = timedelta(
            microseconds=chance.choice([0, 0, 1, -1, 61_000_000, -3_600_000_000])
        )
        return _weighted_choice(chance, [base_time + offset], DST_TRANSITIONS)

    def generate_coordinate(cells: list[int]) -> float | None:
        common = [1000.0 * cell + offset for cell in cells for offset in (0, 999.5)]
        return _weighted_choice(
            chance, common, [None, 0.0, 0.0, float("nan"), float("inf")]
        )

    return [
        {
            "id": str(index) if index else "1 ",
            "case_number": chance.choice([None, "", "C1", f"C{index // 2}"]),
            "date": generate_timestamp(),
            "primary_type": chance.choice(TYPES),
            "description": _weighted_choice(
                chance, [None, "", ' a "b"\n'], ["é" * 40_000]
            ),
            "block": chance.choice([None, "", "MAIN ST", "MAIN ST", "MAIN ST "]),
            "location_description": chance.choice([None, "", "STREET"]),
            "community_area": chance.choice([*AREAS, 43, 43, 43, 999]),
            "district": chance.choice([None, 1, 2]),
            "beat": chance.choice([None, *range(20)]),
            "x_coordinate": generate_coordinate([-1, 0, 2, 255, 256]),
            "y_coordinate": generate_coordinate([-257, -256, 0, 1]),
            "latitude": chance.choice([None, 0.0, 24.5, float("nan")]),
            "longitude": chance.choice([None, 0.0, -54.5, float("-inf")]),
            "arrest": chance.choice(FLAGS),
            "domestic": chance.choice(FLAGS),
            "updated_on": chance.choice([None, generate_timestamp()]),
        }
        for index in range(400)
    ]


def _generate_counts(chance: random.Random) -> list[dict]:
    rows = []
    for area, num_days in zip(AREAS, [1, 6, 7, 30, 31, 90, 61, 45], strict=True):
        for day_offset in chance.sample(range(num_days + num_days // 3), num_days):
            count = (
                4
                if area == 100 and day_offset > 3
                else _weighted_choice(chance, [1, 2, 3], [0, 1, 5, 5, 40])
            )
            day = date(2026, 3, 1) - timedelta(
                days=day_offset * 20 if num_days < 10 else day_offset
            )
            rows.append({"date": day, "community_area": area, "crime_count": count})
    return rows


def _generate_record(chance: random.Random) -> dict:
    incident_id = _weighted_choice(
        chance, list(map(str, range(370, 430))), [None, None, "", "1 ", " 1"]
    )
    return make_record(
        incident_id,
        date=_weighted_choice(chance, TIMESTAMP_STRINGS, MALFORMED_TIMESTAMPS),
        updated_on=_weighted_choice(
            chance, TIMESTAMP_STRINGS[:4], MALFORMED_TIMESTAMPS
        ),
        primary_type=_weighted_choice(chance, TYPES, [None, ""]),
        community_area=_weighted_choice(chance, CODE_STRINGS, MALFORMED_NUMBERS),
        ward=_weighted_choice(chance, CODE_STRINGS, MALFORMED_NUMBERS),
        latitude=_weighted_choice(
            chance, ["24.5", "-.5", "7.", " 1 "], MALFORMED_NUMBERS
        ),
        arrest=chance.choice(FLAGS),
        domestic=chance.choice(FLAGS),
    )


def _generate_bronze(chance: random.Random) -> list[dict]:
    rows = [
        _generate_record(chance)
        | {"run_date": date(2026, 3, chance.choice([1, 2, 3, 6, 8, 9]))}
        for _ in range(500)
    ]
    # Add a batch that is empty after cleaning, and an incident that reverts to an earlier state.
    rows.append(
        make_record("lost", community_area=None) | {"run_date": date(2026, 3, 5)}
    )
    for day, arrest in ((1, None), (2, None), (3, False), (6, None)):
        rows.append(
            make_record("returns", arrest=arrest) | {"run_date": date(2026, 3, day)}
        )
    seq_numbers = chance.sample(range(-5, len(rows)), len(rows))
    return [row | {"seq": seq} for row, seq in zip(rows, seq_numbers, strict=True)]


def _generate_pages(chance: random.Random) -> list[dict]:
    def generate_records(count: int) -> list[dict]:
        return [_generate_record(chance) for _ in range(count)]

    valid_body = json.dumps(generate_records(3))
    wrong_type_record = make_record(
        "7", community_area=12, arrest="Y", domestic="true", tags=["a"], location=3
    )
    bodies_by_day = {
        1: [generate_records(40), json.dumps(generate_records(5), indent=2) + "\n"],
        2: [
            generate_records(150),
            generate_records(150),
            [
                None,
                3,
                "text",
                json.dumps(make_record("quoted")),
                [make_record("nested")],
                {},
                wrong_type_record,
            ],
            [
                make_record(
                    "8",
                    description='{"id": 1}',
                    location={"latitude": "1", "id": "inner"},
                )
            ],
            valid_body[:-1],
            valid_body[:-20],
            valid_body + " and more",
            valid_body + valid_body,
            "[{'id': 1}]",
            json.dumps(make_record("bare")),
            "<html>down</html>",
            "null",
            "",
            None,
        ],
        3: [[], " [ ] ", [None]],
        4: [
            [
                drop_keys(row, "beat", "arrest") | {"Beat": "1"}
                for row in generate_records(5)
            ]
        ],
        5: [
            [
                drop_keys(make_record("a"), "beat"),
                drop_keys(make_record("b", beat=None), "district"),
            ]
        ],
    }
    responses = [
        {"body": body, "fetched_at": datetime(2026, 3, day, chance.choice([0, 6, 23]))}
        for day, bodies in bodies_by_day.items()
        for body in bodies
    ]
    responses += [
        {"body": valid_body, "http_status": status} for status in (None, 500, 200)
    ]
    chance.shuffle(responses)
    return [
        make_page(10**10 - index, **response)
        for index, response in enumerate(responses)
    ]


def _generate_attempts(chance: random.Random) -> list[dict]:
    def generate_end_time() -> datetime:
        start = datetime(
            2026, 3, chance.choice([1, 2, 5, 7, 8, 9, 12]), chance.choice([2, 23])
        )
        return start + timedelta(
            minutes=10 * chance.randrange(8), microseconds=chance.randrange(2)
        )

    rows = [
        make_attempt(
            generate_end_time(),
            _weighted_choice(chance, ["failed"], ["success", "success", "FAILED"]),
            process=chance.choice(
                ["transform", "transform", "load_raw_crimes", "Transform"]
            ),
            rows_fetched=chance.randrange(2),
            error_message=chance.choice([None, "", "timed out", "Refused\nagain"]),
        )
        for _ in range(400)
    ]
    return rows + rows[:40]


def _generate_requests(chance: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": datetime(2026, 3, 1, request_id % 24),
            "community_area": chance.choice([None, 43, 43, 0, 100, 998, 999]),
            "days_ahead": chance.choice([None, 7, 7, 1, 40, 0, -3]),
        }
        for request_id in range(60)
    ]


_TABLES = {
    "raw_crimes": (_generate_incidents, schemas.INCIDENTS),
    "daily_crimes_by_area": (_generate_counts, schemas.DAILY_COUNTS),
    "bronze_incidents": (_generate_bronze, schemas.BRONZE_BATCHES),
    "feed_pages": (_generate_pages, schemas.FEED_PAGES),
    "etl_logs": (_generate_attempts, schemas.STAGE_ATTEMPTS),
    "forecast_requests": (_generate_requests, schemas.FORECAST_REQUESTS),
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all six input tables to ``output_dir``."""
    for name, (generate_rows, schema) in _TABLES.items():
        write_parquet(
            output_dir / f"{name}.parquet", generate_rows(random.Random(seed)), schema
        )


def write_empty_tables(output_dir: Path) -> None:
    """Write all six input tables to ``output_dir`` with no rows."""
    for name, (_, schema) in _TABLES.items():
        write_parquet(output_dir / f"{name}.parquet", [], schema)
