"""Synthetic edge-case extracts for comparing queries with their reference SQL.

The data is as messy as the key constraints allow. It is skewed: one provider and its account hold
a third of the fact rows. It includes nulls wherever permitted, duplicates, negative durations,
timestamps in a daylight saving gap, and dates far outside the observation period.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

PROVIDERS = [f"P{n}" for n in range(36)] + ["", "p1", "P1 ", "a:b", "U3", "Ｐ9", "𝒫9"]
ACCOUNTS = [f"U{n}" for n in range(48)] + ["", "u1", "P3", "ü:1"]
WORKSPACES = [
    None,
    "AMB-a",
    "amb-b ",
    "Tel-",
    "NONE-x\ny",
    "",
    " AMB-c",
    "AMB",
    "INP-d",
    "x\nAMB-",
]
PROVIDER_TYPES = [
    "Physician",
    "fellow ",
    " FELLOW",
    "FELLOW\n",
    "NURSE PRACTITIONER",
    None,
]
DEPARTMENTS = [
    "1",
    "2",
    " 1\t",
    "+02",
    "-3",
    "1.0",
    "1e0",
    "",
    "x1",
    "9",
    "9" * 30,
    "١",
    None,
]
SPECIALTY_LINES = [[1], [1, 2], [1, 2, 3]] * 3 + [[2], [3]]
SLOT_LENGTHS = [
    30,
    30,
    40,
    60,
    240,
    480,
    480,
    0,
    None,
    -10,
    -90,
    1439,
    1440,
    1500,
    2880,
]
EDGE_DAYS = [
    date.fromisoformat(day)
    for day in (
        "1969-12-31 2023-01-01 2023-12-23 2023-12-24 2023-12-31 2024-02-29 2024-03-04 2024-03-05 "
        "2024-03-10 2024-05-31 2024-06-01 2024-06-30 2024-07-01 2024-07-13 2024-07-14 2024-11-03"
    ).split()
]


def generate_messy_rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def add_noise(value, *alternatives):
        return value if rng.random() < 0.93 else choice(alternatives or (None,))

    def sample_skewed_id(ids: list[str]) -> str | None:
        return (
            ids[0] if rng.random() < 1 / 3 else add_noise(choice(ids), None, "unknown")
        )

    def sample_date() -> date:
        return add_noise(date(2023, 12, 24) + timedelta(rng.randrange(203)), *EDGE_DAYS)

    def sample_timestamp() -> datetime | None:
        time_of_day = time(
            choice([0, 1, 2, 3, 8, 9, 9, 10, 14, 22, 23]), choice([0, 0, 0, 15, 30, 59])
        )
        return add_noise(
            datetime.combine(sample_date(), time_of_day)
            + timedelta(seconds=add_noise(0, 45, 1e-6))
        )

    def sample_load_date() -> date | None:
        return add_noise(
            choice(
                [sample_date(), date(2024, 4, 30), date(2024, 7, 1), date(2024, 7, 2)]
            )
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 4)
        return rng.sample(rows, len(rows))

    def sample_flags() -> list[str | None]:
        return [
            add_noise("N", "n", "N  ", " N", "N\t", "Y", "", None) for _ in range(4)
        ]

    def make_weekly_metric(summary_id: int, week: date) -> tuple:
        denominator = add_noise(rng.randrange(1, 9), 0, -2, None)
        mean_days = choice([1, 2, 3, 4, 5, 5, -1.5, rng.randrange(800) / 128])
        return (
            summary_id,
            week,
            add_noise(86400.0 * mean_days * (denominator or 1)),
            denominator,
        )

    def make_slot_version(row_id: int, version: int) -> tuple:
        start = datetime(
            2024, choice([5, 6, 6, 6, 7]), rng.randrange(1, 31), choice([8, 9, 23]), 30
        )
        values = (
            sample_skewed_id(PROVIDERS),
            add_noise(start),
            choice(SLOT_LENGTHS),
            add_noise(0, 1, None),
            *sample_flags(),
        )
        is_deleted = rng.random() < 0.2
        return row_id, version, is_deleted, *([None] * 8 if is_deleted else values)

    def make_metric_version(summary_id: int, week: date, version: int) -> tuple:
        seconds = choice([86400.0, 259200.0, 1e6, None])
        return summary_id, week, version, seconds, add_noise(1, 0, -2, None)

    def simulate_loads(rows: list[tuple], start_date: date, days: int) -> list[tuple]:
        return [
            (*row, start_date + timedelta(rng.randrange(days)))
            for row in add_duplicates(rows)
        ]

    saturdays = [date(2023, 12, 23) + timedelta(weeks=n) for n in range(33)]
    return {
        "providers": [
            (
                p,
                add_noise(f"NAME {p}"),
                choice(PROVIDER_TYPES),
                choice([account, sample_skewed_id(ACCOUNTS)]),
            )
            + (
                (1, 1)
                if p == PROVIDERS[0]
                else (add_noise(1, 2, None), add_noise(1, 2, None))
            )
            for p, account in zip(PROVIDERS, ACCOUNTS)
        ],
        "employees": [
            (
                u,
                provider if u == ACCOUNTS[0] else add_noise(provider, None, "unknown"),
                add_noise(u),
                add_noise(u * 2),
            )
            for u, provider in zip(ACCOUNTS, PROVIDERS * 2)
        ],
        "provider_specialties": [
            (p, line, add_noise(choice([1, 1, 1, 2, 3, 4]), None, 99))
            for p in PROVIDERS
            for line in ([1] if p == PROVIDERS[0] else choice(SPECIALTY_LINES))
        ],
        "specialties": [(1, "Family"), (2, "FAMILY"), (3, None), (4, "Family")],
        "departments": [(1, "North"), (2, None), (-3, "North")],
        "slots": add_duplicates(
            [
                (provider, start, choice(SLOT_LENGTHS), number, *sample_flags())
                for provider, start in [
                    (sample_skewed_id(PROVIDERS), sample_timestamp())
                    for _ in range(3000)
                ]
                for number in choice(
                    [[0], [0, 1], [0, 1, 2], [0, 0, -1, 3], [1], [None]]
                )
            ]
        ),
        "activity_log": add_duplicates(
            [
                (
                    sample_skewed_id(ACCOUNTS),
                    sample_timestamp(),
                    add_noise(rng.randrange(1, 9), None, 10**18 - 1),
                )
                + (add_noise(choice([100, 100, 1801, 3600, 7]), 0, -100, -4000, None),)
                + (choice(WORKSPACES), sample_load_date())
                for _ in range(9000)
            ]
        ),
        "encounters": add_duplicates(
            [
                (
                    n,
                    sample_skewed_id(PROVIDERS[:18] if n < 2000 else PROVIDERS),
                    add_noise(sample_date()),
                )
                + (add_noise(choice([101, 2561, 2562]), 50, None), sample_load_date())
                for n in range(4000)
            ]
        ),
        "ambient_sessions": add_duplicates(
            [(rng.randrange(-50, 2000), sample_load_date()) for _ in range(2500)]
        ),
        "metric_definitions": [(50020,)],
        "metric_summaries": [
            (
                n,
                add_noise(50019, 50020, None),
                add_noise("3^5", "3^5 ", " 3^5", "3", None),
            )
            + (choice(DEPARTMENTS), sample_skewed_id(ACCOUNTS))
            for n in range(80)
        ],
        "weekly_metrics": add_duplicates(
            [
                make_weekly_metric(n, week)
                for n in range(85)
                for week in sorted(
                    {
                        *rng.sample(saturdays, choice([2, 30])),
                        sample_date(),
                        sample_date(),
                    }
                )
            ]
        ),
        "slot_loads": simulate_loads(
            [
                make_slot_version(row_id, version)
                for row_id in range(900)
                for version in range(choice([1, 2, 5]))
            ],
            date(2024, 6, 25),
            days=18,
        ),
        "weekly_metric_loads": simulate_loads(
            [
                make_metric_version(n, w, v)
                for n in range(85)
                for w in saturdays[:3]
                for v in range(6)
            ],
            date(2024, 1, 25),
            days=40,
        ),
    }
