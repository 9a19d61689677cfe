"""Two small site datasets for tests. All rows, including the corrupt CSV records, are synthetic."""

import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from grandstand.sources.schemas import (
    CATEGORIES,
    CONTENT,
    CONTENT_UPDATES,
    EVENT_FEED,
    EVENTS,
    LANDING_RECORDS,
    SESSIONS,
    TAGS,
    USER_CHANGES,
    USERS,
    Table,
)
from tests.support import parse_utc

# Small enough to compute expected results by hand. Passes every data quality check.
TINY_TABLES = {
    USERS: [
        (1, parse_utc("2025-07-01 05:00"), "CA", "organic", "Hockey"),
        (2, parse_utc("2025-08-15 00:00:00.120"), "US", "social", "Basketball"),
    ],
    CONTENT: [
        (10, "Final recap", parse_utc("2025-12-20"), "video", 1, "/content/10"),
        (
            11,
            'Opening "night",\nlive',
            parse_utc("2025-12-21"),
            "game_event",
            2,
            "/content/11",
        ),
        (12, "Trade day", parse_utc("2025-12-22"), "live-blog", 2, "/content/12"),
    ],
    SESSIONS: [
        ("s1", 1, parse_utc("2025-12-28 23:50"), "iOS", "CA", "ON", "Toronto"),
        ("s2", 2, parse_utc("2025-12-31 10:00"), "Web", "US", "", "New York"),
    ],
    EVENTS: [
        (1, 1, "s1", 10, parse_utc("2025-12-28 23:55"), "watch", 30, 0, 40, 0, 0, 0),
        (2, 1, "s1", 10, parse_utc("2025-12-29 00:05"), "watch", 20, 0, 96, 1, 1, 0),
        (3, 1, "s1", 11, parse_utc("2025-12-29 00:10"), "scroll", 10, 3, 0, 0, 0, 0),
        (4, 2, "s2", 10, parse_utc("2025-12-31 10:01"), "complete", 0, 0, 50, 1, 0, 1),
        (5, 2, "s2", 12, parse_utc("2025-12-31 10:02"), "scroll", 5, 2, 0, 0, 0, 0),
    ],
    CATEGORIES: [
        (1, "Basketball", "sport", None, None),
        (4, "Harbour League", "league", 1, None),
        (5, "Gulls", "team", 4, None),
        (6, "Otters", "team", 4, ""),
    ],
    TAGS: [
        (10, 5, "primary", "editorial", Decimal("0.900"), Decimal("0.600")),
        (10, 6, "mentioned", "nlp", Decimal("0.700"), Decimal("0.200")),
        (11, 4, "primary", "editorial", Decimal("0.950"), Decimal("1.000")),
    ],
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    " padded ",
    "a,b",
    '"',
    '""',
    '"quoted" start',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "carriage\rreturn",
    "\n",
    "#comment",
    "\x01",
    "größer 決勝 🏆",
    "long, " * 2000,
]


def to_csv_line(row: tuple) -> str:
    def format_field(value) -> str:
        if isinstance(value, datetime):
            return value.isoformat()
        if isinstance(value, str) and (not value or set(value) & set(',"\r\n')):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(map(format_field, row))


def _to_csv_lines(table: Table, rows: list) -> list[str]:
    """Return a header and one CSV record per row. String rows are passed through unchanged."""
    return [
        ",".join(table.columns),
        *(row if type(row) is str else to_csv_line(row) for row in rows),
    ]


def write_csv_files(directory: Path, tables: Mapping[Table, list]) -> str:
    directory.mkdir()
    for table, rows in tables.items():
        (directory / f"{table.name}.csv").write_bytes(
            "\n".join([*_to_csv_lines(table, rows), ""]).encode()
        )
    return str(directory)


def make_landing_records(*deliveries: Mapping[Table, list]) -> list[tuple]:
    """Build landing records, numbering the deliveries from 1."""
    records = [
        (delivery_no, table.name, f"{delivery_no}/{table.name}.csv", record_no, line)
        for delivery_no, tables in enumerate(deliveries, start=1)
        for table, rows in tables.items()
        for record_no, line in enumerate(_to_csv_lines(table, rows), start=1)
    ]
    return [(record_id, *record) for record_id, record in enumerate(records, start=1)]


def extend_tiny_tables(table: Table, *rows: tuple | str) -> dict[Table, list]:
    return TINY_TABLES | {table: [*TINY_TABLES[table], *rows]}


def generate_edge_case_tables(seed: int = 11) -> dict[Table, list[tuple]]:
    """Generate ties and boundary cases using few IDs and coarse timestamps around New Year."""
    rng = random.Random(seed)

    def pick(*options):
        return rng.choice(options)

    def random_ts(day_offset: int = 0) -> datetime:
        return parse_utc("2024-12-21 23:00") + timedelta(
            days=day_offset + pick(0, 1, 2, 8, 9, 10, 24, 25, 40),
            minutes=15 * rng.randrange(10),
            microseconds=pick(0, 0, 0, 1, -1, 120_000),
        )

    def random_profile() -> tuple:
        return (
            pick("CA", "CA", ""),
            pick("email", "email", "Email", ""),
            pick("Polo", "polo ", ""),
        )

    def random_content() -> tuple:
        content_type = pick(
            "video", "video", "VIDEO", "top5clips_4k", "édito_spécial-x", " ", ""
        )
        return (
            pick(*EDGE_CASE_TEXTS),
            random_ts(),
            content_type,
            pick(1, 1, 2, -3),
            pick("/a", ""),
        )

    def random_event(event_id: int, day_offset: int = 0) -> tuple:
        session_no = rng.randrange(14)
        return (
            event_id,
            pick(*[session_no % 8 - 1] * 5, 99),
            pick(*[f"s{session_no}"] * 8, "", "S1", "s1 "),
            pick(0, session_no, session_no, session_no + 1, session_no + 14),
            random_ts(day_offset),
            pick(
                "open", "scroll", "watch", "complete", "open", "complete", "Watch", ""
            ),
            pick(0, 5, 5, 60, -7),
            pick(0, 2, -1),
            pick(0, 94, 95, 100, 140, -1),
            *(pick(0, 0, 0, 0, 0, 0, 1, 2, -1) for _ in range(3)),
        )

    def with_nulls(row: tuple) -> tuple:
        return tuple(None if rng.random() < 0.03 else value for value in row)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 8)

    locations = [("CA", "a|b", "c"), ("CA", "a", "b|c"), ("CA", "", "c")]
    locations += [("", "a", "c"), ("US", "", "")]
    # Two valid trees, a missing parent, a self-loop, and a three-node cycle with a child node.
    parents = {
        1: None,
        2: 1,
        3: 2,
        4: 3,
        5: 4,
        6: None,
        7: 6,
        8: 6,
        9: 77,
        10: 9,
        11: 11,
    }
    parents |= {12: 13, 13: 14, 14: 12, 15: 12, 16: None, 17: 11}
    levels = dict.fromkeys([1, 6, 7, 14], "sport") | dict.fromkeys(
        [2, 3, 9, 12, 13], "league"
    )
    scores = [None, *map(Decimal, ["0", "0.3", "0.999", "1", "87.5", "-0.25"])]
    batches = (-1, 2, 5)
    return {
        USERS: [
            (user_id, random_ts(pick(-30, -30, -9, -25_000)), *random_profile())
            for user_id in range(-1, 9)
        ],
        CONTENT: [(content_id, *random_content()) for content_id in range(-2, 24)],
        SESSIONS: [
            (
                session_id,
                i % 9 - 1,
                random_ts(-3),
                pick("iOS", "ios", "Web", ""),
                *locations[i % 5],
            )
            for i, session_id in enumerate([*(f"s{n}" for n in range(12)), "", "idle"])
        ],
        EVENTS: [
            *(events := [random_event(event_id) for event_id in range(400)]),
            *((1000 + i, *events[i % 5][1:]) for i in range(12)),
        ],
        CATEGORIES: [
            (
                n,
                pick("Polo", ""),
                levels.get(n, pick(*["team"] * 5, "")),
                parent,
                pick(None, ""),
            )
            for n, parent in parents.items()
        ],
        TAGS: with_duplicates(
            [
                (
                    rng.randrange(18),
                    rng.randrange(19),
                    pick("primary", "tagged", ""),
                    pick("editorial", "editorial", "Editorial", "nlp", ""),
                    pick(*scores),
                    pick(*scores),
                )
                for _ in range(70)
            ]
        ),
        EVENT_FEED: with_duplicates(
            [
                (
                    message_id,
                    batch_no,
                    random_ts(),
                    *with_nulls(random_event(rng.randrange(390, 500), batch_no + 1)),
                )
                for message_id, batch_no in enumerate(rng.choices(batches, k=220))
            ]
        ),
        USER_CHANGES: with_duplicates(
            [
                (
                    change_id,
                    pick(*batches),
                    *with_nulls((pick(0, 0, 1, 2, 99), random_ts(), *random_profile())),
                )
                for change_id in range(120)
            ]
        ),
        CONTENT_UPDATES: with_duplicates(
            [
                (
                    update_id,
                    pick(*batches),
                    *with_nulls(
                        (rng.randrange(20, 28), random_ts(), *random_content())
                    ),
                )
                for update_id in range(80)
            ]
        ),
        LANDING_RECORDS: make_landing_records(
            {table: rows for table, rows in TINY_TABLES.items() if table is not TAGS},
            TINY_TABLES,
            extend_tiny_tables(
                EVENTS,
                TINY_TABLES[EVENTS][0],
                '6,1,"cut off',
                "7,x,,10,never,watch,1,0,0,0,0,0",
            ),
            TINY_TABLES | {EVENTS: [*TINY_TABLES[EVENTS][1:4], *events[10:20]]},
            {Table("weather", {"sky": None}): ["blue"]},
        ),
    }
