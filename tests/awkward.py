"""Small test tables with a high density of edge cases. All names and files are synthetic.

Values are drawn from short lists so that ties, duplicates, overlaps and boundary values are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

IDS = [
    "1",
    "1",
    "1",
    "1",
    " 1",
    "2",
    "2",
    "10",
    "010",
    "3",
    "4",
    "77",
    "",
    None,
    "é",
    "😀",
    "～",
]
NAMES = [
    *["Pool"] * 4,
    "Ann Lee",
    "Ann Lee  ",
    "ann lea",
    "Anne Le",
    "Lee, Ann",
    'Bo "B" Ek',
    "Zoe\u0308 Ek",
    "Zoë Ek",
    "\tTab",
    "#1",
    "Al",
    "Long " + "na" * 200,
    "",
    None,
]
# DST transitions in the sites' time zones, a year boundary, a leap day and extreme dates.
DATES = [
    *(date(2023, 12, 24) + timedelta(days) for days in range(14)),
    date(2023, 9, 30),
    date(2023, 10, 1),
    date(2023, 10, 28),
    date(2023, 10, 29),
    date(2024, 2, 29),
    date(2024, 3, 9),
    date(2024, 3, 10),
    date(2024, 3, 30),
    date(2024, 3, 31),
    date(2024, 4, 6),
    date(2024, 4, 7),
    date(1969, 12, 31),
    date(1900, 1, 1),
    date(2999, 12, 31),
]
TIMES = (
    "0:00 1:45 02:00 2:15 2:30 3:00 3:30 4:00 5:50 6:00 6:01 6:10 "
    "9:00 9:00 9:00 13:07 17:00 17:00 17:59 18:00 18:15 19:00 20:00 22:00 23:59"
).split()
BAD_DATES = [
    "31.2.2024",
    "2024-01-05",
    "5.1.24",
    "1.1.1899",
    "1.1.3000",
    "５.1.2024",
    "5.1.2024\t",
]
BAD_TIMES = ["24:00", "24:01", "9.30", "9:5", "9:60", "-1:00", "009:00", "\u00a09:00"]
BLANKS = ["", "  ", None]
SITE_IDS = [1, 1, 1, 2, 3, 4, 99, None]
TICK = timedelta(microseconds=1)
START = datetime(2024, 1, 1)

SITES = [
    (1, "North", "Coast", "Europe/Helsinki", "a", True),
    (2, "West", "Coast", "America/New_York", "b", True),
    (3, "Isle", None, "Australia/Lord_Howe", "unknown", False),
    (4, "Nowhere", "Inland", None, None, True),
]
POLICIES = [
    (
        policy_id,
        scheme,
        valid_from,
        *map(Decimal, rates.split()),
        *limits,
        *map(Decimal, multipliers.split()),
    )
    for policy_id, scheme, valid_from, rates, limits, multipliers in [
        (1, "a", date(2020, 1, 1), "3.75 1.15", (6, 18, 32, 8, 8), "1.25 1.50 2.00"),
        (2, "a", date(2023, 12, 28), "9.99 0.01", (1, 23, 0, 0, 3), "1.33 0.00 2.67"),
        (3, "a", date(2023, 12, 28), "4.07 1.65", (7, 20, 40, 8, 0), "1.20 1.45 1.80"),
        (4, "b", date(2024, 1, 2), "0.01 0.00", (9, 10, 31, 4, 8), "1.01 1.50 2.00"),
    ]
]
EMPLOYEES = [
    ("1", "Pool", 1, "2", date(2023, 12, 26), date(2024, 3, 9)),
    ("2", " Ann Lee ", 2, "10", None, None),
    ("10", "ANN LEE", 3, "1", None, date(2024, 1, 1)),
    ("3", "Zoe Ek", 99, "3", date(2024, 1, 1), None),
    ("4", None, None, "nobody", None, None),
    ("é", "", 4, "4", None, None),
    ("5", "Long " + "na" * 199, 1, None, None, None),
    *(
        (f"c{n}", f"Ann Le{n}", 1, f"c{n - 1}" if n else "1", None, None)
        for n in range(12)
    ),
]


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    timesheet = [_random_entry(rng, index) for index in range(900)]
    entry_ids = [row[0] for row in timesheet[:60]] + [5, 6, 7]
    return {
        "timesheet": timesheet + _january_entries(random.Random(seed)),
        "timesheet_files": _files(rng),
        "timesheet_changes": _with_duplicates(
            rng, [_random_change(rng, n, entry_ids) for n in range(150)]
        ),
        "planned_shifts": _with_duplicates(
            rng, [_random_plan(rng, n) for n in range(400)]
        ),
        "clock_punches": _with_duplicates(
            rng, [_random_punch(rng, n - 300) for n in range(700)]
        ),
        "shift_reviews": _with_duplicates(
            rng, [_random_review(rng, n, entry_ids) for n in range(120)]
        ),
        "employees": EMPLOYEES,
        "sites": SITES,
        "pay_policies": POLICIES,
    }


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _fields(rng: random.Random, day: date, error_rate: float = 0.04) -> tuple:
    def add_noise(valid_value: str, invalid_values: list[str]) -> str | None:
        if rng.random() < error_rate:
            return rng.choice(invalid_values + BLANKS)
        return rng.choice([valid_value, valid_value, f" {valid_value}  "])

    person = (
        ("Pool", "1") if rng.random() < 0.35 else (rng.choice(NAMES), rng.choice(IDS))
    )
    date_text = rng.choice([f"{day.day}.{day.month}.{day.year}", f"{day:%d.%m.%Y}"])
    return (
        *person,
        add_noise(date_text, BAD_DATES),
        *(add_noise(rng.choice(TIMES), BAD_TIMES) for _ in "se"),
    )


def _random_entry(rng: random.Random, index: int) -> tuple:
    day = START.date() if rng.random() < 0.3 else rng.choice(DATES)
    base_time = (
        datetime.combine(day, datetime.min.time()) if 2000 < day.year < 2100 else START
    )
    delay = timedelta(
        days=rng.choice([-2, 0, 1, 5, 7, 8, 36]), hours=rng.choice([0, 9, 17])
    )
    fields = _fields(rng, day)
    if index % 300 == 0:
        fields = ("Two\r\nlines\n", *fields[1:])
    if index % 300 == 1:
        fields = (*fields[:4], "17:00\n")
    entry_id = (index - 100) * 10 ** rng.choice([6, 9, 12]) + 11 + index
    return (
        entry_id,
        *fields,
        rng.choice(SITE_IDS),
        None,
        base_time + delay + rng.randint(-1, 1) * TICK,
    )


def _january_entries(rng: random.Random) -> list[tuple]:
    """Generate January shifts dated with the correct or previous year, so a date both loses and gains shifts."""
    rows = []
    for index in rng.sample(range(50), 50):
        fields = _fields(rng, date(rng.choice([2023, 2024]), 1, rng.choice([1, 1, 5])))
        received_at = (
            datetime(rng.choice([2024, 2024, 2025]), 1, 5) - rng.randrange(2) * TICK
        )
        rows.append((1000 + index, *fields, rng.choice(SITE_IDS), None, received_at))
    return rows


def _random_change(rng: random.Random, change_id: int, entry_ids: list[int]) -> tuple:
    operation = rng.choice(
        ["upsert", "upsert", "upsert", "delete", "delete", "Upsert", None]
    )
    timestamps = (START + timedelta(days=rng.randrange(days)) for days in (3, 9))
    fields = _fields(rng, rng.choice(DATES))
    return (
        change_id,
        rng.choice(entry_ids),
        operation,
        *fields,
        rng.choice(SITE_IDS),
        *timestamps,
    )


def _random_timestamp(rng: random.Random) -> datetime:
    hours = 9 if rng.random() < 0.2 else rng.randrange(-48, 120)
    offset = rng.choice([0, 0, 0, 1, -1, 1_500_000, -1_500_000, 1_800_000_000])
    return START + timedelta(hours=hours) + offset * TICK


def _random_plan(rng: random.Random, plan_id: int) -> tuple:
    start = _random_timestamp(rng)
    end = (
        start
        + timedelta(hours=rng.choice([-1, 0, 2, 4, 8, 8, 24]))
        + rng.choice([0, 0, 1]) * TICK
    )
    timestamps = (
        None if rng.random() < 0.03 else timestamp for timestamp in (start, end)
    )
    return (
        plan_id,
        rng.choice(IDS),
        rng.choice(NAMES[:6] + BLANKS),
        *timestamps,
        rng.choice(SITE_IDS),
    )


def _random_punch(rng: random.Random, punch_id: int) -> tuple:
    event_time = _random_timestamp(rng)
    delay = timedelta(hours=rng.choice([0, 0, 0, 0, 1, 22, 24, 26, 48, -48]))
    direction = rng.choice(["in"] * 8 + ["out"] * 8 + ["IN", None])
    received_at = event_time + delay + rng.randint(-1, 1) * TICK
    return (
        punch_id,
        rng.choice(IDS),
        rng.choice(SITE_IDS[:-1]),
        direction,
        event_time,
        received_at,
    )


def _random_review(rng: random.Random, review_id: int, entry_ids: list[int]) -> tuple:
    reviewed_at = START + timedelta(days=rng.randrange(2))
    return (
        review_id,
        rng.choice(entry_ids),
        rng.choice([True, False, None]),
        reviewed_at,
    )


def _files(rng: random.Random) -> list[tuple]:
    header = "Person Name,Person ID,Date,Start,End"
    contents = [
        None,
        None,
        "",
        "",
        " \r\n\n",
        header,
        f"\ufeff\n  \r\n{header}\r\n \n",
        f"{header}\n{header}\n,,,,\nAl,1,5.1.2024,9:00\n\t\n",
        f"{header},Date\nAl,1,5.1.2024,9:00,17:00,6.1.2024\nAl,1,5.1.2024,9:00,18:00\r",
        f"{header}\n,,5.1.2024,9:00,17:00\n",
        f"{header}\t\nAl,1,5.1.2024,9:00,17:00\n",
        header.replace(",", ";") + "\nAl;1;5.1.2024;9:00;17:00\n",
        "Person Name,Date,End\nAl,5.1.2024,17:00\n",
        *(_random_csv_content(rng) for _ in range(24)),
    ]
    contents += contents[-3:]
    rng.shuffle(contents)
    return [
        (
            n,
            f"team{rng.randrange(14)}.csv",
            rng.choice(SITE_IDS),
            content,
            START + timedelta(n % 5),
        )
        for n, content in enumerate(contents)
    ]


def _random_csv_content(rng: random.Random) -> str:
    def format_line(values: tuple) -> str:
        cells = []
        for text in (values[index] or "" for index in column_order):
            if "," in text or '"' in text or rng.random() < 0.1:
                text = '" ' + text.replace('"', '""') + '"'
            cells.append(rng.choice(["", "", " "]) + text + rng.choice(["", "", "  "]))
        return ",".join(cells) + rng.choice(["", "", ",surplus"])

    column_order = rng.sample(range(6), 6)
    error_rate = rng.choice([0, 0, 0.1])
    lines = [
        format_line(
            ("Person Name", "PERSON ID", "date", "Start", "End", "Task, if any")
        )
    ]
    for _ in range(rng.randrange(1, 25)):
        lines += [
            format_line((*_fields(rng, rng.choice(DATES), error_rate), 'a, "b"'))
        ] * rng.choice([1, 1, 2])
        lines += [" "] * (rng.random() < 0.1)
    return rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines)
