"""Small input tables full of odd rows. All content, the broken files too, is made up for the tests.

Values come from small sets, so that ties, exact boundaries and repeats are the rule. One visitor
holds a third of every table.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tundish.funnel import FUNNEL
from tundish.sources.inputs import INPUT_COLUMNS, JOURNEY_COLUMNS, input_path

PARTNER_IDS = [
    "north",
    "north",
    "south",
    "south",
    "NORTH",
    "007",
    "a/b=c %20",
    " ",
    "",
    None,
]
CHANNELS = [
    *["referral", "paid_social"] * 5,
    *[
        "direct",
        "won",
        "start",
        "?",
        ' mail, "weekly" ',
        "two\r\nlines",
        "é",
        "ｚ",
        "😀",
        "",
        None,
    ],
]
DEVICES = ["mobile", "mobile", "desktop", "desktop", "Mobile", "", None]
COUNTRIES = ["US", "US", "NA", "null", "\\", "#1", None]
TEST_NAMES = [
    "price",
    "price",
    "price",
    "button",
    "button",
    "été",
    "unlisted",
    "",
    None,
]
VARIANTS = [*["control", "treatment"] * 5, "third", "Control", None]
HIT_TYPES = [
    *["visit"] * 4,
    *["page_view", "signup", "trial"] * 2,
    "paid",
    "Signup",
    None,
]
INVALID_DATES = [
    "",
    "n/a",
    "2025",
    "2025-06",
    "2025-02-30",
    "0000-00-00",
    "1.2.2025",
    "2025-1-234",
]
DATE_FORMATS = [
    *["%Y-%m-%d"] * 6,
    "%Y/%m/%d",
    " %Y-%m-%d ",
    "%Y-%m-%dT23:59",
    "%Y-%m-%d noon",
]
URL_SUFFIXES = [
    *[
        "",
        "pricing",
        "a#x?utm_campaign=hidden",
        "a?utm_campaign=",
        "?utm_campaign=one#top",
    ],
    *[
        "b?x=1&utm_campaign=two&utm_campaign=one",
        "b?my_utm_campaign=no",
        "?utm_campaign=a=b%20?",
    ],
    *[
        "?utm_campaign&utm_campaign=late",
        "?next=/?utm_campaign=no",
        "?utm_campaigns=no",
    ],
]
# The first timestamp falls in the daylight saving gap in America/New_York.
BASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 8, 31, 23),
    datetime(2025, 12, 31, 23, 30),
]
TIME_OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 0, 1, 30, 60, 120)]
TIME_OFFSETS += [timedelta(days=days) for days in (7, 45, 90)]


class _DataGenerator(random.Random):
    def visitor(self) -> str | None:
        if self.random() < 1 / 3:
            return "shared"
        return self.choice([None, "", "😀", "ｚ", *(f"v{n}" for n in range(90))])

    def flag(self, probability: float) -> bool | None:
        return None if self.random() < 0.15 else self.random() < probability

    def moment(self) -> datetime:
        jitter = timedelta(microseconds=self.choice([-1, 0, 0, 0, 1]))
        return (
            self.choices(BASE_TIMESTAMPS, [1, 1, 4])[0]
            + self.choice(TIME_OFFSETS)
            + jitter
        )

    def day(self) -> date:
        start = self.choice(
            [date(2025, 5, 1), date(2025, 8, 20), *[date(2025, 11, 25)] * 3]
        )
        return start + timedelta(days=self.randrange(40))

    def date_text(self, day: date) -> str | None:
        if self.random() < 0.2:
            return self.choice([None, None, None, *INVALID_DATES])
        return self.choice(
            [*map(day.strftime, DATE_FORMATS), f"{day.year}-{day.month}-{day.day}"]
        )

    def journey(self, event_id: str) -> dict:
        row = {
            "event_id": event_id,
            "visitor_id": self.visitor(),
            "partner_id": self.choice(PARTNER_IDS),
            "channel": self.choice(CHANNELS),
            "country": self.choice(COUNTRIES),
            "device": self.choice(DEVICES),
            "visited": self.flag(0.9),
            "signed_up": self.flag(0.6),
            "started_trial": self.flag(0.3),
            "converted_paid": self.flag(0.25),
        }
        day = self.day()
        for column in ("landing_date", "signup_date", "trial_date", "paid_date"):
            row[column] = self.date_text(day)
            day += timedelta(days=self.choice([-2, 0, 1, 1, 7, 30]))
        return row

    def change(self, change_id: int) -> dict:
        event_id = "e1" if self.random() < 1 / 3 else f"e{self.randrange(360, 420)}"
        changed_at = self.moment()
        return {
            **self.journey(event_id),
            "change_id": change_id,
            "changed_at": changed_at,
            "received_at": changed_at + self.choice(TIME_OFFSETS),
            "is_deleted": self.random() < 0.2,
        }

    def hit(self, hit_id: int) -> dict:
        hit_at = self.moment()
        return {
            "hit_id": hit_id,
            "visitor_id": self.visitor(),
            "hit_at": None if self.random() < 0.03 else hit_at,
            "received_at": hit_at + self.choice([*TIME_OFFSETS, timedelta(hours=-5)]),
            "hit_type": self.choice(HIT_TYPES),
            "partner_id": self.choice(PARTNER_IDS),
            "channel": self.choice(CHANNELS),
            "device": self.choice(DEVICES),
            "page_url": self.choice(
                [None, "", *(f"https://x.example/{suffix}" for suffix in URL_SUFFIXES)]
            ),
        }

    def file_text(self) -> str:
        delimiter = self.choice(",;\t|")
        extra_columns = self.choice(
            [[], [], ["score"], ["channel", 'a "note"'], ["", "trial_to_paid"]]
        )
        header = [
            *self.sample(list(JOURNEY_COLUMNS), self.choice([1, 12, 14, 14, 14])),
            *extra_columns,
        ]
        scores = self.choice(
            [["1", "0"], ["-1.5", "+2"], ["1" * 19], ["1."], [" 1"], [""]]
        )
        flag_values = [
            "True",
            "f",
            "YES",
            "n",
            "1",
            "0",
            "",
            *self.choice([[], [], ["maybe"], [" y"]]),
        ]

        def format_line(values: list[str]) -> str:
            def format_field(value: str) -> str:
                skip_quoting = (
                    self.random() < 0.9 and delimiter not in value and '"' not in value
                )
                return value if skip_quoting else '"' + value.replace('"', '""') + '"'

            return delimiter.join(map(format_field, values))

        lines = [format_line(header)]
        for i in range(self.choice([0, 1, 3, 6])):
            row = self.journey(f"e{i}") | {"score": self.choice(scores)}
            row |= {column: self.choice(flag_values) for column in FUNNEL.flags}
            row['a "note"'] = self.choice(['"', ",;\t|", 'long, "quoted" ' * 2000])
            lines.append(
                format_line(
                    [(row.get(column) or "").replace("\r\n", " ") for column in header]
                )
            )
        lines += self.choice(
            [[], [], [""], ["", ""], [lines[0]], ["short"], [lines[-1] + '"']]
        )
        return self.choice(["", "\ufeff"]) + self.choice(["\n", "\r\n"]).join(lines)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = [*rows, *self.sample(rows, len(rows) // 10), *[rows[0]] * 20]
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _DataGenerator(seed)

    def to_rows(table: str, values) -> list[dict]:
        return [dict(zip(INPUT_COLUMNS[table], row)) for row in values]

    def random_linked_id() -> str:
        return gen.choice(["shared", "", "😀", "ｚ", *(f"v{n}" for n in range(150))])

    def random_nullable_id() -> str | None:
        return None if gen.random() < 0.1 else random_linked_id()

    referral_pairs = [
        *((gen.visitor(), random_nullable_id()) for _ in range(90)),
        "xy",
        "yx",
        "yz",
        "ww",
    ]
    known_partners = ["north", "south", "007", "a/b=c %20", "", "idle"]
    experiments = [
        ("price", 20, "billing"),
        ("button", 100, None),
        ("été", None, "growth"),
    ]
    file_contents = [
        None,
        "",
        "\ufeff",
        "\nno header",
        *(gen.file_text() for _ in range(60)),
    ]
    amounts_cents = [-500, 0, 100, 100, 900, 10**12]
    base_tables = {
        "funnel_events": [gen.journey(f"e{n}") for n in range(400)],
        "funnel_changes": [gen.change(n) for n in range(200)],
        "site_hits": [gen.hit(n) for n in range(1200)],
        "ab_tests": to_rows(
            "ab_tests",
            (
                (
                    gen.visitor(),
                    gen.choice(TEST_NAMES),
                    gen.choice(VARIANTS),
                    gen.flag(0.3),
                )
                for _ in range(500)
            ),
        )
        + to_rows(
            "ab_tests",
            [("v1", "one arm", "control", None), ("v1", "no arm", "third", True)],
        ),
        "payments": to_rows(
            "payments",
            (
                (n, gen.visitor(), gen.moment(), None, gen.choice(amounts_cents))
                for n in range(400)
            ),
        ),
        "channel_spend": to_rows(
            "channel_spend",
            (
                (
                    n,
                    gen.choice([None, *[gen.day()] * 9]),
                    gen.choice(PARTNER_IDS),
                    gen.choice(CHANNELS),
                    gen.choice(["one", "unused", "", None]),
                    gen.choice([None, *amounts_cents[:-1]]),
                )
                for n in range(200)
            ),
        ),
        "referrals": to_rows(
            "referrals",
            ((n, *pair, gen.moment()) for n, pair in enumerate(referral_pairs)),
        ),
        "identity_links": to_rows(
            "identity_links",
            (
                (random_linked_id(), random_nullable_id(), gen.moment())
                for _ in range(90)
            ),
        ),
    }
    return {
        **{table: gen.with_repeats(rows) for table, rows in base_tables.items()},
        "partner_uploads": to_rows(
            "partner_uploads",
            (
                (
                    n,
                    gen.choice(["north", "south"]),
                    "file.csv",
                    gen.choice(BASE_TIMESTAMPS),
                    text,
                )
                for n, text in enumerate([*file_contents, *file_contents[:25]])
            ),
        ),
        "partners": to_rows(
            "partners", ((name, name.upper(), None, 1250) for name in known_partners)
        ),
        "experiments": to_rows("experiments", experiments),
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet, leaving those missing from ``tables`` empty."""
    for table, columns in INPUT_COLUMNS.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(table, [])),
            input_path(str(data_dir), table),
        )
    return str(data_dir)
