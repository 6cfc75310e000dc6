"""Small random tables with many ties, boundary values, extreme values and invalid records.

All data is synthetic, including the deliberately malformed strings and JSON.
Values are drawn from small pools so that duplicate keys and timestamps are common.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from random import Random

from tallyhouse.schemas import CHANGE_FIELDS, ENTITIES

PROJECTS = ["shop_north", "shop_north", "shop_north", "Shop_north", "", "ü/=%"]
SOURCES = ["shop_north_one", "shop_north_two", "Shop_north", "", "ü/=%"]
USERS = [7, 7, 7, 8, -1, 2**63 - 1]
PAGE_IDS = [1, 2, 3, -4, 2**62 + 1]
NAMES = ["page_view", "add_to_cart", "checkout"] * 4
NAMES += [
    "",
    " ",
    "NA",
    "null",
    "007",
    "\\N",
    "\\\\N",
    "Page_View",
    'a,"b"',
    "x\r\ny",
    "👍" * 50,
]
CURRENCIES = ["USD", "USD", "EUR", "EU", "PLN", "usd", "XAU"]
AMOUNTS = ["10", "10", "0", "-3.3333", "0.0001", "99999999999999.9999"]
# The first timestamp is just before the European DST transition; the others precede query bounds.
ANCHOR_TIMES = [
    datetime(2025, 3, 30, 1, 30),
    datetime(2025, 3, 30, 23, 30),
    datetime(2025, 4, 1, 19, 10),
    datetime(2025, 3, 28, 23, 30),
    datetime(2025, 3, 23, 23, 30),
    datetime(1969, 12, 31, 23, 30),
]
INVALID_STRINGS = {
    "bigint": ["", "7.0", "7x", "\t7", "7\n", "٧", "9223372036854775808", "1e3", "- 7"],
    "boolean": ["", "maybe", "2", "on", "true\n"],
    "timestamp_ntz": [
        "NaT",
        "0000-01-01 00:00:00",
        "2025-02-30 10:00:00",
        "2025-03-30",
        "2025-3-30 10:00:00",
        "2025-03-30T10:00:00",
        "2025-03-30 24:00:00",
        "2025-03-30 10:00:60",
        "2025-03-30 10:00:00.",
        "2025-03-30 10:00:00.1234567",
        "2025-03-30 10:00:00Z",
        "2025-03-30 10:00:00\n",
    ],
    "string": ["x" * 51],
}
JSON_VALUES = [None, "7", 7, 7.0, 7.5, True, [], {}, "", 2**63, -1, "x" * 51, "NaN"]
JSON_VALUES += [[{}, 5], [None], [7], [[]], ["{}"], [{"main": "7"}, 5], "{}", "true"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    tables = {
        "user_sessions": [
            (*key, *gen.session()) for key in gen.keys(PROJECTS, 160, 30)
        ],
        "user_events": [
            (u, i, p, *gen.event()) for p, u, i in gen.keys(PROJECTS, 700, 300)
        ],
        "user_transactions": gen.transactions(),
        "exchange_rates": gen.rates(),
        "site_pages": [
            (page_id, gen.choice(NAMES), ANCHOR_TIMES[0]) for page_id in PAGE_IDS
        ],
        "source_sessions": [
            (*key, *gen.session()) for key in gen.keys(SOURCES, 120, 40)
        ],
        "source_events": [(*key, *gen.event()) for key in gen.keys(SOURCES, 400, 300)],
        "staged_changes": [gen.staged_line(change_id) for change_id in range(500)],
        "event_messages": gen.with_repeats(
            [gen.message(offset) for offset in range(400)]
        ),
        "weather_locations": [
            ("a", 1.5, -2.5, "Europe/Warsaw"),
            ("A", 0.0, 0.0, "Asia/Kathmandu"),
            ("", 0.0, 0.0, None),
            ("offset", 0.0, 0.0, "+02:00"),
            ("abbreviation", 0.0, 0.0, "PST"),
            ("silent", 0.0, 0.0, "Mars/Olympus"),
        ],
        "weather_responses": [gen.response(response_id) for response_id in range(500)],
        "weather_history": gen.with_repeats([gen.reading() for _ in range(500)]),
    }
    rows_to_update = gen.choices(tables["user_transactions"], k=150)
    updates = [(*row[:3], *gen.payment()) for row in rows_to_update]
    pages = [(gen.choice([*PAGE_IDS, 404]), gen.name(), gen.time()) for _ in range(12)]
    return tables | {
        "arriving_transactions": gen.arrivals(updates + gen.transactions()[:60]),
        "arriving_rates": gen.arrivals(gen.choices(gen.rates(), k=60)),
        "arriving_pages": gen.arrivals(pages),
    }


class _EdgeCaseGenerator(Random):
    def sometimes(self, probability, value, default):
        return value if self.random() < probability else default

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5)

    def keys(self, namespaces, n_samples, n_ids):
        pools = namespaces, USERS, range(n_ids)
        return list(
            dict.fromkeys(tuple(map(self.choice, pools)) for _ in range(n_samples))
        )

    def time(self):
        minutes = 10 * self.randrange(8)
        microseconds = self.choice([0, 0, 0, 1, -1])
        return self.choice(ANCHOR_TIMES) + timedelta(
            minutes=minutes, microseconds=microseconds
        )

    def time_text(self, time):
        edge_case = self.choice(
            [f" {time}", f"{time}.5", *INVALID_STRINGS["timestamp_ntz"]]
        )
        return self.sometimes(0.06, edge_case, str(time))

    def name(self):
        return self.sometimes(0.02, "x" * 51, self.choice(NAMES))

    def session(self):
        start = self.time()
        durations = self.choices([-10, 0, 10, 20, 30, 60, 60 * 50], k=2)
        last_activity, updated = [
            start + timedelta(minutes=duration) for duration in durations
        ]
        max_timestamp = datetime(9999, 12, 31, 23, 59, 59, 999999)
        end_times = [
            self.sometimes(0.02, max_timestamp, end) for end in (last_activity, updated)
        ]
        return self.random() < 0.5, self.name(), end_times[0], start, end_times[1]

    def event(self):
        return (
            self.name(),
            self.sometimes(0.02, 404, self.choice(PAGE_IDS)),
            self.time(),
        )

    def payment(self):
        success = self.choice([True, True, True, False, False, None])
        return (
            self.time(),
            Decimal(self.choice(AMOUNTS)),
            self.choice(CURRENCIES),
            success,
        )

    def transactions(self):
        rows = [(p, i, u, *self.payment()) for p, u, i in self.keys(PROJECTS, 300, 200)]
        return rows + [
            (project, id_ + 1000, *rest) for project, id_, *rest in rows[:20]
        ]

    def rates(self):
        days = sorted(
            {
                (anchor + timedelta(hours=h)).date()
                for anchor in ANCHOR_TIMES
                for h in (0, 1)
            }
        )
        currencies = ["USD", "EUR", "EU", "PLN", "CHF"]
        return [
            (source, target, Decimal(self.randrange(1, 10**9)) / 10**8, day)
            for source, target, day in product(currencies, currencies, days)
            if self.random() < 0.45
        ]

    def arrivals(self, rows):
        def maybe_corrupt(value):
            invalid = (
                [None, "x" * self.choice([11, 21, 51])]
                if isinstance(value, str)
                else [None]
            )
            return self.sometimes(0.02, self.choice(invalid), value)

        indexed_rows = [
            (i, self.time(), *map(maybe_corrupt, row)) for i, row in enumerate(rows)
        ]
        return self.with_repeats(indexed_rows)

    def spelled(self, value, data_type):
        if self.random() < 0.025:
            return self.choice([None, *INVALID_STRINGS[data_type]])
        if data_type == "string":
            return value
        if data_type == "boolean":
            return self.choice(
                ["True", "t", " YES", "1"] if value else ["False", "F", "n ", "0"]
            )
        padded = f"{value:+025d}" if data_type == "bigint" else f"  {value} "
        return self.sometimes(0.1, padded, str(value))

    def staged_line(self, change_id):
        entity = self.choice(list(ENTITIES))
        project = self.sometimes(0.01, "p" * 21, self.choice(PROJECTS))
        ids = self.choice(USERS), self.randrange(25, 35)
        version_gen = _EdgeCaseGenerator(ids[1] * 10 + self.randrange(3))
        row = (project, *ids, *version_gen.session())
        if entity == "events":
            row = (*ids, project, *self.event())
        columns = ENTITIES[entity]
        raw_values = {
            name: self.spelled(value, columns[name])
            for name, value in zip(columns, row)
        }
        minutes = self.choice([0, 10, 20, 35, 60, 90])
        batch_end = self.choice(ANCHOR_TIMES[:3]) + timedelta(minutes=minutes)
        entity = self.sometimes(0.02, "Sessions", entity)
        return (
            change_id,
            batch_end,
            entity,
            project,
            *map(raw_values.get, CHANGE_FIELDS),
        )

    def json_text(self, payload):
        for _ in range(self.choice([0, 0, 1])):
            nested = [
                value[0] if isinstance(value, list) else value
                for value in payload.values()
            ]
            target = self.choice(
                [payload, *[value for value in nested if isinstance(value, dict)]]
            )
            field = self.choice(list(target))
            target[field] = self.choice(JSON_VALUES)
            if self.random() < 0.2:
                target[field.upper()] = target.pop(field)
        text = json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        malformed = [
            None,
            "",
            "null",
            "42",
            text[:-1],
            f"[{text}]",
            f"{text} x",
            f"{text},{text}",
        ]
        malformed += [f"{text}]}}", text.replace('"', "'"), "<html></html>"]
        return self.sometimes(0.12, self.choice(malformed), text)

    def message(self, offset):
        name, page_id, time = self.event()
        key = self.choice(USERS), self.randrange(295, 310), self.choice(PROJECTS)
        payload = dict(
            zip(ENTITIES["events"], (*key, name, page_id, self.time_text(time)))
        )
        return offset, self.time(), self.json_text(payload)

    def response(self, response_id):
        default_dt = 1743296400 + 1800 * self.randrange(-4, 5)
        body = {
            "coord": {"lat": 1, "lon": -2.25},
            "weather": [{"main": "Rain", "description": "ąę"}, {"main": 5}, 6],
            "main": dict(
                temp=1.5,
                feels_like=-1,
                temp_min=0,
                temp_max=2e1,
                pressure=9,
                humidity=8,
            ),
            "wind": {"speed": self.random(), "deg": 10, "gust": 3},
            "clouds": {"all": 75},
            "sys": {"country": "XX"},
            "name": self.choice(NAMES),
            "dt": self.sometimes(
                0.05, self.choice([0, 253402214399, 253402214400]), default_dt
            ),
        }
        location = self.choice(["a", "A", "", "offset", "abbreviation", "unlisted"])
        status = self.choice([200, 204, 301, 404, 600, *[None, 429, 500, 599] * 6])
        return (
            response_id,
            location,
            self.choice(ANCHOR_TIMES),
            status,
            self.json_text(body),
        )

    def reading(self):
        start = self.choice([datetime(2025, 3, 19, 22), datetime(2025, 3, 29, 22)])
        hours = self.choice([0, 1, 2, 3, 4, 6, 31, 57])
        time = start + timedelta(hours=hours, seconds=self.choice([0, 0, 1, 3599]))
        raw_time = self.time_text(time)
        invalid = [None, None, float("nan"), float("inf"), float("-inf")]
        temp, feels_like, low, high, speed = [
            self.sometimes(
                0.15,
                self.choice(invalid),
                self.choice([-20.0, 0.0, 0.5, 3.25, 10.5, 40.0]),
            )
            for _ in range(5)
        ]
        deg = self.choice([None, -1, 0, 11, 12, 180, 348, 349, 360, 361])
        location = self.choice(["a", "a", "a", "A", ""])
        return (
            location,
            raw_time,
            temp,
            feels_like,
            low,
            high,
            self.choice([None, 990, 1013]),
            speed,
            deg,
        )
