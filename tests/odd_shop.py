"""A small shop dataset made up mostly of edge cases. All data, including the malformed files, is synthetic.

Values are sampled from short lists and timestamps at coarse intervals, so ties and boundary values are common.
The date range includes the hour skipped by daylight saving time in the test time zone.
"""

import json
import random
from datetime import datetime, timedelta, timezone

START = datetime(2026, 2, 22, 2, 30)
LONG_MAX = 2**63 - 1

USERS = [
    "user_000042",
    "user_000042",
    "user_0000421",
    "u1",
    "u1|x",
    "",
    "ü",
    "😀",
    "￮",
    *map(str, range(6)),
]
PRODUCTS = [
    "prod_00123",
    "prod_00123",
    "PROD_00123",
    "p|1",
    "p_2",
    "",
    "é",
    "gone",
    "p3",
    "p4",
    "p5",
    "p6",
]
CATEGORIES = [f"c{i}" for i in range(8)]
PAGE_TYPES = [
    "home",
    "product_detail",
    "product_detail",
    "cart",
    "Cart",
    "checkout",
    "confirmation",
    "a_b_c",
    "",
]
STATES = ["QA", "qa", " QA ", "", 'Q"B,\nC', "QC"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2026-02-30T10:00:00",
    "2026-03-01",
    "2026-03-01 10:00:00",
    " 2026-03-01T10:00:00",
]
AMOUNTS = [
    0.0,
    0.1,
    0.2,
    19.99,
    2.675,
    -5.05,
    1200.0,
    3333.33,
    9000.01,
    float("nan"),
    float("inf"),
    None,
]
QUANTITIES = [1, 1, 2, 3, 7, 0, -1, None]


class EdgeCaseGenerator(random.Random):
    """Generate random rows for each table."""

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def some(self, values):
        return self.maybe(self.choice(values))

    def several(self, factory, max_count):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_count))]
        )

    def with_copies(self, rows):
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def moment(self):
        return START + timedelta(
            days=self.randrange(24), hours=self.choice([0, 0, 8, 21.5])
        )

    def time_text(self, timestamp):
        if self.random() < 0.1:
            return self.choice(INVALID_TIMESTAMPS)
        offset_hours, tz_suffix = self.choice(
            [(0, ""), (0, ""), (0, "Z"), (2, "+02:00"), (-5.5, "-05:30")]
        )
        return (timestamp + timedelta(hours=offset_hours)).isoformat() + tz_suffix

    def category(self, category_id):
        def make_subcategory():
            return {
                "subcategory_id": self.some(["s1", "s2", ""]),
                "name": self.some(["Near", "Far"]),
                "profit_margin": self.some([0.1, 0.25, 0.333]),
            }

        name = {"c0": "Tools", "c1": "Tools", "c2": None}.get(
            category_id, f"Range {category_id}"
        )
        return {
            "category_id": category_id,
            "name": name,
            "subcategories": self.several(make_subcategory, 4),
        }

    def product(self, product_id, category_id):
        def make_price_entry():
            return {
                "price": self.choice(AMOUNTS),
                "date": self.time_text(START + timedelta(weeks=self.randrange(4))),
            }

        return {
            "product_id": product_id,
            "name": self.some(["", " padded ", 'two\n"lines"', "x" * 25, "😀" * 26]),
            "category_id": category_id,
            "subcategory_id": self.some(["s1", "s2", ""]),
            "base_price": self.choice(AMOUNTS),
            "current_stock": self.some([0, -3, 5, 12, 20, 500]),
            "is_active": self.some([True, True, True, False]),
            "price_history": self.several(make_price_entry, 7),
            "creation_date": self.time_text(self.moment()),
        }

    def user(self, user_id):
        return {
            "user_id": user_id,
            "geo_data": self.maybe(
                {"city": "Ville", "state": self.some(STATES), "country": "XI"}
            ),
            "registration_date": self.time_text(self.moment()),
            "last_active": self.time_text(self.moment()),
        }

    def session(self, session_id, user_id, start):
        def make_page_view():
            offset = timedelta(
                minutes=self.choice([0, 1, 2, 40]),
                microseconds=self.choice([0, 0, 400, 900, 1000]),
            )
            return {
                "timestamp": self.time_text(start + offset),
                "page_type": self.some(PAGE_TYPES),
                "product_id": self.choice([None, self.choice(PRODUCTS)]),
                "category_id": self.choice([None, "", "c1", "c2"]),
                "view_duration": self.some([0, 5, 30, 200, -1]),
            }

        cart = {
            product: self.maybe(
                {"quantity": self.choice(QUANTITIES), "price": self.choice(AMOUNTS)}
            )
            for product in self.sample(PRODUCTS, self.randint(0, 3))
        }
        return {
            "session_id": session_id,
            "user_id": user_id,
            "start_time": self.time_text(start),
            "end_time": self.time_text(
                start + timedelta(minutes=self.choice([0, 0, -1, 45]))
            ),
            "duration_seconds": self.some([0, 60, -4]),
            "geo_data": self.maybe(
                {
                    "city": "Île",
                    "state": self.some(STATES),
                    "country": None,
                    "ip_address": "ip",
                }
            ),
            "device_profile": self.maybe(
                {
                    "type": self.some(["mobile", "unknown", ""]),
                    "os": "os",
                    "browser": None,
                }
            ),
            "viewed_products": self.several(lambda: self.choice(PRODUCTS), 14),
            "page_views": self.several(make_page_view, 7),
            "cart_contents": self.maybe(cart),
            "conversion_status": self.some(
                ["browsed", "abandoned", "abandoned", "converted", "Converted"]
            ),
            "referrer": self.some(["direct", "email", "Email", "", "social "]),
        }

    def order(self, number, session_id, user_id, start):
        def make_order_line():
            return {
                "product_id": self.some(PRODUCTS),
                "quantity": self.choice(QUANTITIES),
                "unit_price": self.choice(AMOUNTS),
                "subtotal": self.choice(AMOUNTS),
            }

        delay = timedelta(
            hours=self.choice([0, 0, 1, 24, 168]),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )
        return {
            "transaction_id": self.maybe(f"t{number}"),
            "session_id": self.choice(
                [session_id, session_id, session_id, "lost", None]
            ),
            "user_id": self.maybe(user_id),
            "timestamp": self.time_text(start + delay),
            "items": self.several(make_order_line, 5),
            **{
                name: self.choice(AMOUNTS) for name in ("subtotal", "discount", "total")
            },
            "payment_method": self.some(["card"]),
            "status": self.some(
                ["completed"] * 6 + ["Completed", "completed ", "shipped"]
            ),
        }

    def cells(self, session_id, user_id):
        reverse_timestamp = LONG_MAX - self.randrange(40)
        row_key = self.choice(
            [f"{user_id}|{reverse_timestamp}"] * 8 + [f"{user_id}|pending", user_id]
        )
        view_value = json.dumps(
            {
                "duration": self.some([3, -1]),
                "product_id": self.some(PRODUCTS),
                "category_id": "c",
            }
        )
        cart_value = json.dumps({"quantity": self.choice(QUANTITIES), "price": 1.5})
        malformed_qualifiers = [
            "pv_",
            "pv_1_x",
            "pv_x_home_y",
            "pv_5__1",
            f"pv_{LONG_MAX + 1}_home_2",
            "pv_-7_a_1.5",
            "PV_1_a_1",
        ]
        view_qualifiers = [
            f"pv_{reverse_timestamp - self.randrange(3)}_{self.choice(PAGE_TYPES)}_{n:03d}"
            for n in (0, 9, 1000)
        ]
        candidate_cells = [
            ("session", "session_id", session_id),
            ("session", "start_time", self.time_text(self.moment()) or ""),
            (
                "session",
                "duration_seconds",
                self.choice(["60", "-4", "1.5", "None", "", "99999999999"]),
            ),
            ("session", "conversion_status", self.choice(["browsed", ""])),
            ("session", "referrer", "email"),
            ("geo", "state", self.choice(STATES)),
            ("geo", "cart_p3", "misplaced"),
            ("device", "type", self.choice(["mobile", ""])),
            ("device", "os", "os"),
            *[
                ("activity", qualifier, self.damaged(view_value))
                for qualifier in [*view_qualifiers, self.choice(malformed_qualifiers)]
            ],
            ("activity", f"cart_{self.choice(PRODUCTS)}", self.damaged(cart_value)),
        ]
        return [
            (row_key, *cell)
            for cell in self.sample(
                candidate_cells, self.randint(1, len(candidate_cells))
            )
        ]

    def damaged(self, text):
        return self.choice(
            [text, text, text, text[: self.randrange(len(text))], text + " x"]
        )

    def session_files(self, sessions):
        def make_record():
            fields = self.session(*self.choice(sessions[:40]))
            fields.update(
                self.choice(
                    [
                        {},
                        {},
                        {"duration_seconds": "long"},
                        {"user_id": None},
                        {"extra": {"a": [1]}},
                    ]
                )
            )
            for page_view in filter(None, fields["page_views"] or []):
                page_view.update(self.choice([{}, {"view_duration": "n/a"}]))
            sampled_fields = {
                name: value for name, value in fields.items() if self.random() < 0.95
            }
            return json.loads(
                json.dumps(sampled_fields), parse_constant=lambda _: None
            )  # JSON has no NaN or infinity.

        valid_json = json.dumps([make_record(), make_record()])
        contents = [
            json.dumps([make_record() for _ in range(8)], indent=self.choice([None, 2]))
            for _ in range(12)
        ]
        contents += [
            "[]",
            None,
            "",
            "sorry",
            valid_json[:-1],
            valid_json[:-40],
            valid_json + " x",
            valid_json + valid_json,
            "[1]",
            "[null]",
        ]
        contents += [
            json.dumps(make_record()),
            '["{}"]',
            "[{'session_id': 's'}]",
            "[{}]",
        ]
        names = [f"sessions_{i}.json" for i in range(len(contents))]
        unmatched_names = ["sessions_3.json.tmp", "Sessions_99.json", "users.json"]
        return [
            {"file_name": name, "content": content}
            for name, content in zip(
                names + unmatched_names, contents + [valid_json] * 3
            )
        ]

    def event(self, event_id):
        offset = timedelta(
            minutes=self.randrange(36) * 15, microseconds=self.choice([0, 0, 0, 1])
        )
        event_time = START.replace(tzinfo=timezone.utc) + timedelta(days=14) + offset
        return {
            "event_id": event_id,
            "session_id": self.choice(["a"] * 9 + ["b", "c", f"d{event_id % 7}"]),
            "user_id": self.choice(USERS[:7]),
            "event_time": self.maybe(event_time),
            "received_at": event_time
            + timedelta(seconds=self.choice([1, 1, 1, -600, 3600, 3600.000001, 90000])),
            "event_type": self.some(
                ["page_view"] * 4
                + ["cart_update"] * 4
                + ["payment", "session_end", "PAGE_VIEW"]
            ),
            "page_type": self.some(PAGE_TYPES),
            "product_id": self.some(PRODUCTS),
            "category_id": self.some(CATEGORIES),
            "quantity": self.choice([*QUANTITIES, -3, -7]),
            "price": self.choice(AMOUNTS),
            "discount_rate": self.some([0.0, 0.05, 0.15, 0.5]),
        }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all raw tables, keyed by table name."""
    generator = EdgeCaseGenerator(seed)
    session_keys = sorted(
        {(f"s{generator.randrange(120)}", generator.choice(USERS)) for _ in range(260)}
    )
    sessions = [(*key, generator.moment()) for key in session_keys]
    product_ids = sorted(set(PRODUCTS) - {"gone"})
    cells = [
        cell
        for session in generator.choices(sessions, k=150)
        for cell in generator.cells(*session[:2])
    ]
    write_ids = generator.sample(range(len(cells)), len(cells))
    cell_columns = ["write_id", "row_key", "family", "qualifier", "cell_value"]
    return {
        "shop_categories": [
            generator.category(category_id) for category_id in CATEGORIES
        ],
        "shop_products": [
            generator.product(*ids)
            for ids in zip(product_ids, [None, "unlisted", *CATEGORIES])
        ],
        "shop_users": [
            generator.user(user_id) for user_id in sorted({*USERS, "idle"} - {"5"})
        ],
        "shop_sessions": generator.with_copies(
            [generator.session(*session) for session in sessions]
        ),
        "shop_transactions": generator.with_copies(
            [{}] + [generator.order(n, *generator.choice(sessions)) for n in range(320)]
        ),
        "region_names": [
            {"state": "QA", "region_name": "Île de Quai"},
            {"state": "QZ", "region_name": "Unused"},
        ],
        "session_files": generator.session_files(sessions),
        "session_cells": [
            dict(zip(cell_columns, (write_id, *cell)))
            for write_id, cell in zip(write_ids, cells)
        ],
        "page_events": generator.with_copies(
            [generator.event(event_id) for event_id in range(420)]
        ),
    }
