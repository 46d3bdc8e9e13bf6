"""Generate a small retail dataset of edge cases.

It covers nulls in every column, ties, negative and 64-bit ids, NaN and -0.0, invalid dates,
Unicode whitespace, and skewed keys that account for a third of their table. All people,
addresses and malformed CSV lines are synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, timedelta

WHITESPACE_PADDING = [
    "",
    "",
    "",
    "",
    " ",
    "\t",
    "\xa0 ",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
GIVEN_NAMES = ["Ana", "Anna", "Anne", "Élo", "Elo", "Яра", "Jo-An"]
SURNAMES = ["O'Brel-Vek", "Dor", "Dorr", "McÖst", "Contesta", "Ли", "V😀k", "Vek"]
CITIES = ["Aford", "Aford", "Årven's Ferry", "Port-on-Sea", "unknown", ""]
CATEGORIES = ["Boots", "Boots", " Boots", "boots", "Gadgets & Sound", "Küche", ""]
PRICES = [0.0, 0.01, 9.99, 19.99, 19.99, 24.05, 33.35, 47.5, 110.0, 61.13]
SPECIAL_FLOATS = [float("nan"), float("inf"), float("-inf"), -0.0]
INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "0000-00-00 00:00:00",
    "2023-02-29 10:00:00",
    "2024-06-18 24:00:00",
    "2024-06-18T10:00:00",
    " 2024-06-18 10:00:00",
    "2024-06-18 10:00:00\n",
    "2024-6-18 10:00:00",
    "2024-06-18",
]
BOUNDARY_TIMESTAMPS = [
    "2022-12-31 23:59:59",
    "2023-01-01 00:00:00",
    "2024-01-01 00:00:00",
    "2024-03-10 02:30:00",
    "2024-04-01 00:00:00",
    "2024-09-30 23:59:59",
    "2024-10-01 00:00:00",
    "2024-12-30 23:59:59",
    "2024-12-31 00:00:00",
    "2024-12-31 12:00:00",
]
LEGACY_FORMATS = [
    "%Y-%m-%d",
    "%d-%b-%Y",
    "%B %d, %Y",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%Y/%m/%d",
    "",
]
HEADERS = {
    "legacy": ' Customer Name,"EMAIL_ADDR",Signup_Dt\t,Home City , Marketing Segment',
    "catalog": "SKU ,item_name,dept, list_price_usd,supplier_cost,in_stock_units\xa0",
}


class _RandomDataGenerator(random.Random):
    def gappy(self, *values: object) -> tuple:
        return tuple(None if self.random() < 0.05 else value for value in values)

    def messy(self, text: str) -> str:
        cased = self.choice([text, text, text.upper(), text.lower()])
        return self.choice(WHITESPACE_PADDING) + cased + self.choice(WHITESPACE_PADDING)

    def ids(self, count: int) -> list[int]:
        return [
            self.choice([n, n, -n, 2**62 + n])
            for n in self.sample(range(count * 3), count)
        ]

    def key_of(self, ids: Sequence[int]) -> int:
        """Return a skewed foreign key: the first id a third of the time, occasionally an orphan."""
        keys = [ids[0], self.choice(ids), 9_000_000 + self.randrange(3)]
        return self.choices(keys, [7, 13, 1])[0]

    def number(self, values: Sequence[float]) -> float:
        return self.choice(SPECIAL_FLOATS if self.random() < 0.04 else values)

    def time(self) -> str:
        day = date(2022, 6, 1) + timedelta(days=9 * self.randrange(105))
        typical_ts = (
            f"{day} {self.choice(['00:00:00', '09:15:00', '09:45:30', '23:59:59'])}"
        )
        return self.choices(
            [
                typical_ts,
                self.choice(BOUNDARY_TIMESTAMPS),
                self.choice(INVALID_TIMESTAMPS),
            ],
            [15, 4, 1],
        )[0]

    def email(self) -> str:
        return self.choice(
            ["", "hub@mail.example", *[f"p{self.randrange(90)}@x.example"] * 5]
        )

    def person(self) -> tuple[str, str, date, str]:
        return (
            self.messy(f"{self.choice(GIVEN_NAMES)} {self.choice(SURNAMES)}"),
            self.messy(self.email()),
            self.choice(
                [
                    date(2021, 3, 4),
                    date(2021, 4, 3),
                    date(2023, 5, 31),
                    date(2024, 2, 29),
                ]
            ),
            self.messy(self.choice(CITIES)),
        )

    def legacy_row(self) -> tuple:
        name, email, day, city = self.person()
        formatted_date = self.messy(day.strftime(self.choice(LEGACY_FORMATS)))
        segment = self.messy(self.choice(["Gold", "Émail", ""]))
        return self.gappy(name, email, formatted_date, city, segment)

    def catalog_row(self, product_ids: Sequence[int]) -> tuple:
        text_fields = self.messy("Crème Kettle"), self.messy(self.choice(CATEGORIES))
        prices = self.number(PRICES), self.number(PRICES)
        return self.gappy(
            self.key_of(product_ids), *text_fields, *prices, self.randrange(-1, 12)
        )

    def csv_line(self, values: Sequence[object]) -> str:
        texts = ["" if value is None else str(value) for value in values]
        fields = [
            f'"{text}"' if "," in text or self.random() < 0.2 else text
            for text in texts
        ]
        line = ",".join(fields)
        malformed_lines = [
            "",
            " ",
            line + ",",
            '"' + line,
            line[: len(line) // 2],
            "$" + line,
        ]
        return self.choice(malformed_lines) if self.random() < 0.15 else line


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all nine source tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    customer_ids = rng.ids(70)
    product_ids = rng.ids(45)
    order_ids = rng.ids(320)

    customers = []
    for customer_id in customer_ids:
        name, email, day, city = rng.person()
        signup_date = rng.choice([str(day)] * 9 + ["2023-02-30", "2023-2-3"])
        country = rng.choice(["Orv", "Orv", "orv", "Zé"])
        gender = rng.choice(["F", "M", "Other", ""])
        age = rng.choice([24, 25, 40, 41, 60, 61])
        attributes = rng.gappy(
            name, email, signup_date, city, country, age, rng.messy(gender)
        )
        customers.append((customer_id, *attributes))

    products = []
    for product_id in product_ids:
        name = rng.messy(
            rng.choice(["Crème Kettle", "😀" * 21, "Exactly twenty chars"])
        )
        price = rng.number([*PRICES, 99_999.99])
        cost = rng.number([0.0, 2.5, 10.0, 14.35])
        attributes = rng.gappy(
            name, rng.choice(CATEGORIES), rng.messy("Sub"), price, cost
        )
        products.append((product_id, *attributes))

    statuses = ["completed"] * 9 + [
        "returned",
        "returned",
        "pending",
        "Completed",
        "returned ",
    ]
    orders = []
    for order_id in order_ids[1:]:
        status_and_payment = rng.choice(statuses), rng.choice(
            ["card", "Card", "wallet"]
        )
        orders.append(
            (
                order_id,
                *rng.gappy(
                    rng.key_of(customer_ids[:55]), rng.time(), *status_and_payment
                ),
            )
        )
    orders.append(
        (order_ids[0], customer_ids[1], "2024-05-05 05:05:05", "completed", "card")
    )

    line_items = [
        rng.gappy(
            rng.key_of(order_ids),
            rng.key_of(product_ids[:40]),
            rng.choice([1, 1, 1, 1, 2, 3, 0, -1, -2]),
            rng.number([*PRICES, 99_999.99]),
            rng.number([0.0, 0.0, 0.05, 0.15, 0.5]),
        )
        for _ in range(800)
    ]
    line_items += (
        rng.sample(line_items, 60)
        + [(order_ids[0], product_ids[0], 1, 9.99, 0.5)] * 400
    )
    rng.shuffle(line_items)

    reviews = []
    for review_id in rng.ids(500):
        foreign_keys = rng.key_of(product_ids[:12]), rng.key_of(customer_ids)
        text = rng.choice(
            ["", " \n", "Great 👍", "GREAT 👍", 'Not "good",\nat all', "?!"]
        )
        rating = rng.randrange(-1, 8)
        day = rng.time()[:10]
        reviews.append((review_id, *rng.gappy(*foreign_keys, rating, day, text)))

    sessions = []
    for session_id in rng.ids(600):
        device = rng.choice(["mobile", "Mobile", "desktop", "country", "tv.set"])
        metrics = rng.number([0.01, 2.5, 600.0]), rng.randrange(5)
        attributes = rng.gappy(rng.key_of(customer_ids), rng.time(), device, *metrics)
        sessions.append((session_id, *attributes))

    inbox = []
    for file_index in range(14):
        feed = ["legacy", "catalog"][file_index % 2]
        header = {0: None, 1: "Wrong," + HEADERS[feed]}.get(
            file_index // 2, HEADERS[feed]
        )
        rows = [
            rng.legacy_row() if feed == "legacy" else rng.catalog_row(product_ids)
            for _ in range(rng.choice([3, 12, 60]))
        ]
        delivery_date = date(2024, 10, rng.randrange(1, 4))
        for line_no, text in enumerate([header, *map(rng.csv_line, rows)], start=1):
            if text is not None:
                inbox.append(
                    (
                        2**60 + len(inbox),
                        feed,
                        f"{file_index}.csv",
                        delivery_date,
                        line_no,
                        text,
                    )
                )

    return {
        "shop_customers": customers,
        "products": products,
        "shop_orders": orders,
        "order_items": [
            (key, *item) for key, item in zip(rng.ids(len(line_items)), line_items)
        ],
        "reviews": reviews,
        "web_sessions": sessions,
        "legacy_customers": [(row_id, *rng.legacy_row()) for row_id in rng.ids(160)],
        "supplier_catalog": [rng.catalog_row(product_ids) for _ in range(70)],
        "inbox_lines": inbox,
    }
