"""A small test warehouse with a wide range of data quality issues. All names, numbers and texts are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from platemart.model import (
    CUISINE,
    FACT,
    FEED,
    LISTINGS,
    LOCATION,
    RESTAURANT,
    TYPE,
    Table,
)

VALUES = {
    "url": [
        "u/1",
        "U/1 ",
        "u/2",
        "u/3",
        "u/4",
        "u/5",
        "u/6",
        "u/7",
        "u/8",
        "u/9",
        "u/10",
        "u/11",
        "",
        None,
    ],
    "address": [
        "1 Oak St",
        " 1 OAK ST",
        "2 Elm St,\r\nUnit 4",
        "3 Fir St\\",
        "4 Ash St",
        "5 Bay St",
        "",
        " ",
        None,
    ],
    "name": [
        "Alder",
        "ALDER ",
        "Aldre",
        "Alder\t",
        'The "Birch"',
        "Café Ö",
        "CAFÉ Ö",
        "Cafe O",
        "😀 Fig",
        "",
        None,
    ],
    "online_order": ["Yes", "Yes", "YES", " Yes", "No", "no ", "Y", "", None],
    "book_table": ["Yes", "yes ", "No", "No", "N", None],
    "rate": [
        "4.1/5",
        "4.5 /5",
        "3.45/5",
        " 2.5",
        "4,1/5",
        "/5",
        "NaN/5",
        "NEW",
        "-",
        "7/5",
        "-0.5/5",
        "4e0/5",
        "",
        None,
    ],
    "votes": [
        "0",
        "12",
        " 775",
        "12.5",
        "1,024",
        "-3",
        "1e2",
        "12 votes",
        "\t4",
        "1_000",
        "n/a",
        "",
        None,
    ],
    "phone": [
        "555-0101 234",
        " 555-0101 234",
        "5550101234\r\n555-0202 345",
        "555 0202345\n0555 0303 456",
        "555 0404 567",
        "555-05",
        "Not Available",
        "NOT\nyet available",
        "N/A",
        "  ",
        "",
        None,
    ],
    "location": ["Dock", " dock", "Hill", "", None],
    "rest_type": ["Cafe", "Bar, Cafe", None],
    "dish_liked": [
        "Dosa, Idli",
        " Dosa, Idli ",
        "idli,DOSA,,dosa",
        "Tea",
        "Tea, Dosa, Naan",
        "Naan",
        " , ",
        "",
        None,
    ],
    "cuisines": [
        "North Indian",
        " north indian",
        "South Indian",
        "North Indian, South Indian",
        "south indian,North Indian,, North Indian",
        "Thai, Cafe",
        "Cafe, Thai,",
        ",",
        "",
        None,
    ],
    "approx_cost": [
        "450",
        "300",
        " 800 ",
        "1,200",
        "350.50",
        "+5.",
        "0",
        "-1",
        "₹400",
        "9" * 20,
        "",
        None,
    ],
    "reviews_list": [
        "[]",
        "[('Rated 4.0', 'Good,\n\"very\"'), (None, 'x'), ('Rated 2.5', 'a\\b')]",
        "[('Rated 10.0', '')]",
        None,
    ],
    "menu_item": ["[]", "['Dosa', 'Tea']", "\\N", None],
    "listed_in_type": [
        "Buffet",
        "buffet ",
        "Delivery",
        "Delivery",
        " DELIVERY",
        "Pubs",
        "PUBS",
        "",
        None,
    ],
    "listed_in_city": ["East", "east", "East ", "West", "Übertown", "", None],
}
STORED_TYPES = ["Buffet", "Delivery", "Delivery "]
TIMESTAMPS = [
    datetime(2023, 10, 31, 23, 59, 59),
    datetime(2024, 2, 29, 9, 59, 59, 999_999),
    datetime(2024, 2, 29, 10),
    datetime(2024, 3, 10, 2, 30, 0, 123_987),
    datetime(2024, 7, 1),
    None,
]


def make_messy_tables(seed: int = 7) -> dict[Table, list]:
    """Generate rows for every input table, with duplicate rows and keys, orphaned foreign keys and nulls wherever allowed."""
    rng = random.Random(seed)

    def make_listing() -> dict:
        return {column: rng.choice(values) for column, values in VALUES.items()}

    def make_feed_record(record_id: int) -> dict:
        seen_at = datetime(2024, 6, 1) + timedelta(
            minutes=20 * rng.randrange(6), days=rng.randrange(3)
        )
        arrived_at = seen_at + timedelta(hours=rng.choice([0, 24, 25, 240]))
        overrides = {
            "name": rng.choice(VALUES["name"][:2] + [None, "Elm"]),
            "url": rng.choice(VALUES["url"][:4]),
        }
        timestamps = {
            "seen_at": rng.choice([seen_at] * 9 + [None]),
            "arrived_at": arrived_at,
        }
        return {"record_id": record_id, **timestamps, **make_listing(), **overrides}

    def make_dimension_rows(dimension, ids) -> list[dict]:
        rows = [
            {dimension.id: id_, "created_at": rng.choice(TIMESTAMPS), **make_listing()}
            for id_ in ids
        ]
        return [{**row, "dishes_liked": row["dish_liked"]} for row in rows]

    def make_fact_row(fact_id: int) -> tuple:
        foreign_keys = [
            rng.choice([None, 9_999] + [row[d.id] for row in rows])
            for d, rows in dimensions.items()
        ]
        rating = rng.choice([None, 2.0, 4.0, 4.5, 5.0, 7.0])
        return (
            fact_id,
            *foreign_keys,
            rng.choice([None, -1, 300, 450]),
            rating,
            rng.choice([None, -3, 0, 12, 775]),
        )

    dimensions = {
        RESTAURANT: make_dimension_rows(RESTAURANT, [-4, *range(1, 70), 2**40]),
        LOCATION: [
            row
            for row in make_dimension_rows(LOCATION, range(1, 10))
            if row["phone"] is not None
        ],
        CUISINE: [
            row
            for row in make_dimension_rows(CUISINE, range(1, 40))
            if row["cuisines"] or row["dish_liked"]
        ],
        TYPE: [
            {TYPE.id: id_, "listed_in_type": text}
            for id_, text in enumerate(STORED_TYPES, 1)
        ],
    }
    listings = [make_listing() for _ in range(250)] + [{}]
    feed_records = [make_feed_record(record_id) for record_id in range(150)]
    facts = [make_fact_row(fact_id) for fact_id in range(1, 150)]
    return {
        LISTINGS: listings + listings[:30],
        FEED: feed_records + feed_records[::7],
        FACT: facts + [(fact_id + 2**33, *rest) for fact_id, *rest in facts[::5]],
        **{dimension.table: rows for dimension, rows in dimensions.items()},
    }
