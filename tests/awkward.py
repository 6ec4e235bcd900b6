"""Generate a small edge-case dataset: ties, orphan records, zero totals, duplicates and hot keys.

All data is synthetic, including the deliberately malformed values.
"""

import csv
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tests.support import FEED_COLUMNS, make_arrow_table, csv_text, line
from tillstar.schema import (
    CELLS,
    DEFAULT_REGIONS,
    MISSING_TOKENS,
    TABLES,
    ALLOWED_VALUES,
)

CUSTOMER_IDS = [f"C-{n}" for n in range(23)] + [
    "c-1",
    "C-1 ",
    "Ç-1",
    " C-1",
    "Ｃ-9",
    "😀-9",
]
PRODUCT_IDS = [f"P-{n}" for n in range(14)] + ["p-1", "P-1 "]
ORDER_IDS = [f"O-{n}" for n in range(90)] + ["o-1", "O-2 ", "Ö-3"]
NAMES = [
    'Pad, 8" ruled',
    "O'Neil \\ Sons",
    "Two\nrows",
    "Two\r\nrows",
    " Café ",
    "😀" * 100,
    '""',
]
STATES = ["Ulmadell", "ULMADELL", "Ülmadell ", " Ulmadell", "Upper Nevaemere", "All"]
SUB_CATEGORIES = ["Seating", "seating", "Add-ons"]
AMOUNTS = ["0", "10", "10", "10", "-10", "2.01", "0.005", "-0.005", "0.0001"]
DATES = [
    *(date(2022, 2, 28), date(2022, 12, 31), date(2023, 1, 1), date(2023, 1, 28)),
    *(date(2023, 1, 29), date(2023, 7, 11), date(2023, 7, 12), date(2024, 2, 29)),
    *(date(2024, 6, 30), date(2024, 7, 1)),
]
DIRTY_VALUES = {
    "row_id": [" 7 ", "-7", "7.0", "4294967295", "4294967296", "9" * 19, "7\n", "٧"],
    "order_date": [
        "31/02/2024",
        " 1/1/2024 ",
        "2024-01-01",
        "1/1/1677",
        "31/12/2261",
        "1/1/24",
    ],
    "ship_date": ["pending", "29/2/2023", "0/1/2024"],
    "postal_code": [
        "5401.0",
        "0",
        "0000412",
        "123456",
        "12345678901",
        "5401.00",
        "05401-1234",
    ],
    "sales": [
        "$1",
        "1e3",
        "1.",
        ".5",
        " 1.00005 ",
        "-1.00005",
        "99999999.99995",
        "99999999.99994",
    ],
    "segment": ["consumer", "Retail"],
    "region_name": ["North", "East "],
    "customer_id": ["C-123456789"],
    "city": [" ", "x" * 4000],
}


def write_edge_case_data(folder, seed=0):
    rng = random.Random(seed)
    for table, rows in _generate_star_rows(rng).items():
        pq.write_table(
            make_arrow_table(TABLES[table], rows), folder / f"star_{table}.parquet"
        )

    rows = [_generate_flat_row(rng, 3 * i) for i in range(200)]
    rows += rng.choices(rows, k=20) + [line(1)] * 110
    rng.shuffle(rows)
    pq.write_table(
        make_arrow_table(FEED_COLUMNS, rows), folder / "order_extract.parquet"
    )

    files = [
        (7 * i - 7, f"../export {i}*.csv", text)
        for i, text in enumerate(_generate_csv_exports(rng))
    ]
    schema = {"file_id": "bigint", "file_name": "string", "content": "string"}
    pq.write_table(
        make_arrow_table(schema, files[::-1]), folder / "extract_files.parquet"
    )
    pq.write_table(_generate_contacts(rng), folder / "campaign_contacts.parquet")


def _generate_contacts(rng):
    """Generate campaign contacts dated just inside and outside the windows around order dates."""
    choice = rng.choice
    schema = {"contact_id": "bigint", "campaign": "string", "customer_id": "string"}
    schema |= {
        "contact_date": "date",
        "control_group": "boolean",
        "cost": "decimal(12,4)",
    }
    rows = [
        (
            -i,
            choice(["Spring", "spring", "Autumn"]) if i else "One of a kind",
            _choose_skewed_key(rng, CUSTOMER_IDS),
            choice([*DATES[-4:], date(2024, 7, 10)])
            - timedelta(choice([0, 1, 179, 180, 181])),
            rng.random() < 0.4,
            choice([None, Decimal("0.3333"), Decimal(2)]),
        )
        for i in range(150)
    ]
    return make_arrow_table(schema, rows)


def _choose_skewed_key(rng, keys):
    return keys[1] if rng.random() < 1 / 3 else rng.choice(keys)


def _generate_star_rows(rng):
    choice = rng.choice

    def make_order(key, order_date):
        shipping = (
            order_date + timedelta(choice([-1, 0, 2, 2, 9])),
            choice(ALLOWED_VALUES["ship_mode"]),
        )
        address = (
            "Testland",
            choice(["Millbrook", "All"]),
            choice(STATES),
            choice(["05401", None]),
        )
        return (
            key,
            _choose_skewed_key(rng, CUSTOMER_IDS),
            order_date,
            *shipping,
            *address,
            choice([1, 2, 2, 4, 4, 9]),
        )

    order_items = [
        (
            key,
            _choose_skewed_key(rng, ORDER_IDS),
            _choose_skewed_key(rng, PRODUCT_IDS),
            Decimal(choice(AMOUNTS)),
        )
        for key in [*range(260), 2**40]
    ]
    return {
        "regions": DEFAULT_REGIONS.items(),
        "customers": [
            (key, choice(NAMES), choice(ALLOWED_VALUES["segment"]))
            for key in CUSTOMER_IDS[1:]
        ],
        "products": [
            (
                key,
                choice(NAMES),
                choice(ALLOWED_VALUES["category"]),
                choice(SUB_CATEGORIES),
            )
            for key in [*PRODUCT_IDS[1:], "P-unsold"]
        ],
        "orders": [make_order(key, choice(DATES)) for key in ORDER_IDS[1:]]
        + [make_order("O-empty", date(2024, 7, 10))],
        "order_items": order_items,
    }


def _generate_flat_row(rng, line_number, corruption_prob=0.3):
    choice = rng.choice
    row = line(
        line_number,
        received_at=datetime(2024, 7, 8, tzinfo=UTC)
        + timedelta(microseconds=choice([-1, 0, 9e10])),
        row_id=str(rng.randrange(200, 330)),
        order_id=choice([*ORDER_IDS[:30], "O-new", "o-new"]),
        order_date=f"{choice(DATES):%d/%m/%Y}",
        customer_id=choice(CUSTOMER_IDS),
        customer_name=choice(NAMES),
        state=choice(STATES),
        region_name=choice(["East", "West"]),
        product_id=choice(PRODUCT_IDS),
        product_name=(
            choice(NAMES) if rng.random() < 0.1 else f"Name {rng.randrange(4000)}"
        ),
        sales=choice(AMOUNTS),
    )
    while rng.random() < corruption_prob:
        column = choice([*DIRTY_VALUES, *DIRTY_VALUES, *CELLS])
        row[column] = choice(
            [*DIRTY_VALUES.get(column, []), None, choice(MISSING_TOKENS)]
        )
    return row


def _generate_csv_exports(rng):
    def generate_rows(count):
        return [_generate_flat_row(rng, 0) for _ in range(count)]

    shuffled_columns = rng.sample([*CELLS, "Note"], k=len(CELLS) + 1)
    clean_csv = csv_text(
        [line(900), line(901, order_id="O-clean", product_name=NAMES[3])]
    )
    return [
        csv_text(generate_rows(50)),
        "﻿"
        + csv_text(
            generate_rows(40),
            shuffled_columns,
            quoting=csv.QUOTE_ALL,
            lineterminator="\n",
        ),
        "\r\n\n"
        + csv_text(
            generate_rows(20), [column for column in CELLS if column != "postal_code"]
        ).rstrip(),
        csv_text(generate_rows(3), CELLS[1:]),
        clean_csv + "\n\n902,O-short\n" + "," * 18 + '\n""\n  \n',
        clean_csv,
        clean_csv,
        csv_text([line(910), line(911, customer_id="ç-1 ")]),
        csv_text([]),
        "",
    ]
