"""Edge-case test data for a small raw zone.

All names, phone numbers, email addresses and corrupted strings are synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.catalog import LANDED_TABLES

NAN = float("nan")
EXTRACT_DATES = [
    date(2024, 9, 30),
    date(2024, 10, 31),
    date(2024, 11, 30),
    date(2024, 12, 31),
]

TEXTS = [
    None,
    "",
    " ",
    "\t",
    "\u00a0",
    "\u3000 ",
    "N/A",
    "UNKNOWN",
    "plain",
    "Plain",
    " padded ",
    "Zoë 🎵",
    "a\n'b\"",
]
NAMES = [
    None,
    "",
    "\u00a0",
    "Ana",
    "ANA",
    "Anna",
    "Añá",
    "Li",
    " Li",
    "de la Cruz",
    "𝒜na",
]
CONTACT_NAMES = [
    None,
    " ",
    "Solo",
    "Ana ",
    " Ana",
    "Ana  Li",
    "ana li",
    "Ana de la Cruz",
    "Ana\u00a0Li",
    "Añá Li",
    "L",
]
PHONES = [
    None,
    "N/A",
    "000-000-0000",
    "555-01",
    *(f"+999 555 01{n:02d}" for n in range(12)),
    "9995550100",
]
EMAILS = [
    None,
    " ",
    "@a.example",
    "a@",
    "a@b@c",
    "a b@c",
    "none",
    *(f"É{n}@X.example" for n in range(8)),
    " É1@x.example",
]
DATE_STRINGS = [
    *(
        None,
        "",
        "not known",
        "2021",
        "2021-1-5",
        "2021-02-29",
        "2021-13-01",
        "2020-02-29",
        " 2020-02-29 ",
    ),
    *(
        "2020-02-29T23:15:00",
        "2020-02-29 09:30:00.000",
        "2020-02-29 junk",
        "\t2020-02-29",
        "2020-02-29\n",
    ),
]
NUMERIC_STRINGS = [
    *(None, "", "x12", "-7", "-0", "+5", " 12\u00a0", "1e3", ".5", "5.", "-.5"),
    *("NaN", "inf", "1d", "١٢", "1_0"),
]
PRICES = [None, 0.0, -1.5, 0.99, 0.99, 0.99, 1.29, 1.29, 20.0, 1990.0]
TIMESTAMPS = [
    *(
        None,
        datetime(1970, 1, 1),
        datetime(1999, 12, 31, 23, 59, 59),
        datetime(2000, 1, 1),
        datetime(2031, 1, 1),
    ),
    *(
        datetime(2030, 12, 31, 23, 59, 59),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 6, 30, 23, 59, 59),
    ),
    *(
        datetime(2024, 7, 1),
        datetime(2024, 10, 31),
        datetime(2024, 11, 30, 12),
        datetime(2024, 12, 31, 23, 59, 59),
    ),
    *(datetime(2023, 2, 1, 8), datetime(2023, 11, 5, 1, 30, 0, 250_000)),
]
DELAYS = [
    timedelta(hours=hours)
    for hours in (0, 0, 1, 24, 25, 48, 49, 168, 169, -48, -49, 2000)
]


def write_tables(
    output_dir: Path,
    schema_dir: str,
    rows_by_table: Mapping[str, Sequence[Mapping[str, object]]],
) -> str:
    """Write a raw zone using the schemas in ``schema_dir``. Omitted tables are empty and omitted columns are null."""
    for table in (*LANDED_TABLES, "customer", "part", "orders", "lineitem"):
        schema = pq.read_schema(f"{schema_dir}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(list(rows_by_table.get(table, [])), schema),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows that respect table keys but mix nulls, blanks, NaN, duplicates, cycles and boundary dates."""
    rng = random.Random(seed)

    def make_rows(
        key: str, ids: Sequence[object], **choices: Sequence[object]
    ) -> list[dict]:
        return [
            {
                key: row_id,
                **{name: rng.choice(values) for name, values in choices.items()},
            }
            for row_id in ids
        ]

    def make_extracts(
        key: str,
        ids: Sequence[object],
        extract_dates: Sequence[date],
        **choices: Sequence[object],
    ) -> list[dict]:
        versions = list(
            zip(make_rows(key, ids, **choices), make_rows(key, ids, **choices))
        )
        return [
            {**rng.choice([first, first, second]), "extract_date": extract_date}
            for extract_date in extract_dates
            for first, second in versions
            if rng.random() < 0.8
        ]

    def make_foreign_keys(count: int) -> list[int | None]:
        return [None, -3, 12345, *range(1, count + 1)]

    def make_headers(
        key: str, date_column: str, **choices: Sequence[object]
    ) -> list[dict]:
        orders = make_rows(key, range(1, 61), **{date_column: TIMESTAMPS}, **choices)
        for order in orders:
            has_plausible_date = order[date_column] and order[date_column].year in (
                2023,
                2024,
            )
            order["landed_at"] = (
                order[date_column] if has_plausible_date else datetime(2024, 10, 1)
            ) + rng.choice(DELAYS)
        return orders

    def make_lines(
        key: str, order_key: str, orders: list[dict], **choices: Sequence[object]
    ) -> list[dict]:
        lines = make_rows(key, range(1, 701), **choices)
        for line in lines:
            order = orders[0] if rng.random() < 1 / 3 else rng.choice(orders[:55])
            line[order_key] = rng.choice([order[order_key]] * 30 + [None, 999])
            line["landed_at"] = order["landed_at"] + rng.choice(DELAYS)
        lines[-1]["unit_price"] = NAN
        return lines + rng.choices(lines, k=30) + [lines[0]] * 40

    contact_choices = {
        "city": TEXTS,
        "country": [None, "N/A", "Avia", "Avia", " AVIA"],
        "postal_code": [" ", "7", "7", "7 "],
        "phone": PHONES,
    }
    person_choices = {
        "first_name": NAMES,
        "last_name": NAMES,
        "address": [*TEXTS, "long road " * 4000],
        **contact_choices,
    }
    customer_codes = [
        "",
        " ",
        "AB",
        "ab",
        " AB",
        "UNKNOWN",
        *(f"K{n}" for n in range(20)),
    ]
    invoices = make_headers(
        "invoice_id",
        "invoice_date",
        customer_id=make_foreign_keys(12),
        total=[NAN, -0.0, *PRICES],
    )
    orders = make_headers(
        "order_id",
        "order_date",
        customer_id=[None, "nobody", *customer_codes[:12]],
        employee_id=make_foreign_keys(30),
    )
    employee_choices = {"title": TEXTS, **person_choices}
    food_employees = make_rows(
        "employee_id",
        range(1, 61),
        birth_date=DATE_STRINGS,
        hire_date=DATE_STRINGS,
        extension=NUMERIC_STRINGS,
        **employee_choices,
    )
    # A root, a self-reference, a missing manager and a three-node cycle, with long reporting chains below them.
    managers = {1: None, 2: 2, 3: 999, 4: 5, 5: 6, 6: 4, 7: 1, 25: 2, 28: 3, 33: 6}
    for employee in food_employees:
        employee["reports_to"] = managers.get(
            employee["employee_id"], employee["employee_id"] - 1
        )
    return {
        "music_customers": make_extracts(
            "customer_id",
            range(1, 41),
            EXTRACT_DATES,
            company=TEXTS,
            email=EMAILS,
            support_rep_id=make_foreign_keys(4),
            **person_choices,
        ),
        "music_employees": make_rows(
            "employee_id",
            [-3, *range(1, 12)],
            reports_to=make_foreign_keys(11),
            birth_date=TIMESTAMPS,
            hire_date=TIMESTAMPS,
            **employee_choices,
        ),
        "music_invoices": invoices,
        "music_invoice_lines": make_lines(
            "invoice_line_id",
            "invoice_id",
            invoices,
            track_id=make_foreign_keys(25),
            unit_price=PRICES,
            quantity=[None, -1, 1, 1, 2],
        ),
        "music_tracks": make_rows(
            "track_id",
            range(1, 24),
            name=TEXTS,
            album_id=make_foreign_keys(3),
            genre_id=make_foreign_keys(5),
            composer=TEXTS,
            milliseconds=[None, -1, 0, 200_000, 200_001, 200_002, 2**53 + 1, 2**53],
            unit_price=[NAN, *PRICES],
        ),
        "music_albums": make_rows(
            "album_id", range(1, 41), title=TEXTS, artist_id=make_foreign_keys(14)
        ),
        "food_customers": make_extracts(
            "customer_id",
            customer_codes,
            EXTRACT_DATES,
            company_name=TEXTS,
            contact_name=CONTACT_NAMES,
            region=TEXTS,
            **contact_choices,
        ),
        "food_employees": food_employees,
        "food_orders": orders,
        "food_order_details": make_lines(
            "line_id",
            "order_id",
            orders,
            product_id=make_foreign_keys(12) + [1, 2, 3, 10] * 12,
            unit_price=PRICES,
            quantity=[None, -4, 0, 1, 2, 3, 5, 8, 2000],
            discount=[None, 0.0, 0.0, 0.1, 0.25, 1.0, 5.0, -0.1],
        ),
        "food_products": make_extracts(
            "product_id",
            range(1, 12),
            [day - timedelta(days=1) for day in EXTRACT_DATES],
            product_name=TEXTS,
            supplier_id=make_foreign_keys(4),
            category_id=make_foreign_keys(4),
            unit_price=[NAN, NAN, *PRICES],
        ),
        "lookup_names": [
            row
            for list_name in ("genre", "artist", "category", "supplier", "Genre")
            for row in make_rows(
                "lookup_id", range(1, 15), list_name=[list_name], name=TEXTS
            )
        ],
        "customer": make_rows("c_custkey", range(1, 8), c_name=TEXTS),
        "part": make_rows(
            "p_partkey", range(1, 8), p_name=TEXTS, p_retailprice=[NAN, NAN, *PRICES]
        ),
        "orders": make_rows(
            "o_orderkey",
            range(1, 12),
            o_custkey=make_foreign_keys(8),
            o_orderdate=TIMESTAMPS,
        ),
        "lineitem": make_rows(
            "l_orderkey",
            [*range(1, 14)] * 20,
            l_partkey=make_foreign_keys(8),
            l_linenumber=[None, 1, 2],
            l_quantity=[None, NAN, 1e12, -2.9, 2.1, 2.9],
            l_discount=[None, NAN, 0.0, 0.1],
        ),
    }
