"""Generate a small random warehouse with a high proportion of edge cases.

All data is synthetic, and much of it is intentionally corrupted: whitespace padding, nulls, malformed quoting,
invalid dates, duplicate keys, orphaned foreign keys, and SCD2 histories with gaps and overlaps.
"""

from datetime import UTC, date, datetime, timedelta
from random import Random

from starloom.schema import OPEN_END_DATE
from tests.tables import HEADER, OPEN_VALIDITY

LOAD_DATES = (date(2025, 8, 1), date(2025, 9, 1), date(2025, 10, 1))

_SAMPLE_DATES = [
    date(2020, 1, 6),
    date(2021, 3, 1),
    date(2023, 6, 30),
    date(2023, 7, 1),
    date(2024, 2, 29),
    OPEN_END_DATE,
]
_EDGE_CASE_TEXT = [
    None,
    "",
    "  ",
    "\tx",
    "é" * 20,
    "é" * 21,
    "𝄞" * 50,
    "ω" * 51,
    "y" * 101,
    "y" * 201,
    "z" * 301,
]
_EDGE_CASE_DATES = [
    "2/29/2025",
    "13/1/2025",
    "1/1/0000",
    "1/1/1500",
    "1/1/25",
    "2025-01-01",
    "1/1/2031",
    "1/1/2025\n",
]
_EDGE_CASE_NUMBERS = [
    "1e3",
    "NaN",
    "1d",
    "1,5",
    ".",
    "-",
    "٣",
    "1" * 16,
    "5.",
    ".5",
    "+2.5",
    "-2.5",
    "-0",
    "\t1",
]
_EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    "TOTAL,3",
    '"open,1',
    '"a"b,1',
    '"a"\t,1',
    "," * 20,
    "," * 21,
    '""""' + "," * 20,
]
_NAME_PREFIXES = {
    "country": "Land",
    "category": "Kind",
    "segment": "Group",
    "ship_mode": "Way",
}


def generate_messy_tables(seed):
    rng = Random(seed)
    members = [
        (dim_name, f"{prefix} {n}")
        for dim_name, prefix in _NAME_PREFIXES.items()
        for n in range(3)
    ]
    expired_validity = (_SAMPLE_DATES[0], _SAMPLE_DATES[1], False)
    lookups = [(key, *member, *OPEN_VALIDITY) for key, member in enumerate(members, 1)]
    return {
        "dim_lookup": [
            *lookups,
            (13, "segment", "Group 2", *OPEN_VALIDITY),
            (14, "ship_mode", "Way 3", *expired_validity),
        ],
        "dim_region": _generate_versions(rng, 4, lambda n: (f"Region {n}", 1 + n % 3)),
        "dim_state": _generate_versions(rng, 8, lambda n: (f"State {n}", 1 + n % 4)),
        "dim_city": _generate_versions(
            rng, 16, lambda n: (f"City {n}", f"0{n}" if n else None, 1 + n % 8)
        ),
        "dim_subcategory": _generate_versions(
            rng, 6, lambda n: (f"Shelf {n}", 4 + n % 3)
        ),
        "dim_product": _generate_versions(
            rng, 18, lambda n: (f"P{n}", f'Pot, {n}" wide', 1 + n % 6)
        ),
        "dim_customer": _generate_versions(
            rng, 24, lambda n: (f"C{n}", f"Zoë {n // 2}", 7 + n % 3)
        ),
        "fact_sales": _with_duplicates(rng, [_generate_fact(rng) for _ in range(300)]),
        "raw_sales": _with_duplicates(rng, [_generate_sale(rng) for _ in range(300)]),
        "sales_feed": _with_duplicates(
            rng,
            [
                {"load_date": rng.choice(LOAD_DATES), **_generate_sale(rng)}
                for _ in range(450)
            ],
        ),
        "csv_lines": _files(rng),
        "run_log": _with_duplicates(rng, _generate_run_log(rng)),
        "set_aside_sales": [
            {
                "entry_id": n,
                "load_date": rng.choice(_SAMPLE_DATES[:3]),
                **_generate_sale(rng),
            }
            for n in range(900)
        ],
        "fact_loads": [
            (str(rng.randrange(600)), rng.choice(_SAMPLE_DATES[:3])) for _ in range(500)
        ],
    }


def _sample_skewed_key(rng, num_keys):
    return 1 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_versions(rng, num_members, make_values):
    """Generate one version per member, most of them current, plus twice as many with random periods and parent keys."""
    rows = [
        (
            *make_values(n),
            *(
                (_SAMPLE_DATES[0], _SAMPLE_DATES[2], False)
                if n % 9 == 5
                else OPEN_VALIDITY
            ),
        )
        for n in range(num_members)
    ]
    for _ in range(2 * num_members):
        n = _sample_skewed_key(rng, num_members)
        *attributes, parent_key = make_values(n)
        period = rng.choice(_SAMPLE_DATES[:-1]), rng.choice(_SAMPLE_DATES)
        rows.append(
            (
                *attributes,
                parent_key + rng.choice([0, 0, 0, 1, -50]),
                *period,
                n % 6 == 3,
            )
        )
    return [(key, *row) for key, row in enumerate(rows, 1)]


def _generate_fact(rng):
    order_date = date(2022, 1, 1) + timedelta(rng.randrange(0, 1090, 9))
    ship_date = order_date + timedelta(rng.randrange(-2, 9))
    order_date_key, ship_date_key = (
        (
            int(f"{day:%Y%m%d}")
            if rng.random() > 0.06
            else rng.choice([20230230, 19991231, 20310101])
        )
        for day in (order_date, ship_date)
    )
    # Keep orphaned foreign keys below the existing keys; higher values could collide with a new version's key.
    sampled_keys = (
        (_sample_skewed_key(rng, num_versions + 3) + 1, num_versions)
        for num_versions in (72, 54, 48)
    )
    foreign_keys = [
        key if key <= num_versions else -key for key, num_versions in sampled_keys
    ] + [rng.randrange(9, 15)]
    sales = rng.choice([-20.0, 0.0, 10.0, 40.5])
    discount = rng.choice([0.0, 0.125, -0.125, 0.5, 1.5])
    amounts = (
        sales,
        discount,
        sales * discount,
        sales * (1 - discount),
        sales * (0.3 - discount),
    )
    ids = str(rng.randrange(400)), f"O{_sample_skewed_key(rng, 40)}"
    return (
        *ids,
        order_date_key,
        ship_date_key,
        *foreign_keys,
        rng.randrange(-1, 5),
        *amounts,
    )


def _generate_sale(rng):
    customer = 1 + _sample_skewed_key(rng, 30)
    product = 1 + _sample_skewed_key(rng, 22)
    city = rng.randrange(18)
    row = {
        "row_id": str(rng.randrange(200, 600)),
        "order_id": f"O{rng.randrange(90)}",
        "order_date": f"{rng.randrange(1, 13)}/{rng.randrange(1, 29):02}/{rng.choice([2024, 2025])}",
        "ship_date": rng.choice(["12/31/2030", "01/01/2020", "2/29/2024"]),
        "ship_mode": f"Way {rng.choice([0, 0, 0, 1, 1, 2, 2, 3])}",
        "customer_id": f"C{customer}",
        "customer_name": f"Zoë {customer // 2}"
        + "x" * (customer % 7 == 0) * rng.randrange(2),
        "segment": f"Group {customer % 3 + (customer == 4)}",
        "country": f"Land {3 if city % 4 == 2 else city % 4 % 3}",
        "city": f"City {city}",
        "state": f"State {city % 8}",
        "postal_code": f"0{city}" if city else None,
        "region": f"Region {city % 4}",
        "product_id": f"P{product}",
        "category": f"Kind {product % 3 + (product % 6 == 4)}",
        "sub_category": f"Shelf {product % 6}",
        "product_name": f'Pot, {product}" wide'
        + "!" * (product % 4 == 0) * (rng.random() < 0.8),
        "sales": rng.choice(["10", "10.00", "99.95", "-5"]),
        "quantity": rng.choice(["1", "2", "2.4", "-0.5"]),
        "discount": rng.choice(["0", "0.2", "1.5"]),
        "profit": rng.choice(["3.25", "-1"]),
    }
    for column, value in row.items():
        edge_cases = (
            _EDGE_CASE_DATES
            if "date" in column
            else _EDGE_CASE_NUMBERS if column in list(row)[-4:] else _EDGE_CASE_TEXT
        )
        if rng.random() < 0.02:
            row[column] = (
                None
                if column in ("country", "region")
                else rng.choice([None, " ", *edge_cases])
            )
        elif value and rng.random() < 0.1:
            row[column] = f" {value}  "
    return row


def _files(rng):
    def format_csv_field(value):
        if value is None:
            return rng.choice(["", "NULL", " null ", '"NULL"', '""'])
        value = value.replace("\n", "")
        return (
            ' "{}" '.format(value.replace('"', '""'))
            if "," in value or rng.random() < 0.1
            else value
        )

    def generate_csv_lines(num_lines):
        return [
            ",".join(map(format_csv_field, _generate_sale(rng).values()))
            for _ in range(num_lines)
        ]

    shared_lines = [*generate_csv_lines(5), ""]
    files = {
        "a/big.csv": [
            HEADER,
            *generate_csv_lines(150),
            *_EDGE_CASE_LINES,
            HEADER,
            'a"b' + "," * 20,
        ],
        "b.csv": [HEADER, *shared_lines],
        "B (copy).csv": [HEADER.lower(), *shared_lines],
        "reversed.csv": [HEADER, *reversed(shared_lines)],
        "header only.csv": [HEADER],
        "header only 2.csv": [HEADER],
        "note.txt": ["Hello", "no, data"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    rows += [("gaps.csv", 99_998 + 2 * i, line) for i, line in enumerate(shared_lines)]
    rng.shuffle(rows)
    return rows


def _generate_run_log(rng):
    rows = []
    for run_id in range(40):
        mart = f"mart {_sample_skewed_key(rng, 12)}"
        for step in rng.sample(
            ["extract", "city", "product", "sales"], rng.randrange(1, 5)
        ):
            started_at = datetime(2025, 1, 1, 23, tzinfo=UTC) + timedelta(
                hours=rng.randrange(3)
            )
            status, error = rng.choice(
                [("OK", None)] * 4 + [("FAILED", f"no\n{step}"), ("FAILED", None)]
            )
            rows.append(
                (
                    run_id,
                    mart,
                    step,
                    status,
                    started_at,
                    rng.randrange(1, 90) / 4,
                    error,
                )
            )
    return rows
