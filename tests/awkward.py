"""Small source tables made up mostly of dirty data, ties and boundary values.

All values, including the malformed text, are synthetic. They are sampled from short lists
so that keys collide and totals tie.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.helpers import write_source_table

NAN, INF = float("nan"), float("inf")

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

_CODES = [*"AABBCCDEFG", "a", " A", "", None]
_DESCRIPTIONS = [
    *[
        "RED ENAMEL MUG",
        "RED ENAMEL MUG ",
        "red enamel mug",
        '"RED ENAMEL MUG"',
        "RED\tENAMEL MUG",
    ],
    *[
        "RED ENAMLE MUG",
        "RED\u00a0ENAMEL  MUG",
        "CRÈME JUG LARGE",
        "CRE\u0300ME JUG LARGE",
    ],
    *[
        "CANDLE, SMALL",
        "TWO\r\nLINES",
        "\U0001f381 GIFT BOX",
        "\uff21 GIFT BOX",
        " ",
        "",
        None,
    ],
]
_CUSTOMERS = [*"77777123456", "7.0", '"7"', " 7", "7.0.0", " ", "", None]
_COUNTRIES = [*["Northland"] * 6, "Southland", "northland", "Östland", " ", "", None]
_QUANTITIES = [1, 1, 2, 2, 2, 3, 6, 12, -1, -2, -2, -6, 0, None]
_PRICES = [
    1.5,
    1.5,
    1.5,
    2.0,
    2.0,
    0.25,
    0.375,
    6.0,
    6.25,
    150.0,
    0.0,
    -0.0,
    -1.5,
    NAN,
    INF,
    None,
]
_INVALID_DATES = [
    *[
        "2/30/2023 10:00",
        "13/1/2023 10:00",
        "1/1/2023 24:00",
        "1/1/2023 9:5",
        "1/1/23 9:05",
    ],
    *[
        " 1/1/2023 9:05",
        "1/1/2023 9:05\n",
        "2023-01-01 09:05",
        "1/1/2023",
        " ",
        "",
        None,
    ],
]
_DAYS = [
    *[
        (2000, 1, 1),
        (2022, 1, 31),
        (2022, 2, 1),
        (2022, 12, 31),
        (2023, 1, 1),
        (2023, 1, 7),
    ],
    *[
        (2023, 1, 8),
        (2023, 1, 29),
        (2023, 1, 31),
        (2023, 2, 28),
        (2023, 4, 1),
        (2023, 9, 30),
    ],
    *[(2023, 10, 1), (2023, 12, 31)],
]
_MINUTES = [0, 0, 30, 61, 91, 150, 990, 1439, 1440, 1441]
_DELAYS = [
    *[timedelta(minutes=5)] * 6,
    *[
        timedelta(hours=hours, microseconds=micros)
        for hours in (72, 720)
        for micros in (0, 1)
    ],
    timedelta(days=-40),
]

_NUMERIC_STRINGS = [
    *[
        "1",
        "2",
        "2",
        "6",
        "6",
        "-2",
        "0",
        "+2",
        "0002",
        " 3\t",
        "6.0",
        "2.5",
        "1e1",
        "1.5d",
        ".5",
    ],
    *["", "n/a", "inf", "nan", '"2"', "1 000"],
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all four source tables to `data_dir`."""
    rng = random.Random(1)
    write_source_table(data_dir, "invoice_lines", _generate_invoice_lines(rng))
    write_source_table(data_dir, "restated_lines", _generate_restatements(rng))
    write_source_table(data_dir, "invoice_csv", _generate_csv_rows(rng))
    return write_source_table(data_dir, "totals_tsv", _generate_saved_totals(rng))


def _generate_invoice_line(rng: random.Random) -> dict:
    pick = rng.choice
    ts = datetime(*pick(_DAYS), tzinfo=UTC) + timedelta(minutes=pick(_MINUTES))
    date_str = pick(
        [f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts:%M}", f"{ts:%m/%d/%Y %H:%M}"]
    )
    units = pick(_QUANTITIES)
    return {
        "invoice_no": pick([*map(str, range(40)), "C1", "", None]),
        "stock_code": pick(_CODES),
        "description": pick(_DESCRIPTIONS),
        "quantity": pick([2.5, -0.0, NAN, None]) if units is None else units,
        "units": units,
        "invoice_date": date_str if rng.random() < 0.9 else pick(_INVALID_DATES),
        "unit_price": pick(_PRICES),
        "customer_id": pick(_CUSTOMERS),
        "country": pick(_COUNTRIES),
        "received_at": ts + pick(_DELAYS),
    }


def _generate_invoice_lines(rng: random.Random) -> list[dict]:
    lines = [_generate_invoice_line(rng) for _ in range(1500)]
    for units in (2**31 - 1, 2**31 - 1, -(2**31)):
        overrides = {"description": "TILL TEST", "stock_code": "T", "unit_price": 0.0}
        lines.append(
            {
                **_generate_invoice_line(rng),
                **overrides,
                "quantity": units,
                "units": units,
            }
        )
    lines += rng.choices(lines, k=100)
    lines += [
        {**line, "received_at": line["received_at"] + timedelta(days=2)}
        for line in rng.choices(lines, k=100)
    ]
    rng.shuffle(lines)
    return lines


def _generate_restatements(rng: random.Random) -> list[dict]:
    rows = []
    voided_at = datetime(2024, 1, 1, tzinfo=UTC)
    for invoice_no in [*map(str, range(30, 46)), ""]:
        for revision in rng.sample(range(4), rng.randint(1, 3)):
            revision_key = {"invoice_no": invoice_no, "revision": revision}
            voided = rng.random() < 0.3
            if voided:
                rows.append({**revision_key, "voided": True, "received_at": voided_at})
            for _ in range(rng.randint(0, 1) if voided else rng.randint(1, 5)):
                rows.append(
                    {**_generate_invoice_line(rng), **revision_key, "voided": False}
                )
    return rows + rng.choices(rows, k=10)


def _generate_csv_line(rng: random.Random) -> str:
    pick = rng.choice
    fields = [
        pick(["1", "2", "3", "4", "C5", "", "InvoiceNo9"]),
        pick(["A", " B "]),
        (
            pick(
                [
                    "MUG",
                    "MUG",
                    '"MUG "',
                    " mug",
                    '"JUG, TALL"',
                    '"7"" TILE"',
                    "A\tB",
                    '" "',
                    '""',
                    "",
                ]
            )
            if rng.random() < 0.85
            else pick(['7" TILE', "JUG, TALL", '"', '"JUG, ""TALL', "ÉCRU \U0001f381"])
        ),
        pick(_NUMERIC_STRINGS),
        pick(
            [
                "1/31/2024 23:59",
                "2/1/2024 0:00",
                " 2/29/2024 9:05 ",
                "2/30/2024 9:05",
                "",
            ]
        ),
        pick(_NUMERIC_STRINGS),
        pick(["7", "7", "8", "7.0", '"7"', " 7\x01", "7\t8", " ", ""]),
        pick([*["Northland"] * 4, "northland", '"Northland"', "South\tland", " ", ""]),
    ]
    text = ",".join(fields) + pick(["", "", "", "", "", ",", ",,", ",ninth"])
    return text if rng.random() < 0.9 else text[: rng.randrange(len(text))]


def _generate_csv_rows(rng: random.Random) -> list[tuple]:
    lines = [HEADER, *[_generate_csv_line(rng) for _ in range(300)]]
    boundary_lines = [
        "1,A,BIG,2147483647,d,0,7,Farland",
        "1,A,BIG,2147483647,d,NaN,7,Nanland",
        "1,A,BIG,2147483648,d,-Infinity,7,Endland",
        ",,,,,,,",
        "",
    ]
    # One (delivery day, lines) pair per file.
    files = [
        (2, lines),
        (3, lines),
        (2, lines),
        (4, lines[:100]),
        (1, lines[:50]),
        (5, lines[:20]),
        (5, [*lines[:10], lines[11], lines[10], *lines[12:]]),
        (5, [HEADER]),
        (6, [HEADER]),
        (
            6,
            [
                HEADER.lower(),
                *[_generate_csv_line(rng) for _ in range(200)],
                HEADER,
                *boundary_lines,
            ],
        ),
        (7, [",".join(f'"{name}"' for name in HEADER.split(",")), *lines[1:5]]),
    ]
    rows = [
        (
            100 - file_no,
            (file_no % 3 + 1) * line_no,
            datetime(2024, 3, day, tzinfo=UTC),
            text,
        )
        for file_no, (day, file_lines) in enumerate(files)
        for line_no, text in enumerate(file_lines, start=1)
    ]
    rng.shuffle(rows)
    return rows


def _generate_saved_totals(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    keys = [
        "RED ENAMEL MUG",
        " RED ENAMEL MUG",
        "7",
        "7.0",
        '"7"',
        *"ABCDEFGH",
        "A\tB",
        " ",
        "",
    ]
    totals = ["1", "1", "2", "+2", "002", "-3", "0", " 4 ", "5\t", "4294967296"]
    totals += ["1.5", "x", "9" * 20]
    runs = [
        (report, date(2021, month, 1))
        for report, months in [
            ("products", (1, 4, 10)),
            ("customers", (4, 7)),
            ("a/b=%", (1,)),
        ]
        for month in months
    ]
    rows = [
        (*pick(runs), pick(keys) + pick("\t\t\t\t\t ") + pick(totals))
        for _ in range(200)
    ]
    return [*rows, ("products", date(2021, 7, 1), ""), ("", date(2021, 1, 1), "A\t1")]
