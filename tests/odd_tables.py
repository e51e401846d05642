"""Synthetic input tables covering edge cases that jobs commonly mishandle.

The panel is skewed: one customer has a third of the rows, mostly on one date. IDs are sparse and partly negative,
strings contain quotes and line breaks, some dates are centuries off, and a third of the feature rows duplicate one row.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from churnspark.schema import FEATURES, TABLE_SCHEMAS

NAN = float("nan")
RESELLER = "R \"all\" seats, 'ltd'\\"
EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "crlf\r\nend",
    "cr\ronly",
    "ends\n",
    "\ttab",
    "#hash",
    "NA",
    "null",
    "ミロヌ 🙂",
    'long, "quoted"\n' * 1500,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_CUSTOMERS = [f"C{number:03d}" for number in range(170)] + [
    "c001",
    "C001 ",
    "",
    "007",
    "7",
    "Ｚ",
    "🙂",
    "a\nb",
]
_MONTH_ENDS = [
    date(2024 + month // 12, month % 12 + 1, 1) - timedelta(days=1)
    for month in range(10, 25)
]


def write_rows(
    data_dir: Path, table: str, rows: list[dict], file_name: str | None = None
) -> None:
    """Write rows as a Parquet input table, or as one of its files if ``file_name`` is set. Missing columns are null."""
    column_types = TABLE_SCHEMAS[table] | (
        {"remark": "string"} if table == "customer_months" else {}
    )
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    path = data_dir / f"{table}.parquet" / (file_name or "")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Generate and write all seven input tables."""
    generators = {
        "customer_months": panel_rows,
        "panel_updates": update_rows,
        "panel_csv_lines": csv_line_rows,
        "feature_matrix": example_rows,
        "price_index": price_index_rows,
        "price_releases": release_rows,
        "saved_models": model_rows,
    }
    for table, generate_rows in generators.items():
        write_rows(data_dir, table, generate_rows(random.Random(seed)))


def panel_rows(rng: random.Random) -> list[dict]:
    keys = [
        (customer, day)
        for customer in _CUSTOMERS
        for day in _MONTH_ENDS
        if rng.random() < 0.75
    ]
    keys += rng.sample(keys, 120) + [
        (customer, day.replace(day=12)) for customer, day in rng.sample(keys, 60)
    ]
    keys += [
        (RESELLER, rng.choice([*_MONTH_ENDS, *[_MONTH_ENDS[-1]] * 30]))
        for _ in range(1300)
    ]
    keys += [
        (None, _MONTH_ENDS[3]),
        (None, date(2030, 1, 1)),
        ("C002", None),
        (None, None),
    ]
    keys += [
        ("C003", date(1601, 3, 31)),
        ("C003", date(1999, 12, 31)),
        ("C003", date(2000, 1, 31)),
    ]
    keys += [
        ("once", _MONTH_ENDS[-1]),
        ("twice", _MONTH_ENDS[-1]),
        ("twice", _MONTH_ENDS[-1]),
    ]
    rows = [_make_customer_month_row(rng, *key) for key in keys]
    for churner in range(30):
        months = _MONTH_ENDS[3 : rng.randint(4, 11)]
        rows += [
            _make_customer_month_row(rng, f"left {churner}", day)
            | {"churn": int(day == months[-1])}
            for day in months
        ]

    remarks = [None] * 200 + EDGE_CASE_STRINGS
    rows_with_ids = zip(
        rng.sample(rows, len(rows)), rng.sample(range(-(2**61), 2**61), len(rows))
    )
    return [
        row | {"row_id": row_id, "remark": rng.choice(remarks)}
        for row, row_id in rows_with_ids
    ]


def update_rows(rng: random.Random) -> list[dict]:
    obs_dates = [
        None,
        *_MONTH_ENDS,
        date(2026, 1, 9),
        *[date(2026, 1, 31), date(2026, 2, 28)] * 8,
    ]
    base_time = datetime(2026, 1, 1, tzinfo=UTC)
    customers = [None, "new", *_CUSTOMERS[40:], *[RESELLER] * 60]
    rows = [
        _make_customer_month_row(rng, rng.choice(customers), rng.choice(obs_dates))
        | {
            "update_id": update_id,
            "batch_no": rng.choice([1, 2, 3, 7]),
            "written_at": base_time
            + timedelta(hours=8 * rng.randrange(12), microseconds=-rng.randrange(2)),
        }
        for update_id in rng.sample(range(-(10**15), 10**15), 900)
    ]
    rows += rng.sample(rows, 50) + [rows[0]] * 450
    return rng.sample(rows, len(rows))


def example_rows(rng: random.Random, n_rows: int = 2400) -> list[dict]:
    def make_example() -> dict:
        month = rng.randint(1, 12)
        plan = rng.randint(1, 3)
        spend = rng.lognormvariate(4, 0.5)
        amounts = [
            round(spend + rng.gauss(0, 9), 1),
            spend,
            rng.choice([0.0, -0.0, rng.gauss(0, 6)]),
        ]
        prices = [
            140 + 0.3 * month - lag + rng.choice([0, 0, 0, 0.1])
            for lag in (0, 0.3, 0.6)
        ]
        tenure = rng.randint(-2, 60)
        plans = [plan, rng.randint(3, 9) / 3, 0.0]
        values = [month, tenure, plan, prices[0], *amounts, *plans, *prices[1:], 0.1]
        churn = int(rng.random() < (0.4 if spend < 45 else 0.06))
        row = dict(zip(FEATURES, values)) | {
            "churn": rng.choice([churn] * 40 + [None, 2, -1])
        }
        missing_values = {
            name: None if name in FEATURES[:2] else rng.choice([None, NAN])
            for name in FEATURES
        }
        return row | {
            name: value for name, value in missing_values.items() if rng.random() < 0.06
        }

    rows = [make_example() for _ in range(n_rows * 2 // 3)]
    rows[0]["transaction_amount_lag_1m"] = 1e6
    rows += [
        rows[1] | {"obs_month": 4, "churn": int(rng.random() < 0.15)}
        for _ in range(n_rows // 3 - 40)
    ]
    rows += rng.sample(rows, 40)
    return [
        row | {"example_id": row_id}
        for row, row_id in zip(rows, rng.sample(range(-(10**12), 10**12), len(rows)))
    ]


def csv_line_rows(rng: random.Random) -> list[dict]:
    # Each column maps to (typical values, edge cases). The malformed values are intentional.
    field_values = {
        "customer_id": (
            ["007", "7", "08", "R", "R", "R"],
            ["", "NA", '"null"', " 7", '"a,""b"""'],
        ),
        "date": (
            [f"2025-{month}-28" for month in range(1, 13)] + ["2025-12-28"] * 12,
            [
                "2025-02-30",
                "2024-2-29",
                "25-1-1",
                "2025-01-31 ",
                "2025-1",
                "2025-01-31T0",
                "0000-1-1",
            ]
            + ["２０２５-1-1", "nan"],
        ),
        "transaction_amount": (
            ["10", "-3.50", "0.00", "7.25"],
            ["", "N/A", '"1,5"', "1e3", "+1", " 1", "inf", "1d"],
        ),
        "plan_type": (
            ["Basic", "Standard", '"Premium"'],
            ["", "basic", '"Legacy, annual"', '""'],
        ),
        "churn": (
            ["0", "1"],
            ["1.0", "-1", "yes", "1.5", "1.00", "2147483648", "-2147483648", "NULL"],
        ),
        "issuing_date": (["2020-01-31", "2026-3-1"], ["", "2020-13-01"]),
        "remark": (
            [""],
            [
                '"open',
                'a"b',
                '"a"b',
                '""""',
                "\\",
                " x ",
                '"' + 'long, ""text"" ' * 2000 + '"',
            ],
        ),
    }
    columns = list(field_values)
    columns_by_file = {
        "a.csv": columns,
        "b.csv": columns[5::-1],
        "_c d.csv": rng.sample(columns, 7),
        "empty.csv": columns,
    }
    rows = []
    for file_name, file_columns in columns_by_file.items():
        header = ",".join(
            f'"{name}"' if file_name == "b.csv" else name for name in file_columns
        )
        lines = [
            ",".join(
                rng.choice(field_values[name][rng.random() < 0.06])
                for name in file_columns
            )
            for _ in range(0 if file_name == "empty.csv" else 600)
        ]
        lines += lines and [
            "",
            " ",
            header,
            lines[0] + ",",
            lines[1].rpartition(",")[0],
            *[lines[2]] * 300,
        ]
        rows += [
            {"file_name": file_name, "line_no": line_no, "line_text": line}
            for line_no, line in enumerate([header, *rng.sample(lines, len(lines))], 1)
        ]
    return rng.sample(rows, len(rows))


def price_index_rows(rng: random.Random) -> list[dict]:
    levels = {
        f"M{month:02d}": 140 + month / 3 + rng.random()
        for month in range(1, 14)
        if month != 4
    }
    levels |= {"M07": None, "M5": 1.0, "S01": 2.0}
    return [
        _make_price_index_row("HEAD", 2025, code, level)
        for code, level in levels.items()
    ]


def release_rows(rng: random.Random) -> list[dict]:
    rows = [
        _make_price_index_row(
            series_id, year, code, rng.choice([None, *[100 + rng.random()] * 5])
        )
        | {"released_on": date(year, 1, 1) + timedelta(days=30 * i + delay_days)}
        for series_id in ("PX000", "px000", "PX001")
        for year in (2024, 2025)
        for i, code in enumerate(
            [f"M{month:02d}" for month in range(1, 14)] + ["S01", "M1"]
        )
        for delay_days in rng.sample([30, 60, 120, 400], rng.randint(0, 3))
    ]
    return rows + rng.sample(rows, 10)


def model_rows(rng: random.Random) -> list[dict]:
    typical_values = dict(
        zip(FEATURES, [6, 25, 2, 142, 55, 55, 0, 2, 2, 0, 142, 142, 0.3])
    )
    return [
        {
            "model_name": name,
            "feature_position": position,
            "feature": feature,
            "train_median": typical_values[feature] + 0.5,
            "feature_mean": typical_values[feature] + rng.random(),
            "feature_scale": (
                rng.uniform(10, 30)
                if "amount" in feature or "since" in feature
                else rng.uniform(1, 3)
            ),
            "coefficient": (
                0.0
                if feature == "cpi"
                else -0.8 if "amount_mean" in feature else rng.gauss(0, 0.2)
            ),
            "background_mean": rng.gauss(0, 0.1),
            "intercept": intercept,
        }
        for name, intercept in {
            "current": -0.1,
            "../odd/name's": 0.4,
            "flags nobody": -1e9,
        }.items()
        for position, feature in enumerate(rng.sample(FEATURES, 13), 1)
    ]


def _make_customer_month_row(
    rng: random.Random, customer_id: str | None, obs_date: date | None
) -> dict:
    return {
        "customer_id": customer_id,
        "obs_date": obs_date,
        "transaction_amount": rng.choice(
            [None, NAN, 0.0, -12.5, 39.9, *[round(rng.uniform(5, 140), 2)] * 15]
        ),
        "plan_type": rng.choice(
            [None, "", "premium", " Basic", *["Basic", "Standard", "Premium"] * 12]
        ),
        "churn": rng.choice([None, -1, 2, 1, 1, 1, *[0] * 34]),
        "issuing_date": rng.choice(
            [
                None,
                date(2026, 2, 1),
                date(2023, 1, 31),
                *[date(2024, rng.randint(1, 12), 15)] * 9,
            ]
        ),
    }


def _make_price_index_row(
    series_id: str, year: int, code: str, value: float | None
) -> dict:
    return {
        "series_id": series_id,
        "index_year": year,
        "period_code": code,
        "period_label": code,
        "index_value": value,
    }
