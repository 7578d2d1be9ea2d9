"""Generate small, synthetic input tables that exercise edge cases.

Values are sampled from short lists, so ties, duplicates and nulls are common. The data is skewed:
a third of the sales duplicate one sale in one file, and a third of the corrections target one row.
"""

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.schema import NULL_MARKERS, RAW_TYPES
from tests.support import NULL_SALE, DEFAULT_SALE
from tests.workbook_builder import HEADERS, make_sale_row, build_workbook

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "double": pa.float64(),
}
_TIMESTAMP_TYPE = pa.timestamp("us")

_CHOICES = {
    "retailer": ["Acme", "ACME", "Acme ", "Bolt", "Zénith", "Zénith", "", "NA"],
    "retailer_id": ["101", "101.0", "0101", "102", "103", "104", ""],
    "region": ["West", "west", "East", "Côte", "Ａ", "\U0001f3d4"],
    "state": ["Oregon", "Maine", "Georgia", "Oregon ", ""],
    "city": ["Portland", "Salem", "Macon", "salem", "New\tYork", "New  York"],
    "product": [
        "Shoes",
        "Shoe",
        "shoes",
        "Caps",
        "Bags",
        "Ａ",
        "\U0001f3d4",
        "",
        "x\ny" * 1500,
    ],
    "price_per_unit": [40, 40, 40, 41, 8, 7, 200, 201, 0, -5, 99999999, 2**31 - 1],
    "units_sold": [5, 5, 1, 0, -3, 70, 2**31 - 1, -(2**31)],
    "total_sales": [200, 200, -200, 0, 203, 204, 2**31 - 1, -(2**31)],
    "operating_proft": [50, 51, 52, -50, 0, 2**31 - 1],
    "operating_margin": [0.25, 0.25, 0.1, 0.0, -0.0, 25.0, math.nan, math.inf],
    "sales_method": ["Online", "Outlet", "In-store", "online", "Online "],
}
_DAYS = [
    date(2023, 12, 25) + timedelta(days=n)
    for n in (0, 6, 7, 21, 27, 28, 36, 66, 365, 372)
]
_TEXT_DATES = [
    "2024-02-29",
    "2/29/2024",
    " 07/04/2024 ",
    "2024-07-01T23:59:59",
    "1500-03-01",
]
_BAD_DATES = [
    "2023-02-29",
    "13/1/2024",
    "2024-7-4",
    "2024-07-01 24:00:00",
    "2024-07-01\n",
    " ",
]
_TEXT_NUMBERS = [
    "2.5",
    "-2.5",
    ".5",
    "7.",
    "+1e2",
    " 42 ",
    "2147483647.4",
    "-2147483648.4",
    "-0",
]
_BAD_NUMBERS = [
    "2147483647.5",
    "1e400",
    "inf",
    "12d",
    "1,250",
    "\t4",
    "4\n",
    "４",
    ".",
    "0x1A",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7, n_sales: int = 600) -> str:
    """Write all input tables as Parquet and return the output directory."""
    rng = random.Random(seed)

    def sample_nullable(values):
        return None if rng.random() < 0.12 else rng.choice(values)

    def sample_sale() -> dict:
        if rng.random() < 0.35:
            return DEFAULT_SALE if rng.random() < 0.95 else NULL_SALE
        return {name: sample_nullable(_CHOICES.get(name, _DAYS)) for name in RAW_TYPES}

    def sample_timestamp() -> datetime:
        return datetime.combine(rng.choice(_DAYS), rng.choice([time.min, time.max]))

    def sample_filename() -> str:
        return rng.choice(
            ["a.xlsx", "a.xlsx", "A.xlsx", "b é.xlsx", f"{rng.randrange(9)}.xlsx"]
        )

    def sample_ids(n: int) -> list[int]:
        sparse_ids = {rng.randrange(-(2**62), 2**62) for _ in range(n // 2)}
        return rng.sample(sorted(sparse_ids | set(range(-n // 4, n // 2))), n)

    def make_raw_row(row_id: int) -> dict:
        return {
            "row_id": row_id,
            "src_file": sample_filename(),
            "loaded_at": sample_timestamp(),
            **sample_sale(),
        }

    row_ids = sample_ids(n_sales * 5 // 4)
    raw_rows = [
        make_raw_row(n) | {"promo_code": sample_nullable(["A", "B"])}
        for n in row_ids[:n_sales]
    ]
    dimension_overrides = [
        {},
        {},
        {"city": "Bend"},
        {"state": "Iowa"},
        {"region": "South"},
        {"product": "Skis"},
    ]
    new_rows = [
        make_raw_row(n) | rng.choice([*dimension_overrides, {"sales_method": "App"}])
        for n in row_ids[n_sales:]
    ]
    incoming_rows = new_rows + new_rows[:20] + new_rows[:1] * 90 + raw_rows[:20]

    resent_rows = [
        {"line_id": n, "version_no": rng.randrange(1, 4), **make_raw_row(n)}
        | {"src_file": rng.choice(["a.xlsx", "b é.xlsx", "new.xlsx"])}
        for n in sample_ids(n_sales // 3)
    ]
    change_types = ["upsert", "upsert", "upsert", "delete", "delete", "UPSERT", "merge"]
    corrections = [
        {
            "change_id": n,
            "change_type": sample_nullable(change_types),
            "changed_at": sample_timestamp(),
            **sample_sale(),
        }
        | {"row_id": row_ids[0] if rng.random() < 0.33 else rng.choice(row_ids[::5])}
        for n in sample_ids(n_sales // 2)
    ]

    def make_value_row(line_id: int) -> dict:
        amounts = [
            2.5,
            -2.5,
            3.5,
            0.49999999999999994,
            2147483647.49,
            -2147483648.49,
            math.nan,
        ]
        row = {
            "line_id": line_id,
            "src_file": sample_filename(),
            **sample_sale(),
            "promo_code": sample_nullable(["NA"]),
        }
        row |= {
            name: sample_nullable(amounts)
            for name, dtype in RAW_TYPES.items()
            if dtype == "int"
        }
        row["retailer_id"] = sample_nullable(
            [101.0, 10000001.0, 20400008.5, 7000020400008.0, math.nan]
        )
        return row | {
            "invoice_date": sample_timestamp(),
            "operating_margin": sample_nullable([0.1, 1 / 3, math.nan]),
        }

    value_rows = [make_value_row(n) for n in sample_ids(n_sales // 3)]
    value_rows[0] |= {"src_file": "1.xlsx", "total_sales": 2147483647.5}
    value_rows[1] |= {"src_file": "2.xlsx", "operating_margin": -math.inf}
    value_rows[2] |= {"src_file": "3.xlsx", "retailer_id": math.inf}

    def sample_text(valid_values: list[str], invalid_values: list[str]):
        return sample_nullable(
            rng.choices([valid_values, invalid_values, NULL_MARKERS], [16, 2, 2])[0]
        )

    def make_text_row(line_id: int) -> dict:
        row = {
            "line_id": line_id,
            "src_file": sample_filename(),
            **sample_sale(),
            "promo_code": sample_nullable(["NA"]),
        }
        numeric_columns = [
            name for name, dtype in RAW_TYPES.items() if dtype in ("int", "double")
        ]
        row |= {
            name: sample_text(_TEXT_NUMBERS, _BAD_NUMBERS) for name in numeric_columns
        }
        return row | {"invoice_date": sample_text(_TEXT_DATES, _BAD_DATES)}

    sale_fields = {name: _ARROW_TYPES[dtype] for name, dtype in RAW_TYPES.items()}
    value_fields = {
        name: pa.float64() if dtype == pa.int32() else dtype
        for name, dtype in sale_fields.items()
    }
    value_fields |= {"retailer_id": pa.float64(), "invoice_date": _TIMESTAMP_TYPE}
    lineage_fields = {
        "row_id": pa.int64(),
        "src_file": pa.string(),
        "loaded_at": _TIMESTAMP_TYPE,
    }
    sheet_fields = {"line_id": pa.int64(), "src_file": pa.string()}
    promo_fields = {"promo_code": pa.string()}
    change_fields = {
        "change_id": pa.int64(),
        "row_id": pa.int64(),
        "change_type": pa.string(),
    }
    tables = {
        "workbooks": (
            _make_edge_case_workbooks(),
            {"file_id": pa.int64(), "file_bytes": pa.binary()},
        ),
        "sales_raw": (raw_rows, lineage_fields | sale_fields | promo_fields),
        "sales_incoming": (incoming_rows, lineage_fields | sale_fields),
        "sales_resent": (
            resent_rows,
            sheet_fields
            | {"version_no": pa.int32(), "loaded_at": _TIMESTAMP_TYPE}
            | sale_fields,
        ),
        "sale_corrections": (
            corrections + corrections[:40],
            change_fields | {"changed_at": _TIMESTAMP_TYPE} | sale_fields,
        ),
        "sheet_values": (value_rows, sheet_fields | value_fields | promo_fields),
        "sheet_text": (
            [make_text_row(n) for n in sample_ids(n_sales // 2)],
            sheet_fields | dict.fromkeys(RAW_TYPES, pa.string()) | promo_fields,
        ),
    }
    for name, (rows, fields) in tables.items():
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], pa.schema(fields))
            pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


def _make_edge_case_workbooks() -> list[dict]:
    """Build duplicate, corrupt, incomplete and schema-drifted workbooks with positive and negative IDs."""
    valid_workbook = build_workbook(
        [
            HEADERS,
            make_sale_row(),
            [],
            make_sale_row(city="Bend", total_sales="-2.5"),
            ["N/A"],
        ]
    )
    extra_headers = [" Promo  Code ", None, "ÉTAT", "Huge", "Flag", "Unused"]
    schema_drift_rows = [
        [*HEADERS[::-1], *extra_headers],
        [*make_sale_row(region="East")[::-1], 7, "x", 1.5, 2.0**63, True],
    ]
    files = {
        2**63 - 1: valid_workbook,
        10: valid_workbook,
        9: build_workbook(schema_drift_rows, inline=True),
        -(2**63): build_workbook(
            [HEADERS, make_sale_row(sales_method="App", units_sold=None)],
            from_1904=True,
        ),
        -1: build_workbook([["RETAILER ID ", "OPERATING PROFT"], [20400008.0, "many"]]),
        0: b"",
        1: valid_workbook[:200],
        2: build_workbook([HEADERS]),
        3: build_workbook([HEADERS, make_sale_row(units_sold=True)]),
        4: build_workbook(
            [[*HEADERS, "City", "city"], [*make_sale_row(), "Bend", date(2024, 1, 1)]]
        ),
        5: build_workbook([]),
        6: b"",
        7: build_workbook([[], make_sale_row()]),
    }
    return [
        {"file_id": file_id, "file_bytes": content}
        for file_id, content in files.items()
    ]
