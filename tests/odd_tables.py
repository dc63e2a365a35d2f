"""Generate small random tables that are far dirtier than real data. All values are synthetic.

Values are sampled from short lists to produce duplicate ids, tied costs and a hot key with a third of the rows.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from random import Random

from snaplake.schemas import BILLS, COMPONENTS, QUOTES, SLOTS, Source
from tests.support import at

# U+FF5E sorts before U+1F527 by code point, but after it in UTF-16.
_EDGE_CASE_IDS = [
    None,
    "",
    "NA",
    "na",
    " ",
    "～",
    "\U0001f527",
    "x,y",
    'a"b',
    "back\\slash",
    "#1",
    "007",
]
_ASSEMBLY_IDS = [
    *["TA-1"] * 20,
    *[f"TA-{n}" for n in range(2, 30)],
    "ta-2",
    " TA-3",
    "C-1",
    *_EDGE_CASE_IDS,
]
_COMPONENT_IDS = [
    *["C-1"] * 14,
    *[f"C-{n}" for n in range(2, 22)],
    "c-2",
    "C-3 ",
    "TA-1",
    *_EDGE_CASE_IDS,
]
_SUPPLIERS = [
    *["S-1"] * 5,
    "S-2",
    "S-2",
    "S-3",
    "S-4",
    "s-1",
    "NA",
    "",
    None,
    "S-9 (" + "remark, é管 " * 300 + ")",
]
_DATES = [
    *[datetime(2023, 3, 12, 2, 30)] * 4,
    datetime(2022, 3, 1),
    datetime(2022, 4, 30, 23, 59, 59, 999999),
    datetime(2023, 3, 12, 23),
    datetime(2023, 12, 31),
    datetime(2024, 1, 1),
    datetime(1970, 1, 1),
    datetime(2044, 2, 29),
    None,
]
_COSTS = [
    *[1.0, 2.5, 2.5, 3.0, 7.25] * 3,
    40.0,
    48.0,
    900.0,
    0.01,
    9999.0,
    0.0,
    -0.0,
    -4.0,
    math.nan,
    math.inf,
    None,
]
_EDGE_CASE_COUNTS = [
    "007",
    "0",
    "-1",
    "1.5",
    " 1",
    "1\n",
    "few",
    "999999",
    "1000000",
    "٣",
    "NA",
    None,
]
_COUNTS = [*["1"] * 6, "2", "2", "10", *_EDGE_CASE_COUNTS]
_MEASUREMENTS = [
    "0.5",
    "0.5",
    "12",
    "3.25",
    "0",
    "9999",
    "9999.0",
    "1,5",
    " 2",
    "2.",
    "1e3",
    "2 kg",
    "NA",
    "",
    None,
]
_FLAGS = ["Yes", "Yes", "No", "yes", "NO", "yeſ", "NA", None]
_CATEGORIES = ["A", "A", "B", "b", "NA", "9999", None]

_DAYS = [date(2024, 1, 29) + timedelta(days) for days in range(7)]

# Each load is (day index, arrival in hours after that day's start). Covers missing days, duplicate loads and late arrivals.
_LOADS = {
    QUOTES: [(0, 4), (1, 4), (1, 9), (2, 120), (4, 4), (5, 4), (5, 5)],
    BILLS: [(1, 4), (2, 4), (2, 6), (3, 200), (4, 4)],
    COMPONENTS: [(0, 4), (1, 4), (1, 8), (3, 300), (4, 4), (6, 4), (6, 5)],
}

_EDGE_CASE_FIELDS = [
    *[
        "",
        "NA",
        "+5",
        "-0",
        "0.0",
        "7.5",
        "7.",
        ".5",
        "1e3",
        " 7",
        "1,5",
        "2147483648",
        "9223372036854775808",
        "NaN",
    ],
    *[
        "2023-02-30",
        "2024-02-29",
        "2023-1-5",
        "17/11/2022",
        "2023-01-05 24:00:00",
        "2023-01-05T10:00:00",
        "0000-01-01",
    ],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all five archive tables, keyed by table name."""
    rng = Random(seed)
    row_counts = {QUOTES: 260, BILLS: 70, COMPONENTS: 26}
    tables = {
        source.name: _generate_history(rng, source, n_rows)
        for source, n_rows in row_counts.items()
    }
    return {**tables, **_generate_landing_tables(rng)}


def _generate_row(rng: Random, source: Source) -> dict:
    choice = rng.choice
    if source is QUOTES:
        usage = choice([0, 0, 3, 20, 500, 9999, -1, 2**31 - 1, None])
        min_order_quantity = choice([0, 0, 6, 700, None])
        values = [
            choice(_ASSEMBLY_IDS),
            choice(_SUPPLIERS),
            choice(_DATES),
            usage,
            min_order_quantity,
            choice(_FLAGS),
        ]
        return dict(
            zip(
                source.columns,
                [*values, choice([1, 1, 1, 5, 10, 100, 0, -2, None]), choice(_COSTS)],
            )
        )
    if source is BILLS:
        n_filled_slots = choice([0, 1, 1, 2, 3, 4, 8])
        slots = [
            (
                (choice(_COMPONENT_IDS), choice(_COUNTS))
                if slot <= n_filled_slots
                else ("NA", "NA")
            )
            for slot in SLOTS
        ]
        if rng.random() < 0.4:
            slots[:3] = [("C-1", "1"), ("C-2", "2"), ("C-3", "1")]
        assembly_id = choice([*_ASSEMBLY_IDS, *[f"TB-{n}" for n in range(20)]])
        return dict(
            zip(
                source.columns,
                [assembly_id, *[value for slot in slots for value in slot]],
            )
        )
    values_by_column = {
        "component_id": _COMPONENT_IDS[11:],
        "height_over_tube": [5.0, 20.5, 31.0, 9999.0, 0.0, -1.0, math.nan, None],
    }
    values_by_column |= dict.fromkeys(
        ["groove", "unique_feature", "orientation"], _FLAGS
    )
    values_by_column |= dict.fromkeys(source.columns[1:6], _CATEGORIES)
    return {
        name: choice(values_by_column.get(name, _MEASUREMENTS))
        for name in source.columns
    }


def _generate_history(rng: Random, source: Source, n_rows: int) -> list[dict]:
    """Generate near-identical loads, each with some rows updated, dropped or duplicated."""
    base_rows = [_generate_row(rng, source) for _ in range(n_rows)]
    rows = []
    for day_index, hours in _LOADS[source]:
        load_metadata = {
            "ingest_date": _DAYS[day_index],
            "loaded_at": at(_DAYS[day_index], 0)
            + timedelta(hours=hours, microseconds=day_index),
        }
        for row in base_rows:
            if rng.random() < 0.15:
                changed_column = rng.choice(
                    [source.columns[-1], rng.choice(source.columns)]
                )
                row = {
                    **row,
                    changed_column: _generate_row(rng, source)[changed_column],
                }
            rows += [{**row, **load_metadata}] * rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_landing_tables(rng: Random) -> dict[str, list[dict]]:
    """Generate landing files covering schema drift, two files for one day, an already loaded day, an empty file and an unknown source."""
    first_day = _DAYS[-1]
    later_day = _DAYS[-1] + timedelta(2)
    deliveries = [
        (QUOTES, QUOTES.name, first_day, QUOTES.columns, 0.0),
        (
            QUOTES,
            QUOTES.name,
            later_day,
            [*reversed(QUOTES.columns), "currency", "cost"],
            0.1,
        ),
        (QUOTES, QUOTES.name, later_day, ["Cost", *QUOTES.columns[:-2], "a b.c"], 0.0),
        (
            BILLS,
            BILLS.name,
            first_day,
            [*BILLS.columns, "quantity_1", "Quantity_2"],
            0.02,
        ),
        (BILLS, BILLS.name, later_day, [*BILLS.columns[1:-2], BILLS.key, "cost"], 0.05),
        (COMPONENTS, COMPONENTS.name, first_day, COMPONENTS.columns, 0.1),
        (COMPONENTS, COMPONENTS.name, later_day, COMPONENTS.columns, None),
        (QUOTES, "freight", first_day, [QUOTES.key, "quantity", "quote_date"], 0.1),
    ]
    files, lines = [], [(999, "TA-1,a line of a file that is not listed")]
    for file_id, (template_source, source_name, day, header, noise_rate) in enumerate(
        deliveries, start=1
    ):
        arrival_metadata = {"ingest_date": day, "arrived_at": at(day)}
        files.append(
            {
                "file_id": file_id,
                "source": source_name,
                **arrival_metadata,
                "header": ",".join(header),
            }
        )
        if noise_rate is not None:
            lines += [
                (file_id, _generate_csv_line(rng, template_source, header, noise_rate))
                for _ in range(50)
            ]
            lines += [
                (file_id, ""),
                (file_id, "   "),
                (file_id, ",,"),
                *[(file_id, ",".join(header))] * bool(noise_rate),
            ]
    rng.shuffle(lines)
    return {
        "landing_files": files,
        "landing_lines": [
            {"line_id": 3 * n, "file_id": file_id, "line": line}
            for n, (file_id, line) in enumerate(lines)
        ],
    }


def _generate_csv_line(
    rng: Random, source: Source, header: list[str], noise_rate: float
) -> str:
    row = _generate_row(rng, source)
    fields = [
        (
            rng.choice(_EDGE_CASE_FIELDS)
            if rng.random() < noise_rate
            else _text(row.get(name, "1"))
        )
        for name in header
    ]
    fields = rng.choice([*[fields] * 8, fields[:3], [*fields, "surplus"]])
    quote_all = rng.random() < 0.2
    return ",".join(
        '"' + f.replace('"', '""') + '"' if quote_all or set(f) & {",", '"'} else f
        for f in fields
    )


def _text(value: object) -> str:
    if value is None or (isinstance(value, float) and not math.isfinite(value)):
        return ""
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}".removesuffix(" 00:00:00")
    return str(value).strip("\n")
