"""Generate small input tables that consist mostly of edge cases.

All data is synthetic, including the corrupted cells and files. Values are drawn from very small
pools so that nulls, ties, duplicates and near-identical values frequently occur together.
"""

import csv
import io
import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tiltbook.queries.exports import PRIOR_DATE, RUN_DATE
from tiltbook.sources.layouts import LAYOUTS, ReportLayout
from tiltbook.sources.tables import TABLE_SCHEMAS
from tiltbook.terms import LOTS_REPORT, STYLE_TO_COLUMN

AS_OF_DATES = [
    date(2022, 11, 30),
    date(2022, 12, 31),
    date(2023, 1, 15),
    date(2023, 1, 31),
    date(2023, 3, 31),
]
PORTFOLIO_CODES = ["A1", "A1", "B 2_x", "C#3", "C", "D+(4)%", "É5", "F6", "G7", "H8"]
BENCHMARKS = ["World", "Asia/Pacific", "Asia_Pacific", "60%=40%: [mix]*", "007"]
SECTORS = [
    "Power",
    "Power",
    "POWER",
    "Power ",
    "Food, Drink",
    "Cash",
    "Cash & Others",
    "",
    None,
]
NAMES = [
    "Alpha",
    "Alpha",
    'A "B", C',
    " x ",
    "TOTAL",
    "Total",
    "Power Total",
    "Totalex",
    "",
    None,
]
NON_DATE_LABELS = [
    "Mean",
    "Mean",
    "Std Dev",
    "Maximum",
    "MIN",
    "2023-02-30",
    "2023-1-5",
    None,
]
DATE_LABELS = [
    f"2023-{month:02d}-{day:02d}" for month in (1, 2, 3) for day in range(1, 29, 2)
]

UNPARSEABLE_VALUES = [
    None,
    "",
    "N/A",
    "NaN",
    "--",
    "#VALUE!",
    "1,25%",
    "(0.40%)",
    "%",
    "n.m.",
    "1%2",
]
PERCENT_STRINGS = [
    " 1.25%",
    "+1.25%",
    "-1.25%%",
    "1.25",
    "0%",
    "-0.00%",
    "0.00000001%",
    "0.01%",
    "2.5% ",
]
NUMBERS = [-1.5, -0.25, 0.0, 0.25, 1e-7, 2.0]

COLUMN_VALUE_POOLS = {
    "sector": SECTORS,
    "asset_id": ["001", "01", "1", "X", "x", "é", "😀", "ｚ", "", None, *"ABCDEFGH"],
    "asset_name": NAMES,
    "periods_in_portfolio": [0, 3, 3, 3, -1, None],
    "periods_in_benchmark": [0, 3, 3, None],
    "factor": ["Power", "Power ", "Size", "Food, Drink", "", None],
}
TABLE_VALUE_POOLS = {
    "style_rows": {"asset_name": ["Alpha", "", " ", None]},
    "daily_rows": {"row_label": DATE_LABELS + NON_DATE_LABELS},
    "factor_rows": {
        "parent_node": ["/Industry", "/Risk Indices", "/Country", "/Industry/x", None]
    },
    "summary_rows": {
        "row_label": [
            *(
                "Active Share",
                "Active Risk",
                "Predicted Beta",
                "Total Active",
                "Total Active",
            ),
            *(
                "Allocation",
                "Selection",
                "Currency",
                "World",
                "currency",
                '#a,"b"\\',
                "",
                None,
            ),
        ]
    },
    "country_rows": {
        "parent_node": [
            *("/", "/Europe", "/Canada") * 4,
            *("/China", "/U.S.", "/Far Away", "/Sud-Océan", "/EuropeX"),
            *(
                "/Europe/FRA",
                "/Europe/FRA/Main/x",
                "/Europe/",
                "//",
                "Europe",
                "",
                None,
            ),
        ],
        "asset_id": [
            "FRA",
            "CHN",
            "CHX",
            "NAM",
            "KOR",
            "fra",
            "ZZZ",
            "U.S.",
            "Europe",
            "",
            None,
        ],
    },
}
COUNTRIES = [
    ("FRA", "France ", "FR", 250),
    ("CHN", "China", "CN", 156),
    ("CHX", " China ", None, None),
    ("NAM", "Namibia", "NA", 516),
    ("KOR", 'Korea, "South"', "KR", 410),
]
EXTRA_HEADERS = {
    "sector_positioning": ["Beta", "Name", "Active Exposure"],
    "factors_risk": [
        *(
            f"Net Period Forecast {name} Active Risk Contribution"
            for name in ("A, B", "World")
        ),
        *("Net Period Forecast Active", "Remark"),
    ],
    "factors_return_decomp_by_factor": [
        f"{name} Return Net Contribution (% {span})"
        for name in ("Timing", "Period", "world")
        for span in ("Period", "Period Cumulative")
    ],
}
NAMING_CONFIGS = [
    {"settings": "S 1"},
    {"settings": "S 1", "trailing_name": "vs B", "prefix_name": "unused"},
    {"settings": "S+2", "prefix_name": "Pre", "filename_prefix": "unused"},
    {"settings": "S 1", "filename_prefix": "v#2"},
    {"folder_name": "Shared & Co"},
]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write all input tables as Parquet files."""
    rng = Random(seed)
    portfolios = [
        _generate_portfolio(rng, portfolio_id, code)
        for portfolio_id, code in enumerate(PORTFOLIO_CODES, start=1)
    ]
    tables = {
        "portfolios": portfolios,
        "benchmark_members": _generate_benchmark_members(rng),
        "country_codes": [
            dict(zip(TABLE_SCHEMAS["country_codes"], row)) for row in COUNTRIES
        ],
        "export_files": _generate_files(rng, portfolios),
        "exposure_history": _generate_history(rng),
        "extended_exports": _generate_extended_files(rng, portfolios),
        "history_sheets": _generate_manual_sheets(rng, portfolios),
    }
    for name in TABLE_SCHEMAS:
        rows = tables[name] if name in tables else _generate_table_rows(rng, name)
        rng.shuffle(rows)
        pq.write_table(create_arrow_table(name, rows), output_dir / f"{name}.parquet")


def _random_cell(rng: Random, table: str, column: str):
    pool = TABLE_VALUE_POOLS.get(table, {}).get(column) or COLUMN_VALUE_POOLS.get(
        column
    )
    if pool:
        return rng.choice(pool)
    if TABLE_SCHEMAS[table][column] == "double":
        return rng.choice(NUMBERS) if rng.random() < 0.95 else None
    pool = rng.choices([UNPARSEABLE_VALUES, PERCENT_STRINGS, None], weights=[1, 2, 2])[
        0
    ]
    return rng.choice(pool) if pool else f"{rng.uniform(-3, 3):.2f}%"


def _random_timestamp(rng: Random, as_of: date) -> datetime:
    midnight = datetime(as_of.year, as_of.month, as_of.day, tzinfo=timezone.utc)
    return midnight + timedelta(
        days=rng.choice([0, 1, 8, 9]), microseconds=rng.choice([-1, 0])
    )


def _generate_table_rows(rng: Random, table: str) -> list[dict]:
    is_restated = table in ("style_rows", "sector_rows")
    exports = [
        {"portfolio_id": portfolio_id, "as_of": as_of, "report": report}
        for portfolio_id in (1, 2, 3, 4, 5, 99)
        for as_of in AS_OF_DATES
        for report, layout in LAYOUTS.items()
        if layout.table == table and rng.random() < 0.85
    ]
    rows = []
    for export in exports:
        layout = LAYOUTS[export["report"]]
        num_deliveries = rng.randint(1, 3) if is_restated else 1
        for exported_at in sorted(
            {_random_timestamp(rng, export["as_of"]) for _ in range(num_deliveries)}
        ):
            num_rows = rng.choice([1, 2, 6, 12, 40])
            for row_no in rng.sample([*range(num_rows + 2), 63, 64, 2**40], num_rows):
                cells = {
                    c: _random_cell(rng, table, c)
                    for c in (*layout.headers, *layout.positions)
                }
                num_copies = rng.choice([1, 1, 3]) if is_restated else 1
                rows += [
                    {**export, "exported_at": exported_at, "row_no": row_no, **cells}
                ] * num_copies
    return rows + _build_edge_case_assets(rows) if table == "asset_rows" else rows


def _build_edge_case_assets(rows: list[dict]) -> list[dict]:
    """Build cases that sampling rarely yields: a cloned portfolio and an asset held every month."""
    cloned_rows = [
        {**row, "portfolio_id": 6} for row in rows if row["portfolio_id"] == 1
    ]
    lot = {
        "report": LOTS_REPORT,
        "asset_id": "A",
        "asset_name": "Alpha",
        "sector": "Power",
    }
    return cloned_rows + [
        {**rows[0], **lot, "portfolio_id": 7, "as_of": as_of} for as_of in AS_OF_DATES
    ]


def _generate_portfolio(rng: Random, portfolio_id: int, code: str) -> dict:
    reports = {}
    for report in [*LAYOUTS, "as_return_decomp", "Brand New"]:
        sub_tables = {
            "detail": rng.choice([{}, {"skiprows": 2}, {"skiprows": 2, "end_row": -1}])
        }
        if rng.random() < 0.1:
            sub_tables["detail"] |= rng.choice([{"start_col": 1}, {"end_col": -1}])
        for name in rng.sample(["summary", "Summary", "recent"], rng.randint(0, 2)):
            bounds = rng.sample(["start_row", "end_row", "start_col", "end_col"], 2)
            sub_tables[name] = {
                bound: rng.choice([-99, -2, 0, 1, 3, 99]) for bound in bounds
            }
            sub_tables[name]["skiprows"] = rng.choice([0, 2, 3, 500])
        if rng.random() < 0.95:
            reports[report] = {
                "filename": report,
                **rng.choice(NAMING_CONFIGS),
                "sub_tables": sub_tables,
            }
    return {
        "portfolio_id": portfolio_id,
        "portfolio_code": code,
        "portfolio_prefix": f'p,"{portfolio_id % 9}',
        "portfolio_name": rng.choice(["Fund, One", "Fund, One", ' "Two" ', None]),
        "profile": ["standard", "standard", "domestic", "aggregate"][portfolio_id % 4],
        "enabled": portfolio_id != 5,
        "sector_history": portfolio_id % 3 != 0,
        "reports_json": json.dumps(reports, indent=rng.choice([None, 1])),
    }


def _generate_benchmark_members(rng: Random) -> list[dict]:
    return [
        {
            "portfolio_id": portfolio_id,
            "benchmark_name": name,
            "priority": BENCHMARKS.index(name) // 2,
        }
        for portfolio_id in (*range(1, len(PORTFOLIO_CODES) + 1), 99)
        for name in rng.choices(BENCHMARKS, k=rng.choice([0, 1, 1, 1, 3]))
    ]


def _generate_history(rng: Random) -> list[dict]:
    dates = [
        *AS_OF_DATES,
        date(2021, 12, 31),
        date(2022, 1, 31),
        date(2022, 2, 10),
        RUN_DATE,
    ]
    return [
        {
            "portfolio_id": portfolio_id,
            "as_of": as_of,
            "history_kind": kind,
            "item_name": rng.choice(names),
            "exposure": rng.choice([*NUMBERS, None]),
        }
        for portfolio_id in (1, 2, 3, 5, 7, 99)
        for kind, names in (
            ("style", [*STYLE_TO_COLUMN, "SIZE", None]),
            ("sector", SECTORS),
        )
        for as_of in rng.sample(dates, rng.randint(1, 7))
        for _ in range(rng.randint(1, 9))
    ]


def _generate_files(rng: Random, portfolios: list[dict]) -> list[dict]:
    text_by_path = {}
    for portfolio in portfolios:
        for report, report_config in json.loads(portfolio["reports_json"]).items():
            text_by_path |= _generate_exports(
                rng, portfolio["portfolio_code"], report, report_config
            )
        text_by_path |= _generate_legacy_files(
            rng, portfolio["portfolio_code"], portfolio["portfolio_prefix"]
        )
    return _build_file_rows(rng, text_by_path)


def _generate_extended_files(rng: Random, portfolios: list[dict]) -> list[dict]:
    text_by_path = {}
    for portfolio in portfolios:
        for report, report_config in json.loads(portfolio["reports_json"]).items():
            if report in EXTRA_HEADERS and rng.random() < 0.8:
                path_prefix = _build_export_prefix(
                    portfolio["portfolio_code"], report_config, date(2023, 12, 31)
                )
                extra_headers = rng.sample(EXTRA_HEADERS[report], 2)
                text_by_path[f"{path_prefix}1.csv"] = _generate_export_text(
                    rng, LAYOUTS[report], report_config, extra_headers
                )
    return _build_file_rows(rng, text_by_path)


def _generate_manual_sheets(rng: Random, portfolios: list[dict]) -> list[dict]:
    dates = [
        *map(str, AS_OF_DATES),
        "2022-01-31 00:00:00",
        "2022-01-31 12:00:00",
        *NON_DATE_LABELS[-3:],
    ]
    cell_values = [*NUMBERS, " +3e-05 ", "1.25%", "inf", "0,5", *UNPARSEABLE_VALUES[:4]]
    text_by_path = {}
    for prefix in [
        *(portfolio["portfolio_prefix"] for portfolio in portfolios),
        "unknown",
    ]:
        for suffix, names in (
            ("facs_final", [*STYLE_TO_COLUMN, ""]),
            ("sector_active_weight", SECTORS),
        ):
            header = [
                rng.choice(["Date", "Date", ""]),
                *rng.choices([*names, "Date"], k=4),
            ]
            lines = [
                [
                    rng.choice(dates),
                    *rng.choices(cell_values, k=rng.choice([4, 4, 4, 2, 5])),
                ]
                for _ in range(rng.choice([0, 4, 12]))
            ]
            path = f"kept/{prefix}_{suffix}{rng.choice(['.csv'] * 5 + ['.CSV'])}"
            text_by_path[path] = _render_csv(
                rng, [header, *lines][: rng.choice([0, *[99] * 9])]
            )
    return _build_file_rows(rng, text_by_path)


def _build_file_rows(rng: Random, text_by_path: dict[str, str]) -> list[dict]:
    return [
        {
            "file_path": path,
            "modified_at": _random_timestamp(rng, RUN_DATE),
            "file_text": text,
        }
        for path, text in text_by_path.items()
    ]


def _generate_exports(
    rng: Random, code: str, report: str, report_config: dict
) -> dict[str, str]:
    layout = LAYOUTS.get(report, LAYOUTS["beta"])
    dates = [RUN_DATE, PRIOR_DATE] if layout.table == "country_rows" else [RUN_DATE]
    dates += rng.choices([[], [PRIOR_DATE], ["2023-02-30"]], [8, 1, 1])[0]
    suffixes = ["9.csv", "10.csv", ".csv", "1#2.csv", "9.csv", "z.CSV", "z/1.csv"]
    return {
        _build_export_prefix(code, report_config, as_of)
        + suffix: _generate_export_text(rng, layout, report_config)
        for as_of in dates
        for suffix in rng.sample(suffixes, rng.choice([1, 2, 3]))
    }


def _generate_export_text(
    rng: Random,
    layout: ReportLayout,
    report_config: dict,
    extra_headers: Sequence[str] = (),
) -> str:
    """Generate an export's CSV text, adding a decoy column wherever the catalog slices one off."""
    detail_config = report_config["sub_tables"]["detail"]
    decoy_headers = layout.required_headers[-1:]
    leading_headers = decoy_headers * ("start_col" in detail_config)
    trailing_headers = [*extra_headers, *decoy_headers * ("end_col" in detail_config)]
    return _generate_file_text(
        rng, layout, detail_config.get("skiprows", 0), leading_headers, trailing_headers
    )


def _generate_legacy_files(rng: Random, code: str, prefix: str) -> dict[str, str]:
    text_by_path = {}
    for day in rng.sample(
        ["20230630", "20230714", "20230731", "20230831", "20230930"], 4
    ):
        path = f"saved/{day}/{prefix}_sector_positioning.csv"
        text_by_path[path] = _generate_file_text(
            rng, LAYOUTS["sector_positioning"], 0
        ).replace("%", "e-2")
    for folder in (f"2020-12-31_{code} STYLE", f"2021-03-31_{code}X STYLE"):
        for name in rng.sample(
            ["Facs exposure vs BMK#1", "a Facs exposure vs BMK", "Draft"], 2
        ):
            text_by_path[f"archive/{folder}/{name}.csv"] = _generate_file_text(
                rng, LAYOUTS["facs"], 11
            )
    return text_by_path


def _build_export_prefix(code: str, report_config: dict, as_of: date | str) -> str:
    folder = f"{code} {report_config.get('settings')}"
    stem = f"{code}_{report_config['filename']}"
    if "trailing_name" in report_config:
        folder = f"{code} {report_config['trailing_name']} {report_config['settings']}"
    elif "prefix_name" in report_config:
        folder = f"{report_config['prefix_name']} {folder}"
    elif "filename_prefix" in report_config:
        stem = f"{code}_{report_config['filename_prefix']}_{report_config['filename']}"
    elif "folder_name" in report_config:
        folder = report_config["folder_name"]
        stem = report_config["filename"]
    return f"exports/{as_of}/{as_of}_{folder}/{as_of}_{stem}#"


def _generate_file_text(
    rng: Random,
    layout: ReportLayout,
    num_preamble_lines: int,
    leading_headers: Sequence[str] = (),
    trailing_headers: Sequence[str] = (),
) -> str:
    columns = [
        *layout.headers.items(),
        *((column, "Client") for column in layout.positions),
    ]
    value_column = columns[-1][0]
    defect = rng.choice(
        ["swapped", "repeated", "absent", "cut", "late", *["none"] * 15]
    )
    if defect == "swapped":
        rng.shuffle(columns)
    elif defect == "repeated":
        columns.append(rng.choice(columns))
    elif defect == "absent":
        columns.pop()
    columns = [
        *((value_column, name) for name in leading_headers),
        *columns,
        *((value_column, name) for name in trailing_headers),
    ]

    lines = [
        rng.choice([[], ["Note:", "a, b"]])
        for _ in range(num_preamble_lines + (defect == "late"))
    ]
    lines += [[]] * rng.choice([0, 0, 1]) + [[header for _, header in columns]]
    for _ in range(rng.choice([0, 3, 12, 12, 25])):
        cells = [_random_cell(rng, layout.table, column) for column, _ in columns]
        lines.append(
            rng.choices([cells, cells[:-1], [*cells, ""], [], [" "]], [16, 1, 1, 1, 1])[
                0
            ]
        )
    return _render_csv(rng, lines[:num_preamble_lines] if defect == "cut" else lines)


def _render_csv(rng: Random, lines: list[list]) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerows(lines)
    body = buffer.getvalue().rstrip(rng.choice(["", "\r\n"]))
    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + body
