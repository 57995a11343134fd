"""Tests for export file discovery and parsing, using synthetic files with malformed lines."""

import json
from itertools import product

import pytest

from tests.support import AS_OF, values
from tiltbook.plans.loading import parse_and_validate_exports, read_current_exports
from tiltbook.sources import binding, discovery, sheets
from tiltbook.sources.catalog import explode_catalog_reports

SECTORS_CSV = (
    "Report:,Sectors\r\nPortfolio:,P0\r\n\r\n"
    "Active Exposure,Name,Portfolio Exposure,Benchmark Exposure,Name,Beta\r\n"
    "1.50%,Energy,6%,4.5%,Other,1.1\r\n"
    'N/A,"Food, ""Drink""",4%,1%,,2%\r\n'
    "\r\n"
    "1%,Broken,2%,3%,4%,5%,\r\n"
    "2%, Utilities "
)


def build_export_path(folder: str, name: str, day: object = AS_OF) -> str:
    return f"exports/{day}/{day}_{folder}/{day}_{name}"


@pytest.fixture
def catalog(table):
    def build(entries: dict):
        rows = [("P_0", json.dumps(entries))]
        return explode_catalog_reports(
            table("portfolios", "portfolio_code reports_json", rows)
        )

    return build


@pytest.fixture
def export(table, catalog):
    def build(text: str, sub_tables: dict):
        entry = {"folder_name": "All", "filename": "F", "sub_tables": sub_tables}
        files_df = table(
            "export_files",
            "file_path file_text",
            [(build_export_path("All", "F#1.csv"), text)],
        )
        return read_current_exports(catalog({"sector_positioning": entry}), files_df)

    return build


def test_discovers_files_for_each_naming_convention(table, catalog):
    naming_options = {
        build_export_path("P_0 vs B S", "P_0_F#.csv"): {
            "trailing_name": "vs B",
            "prefix_name": "unused",
        },
        build_export_path("Pre P_0 S", "P_0_F#.csv"): {
            "prefix_name": "Pre",
            "filename_prefix": "unused",
        },
        build_export_path("P_0 S", "P_0_#2_F#.csv"): {"filename_prefix": "#2"},
        build_export_path("P_0 S", "P_0_F#a#b.csv"): {"folder_name": "unused"},
    }
    entries = {
        path: {"filename": "F", "settings": "S", **options}
        for path, options in naming_options.items()
    }
    entries[build_export_path("All .*", "F#.csv")] = {
        "filename": "F",
        "folder_name": "All .*",
    }
    files_df = table("export_files", "file_path", entries)
    discovered_df = discovery.discover_exports(files_df, catalog(entries))
    assert values(discovered_df, "report file_path") == sorted(zip(entries, entries))

    all_files_df = files_df.union(
        table("export_files", "file_path", [(build_export_path("P_0 S", "G#.csv"),)])
    )
    candidates_df = discovery.prefilter_files_by_suffix(all_files_df, catalog(entries))
    assert values(candidates_df, "file_path") == values(files_df, "file_path")


def test_selects_lexicographic_max_path_and_ignores_near_matches(table, catalog):
    current_path, superseded_path = build_export_path(
        "All", "F#9.csv"
    ), build_export_path("All", "F#10.csv")
    unmatched_paths = [
        *(
            build_export_path("All", name)
            for name in ("F#z.CSV", "F#z.csv.bak", "F#z/1.csv", "F.csv", "FF#.csv")
        ),
        build_export_path("All", "F#1.csv", day="2024-02-30"),
        build_export_path("All", "F#1.csv").replace(f"{AS_OF}_F", "2024-01-01_F"),
    ]
    files_df = table(
        "export_files", "file_path", [current_path, superseded_path, *unmatched_paths]
    )
    reports_df = catalog({"beta": {"filename": "F", "folder_name": "All"}})
    discovered_df = discovery.discover_exports(files_df, reports_df)
    assert values(discovered_df, "file_path candidates") == [(current_path, 2)]
    unused_files = dict(
        values(
            discovery.find_unused_files(files_df, reports_df), "file_path current_path"
        )
    )
    assert unused_files == {
        superseded_path: current_path,
        **dict.fromkeys(unmatched_paths),
    }


def test_maps_columns_to_first_matching_header(export):
    sub_tables_df = binding.add_header_status(
        sheets.open_sub_tables(export(SECTORS_CSV, {"detail": {"skiprows": 3}}))
    )
    assert values(sub_tables_df, "status missing_headers") == [("ok", 0)]
    rows_df = binding.build_row_table(
        sheets.split_into_blocks(sub_tables_df), "sector_rows"
    )
    assert values(rows_df, "row_no sector active_exposure portfolio_exposure") == [
        (0, "Energy", "1.50%", "6%"),
        (1, 'Food, "Drink"', None, "4%"),
        (2, " Utilities ", "2%", None),
    ]


def test_scales_undeclared_columns_uniformly_and_flags_missing_headers(export):
    def collect_undeclared_cells(text: str, skiprows: int):
        blocks_df = parse_and_validate_exports(
            export(text, {"detail": {"skiprows": skiprows}})
        )
        return values(
            binding.undeclared_cells(blocks_df), "row_no header cell figure status"
        )

    assert collect_undeclared_cells(SECTORS_CSV, skiprows=3) == [
        (0, "Beta", "1.1", 0.011, "ok"),
        (0, "Name", "Other", None, "ok"),
        (1, "Beta", "2%", 0.02, "ok"),
    ]
    assert collect_undeclared_cells(
        "Allocation,Count\n0.11,7\n0.12%,up 5%", skiprows=0
    ) == [
        (0, "Allocation", "0.11", 0.0011, "missing_headers"),
        (0, "Count", "7", 7.0, "missing_headers"),
        (1, "Allocation", "0.12%", 0.0012, "missing_headers"),
        (1, "Count", "up 5%", None, "missing_headers"),
    ]


def test_ragged_line_numbers_are_relative_to_file_start(export):
    ragged_df = sheets.find_ragged_lines(
        export(SECTORS_CSV, {"detail": {"skiprows": 2}})
    )
    assert values(ragged_df, "line_no problem cells_found") == [
        (8, "too_long", 7),
        (9, "too_short", 2),
    ]


def test_row_ranges_follow_python_slice_semantics_across_blocks(export):
    bounds = list(product([None, -9, -2, 0, 1, 6, 2**31 - 1], repeat=2))
    sub_tables = {
        str(index): {"start_row": start, "end_row": end}
        for index, (start, end) in enumerate(bounds)
    }
    sub_tables_df = sheets.open_sub_tables(
        export("\n".join("h0123456"), sub_tables), names=None
    )
    rows_df = sheets.explode_block_rows(
        sheets.split_into_blocks(sub_tables_df, size=3), ["sub_table"]
    )
    assert values(rows_df, "sub_table row_no cells") == sorted(
        (str(index), row_no, [str(row_no)])
        for index, (start, end) in enumerate(bounds)
        for row_no in range(7)[start:end]
    )
