"""End-to-end tests for the batch jobs, run via the CLI on a directory of synthetic exports."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.support import AS_OF, read_csv_files, to_local_path, values
from tiltbook.cli import main
from tiltbook.plans import dashboard_run, refresh
from tiltbook.plans.country_run import run_comparison_sheets
from tiltbook.plans.histories import Histories
from tiltbook.plans.holdings_load import load_holdings
from tiltbook.plans.loading import RunInputs
from tiltbook.queries.exports import (
    PRIOR_DATE,
    RUN_DATE,
    export_line_quarantine,
    subtable_slice,
)
from tiltbook.queries.runs import country_comparison_run
from tiltbook.queries.streams import stream_export_ingest
from tiltbook.session import with_settings
from tiltbook.sources.catalog import read_catalog_files
from tiltbook.sources.files import read_file_tree
from tiltbook.sources.layouts import LAYOUTS
from tiltbook.storage.editions import get_current_version_path

PRIOR_AS_OF = date(2023, 12, 31)
DATE_ARGS = ["--as-of", str(AS_OF), "--prior-as-of", str(PRIOR_AS_OF)]


def build_header(report: str) -> str:
    return ",".join(LAYOUTS[report].required_headers)


def make_catalog_entry(report: str, skiprows: int = 0) -> dict:
    return {
        "settings": "A+B 100%",
        "filename": report,
        "sub_tables": {"detail": {"skiprows": skiprows}},
    }


def build_export_path(report: str, as_of: date = AS_OF, ending: str = "1.csv") -> str:
    return f"exports/{as_of}/{as_of}_P 1 A+B 100%/{as_of}_P 1_{report}#{ending}"


COUNTRY_TREE_HEADER = f"{build_header('country_exposure')}\n,Total\n"
EXPORT_FILES = {
    build_export_path(
        "port_sum"
    ): "Client Name:,Example\r\nActive Share,55%\r\nPredicted Beta,1.1\r\n",
    build_export_path(
        "port_sum", ending="2.txt"
    ): "Client Name:,Example\nActive Share,1%\n",
    build_export_path("beta"): "Day,Other\nMean,0.9\n",
    build_export_path("sector_positioning", ending="10.csv"): "superseded",
    build_export_path("sector_positioning", ending="9.csv"): (
        f"\N{BYTE ORDER MARK}Report:,Sectors\n\n\n{build_header('sector_positioning')}\n"
        'Énergie,6%,4.5%,1.5%\n"Food, Drink",4%,1%,N/A\n\nBroken,1%,2%,3%,4%\nUtilities,2%\n'
    ),
    build_export_path("country_exposure"): f"{COUNTRY_TREE_HEADER}/Others,NAM,5%,2%\n",
    build_export_path(
        "country_exposure", PRIOR_AS_OF
    ): f"{COUNTRY_TREE_HEADER}/Others,NAM,5%,3%\n",
    "kept/one_sector_active_weight.csv": f",Énergie,Mining\n{PRIOR_AS_OF},0.01,\n{AS_OF},0.5,0.5\n",
    "kept/one_facs_final.csv": f"Date,Growth\n{PRIOR_AS_OF},0.3\n",
    "saved/20240131/one_sector_positioning.csv": "Name,Active Exposure\nPower,0.5\n",
    "saved/20240229/one_sector_positioning.csv": (
        'Name,Active Exposure\n"Food, Drink",2e-3\nPower,x\n'
    ),
    "archive/2020-12-31_P 1 OLD/Facs exposure vs BMK.csv": (
        "\n" * 11 + "Asset Name,FaCS Size - Active\n,2\n"
    ),
    "archive/2020-12-31_P 9 OLD/Facs exposure vs BMK.csv": "retired",
}
COUNTRY_LOOKUP_CSV = "\N{BYTE ORDER MARK}Country,Alpha-2 code,Alpha-3 code,Numeric\nNamibia ,NA,NAM,516\n"
CATALOG = {
    "one": {
        "portfolio_code": "P 1",
        "portfolio_name": "Fund, One",
        "tables": {
            "sector_positioning": make_catalog_entry("sector_positioning", skiprows=2),
            **{
                name: make_catalog_entry(name)
                for name in ("port_sum", "beta", "specific", "country_exposure")
            },
        },
        "sector_history": True,
    },
    "2": {"portfolio_code": "P 2", "profile": "aggregate", "tables": {}},
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner that executes a CLI command and returns the published version, if any."""
    sources = {
        "catalog.json": json.dumps(CATALOG),
        "benchmarks.json": json.dumps({"Asia/Pacific": ["one", 2], "World": ["one"]}),
        "countries.csv": COUNTRY_LOOKUP_CSV,
    }
    root = tmp_path / "in put"
    for name, text in {**EXPORT_FILES, **sources}.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    input_args = [f"--{Path(name).stem}={root / name}" for name in sources] + [
        f"--files={root}"
    ]

    def run_command(*arguments: str, publishes: bool = True) -> Path | None:
        output_dir = str(tmp_path / "out put")
        main([*input_args, *arguments, *(["--out", output_dir] if publishes else [])])
        return (
            to_local_path(get_current_version_path(spark, output_dir))
            if publishes
            else None
        )

    return run_command


def read_csv_records(folder: Path, columns: str) -> list[tuple]:
    """Return the selected columns of every data row in the CSV files under a folder."""
    return [
        tuple(line[header.index(name)] for name in columns.split())
        for header, *lines in read_csv_files(folder)
        for line in lines
    ]


def test_dashboard_rerun_recovers_from_interruption(spark, run, tmp_path, monkeypatch):
    history_args = ["--histories", str(tmp_path / "histories")]
    run("start-histories", *history_args, publishes=False)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(dashboard_run, "mark_run_date", interrupt)
        run("dashboard", *DATE_ARGS, *history_args)
    with pytest.raises(FileNotFoundError):
        get_current_version_path(spark, str(tmp_path / "out put"))

    version_dir = run("dashboard", *DATE_ARGS, *history_args, "--folder-per-portfolio")
    assert (version_dir / "analysis_date.txt").read_text() == str(AS_OF)
    manifest_cols = "portfolio_id output_name row_count control_total"
    interrupted_dir = version_dir.parent / "edition=000001"
    assert read_csv_records(
        version_dir / "manifest", manifest_cols
    ) == read_csv_records(interrupted_dir / "manifest", manifest_cols)
    positioning_dir = version_dir / "sector_positioning/portfolio_prefix=one"
    assert read_csv_records(positioning_dir, "row_no sector active_exposure") == [
        ("0", "Énergie", "0.015"),
        ("1", "Food, Drink", ""),
        ("2", "Utilities", ""),
    ]
    assert read_csv_records(version_dir / "load_problems", "report problem") == [
        ("beta", "missing_headers"),
        ("specific", "missing"),
    ]
    check_copy_dir = next(
        version_dir.glob("check/*/copy_name=one_sector_positioning.csv")
    )
    assert read_csv_files(check_copy_dir)[0][2:] == [
        ["Food, Drink", "4%", "1%", "N/A"],
        ["Utilities", "2%", "", ""],
    ]

    histories = Histories.at(spark, history_args[1])
    assert values(histories.styles.read(), "as_of style exposure") == [
        (PRIOR_AS_OF, "Growth", 0.3)
    ]
    assert values(histories.sectors.read(), "as_of sector active_exposure") == [
        (PRIOR_AS_OF, "Énergie", 0.01),
        (AS_OF, "Food, Drink", None),
        (AS_OF, "Utilities", None),
        (AS_OF, "Énergie", 0.015),
    ]


def test_strict_run_fails_and_writes_only_load_problems(run, tmp_path):
    with pytest.raises(dashboard_run.IncompleteExportsError, match="2 problems"):
        run(
            "dashboard",
            *DATE_ARGS,
            "--histories",
            str(tmp_path / "histories"),
            "--strict",
        )
    assert [path.name for path in tmp_path.glob("out put/*/*")] == ["load_problems"]
    assert not (tmp_path / "histories").exists()


def test_history_charts_include_repaired_date(run, tmp_path):
    holdings_csv = (
        f"{build_header('specific')}\n1,Alpha,Mining,1,1,2%\n2,Bravo,Mining,1,1,1%\n"
    )
    (tmp_path / "in put" / build_export_path("specific")).write_text(holdings_csv)
    history_args = ["--histories", str(tmp_path / "histories")]
    run("start-histories", *history_args, publishes=False)
    run("repair-sectors", "--as-of", str(AS_OF), *history_args, publishes=False)
    with pytest.raises(SystemExit, match="holds histories already"):
        run("start-histories", *history_args, publishes=False)
    version_dir = run("history-charts", *history_args)
    assert read_csv_files(version_dir / "sector_history") == [
        [
            ["Date", "Mining", "Énergie"],
            [str(PRIOR_AS_OF), "", "0.01"],
            [str(AS_OF), "0.03", ""],
        ]
    ]
    assert read_csv_records(version_dir / "style_history", "growth_exp size_exp") == [
        ("0.3", "")
    ]


def test_every_enabled_portfolio_gets_a_scorecard(run):
    version_dir = run("scorecards", "--as-of", str(AS_OF))
    scorecards = read_csv_records(
        version_dir / "scorecards",
        "portfolio_code portfolio_name active_share predicted_beta",
    )
    assert sorted(scorecards) == [
        ("P 1", "Fund, One", "0.55", "1.1"),
        ("P 2", "", "", ""),
    ]
    assert read_csv_records(version_dir / "load_problems", "report problem") == [
        ("beta", "missing_headers")
    ]


def test_wide_option_pivots_betas_by_portfolio(run, tmp_path):
    (tmp_path / "in put" / build_export_path("beta")).write_text(
        f"{build_header('beta')}\nMean,0.9\n"
    )
    version_dir = run("scorecards", "--as-of", str(AS_OF), "--wide")
    assert read_csv_files(version_dir / "beta_sheets") == [
        [["Fund, One (P 1)"], ["0.9"]]
    ]


def test_country_tables_are_named_after_their_benchmark(run):
    version_dir = run("countries", *DATE_ARGS)
    table_dir = version_dir / "country_comparison/table=Country_Asia_Pacific"
    assert read_csv_records(table_dir, "country weight_change") == [
        ("Others", "-0.01"),
        ("Namibia", "-0.01"),
    ]
    assert read_csv_records(
        version_dir / "members_left_out", "portfolio_id as_of problem"
    ) == [
        ("2", str(PRIOR_AS_OF), "missing"),
        ("2", str(AS_OF), "missing"),
    ]
    assert read_csv_files(
        run("countries", *DATE_ARGS, "--wide") / "country_sheets"
    ) == [
        [
            ["Region", "Country", "Fund, One (P 1)", "Fund, One (P 1) Change"],
            ["Others", "Others", "0.02", "-0.01"],
            ["Others", "Namibia", "0.02", "-0.01"],
        ]
    ]


def test_comparison_sheets_match_long_format_sorted_by_member_name(
    spark, medium_dir, tmp_path
):
    inputs = RunInputs.from_tables(spark, medium_dir)
    sheets_df = run_comparison_sheets(
        inputs, RUN_DATE, PRIOR_DATE, str(tmp_path), members_per_sheet=3
    )
    unpivoted_rows = [
        (
            row.benchmark_name,
            row.sort_no,
            row.country,
            row[f"weight_0{slot}"],
            row[f"change_0{slot}"],
        )
        for row in sheets_df.orderBy("benchmark_name", "sort_no", "sheet_no").collect()
        for slot in (1, 2, 3)
        if row[f"member_0{slot}"] is not None
    ]
    long_df = country_comparison_run(spark, medium_dir).join(
        inputs.portfolios, "portfolio_id"
    )
    expected_df = long_df.orderBy(
        "benchmark_name",
        "sort_no",
        long_df.portfolio_name.asc_nulls_last(),
        "portfolio_id",
    )
    columns = ["benchmark_name", "sort_no", "country", "active_weight", "weight_change"]
    assert unpivoted_rows == expected_df.select(*columns).collect()


def test_shared_check_files_keep_each_copy_contiguous_and_ordered(run):
    lines = [
        line
        for file in read_csv_files(run("check-copies", "--as-of", str(AS_OF)))
        for line in file
    ]
    assert [line[3:] for line in lines if line[1] == "beta"] == [
        ["one_beta.csv", "header", "Day", "Other"],
        ["one_beta.csv", "0", "Mean", "0.9"],
    ]


def test_sector_backfill_writes_a_date_by_sector_sheet(spark, run, tmp_path):
    histories_dir = str(tmp_path / "histories")
    version_dir = run(
        "backfill-sectors",
        "--first=2024-01-31",
        "--last=2024-03-01",
        "--into-histories",
        histories_dir,
    )
    assert read_csv_files(version_dir / "sector_history") == [
        [
            ["Date", "Food, Drink", "Power"],
            ["2024-01-31", "", "0.5"],
            ["2024-02-29", "0.002", ""],
        ]
    ]
    assert read_csv_records(version_dir / "missing_months", "as_of") == [
        ("2024-03-31",)
    ]
    assert Histories.at(spark, histories_dir).sectors.read().count() == 3


def test_style_backfill_reports_unknown_folders(spark, run, tmp_path):
    histories_dir = str(tmp_path / "histories")
    version_dir = run("backfill-styles", "--into-histories", histories_dir)
    assert read_csv_records(
        version_dir / "style_history", "as_of size_exp growth_exp"
    ) == [("2020-12-31", "2.0", "")]
    assert read_csv_records(version_dir / "unknown_folders", "portfolio_code") == [
        ("P 9",)
    ]
    assert Histories.at(spark, histories_dir).styles.read().count() == 8


def test_reloading_holdings_replaces_rows_and_quarantine(spark, table, tmp_path):
    def load_exports(csv_by_date: dict[date, str]):
        catalog = [("P 1", json.dumps({"specific": make_catalog_entry("specific")}))]
        files = [
            (build_export_path("specific", as_of), text)
            for as_of, text in csv_by_date.items()
        ]
        tables = {
            "portfolios": table("portfolios", "portfolio_code reports_json", catalog),
            "export_files": table("export_files", "file_path file_text", files),
        }
        holdings = load_holdings(RunInputs(spark, tables.get), str(tmp_path))
        return (
            values(
                holdings.typed.read(), "as_of asset_id periods_in_portfolio bad_cells"
            ),
            values(holdings.quarantine.read(), "as_of problem cell_text"),
        )

    loadable_csv = f"{build_header('specific')}\n007,Alpha,Power,1.5,3,n.m.,2%\n"
    assert load_exports({PRIOR_AS_OF: loadable_csv, AS_OF: loadable_csv}) == (
        [(PRIOR_AS_OF, "007", None, 1), (AS_OF, "007", None, 1)],
        [(PRIOR_AS_OF, "unreadable_cell", "n.m."), (AS_OF, "unreadable_cell", "n.m.")],
    )
    assert load_exports({AS_OF: "Asset Id\n007\n"}) == (
        [(PRIOR_AS_OF, "007", None, 1)],
        [(PRIOR_AS_OF, "unreadable_cell", "n.m."), (AS_OF, "missing_headers", None)],
    )


def test_rerun_does_not_duplicate_quarantined_rows(spark, small_dir, tmp_path):
    first_df, second_df = (
        export_line_quarantine(spark, small_dir, str(tmp_path)) for _ in range(2)
    )
    assert 0 < first_df.count() == second_df.count()
    assert (
        spark.read.parquet(get_current_version_path(spark, str(tmp_path))).count()
        == first_df.count()
    )


def test_query_validates_and_uses_cli_date_arguments(
    spark, small_dir, tmp_path, capsys
):
    query_args = [
        "--tables",
        small_dir,
        "query",
        "missing_reports",
        "--out",
        str(tmp_path),
    ]
    with pytest.raises(SystemExit, match="needs --as-of"):
        main(query_args)
    with pytest.raises(SystemExit, match="takes no --last"):
        main([*query_args, *DATE_ARGS, f"--last={AS_OF}"])
    main([*query_args, *DATE_ARGS])
    main(["current", "--out", str(tmp_path)])
    missing_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert set(values(missing_df, "as_of")) == {(PRIOR_AS_OF,), (AS_OF,)}


def test_error_message_names_missing_input(spark, tmp_path):
    with pytest.raises(SystemExit, match="portfolios"):
        main(["scorecards", "--as-of", str(AS_OF), "--out", str(tmp_path)])


def test_column_range_selects_one_of_two_adjacent_subtables(spark, run, tmp_path):
    catalog = json.loads(json.dumps(CATALOG))
    catalog["one"]["tables"]["beta"]["sub_tables"]["detail"]["start_col"] = 2
    (tmp_path / "in put/catalog.json").write_text(json.dumps(catalog))
    two_table_csv = (
        f"{build_header('beta')},{build_header('beta')}\nMean,9.9,Mean,1.1\n"
    )
    (tmp_path / "in put" / build_export_path("beta")).write_text(two_table_csv)

    assert read_csv_records(
        run("scorecards", f"--as-of={AS_OF}") / "betas", "mean_beta"
    ) == [("1.1",)]
    copied_lines = [
        line
        for file in read_csv_files(run("check-copies", f"--as-of={AS_OF}"))
        for line in file
    ]
    assert [line[5:] for line in copied_lines if line[1] == "beta"][1:] == [
        ["Mean", "1.1"]
    ]

    tables_dir = tmp_path / "tables"
    portfolios_df = read_catalog_files(spark, str(tmp_path / "in put/catalog.json"))
    portfolios_df.write.parquet(f"{tables_dir}/portfolios.parquet")
    files_df = read_file_tree(spark, str(tmp_path / "in put"), ["exports"])
    files_df.write.parquet(f"{tables_dir}/export_files.parquet")
    sliced_df, ingested_df = (
        query(spark, str(tables_dir)).filter("report = 'beta'")
        for query in (subtable_slice, stream_export_ingest)
    )
    assert values(sliced_df, "col_no cell") == [(2, "Mean"), (3, "1.1")]
    assert values(ingested_df, "row_count filled_cells") == [(1, 2)]


def test_large_export_is_split_into_ordered_part_files_with_headers(
    spark, run, tmp_path
):
    asset_ids = [f"{hash((i, 1)):x}" for i in range(40_000)]
    lines = "".join(f"{asset_id},Alpha,Power,1,1,2%\n" for asset_id in asset_ids)
    (tmp_path / "in put" / build_export_path("specific")).write_text(
        f"{build_header('specific')}\n{lines}"
    )
    dashboard_args = [
        "dashboard",
        *DATE_ARGS,
        "--histories",
        str(tmp_path / "histories"),
    ]
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with with_settings(spark, small_partition_conf):
        shared_dirs = [
            run("check-copies", f"--as-of={AS_OF}"),
            run(*dashboard_args) / "check",
        ]
        partitioned_dir = run(*dashboard_args, "--folder-per-portfolio")

    def read_holdings_parts(folder: Path) -> list[list[list[str]]]:
        lines_per_file = (
            [line[5:] for line in file if line[1] == "specific"]
            for file in read_csv_files(folder)
        )
        return list(filter(None, lines_per_file))

    partition_files = read_csv_files(
        next(partitioned_dir.glob("check/*/copy_name=one_specific.csv"))
    )
    for parts in [*map(read_holdings_parts, shared_dirs), partition_files]:
        assert len(parts) > 1
        assert all(part[0] == LAYOUTS["specific"].required_headers for part in parts)
        assert [line[0] for part in parts for line in part[1:]] == asset_ids


def test_dashboard_includes_undeclared_components_and_columns(run, tmp_path):
    report = "factors_return_decomp_by_factor"
    catalog = {
        "one": {**CATALOG["one"], "tables": {report: make_catalog_entry(report)}}
    }
    (tmp_path / "in put/catalog.json").write_text(json.dumps(catalog))
    timing_prefix = "Timing Return Net Contribution (% Period"
    data_lines = [
        "1%,1%,2024-02-28",
        "2,3%,2024-02-29",
        "4%,7%,2024-03-28",
        "9%,9%,Mean",
    ]
    text = "\n".join(
        [
            f"{timing_prefix}),{timing_prefix} Cumulative),{build_header(report)}",
            *data_lines,
        ]
    )
    (tmp_path / "in put" / build_export_path(report)).write_text(text)

    version_dir = run(
        "dashboard", *DATE_ARGS, "--histories", str(tmp_path / "histories")
    )
    columns = "component is_closing month_start contribution"
    component_rows = read_csv_records(version_dir / "discovered_components", columns)
    assert len({row[0] for row in component_rows}) == 8
    assert [row[1:] for row in component_rows if row[0] == "Timing"] == [
        ("false", "2024-02-01", "0.02"),
        ("false", "2024-03-01", "0.04"),
        ("true", "2024-03-01", "0.07"),
    ]
    assert ("1", "Timing Period", "0.02") in read_csv_records(
        version_dir / "further_columns", "row_no header figure"
    )


def test_consecutive_runs_produce_wide_sheets_and_feed_sector_backfill(run, tmp_path):
    prior_csv = (
        f"\n\n{build_header('sector_positioning')}\nMining,3%,1%,2%\n,1%,0%,1%\n"
    )
    (
        tmp_path / "in put" / build_export_path("sector_positioning", PRIOR_AS_OF)
    ).write_text(prior_csv)
    (tmp_path / "in put" / build_export_path("beta")).write_text(
        f"{build_header('beta')}\nMean,0.9\n"
    )
    history_args = ["--histories", str(tmp_path / "histories")]
    run(
        "dashboard",
        f"--as-of={PRIOR_AS_OF}",
        f"--prior-as-of={PRIOR_AS_OF}",
        *history_args,
    )
    version_dir = run(
        "dashboard", *DATE_ARGS, *history_args, "--wide", "--folder-per-portfolio"
    )

    assert read_csv_files(
        version_dir / "sector_sheets/sheet=one_sector_active_weight"
    ) == [
        [
            ["Date", "Food, Drink", "Mining", "Utilities", "Énergie"],
            [str(PRIOR_AS_OF), "", "0.02", "", ""],
            [str(AS_OF), "", "", "", "0.015"],
        ]
    ]
    assert read_csv_files(version_dir / "beta_sheets") == [
        [["Fund, One (P 1)"], ["0.9"]]
    ]
    assert read_csv_files(version_dir / "country_sheets")[0][2] == [
        "Others",
        "Namibia",
        "0.02",
        "-0.01",
    ]

    range_args = [f"--first={PRIOR_AS_OF}", f"--last={AS_OF}"]
    backfill_dir = run(
        "backfill-sectors", *range_args, "--runs", str(version_dir.parent)
    )
    assert read_csv_records(
        backfill_dir / "sector_history", "Date Mining Power Énergie"
    ) == [
        (str(PRIOR_AS_OF), "0.02", "", ""),
        ("2024-01-31", "", "0.5", ""),
        ("2024-02-29", "", "", ""),
        (str(AS_OF), "", "", "0.015"),
    ]


def test_save_sectors_overwrites_date_even_when_export_is_empty(run, tmp_path):
    range_args = ["--first=2024-01-01", f"--last={AS_OF}"]
    runs_dir = run("save-sectors", *range_args).parent
    empty_export_path = (
        tmp_path / "in put" / build_export_path("sector_positioning", date(2024, 1, 31))
    )
    empty_export_path.parent.mkdir(parents=True)
    empty_export_path.write_text(f"\n\n{build_header('sector_positioning')}\n")
    run("save-sectors", "--first=2024-01-01", "--last=2024-01-31")
    run("save-sectors", *range_args)
    backfill_dir = run("backfill-sectors", *range_args, "--runs", str(runs_dir))
    assert read_csv_records(backfill_dir / "sector_history", "Date Énergie") == [
        ("2024-02-29", ""),
        (str(AS_OF), "0.015"),
    ]
    assert read_csv_records(backfill_dir / "missing_months", "as_of") == []


def test_incremental_refresh_matches_full_run(run, tmp_path, monkeypatch):
    history_args = ["--histories", str(tmp_path / "histories")]
    dashboard_args = [
        "dashboard",
        *DATE_ARGS,
        *history_args,
        "--wide",
        "--folder-per-portfolio",
    ]
    initial_dir = run(*dashboard_args)
    assert run("refresh", *history_args) == initial_dir

    late_exports = {
        build_export_path(
            "beta", ending="2.csv"
        ): f"{build_header('beta')}\nMean,0.9\n",
        build_export_path("port_sum", ending="0.csv"): "a smaller path changes nothing",
        build_export_path("sector_positioning", ending="99.csv"): "\n\nno longer fits",
        build_export_path(
            "country_exposure", PRIOR_AS_OF, "2.csv"
        ): f"{COUNTRY_TREE_HEADER}/Others,NAM,5%,1%\n",
    }
    for name, text in late_exports.items():
        (tmp_path / "in put" / name).write_text(text)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(refresh, "mark_run_date", interrupt)
        run("refresh", *history_args)
    refreshed_dir = run("refresh", *history_args)
    assert read_csv_records(
        refreshed_dir / "change_log", "output_name rows_before rows_after total_after"
    ) == [
        ("beta_summary", "0", "1", "0.9"),
        ("sector_history_upsert", "3", "3", "0.015"),
        ("sector_positioning", "3", "0", "0.0"),
    ]

    def read_outputs(version_dir: Path) -> dict[str, list]:
        tables = [
            t for t in version_dir.iterdir() if t.name not in ("loaded", "change_log")
        ]
        return {
            t.name: sorted(line for file in read_csv_files(t) for line in file[1:])
            for t in tables
        }

    assert (
        read_outputs(refreshed_dir)
        == read_outputs(run(*dashboard_args))
        != read_outputs(initial_dir)
    )
    (tmp_path / "in put/benchmarks.json").write_text("{}")
    with pytest.raises(refresh.CatalogChangedError):
        run("refresh", *history_args)


@pytest.mark.parametrize("keys_are_few", [True, False])
def test_refresh_does_not_reprocess_unchanged_exports(
    run, tmp_path, monkeypatch, keys_are_few
):
    def write_export(code: str, ending: str, value: str) -> None:
        header = f"{build_header('factors_risk')},Net Period Forecast Carbon Active Risk Contribution"
        data_lines = [
            f"2024-03-{day}" + f",{value}" * header.count(",") for day in range(10, 20)
        ]
        path = (
            tmp_path
            / "in put"
            / build_export_path("factors_risk", ending=ending).replace("P 1", code)
        )
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join([header, *data_lines]))

    def spy_on(patcher, func_name: str) -> None:
        def spy(blocks, original=getattr(dashboard_run, func_name)):
            processed_keys.extend(values(blocks, "portfolio_prefix report"))
            return original(blocks)

        patcher.setattr(dashboard_run, func_name, spy)

    def read_outputs(version_dir: Path) -> dict[str, list]:
        return {
            table.name: sorted(
                (file[0], line) for file in read_csv_files(table) for line in file[1:]
            )
            for table in version_dir.iterdir()
            if table.name not in ("loaded", "change_log", "check")
        }

    tables = {
        **CATALOG["one"]["tables"],
        "factors_risk": make_catalog_entry("factors_risk"),
    }
    codes = {"one": "P 1", "2": "P 2"}
    catalog = {
        name: {"portfolio_code": code, "tables": tables} for name, code in codes.items()
    }
    (tmp_path / "in put/catalog.json").write_text(json.dumps(catalog))
    write_export("P 1", "1.csv", "0.001%")
    write_export("P 2", "1.csv", "2%")
    history_args = ["--histories", str(tmp_path / "histories")]
    processed_keys = []
    run("dashboard", *DATE_ARGS, *history_args)

    write_export("P 2", "2.csv", "3%")
    with monkeypatch.context() as patcher:
        spy_on(patcher, "month_end_blocks")
        spy_on(patcher, "undeclared_cells")
        if not keys_are_few:
            patcher.setattr(refresh, "_MOST_TO_BROADCAST", 0)
        refreshed_dir = run("refresh", *history_args)
    assert processed_keys == [("2", "factors_risk")] * 2
    expected_values = {("1.0E-5",), ("0.03",)}
    assert (
        set(read_csv_records(refreshed_dir / "discovered_components", "contribution"))
        == expected_values
    )
    assert (
        set(read_csv_records(refreshed_dir / "further_columns", "figure"))
        == expected_values
    )
    assert read_outputs(refreshed_dir) == read_outputs(
        run("dashboard", *DATE_ARGS, *history_args)
    )


def test_import_histories_reports_skipped_files_and_quarantined_rows(
    spark, run, tmp_path
):
    styles_csv = f"Size,Date,\n0.2,{AS_OF} 00:00:00,7\n5%,{PRIOR_AS_OF},\n0.4,soon,\n1,{PRIOR_AS_OF},2,3\n"
    sheets = {
        "one_facs_final.csv": styles_csv,
        "2_facs_final.csv": "Day,Size\n",
        "one.bak": "x",
    }
    for name, text in sheets.items():
        (tmp_path / "in put/kept" / name).write_text(text)
    history_args = ["--histories", str(tmp_path / "histories")]
    run("import-histories", *history_args)
    version_dir = run("import-histories", *history_args)

    histories = Histories.at(spark, history_args[1])
    assert values(histories.styles.read(), "as_of style exposure") == [
        (AS_OF, "Size", 0.2)
    ]
    assert histories.sectors.read().count() == 3
    assert sorted(
        read_csv_records(version_dir / "skipped_files", "file_path problem")
    ) == [("kept/2_facs_final.csv", "no_date_column"), ("kept/one.bak", "unmatched")]
    assert read_csv_records(version_dir / "quarantine", "problem text") == [
        ("too_long", f"1,{PRIOR_AS_OF},2,3"),
        ("undated", "soon"),
        ("unreadable_cell", "5%"),
    ]
