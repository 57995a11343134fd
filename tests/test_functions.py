"""Tests for cell parsers, exact arithmetic, CSV helpers, SQL literals and header cleaning."""

import csv
import io
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from tiltbook.functions import cells, csv_text
from tiltbook.functions.aggregates import exact_arithmetic_sql, total
from tiltbook.functions.headers import clean_header
from tiltbook.functions.literals import literal


@pytest.fixture
def read(spark):
    def evaluate(expression, inputs):
        df = spark.createDataFrame([(text,) for text in inputs], "cell string")
        return dict(df.select("cell", expression).collect())

    return evaluate


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    original_mode = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", original_mode)


@pytest.mark.usefixtures("either_ansi_mode")
def test_parses_percentages_as_exact_fractions(read):
    expected = {
        **dict.fromkeys(["1.25%", " 1.25% ", "+1.25%", "1.25", "1.25%%"], 0.0125),
        "-0.00000001%": -1e-10,
        "123456789012%": 1234567890.12,
        **dict.fromkeys(
            [None, "", "%", "NaN", "1,25%", "(0.40%)", "1%2", "%1", "1 %", "Infinity"]
        ),
    }
    assert read(cells.parse_percent("cell"), expected) == expected


@pytest.mark.usefixtures("either_ansi_mode")
def test_number_parsing_returns_null_for_malformed_or_non_finite_values(read):
    expected = {"1.5": 1.5, " -2e-3 ": -0.002, ".5": 0.5}
    expected |= dict.fromkeys(["NaN", "inf", "1e999", "1d", "0x1p3", "1%", ""])
    assert read(cells.number("cell"), expected) == expected
    assert read(cells.whole_number("cell"), ["007", "1.5"]) == {"007": 7, "1.5": None}


@pytest.mark.usefixtures("either_ansi_mode")
def test_date_parsing_requires_valid_iso_dates(read):
    expected = {"2024-02-29": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02-29 ", "2024-02-29\n", "0000-01-01"]
    )
    assert read(cells.day("cell"), expected) == expected


def test_sums_match_decimal_sums_regardless_of_partitioning(spark):
    rng = Random(0)
    percents = [
        Decimal(rng.randint(-(10**11), 10**11)).scaleb(-8) for _ in range(20_000)
    ]
    raw_df = spark.createDataFrame(
        [(f"{percent:f}%",) for percent in percents], "cell string"
    )
    for num_partitions in (1, 7):
        parsed_df = cells.parse_percent_columns(
            raw_df.repartition(num_partitions), ["cell"]
        )
        assert parsed_df.agg(total("cell")).first()[0] == float(sum(percents) / 100)


def test_large_sums_are_exact_or_raise_on_overflow(spark):
    def sum_percents(*percents: str, **options) -> float:
        df = spark.createDataFrame(list(zip(percents)), "cell string").coalesce(1)
        return (
            cells.parse_percent_columns(df, ["cell"])
            .agg(total("cell", **options))
            .first()[0]
        )

    assert sum_percents("100000000%", "0.00000001%", "-100000000%") == 1e-10
    large_percents = ["80000000000%", "80000000000%", "0.00000001%", "-160000000000%"]
    assert sum_percents(*large_percents, firmwide=True) == 1e-10
    with pytest.raises(ArithmeticException):
        sum_percents(*large_percents[:2])


def test_arithmetic_is_exact_and_normalizes_negative_zero(spark):
    result_df = spark.range(1).select(
        F.expr(exact_arithmetic_sql("0.1D + 0.2D")),
        F.expr(exact_arithmetic_sql("0.3D - 0.1D - 0.2D")),
        cells.parse_percent("'-0.0%'"),
    )
    assert list(map(str, result_df.first())) == ["0.3", "0.0", "0.0"]


def test_numeric_columns_are_not_scaled(spark):
    df = spark.createDataFrame([("2", 2.0)], "`Weight (%)` string, beta double")
    parsed_df = cells.parse_percent_columns(df, df.columns)
    assert tuple(parsed_df.first()) == (0.02, 2.0)


def test_line_splitting_matches_stdlib_csv_reader(read):
    rng = Random(0)
    lines = {"".join(rng.choices('aé ,,"', k=rng.randint(1, 9))) for _ in range(3000)}
    expected = {}
    for line in lines:
        try:
            expected[line] = next(csv.reader([line], strict=True))
        except csv.Error:
            continue
    actual = read(F.expr(csv_text.split_cells_sql("cell")), lines)
    assert {line: actual[line] for line in expected} == expected
    assert read(F.expr(csv_text.count_cells_sql("cell")), lines) == {
        k: len(v) for k, v in actual.items()
    }


def test_parses_unterminated_quotes_and_large_cells_without_truncation(read):
    large_cell = 'a,"b' * 200_000
    expected = {
        'x,"Food, Dr': ["x", "Food, Dr"],
        '"' + large_cell.replace('"', '""') + '",': [large_cell, ""],
    }
    assert read(F.expr(csv_text.split_cells_sql("cell")), expected) == expected


def test_formatted_csv_line_round_trips(spark):
    row = [" a ", 'say "b"', "c,d", "e\nf", None, "\\"]
    df = spark.createDataFrame([(row,)], "cells array<string>")
    line = df.selectExpr(csv_text.format_csv_line_sql("cells")).first()[0]
    assert next(csv.reader(io.StringIO(line))) == [cell or "" for cell in row]


def test_sql_literals_escape_quotes_backslashes_and_variables(spark):
    strings = ["it's", "a\\'b\\", "\\n", "${spark.app.name}"]
    assert list(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings


def test_clean_header_applies_report_specific_rules(spark):
    cases = [
        ("facs", "FaCS Growth - Active", "Growth"),
        (
            "factors_return_decomp_by_factor",
            "World Return Net Contribution (% Period)",
            "World Period",
        ),
        (
            "factors_risk",
            "Net Period Forecast Risk Indices Active Risk Contribution",
            "Risk Indices",
        ),
        ("time_series_return_attr", " ", "Date"),
        (
            "style_factor",
            "[Cumulative] [Net] Total Contribution",
            "Active Return Contribution",
        ),
        ("country_factor", "Source of Return", "Country"),
        ("beta", "Net Period Predicted Beta", "Net Period Predicted Beta"),
    ]
    headers_df = spark.createDataFrame(
        cases, "report string, raw string, expected string"
    )
    assert (
        headers_df.select("report", "raw", clean_header("raw", "report")).collect()
        == cases
    )
