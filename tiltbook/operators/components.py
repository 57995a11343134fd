"""Extract return and risk components from export headers, including undeclared components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.cells import day, parse_date_sql, parse_percent_columns
from tiltbook.functions.csv_text import split_cells_sql
from tiltbook.functions.headers import HEADER_RULES
from tiltbook.operators.daily import STATISTIC_LABELS, sample_month_ends
from tiltbook.sources.sheets import explode_block_rows, header_position_sql
from tiltbook.terms import DAILY_CONTRIBUTION_REPORT, DAILY_RISK_REPORT, EXPORT_KEY

COMPONENT_REPORTS = (DAILY_CONTRIBUTION_REPORT, DAILY_RISK_REPORT)

# Suffixes of normalized return component headers, and the prefix of raw risk component headers.
_MONTHLY = " Period"
_CLOSING = " Period Cumulative"
_FORECAST_PREFIX = "Net Period Forecast "


def month_end_blocks(blocks: DataFrame) -> DataFrame:
    """Null out daily report lines that are not on the latest date of their month in their block.

    This prunes about 95% of lines, none of which can be a month end. The leading lines are always
    kept and are ignored when finding the latest dates, because only some readers skip them.
    """
    leading_cells_sql = "split(line, ',', start_col + day_at + 2)"
    cells_sql = (
        f"""if(contains(line, '"'), {split_cells_sql("line")}, {leading_cells_sql})"""
    )
    labels_sql = f"transform(lines, line -> if(day_at < 0, NULL, get({cells_sql}, start_col + day_at)))"
    is_leading_line = f"start_row + i < {len(STATISTIC_LABELS)}"
    derived_columns = {
        "days": f"transform({labels_sql}, (label, i) -> if({is_leading_line}, NULL, {parse_date_sql('label')}))",
        "in_order": "sort_array(days)",
        "ends": "filter(in_order, (d, i) -> NOT last_day(d) <=> last_day(get(in_order, i + 1)))",
    }
    df = blocks.selectExpr("*", f"{header_position_sql(' ')} AS day_at")
    for name, expression in derived_columns.items():
        # Wrapping in explode() stops Spark from inlining this expression into the next lambda.
        df = df.selectExpr("*", f"explode(array({expression})) AS {name}")
    line_or_null_sql = (
        f"if({is_leading_line} OR array_contains(ends, days[i]), line, NULL)"
    )
    pruned_lines = F.expr(f"transform(lines, (line, i) -> {line_or_null_sql})")
    return df.withColumn("lines", pruned_lines).select(blocks.columns)


def extract_component_contributions(blocks: DataFrame) -> DataFrame:
    """Return each component's ``contribution`` at every month end, plus a closing row.

    ``blocks`` holds the detail blocks of the return and risk decompositions, whether or not they
    match the expected schema, and is scanned twice. If normalized headers are duplicated, the
    first is used. A missing component column yields nulls.
    """
    dated_rows = (
        explode_block_rows(
            _add_component_positions(blocks), [*EXPORT_KEY, "components", "day_at"]
        )
        .withColumn("obs_date", day("get(cells, day_at)"))
        .filter("obs_date IS NOT NULL")
    )
    is_closing_sql = (
        "explode(if(is_last, array(false, true), array(false))) AS is_closing"
    )
    month_end_rows = sample_month_ends(dated_rows, keys=EXPORT_KEY).selectExpr(
        "*", is_closing_sql
    )
    contributions = month_end_rows.selectExpr("*", "inline(components)").selectExpr(
        *(*EXPORT_KEY, "component", "row_no", "is_closing", "month_start"),
        "get(cells, if(is_closing, closing_at, monthly_at)) AS contribution",
    )
    return parse_percent_columns(contributions, ["contribution"])


def _add_component_positions(blocks: DataFrame) -> DataFrame:
    """Add the date column's index and each component's monthly and closing column indexes."""

    def choose_by_report(return_sql: str, risk_sql: str) -> str:
        return f"if(report = '{DAILY_RISK_REPORT}', {risk_sql}, {return_sql})"

    def column_index_sql(suffix: str) -> str:
        return f"int(array_position(short, {choose_by_report(f'name || {suffix!r}', 'name')})) - 1"

    normalized_header_sql = choose_by_report(
        *(HEADER_RULES[report].applied_to("raw") for report in COMPONENT_REPORTS)
    )
    base_name_sql = (
        rf"regexp_extract_all(name, r'(?s)^(.*)(?:{_MONTHLY}|{_CLOSING})\z')"
    )
    is_forecast = f"startswith(header[i], '{_FORECAST_PREFIX}') AND array_position(short, name) = i + 1"
    component_names_sql = choose_by_report(
        f"array_distinct(flatten(transform(short, name -> {base_name_sql})))",
        f"filter(short, (name, i) -> {is_forecast})",
    )
    component_struct = f"""struct(name AS component,
        {column_index_sql(_MONTHLY)} AS monthly_at, {column_index_sql(_CLOSING)} AS closing_at)"""
    return blocks.selectExpr(
        "*", f"transform(header, raw -> {normalized_header_sql}) AS short"
    ).selectExpr(
        "*",
        f"{header_position_sql(' ')} AS day_at",
        f"transform({component_names_sql}, name -> {component_struct}) AS components",
    )
