"""Extract headline metrics from the label-value reports.

Labels are matched exactly. For duplicate labels the first row is used, even if it fails to parse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.aggregates import first_value_for_label
from tiltbook.functions.cells import parse_percent, number
from tiltbook.functions.csv_text import format_csv_line_sql
from tiltbook.functions.literals import format_sql_literals
from tiltbook.operators.ranking import assign_sheet_positions
from tiltbook.terms import (
    BETA_REPORT,
    HEADLINE_REPORT,
    PORTFOLIO_DATE_KEY,
    RETURN_TABLE_REPORT,
    RISK_TABLE_REPORT,
)

# Sources of return included in the risk summary.
HEADLINE_SOURCES = (
    "Total Managed",
    "Total Benchmark",
    "Total Active",
    "Country",
    "Industry",
    "Risk Indices",
    "Specific",
    "Currency",
    "World",
)

# Maps return effect labels to scorecard column names.
EFFECTS = {"Allocation": "allocation", "Selection": "selection", "Currency": "currency"}

BETAS_PER_SHEET = 1000


def risk_summary(summary_rows: DataFrame) -> DataFrame:
    """Return the full-period risk of each headline source of return, as raw text and a fraction."""
    risk_df = summary_rows.filter(
        f"report = '{RISK_TABLE_REPORT}' AND row_label IN ({format_sql_literals(HEADLINE_SOURCES)})"
    )
    return risk_df.selectExpr(
        *PORTFOLIO_DATE_KEY,
        "row_no",
        "row_label AS source_of_return",
        "cell_text AS risk_text",
    ).withColumn("risk", parse_percent("risk_text"))


def get_headline_rows(summary_rows: DataFrame) -> DataFrame:
    """Return the unparsed rows of the headline report."""
    headline_df = summary_rows.filter(f"report = '{HEADLINE_REPORT}'")
    return headline_df.select(*PORTFOLIO_DATE_KEY, "row_no", "row_label", "cell_text")


def extract_headline_metrics(summary_rows: DataFrame) -> DataFrame:
    """Pivot the headline report and return table metrics to one row per portfolio and date.

    An effect missing from a delivered return table defaults to 0; an unparseable one is null.
    """
    report_df = summary_rows.filter(
        f"report IN ('{HEADLINE_REPORT}', '{RETURN_TABLE_REPORT}')"
    )
    # Failed casts are slow, so skip parsing the dates and notes in other rows.
    percent_labels = ("Active Share", "Active Risk", "Total Active", *EFFECTS)
    is_percent = f"row_label IN ({format_sql_literals(percent_labels)})"
    parsed_value = F.when(F.expr(is_percent), parse_percent("cell_text")).when(
        F.expr("row_label = 'Predicted Beta'"), number("cell_text")
    )
    parsed_df = report_df.withColumn("figure", parsed_value)
    return_table_filter = f"FILTER (WHERE report = '{RETURN_TABLE_REPORT}')"
    metrics_df = parsed_df.groupBy(*PORTFOLIO_DATE_KEY).agg(
        F.expr(f"any(report = '{HEADLINE_REPORT}') AS has_headline"),
        first_value_for_label(
            "figure", HEADLINE_REPORT, "Active Share", "active_share"
        ),
        first_value_for_label("figure", HEADLINE_REPORT, "Active Risk", "active_risk"),
        first_value_for_label(
            "figure", HEADLINE_REPORT, "Predicted Beta", "predicted_beta"
        ),
        first_value_for_label(
            "figure", RETURN_TABLE_REPORT, "Total Active", "active_return"
        ),
        *(
            first_value_for_label("figure", RETURN_TABLE_REPORT, label, name)
            for label, name in EFFECTS.items()
        ),
        *(
            F.expr(
                f"NOT any(row_label <=> '{label}') {return_table_filter} AS no_{name}"
            )
            for label, name in EFFECTS.items()
        ),
    )
    return metrics_df.selectExpr(
        *PORTFOLIO_DATE_KEY,
        "has_headline",
        "active_return",
        "active_share",
        "active_risk",
        "predicted_beta",
        *(f"if(no_{name}, 0, {name}) AS {name}" for name in EFFECTS.values()),
    )


def build_scorecards(summary_rows: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Build one scorecard row per listed portfolio and date that has a headline report."""
    metrics_df = extract_headline_metrics(summary_rows).filter("has_headline")
    return select_scorecard_columns(metrics_df.join(portfolios, "portfolio_id"))


def select_scorecard_columns(metrics_df: DataFrame) -> DataFrame:
    """Select the scorecard columns from metrics already joined to their portfolios.

    Return effects are null for aggregate portfolios.
    """
    return metrics_df.selectExpr(
        *PORTFOLIO_DATE_KEY,
        "portfolio_name",
        "portfolio_code",
        "active_share",
        "active_risk",
        "predicted_beta",
        *(
            f"if(profile = 'aggregate', NULL, {name}) AS {name}"
            for name in EFFECTS.values()
        ),
    )


def get_mean_betas(daily_rows: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Return the mean predicted beta reported in each export. Daily values are never averaged."""
    # Null out the daily values first so Spark does not parse them.
    mean_betas_df = (
        daily_rows.filter(f"report = '{BETA_REPORT}'")
        .withColumn("beta", F.expr("if(row_label = 'Mean', beta, NULL)"))
        .groupBy(*PORTFOLIO_DATE_KEY)
        .agg(first_value_for_label("beta", BETA_REPORT, "Mean", "mean_beta"))
    )
    joined_df = mean_betas_df.join(portfolios, "portfolio_id", "left")
    return joined_df.select(*PORTFOLIO_DATE_KEY, "portfolio_name", "mean_beta")


def beta_sheets(
    betas: DataFrame, portfolios: DataFrame, per_sheet: int = BETAS_PER_SHEET
) -> DataFrame:
    """Group mean betas into one row per date and sheet, with a ``members`` array sorted by name."""
    members_df = betas.select(*PORTFOLIO_DATE_KEY).join(portfolios, "portfolio_id")
    member_sql = "struct(position, title, portfolio_id, mean_beta)"
    return (
        betas.join(
            assign_sheet_positions(members_df, ["as_of"], per_sheet),
            list(PORTFOLIO_DATE_KEY),
        )
        .groupBy("as_of", "sheet_no")
        .agg(F.expr(f"sort_array(collect_list({member_sql})) AS members"))
    )


def format_beta_lines(sheets: DataFrame) -> DataFrame:
    """Format beta sheets as CSV lines for ``write_sheets``."""
    explode_sql = (
        "posexplode(array(members.title, CAST(members.mean_beta AS array<string>)))"
    )
    lines_df = sheets.selectExpr(
        "as_of", "sheet_no", f"{explode_sql} AS (line_no, cells)"
    )
    return lines_df.withColumn("line", F.expr(format_csv_line_sql("cells")))
