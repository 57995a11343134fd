"""Build the two cross-portfolio tables, headline metrics and mean beta, from the export files."""

from datetime import date

from pyspark.sql import DataFrame

from tiltbook.functions.literals import literal
from tiltbook.operators.scorecard import (
    beta_sheets,
    extract_headline_metrics,
    get_mean_betas,
    select_scorecard_columns,
)
from tiltbook.plans.loading import (
    RunInputs,
    extract_valid_rows,
    load_problems,
    stage_blocks,
    select_catalog_reports,
)
from tiltbook.plans.parallel import run_concurrently
from tiltbook.plans.wide_sheets import write_beta_sheets
from tiltbook.sources.discovery import filter_exports_by_date
from tiltbook.storage.csv_files import write_csv
from tiltbook.storage.editions import new_edition
from tiltbook.terms import (
    BETA_REPORT,
    EXPORT_KEY,
    HEADLINE_REPORT,
    PORTFOLIO_DATE_KEY,
    RETURN_TABLE_REPORT,
)


def run_scorecards(
    inputs: RunInputs,
    as_of: date,
    report_dir: str,
    *,
    betas_per_sheet: int | None = None,
) -> DataFrame:
    """Publish ``scorecards``, ``betas`` and ``load_problems``, and return the first two joined.

    Every enabled portfolio gets a scorecard. Metrics from a missing or invalid file are null.
    If ``betas_per_sheet`` is set, also writes ``beta_sheets``, with one column per portfolio.
    """
    enabled_portfolios = inputs.portfolios.filter("enabled")
    catalog_entries = select_catalog_reports(
        enabled_portfolios, [HEADLINE_REPORT, RETURN_TABLE_REPORT, BETA_REPORT], [as_of]
    )
    files = filter_exports_by_date(inputs.export_files, [as_of])
    portfolio_dates = enabled_portfolios.selectExpr("*", f"{literal(as_of)} AS as_of")

    with stage_blocks(catalog_entries, files) as blocks, new_edition(
        inputs.spark, report_dir
    ) as version_dir:
        metrics = extract_headline_metrics(extract_valid_rows(blocks, "summary_rows"))
        scorecards = select_scorecard_columns(
            portfolio_dates.join(metrics, list(PORTFOLIO_DATE_KEY), "left")
        )
        beta_rows = extract_valid_rows(
            blocks.filter("profile != 'aggregate'"), "daily_rows"
        )
        written_scorecards, written_betas, _ = run_concurrently(
            inputs.spark,
            lambda: write_csv(
                scorecards, f"{version_dir}/scorecards", ["portfolio_id"]
            ),
            lambda: write_csv(
                get_mean_betas(beta_rows, enabled_portfolios),
                f"{version_dir}/betas",
                ["portfolio_id"],
            ),
            lambda: write_csv(
                load_problems(catalog_entries, blocks),
                f"{version_dir}/load_problems",
                EXPORT_KEY,
            ),
        )
        if betas_per_sheet:
            write_beta_sheets(
                beta_sheets(written_betas, enabled_portfolios, betas_per_sheet),
                version_dir,
            )
    return written_scorecards.drop("as_of").join(
        written_betas.select("portfolio_id", "mean_beta"), "portfolio_id", "left"
    )
