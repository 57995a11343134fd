"""Output tables of a reporting run: how each is built and which portfolios it applies to."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tiltbook import terms
from tiltbook.functions.literals import format_sql_literals
from tiltbook.operators import (
    contributors,
    daily,
    factors,
    history,
    holdings,
    scorecard,
    sectors,
    styles,
)
from tiltbook.plans.histories import Histories
from tiltbook.plans.loading import RunInputs, extract_valid_rows
from tiltbook.plans.parallel import memoize
from tiltbook.storage.scratch import cut_lineage

# SQL predicates on the roster that select an output's portfolios. Aggregate portfolios have only a few reports.
_ENABLED_FILTER = "enabled"
_MANAGED_FILTER = "enabled AND profile != 'aggregate'"
_BENCHMARKED_FILTER = f"{_MANAGED_FILTER} AND benchmark_name IS NOT NULL"
_SECTOR_HISTORY_FILTER = "enabled AND sector_history"

_SCORECARD_REPORTS = (terms.HEADLINE_REPORT, terms.RETURN_TABLE_REPORT)
_HOLDINGS = (terms.HOLDINGS_REPORT,)
_LOTS = (terms.LOTS_REPORT,)
_RETURNS = (terms.DAILY_CONTRIBUTION_REPORT,)
_RISKS = (terms.DAILY_RISK_REPORT,)


class RunData:
    """The datasets for a run date, filtered to the portfolios whose outputs use them.

    Each dataset is a memoized function evaluated on first call, so an output waits only for its
    own inputs. Datasets shared by several outputs are parsed once and materialized: large ones
    by ``stage``, as Parquet to allow column pruning, and small ones as checkpoints.
    """

    def __init__(
        self,
        inputs: RunInputs,
        histories: Histories,
        blocks: DataFrame,
        get_month_end_blocks: Callable[[], DataFrame],
        stage: Callable[[DataFrame], DataFrame],
    ):
        self.portfolios = inputs.portfolios
        self.members = inputs.benchmark_members
        self.histories = histories

        def lazy_rows(
            table_name: str, portfolio_filter: str
        ) -> Callable[[], DataFrame]:
            return memoize(
                lambda: extract_valid_rows(
                    blocks.filter(portfolio_filter), table_name
                ).drop("file_path")
            )

        def lazy_materialize(
            transform: Callable, source: Callable, materialize: Callable = cut_lineage
        ) -> Callable:
            return memoize(lambda: materialize(transform(source())))

        self.summary_rows = lazy_rows("summary_rows", _MANAGED_FILTER)
        self.daily_rows = lazy_rows("daily_rows", _MANAGED_FILTER)
        self.factor_rows = lazy_rows("factor_rows", _MANAGED_FILTER)
        self.style_rows = memoize(
            lambda: stage(lazy_rows("style_rows", _ENABLED_FILTER)())
        )
        self.headline_rows = lazy_materialize(
            _filter_scorecard_reports, lazy_rows("summary_rows", _ENABLED_FILTER)
        )
        self.positioning = lazy_materialize(
            sectors.sector_positioning, lazy_rows("sector_rows", _ENABLED_FILTER)
        )

        asset_rows = lazy_rows("asset_rows", _MANAGED_FILTER)
        self.holdings = lazy_materialize(holdings.clean_holdings, asset_rows, stage)
        self.contributions = lazy_materialize(
            contributors.asset_contributions, asset_rows
        )

        month_end_rows = memoize(
            lambda: extract_valid_rows(
                get_month_end_blocks().filter(_MANAGED_FILTER), "daily_rows"
            )
        )
        self.returns = lazy_materialize(daily.return_decomposition, month_end_rows)
        self.risks = lazy_materialize(daily.risk_decomposition, month_end_rows)

    def upsert_style_history(self) -> DataFrame:
        """Upsert the run's style exposures and return the full history of enabled portfolios."""
        table = self.histories.styles
        table.upsert(
            history.build_style_history_rows(
                styles.build_style_snapshot(self.style_rows())
            )
        )
        return table.read().join(
            self.portfolios.filter(_ENABLED_FILTER), "portfolio_id", "left_semi"
        )

    def upsert_sector_history(self) -> DataFrame:
        """Upsert the run's sector exposures and return the full history of tracked portfolios."""
        table = self.histories.sectors
        tracked_portfolios = self.portfolios.filter(_SECTOR_HISTORY_FILTER)
        table.upsert(
            history.build_sector_history_rows(self.positioning(), tracked_portfolios)
        )
        return table.read().join(tracked_portfolios, "portfolio_id", "left_semi")


@dataclass(frozen=True)
class OutputSpec:
    """An output table's ``build`` function, portfolio filter (``due``) and source ``reports``.

    ``order`` lists the sort columns within a portfolio. A table without it has one row per
    portfolio and is never partitioned by portfolio. A ``line_by_line`` table is a row-level
    transformation, so the tasks that read its input can write it without a shuffle.
    """

    build: Callable[[RunData], DataFrame]
    due: str
    reports: Sequence[str]
    order: Sequence[str] = ()
    line_by_line: bool = False


def _filter_scorecard_reports(summary_rows: DataFrame) -> DataFrame:
    return summary_rows.filter(f"report IN ({format_sql_literals(_SCORECARD_REPORTS)})")


def _make_row_level_output(
    build: Callable[[RunData], DataFrame], portfolio_filter: str, *reports: str
) -> OutputSpec:
    sort_columns = ["report", "row_no"] if len(reports) > 1 else ["row_no"]
    return OutputSpec(build, portfolio_filter, reports, sort_columns, line_by_line=True)


def _make_factor_output(
    build: Callable[[RunData], DataFrame],
    portfolio_filter: str,
    group: factors.FactorGroup,
) -> OutputSpec:
    return OutputSpec(
        build, portfolio_filter, [group.return_report, group.risk_report], ["row_no"]
    )


OUTPUTS = {
    "style_history_upsert": OutputSpec(
        RunData.upsert_style_history,
        _ENABLED_FILTER,
        [terms.STYLE_REPORT],
        ["as_of", "style"],
    ),
    "sector_history_upsert": OutputSpec(
        RunData.upsert_sector_history,
        _SECTOR_HISTORY_FILTER,
        [terms.SECTOR_REPORT],
        ["as_of", "sector"],
    ),
    "asset_exposures": _make_row_level_output(
        lambda run: styles.asset_exposures(run.style_rows()),
        _ENABLED_FILTER,
        terms.STYLE_REPORT,
        terms.ACTIVE_STYLE_REPORT,
    ),
    "sector_positioning": _make_row_level_output(
        lambda run: run.positioning(), _ENABLED_FILTER, terms.SECTOR_REPORT
    ),
    "port_sum": _make_row_level_output(
        lambda run: scorecard.get_headline_rows(run.headline_rows()),
        _ENABLED_FILTER,
        terms.HEADLINE_REPORT,
    ),
    "portfolio_scorecard": OutputSpec(
        lambda run: scorecard.build_scorecards(run.headline_rows(), run.portfolios),
        _ENABLED_FILTER,
        _SCORECARD_REPORTS,
    ),
    "return_decomposition": OutputSpec(
        lambda run: run.returns(), _MANAGED_FILTER, _RETURNS, ["is_total", "row_no"]
    ),
    "return_contribution": OutputSpec(
        lambda run: daily.get_return_contribution(run.returns()),
        _MANAGED_FILTER,
        _RETURNS,
        ["component"],
    ),
    "risk_decomposition": OutputSpec(
        lambda run: run.risks(), _MANAGED_FILTER, _RISKS, ["row_no"]
    ),
    "latest_risk_contribution": OutputSpec(
        lambda run: daily.get_latest_risk_contribution(run.risks()),
        _MANAGED_FILTER,
        _RISKS,
        ["component"],
    ),
    "risk_summary": _make_row_level_output(
        lambda run: scorecard.risk_summary(run.summary_rows()),
        _MANAGED_FILTER,
        terms.RISK_TABLE_REPORT,
    ),
    "industry_attribution": _make_factor_output(
        lambda run: factors.build_industry_attribution(run.factor_rows()),
        _MANAGED_FILTER,
        factors.INDUSTRY,
    ),
    "style_attribution": _make_factor_output(
        lambda run: factors.build_style_attribution(run.factor_rows()),
        _MANAGED_FILTER,
        factors.STYLE,
    ),
    "country_attribution": _make_factor_output(
        lambda run: factors.country_attribution(run.factor_rows(), run.members),
        _BENCHMARKED_FILTER,
        factors.COUNTRY,
    ),
    "holdings_clean": _make_row_level_output(
        lambda run: run.holdings(), _MANAGED_FILTER, *_HOLDINGS
    ),
    "stock_selection": OutputSpec(
        lambda run: holdings.stock_selection(run.holdings()).drop("line_count"),
        _MANAGED_FILTER,
        _HOLDINGS,
        ["sector"],
    ),
    "attribution_matrix": OutputSpec(
        lambda run: holdings.build_attribution_matrix(run.holdings(), run.portfolios),
        _MANAGED_FILTER,
        _HOLDINGS,
        ["sector"],
    ),
    "top_contributors": OutputSpec(
        lambda run: contributors.top_contributors(run.contributions()),
        _MANAGED_FILTER,
        _LOTS,
        ["rank_no"],
    ),
    "bottom_contributors": OutputSpec(
        lambda run: contributors.get_bottom_contributors(run.contributions()),
        _MANAGED_FILTER,
        _LOTS,
        ["rank_no"],
    ),
    "beta_summary": OutputSpec(
        lambda run: scorecard.get_mean_betas(run.daily_rows(), run.portfolios),
        _MANAGED_FILTER,
        [terms.BETA_REPORT],
    ),
    "return_attribution_series": _make_row_level_output(
        lambda run: daily.get_return_series(run.daily_rows()),
        _MANAGED_FILTER,
        terms.DAILY_RETURN_REPORT,
    ),
}


def get_expected_outputs(roster: DataFrame) -> DataFrame:
    """Return one row per portfolio and output that applies to it."""
    name_exprs = ", ".join(
        f"if({output.due}, '{name}', NULL)" for name, output in OUTPUTS.items()
    )
    output_name_expr = f"explode(array_compact(array({name_exprs}))) AS output_name"
    return roster.selectExpr("portfolio_id", output_name_expr)


def explode_source_reports(expected_outputs: DataFrame) -> DataFrame:
    """Explode the result of ``get_expected_outputs`` to one row per source ``report`` of each output."""
    map_entries = (
        f"'{name}', array({format_sql_literals(output.reports)})"
        for name, output in OUTPUTS.items()
    )
    return expected_outputs.selectExpr(
        "*", f"explode(map({', '.join(map_entries)})[output_name]) AS report"
    )
