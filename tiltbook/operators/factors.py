"""Factor attribution: each factor's exposure, return contribution and risk contribution."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.cells import parse_percent_columns
from tiltbook.terms import PORTFOLIO_DATE_KEY


@dataclass(frozen=True)
class FactorGroup:
    """A group of factors, defined by its return report, risk report and parent tree node."""

    name: str
    return_report: str
    risk_report: str
    parent_node: str


INDUSTRY = FactorGroup("industry", "industry_factor", "industry_risk", "/Industry")
STYLE = FactorGroup("style", "style_factor", "style_risk", "/Risk Indices")
COUNTRY = FactorGroup("country", "country_factor", "country_risk", "/Country")
FACTOR_GROUPS = (INDUSTRY, STYLE, COUNTRY)


def join_returns_with_risks(
    factor_rows: DataFrame, *groups: FactorGroup, how: str
) -> DataFrame:
    """Join return rows to the risk rows of the same factor. Also supports streaming DataFrames.

    The join is null-safe on ``factor``, and duplicate factors produce every matching pair.
    """
    returns = _filter_factor_rows(
        factor_rows, {group.return_report: group for group in groups}
    ).selectExpr(
        *PORTFOLIO_DATE_KEY,
        "factor_group",
        "factor",
        "active_exposure",
        "row_no AS return_row_no",
        "contribution AS return_contribution",
    )
    risks = _filter_factor_rows(
        factor_rows, {group.risk_report: group for group in groups}
    ).selectExpr(
        *PORTFOLIO_DATE_KEY,
        "factor_group",
        "factor",
        "row_no AS risk_row_no",
        "contribution AS risk_contribution",
    )
    join_condition = F.expr(
        """gain.portfolio_id = risk.portfolio_id AND gain.as_of = risk.as_of
           AND gain.factor_group = risk.factor_group AND gain.factor <=> risk.factor"""
    )
    joined = returns.alias("gain").join(risks.alias("risk"), join_condition, how)
    attribution = joined.selectExpr(
        "gain.portfolio_id",
        "gain.as_of",
        "gain.factor_group",
        "return_row_no",
        "risk_row_no",
        "gain.factor",
        "active_exposure",
        "return_contribution",
        "risk_contribution",
    )
    return parse_percent_columns(
        attribution, ["return_contribution", "risk_contribution"]
    )


def factor_attribution(
    factor_rows: DataFrame, group: FactorGroup, factor_alias: str
) -> DataFrame:
    """Left join a group's return rows to its risk rows, renaming ``factor`` to ``factor_alias``."""
    return join_returns_with_risks(factor_rows, group, how="left").selectExpr(
        *PORTFOLIO_DATE_KEY,
        "return_row_no AS row_no",
        f"factor AS {factor_alias}",
        "active_exposure",
        "return_contribution",
        "risk_contribution",
    )


def build_industry_attribution(factor_rows: DataFrame) -> DataFrame:
    """Return the exposure, return and risk of each industry sector."""
    return factor_attribution(factor_rows, INDUSTRY, "sector")


def build_style_attribution(factor_rows: DataFrame) -> DataFrame:
    """Return the exposure, return and risk of each style factor."""
    return factor_attribution(factor_rows, STYLE, "factor")


def country_attribution(factor_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Return the exposure, return and risk of each country, for portfolios with a benchmark."""
    attribution = factor_attribution(factor_rows, COUNTRY, "country")
    return attribution.join(members, "portfolio_id", "left_semi")


def _filter_factor_rows(
    factor_rows: DataFrame, groups_by_report: dict[str, FactorGroup]
) -> DataFrame:
    """Keep the rows of the given reports that are direct children of their group's parent node."""
    predicate = " OR ".join(
        f"(report = '{report}' AND parent_node = '{group.parent_node}')"
        for report, group in groups_by_report.items()
    )
    when_clauses = " ".join(
        f"WHEN '{report}' THEN '{group.name}'"
        for report, group in groups_by_report.items()
    )
    return factor_rows.filter(predicate).selectExpr(
        "*", f"CASE report {when_clauses} END AS factor_group"
    )
