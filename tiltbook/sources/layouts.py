"""Declared report layouts: each report's target row table and column-to-header mapping."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tiltbook.terms import COMPONENT_PREFIXES, STYLE_TO_COLUMN


@dataclass(frozen=True)
class ReportLayout:
    """Source column mapping for a report. A file is valid if it has every required header."""

    table: str
    headers: Mapping[str, str]
    optional: tuple[str, ...] = ()
    positions: Mapping[str, int] = field(default_factory=dict)

    @property
    def required_headers(self) -> list[str]:
        """The headers of all non-optional columns."""
        return [
            header
            for column, header in self.headers.items()
            if column not in self.optional
        ]


# The headers below are spelled exactly as they appear in the exports.
_SOURCE_COMPONENTS = {
    name: prefix for name, prefix in COMPONENT_PREFIXES.items() if name != "Active"
}
_DATE_HEADERS = {"row_label": " "}
_STYLE_ASSET_HEADERS = {"asset_id": "Asset ID", "asset_name": "Asset Name"}
_HOLDING_COLUMNS = {
    "asset_id": "Asset Id",
    "asset_name": "Asset Name",
    "sector": "GICS Sector Name",
    "periods_in_portfolio": "Periods In Portfolio",
    "periods_in_benchmark": "Periods In Benchmark",
    "active_weight": "Average Active Weight",
}
_FACTOR_RETURNS_LAYOUT = ReportLayout(
    "factor_rows",
    {
        "factor": "Source of Return",
        "parent_node": "Parent Node",
        "active_exposure": "Average active exposure",
        "contribution": "[Cumulative] [Net] Total Contribution",
    },
)
_FACTOR_RISKS_LAYOUT = ReportLayout(
    "factor_rows",
    {
        "factor": "Factor",
        "parent_node": "Parent Node",
        "contribution": "Active Risk Contribution",
    },
)

# Reports not listed here are only copied for checking, and pass validation with any header.
LAYOUTS = {
    "specific": ReportLayout(
        "asset_rows",
        {
            **_HOLDING_COLUMNS,
            "portfolio_weight": "Average Portfolio Weight",
            "active_contrib": "Cumulative Net Active Return Contribution",
            **{
                f"{prefix}_contrib": f"Cumulative Net {name} Contribution"
                for name, prefix in _SOURCE_COMPONENTS.items()
            },
        },
        optional=("currency_contrib", "world_contrib"),
    ),
    "factors_top_bottom_by_factor": ReportLayout(
        "asset_rows",
        {
            **_HOLDING_COLUMNS,
            "specific_contrib": "Cumulative Specific Contribution",
            "active_contrib": "Cumulative Active Return Contribution",
        },
    ),
    "facs": ReportLayout(
        "style_rows",
        {
            **_STYLE_ASSET_HEADERS,
            **{
                column: f"FaCS {style} - Active"
                for style, column in STYLE_TO_COLUMN.items()
            },
        },
    ),
    "facs_activeExp": ReportLayout(
        "style_rows",
        {
            **_STYLE_ASSET_HEADERS,
            **{column: style for style, column in STYLE_TO_COLUMN.items()},
        },
    ),
    "factors_return_decomp_by_factor": ReportLayout(
        "daily_rows",
        {
            **_DATE_HEADERS,
            **{
                f"{prefix}_{suffix}": f"{name} Return Net Contribution (% {period_label})"
                for suffix, period_label in (
                    ("pct", "Period"),
                    ("cum", "Period Cumulative"),
                )
                for name, prefix in COMPONENT_PREFIXES.items()
            },
        },
    ),
    "factors_risk": ReportLayout(
        "daily_rows",
        {
            **_DATE_HEADERS,
            "active_pct": "Net Period Forecast Active Risk",
            **{
                f"{prefix}_pct": f"Net Period Forecast {name} Active Risk Contribution"
                for name, prefix in _SOURCE_COMPONENTS.items()
            },
        },
    ),
    "time_series_return_attr": ReportLayout(
        "daily_rows",
        {
            **_DATE_HEADERS,
            "benchmark_pct": "[Net] [Period] Benchmark",
            "managed_pct": "[Net] [Period] Managed",
            "active_pct": "[Net] [Period] Active",
        },
    ),
    "beta": ReportLayout(
        "daily_rows", {**_DATE_HEADERS, "beta": "Net Period Predicted Beta"}
    ),
    "industry_factor": _FACTOR_RETURNS_LAYOUT,
    "style_factor": _FACTOR_RETURNS_LAYOUT,
    "country_factor": _FACTOR_RETURNS_LAYOUT,
    "industry_risk": _FACTOR_RISKS_LAYOUT,
    "style_risk": _FACTOR_RISKS_LAYOUT,
    "country_risk": _FACTOR_RISKS_LAYOUT,
    # The value column's header is the client name, so it is resolved by position.
    "port_sum": ReportLayout(
        "summary_rows", {"row_label": "Client Name:"}, positions={"cell_text": 1}
    ),
    "as_return_table": ReportLayout(
        "summary_rows",
        {
            "row_label": "Source of Return",
            "cell_text": "[Full Time-span] [Cumulative] [Net] Return",
        },
    ),
    "factors_return_attribution": ReportLayout(
        "summary_rows",
        {
            "row_label": "Source of Return",
            "cell_text": "[Full Time-span] [Cumulative] [Net] Risk",
        },
    ),
    "sector_positioning": ReportLayout(
        "sector_rows",
        {
            "sector": "Name",
            "portfolio_exposure": "Portfolio Exposure",
            "benchmark_exposure": "Benchmark Exposure",
            "active_exposure": "Active Exposure",
        },
    ),
    "country_exposure": ReportLayout(
        "country_rows",
        {
            "parent_node": "Parent Node",
            "asset_id": "Asset ID",
            "weight": "Weight (%)",
            "active_weight": "Active Weight (%)",
        },
    ),
}
