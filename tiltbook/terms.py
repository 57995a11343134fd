"""Keys, column names and report names shared across reports."""

# Nearly every table is keyed by portfolio and the report's as-of date.
PORTFOLIO_DATE_KEY = ("portfolio_id", "as_of")

# An export is one report for one portfolio and date.
EXPORT_KEY = (*PORTFOLIO_DATE_KEY, "report")

# Maps each of the eight style factors to its exposure column.
STYLE_TO_COLUMN = {
    "Growth": "growth_exp",
    "Liquidity": "liquidity_exp",
    "Momentum": "momentum_exp",
    "Quality": "quality_exp",
    "Size": "size_exp",
    "Value": "value_exp",
    "Volatility": "volatility_exp",
    "Yield": "yield_exp",
}
STYLE_COLUMNS = tuple(STYLE_TO_COLUMN.values())

# Maps active return or risk and its six components to their column name prefixes.
COMPONENT_PREFIXES = {
    "Active": "active",
    "Country": "country",
    "Industry": "industry",
    "Risk Indices": "style",
    "Specific": "specific",
    "Currency": "currency",
    "World": "world",
}

# The percent columns of the holdings report, the lot-level report and the sector report.
HOLDINGS_PERCENT_COLUMNS = (
    "portfolio_weight",
    "active_weight",
    *(f"{prefix}_contrib" for prefix in COMPONENT_PREFIXES.values()),
)
LOT_PERCENT_COLUMNS = ("active_weight", "active_contrib", "specific_contrib")
SECTOR_PERCENT_COLUMNS = ("portfolio_exposure", "benchmark_exposure", "active_exposure")

# Catalog names of the reports that are read by more than one module.
HOLDINGS_REPORT = "specific"
LOTS_REPORT = "factors_top_bottom_by_factor"
STYLE_REPORT = "facs"
ACTIVE_STYLE_REPORT = "facs_activeExp"
HEADLINE_REPORT = "port_sum"
RETURN_TABLE_REPORT = "as_return_table"
RISK_TABLE_REPORT = "factors_return_attribution"
DAILY_CONTRIBUTION_REPORT = "factors_return_decomp_by_factor"
DAILY_RISK_REPORT = "factors_risk"
DAILY_RETURN_REPORT = "time_series_return_attr"
BETA_REPORT = "beta"
SECTOR_REPORT = "sector_positioning"
COUNTRY_REPORT = "country_exposure"
