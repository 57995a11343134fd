"""Normalise verbose export headers to the display names used in dashboards."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiltbook.functions.literals import literal


@dataclass(frozen=True)
class HeaderRule:
    """A header cleanup rule: delete substrings, replace substrings, then rename exact matches."""

    delete: Sequence[str] = ()
    replace: Mapping[str, str] = field(default_factory=dict)
    rename: Mapping[str, str] = field(default_factory=dict)

    def applied_to(self, header: str) -> str:
        """Build SQL that applies this rule to ``header``. Matching is literal and in order."""
        for old, new in [
            *((substring, "") for substring in self.delete),
            *self.replace.items(),
        ]:
            header = f"replace({header}, {literal(old)}, {literal(new)})"
        for old, new in self.rename.items():
            header = f"if({header} = {literal(old)}, {literal(new)}, {header})"
        return header


def _build_factor_rule(factor_type: str) -> HeaderRule:
    return HeaderRule(
        delete=("Net", "Cumulative", "[", "] "),
        replace={
            "Source of Return": factor_type,
            "Total Contribution": "Active Return Contribution",
            "Average active exposure": "Average Active Exposure (Z-Sc)",
        },
    )


# Header cleanup rules, keyed by report.
HEADER_RULES = {
    "facs": HeaderRule(delete=("FaCS ", " - Active")),
    "factors_return_decomp_by_factor": HeaderRule(
        delete=(" Net Contribution ", "Return", "% ", "(", ")")
    ),
    "factors_risk": HeaderRule(
        delete=("Net Period Forecast ", " Active Risk Contribution", " Risk")
    ),
    "as_return_table": HeaderRule(
        delete=("Net", "Cumulative", "[", "] ", "Full Time-span")
    ),
    "time_series_return_attr": HeaderRule(
        delete=("Net", "Period", "[", "] "), rename={" ": "Date"}
    ),
    "industry_factor": _build_factor_rule("GICS Sector"),
    "style_factor": _build_factor_rule("Factor"),
    "country_factor": _build_factor_rule("Country"),
}


def clean_header(
    header: str, report: str, rules: Mapping[str, HeaderRule] = HEADER_RULES
) -> Column:
    """Apply the rule for ``report`` to ``header``, leaving it unchanged if there is no rule."""
    when_clauses = (
        f"WHEN {literal(name)} THEN {rule.applied_to(header)}"
        for name, rule in rules.items()
    )
    return F.expr(f"CASE {report} {' '.join(when_clauses)} ELSE {header} END")
