"""Fixed-point arithmetic on fractions, and deduplication of repeated report labels.

A fraction read from an export has at most ten decimal places, so scaling it by 1E10 gives an
integer. Values are summed as integers and scaled back once, so sums are exact and independent of
row order. Per-portfolio sums use BIGINT, which holds up to ninety billion percent; on overflow,
Spark's ANSI mode (the default) raises an error. Firm-wide sums grow with the number of portfolios,
so they use DECIMAL(38).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiltbook.functions.literals import literal

_FIXED_POINT_SCALE = "1E10"


def exact_arithmetic_sql(expression: str) -> str:
    """Build SQL for the exact value of a sum or difference of a few fractions."""
    return f"(rint(({expression}) * {_FIXED_POINT_SCALE}) / {_FIXED_POINT_SCALE} + 0)"


def exact_sum_sql(value: str, where: str | None = None, firmwide: bool = False) -> str:
    """Build SQL for the exact sum of a fraction over rows matching ``where``, or null if none."""
    scaled_value = f"CAST(rint(({value}) * {_FIXED_POINT_SCALE}) AS {'DECIMAL(38)' if firmwide else 'BIGINT'})"
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"(sum({scaled_value}){filter_clause} / {_FIXED_POINT_SCALE})"


def total(
    value: str,
    name: str | None = None,
    where: str | None = None,
    firmwide: bool = False,
) -> Column:
    """Return ``exact_sum_sql`` coalesced to 0, as a column aliased ``name`` (default ``value``)."""
    return F.expr(
        f"coalesce({exact_sum_sql(value, where, firmwide)}, 0) AS {name or value}"
    )


def first_value_for_label(value: str, report: str, label: str, name: str) -> Column:
    """Return ``value`` from the first row of ``report`` matching ``label``, even if it is null."""
    predicate = f"report = {literal(report)} AND row_label = {literal(label)}"
    return F.expr(f"min_by({value}, row_no) FILTER (WHERE {predicate}) AS {name}")
