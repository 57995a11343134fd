"""Detect anomalous deliveries by comparing them with a portfolio's other exports.

Each delivery is profiled with a few metrics. The baseline for each portfolio and report is the
median and interquartile range of those metrics, both of which are robust to outliers.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.aggregates import exact_sum_sql
from tiltbook.functions.cells import parse_percent
from tiltbook.operators.deliveries import DELIVERY_KEYS, delay_days
from tiltbook.skew import join_summary
from tiltbook.storage.scratch import cut_lineage
from tiltbook.terms import COUNTRY_REPORT, SECTOR_REPORT

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class DeliveryMetric:
    """A metric used to profile and score a delivery.

    ``smallest_spread`` is a lower bound on the spread, so that one unusual row does not flag a
    low-variance export. A metric with ``grows_with_portfolio`` set is compared on a log scale, and
    only against the portfolio's own deliveries.
    """

    name: str
    smallest_spread: str
    grows_with_portfolio: bool = False

    def level(self, value: str) -> str:
        """Return SQL for ``value``, log-transformed if the metric scales with portfolio size."""
        return f"ln({value} + 1E-10)" if self.grows_with_portfolio else value


DELIVERY_METRICS = (
    DeliveryMetric(
        "line_count", "greatest(0.1, 1 / line_count)", grows_with_portfolio=True
    ),
    DeliveryMetric(
        "figure_size", "greatest(0.15, 2 / line_count)", grows_with_portfolio=True
    ),
    DeliveryMetric("unreadable_share", "greatest(0.04, 1 / line_count)"),
    DeliveryMetric("unlabelled_share", "greatest(0.04, 1 / line_count)"),
    DeliveryMetric("delay_days", "3"),
    DeliveryMetric("copies_earlier_date", "0.1"),
    # Reports deduplicate replayed rows, so a replay is surfaced but does not trigger a flag alone.
    DeliveryMetric("replayed_share", "0.25"),
)


def profile_deliveries(
    asset_rows: DataFrame,
    sector_rows: DataFrame,
    country_rows: DataFrame,
    summary_rows: DataFrame,
) -> DataFrame:
    """Compute one row of metrics per delivery from each line's label and primary value.

    Duplicate lines are counted once in every metric except ``replayed_share``.
    """
    sources = [
        _normalise_lines(asset_rows, "asset_name", "active_weight"),
        _deduplicate_lines(
            _normalise_lines(
                _with_report(sector_rows, SECTOR_REPORT), "sector", "portfolio_exposure"
            )
        ),
        _normalise_lines(
            _with_report(country_rows, COUNTRY_REPORT), "asset_id", "weight"
        ),
        _normalise_lines(
            summary_rows, "row_label", "if(contains(cell_text, '%'), cell_text, NULL)"
        ),
    ]
    profiles = (
        reduce(DataFrame.unionByName, sources)
        .groupBy(*DELIVERY_KEYS)
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(
                f"{exact_sum_sql('abs(figure)')} / nullif(count(figure), 0) AS figure_size"
            ),
            F.expr("avg(int(figure IS NULL)) AS unreadable_share"),
            F.expr("avg(int(label IS NULL)) AS unlabelled_share"),
            F.expr("1 - count(*) / sum(copies) AS replayed_share"),
            F.expr("bit_xor(xxhash64(row_no, label, figure)) AS content"),
        )
    )
    # Compare content hashes: a stale export resent under a new date passes every other check.
    is_stale = "as_of > min(as_of) OVER (PARTITION BY portfolio_id, report, content)"
    metric_columns = {
        "delay_days": delay_days(),
        "copies_earlier_date": F.expr(f"int({is_stale})"),
    }
    return profiles.withColumns(metric_columns).drop("content")


def score_deliveries(
    profiles: DataFrame, threshold: float = 5.0, min_deliveries: int = 4
) -> DataFrame:
    """Return each delivery's most anomalous metric (``trait``) and its robust z-score (``score``).

    ``is_suspicious`` is true if the score exceeds ``threshold``. A portfolio with fewer than
    ``min_deliveries`` deliveries of a report falls back to the firmwide baseline.
    """
    profiles = cut_lineage(profiles)
    portfolio_baselines = profiles.groupBy("portfolio_id", "report").agg(
        F.expr(f"count(*) >= {min_deliveries} AS has_habits"),
        *_build_quartile_aggs("own"),
    )
    firmwide_baselines = profiles.groupBy("report").agg(*_build_quartile_aggs("firm"))
    anomaly_structs = ", ".join(map(_anomaly_struct_sql, DELIVERY_METRICS))
    return (
        profiles.join(
            join_summary(portfolio_baselines, firmwide_baselines, ["report"]),
            ["portfolio_id", "report"],
        )
        .selectExpr("*", f"greatest({anomaly_structs}) AS worst")
        .selectExpr(
            *DELIVERY_KEYS,
            "line_count",
            "if(has_habits, 'portfolio', 'all portfolios') AS compared_with",
            "worst.trait",
            "worst.observed",
            "worst.expected",
            "worst.score",
            f"worst.score > {threshold} AS is_suspicious",
        )
    )


def _with_report(df: DataFrame, report: str) -> DataFrame:
    return df.withColumn("report", F.lit(report))


def _normalise_lines(df: DataFrame, label_col: str, value_expr: str) -> DataFrame:
    parsed = df.withColumn("figure", parse_percent(value_expr))
    return parsed.selectExpr(
        *DELIVERY_KEYS, "row_no", f"{label_col} AS label", "figure", "1L AS copies"
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and count their copies. Only sector exports are ever loaded twice."""
    return lines.groupBy(lines.drop("copies").columns).agg(
        F.expr("sum(copies) AS copies")
    )


def _build_quartile_aggs(prefix: str) -> list[Column]:
    return [
        F.expr(
            f"percentile_approx({metric.name}, array(0.25, 0.5, 0.75), 1000) AS {prefix}_{metric.name}"
        )
        for metric in DELIVERY_METRICS
    ]


def _anomaly_struct_sql(trait: DeliveryMetric) -> str:
    """Return SQL for a struct that sorts by the metric's anomaly score, with null scores lowest."""
    fallback = "NULL" if trait.grows_with_portfolio else f"firm_{trait.name}"
    quartiles = f"if(has_habits, own_{trait.name}, {fallback})"
    q1, median, q3 = (trait.level(f"{quartiles}[{i}]") for i in range(3))
    spread = f"greatest(double({q3} - {q1}) / {_NORMAL_IQR}, {trait.smallest_spread})"
    return f"""struct(
        round(abs({trait.level(trait.name)} - {median}) / {spread}, 6) AS score,
        '{trait.name}' AS trait,
        double({trait.name}) AS observed,
        double({quartiles}[1]) AS expected)"""
