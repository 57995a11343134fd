"""Handle restated, replayed and late-arriving exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltbook.skew import unpartitioned
from tiltbook.terms import EXPORT_KEY

# A delivery is one version of an export, identified by its export timestamp.
DELIVERY_KEYS = (*EXPORT_KEY, "exported_at")

_UTC_EPOCH_DAY_SQL = "int(floor(unix_seconds(exported_at) / 86400))"


def delivery_date() -> Column:
    """Return the UTC date of a delivery, regardless of the session time zone."""
    return F.expr(f"date_from_unix_date({_UTC_EPOCH_DAY_SQL})")


def delay_days() -> Column:
    """Return the number of days from the report date to the UTC delivery date."""
    return F.expr(f"{_UTC_EPOCH_DAY_SQL} - unix_date(as_of)")


def filter_latest_delivery(
    df: DataFrame, keys: Sequence[str] = EXPORT_KEY
) -> DataFrame:
    """Return the rows of each export's latest delivery, including duplicates from replays.

    Uses an aggregation and a semi join instead of a window function, so that a very large export
    is distributed across many tasks.
    """
    latest_timestamps = df.groupBy(*keys).agg(F.expr("max(exported_at) AS exported_at"))
    latest_rows = df.join(latest_timestamps, [*keys, "exported_at"], "left_semi")
    return unpartitioned(latest_rows).selectExpr(*df.columns)


def deduplicate_latest_delivery(
    df: DataFrame, keys: Sequence[str] = EXPORT_KEY
) -> DataFrame:
    """Return the rows of each export's latest delivery, with exact duplicates removed."""
    return filter_latest_delivery(df, keys).distinct()
