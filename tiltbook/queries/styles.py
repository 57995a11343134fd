"""Queries on style exposures and the models trained on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiltbook.analytics import models
from tiltbook.analytics.neighbours import find_nearest_peers
from tiltbook.operators import styles
from tiltbook.operators.deliveries import deduplicate_latest_delivery
from tiltbook.queries.inputs import read_holdings
from tiltbook.queries.sql_parts import EXPOSURE_COLUMNS_SQL, latest_delivery_sql
from tiltbook.sources.tables import read_table

RISK_MODEL_TEST_FROM = date(2023, 3, 1)


def _load_latest_style_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_latest_delivery(read_table(spark, data_dir, "style_rows"))


def _load_style_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return styles.build_style_vectors(read_table(spark, data_dir, "style_rows"))


def asset_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset-level rows from the latest delivery of both exposure reports."""
    return styles.asset_exposures(_load_latest_style_rows(spark, data_dir))


ASSET_EXPOSURES_SQL = f"""
SELECT portfolio_id, as_of, report, row_no, asset_name, {EXPOSURE_COLUMNS_SQL}
FROM {latest_delivery_sql("style_rows")} WHERE report IN ('facs', 'facs_activeExp')
"""


def style_exposure_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight portfolio-level style exposures from each date's latest delivery."""
    return styles.build_style_snapshot(_load_latest_style_rows(spark, data_dir))


STYLE_EXPOSURE_SNAPSHOT_SQL = f"""
SELECT portfolio_id, as_of, row_no, {EXPOSURE_COLUMNS_SQL}
FROM {latest_delivery_sql("style_rows")} WHERE report = 'facs' AND asset_name IS NULL
"""


def style_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by style exposure for each portfolio and date."""
    return find_nearest_peers(_load_style_vectors(spark, data_dir))


def style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster portfolios into six style groups to compare managers by how they actually invest."""
    return models.cluster_styles(_load_style_vectors(spark, data_dir))


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sector for every stock so that unclassified stocks need not count as cash."""
    asset_df = read_table(spark, data_dir, "asset_rows")
    return models.predict_sectors(read_table(spark, data_dir, "style_rows"), asset_df)


def active_risk_model(
    spark: SparkSession, data_dir: str, test_from: date = RISK_MODEL_TEST_FROM
) -> DataFrame:
    """Predict active risk from exposures and active share, to impute gaps and flag outliers."""
    summary_df = read_table(spark, data_dir, "summary_rows")
    return models.predict_active_risk(
        _load_style_vectors(spark, data_dir), summary_df, test_from
    )


def implied_style_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the style returns that best fit each date's reported style contributions."""
    style_df = read_table(spark, data_dir, "style_rows")
    return models.estimate_style_returns(read_holdings(spark, data_dir), style_df)
