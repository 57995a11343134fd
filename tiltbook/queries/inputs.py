"""Readers for cleaned inputs shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from tiltbook.operators.deliveries import deduplicate_latest_delivery
from tiltbook.operators.holdings import clean_holdings
from tiltbook.operators.sectors import sector_positioning
from tiltbook.sources.tables import read_table
from tiltbook.terms import PORTFOLIO_DATE_KEY


def read_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the asset rows of the holdings report."""
    return clean_holdings(read_table(spark, data_dir, "asset_rows"))


def read_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sector positioning from the latest delivery for each portfolio and date."""
    sector_rows = read_table(spark, data_dir, "sector_rows")
    return sector_positioning(
        deduplicate_latest_delivery(sector_rows, PORTFOLIO_DATE_KEY)
    )
