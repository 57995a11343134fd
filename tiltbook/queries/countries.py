"""Queries on the country exposure hierarchy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiltbook.operators import comparison, countries
from tiltbook.queries.scorecards import BENCHMARK_ASSIGN_SQL, benchmark_assign
from tiltbook.queries.sql_parts import percent_sql, percent_sum_sql
from tiltbook.sources.tables import read_table
from tiltbook.terms import PORTFOLIO_DATE_KEY

QUARTER_END = date(2023, 3, 31)
PRIOR_QUARTER_END = date(2022, 12, 31)

_REGIONS = list(comparison.REGION_ORDER)

_EXACT_EXPOSURE = f"""(
    WITH lines AS (
        SELECT portfolio_id, as_of, {percent_sql("active_weight")} AS share,
               coalesce(nullif(parent_node[2:], ''), asset_id) AS branch,
               if(branch = 'U.S.', 'United States of America', trim(country_name, ' ')) AS country
        FROM country_rows LEFT JOIN country_codes ON alpha3 = asset_id
        WHERE row_no <> 0 AND regexp_full_match(parent_node, '/[A-Za-z ]*')
          AND {percent_sql("weight")} IS NOT NULL
    )
    SELECT portfolio_id, as_of, if(branch = 'U.S.' OR country = 'China', country, branch) AS region,
           country, sum(share) AS active_weight
    FROM lines WHERE branch IS NOT NULL AND country IS NOT NULL AND share IS NOT NULL
    GROUP BY ALL)"""


def _read_country_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "country_rows"), read_table(
        spark, data_dir, "country_codes"
    )


def _load_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_exposure(*_read_country_tables(spark, data_dir))


def _sort_no_sql(table: str) -> str:
    return f"""row_number() OVER (
        PARTITION BY {table} ORDER BY list_position({_REGIONS}, region), NOT is_subtotal, country
    )::INT AS sort_no"""


def country_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active weight by region and country."""
    return _load_exposure(spark, data_dir)


COUNTRY_EXPOSURE_SQL = f"""
SELECT * REPLACE (active_weight::DOUBLE AS active_weight) FROM {_EXACT_EXPOSURE}
"""


def benchmark_country_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each benchmark's portfolios on a common set of regions and countries per date."""
    assignments = benchmark_assign(spark, data_dir)
    return comparison.build_country_matrix(_load_exposure(spark, data_dir), assignments)


BENCHMARK_COUNTRY_MATRIX_SQL = f"""
WITH own AS (
    SELECT * FROM ({COUNTRY_EXPOSURE_SQL}) JOIN ({BENCHMARK_ASSIGN_SQL}) USING (portfolio_id)
    WHERE region IN {_REGIONS}
)
SELECT benchmark_name, portfolio_id, as_of, region, country, active_weight
FROM (SELECT DISTINCT benchmark_name, as_of, portfolio_id FROM own)
JOIN (SELECT DISTINCT benchmark_name, as_of, region, country FROM own) USING (benchmark_name, as_of)
LEFT JOIN own USING (benchmark_name, portfolio_id, as_of, region, country)
"""


def country_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period-over-period changes in country active weight, flagging entries and exits."""
    return countries.compute_period_changes(_load_exposure(spark, data_dir))


COUNTRY_PERIOD_CHANGE_SQL = f"""
WITH own AS {_EXACT_EXPOSURE}, steps AS (
    SELECT *, lag(as_of) OVER (PARTITION BY portfolio_id ORDER BY as_of) AS prior_as_of
    FROM (SELECT DISTINCT portfolio_id, as_of FROM own) QUALIFY prior_as_of IS NOT NULL
), sides AS (
    SELECT steps.*, own.as_of AS stamp, region, country, active_weight AS share
    FROM steps JOIN own USING (portfolio_id)
)
SELECT portfolio_id, as_of, region, country, prior_as_of,
       coalesce(n.share, 0)::DOUBLE AS active_weight, coalesce(o.share, 0)::DOUBLE AS prior_weight,
       (coalesce(n.share, 0) - coalesce(o.share, 0))::DOUBLE AS weight_change,
       CASE WHEN o.share IS NULL THEN 'entered' WHEN n.share IS NULL THEN 'exited'
            ELSE 'kept' END AS movement
FROM (FROM sides WHERE stamp = as_of) n
FULL JOIN (FROM sides WHERE stamp = prior_as_of) o
    USING (portfolio_id, as_of, prior_as_of, region, country)
"""


def region_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's country exposure in display order, with a subtotal per region."""
    exposure = _load_exposure(spark, data_dir)
    return comparison.add_region_subtotals(
        exposure, PORTFOLIO_DATE_KEY, ["active_weight"]
    )


REGION_SUBTOTALS_SQL = f"""
WITH summed AS (
    SELECT portfolio_id, as_of, region, coalesce(e.country, region) AS country,
           grouping(e.country) = 1 AS is_subtotal, sum(active_weight)::DOUBLE AS active_weight
    FROM {_EXACT_EXPOSURE} e WHERE region IN {_REGIONS}
    GROUP BY portfolio_id, as_of, region, ROLLUP (e.country)
)
SELECT portfolio_id, as_of, {_sort_no_sql("portfolio_id, as_of")}, * EXCLUDE (portfolio_id, as_of)
FROM summed
"""


def comparison_sql(members_sql: str, as_of: date, prior_as_of: date) -> str:
    """Build the two-date comparison SQL for the portfolios and benchmarks in ``members_sql``."""
    return f"""
    WITH members AS ({members_sql}), own AS (
        SELECT * FROM {_EXACT_EXPOSURE}
        WHERE region IN {_REGIONS} AND as_of IN ('{as_of}', '{prior_as_of}')
    ), grid AS (
        SELECT benchmark_name, portfolio_id, region, country AS name,
               coalesce(n.active_weight, 0) AS now, coalesce(o.active_weight, 0) AS before
        FROM members
        JOIN (SELECT DISTINCT benchmark_name, region, country
              FROM own JOIN members USING (portfolio_id)) USING (benchmark_name)
        LEFT JOIN (FROM own WHERE as_of = '{as_of}') n USING (portfolio_id, region, country)
        LEFT JOIN (FROM own WHERE as_of = '{prior_as_of}') o USING (portfolio_id, region, country)
    ), summed AS (
        SELECT benchmark_name, portfolio_id, region, coalesce(name, region) AS country,
               grouping(name) = 1 AS is_subtotal, sum(now) AS now, sum(now - before) AS change
        FROM grid GROUP BY benchmark_name, portfolio_id, region, ROLLUP (name)
    )
    SELECT * EXCLUDE (now, change), {_sort_no_sql("portfolio_id")},
           now::DOUBLE AS active_weight, change::DOUBLE AS weight_change
    FROM summed
    """


def country_comparison(
    spark: SparkSession,
    data_dir: str,
    as_of: date = QUARTER_END,
    prior_as_of: date = PRIOR_QUARTER_END,
) -> DataFrame:
    """Compare country exposure between two historical dates using previously loaded rows."""
    country_rows, country_codes = _read_country_tables(spark, data_dir)
    portfolio_ids = comparison.get_keys_on_all_dates(
        country_rows, [as_of, prior_as_of], ["portfolio_id"]
    )
    assignments = benchmark_assign(spark, data_dir).join(portfolio_ids, "portfolio_id")
    exposure = countries.country_exposure(country_rows, country_codes)
    return comparison.compare_dates(exposure, assignments, as_of, prior_as_of)


_MEMBERS_WITH_BOTH_TREES = f"""
SELECT portfolio_id, benchmark_name
FROM ({BENCHMARK_ASSIGN_SQL}) JOIN country_rows USING (portfolio_id)
WHERE as_of IN ('{QUARTER_END}', '{PRIOR_QUARTER_END}')
GROUP BY ALL HAVING count(DISTINCT as_of) = 2
"""
COUNTRY_COMPARISON_SQL = comparison_sql(
    _MEMBERS_WITH_BOTH_TREES, QUARTER_END, PRIOR_QUARTER_END
)


def unknown_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country codes missing from the lookup table and the weight dropped as a result."""
    return countries.find_unknown_codes(*_read_country_tables(spark, data_dir))


UNKNOWN_COUNTRY_CODES_SQL = f"""
SELECT as_of, asset_id AS unknown_code, count(*) AS line_count,
       count(DISTINCT portfolio_id) AS portfolio_count, {percent_sum_sql("weight")}::DOUBLE AS lost_weight,
       coalesce(sum(abs({percent_sql("active_weight")})), 0)::DOUBLE AS gross_active_weight
FROM country_rows
WHERE row_no > 0 AND regexp_full_match(parent_node, '/[A-Za-z ]+')
  AND asset_id IS NOT NULL AND asset_id NOT IN (SELECT alpha3 FROM country_codes)
GROUP BY ALL
"""


def country_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up leaf weights through the country tree and compare them with reported subtotals."""
    return countries.roll_up_tree(read_table(spark, data_dir, "country_rows"))


COUNTRY_TREE_ROLLUP_SQL = f"""
WITH nodes AS (
    SELECT portfolio_id, as_of, row_no, parent_node, {percent_sql("weight")} AS share,
           if(parent_node = '/', '', parent_node) || '/' || asset_id AS node_path
    FROM country_rows WHERE asset_id IS NOT NULL AND starts_with(parent_node, '/')
), descents AS (
    SELECT up.*, down.row_no AS lower_row, down.share AS lower_share
    FROM nodes up JOIN nodes down USING (portfolio_id, as_of)
    WHERE up.row_no <> down.row_no AND starts_with(down.parent_node || '/', up.node_path || '/')
), flagged AS (
    SELECT *, NOT EXISTS (
        FROM descents d
        WHERE d.portfolio_id = e.portfolio_id AND d.as_of = e.as_of AND d.row_no = e.lower_row
    ) AS is_leaf
    FROM descents e
)
SELECT portfolio_id, as_of, row_no, node_path, count(*) FILTER (is_leaf) AS leaf_count,
       coalesce(sum(lower_share) FILTER (is_leaf), 0)::DOUBLE AS leaf_weight,
       share::DOUBLE AS stated_weight,
       (coalesce(sum(lower_share) FILTER (is_leaf), 0) - share)::DOUBLE AS difference
FROM flagged GROUP BY portfolio_id, as_of, row_no, node_path, share
"""
