"""Test ML models on holdout data and approximate aggregates against exact results."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.support import AS_OF, run_sql, values
from tiltbook.analytics import anomalies, models, sketches
from tiltbook.operators.holdings import clean_holdings
from tiltbook.operators.styles import build_style_vectors
from tiltbook.queries import audit, holdings, styles
from tiltbook.queries.sql_parts import PRIMARY_BENCHMARKS_SQL, percent_sql
from tiltbook.sources.tables import read_table
from tiltbook.terms import HOLDINGS_REPORT, STYLE_COLUMNS, STYLE_REPORT, STYLE_TO_COLUMN


def test_style_clusters_are_compact_and_converged(spark, medium_dir):
    vectors = build_style_vectors(
        read_table(spark, medium_dir, "style_rows")
    ).toPandas()
    pdf = vectors.merge(
        styles.style_clusters(spark, medium_dir).toPandas(), validate="1:1"
    )
    points = pdf[list(STYLE_COLUMNS)]
    clusters = points.groupby(pdf["cluster_no"])
    centroid_dists = np.linalg.norm(
        points.to_numpy()[:, None] - clusters.mean().to_numpy(), axis=2
    )

    assert len(pdf) == len(vectors) and pdf["cluster_no"].between(0, 5).all()
    np.testing.assert_allclose(
        pdf["distance"], np.linalg.norm(points - clusters.transform("mean"), axis=1)
    )
    assert np.mean(pdf["distance"] <= centroid_dists.min(axis=1) + 1e-12) >= 0.98
    assert (pdf["distance"] ** 2).sum() <= 0.4 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


def test_identical_vectors_are_assigned_to_same_cluster(table):
    exposures = dict.fromkeys(STYLE_COLUMNS, 0.5)
    df = table("style_rows", "portfolio_id", [1, 2], report=STYLE_REPORT, **exposures)
    assert values(
        models.cluster_styles(build_style_vectors(df)), "cluster_no distance"
    ) == [(0, 0), (0, 0)]


def test_risk_model_beats_mean_baseline_on_test_split(spark, medium_dir):
    pdf = styles.active_risk_model(spark, medium_dir).toPandas()
    train = pdf[pdf["split"] == "train"]
    test = pdf[pdf["split"] == "test"].dropna()
    model_error = np.linalg.norm(test["active_risk"] - test["predicted_risk"])
    assert np.isfinite(pdf["predicted_risk"]).all()
    assert model_error <= 0.5 * np.linalg.norm(
        test["active_risk"] - train["active_risk"].mean()
    )


def test_risk_model_fits_single_row_without_test_data_leakage(table):
    test_date = AS_OF + timedelta(days=30)
    rows = [(day, "Active Share", "50%") for day in (AS_OF, test_date)]
    rows += [(AS_OF, "Active Risk", "2%"), (test_date, "Active Risk", "90%")]
    summary_df = table(
        "summary_rows", "as_of row_label cell_text", rows, report="port_sum"
    )
    exposures = dict.fromkeys(STYLE_COLUMNS, 0.5)
    df = table(
        "style_rows",
        "as_of",
        [(AS_OF,), (test_date,)],
        report=STYLE_REPORT,
        **exposures,
    )
    predicted = models.predict_active_risk(
        build_style_vectors(df), summary_df, test_from=test_date
    )
    assert values(predicted, "predicted_risk") == [(pytest.approx(0.02),)] * 2
    untrained = models.predict_active_risk(
        build_style_vectors(df), summary_df, test_from=AS_OF
    )
    assert values(untrained, "predicted_risk") == [(None,)] * 2


def test_sector_classifier_meets_holdout_accuracy_threshold(spark, medium_dir):
    pdf = styles.sector_classifier(spark, medium_dir).toPandas()
    train = pdf[pdf["split"] == "train"]
    test = pdf[pdf["split"] == "test"]
    assert len(test) >= 50 and test["asset_id"].str[-1].isin(["0", "5"]).all()
    assert set(pdf["predicted_sector"]) <= set(train["known_sector"])
    assert (test["predicted_sector"] == test["known_sector"]).mean() >= 0.65


def test_sector_classifier_does_not_train_on_holdout_labels(table):
    defaults = {"asset_name": "Stock", **dict.fromkeys(STYLE_COLUMNS, 0.5)}
    style_df = table(
        "style_rows", "asset_id", ["1", "5", "9"], report=STYLE_REPORT, **defaults
    )
    labels = [("1", "Power"), ("1", "Miner's"), ("5", "Banking"), ("9", None)]
    asset_df = table(
        "asset_rows", "asset_id sector", labels, report=HOLDINGS_REPORT, **defaults
    )
    assert values(
        models.predict_sectors(style_df, asset_df), "asset_id split predicted_sector"
    ) == [
        ("1", "train", "Miner's"),
        ("5", "test", "Miner's"),
        ("9", "unlabelled", "Miner's"),
    ]


@pytest.mark.parametrize("collinear", [False, True])
def test_implied_returns_match_ordinary_least_squares(table, collinear):
    rng = np.random.default_rng(0)
    exposures = rng.normal(size=(40, 8))
    if collinear:
        exposures[:, 1], exposures[:, 2] = exposures[:, 0], 0
    weights, targets = rng.normal(size=(2, 40)).round(4)
    style_rows = [(str(i), *row) for i, row in enumerate(exposures.tolist())]
    style_rows += [
        ("0", *[9.0] * 8),
        ("gap", None, *[1.0] * 7),
        ("gap", *[1.0] * 8),
        (None, *[1.0] * 8),
    ]
    asset_rows = [
        (str(i), f"{w:.4f}%", f"{t:.4f}%")
        for i, (w, t) in enumerate(zip(weights, targets))
    ]
    asset_rows += [
        ("gap", "1%", "1%"),
        (None, "1%", "1%"),
        ("absent", "1%", "1%"),
        ("1", "--", "1%"),
    ]
    style_df = table(
        "style_rows",
        " ".join(["asset_id", *STYLE_COLUMNS]),
        style_rows,
        report=STYLE_REPORT,
    )
    columns = "asset_id active_weight style_contrib"
    holdings_df = clean_holdings(
        table(
            "asset_rows",
            columns,
            asset_rows,
            report=HOLDINGS_REPORT,
            asset_name="Stock",
        )
    )

    actual = {
        row.style: row
        for row in models.estimate_style_returns(holdings_df, style_df).collect()
    }
    expected = np.linalg.lstsq(weights[:, None] * exposures, targets, rcond=None)[0]
    np.testing.assert_allclose(
        [actual[style].implied_return for style in STYLE_TO_COLUMN],
        expected,
        atol=1e-10,
    )
    assert {row.observations for row in actual.values()} == {40}
    assert (
        models.estimate_style_returns(holdings_df, style_df, fewest=41).collect() == []
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, hostile_dir):
    exact = run_sql(
        f"""SELECT as_of, sector, list({percent_sql("specific_contrib")}::DOUBLE) AS found
            FROM {holdings.HOLDING_LINES} WHERE {percent_sql("specific_contrib")} IS NOT NULL
            GROUP BY ALL""",
        hostile_dir,
    )
    groups = {
        (row["as_of"], row["sector"]): sorted(row["found"]) for row in exact.to_pylist()
    }
    rows = holdings.contribution_quantiles(spark, hostile_dir).collect()
    assert {(row.as_of, row.sector): row.value_count for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        sorted_values, size = groups[row.as_of, row.sector], row.value_count
        for name, q in sketches.QUANTILES.items():
            allowed = [
                v
                for i, v in enumerate(sorted_values, 1)
                if abs(i - q * size) <= 0.01 * size + 1
            ]
            assert row[name] in allowed


def test_approx_quantiles_of_large_group_are_within_one_percent(spark):
    df = spark.range(200_000).selectExpr(
        "1 AS as_of", "'Power' AS sector", "id AS specific_contrib"
    )
    row = sketches.approx_contribution_quantiles(df).first()
    assert (row.p05, row.p50, row.p95) == pytest.approx(
        (10_000, 100_000, 190_000), abs=2000
    )


def test_approx_distinct_assets_matches_exact_count(spark, hostile_dir):
    exact = run_sql(
        f"""SELECT benchmark_name, coalesce(as_of::VARCHAR, 'all') AS period_label,
                   count(DISTINCT portfolio_id) AS portfolios, count(DISTINCT asset_id) AS assets
            FROM asset_rows JOIN {PRIMARY_BENCHMARKS_SQL} USING (portfolio_id)
            WHERE report = 'specific' AND periods_in_portfolio > 0 AND asset_id IS NOT NULL
              AND sector IS NOT NULL AND asset_name NOT LIKE '%Total%'
            GROUP BY benchmark_name, ROLLUP (as_of) ORDER BY ALL""",
        hostile_dir,
    )
    actual = holdings.distinct_assets_held(spark, hostile_dir)
    assert sorted(map(tuple, actual.collect())) == [
        tuple(row.values()) for row in exact.to_pylist()
    ]


def test_approx_distinct_assets_is_within_five_percent_at_high_cardinality(
    spark, table
):
    holdings_df = spark.range(600_000).selectExpr(
        "1L AS portfolio_id",
        f"DATE '{AS_OF}' + int(id % 2) AS as_of",
        "string(id DIV 3) AS asset_id",
    )
    members_df = table("benchmark_members", "benchmark_name priority", [("World", 1)])
    estimates = values(
        sketches.distinct_assets(holdings_df, members_df), "distinct_assets"
    )
    assert estimates == [(pytest.approx(200_000, rel=0.05),)] * 3


def make_sector_export(month: int, anomaly: str | None) -> list[tuple]:
    """Build rows for a synthetic monthly sector export, optionally injecting one anomaly."""
    as_of = date(2023, month, 28)
    delay = timedelta(days=60 if anomaly == "delay_days" else month % 3)
    sector = None if anomaly == "unlabelled_share" else "Power"
    bad_values = {
        "figure_size": "0.03",
        "unreadable_share": "#VALUE!",
        "copies_earlier_date": "3.01%",
    }
    exposure = bad_values.get(anomaly, f"3.{month:02d}%")
    num_rows = 3 if anomaly == "line_count" else 30 + month % 2
    return [
        (1, as_of, datetime(2023, month, 28) + delay, sector, exposure, i)
        for i in range(num_rows)
    ]


def test_injected_anomalies_are_flagged_with_correct_reason(table):
    injected = {
        2: "line_count",
        4: "figure_size",
        6: "unreadable_share",
        8: "unlabelled_share",
        10: "delay_days",
        11: "copies_earlier_date",
    }
    rows = [
        row
        for month in range(1, 13)
        for row in make_sector_export(month, injected.get(month))
    ]
    rows.append((2, AS_OF, datetime(2024, 9, 1), "Power", "50%", 0))
    columns = "portfolio_id as_of exported_at sector portfolio_exposure row_no"
    empty_dfs = {
        name: table(name, "", [])
        for name in ("asset_rows", "country_rows", "summary_rows")
    }
    profiles_df = anomalies.profile_deliveries(
        sector_rows=table("sector_rows", columns, rows), **empty_dfs
    )

    scored_df = anomalies.score_deliveries(profiles_df)
    assert scored_df.count() == 13
    assert values(scored_df.where("is_suspicious"), "as_of trait compared_with") == [
        *(
            (date(2023, month, 28), anomaly, "portfolio")
            for month, anomaly in injected.items()
        ),
        (AS_OF, "delay_days", "all portfolios"),
    ]


def test_duplicate_loads_do_not_affect_stale_copy_detection(table):
    injected = {11: "copies_earlier_date"}
    exports = {
        month: make_sector_export(month, injected.get(month)) for month in range(1, 13)
    }
    rows = [row for month in (*exports, 4, 6, 11) for row in exports[month]]
    columns = "portfolio_id as_of exported_at sector portfolio_exposure row_no"
    empty_dfs = {
        name: table(name, "", [])
        for name in ("asset_rows", "country_rows", "summary_rows")
    }
    profiles_df = anomalies.profile_deliveries(
        sector_rows=table("sector_rows", columns, rows), **empty_dfs
    )
    replayed = values(
        profiles_df.where("replayed_share > 0"), "line_count replayed_share"
    )
    assert replayed == [(30, 0.5), (30, 0.5), (31, 0.5)]
    flagged_df = anomalies.score_deliveries(profiles_df).where("is_suspicious")
    assert values(flagged_df, "as_of trait") == [
        (date(2023, 11, 28), "copies_earlier_date")
    ]


def test_anomaly_rate_is_low_on_typical_deliveries(spark, medium_dir):
    scored_df = audit.export_anomalies(spark, medium_dir)
    assert 0 < scored_df.selectExpr("avg(int(is_suspicious))").first()[0] < 0.1
