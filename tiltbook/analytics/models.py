"""Models trained on style exposures. Training is distributed; only coefficients are collected."""

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltbook.functions.literals import literal, format_sql_literals
from tiltbook.operators.deliveries import filter_latest_delivery
from tiltbook.operators.holdings import filter_asset_rows
from tiltbook.operators.scorecard import extract_headline_metrics
from tiltbook.storage.scratch import cut_lineage
from tiltbook.terms import (
    PORTFOLIO_DATE_KEY,
    STYLE_COLUMNS,
    STYLE_REPORT,
    STYLE_TO_COLUMN,
)


def cluster_styles(
    vectors: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster style vectors with k-means and return each vector's distance to its centroid."""
    features = _with_features(cut_lineage(vectors), *STYLE_COLUMNS)
    if features.isEmpty():
        clustered = features.selectExpr("*", "0 AS cluster_no")
    else:
        # The default block solver fails when there are fewer distinct vectors than clusters.
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=200, tol=1e-6, solver="row")
        clustered = (
            kmeans.setPredictionCol("cluster_no").fit(features).transform(features)
        )
    centroids = clustered.groupBy("cluster_no").agg(
        *(F.expr(f"avg({name}) AS mean_{name}") for name in STYLE_COLUMNS)
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in STYLE_COLUMNS
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of input size.
    return clustered.join(F.broadcast(centroids), "cluster_no").selectExpr(
        *PORTFOLIO_DATE_KEY, "cluster_no", f"sqrt({squared_distance}) AS distance"
    )


def predict_active_risk(
    vectors: DataFrame, summary_rows: DataFrame, test_from: date
) -> DataFrame:
    """Predict active risk from style exposures and active share using ridge regression.

    Dates on or after ``test_from`` are held out as a test set to measure out-of-sample error.
    """
    metrics = extract_headline_metrics(summary_rows).selectExpr(
        *PORTFOLIO_DATE_KEY,
        f"if(as_of < {literal(test_from)}, 'train', 'test') AS split",
        "active_share",
        "active_risk",
    )
    with_active_share = metrics.where("active_share IS NOT NULL")
    dataset = cut_lineage(with_active_share.join(vectors, list(PORTFOLIO_DATE_KEY)))
    features = _with_features(dataset, *STYLE_COLUMNS, "active_share")
    train_df = features.where("split = 'train' AND active_risk IS NOT NULL")
    if train_df.isEmpty():
        return features.selectExpr(*metrics.columns, "double(NULL) AS predicted_risk")
    model = LinearRegression(
        labelCol="active_risk", solver="normal", regParam=1e-5
    ).fit(train_df)
    predictions = model.transform(features)
    return predictions.selectExpr(
        *metrics.columns, "greatest(prediction, 0) AS predicted_risk"
    )


def predict_sectors(
    style_rows: DataFrame, asset_rows: DataFrame, test_id_suffixes: str = "05"
) -> DataFrame:
    """Predict each stock's sector from its mean style exposures using Gaussian naive Bayes.

    Stocks whose ID ends in any character of ``test_id_suffixes`` are held out of training.
    """
    mean_exposures = (
        style_rows.where(f"report = '{STYLE_REPORT}' AND asset_name IS NOT NULL")
        .groupBy("asset_id")
        .agg(*(F.expr(f"avg({name}) AS {name}") for name in STYLE_COLUMNS))
        .dropna()
    )
    labelled_assets = filter_asset_rows(asset_rows).where("sector IS NOT NULL")
    sector_counts = labelled_assets.groupBy("asset_id", "sector").count()
    sectors = sector_counts.groupBy("asset_id").agg(
        F.expr("min(struct(-count, sector)).sector AS known_sector")
    )
    split_expr = f"""CASE WHEN known_sector IS NULL THEN 'unlabelled'
                     WHEN right(asset_id, 1) IN ({format_sql_literals(test_id_suffixes)}) THEN 'test'
                     ELSE 'train' END"""
    dataset = cut_lineage(
        mean_exposures.join(sectors, "asset_id", "left").withColumn(
            "split", F.expr(split_expr)
        )
    )
    features = _with_features(dataset, *STYLE_COLUMNS)
    train_df = features.where("split = 'train'")
    output_columns = ("asset_id", "split", "known_sector")
    if train_df.isEmpty():
        return features.selectExpr(*output_columns, "string(NULL) AS predicted_sector")
    indexer = StringIndexer(inputCol="known_sector", outputCol="label").fit(train_df)
    model = NaiveBayes(modelType="gaussian").fit(indexer.transform(train_df))
    labels_sql = format_sql_literals(indexer.labelsArray[0])
    predictions = model.transform(features)
    return predictions.selectExpr(
        *output_columns, f"array({labels_sql})[int(prediction)] AS predicted_sector"
    )


def estimate_style_returns(
    holdings: DataFrame, style_rows: DataFrame, fewest: int = 30
) -> DataFrame:
    """Estimate each date's style returns from its style contributions using least squares.

    A holding's contribution is modelled as its active weight times the sum of exposure times
    return, using exposures from the latest delivery. Spark aggregates the normal equations,
    leaving one small linear system to solve per date. Dates with fewer than ``fewest``
    observations are skipped.
    """
    asset_keys = [*PORTFOLIO_DATE_KEY, "asset_id"]
    latest_rows = filter_latest_delivery(style_rows.where(f"report = '{STYLE_REPORT}'"))
    rows_with_id = latest_rows.where("asset_id IS NOT NULL")
    exposures = rows_with_id.groupBy(*asset_keys).agg(
        *(F.expr(f"min_by({name}, row_no) AS {name}") for name in STYLE_COLUMNS)
    )
    # All rows for an asset share the same exposures, so they can be aggregated before the join.
    asset_totals = (
        holdings.dropna(subset=["active_weight", "style_contrib"])
        .groupBy(*asset_keys)
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("sum(active_weight * active_weight) AS weight_squares"),
            F.expr("sum(active_weight * style_contrib) AS weighted_contribs"),
        )
    )
    observations = asset_totals.join(exposures.dropna(), asset_keys)
    style_pairs = combinations_with_replacement(STYLE_COLUMNS, 2)
    gram_exprs = (f"sum(weight_squares * {a} * {b})" for a, b in style_pairs)
    moment_exprs = (f"sum(weighted_contribs * {name})" for name in STYLE_COLUMNS)
    normal_equations = observations.groupBy("as_of").agg(
        F.expr("sum(line_count) AS observations"),
        F.expr(f"array({', '.join(gram_exprs)}) AS products"),
        F.expr(f"array({', '.join(moment_exprs)}) AS moments"),
    )

    @F.pandas_udf("array<double>")
    def solve_normal_equations(gram_upper: pd.Series, moments: pd.Series) -> pd.Series:
        rhs = np.stack(moments.to_numpy())
        num_systems, num_styles = rhs.shape
        row_idx, col_idx = np.triu_indices(num_styles)
        gram = np.empty((num_systems, num_styles, num_styles))
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = np.stack(
            gram_upper.to_numpy()
        )
        pseudoinverse = np.linalg.pinv(gram, rcond=1e-13, hermitian=True)
        return pd.Series(list(np.einsum("nij,nj->ni", pseudoinverse, rhs)))

    solutions = normal_equations.where(f"observations >= {fewest}").withColumn(
        "returns", solve_normal_equations("products", "moments")
    )
    returns_by_style = (
        f"map_from_arrays(array({format_sql_literals(STYLE_TO_COLUMN)}), returns)"
    )
    return solutions.selectExpr(
        "*", f"explode({returns_by_style}) AS (style, implied_return)"
    ).select("as_of", "style", "observations", "implied_return")


def _with_features(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(columns)})"))
    )
