"""Clustering, anomaly and projection jobs over the measurements.

Rows are the deduplicated measurements; the ten readings are prepared on
all rows by the automatic rules (median fill, robust or standard scaling).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import is_numeric_type, nan_to_null, q
from tabwright.models import unsupervised as U
from tabwright.operators import metrics as M
from tabwright.operators import outliers as O
from tabwright.operators import prep as PR
from tabwright.operators.clean import clean_table
from tabwright.operators.profile import missing_pct
from tabwright.operators.silhouettes import fit_cells, silhouette
from tabwright.plans.common import (APPLICATION_FEATURES, APPLICATION_KEY, READINGS, applications, complete_readings,
                                    measurements_dedup, standardized)
from tabwright.session import materialize, ship_package, work_path

FEATURE_NAMES = [f"x{i}" for i in range(len(READINGS))]


def prepared_measurements(spark: SparkSession, base: str) -> DataFrame:
    """(id, grade, x) with x the prepared readings, written once for reuse."""
    ship_package(spark)
    df = measurements_dedup(spark, base)
    cfg = PR.auto_config(df, READINGS, supervised=False)
    model = PR.fit_prep(df, cfg)
    out = model.transform(df, keep=["sample_id", "grade"], vector=None, array="x")
    return materialize(out.select(F.col("sample_id").alias("id"), "grade", "x"))


def _labels(df: DataFrame, cluster: F.Column) -> DataFrame:
    return df.select("id", "grade", "x", cluster.cast("int").alias("cluster"))


def clustered(df: DataFrame, algorithm: str) -> DataFrame:
    """Prepared rows with the ``cluster`` that an algorithm gives them."""
    if algorithm == "kmeans":
        C, _ = U.kmeans(df, 3, n_init=10)
        return _labels(df, U.label_by_centres(df, C))
    if algorithm == "minibatch_kmeans":
        C = U.minibatch_kmeans(df, 3, n_init=3)
        return _labels(df, U.label_by_centres(df, C))
    if algorithm == "agglomerative":
        C, g = U.agglomerative(df, 3)
        return _labels(df, U.label_by_centres(df, C, g))
    if algorithm == "birch":
        return U.birch(df, 3, 0.5).select("id", "grade", "x", "cluster")
    if algorithm == "gaussian_mixture":
        return U.gaussian_mixture(df, 3).select("id", "grade", "x", "cluster")
    raise ValueError(algorithm)


def _export(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").alias("sample_id"), "cluster")


def clu_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """Three k-means clusters, best of ten starts, every row labelled."""
    return _export(clustered(prepared_measurements(spark, base), "kmeans"))


def clu_minibatch_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """Three mini-batch k-means clusters, best of three starts."""
    return _export(clustered(prepared_measurements(spark, base), "minibatch_kmeans"))


def clu_agglomerative(spark: SparkSession, base: str) -> DataFrame:
    """Three Ward clusters merged from bounded k-means summaries."""
    return _export(clustered(prepared_measurements(spark, base), "agglomerative"))


def clu_gaussian_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Three full-covariance Gaussian components, most probable per row."""
    return _export(clustered(prepared_measurements(spark, base), "gaussian_mixture"))


def clu_birch(spark: SparkSession, base: str) -> DataFrame:
    """Radius-bounded summaries merged by Ward into three clusters."""
    return _export(clustered(prepared_measurements(spark, base), "birch"))


def clu_dbscan(spark: SparkSession, base: str) -> DataFrame:
    """Density clusters (eps 2, 5 samples) with noise as -1."""
    df = prepared_measurements(spark, base)
    return U.dbscan(df, 2.0, 5).select(F.col("id").alias("sample_id"), "cluster", "is_core")


def anomalies(df: DataFrame, algorithm: str) -> DataFrame:
    """What an anomaly detector says of each prepared row."""
    if algorithm == "isolation_forest":
        out = U.isolation_forest(df, 100, 256, 0.05)
    elif algorithm == "lof":
        out = U.local_outlier_factor(df, 20, 0.05)
    elif algorithm == "one_class_svm":
        out = U.one_class_svm(df, 0.05)
    elif algorithm == "elliptic_envelope":
        out = U.elliptic_envelope(df, 0.05)
    else:
        raise ValueError(algorithm)
    return out.select(F.col("id").alias("sample_id"), "is_anomaly", "score")


def ano_isolation_forest(spark: SparkSession, base: str) -> DataFrame:
    """About 5% of rows flagged by mean isolation path length (100 trees of 256 rows)."""
    return anomalies(prepared_measurements(spark, base), "isolation_forest")


def ano_lof(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose local outlier factor (20 neighbours) is above the 95th percentile."""
    return anomalies(prepared_measurements(spark, base), "lof")


def ano_one_class_svm(spark: SparkSession, base: str) -> DataFrame:
    """Rows outside a one-class RBF boundary leaving about 5% outside."""
    return anomalies(prepared_measurements(spark, base), "one_class_svm")


def ano_elliptic_envelope(spark: SparkSession, base: str) -> DataFrame:
    """The 5% of rows farthest in robust Mahalanobis distance."""
    return anomalies(prepared_measurements(spark, base), "elliptic_envelope")


def dim_pca(spark: SparkSession, base: str) -> DataFrame:
    """First two principal components of the prepared readings."""
    df = prepared_measurements(spark, base)
    return U.pca(df, 2).project(df, [F.col("id").alias("sample_id")])


def dim_truncated_svd(spark: SparkSession, base: str) -> DataFrame:
    """Top two uncentred singular directions of the prepared readings."""
    df = prepared_measurements(spark, base)
    return U.truncated_svd(df, 2).project(df, [F.col("id").alias("sample_id")])


def export_labeled(spark: SparkSession, base: str, clustering: str = "kmeans", detector: str = "isolation_forest",
                   out_dir: str | None = None) -> DataFrame:
    """Every measurement with its readings as delivered, its cluster and whether it is an anomaly; one table is written per algorithm."""
    out = out_dir or work_path(spark, "labeled")
    df = prepared_measurements(spark, base)
    rows = measurements_dedup(spark, base).select("sample_id", *[nan_to_null(q(c)).alias(c) for c in READINGS])
    for name, found in ((clustering, clustered(df, clustering).select(F.col("id").alias("sample_id"), "cluster")),
                        (detector, anomalies(df, detector).select("sample_id", "is_anomaly"))):
        rows.join(found, "sample_id").write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/{clustering}").join(spark.read.parquet(f"{out}/{detector}").select("sample_id", "is_anomaly"), "sample_id")


def segment_applicants(spark: SparkSession, base: str, segments: int = 5, out_dir: str | None = None) -> DataFrame:
    """The segment of every applicant by numeric and text features; writes the rows and the mean of each numeric feature per segment."""
    ship_package(spark)
    out = out_dir or work_path(spark, "segments")
    raw = applications(spark, base).select(*APPLICATION_KEY, *APPLICATION_FEATURES)
    df = clean_table(raw, None).table
    df = O.apply_action(df, O.fit_iqr(df, ["age", "annual_income", "debt_ratio"]), "clip")
    features = [c for c in APPLICATION_FEATURES if c in df.columns]
    model = PR.fit_prep(df, PR.auto_config(df, features, supervised=False))
    points = materialize(model.transform(df, keep=[*APPLICATION_KEY, *features], vector=None, array="x"))
    centres, _ = U.kmeans(points, segments, n_init=10)
    points.select(*APPLICATION_KEY, *features, U.nearest_centre(F.col("x"), centres).alias("segment")).write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    means = [F.avg(q(c)).alias(c) for c in features if is_numeric_type(df.schema[c].dataType)]
    rows.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), *means).write.mode("overwrite").parquet(f"{out}/profile")
    return rows.select(*APPLICATION_KEY, "segment")


# ---------------------------------------------------------------- leaderboards

def _cluster_row(df: DataFrame, name: str) -> tuple:
    df = materialize(df)
    flat = df.select("id", "cluster", *[F.col("x")[i].alias(c) for i, c in enumerate(FEATURE_NAMES)])
    sizes = {r["cluster"]: r["count"] for r in df.groupBy("cluster").count().collect()}
    n_noise = sizes.get(-1, 0)
    n_clusters = len([c for c in sizes if c != -1])
    sil = silhouette(flat, FEATURE_NAMES, "cluster")["silhouette"]
    sep = M.cluster_separation(flat, FEATURE_NAMES, "cluster")
    return (name, n_clusters, n_noise, sil, sep["davies_bouldin"], sep["calinski_harabasz"], None)


def unsupervised_leaderboard(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """k-means, mini-batch k-means and Ward clustering compared by silhouette."""
    out = out_dir or work_path(spark, "unsupervised_leaderboard")
    df = prepared_measurements(spark, base)
    proj = U.pca(df, 2).project(df, [F.col("id").alias("sample_id")])
    proj.write.mode("overwrite").parquet(f"{out}/projection")
    rows = []
    for algo, name in (("kmeans", "KMeans"), ("minibatch_kmeans", "MiniBatch KMeans"),
                       ("agglomerative", "Agglomerative")):
        try:
            lab = clustered(df, algo)
            lab.select(F.col("id").alias("sample_id"), "cluster").write.mode("overwrite").parquet(f"{out}/labels/{algo}")
            rows.append(_cluster_row(lab, name))
        except Exception as e:  # a failing algorithm becomes an error row
            rows.append((name, None, None, None, None, None, f"{type(e).__name__}: {e}"[:120]))
    rows.sort(key=lambda r: (r[3] is None, -(r[3] or 0.0)))
    return spark.createDataFrame(rows, "algorithm string, n_clusters bigint, n_noise bigint, silhouette double, "
                                       "davies_bouldin double, calinski_harabasz double, error string")


def anomaly_leaderboard(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Isolation forest, local outlier factor and one-class boundary: rows flagged by each."""
    out = out_dir or work_path(spark, "anomaly_leaderboard")
    df = prepared_measurements(spark, base)
    U.pca(df, 2).project(df, [F.col("id").alias("sample_id")]).write.mode("overwrite").parquet(f"{out}/projection")
    n = df.count()
    rows = []
    for algo, name in (("isolation_forest", "Isolation Forest"), ("lof", "Local Outlier Factor"),
                       ("one_class_svm", "One-Class SVM")):
        try:
            flagged = anomalies(df, algo)
            flagged.write.mode("overwrite").parquet(f"{out}/labels/{algo}")
            k = spark.read.parquet(f"{out}/labels/{algo}").filter("is_anomaly").count()
            rows.append((name, k, missing_pct(k, n), None))
        except Exception as e:  # a failing algorithm becomes an error row
            rows.append((name, None, None, f"{type(e).__name__}: {e}"[:120]))
    return spark.createDataFrame(rows, "algorithm string, n_anomalies bigint, pct double, error string")


def projection_leaderboard(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Principal components against truncated SVD by explained variance share."""
    out = out_dir or work_path(spark, "projection_leaderboard")
    df = prepared_measurements(spark, base)
    rows = []
    for algo, name, fn in (("pca", "PCA", U.pca), ("truncated_svd", "Truncated SVD", U.truncated_svd)):
        p = fn(df, 2)
        p.project(df, [F.col("id").alias("sample_id")]).write.mode("overwrite").parquet(f"{out}/{algo}")
        rows.append((name, 2, p.explained))
    return spark.createDataFrame(rows, "algorithm string, n_components int, explained double")


def k_sweep(spark: SparkSession, base: str, kmax: int = 10, n_init: int = 5) -> DataFrame:
    """k-means for k = 2..10 on standardised complete readings: inertia, silhouette, best k."""
    ship_package(spark)
    pts = complete_readings(measurements_dedup(spark, base))
    pts = standardized(pts, READINGS, ["sample_id"])
    df = materialize(pts.select(F.col("sample_id").alias("id"), F.array(*[q(c) for c in READINGS]).alias("x")))
    n = df.count()
    cells = fit_cells(df.select(*[F.col("x")[i].alias(c) for i, c in enumerate(READINGS)]), READINGS)
    rows = []
    for k in range(2, min(kmax, n - 1) + 1):
        C, cost = U.kmeans(df, k, n_init=n_init)
        lab = df.select("id", *[F.col("x")[i].alias(c) for i, c in enumerate(READINGS)],
                        U.nearest_centre(F.col("x"), C).alias("cluster"))
        sil = silhouette(lab, READINGS, "cluster", cells)["silhouette"]
        rows.append((k, float(cost), sil))
    best = max(rows, key=lambda r: (r[2] if r[2] is not None else -np.inf, -r[0]))[0]
    return spark.createDataFrame([(k, i, s, k == best) for k, i, s in rows],
                                 "k int, inertia double, silhouette double, best boolean")
