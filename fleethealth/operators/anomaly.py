"""Per-series trend models over hourly readings and anomaly flags against them.

The model of a series is a least-squares line of y on hours relative to the
series' last point, with the residual standard deviation as its spread. A
point is anomalous when it falls outside ``forecast +/- z x spread``. Series
are independent, so fitting is one grouped aggregate and detection one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.functions import expressions as X

Z_99 = 2.576  # two-sided 99 % normal quantile
FIT_ORIGIN = "2000-01-01 00:00:00"  # x origin of the fit; any fixed time gives the same model


def fit_anomaly(series: DataFrame, min_points: int = 3) -> DataFrame:
    """One trend model per series with at least ``min_points`` non-NULL points.

    Columns: series, n, slope, intercept, resid_sd = sqrt(SSR / (n - 2)), last_ds.

    The line is fitted on hours from a fixed origin and its intercept moved to
    the series' last point afterwards (slope and residuals do not depend on the
    origin), so the fit is a single aggregate with map-side partial sums: no
    task ever holds a whole series, however long.
    """
    pts = series.filter(F.col("y").isNotNull())
    origin = F.lit(FIT_ORIGIN).cast(series.schema["ds"].dataType)
    pts = pts.withColumn("x", X.hours_between(origin, "ds"))
    g = pts.groupBy("series").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("_a"),
        F.regr_sxx("y", "x").alias("_sxx"), F.regr_sxy("y", "x").alias("_sxy"),
        F.regr_syy("y", "x").alias("_syy"),
        F.max("x").alias("_x_last"), F.max("ds").alias("last_ds"))
    ssr = F.greatest(F.lit(0.0), F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"))
    intercept = F.col("_a") + F.col("slope") * F.col("_x_last")
    return g.filter(F.col("n") >= min_points).select(
        "series", "n", "slope", intercept.alias("intercept"),
        F.sqrt(ssr / (F.col("n") - F.lit(2))).alias("resid_sd"), "last_ds")


def score_points(points: DataFrame, models: DataFrame, z: float = Z_99, margin: float = 1e-9) -> DataFrame:
    """Forecast and band for every point of a modelled series; points outside by more than ``margin`` are anomalies."""
    j = points.join(models.select("series", "slope", "intercept", "resid_sd", "last_ds"), "series")
    j = j.withColumn("forecast", F.col("intercept") + F.col("slope") * X.hours_between("last_ds", "ds"))
    lower = F.col("forecast") - F.lit(z) * F.col("resid_sd")
    upper = F.col("forecast") + F.lit(z) * F.col("resid_sd")
    return j.select("series", "ds", "y", "forecast", lower.alias("lower_bound"), upper.alias("upper_bound"),
                    ((lower - F.col("y") > margin) | (F.col("y") - upper > margin)).alias("is_anomaly"))


def detect_anomalies(series: DataFrame, models: DataFrame, z: float = Z_99) -> DataFrame:
    """Forecast, band and anomaly flag for every point of a modelled series."""
    return score_points(series.filter(F.col("y").isNotNull()), models, z, margin=0.0)


def anomaly_counts(anomalies: DataFrame, as_of) -> DataFrame:
    """Per series: scored points, anomalies overall, in the last day and week, and the last one."""
    now = X.as_of_literal(as_of)
    flag = F.col("is_anomaly")
    age = X.hours_between("ds", now)
    return anomalies.groupBy("series").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(flag).alias("anomalies"),
        F.count_if(flag & age.between(0, 24)).alias("anomalies_last_24h"),
        F.count_if(flag & age.between(0, 24 * 7)).alias("anomalies_last_7d"),
        F.max(F.when(flag, F.col("ds"))).alias("last_anomaly_ds"))
