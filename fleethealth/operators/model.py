"""Remaining-life regression model: split, train, evaluate, store, load and score.

Training is Spark ML (gradient-boosted trees), so the fit is distributed; the
model is stored under ``<root>/<name>/<version>/`` as a Spark ``PipelineModel``
with a metadata table of metrics and the input feature signature.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.functions import expressions as X
from fleethealth.operators.frames import scalar_fields
from fleethealth.operators.rul import FEATURES

LABEL = "days_to_failure"
IMPUTED = ("equipment_age_days", "days_since_maintenance")  # nullable ages


def train_test_split(df: DataFrame, key: str = "equipment_id", test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """``key`` and ``split`` ('train' / 'test'), fixed by the key and seed alone.

    Each key draws a number in [0, 1) from a hash of itself and the seed; draws
    under the fraction go to test. With at least two keys both sides are
    non-empty: if one side would be empty, the key with the extreme draw moves.
    """
    u = X.seeded_unit(F.col(key), seed, "split")
    drawn = df.select(key).distinct().withColumn("_u", u)
    bounds = drawn.agg(F.count_if(F.col("_u") < test_fraction).alias("_nt"),
                       F.count(F.lit(1)).alias("_n"), F.min("_u").alias("_lo"),
                       F.max("_u").alias("_hi"))
    b = scalar_fields(bounds)
    n_test, n = b["_nt"], b["_n"]
    natural_test = F.col("_u") < test_fraction
    force_test = (n_test == 0) & (n >= 2) & (F.col("_u") == b["_lo"])
    force_train = (n_test == n) & (n >= 2) & (F.col("_u") == b["_hi"])
    split = F.when(force_train, "train").when(natural_test | force_test, "test").otherwise("train")
    return drawn.select(key, split.alias("split"))


def rul_pipeline(max_iter: int = 200, max_depth: int = 5, step_size: float = 0.1,
                 seed: int = 42) -> Pipeline:
    """Impute the two nullable ages, assemble the eleven features, boosted trees."""
    imputed = [f"{c}_imp" for c in IMPUTED]
    cols = [f"{c}_imp" if c in IMPUTED else c for c in FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=list(IMPUTED), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep"),
        boosted_trees(max_iter, max_depth, step_size, seed),
    ])


def boosted_trees(max_iter: int = 200, max_depth: int = 5, step_size: float = 0.1, seed: int = 42) -> GBTRegressor:
    """The regressor of remaining-life models."""
    return GBTRegressor(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                        maxIter=max_iter, maxDepth=max_depth, stepSize=step_size,
                        lossType="squared", seed=seed, checkpointInterval=10)


#: Stands for a missing feature in training rows from the past: below every real value, so trees can split it off.
MISSING = -1e9


def backtest_rows(history: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Training rows whose failure came before ``cutoff``, and test rows from that day on, with numeric features."""
    day, at = X.as_of_date(cutoff), F.col("day")
    features = [c for c in history.columns if c not in ("equipment_id", "day", LABEL)]
    rows = history.where(F.col(LABEL).isNotNull()).select(
        "equipment_id", "day", LABEL, *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in features])
    return rows.where(F.date_add(at, F.col(LABEL)) < day), rows.where(at >= day)


def train_on_history(train: DataFrame, **params) -> PipelineModel:
    """Fit boosted trees on the training rows of :func:`backtest_rows`."""
    features = [c for c in train.columns if c not in ("equipment_id", "day", LABEL)]
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), boosted_trees(**params)]).fit(train)


def _cast_features(df: DataFrame) -> DataFrame:
    return df.select("equipment_id", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                     *([F.col(LABEL).cast("double").alias(LABEL)] if LABEL in df.columns else []))


def train_rul(train: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on training rows (features + ``days_to_failure``)."""
    return rul_pipeline(**params).fit(_cast_features(train))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(_cast_features(features))


def regression_metrics(scored: DataFrame, label: str = LABEL,
                       prediction: str = "prediction") -> DataFrame:
    """n, MAE, RMSE and R² in one aggregate (R² NULL when the label is constant)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    m = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(p - y)).alias("mae"),
                   F.avg((p - y) * (p - y)).alias("mse"), F.sum((p - y) * (p - y)).alias("sse"),
                   F.var_pop(y).alias("vy"))
    sst = F.col("vy") * F.col("n")
    return m.select("n", "mae", F.sqrt("mse").alias("rmse"),
                    F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def model_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/{version}"


def model_versions(spark: SparkSession, root: str, name: str, complete: bool = True) -> list[int]:
    """Numbered versions of a model in ascending order; ``complete`` leaves out unfinished ones."""
    base = f"{root.rstrip('/')}/{name}"
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/*/metadata/_SUCCESS" if complete else f"{base}/*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    names = [f.getPath().toString().split(f"/{name}/")[-1].split("/")[0] for f in found]
    return sorted(int(v) for v in names if v.isdigit())


def save_model(spark: SparkSession, model: PipelineModel, root: str, name: str, version: str,
               metrics: dict, features: Sequence[str] = FEATURES) -> str:
    """Store the model, then a one-row metadata table (metrics and feature signature).

    A version is never replaced: saving one that exists is an error.
    """
    path = model_path(root, name, version)
    model.write().save(f"{path}/model")
    meta = spark.createDataFrame([(name, version, json.dumps(metrics, default=float),
                                   json.dumps(list(features)), LABEL)],
                                 "model_name string, version string, metrics string, "
                                 "features string, label string")
    meta.write.parquet(f"{path}/metadata")
    return path


def load_model(root: str, name: str, version: str) -> PipelineModel:
    return PipelineModel.load(f"{model_path(root, name, version)}/model")


def load_metadata(spark: SparkSession, root: str, name: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{model_path(root, name, version)}/metadata")


def score_rul(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Model prediction per asset and its risk band (from the rounded prediction)."""
    p = predict(model, features)
    days = F.col("prediction")
    return p.select("equipment_id", days.alias("predicted_days"),
                    X.risk_band(F.round(days, 0)).alias("failure_risk"))
