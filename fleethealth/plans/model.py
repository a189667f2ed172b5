"""Remaining-life model jobs: split, train and store, score the fleet, rule error.

Models live in a registry folder: ``spark.fleethealth.model.root`` when set,
otherwise ``models`` below the session's shared checkpoint folder, keyed by
the table folder they were trained on.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.operators import model as M
from fleethealth.plans import fleet as FL
from fleethealth.plans import history
from fleethealth.session import checkpoint_root

MODEL_NAME = "rul_gbt"
BACKTEST_NAME = "rul_backtest"
ROWS_PER_TRAINING_PARTITION = 100_000


def model_root(spark: SparkSession, root: str) -> str:
    base = spark.conf.get("spark.fleethealth.model.root", None) or \
        f"{checkpoint_root(spark)}/models"
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{key}"


def rul_train_split(spark: SparkSession, root: str) -> DataFrame:
    return M.train_test_split(FL.rul_training_data(spark, root), "equipment_id", 0.2, 42)


def train_rul_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the train split, evaluate on test, store under the name and a new version."""
    data = FL.rul_training_data(spark, root).join(rul_train_split(spark, root), "equipment_id")
    checkpoint_root(spark)
    data = data.checkpoint(eager=True)  # one snapshot feeds split, fit and metrics
    # One row per asset: size partitions to the row count, not to the cluster, so the
    # 200 boosting rounds do not pay for hundreds of near-empty tasks.
    parts = max(1, math.ceil(data.count() / ROWS_PER_TRAINING_PARTITION))
    data = data.repartition(parts, "equipment_id").checkpoint(eager=True)
    train, test = data.filter("split = 'train'"), data.filter("split = 'test'")
    model = M.train_rul(train)
    metrics = M.regression_metrics(M.predict(model, test)).first().asDict()
    counts = {r["split"]: r["n"] for r in data.groupBy("split").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    path_root = model_root(spark, root)
    version = str(max(M.model_versions(spark, path_root, MODEL_NAME, complete=False), default=0) + 1)
    M.save_model(spark, model, path_root, MODEL_NAME, version,
                 {**metrics, "n_train": counts.get("train", 0), "n_test": counts.get("test", 0)})
    return spark.createDataFrame(
        [(MODEL_NAME, version, counts.get("train", 0), counts.get("test", 0),
          metrics["mae"], metrics["rmse"], metrics["r2"])],
        "model_name string, version string, n_train bigint, n_test bigint, mae double, "
        "rmse double, r2 double")


def score_rul_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Score all current features with the newest stored model.

    A first model is trained if none is stored; one that can't be read is an error.
    """
    path_root = model_root(spark, root)
    if not M.model_versions(spark, path_root, MODEL_NAME):
        train_rul_model(spark, root)
    newest = M.model_versions(spark, path_root, MODEL_NAME)[-1]
    return M.score_rul(M.load_model(path_root, MODEL_NAME, str(newest)), FL.rul_features(spark, root))


def rul_backtest(spark: SparkSession, root: str, cutoff: str = "2024-03-01", **params) -> DataFrame:
    """Would we have seen past failures coming? A model of what was known at ``cutoff`` predicts what came after.

    The model is stored with its errors on the test rows and those of always predicting the mean.
    """
    train, test = M.backtest_rows(history.rul_history_training(spark, root), cutoff)
    checkpoint_root(spark)
    n_train, mean = train.agg(F.count(F.lit(1)), F.avg(M.LABEL)).first()
    if n_train == 0:
        return test.select("equipment_id", "day", M.LABEL, F.lit(None).cast("double").alias("predicted_days"),
                           F.lit(None).cast("double").alias("baseline_days")).limit(0)
    # Rows in a fixed order, so that another run grows the same trees.
    parts = math.ceil(n_train / ROWS_PER_TRAINING_PARTITION)
    train = train.repartition(parts, "equipment_id", "day").sortWithinPartitions("equipment_id", "day").checkpoint(eager=True)
    model = M.train_on_history(train, **params)
    scored = model.transform(test).select("equipment_id", "day", M.LABEL, F.col("prediction").alias("predicted_days"),
                                          F.lit(mean).alias("baseline_days")).checkpoint(eager=True)
    errors = {kind: M.regression_metrics(scored, prediction=f"{kind}_days").first().asDict() for kind in ("predicted", "baseline")}
    path_root = model_root(spark, root)
    version = str(max(M.model_versions(spark, path_root, BACKTEST_NAME, complete=False), default=0) + 1)
    M.save_model(spark, model, path_root, BACKTEST_NAME, version, {**errors, "n_train": n_train, "cutoff": cutoff},
                 [c for c in train.columns if c not in ("equipment_id", "day", M.LABEL)])
    return scored


def rul_rule_metrics(spark: SparkSession, root: str) -> DataFrame:
    p = FL.rul_predictions(spark, root).select("equipment_id", "predicted_days_to_failure")
    y = FL.rul_training_data(spark, root).select("equipment_id", "days_to_failure")
    return M.regression_metrics(p.join(y, "equipment_id"), "days_to_failure",
                                "predicted_days_to_failure")
