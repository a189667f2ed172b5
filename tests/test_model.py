"""Remaining-life model: split laws, quality against the mean, save and reload."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from fleethealth.operators import model as M
from fleethealth.plans import fleet


def test_split_is_stable_and_near_one_fifth(spark):
    ids = spark.range(5000).select(F.concat(F.lit("E"), F.col("id").cast("string")).alias("equipment_id"))
    a = dict(M.train_test_split(ids).collect())
    b = dict(M.train_test_split(ids.repartition(13)).collect())
    assert a == b
    n = len(a)
    share = sum(v == "test" for v in a.values()) / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n)
    more = ids.unionByName(spark.createDataFrame([("NEW1",), ("NEW2",)], "equipment_id string"))
    c = dict(M.train_test_split(more).collect())
    assert all(c[k] == v for k, v in a.items())


def test_split_puts_a_row_on_each_side(spark):
    two = spark.createDataFrame([("A",), ("B",)], "equipment_id string")
    assert sorted(r.split for r in M.train_test_split(two).collect()) == ["test", "train"]


def test_model_beats_mean_and_round_trips(spark, data_dir):
    data = fleet.rul_training_data(spark, os.path.join(data_dir, "sf0.01"))
    data = data.join(M.train_test_split(data), "equipment_id").cache()
    train, test = data.filter("split = 'train'"), data.filter("split = 'test'")
    model = M.train_rul(train, max_iter=40)
    scored = M.predict(model, test)
    mae = M.regression_metrics(scored).first().mae
    mean = train.agg(F.avg("days_to_failure")).first()[0]
    base = test.agg(F.avg(F.abs(F.col("days_to_failure") - F.lit(mean)))).first()[0]
    assert mae < base
    root = tempfile.mkdtemp(prefix="models-")
    M.save_model(spark, model, root, "rul_gbt", "t", {"mae": mae})
    again = M.load_model(root, "rul_gbt", "t")
    p1 = {r.equipment_id: r.prediction for r in scored.select("equipment_id", "prediction").collect()}
    p2 = {r.equipment_id: r.prediction for r in M.predict(again, test).select(
        "equipment_id", "prediction").collect()}
    assert p1 == p2
    assert M.model_versions(spark, root, "rul_gbt") == []  # "t" is no number
    for version in ("1", "2"):
        M.save_model(spark, model, root, "rul_gbt", version, {"mae": mae})
    os.makedirs(os.path.join(root, "rul_gbt", "10"))  # a training that was cut off
    assert M.model_versions(spark, root, "rul_gbt") == [1, 2]
    assert M.model_versions(spark, root, "rul_gbt", complete=False) == [1, 2, 10]
    meta = M.load_metadata(spark, root, "rul_gbt", "t").first()
    assert "days_since_last_failure" in meta.features


def test_rule_predictions_stay_in_range(spark, data_dir):
    p = fleet.rul_predictions(spark, os.path.join(data_dir, "odd"))
    r = p.agg(F.min("predicted_days_to_failure"), F.max("predicted_days_to_failure")).first()
    assert r[0] >= 5 and r[1] <= 365
