"""Model queries: training accuracy beats the majority class, probabilities are proper."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from seqtab.plans import tabular


@pytest.mark.parametrize("name", ["decision_tree", "logistic_regression", "random_forest",
                                  "rbf_svm"])
def test_training_accuracy_beats_majority(spark, data_dir, name):
    df = getattr(tabular, name)(spark, os.path.join(data_dir, "sf0.001")).cache()
    n = df.count()
    acc = df.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    majority = df.groupBy("label").count().agg(F.max("count")).first()[0] / n
    assert acc >= majority
    assert df.select("encounter_id").distinct().count() == n
    if "p_0" in df.columns:
        s = df.select((F.col("p_0") + F.col("p_1") + F.col("p_2")).alias("s"))
        lo, hi = s.agg(F.min("s"), F.max("s")).first()
        assert abs(lo - 1) < 1e-9 and abs(hi - 1) < 1e-9


def test_grouped_cv_logistic_holds_its_floor(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    res = tabular.grouped_cv_logistic(spark, folder).collect()
    assert sorted(r["fold"] for r in res) == [0, 1, 2]
    assert all(0 <= r["accuracy"] <= 1 for r in res)
    labelled = tabular._labelled(spark, folder)
    folds = tabular.folds.group_kfold(tabular._raw(spark, folder), "patient_nbr", 3)
    data = labelled.join(folds.select("patient_nbr", "fold"), "patient_nbr")
    floors = []
    for i in range(3):
        train_major = (data.where(F.col("fold") != i).groupBy("label").count()
                       .orderBy(F.desc("count")).first()["label"])
        held = data.where(F.col("fold") == i)
        floors.append(held.where(F.col("label") == train_major).count() / held.count())
    mean_acc = sum(r["accuracy"] for r in res) / 3
    assert mean_acc >= sum(floors) / 3 - 0.02


def test_unlabelled_encounters_are_scored_by_the_saved_model(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    unknown = (spark.read.parquet(f"{folder}/encounters.parquet")
               .where("readmitted IS NULL OR readmitted NOT IN ('<30', '>30', 'NO')"))
    rows = tabular.predict_unlabelled_encounters(spark, folder).collect()
    assert sorted(r.encounter_id for r in rows) == sorted(r.encounter_id for r in unknown.select("encounter_id").distinct().collect())
    for r in rows:
        p = (r.p_0, r.p_1, r.p_2)
        assert abs(sum(p) - 1) < 1e-9 and p[r.prediction] == max(p)
