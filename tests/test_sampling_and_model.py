"""Stratified split and folds, SMOTE, and the classifier round trip."""

import os
import random
import tempfile

import pytest


def _labels(spark, n1, n0, parts=3):
    rows = [(i, 1) for i in range(n1)] + [(n1 + i, 0) for i in range(n0)]
    return spark.createDataFrame(rows, "reading_id long, is_fault int").repartition(parts)


def _features(spark, n1, n0, seed=0):
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(5, 1) for _ in range(4)], 1) for i in range(n1)]
    rows += [(n1 + i, [rng.gauss(0, 1) for _ in range(4)], 0) for i in range(n0)]
    return spark.createDataFrame(rows, "reading_id long, features array<double>, is_fault int")


def test_cross_validation_folds_cover_the_slice(spark):
    from faultscope.plans import training

    df = _features(spark, 12, 38, seed=2)
    folds = training.cross_validate(df, k=5, params={"maxIter": 2, "maxDepth": 2}).collect()
    assert [r["fold"] for r in folds] == [1, 2, 3, 4, 5]
    assert sum(r["n_rows"] for r in folds) == 50 and sum(r["positives"] for r in folds) == 12
    assert all(r["auc"] is None or 0.0 <= r["auc"] <= 1.0 for r in folds)
    summary = training.cross_validation_summary(spark.createDataFrame(folds)).first()
    assert summary["min_auc"] <= summary["mean_auc"] <= summary["max_auc"]


def test_training_refused_with_few_faults(spark):
    from faultscope.plans import training

    with pytest.raises(training.TrainingRefused):
        training.check_trainable(_features(spark, 4, 30))
    with pytest.raises(training.TrainingRefused):
        training.check_trainable(_features(spark, 9, 0))
    assert training.check_trainable(_features(spark, 5, 1)) == {0: 1, 1: 5}
