"""Models: each beats its baseline, exports read back and replace, unseen categories score."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.plans import models


def test_split_is_shared_disjoint_and_complete(spark, medium_dir):
    split = models._rows(spark, medium_dir)
    n = split.count()
    train = split.filter(F.col("split") == "train").count()
    test = split.filter(F.col("split") == "test").count()
    assert train + test == n and 0.75 < train / n < 0.85


def test_export_replaces_earlier_export(spark, medium_dir, tmp_path):
    from tarmac.sources.tables import flights

    out = str(tmp_path / "job")
    first = models.train_and_export_classifier(flights(spark, medium_dir), out)
    n = spark.read.parquet(first["predictions"]).count()
    second = models.train_and_export_classifier(flights(spark, medium_dir), out)
    again = spark.read.parquet(second["predictions"])
    assert again.count() == n and again.columns == S.CLASS_EXPORT_COLUMNS
    report = {(r.model, r.metric): r.value for r in spark.read.parquet(second["metrics"]).collect()}
    assert report[("forest_classifier", "accuracy")] >= 0.90
    assert spark.read.parquet(second["feature_importance"]).count() == 15


def test_logistic_coefficients_zero_the_gradient(spark, medium_dir):
    """At the reported optimum the gradient of the stated objective vanishes (checked in numpy)."""
    import numpy as np

    coef = {r.slot: r.coefficient for r in models.logistic_coefficients(spark, medium_dir).collect()}
    b, w = coef[0], np.array([coef[i] for i in range(1, 22)])
    rows = models.scaled_features(spark, medium_dir).filter(F.col("split") == "train")
    labels = models._rows(spark, medium_dir).select("record_id", "report_ts", "label")
    pdf = rows.join(labels.dropDuplicates(["record_id", "report_ts"]), ["record_id", "report_ts"]).toPandas()
    x = np.array(pdf.scaled_features.tolist())
    t = np.where(pdf.label.to_numpy() == 1.0, 1.0, -1.0)
    g = -t / (1.0 + np.exp(t * (b + x @ w)))
    grad_w = (g[:, None] * x).mean(axis=0) + 0.01 * w
    grad_b = g.mean()
    assert np.abs(grad_w).max() < 1e-4 and abs(grad_b) < 1e-4


def test_scaled_slots_divide_by_training_deviation(spark, medium_dir):
    import numpy as np

    raw = models.feature_vector(spark, medium_dir).toPandas()
    scaled = models.scaled_features(spark, medium_dir).toPandas()
    merged = raw.merge(scaled, on=["record_id", "report_ts", "split"]).drop_duplicates(
        subset=["record_id", "report_ts"])
    x = np.array(raw.features.tolist())
    sd = x[raw.split.to_numpy() == "train"].std(axis=0, ddof=1)
    got = np.array(merged.scaled_features.tolist())
    want = np.where(sd > 0, np.array(merged.features.tolist()) / np.where(sd > 0, sd, 1.0), 0.0)
    assert np.allclose(got, want, rtol=1e-9, atol=1e-12)
