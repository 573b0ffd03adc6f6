"""Modelling jobs: features, the three models, their metrics and exports.

All share one preparation: the complete modelling rows of the flight table
(known arrival delay, no missing feature or target), tagged train or test by
the hash of each row's key.  The classifier, the logistic model and the
regressor all use that one split.  Feature stages are fitted on training rows
only and travel inside every fitted model.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import features as feats
from tarmac.operators import learn, metrics, prepare
from tarmac.operators.prepare import with_split
from tarmac.session import cut_lineage, run_folder
from tarmac.sources.tables import flights

#: The first day of a flight's month, where months are told apart.
MONTH_START = "month_start"

# ---------------------------------------------------------------- preparation


def modelling_rows(flight_table: DataFrame) -> DataFrame:
    """Complete modelling rows tagged with their split."""
    return with_split(prepare.model_frame(flight_table))


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return modelling_rows(flights(spark, folder))


def _train(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "train")


def _test(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "test")


def _fixed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows scored by a fixed rule: the departure delay as score, 15 minutes as the cut."""
    rows = prepare.model_frame(flights(spark, folder))
    return rows.select(
        S.LABEL, S.TARGET,
        F.col("DEP_DELAY").cast("double").alias("score"),
        F.when(F.col("DEP_DELAY") >= 15, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )

# ---------------------------------------------------------------- features


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Category indexes learned on training rows, applied to every complete row."""
    rows = _rows(spark, folder)
    model = feats.category_indexer().fit(_train(rows))
    return model.transform(rows).select(*S.DELIVERY_KEY, "split", *S.CATEGORY_INDEXES)


def _dictionary_sql(col: str) -> str:
    return (f"SELECT {col} AS v, (row_number() OVER (ORDER BY count(*) DESC, {col}) - 1)::DOUBLE AS idx "
            f"FROM rows WHERE split = 'train' GROUP BY {col}")


def _rows_sql() -> str:
    from tarmac.plans.reports import COMPLETE_CASES_SQL, keyed_uniform_sql

    return (f"rows AS (SELECT *, CASE WHEN {keyed_uniform_sql(':42')} < 0.8 THEN 'train' ELSE 'test' END "
            f"AS split FROM ({COMPLETE_CASES_SQL}))")


CATEGORY_INDEX_SQL = (
    f"WITH {_rows_sql()}, "
    + ", ".join(f"d{i} AS ({_dictionary_sql(c)})" for i, c in enumerate(S.CATEGORY_FEATURES))
    + " SELECT rows.record_id, rows.report_ts, rows.split, "
    + ", ".join(f"coalesce(d{i}.idx, (SELECT count(*) FROM d{i})::DOUBLE) AS {c}_idx"
                for i, c in enumerate(S.CATEGORY_FEATURES))
    + " FROM rows "
    + " ".join(f"LEFT JOIN d{i} ON d{i}.v = rows.{c}" for i, c in enumerate(S.CATEGORY_FEATURES))
)


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The learned category dictionaries, saved with the feature stages for scoring to reuse."""
    rows = _rows(spark, folder)
    model = feats.fit_features(_train(rows))
    model.write().save(f"{run_folder(spark, 'feature-stages')}")
    return feats.dictionaries(model)


CATEGORY_DICTIONARY_SQL = (
    f"WITH {_rows_sql()} "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, v AS value, idx FROM ({_dictionary_sql(c)}) "
        f"UNION ALL SELECT '{c}', NULL, count(DISTINCT {c})::DOUBLE FROM rows WHERE split = 'train'"
        for c in S.CATEGORY_FEATURES)
)


def feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """The 21-slot feature vector of every complete row."""
    rows = _rows(spark, folder)
    model = feats.fit_features(_train(rows))
    return model.transform(rows).select(*S.DELIVERY_KEY, "split", feats.as_array("features").alias("features"))


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature slots divided by their training standard deviation, not centred."""
    rows = _rows(spark, folder)
    model = feats.fit_features(_train(rows), scale=True)
    return model.transform(rows).select(
        *S.DELIVERY_KEY, "split", feats.as_array("scaled_features").alias("scaled_features"))

# ---------------------------------------------------------------- models


def forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest probability of a 15-minute arrival delay for each held-out flight."""
    rows = _rows(spark, folder)
    model = learn.fit_forest_classifier(_train(rows))
    return learn.classify(model, _test(rows)).select(*S.DELIVERY_KEY, S.LABEL, "probability", "prediction")


def logistic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic-regression probability of a 15-minute arrival delay for each held-out flight."""
    rows = _rows(spark, folder)
    model = learn.fit_logistic(_train(rows))
    return learn.classify(model, _test(rows)).select(*S.DELIVERY_KEY, S.LABEL, "probability", "prediction")


def forest_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest arrival delay in minutes for each held-out flight."""
    rows = _rows(spark, folder)
    model = learn.fit_forest_regressor(_train(rows))
    return learn.regress(model, _test(rows)).select(*S.DELIVERY_KEY, S.TARGET, "prediction")


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Converged coefficients of the L2-regularised logistic model on scaled slots."""
    rows = _rows(spark, folder)
    model = learn.fit_logistic(_train(rows), max_iter=1000, tol=1e-12, standardization=False)
    return learn.coefficients(model)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The forest classifier's 15 most important slots."""
    rows = _rows(spark, folder)
    return learn.importances(learn.fit_forest_classifier(_train(rows)), 15)


def score_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Batch scoring of every complete row, train and test, with the fitted forest classifier."""
    rows = _rows(spark, folder)
    model = learn.fit_forest_classifier(_train(rows))
    return learn.classify(model, rows).select(*S.DELIVERY_KEY, "split", S.LABEL, "probability", "prediction")


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% sample of held-out flights with actual (trimmed) and predicted delay."""
    rows = _rows(spark, folder)
    model = learn.fit_forest_regressor(_train(rows))
    return _actual_vs_predicted(learn.regress(model, _test(rows)))


def _actual_vs_predicted(scored: DataFrame) -> DataFrame:
    trimmed = prepare.trim_outliers(scored, {S.TARGET: (-60, 300)})
    return prepare.keyed_sample(trimmed, 0.01, 42).select(*S.DELIVERY_KEY, S.TARGET, "prediction")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of the forest classifier's probability on held-out flights, one per distinct probability."""
    rows = _rows(spark, folder)
    scored = learn.classify(learn.fit_forest_classifier(_train(rows)), _test(rows))
    return metrics.roc_points(scored, S.LABEL, "probability")


def calibration_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out flights per tenth of the forest's predicted probability, with the observed delayed share."""
    rows = _rows(spark, folder)
    scored = learn.classify(learn.fit_forest_classifier(_train(rows)), _test(rows))
    return metrics.calibration(scored, S.LABEL, "probability", 10)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout metrics of the forest classifier, the logistic model and the forest regressor."""
    rows = cut_lineage(_rows(spark, folder))
    train, test = _train(rows), _test(rows)
    shared = feats.fit_features(train)
    scaled = feats.with_scaler(shared, train)
    frame = learn.training_frame(train, scaled, S.LABEL, S.TARGET)
    forest = learn.fit_forest_classifier(frame, features=shared)
    logistic = learn.fit_logistic(frame, features=scaled)
    regressor = learn.fit_forest_regressor(frame, features=shared)
    return _comparison(forest, logistic, regressor, test)


def _comparison(forest: PipelineModel, logistic: PipelineModel, regressor: PipelineModel,
                test: DataFrame) -> DataFrame:
    """Each model scores the held-out rows once; the scores are checkpointed and every
    metric of that model reads them."""
    keep = [S.LABEL, S.TARGET, "probability", "prediction"]
    by_forest = cut_lineage(learn.classify(forest, test).select(*keep))
    by_logistic = cut_lineage(learn.classify(logistic, test).select(*keep))
    by_regressor = cut_lineage(learn.regress(regressor, test).select(S.TARGET, "prediction"))
    parts = [
        metrics.class_report(by_forest).select(F.lit("forest_classifier").alias("model"), "metric", "value"),
        metrics.class_report(by_logistic).select(F.lit("logistic_classifier").alias("model"), "metric", "value"),
        metrics.regression_report(by_regressor, S.TARGET).select(
            F.lit("forest_regressor").alias("model"), "metric", "value"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The forest classifier's metrics for each month when it had learned from all earlier months only."""
    dated = flights(spark, folder).withColumn(MONTH_START, F.trunc("FL_DATE", "month"))
    rows = cut_lineage(prepare.complete_cases(prepare.select_features(dated, [*S.MODEL_FRAME_COLUMNS, MONTH_START])))
    sizes = {r[0]: r[1] for r in rows.groupBy(MONTH_START).count().orderBy(MONTH_START).collect()}
    months, found = list(sizes), []
    for i, tested in enumerate(months[1:], 1):
        model = learn.fit_forest_classifier(rows.where(F.col(MONTH_START) < F.lit(tested)))
        scored = cut_lineage(learn.classify(model, rows.where(F.col(MONTH_START) == F.lit(tested))).select(S.LABEL, "probability", "prediction"))
        values = {r.metric: r.value for r in metrics.class_report(scored).collect()}
        found.append((tested, sum(sizes[m] for m in months[:i]), sizes[tested], values["auc"], values["accuracy"], values["f1"]))
    return spark.createDataFrame(found, "test_month date, train_rows long, test_rows long, auc double, accuracy double, f1 double")

# ---------------------------------------------------------------- whole jobs


def train_and_export_classifier(flight_table: DataFrame, out_dir: str) -> dict[str, str]:
    """The whole classification job.

    Prepares the flights, splits them, trains the forest and, for comparison,
    the logistic model, scores the held-out rows, and writes under `out_dir`:
    `predictions` (the export, replaced on every run), `metrics` (holdout AUC,
    accuracy and weighted F1 of both models), `row_funnel`, `class_balance`
    and `feature_importance`.
    """
    rows = modelling_rows(flight_table).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = _train(rows), _test(rows)
        shared = feats.fit_features(train)
        scaled = feats.with_scaler(shared, train)
        frame = learn.training_frame(train, scaled, S.LABEL)
        forest = learn.fit_forest_classifier(frame, features=shared)
        by_logistic = cut_lineage(learn.classify(learn.fit_logistic(frame, features=scaled), test).select(S.LABEL, "probability", "prediction"))
        scored = learn.classify(forest, test).persist(StorageLevel.MEMORY_AND_DISK)
        paths = {name: f"{out_dir}/{name}" for name in
                 ("predictions", "metrics", "row_funnel", "class_balance", "feature_importance")}
        scored.select(*S.CLASS_EXPORT_COLUMNS).write.mode("overwrite").parquet(paths["predictions"])
        report = metrics.class_report(scored).select(F.lit("forest_classifier").alias("model"), "metric", "value")
        report = report.unionByName(metrics.class_report(by_logistic).select(
            F.lit("logistic_classifier").alias("model"), "metric", "value"))
        report.write.mode("overwrite").parquet(paths["metrics"])
        prepare.row_funnel(flight_table).write.mode("overwrite").parquet(paths["row_funnel"])
        rows.groupBy(S.LABEL).count().write.mode("overwrite").parquet(paths["class_balance"])
        learn.importances(forest, 15).write.mode("overwrite").parquet(paths["feature_importance"])
        scored.unpersist()
    finally:
        rows.unpersist()
    return paths


def train_and_export_regressor(flight_table: DataFrame, out_dir: str) -> dict[str, str]:
    """The whole regression job: train the forest regressor on the shared split, write
    `predictions` (replaced on every run), `metrics` (RMSE, MAE, R-squared) and the 1%
    `actual_vs_predicted` sample under `out_dir`."""
    rows = modelling_rows(flight_table).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = learn.fit_forest_regressor(_train(rows))
        scored = learn.regress(model, _test(rows)).persist(StorageLevel.MEMORY_AND_DISK)
        paths = {name: f"{out_dir}/{name}" for name in ("predictions", "metrics", "actual_vs_predicted")}
        scored.select(*S.DELAY_EXPORT_COLUMNS).write.mode("overwrite").parquet(paths["predictions"])
        metrics.regression_report(scored, S.TARGET).write.mode("overwrite").parquet(paths["metrics"])
        _actual_vs_predicted(scored).write.mode("overwrite").parquet(paths["actual_vs_predicted"])
        scored.unpersist()
    finally:
        rows.unpersist()
    return paths


def class_prediction_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole classification job and return its export read back."""
    paths = train_and_export_classifier(flights(spark, folder), run_folder(spark, "class-export"))
    return spark.read.parquet(paths["predictions"])


def delay_prediction_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole regression job and return its export read back."""
    paths = train_and_export_regressor(flights(spark, folder), run_folder(spark, "delay-export"))
    return spark.read.parquet(paths["predictions"])

# ---------------------------------------------------------------- metrics on a fixed score


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of the departure delay as a score for the 15-minute arrival label."""
    return metrics.roc_auc(_fixed_scores(spark, folder), S.LABEL, "score")


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """The same AUC from a curve reduced to about 1,000 thresholds."""
    return metrics.roc_auc_binned(_fixed_scores(spark, folder), S.LABEL, "score", 1000)


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.accuracy(_fixed_scores(spark, folder), S.LABEL, "prediction")


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.weighted_f1(_fixed_scores(spark, folder), S.LABEL, "prediction")


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion(_fixed_scores(spark, folder), S.LABEL, "prediction")


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared error of the departure delay as a prediction of the arrival delay."""
    scored = _fixed_scores(spark, folder).withColumn("prediction", F.col("score"))
    return metrics.regression_errors(scored, S.TARGET).select("rmse")


def mae(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error of the departure delay as a prediction of the arrival delay."""
    scored = _fixed_scores(spark, folder).withColumn("prediction", F.col("score"))
    return metrics.regression_errors(scored, S.TARGET).select("mae")


def r2(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the arrival delay's variance that the departure delay explains as its prediction."""
    scored = _fixed_scores(spark, folder).withColumn("prediction", F.col("score"))
    return metrics.regression_errors(scored, S.TARGET).select("r2")


def _fixed_sql() -> str:
    from tarmac.plans.reports import COMPLETE_CASES_SQL

    return (f"c AS (SELECT label, ARR_DELAY, DEP_DELAY::DOUBLE AS score, "
            f"CASE WHEN DEP_DELAY >= 15 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction FROM ({COMPLETE_CASES_SQL}))")


ROC_AUC_SQL = f"""
WITH {_fixed_sql()},
s AS (SELECT score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg FROM c GROUP BY score),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS below FROM s)
SELECT (sum(pos * (below + neg / 2.0)) / nullif(sum(pos)::DOUBLE * sum(neg), 0))::DOUBLE AS auc FROM r
"""

ACCURACY_SQL = f"""
WITH {_fixed_sql()}
SELECT (count_if(label = prediction) / nullif(count(*), 0))::DOUBLE AS accuracy FROM c
"""

CONFUSION_COUNTS_SQL = f"""
WITH {_fixed_sql()}
SELECT label, prediction, count(*)::BIGINT AS count FROM c GROUP BY label, prediction
"""

WEIGHTED_F1_SQL = f"""
WITH {_fixed_sql()},
k AS (SELECT DISTINCT label AS cls FROM c),
m AS (SELECT cls,
             count_if(c.label = cls AND c.prediction = cls) AS tp,
             count_if(c.prediction = cls) AS n_pred,
             count_if(c.label = cls) AS n_label
      FROM k, c GROUP BY cls),
f AS (SELECT n_label,
             CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0 END AS p,
             tp / n_label AS r FROM m)
SELECT (sum(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END * n_label) / sum(n_label))::DOUBLE
       AS weighted_f1 FROM f
"""

RMSE_SQL = f"""
WITH {_fixed_sql()}
SELECT sqrt(avg((score - ARR_DELAY) * (score - ARR_DELAY))) AS rmse FROM c
"""

R2_SQL = f"""
WITH {_fixed_sql()}
SELECT 1 - sum((score - ARR_DELAY) * (score - ARR_DELAY)) / (var_pop(ARR_DELAY) * count(*)) AS r2 FROM c
"""

MAE_SQL = f"""
WITH {_fixed_sql()}
SELECT avg(abs(score - ARR_DELAY)) AS mae FROM c
"""
