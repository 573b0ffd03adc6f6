"""Feature stages shared by every model.

One multi-column `StringIndexer` maps the five category columns to indexes
(most frequent value first, ties in ascending string order, one extra index
shared by values unseen in training), a `VectorAssembler` packs the 21 slots,
and a `StandardScaler` divides each slot by its training standard deviation
for the logistic model.  The indexer learns from training rows only; its
dictionaries are as large as the number of distinct categories, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S


def category_indexer(cols: Sequence[str] = S.CATEGORY_FEATURES) -> StringIndexer:
    return StringIndexer(inputCols=list(cols), outputCols=[f"{c}_idx" for c in cols],
                         handleInvalid="keep", stringOrderType="frequencyDesc")


def assembler(slots: Sequence[str] = S.FEATURE_SLOTS, out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(slots), outputCol=out, handleInvalid="keep")


def scaler(inp: str = "features", out: str = "scaled_features") -> StandardScaler:
    return StandardScaler(inputCol=inp, outputCol=out, withMean=False, withStd=True)


def fit_features(train: DataFrame, scale: bool = False) -> PipelineModel:
    """Indexer and assembler (and scaler) fitted on the training rows."""
    stages = [category_indexer(), assembler()]
    if scale:
        stages.append(scaler())
    return Pipeline(stages=stages).fit(train)


def with_scaler(features: PipelineModel, train: DataFrame) -> PipelineModel:
    """The fitted indexer and assembler followed by a scaler fitted on the same training rows."""
    if scales(features):
        return features
    return PipelineModel(stages=[*features.stages, scaler().fit(features.transform(train))])


def indexer_of(model: PipelineModel) -> StringIndexerModel:
    return next(s for s in model.stages if isinstance(s, StringIndexerModel))


def dictionaries(model: PipelineModel) -> DataFrame:
    """(column_name, value, idx) for every learned category, plus the shared unseen index (value NULL)."""
    indexer = indexer_of(model)
    rows = []
    for col, labels in zip(indexer.getInputCols(), indexer.labelsArray):
        rows += [(col, v, float(i)) for i, v in enumerate(labels)]
        rows.append((col, None, float(len(labels))))
    return SparkSession.getActiveSession().createDataFrame(rows, "column_name string, value string, idx double")


def scales(model: PipelineModel) -> bool:
    return any(isinstance(s, StandardScalerModel) for s in model.stages)


def largest_category(model: PipelineModel) -> int:
    """Distinct training values of the widest category column."""
    return max(len(labels) for labels in indexer_of(model).labelsArray)


def as_array(col: str) -> F.Column:
    return vector_to_array(F.col(col))
