"""Shared supervised learning utilities: holdout split, reproducible training and metric logging."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskledger.functions.literals import create_literal_df
from deskledger.sources.store import Store

logger = logging.getLogger(__name__)

SEED = 7
ROWS_PER_TRAINING_TASK = 20_000
MAX_TRAINING_TASKS = 20_000
QUALITY_LOG = "audit/model_quality"
QUALITY_SCHEMA = "model string, metric string, held_out_rows bigint, score double, baseline_score double"


class ModelQuality(NamedTuple):
    """Holdout scores for a model and a simple baseline."""

    model: str
    metric: str
    held_out_rows: int
    score: float | None
    baseline_score: float | None

    @property
    def higher_is_better(self) -> bool:
        return self.metric != "mean_absolute_error"

    @property
    def beats_baseline(self) -> bool | None:
        """Whether the model strictly outperforms the baseline; None if either score is missing."""
        if self.score is None or self.baseline_score is None:
            return None
        delta = self.score - self.baseline_score
        return delta > 0 if self.higher_is_better else delta < 0


class TrainingResult(NamedTuple):
    predictions: DataFrame
    quality: ModelQuality


def build_scorecard(
    spark: SparkSession, qualities: Sequence[ModelQuality]
) -> DataFrame:
    """Return one row per model with its scores and whether it outperforms its baseline."""
    rows = [
        (*quality, quality.higher_is_better, quality.beats_baseline)
        for quality in qualities
    ]
    comparison_schema = "higher_is_better boolean, beats_baseline boolean"
    return create_literal_df(spark, rows, f"{QUALITY_SCHEMA}, {comparison_schema}")


def record_quality(store: Store, quality: ModelQuality) -> None:
    logger.info(
        "%s: %s on %d held-out rows is %s, against %s for the baseline", *quality
    )
    store.append(QUALITY_LOG, create_literal_df(store.spark, [quality], QUALITY_SCHEMA))


def is_holdout(key_col: str) -> Column:
    """Flag a deterministic 20% of keys as holdout, keeping each person or team in one split."""
    return F.crc32(F.encode(key_col, "UTF-8")) % 5 == 0


def feature_array(expressions: Sequence[str]) -> Column:
    """Build a feature array from SQL expressions, replacing nulls with 0."""
    return F.expr(
        f"array({', '.join(f'coalesce(double({sql}), 0)' for sql in expressions)})"
    )


def fit(
    estimator: Estimator, train_df: DataFrame, key_cols: Sequence[str]
) -> Model | None:
    """Fit on the ``inputs`` and ``label`` columns, or return ``None`` if ``train_df`` is empty.

    MLlib's sampling depends on partitioning. Rows are partitioned and sorted by ``key_cols``, and
    the partition count depends only on the row count, so training is reproducible on any cluster.
    """
    row_count = train_df.count()
    if row_count == 0:
        return None
    num_partitions = min(1 + row_count // ROWS_PER_TRAINING_TASK, MAX_TRAINING_TASKS)
    partitioned_df = train_df.repartition(
        num_partitions, *key_cols
    ).sortWithinPartitions(*key_cols)
    return estimator.fit(
        partitioned_df.withColumn("features", array_to_vector("inputs"))
    )


def predict(model: Model, df: DataFrame) -> DataFrame:
    return model.transform(df.withColumn("features", array_to_vector("inputs")))


def classify(
    df: DataFrame,
    label_col: str,
    classes: Sequence[str],
    key_cols: Sequence[str],
    trees: int,
) -> DataFrame:
    """Train a random forest and add ``predicted`` and ``confidence`` columns.

    Training uses the non-holdout rows whose ``label_col`` is in ``classes``. If there are none,
    both columns are null.
    """
    class_names = F.lit(list(classes)).cast("array<string>")
    label = F.array_position(class_names, F.col(label_col)) - 1
    train_df = (
        df.filter("not is_holdout").withColumn("label", label).filter("label >= 0")
    )
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=6, minInstancesPerNode=2, seed=SEED
    )
    model = fit(forest, train_df, key_cols)
    if model is None:
        return df.selectExpr(
            "*", "string(null) as predicted", "double(null) as confidence"
        )
    return predict(model, df).select(
        *df.columns,
        class_names[F.col("prediction").cast("int")].alias("predicted"),
        F.round(F.array_max(vector_to_array("probability")), 6).alias("confidence"),
    )


def accuracy(
    model: str,
    holdout_df: DataFrame,
    label_col: str,
    prediction_col: str,
    baseline: Column,
) -> ModelQuality:
    scores = (
        F.avg((pred == F.col(label_col)).cast("double"))
        for pred in (F.col(prediction_col), baseline)
    )
    return ModelQuality(
        model, "accuracy", *holdout_df.agg(F.count("*"), *scores).first()
    )


def evaluate_mae(
    model: str,
    holdout_df: DataFrame,
    label_col: str,
    prediction_col: str,
    baseline_col: str,
) -> ModelQuality:
    errors = (
        F.expr(f"avg(abs({pred} - {label_col}))")
        for pred in (prediction_col, baseline_col)
    )
    return ModelQuality(
        model, "mean_absolute_error", *holdout_df.agg(F.count("*"), *errors).first()
    )
