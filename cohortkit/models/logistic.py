"""Logistic regression with a fallback for empty or single-class training data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.models.convergence import warn_unconverged
from cohortkit.sources.files import FileSystem
from cohortkit.sources.scratch import new_scratch_path

TOLERANCE = 1e-4


def with_score(
    df: DataFrame, train_df: DataFrame, penalty: float, max_iterations: int = 1000
) -> DataFrame:
    """Add ``score``, the predicted probability of label 1 given a row's ``features``.

    ``train_df`` must have ``features``, ``label`` and ``weight`` columns. If it contains only one
    class, that label is used as the score; if it is empty, the score is 0.5. Training runs until
    the loss converges, and warns if it reaches ``max_iterations`` first.
    """
    positive_rate = train_df.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return df.withColumn(
            "score", F.lit(0.5 if positive_rate is None else positive_rate)
        )
    model = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=max_iterations, tol=TOLERANCE
    ).fit(train_df)
    if model.summary.totalIterations >= max_iterations:
        warn_unconverged("logistic regression", max_iterations)
    score = vector_to_array(F.col("probability"))[1]
    scored = _strip_training_summary(df.sparkSession, model).transform(df)
    return scored.select(*df.columns, score.alias("score"))


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the SparkSession. Once a session has observed a write, it can no longer
    be serialized and sent to the scoring tasks.
    """
    scratch_dir = new_scratch_path(spark, "model")
    FileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    model.write().session(spark).save(f"{scratch_dir}/fitted")
    return LogisticRegressionModel.read().session(spark).load(f"{scratch_dir}/fitted")
