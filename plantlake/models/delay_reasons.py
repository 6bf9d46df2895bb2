"""Predict delay reason codes from free-text notes."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    VarianceThresholdSelector,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, count, lit

from plantlake.functions.clock import timestamp_literal
from plantlake.models.registry import publish_model
from plantlake.plans.delays.messages import DELAY_KEY
from plantlake.plans.delays.reasons import read_delays_with_reasons
from plantlake.sources.checkpoints import materialize
from plantlake.sources.warehouse import Warehouse

MODEL_NAME = "delay_reason_classifier"
TRAINING_END = datetime(2026, 3, 15)
# Feature hashing covers every word without collecting a vocabulary.
_NUM_HASHED_FEATURES = 2**18
_WORD_PATTERN = r"\p{L}+"


def fit_classifier(training_df: DataFrame) -> PipelineModel:
    """Fit a naive Bayes pipeline that maps ``note`` to ``predicted_reason``, using ``actual_reason`` as the label."""
    reason_codes = sorted(
        row.actual_reason
        for row in training_df.select("actual_reason").distinct().collect()
    )
    label = array_position(lit(reason_codes), col("actual_reason")) - 1
    tokenizer = RegexTokenizer(
        inputCol="note", outputCol="words", pattern=_WORD_PATTERN, gaps=False
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=_NUM_HASHED_FEATURES
    )
    # Drop zero-variance features, mostly unused hash buckets, which would otherwise dominate the smoothing term.
    selector = VarianceThresholdSelector(featuresCol="hashed", outputCol="varying")
    selector_model = selector.fit(
        hashing_tf.transform(tokenizer.transform(training_df))
    )
    feature_stages = (
        [tokenizer, hashing_tf, selector_model]
        if selector_model.selectedFeatures
        else [tokenizer, hashing_tf]
    )
    naive_bayes = NaiveBayes(featuresCol=feature_stages[-1].getOutputCol())
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_reason", labels=reason_codes
    )
    return Pipeline(stages=[*feature_stages, naive_bayes, label_decoder]).fit(
        training_df.withColumn("label", label)
    )


def evaluate_accuracy(scored_df: DataFrame) -> DataFrame:
    """Compute the count and prediction accuracy of the scored delays that have an actual reason code."""
    is_correct = (col("actual_reason") == col("predicted_reason")).cast("int")
    return scored_df.agg(
        count("actual_reason").alias("held_out_delays"),
        avg(is_correct).alias("accuracy"),
    )


def delay_reason_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on labelled delays before ``training_end``, and predict a reason code for all other delays with a note."""
    with_notes_df = read_delays_with_reasons(spark, input_dir).filter(
        "note IS NOT NULL"
    )
    delays_df = materialize(
        with_notes_df.select(
            *DELAY_KEY, "delay_start", "note", col("reason_code").alias("actual_reason")
        )
    )
    is_training = col("actual_reason").isNotNull() & (
        col("delay_start") < timestamp_literal(training_end)
    )
    training_df = delays_df.filter(is_training)
    scoring_df = delays_df.filter(~is_training)
    if training_df.isEmpty():
        scored_df = scoring_df.withColumn("predicted_reason", lit(None).cast("string"))
    else:
        classifier = fit_classifier(training_df)
        scored_df = classifier.transform(scoring_df)
        publish_model(
            Warehouse(spark, output_dir),
            MODEL_NAME,
            classifier,
            evaluate_accuracy(scored_df),
        )
    return scored_df.select(*DELAY_KEY, "actual_reason", "predicted_reason")
