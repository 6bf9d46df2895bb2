"""Predict which training assignments will miss their due date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    floor,
    lit,
    log,
    log1p,
    when,
)

from plantlake.config import AS_OF
from plantlake.functions.logic import flag
from plantlake.models.registry import load_pipeline, publish_model
from plantlake.operators.checks import DataQualityError
from plantlake.plans.workforce.assignments import RECORD_KEY
from plantlake.plans.workforce.people import EXCLUDED_SITES, in_scope
from plantlake.plans.workforce.records import read_dated_records
from plantlake.sources.checkpoints import materialize
from plantlake.sources.warehouse import Warehouse

MODEL_NAME = "late_completion_model"
TRAINING_END = date(2026, 1, 1)

_CATEGORICAL_FEATURES = (
    "site_code",
    "job_title",
    "training_item_type",
    "assigned_by_type",
    "assignment_type",
)
_FEATURES = (
    *_CATEGORICAL_FEATURES,
    "certification_id",
    "training_item_id",
    "notice",
    "log_notice_days",
    "lateness",
)
_NUM_HASHED_FEATURES = 2**14
# Smooth each employee's late rate towards the overall rate with this many pseudo-records.
_PRIOR_RECORD_COUNT = 8
_REGULARIZATION_STRENGTH = 10.0
# Training stops once the loss converges within the tolerance. Reaching the iteration limit raises an error.
TOLERANCE, MAX_ITERATIONS = 1e-6, 2000


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


@dataclass(frozen=True)
class LateCompletionModel:
    """A logistic regression on hashed assignment features and the employee's historical ``lateness``.

    Employee cardinality grows with the company, so lateness is joined from a lookup table instead of hashing IDs.
    """

    pipeline: PipelineModel
    employee_lateness: DataFrame

    @classmethod
    def fit(
        cls, training_df: DataFrame, max_iterations: int = MAX_ITERATIONS
    ) -> LateCompletionModel:
        """Fit the model on records with a non-null ``was_late``. Requires at least one record."""
        num_records, num_late = training_df.agg(count("*"), F.sum("was_late")).first()
        base_rate = (num_late + 1) / (num_records + 2)

        def compute_lateness(late_count: Column, record_count: Column) -> Column:
            smoothed_rate = (late_count + _PRIOR_RECORD_COUNT * base_rate) / (
                record_count + _PRIOR_RECORD_COUNT
            )
            return (_log_odds(smoothed_rate) - _log_odds(lit(base_rate))).alias(
                "lateness"
            )

        count_exprs = [F.sum("was_late").alias("late"), count("*").alias("seen")]
        history_df = materialize(training_df.groupBy("employee_id").agg(*count_exprs))
        # Leave-one-out encoding: exclude each training record from its employee's history, as at scoring time.
        loo_lateness = compute_lateness(col("late") - col("was_late"), col("seen") - 1)
        hasher = FeatureHasher(
            inputCols=list(_FEATURES),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            labelCol="was_late",
            family="binomial",
            regParam=_REGULARIZATION_STRENGTH / num_records,
            standardization=False,
            tol=TOLERANCE,
            maxIter=max_iterations,
        )
        pipeline = Pipeline(stages=[hasher, regression]).fit(
            training_df.join(history_df, "employee_id").select("*", loo_lateness)
        )
        if pipeline.stages[-1].summary.totalIterations >= max_iterations:
            raise DataQualityError(
                f"the regression hasn't converged after {max_iterations} iterations"
            )
        return cls(
            pipeline,
            history_df.select(
                "employee_id", compute_lateness(col("late"), col("seen"))
            ),
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> LateCompletionModel:
        """Load the most recently published model."""
        return cls(
            load_pipeline(warehouse, MODEL_NAME),
            warehouse.read(f"{MODEL_NAME}_employee_lateness"),
        )

    def predict(self, records_df: DataFrame) -> DataFrame:
        """Add ``late_probability``. Unknown employees are treated as average, and unseen categories as neutral."""
        features_df = records_df.join(
            self.employee_lateness, "employee_id", "left"
        ).fillna({"lateness": 0.0})
        probability = vector_to_array(col("probability"))[1].alias("late_probability")
        return self.pipeline.transform(features_df).select(
            *records_df.columns, probability
        )


def build_assignment_features(
    dated_records_df: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Build assignment-time features for records with a due date. ``was_late`` is null until that date has passed."""
    due_at = col("training_due_at")
    is_late = flag(col("completed_at").isNull() | (col("completed_at") > due_at))
    log_notice_days = log1p(datediff(due_at, "assigned_at"))
    return dated_records_df.filter(due_at.isNotNull()).select(
        *RECORD_KEY,
        *_CATEGORICAL_FEATURES,
        "training_due_at",
        when(due_at < lit(as_of.date()), is_late).alias("was_late"),
        log_notice_days.alias("log_notice_days"),
        coalesce(floor(log_notice_days * 2).cast("string"), lit("unknown")).alias(
            "notice"
        ),
    )


def evaluate_predictions(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and Brier score over labelled records. AUC is null unless both classes are present."""
    labelled_df = scored_df.filter("was_late IS NOT NULL")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="late_probability", labelCol="was_late"
    )
    auc = (
        evaluator.evaluate(labelled_df)
        if labelled_df.select("was_late").distinct().count() == 2
        else None
    )
    return labelled_df.agg(
        count("*").alias("held_out_records"),
        lit(auc).cast("double").alias("auc"),
        avg((col("late_probability") - col("was_late")) ** 2).alias("brier_score"),
    )


def late_completion_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    training_end: date = TRAINING_END,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
) -> DataFrame:
    """Train on records due before ``training_end``, and predict the late completion probability of later records."""
    in_scope_df = read_dated_records(spark, input_dir, as_of).filter(
        in_scope(excluded_sites)
    )
    features_df = materialize(build_assignment_features(in_scope_df, as_of))
    is_training = col("training_due_at") < lit(training_end)
    training_df = features_df.filter(is_training & col("was_late").isNotNull())
    scoring_df = features_df.filter(~is_training)
    if training_df.isEmpty():
        scored_df = scoring_df.withColumn("late_probability", lit(0.5))
    else:
        model = LateCompletionModel.fit(training_df)
        scored_df = materialize(model.predict(scoring_df))
        lookups = {"employee_lateness": model.employee_lateness}
        publish_model(
            Warehouse(spark, output_dir),
            MODEL_NAME,
            model.pipeline,
            evaluate_predictions(scored_df),
            lookups,
        )
    return scored_df.select(
        *RECORD_KEY, "training_due_at", "was_late", "late_probability"
    )
