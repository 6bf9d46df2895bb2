"""Predict a lot's remaining cycle time at the end of its first stage."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    when,
)

from plantlake.functions.clock import hours_between, timestamp_literal
from plantlake.models.registry import load_pipeline, publish_model
from plantlake.operators.joins import broadcast_if_small
from plantlake.plans.batches.phases import MAX_PLAUSIBLE_HOURS
from plantlake.plans.batches.rules import select_milestones
from plantlake.plans.cycle_time.lots import read_lots
from plantlake.sources.checkpoints import materialize
from plantlake.sources.warehouse import Warehouse

MODEL_NAME = "remaining_cycle_time_model"
TRAINING_END = datetime(2026, 3, 15)
_MILESTONES = select_milestones(
    [
        "batch_volume_liters",
        "stage_a_process_start",
        "stage_a_transfer_end",
        "stage_c_weighing_end",
    ]
)
# Shrink each line's offset toward zero, as if the line had this many extra lots with zero residual.
_PRIOR_LOT_COUNT = 5
_FEATURES = {"log_volume": "ln(volume)", "log_stage_a": "log1p(stage_a_hours)"}


def _build_impute_and_clip_transformer(training_df: DataFrame) -> SQLTransformer:
    """Build a transformer that adds the features, imputed with the training mean and clipped to the training range.

    Clipping keeps a mistyped volume from affecting a prediction more than the largest real volume does.
    """
    stat_exprs = [f"array(min({x}), avg({x}), max({x}))" for x in _FEATURES.values()]
    feature_exprs = []
    for (name, expr), stats in zip(
        _FEATURES.items(), training_df.selectExpr(*stat_exprs).first()
    ):
        low, mean, high = (f"{stat or 0.0!r}D" for stat in stats)
        feature_exprs.append(
            f"least(greatest(coalesce({expr}, {mean}), {low}), {high}) AS {name}"
        )
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(feature_exprs)} FROM __THIS__"
    )


@dataclass(frozen=True)
class RemainingTimeModel:
    """Linear regression of log remaining hours on log volume and log first-stage hours, plus a per-line offset.

    The number of lines grows with the plant, so offsets are joined from a lookup table rather than encoded as features.
    """

    pipeline: PipelineModel
    line_offsets: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> RemainingTimeModel:
        """Fit the model on lots with ``actual_hours``. Requires at least one lot."""
        stages = [
            _build_impute_and_clip_transformer(training_df),
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            LinearRegression(regParam=1e-3, solver="normal"),
        ]
        labelled_df = training_df.withColumn("label", log1p("actual_hours"))
        pipeline = Pipeline(stages=stages).fit(labelled_df)
        offset = F.sum(col("label") - col("prediction")) / (
            count("*") + _PRIOR_LOT_COUNT
        )
        offsets_df = (
            pipeline.transform(labelled_df).groupBy("line").agg(offset.alias("offset"))
        )
        return cls(pipeline, offsets_df)

    @classmethod
    def load(cls, warehouse: Warehouse) -> RemainingTimeModel:
        """Load the most recently published model."""
        return cls(
            load_pipeline(warehouse, MODEL_NAME),
            warehouse.read(f"{MODEL_NAME}_line_offset"),
        )

    def predict(self, lots_df: DataFrame) -> DataFrame:
        """Add ``predicted_hours`` to lots with ``line``, ``stage_a_hours`` and a nullable ``volume``."""
        hours = expm1(col("prediction") + coalesce("offset", lit(0.0)))
        clipped_hours = least(
            greatest(hours, lit(0.0)), lit(float(MAX_PLAUSIBLE_HOURS))
        )
        scored_df = self.pipeline.transform(lots_df).join(
            broadcast_if_small(self.line_offsets), "line", "left"
        )
        return scored_df.select(
            *lots_df.columns, clipped_hours.alias("predicted_hours")
        )


def build_first_stage_features(lots_df: DataFrame) -> DataFrame:
    """Return the features known at the end of the first stage, with the actual remaining hours.

    Lots without a plausible first-stage duration are dropped.
    """
    remaining_hours = hours_between("stage_a_transfer_end", "stage_c_weighing_end")
    return lots_df.select(
        "batch_id",
        "line",
        col("batch_volume_liters").cast("double").alias("volume"),
        hours_between("stage_a_process_start", "stage_a_transfer_end").alias(
            "stage_a_hours"
        ),
        col("stage_a_transfer_end").alias("predicted_at"),
        col("stage_c_weighing_end").alias("finished_at"),
        when(remaining_hours.between(0, MAX_PLAUSIBLE_HOURS), remaining_hours).alias(
            "actual_hours"
        ),
    ).filter(col("stage_a_hours").between(0, MAX_PLAUSIBLE_HOURS))


def evaluate_mae(scored_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error on finished lots for the model and for a training-median baseline."""
    median = training_df.agg(percentile_approx("actual_hours", 0.5)).first()[0]
    return scored_df.agg(
        count("actual_hours").alias("held_out_lots"),
        avg(F.abs(col("actual_hours") - col("predicted_hours"))).alias(
            "model_mae_hours"
        ),
        avg(F.abs(col("actual_hours") - median)).alias("baseline_mae_hours"),
    )


def remaining_cycle_time_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on lots finished before ``training_end`` and score lots whose first stage ended at or after it."""
    lots_df = materialize(
        build_first_stage_features(read_lots(spark, input_dir, _MILESTONES))
    )
    training_df = lots_df.filter(
        col("actual_hours").isNotNull()
        & (col("finished_at") < timestamp_literal(training_end))
    )
    holdout_df = lots_df.filter(col("predicted_at") >= timestamp_literal(training_end))
    if training_df.isEmpty():
        scored_df = holdout_df.withColumn("predicted_hours", lit(None).cast("double"))
    else:
        model = RemainingTimeModel.fit(training_df)
        scored_df = model.predict(holdout_df)
        metrics_df = evaluate_mae(scored_df, training_df)
        lookups = {"line_offset": model.line_offsets}
        publish_model(
            Warehouse(spark, output_dir),
            MODEL_NAME,
            model.pipeline,
            metrics_df,
            lookups,
        )
    return scored_df.select("batch_id", "line", "actual_hours", "predicted_hours")
