"""Model registry that stores fitted pipelines with their lookup tables and held-out evaluation metrics."""

import logging
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from plantlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def publish_model(
    warehouse: Warehouse,
    name: str,
    pipeline: PipelineModel,
    metrics_df: DataFrame,
    lookups: Mapping[str, DataFrame] | None = None,
) -> None:
    """Publish a pipeline, its single-row metrics table as ``<name>_quality`` and each lookup as ``<name>_<lookup>``."""
    with warehouse.change() as transaction:
        transaction.save_model(name, pipeline)
        for lookup_name, lookup_df in (lookups or {}).items():
            transaction.replace(f"{name}_{lookup_name}", lookup_df)
        metrics = transaction.replace(f"{name}_quality", metrics_df).first()
    logger.info("held-out quality of %s: %s", name, metrics.asDict())


def load_pipeline(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the pipeline most recently published under ``name``."""
    return PipelineModel.load(warehouse.model_path(name))
