"""Model registry that stores trained models and their evaluation metrics in the lake."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from uuid import uuid4

from pyspark.ml import PipelineModel

from cartlake.functions.times import now
from cartlake.operators.rows import create_literal_df
from cartlake.storage.lake import MODELS, Lake

log = logging.getLogger(__name__)

MODEL_METRICS_SCHEMA = "model string, metric string, value double, trained_at timestamp"


def publish_model(
    lake: Lake, name: str, model: PipelineModel, metrics: Mapping[str, float | None]
) -> None:
    """Save a new model version and mark it as current, retaining earlier versions.

    The table ``name`` in the models layer records the metrics of every published version.
    """
    table = lake.table(MODELS, name)
    model_dir = f"model-{uuid4().hex}"
    trained_at = now()
    model.write().session(lake.spark).save(f"{table.path}/{model_dir}")
    log.info("Trained %s: %s", name, dict(metrics))
    metric_rows = [
        (model_dir, metric, value, trained_at) for metric, value in metrics.items()
    ]
    table.append(
        create_literal_df(lake.spark, metric_rows, MODEL_METRICS_SCHEMA),
        {"model": model_dir},
    )


def load_model(lake: Lake, name: str) -> PipelineModel:
    """Load the latest published version of the named model."""
    table = lake.table(MODELS, name)
    if not table.exists:
        raise FileNotFoundError(f"No model has been published at {table.path}")
    return (
        PipelineModel.read()
        .session(lake.spark)
        .load(f"{table.path}/{table.state['model']}")
    )
