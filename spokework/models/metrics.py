"""Reporting of model evaluation metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from spokework.storage import files

log = logging.getLogger(__name__)


def report_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the figures and keep them as `metrics.json` in the model's folder."""
    payload = json.dumps(dict(metrics))
    log.info("%s: %s", model_dir, payload)
    files.write_stream(spark, files.join(model_dir, "metrics.json"), [payload.encode()])
