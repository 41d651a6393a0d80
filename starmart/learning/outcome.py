"""The result type of the machine learning jobs."""

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from starmart.storage import files


@dataclass(frozen=True)
class ModelResult:
    """Scored rows, their evaluation metrics, and the fitted Spark ML model, if any."""

    rows: DataFrame
    metrics: dict
    model: PipelineModel | None = None

    def save(self, output_dir: str) -> None:
        """Write ``metrics.json`` and ``model`` to a new directory."""
        if self.model is not None:
            self.model.save(f"{output_dir}/model")
        files.create_text_file(
            self.rows.sparkSession,
            f"{output_dir}/metrics.json",
            json.dumps(self.metrics, indent=2),
        )
