"""Keeping trained models, with the category codes they learned from, for later sessions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from mktlens.session import fresh_subdir
from mktlens.sources.tables import add_record, newest_records


def save_model(model: PipelineModel, categories: DataFrame, root: str, name: str) -> None:
    """Keep ``model`` and the one-row table of its category lists under ``root`` as the newest ``name``."""
    path = fresh_subdir(f"{root.rstrip('/')}/models", "churn")
    model.save(f"{path}/forest")
    categories.write.parquet(f"{path}/categories")
    add_record(categories.sparkSession, root, "models", name, path)


def load_model(spark: SparkSession, root: str, name: str) -> tuple[PipelineModel, DataFrame] | None:
    """The newest model kept as ``name`` with its category lists, or None."""
    path = newest_records(spark, root, "models").get(name)
    return path and (PipelineModel.load(f"{path}/forest"), spark.read.parquet(f"{path}/categories"))
