"""Batch and streaming readers that load query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.warehouse.staging import STAGING_MODELS
from martworks.sources.tables import read_table, stream_table


def read_staged(
    spark: SparkSession, data_dir: str, *model_names: str
) -> list[DataFrame]:
    """Return the named staging models as DataFrames, without registering views."""
    models = [STAGING_MODELS[name] for name in model_names]
    return [model.apply(read_table(spark, data_dir, model.source)) for model in models]


def stream_staged(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    model = STAGING_MODELS[model_name]
    return model.apply(stream_table(spark, data_dir, model.source))
