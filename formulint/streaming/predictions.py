"""Streaming rating predictions for planned products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formulint.plans.folders import Inputs, Outputs
from formulint.plans.modelling import load_or_train_model
from formulint.sources.schemas import SCORING_INPUT
from formulint.sources.stored import AppendTable
from formulint.sources.tables import read_stream
from formulint.streaming.job import FILES_PER_BATCH, StreamJob


def stream_predict_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the rating of every submitted candidate product using the saved model."""
    return predictions_job(Inputs(spark, data_dir), Outputs(spark, out_dir)).catch_up()


def predictions_job(
    inputs: Inputs, outputs: Outputs, files_per_batch: int = FILES_PER_BATCH
) -> StreamJob:
    """Build a job that appends one prediction per candidate, using the model as of job start."""
    candidates_df = read_stream(
        inputs.spark, inputs.data_dir, SCORING_INPUT, files_per_batch
    )
    predictions_df = load_or_train_model(inputs, outputs).predict(candidates_df)
    job_dir = outputs.path("predictions")
    table = AppendTable(inputs.spark, f"{job_dir}/table", predictions_df.schema)
    return StreamJob(predictions_df, table.append, table.read, job_dir)
