"""Scoring credit records as they arrive, with exactly-once output across restarts.

The saved scorecard pipeline is loaded once; every micro-batch is scored by the JVM-side
pipeline and appended through the file sink, whose commit log together with the
checkpoint makes each input file's rows appear exactly once in the output.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from carteira.operators import scorecard
from carteira.sources.schemas import CREDIT_RECORDS


def run_stream(
    spark: SparkSession, source_dir: str, model_path: str, output_path: str, checkpoint_path: str,
    file_glob: str = "credit_records*.parquet", max_files_per_trigger: int | None = None,
) -> None:
    model = PipelineModel.load(model_path)
    reader = spark.readStream.schema(CREDIT_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces make the path a pattern, and a pattern may name a file as well as a folder.
    stream = reader.parquet(f"{source_dir}/{{{file_glob}}}")
    scored = scorecard.score_with(model, stream).select("index", "data_ref", "score")
    query = (
        scored.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_scores(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select("index", "data_ref", "score")
