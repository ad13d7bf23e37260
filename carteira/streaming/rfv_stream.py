"""RFV segments kept current from a stream of purchase records.

The purchase files are read as a Structured Streaming source with the explicit schema.
Every micro-batch is merged into the versioned per-customer summary (exactly once per
batch id, see ``SummaryTable``), after which grades are recomputed from the summary,
because quartiles move as data arrives; the graded table is rewritten as a new version.
Late rows are merged like any other: the summary holds aggregates, not windows, so
nothing is dropped for lateness. Progress lives in the streaming checkpoint, so a
stopped job resumes with the next unprocessed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carteira.operators import rfv
from carteira.sources.schemas import PURCHASES
from carteira.streaming.summary_table import SummaryTable


def graded_from_summary(summary: SummaryTable) -> DataFrame:
    measures = summary.customers()
    graded = rfv.attach_actions(rfv.grade_customers(measures))
    return graded.select(*rfv_columns())


def rfv_columns() -> list[str]:
    return ["ID_cliente", "Recencia", "Frequencia", "Valor", "R_quartil", "F_quartil", "V_quartil", "RFV_Score", "acao"]


def run_stream(
    spark: SparkSession,
    source_dir: str,
    state_root: str,
    file_glob: str = "purchases*.parquet",
    max_files_per_trigger: int | None = None,
) -> SummaryTable:
    """Process every available purchase file, then stop (``availableNow``); call again to resume."""
    summary = SummaryTable(spark, f"{state_root}/summary")
    reader = spark.readStream.schema(PURCHASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces make the path a pattern, and a pattern may name a file as well as a folder.
    stream = reader.parquet(f"{source_dir}/{{{file_glob}}}")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch that was merged before a stop comes again; its grades may not have been written.
        summary.merge(batch, f"stream-{batch_id}")
        graded_from_summary(summary).write.mode("overwrite").parquet(f"{state_root}/segments")

    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return summary


def read_segments(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(f"{state_root}/segments").select(*rfv_columns())
