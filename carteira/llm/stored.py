"""Intermediate tables in the shared work folder, and what tasks on texts need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carteira.session import ship_package, work_dir

#: Bytes of a batch of rows that a Python worker gets at once.
BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Give Python workers this package and small batches.

    By default a batch holds up to 10,000 rows, whatever the length of their texts. The session
    keeps the smaller size in bytes, which changes no result. Workers outlive their tasks; a
    fixed threshold makes them return the memory of large arrays as soon as these are freed.
    """
    ship_package(spark)
    spark.sparkContext.environment.setdefault("MALLOC_MMAP_THRESHOLD_", str(1 << 20))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(table: DataFrame) -> DataFrame:
    """Write a table once and read it back.

    Later steps start from the files, so that nothing is computed twice and no lost executor
    sends them back to the input. Small tables come back in few partitions.
    """
    path = f"{work_dir(table.sparkSession, 'text')}/rows"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def shuffled(table: DataFrame) -> DataFrame:
    """The right side of a join whose tables both grow with the documents.

    Spark would broadcast a table that looks small in its compressed files. Its rows may take many
    times that space, and all of them would pass through the driver.
    """
    return table.hint("merge")
