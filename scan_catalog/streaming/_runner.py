"""Running a file stream to completion with a checkpoint and an idempotent sink."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over ``source_dir`` (optionally only files matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over one table of a tables folder, whether it is a single file or a folder of part files.

    The last letter stands in brackets because a file stream takes a single file only from a pattern.
    """
    return file_stream(spark, f"{tables_dir}/{name}.parque[t]", schema, max_files_per_trigger=max_files_per_trigger)


def run_until_caught_up(
    stream: DataFrame,
    store_root: str,
    apply_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process everything available now, then stop; progress lives in ``store_root/_checkpoint``.

    A later call with the same store resumes after the last committed batch.
    ``apply_batch`` must be idempotent per batch id, since a batch that was
    running when the job stopped is replayed with the same id.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch)
        .option("checkpointLocation", os.path.join(store_root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job failed: {error}")


def batch_version(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"
