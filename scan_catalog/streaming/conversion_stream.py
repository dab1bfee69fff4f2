"""Streaming conversion counts: outcome totals kept current while log rows arrive.

Log rows arrive in any order and batch split, possibly more than once. The
stream drops exact repeats with Structured Streaming's own deduplication
state (across batches too) and keeps the counts per (run, action, status) in
its aggregation state; both live in the checkpoint, so a stopped job resumes
from it. Every batch writes the complete counts as a version named by the
batch id, so a replayed batch changes nothing.

Deduplication without a watermark keeps one state entry per distinct log
row; on a large cluster use a disk-backed state store (RocksDB).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scan_catalog.operators.conversion_log import LOG_COLUMNS
from scan_catalog.plans.archive import CONVERSION_SUMMARY_SQL
from scan_catalog.sources.storage import fresh_dir
from scan_catalog.sources.tables import SCHEMAS
from scan_catalog.sources.versions import VersionedTable
from scan_catalog.streaming._runner import batch_version, run_until_caught_up, table_stream


def summary_stream(log_stream: DataFrame) -> DataFrame:
    """Distinct log rows counted per ``(run_id, action, status)`` as a streaming aggregation."""
    return (
        log_stream.select(*LOG_COLUMNS)
        .dropDuplicates(list(LOG_COLUMNS))
        .groupBy("run_id", "action", "status")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )


def stream_conversion_summary_job(spark: SparkSession, log_stream: DataFrame, store_root: str) -> DataFrame:
    """Run the counts over everything available, resuming from ``store_root``; returns the newest counts."""
    counts = VersionedTable(spark, os.path.join(store_root, "summary"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        if version not in counts.versions():
            counts.write(batch, version)

    run_until_caught_up(summary_stream(log_stream), store_root, apply, output_mode="complete")
    latest = counts.read()
    if latest is None:
        return spark.createDataFrame([], "run_id bigint, action string, status string, n_files bigint")
    return latest.select("run_id", "action", "status", "n_files")


def stream_conversion_summary(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Conversion outcome counts over ``conversion_log`` read as a stream."""
    store = store_root or fresh_dir(spark, "conversion-summary-stream")
    stream = table_stream(spark, tables_dir, "conversion_log", SCHEMAS["conversion_log"], max_files_per_trigger)
    return stream_conversion_summary_job(spark, stream, store)


STREAM_CONVERSION_SUMMARY_SQL = CONVERSION_SUMMARY_SQL
