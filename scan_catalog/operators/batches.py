"""Dividing files among machines by bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scan_catalog.sources.storage import fresh_dir, save


def equal_byte_batches(files: DataFrame, n: int = 8, size: str = "size") -> DataFrame:
    """``files`` with ``batch`` from 1 to ``n``: no batch holds more than an ``n``th of all bytes and the largest file.

    All files are thought of as laid end to end; a file belongs to the ``n``th of that
    line in which it starts. The running sums are taken within the parts of one written
    copy; only one sum for each part is ordered as a whole.
    """
    parts = save(files.withColumn("__part", F.spark_partition_id()).withColumn("__row", F.monotonically_increasing_id()), fresh_dir(files.sparkSession, "batches"))
    bytes_ = F.coalesce(F.col(size), F.lit(0))
    sums = parts.groupBy("__part").agg(F.sum(bytes_).alias("__bytes"))
    line = Window.orderBy("__part")  # one row for each part
    offsets = sums.select("__part", (F.sum("__bytes").over(line) - F.col("__bytes")).alias("__offset"), F.sum("__bytes").over(Window.partitionBy()).alias("__total"))
    within = Window.partitionBy("__part").orderBy("__row")
    start = F.col("__offset") + F.sum(bytes_).over(within) - bytes_
    batch = F.least(F.lit(n - 1), F.floor(start * n / F.greatest("__total", F.lit(1)))) + 1
    placed = parts.join(F.broadcast(offsets), "__part").withColumn("batch", batch.cast("int"))
    return placed.select(*files.columns, "batch")
