"""Stable shards by jump consistent hashing, in DataFrame functions only.

A key jumps from shard to shard as the number of shards grows; where it stands when
the number is reached is its shard. Each jump depends on the key and the shard it
leaves alone, so one more shard takes its share of rows and moves no other row.
No table of shards or ring positions is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scan_catalog.llm.storage import saved


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (from 0) of each key among ``shards``; NULL keys share one shard.

    The draw for a jump is a hash of the key and the shard left behind, in (0, 1].
    """

    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 11) + F.lit(1)) / F.lit(float(1 << 53))
        target = F.least(F.floor((at["next"] + F.lit(1)) / draw).cast("double"), F.lit(float(shards))).cast("long")
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), target.alias("next"))).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda at: at["shard"].cast("int"))


def with_slots(df: DataFrame, group: str, order: list[str], out: str = "slot") -> DataFrame:
    """``df`` with gapless numbers from 0 within each ``group``, however large a group is.

    Rows are numbered within the part of a group that lies in one partition of the
    saved table; the parts' sizes, a row each, give every part its first number.
    """
    parts = saved(df.withColumn("_part", F.spark_partition_id()), "slots")
    sizes = parts.groupBy(group, "_part").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(group, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    number = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    numbered = parts.withColumn("_row", number - 1).join(firsts, [group, "_part"])
    return numbered.select(*df.columns, (F.col("_first") + F.col("_row")).alias(out))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard, its place there, and its shard if one more is added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.col("doc_id")
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(key, shards).alias("shard"),
        jump_shard(key, shards + 1).alias("grown_shard"),
    )
    placed = with_slots(rows, "shard", ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
