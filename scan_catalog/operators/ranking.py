"""Numbering rows within groups when one group may hold a large share of all rows.

A plain ``row_number()`` window sends each group to one task; a document that
holds a third of the catalog would then be sorted by a single core. Here the
rows are range-partitioned on the full sort key instead, so a hot group is
split across many partitions. Each partition numbers its slice of a group
locally. Only the first and last group of a partition can continue into
another partition, so the table of slice offsets has at most about three rows
per partition, a size known in advance; it is broadcast rather than joined
with another shuffle of the rows. The dealt rows are written once and read by every
step, so all see the same partitions. Every step is a built-in Spark operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scan_catalog.sources.storage import fresh_dir

_TIE = "__tie"
_PART = "__part"
_LOCAL = "__local_rn"
_COUNT = "__slice_rows"
_OFFSET = "__offset"


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    rn_col: str = "rn",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rn_col``: the 1-based position of each row in its group under ``order_cols``.

    Rows that tie on every order column get consecutive numbers in an
    unspecified order. ``group_cols`` are column names; ``order_cols`` are
    sort expressions (``asc_nulls_first()`` and so on) over ``df``'s columns.
    """
    parts = num_partitions or _shuffle_partitions(df)
    groups = [F.col(c) for c in group_cols]
    # A per-row tie-breaker lets even exact repeats of one sort key spread over
    # several range partitions.
    tagged = df.withColumn(_TIE, F.monotonically_increasing_id())
    dealt = tagged.repartitionByRange(parts, *[g.asc_nulls_first() for g in groups], *order_cols, F.col(_TIE)).withColumn(
        _PART, F.spark_partition_id()
    )
    # Range limits are sampled anew whenever a plan runs, so all branches below read one written copy.
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "numbered-rows")
    dealt.write.mode("errorifexists").parquet(path)
    ranged = spark.read.schema(dealt.schema).parquet(path)
    slice_window = Window.partitionBy(F.col(_PART), *groups).orderBy(*order_cols, F.col(_TIE))
    local = ranged.withColumn(_LOCAL, F.row_number().over(slice_window))

    # Only a group that is the first or the last of some range partition can continue into another
    # partition, so at most two groups per partition need an offset. The offset table therefore has
    # at most about three rows per partition whatever the data, and it is broadcast instead of
    # shuffling every row again. The ends are found with a key that puts NULL first explicitly, as
    # the range partitioning does.
    order_key = F.struct(*[x for i, g in enumerate(groups) for x in (g.isNotNull().alias(f"n{i}"), g.alias(f"v{i}"))])
    ends = ranged.groupBy(_PART).agg(F.min(order_key).alias("__first"), F.max(order_key).alias("__last"))
    edge_keys = (
        ends.select(F.explode(F.array("__first", "__last")).alias("__edge"))
        .select(*[F.col("__edge")[f"v{i}"].alias(f"__e_{i}") for i in range(len(group_cols))])
        .distinct()
    )
    at_edge = [F.col(c).eqNullSafe(F.col(f"__e_{i}")) for i, c in enumerate(group_cols)]
    candidates = ranged.join(F.broadcast(edge_keys), on=at_edge, how="left_semi")
    slices = candidates.groupBy(_PART, *group_cols).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.partitionBy(*groups).orderBy(F.col(_PART)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(before), F.lit(0))).select(
        F.col(_PART).alias("__o_part"), *[F.col(c).alias(f"__o_{i}") for i, c in enumerate(group_cols)], _OFFSET
    )

    # NULL group values form a group of their own, so match them null-safely.
    cond = [F.col(_PART) == F.col("__o_part")] + [F.col(c).eqNullSafe(F.col(f"__o_{i}")) for i, c in enumerate(group_cols)]
    joined = local.join(F.broadcast(offsets), on=cond, how="left").withColumn(_OFFSET, F.coalesce(F.col(_OFFSET), F.lit(0)))
    helper = [_TIE, _PART, _LOCAL, _OFFSET, "__o_part", *[f"__o_{i}" for i in range(len(group_cols))]]
    return joined.withColumn(rn_col, (F.col(_LOCAL) + F.col(_OFFSET)).cast("int")).drop(*helper)
