"""Groups of rows compared in tasks of bounded size, and the components that their links form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scan_catalog.llm.storage import saved


def tiled(df: DataFrame, parts: Column, row: Column) -> DataFrame:
    """``df`` with columns ``_part``, ``_low`` and ``_high``: each group dealt into ``parts`` parts and compared by pairs of parts.

    A row of part p appears once for every other part, in the tile of the two; rows of
    any two parts, and of one part, so meet in exactly one tile. Small groups have one
    part and one tile.
    """
    df = df.withColumn("_parts", F.greatest(F.lit(1), parts.cast("int")))
    df = df.withColumn("_part", F.pmod(F.xxhash64(row), F.col("_parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    df = df.withColumn("_other", other)
    return df.withColumn("_low", F.least("_part", "_other")).withColumn("_high", F.greatest("_part", "_other")).drop("_parts", "_other")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from rows sorted by ``keys``, each with the first row of every group and the end."""
    waiting: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        new[:1] = True
        return np.append(np.flatnonzero(new), table.num_rows)

    for batch in batches:
        if not batch.num_rows:
            continue
        if waiting and all(batch.column(k)[-1] == waiting[0].column(k)[0] for k in keys):
            waiting.append(batch)  # still inside one large group
            continue
        table = pa.Table.from_batches([*waiting, batch]).combine_chunks()
        firsts = starts(table)
        if len(firsts) > 2:
            yield table.slice(0, firsts[-2]), firsts[:-1]
        waiting = table.slice(firsts[-2]).combine_chunks().to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting).combine_chunks()
        yield table, starts(table)


def root(parents: np.ndarray | list, i: int) -> int:
    """The root of ``i``, halving its path."""
    while parents[i] != i:
        parents[i] = i = parents[parents[i]]
    return i


def forest(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``size`` rows linked in pairs, the smallest row that each can reach."""
    labels = np.arange(size)
    while len(left):
        low = np.minimum(labels[left], labels[right])
        before = labels.copy()
        for side in (left, right):
            np.minimum.at(labels, labels[side], low)
            np.minimum.at(labels, side, low)
        labels = labels[labels]
        if (labels == before).all():
            break
    return labels


def components(edges: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``edges`` (a, b): the smallest id it can reach.

    In each round every id moves to its neighbour of lowest hash and edges follow, until
    none is left; random order makes the rounds grow with the logarithm of the longest
    path. All tables stay distributed and each round's are saved.
    """
    def order(c: str) -> Column:
        return F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))

    edges = saved(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    moves = []
    while edges.head(1):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(order("b")).alias("n"))
        move = saved(lowest.select(F.col("a").alias("id"), F.least("n", order("a"))["v"].alias("to")), "moves")
        moves.append(move)
        edges = edges.join(move.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
        edges = edges.join(move.select(F.col("id").alias("b"), F.col("to").alias("y")), "b").where("x <> y")
        edges = saved(edges.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    if not moves:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    at = moves[0]
    for move in moves[1:]:
        at = at.join(move.select(F.col("id").alias("to"), F.col("to").alias("next")), "to", "left")
        at = at.select("id", F.coalesce("next", "to").alias("to"))
    at = saved(at, "roots")
    smallest = at.groupBy("to").agg(F.min("id").alias("component_id"))
    return saved(at.join(smallest, "to").select("id", "component_id"), "components")
