"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with a cosine of at least t lie within the squared distance 2 - 2t. After
a fixed rotation their coordinates are split into blocks; at least one block holds no
more than its proportional part of that distance. Each block is range-joined: vectors
are dealt into slabs as wide as the block's budget allows, so partners lie in the same
or the next slab. Candidates of any block are verified by their exact cosine, and a
pair that several blocks find counts in the first of them alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, FloatType, IntegerType, LongType, StructField, StructType

from scan_catalog.llm.groups import components, forest, tiled, whole_groups
from scan_catalog.llm.storage import saved


@dataclass(frozen=True)
class VectorJoin:
    """``part_rows``: rows of a slab that one part holds; two parts at most meet in a task."""

    cosine: float = 0.9
    blocks: int = 4
    part_rows: int = 20_000
    seed: int = 3

    @property
    def distance(self) -> float:
        return 2 - 2 * self.cosine

    def rotation(self, size: int) -> np.ndarray:
        return np.linalg.qr(np.random.default_rng(self.seed).normal(size=(size, size)))[0]

    def split(self, size: int) -> list[np.ndarray]:
        """The rotated coordinates of each block; there are never more blocks than coordinates."""
        return np.array_split(np.arange(size), min(self.blocks, size))

    def budgets(self, size: int) -> np.ndarray:
        """Squared distance of each block in proportion to its coordinates, with room for rounding."""
        return self.distance * np.array([len(b) for b in self.split(size)]) / size + 1e-9


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def slabs(vectors: DataFrame, join: VectorJoin) -> DataFrame:
    """Two rows for each vector and block: one in its own slab, one as a guest in the next."""
    fields = [StructField("size", IntegerType()), StructField("block", IntegerType()), StructField("slab", IntegerType()),
              StructField("guest", BooleanType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                turned = unit_rows(part.column(1), size) @ join.rotation(size)
                for block, (own, budget) in enumerate(zip(join.split(size), join.budgets(size), strict=True)):
                    home = np.floor(turned[:, own[0]] / np.sqrt(budget)).astype(np.int32)
                    for guest in (False, True):
                        more = [np.full(len(home), size, np.int32), np.full(len(home), block, np.int32), home + np.int32(guest), np.full(len(home), guest)]
                        yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, more)], names=[*part.schema.names, *(f.name for f in fields)])

    return vectors.mapInArrow(run, StructType([*vectors.schema.fields, *fields]))


def sides(guest: np.ndarray, part: np.ndarray, across: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows to compare with each other: residents of the slab among themselves and with guests, never two guests."""
    if not across:
        home = np.flatnonzero(~guest)
        yield home, home
        yield home, np.flatnonzero(guest)
        return
    first = part == part.min()
    for one, other in ((~guest & first, ~first), (~guest & ~first, guest & first)):
        yield np.flatnonzero(one), np.flatnonzero(other)


def links_in_slab(vectors: np.ndarray, guest: np.ndarray, part: np.ndarray, across: bool, block: int, join: VectorJoin) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with the wanted cosine that this block is the first to find; ``across``: only pairs of two parts.

    One product of extended coordinates gives minus half the squared distance of two rows.
    """
    size = vectors.shape[1]
    turned, own, budget = vectors @ join.rotation(size), join.split(size), join.budgets(size)
    near = turned[:, own[block]]
    half, one = (near**2).sum(axis=1, keepdims=True) / 2, np.ones((len(near), 1))
    rows, columns = np.hstack([near, -half, one]).astype(np.float32), np.hstack([near, one, -half]).astype(np.float32)
    least = np.float32(-budget[block] / 2 - 1e-5)
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    for homes, others in sides(guest, part, across):
        for a in range(0, len(homes), 2000):
            for b in range(a if homes is others else 0, len(others), 2000):
                closeness = rows[homes[a : a + 2000]] @ columns[others[b : b + 2000]].T
                some = np.flatnonzero(closeness.max(axis=1) >= least)
                i, j = np.nonzero(closeness[some] >= least)
                i, j = some[i] + a, j + b
                if homes is others:
                    i, j = i[i < j], j[i < j]
                for k in range(0, len(i), 50_000):
                    x, y = homes[i[k : k + 50_000]], others[j[k : k + 50_000]]
                    linked = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= join.cosine
                    x, y = x[linked], y[linked]
                    for other in range(block + 1):
                        found = ((turned[x][:, own[other]] - turned[y][:, own[other]]) ** 2).sum(axis=1) <= budget[other]
                        keep = found if other == block else ~found
                        x, y = x[keep], y[keep]
                    left.append(x)
                    right.append(y)
    return np.concatenate(left), np.concatenate(right)


def linked_vectors(rows: DataFrame, join: VectorJoin) -> DataFrame:
    """(id, n, to): how many links a task has found for a vector, and one id that they lead to."""
    keys = ["size", "block", "slab", "_low", "_high"]
    id_type = rows.schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, firsts in whole_groups(batches, keys):
            for first, end in zip(firsts[:-1], firsts[1:], strict=True):
                own = table.slice(first, end - first)
                size, block = own.column("size")[0].as_py(), own.column("block")[0].as_py()
                guest, part = (own.column(c).to_numpy() for c in ("guest", "_part"))
                across = own.column("_low")[0] != own.column("_high")[0]
                x, y = links_in_slab(unit_rows(own.column("vector"), size), guest, part, across, block, join)
                if len(x):
                    counts = np.bincount(np.concatenate([x, y]), minlength=len(guest))
                    some = np.flatnonzero(counts)
                    ids = own.column("id").combine_chunks()
                    to = forest(len(guest), x, y)[some]
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(some)), pa.array(counts[some]), ids.take(pa.array(to))], names=["id", "n", "to"])

    schema = StructType([StructField("id", id_type), StructField("n", LongType()), StructField("to", id_type)])
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def near_vector_groups(df: DataFrame, join: VectorJoin | None = None) -> DataFrame:
    """One row for each vec_id of ``df`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    Vectors that are NULL, empty, zero or hold NULL or non-finite numbers link with
    nothing, nor do vectors of different length. Of several rows of one id the smallest
    usable vector counts; a NULL id is neither linked nor kept.
    """
    join = join or VectorJoin()
    values = F.col("embedding").cast(ArrayType(FloatType()))
    bad = F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = values.isNotNull() & ~bad & F.exists(values, lambda v: v != 0)
    one = saved(df.groupBy(F.col("vec_id").alias("id")).agg(F.min(F.when(usable, values)).alias("vector")), "vectors")
    rows = saved(slabs(one.where("id IS NOT NULL AND vector IS NOT NULL"), join), "slabs")
    sizes = rows.groupBy("size", "block", "slab").agg(F.count("*").alias("_rows"))
    tiles = tiled(rows.join(sizes, ["size", "block", "slab"]), F.ceil(F.col("_rows") / join.part_rows), F.col("id"))
    found = saved(linked_vectors(tiles, join), "links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    placed = one.select("id").join(counts, "id", "left").join(groups, "id", "left")
    placed = placed.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return placed.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and near-duplicate group of every vector."""
    return near_vector_groups(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
