"""Near-duplicate documents by a chosen-path set similarity join.

Every document is its set of word shingles, described by minwise values. A tree
branches documents from its root by the minwise values at positions that each node
selects, so similar documents tend to take the same path; independent trees are
repeated until a pair at the threshold is found with the wanted certainty. Nodes that
stay large branch further. Documents in one node are compared by all their minwise
values; those that look similar form families, and within a family full sets are
compared exactly. Documents of equal sets are one set throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from scan_catalog.llm.groups import components, forest, root, tiled, whole_groups
from scan_catalog.llm.storage import saved
from scan_catalog.llm.texts import held, with_text_fields

ODD = np.random.default_rng(7).integers(1, 2**63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class JoinSettings:
    """``percent``: least share of common shingles; ``slack``: how far minwise agreement may fall below it."""

    percent: int = 85
    shingle: int = 5
    positions: int = 128
    levels: int = 4
    branches: int = 2
    missed: float = 1e-4
    slack: float = 0.16
    node_rows: int = 4000
    most_levels: int = 16

    @property
    def trees(self) -> int:
        """Trees needed so that a pair at the threshold shares no leaf with chance ``missed`` at most."""
        path = (self.percent / 100) ** self.levels
        return math.ceil(math.log(self.missed) / (self.branches * math.log(1 - path)))

    @property
    def least_agreement(self) -> int:
        """Minwise values that two sets must share to be compared in full."""
        return round((self.percent / 100 - self.slack) * self.positions)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * ODD[500]
    x = (x ^ (x >> np.uint64(29))) * ODD[501]
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        value = self[word] = xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; a text of fewer words is one shingle, one without words none."""
    words = (text or "").encode().lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    if not width:
        return values
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total += values[k : len(words) - width + 1 + k] * ODD[k]
    return np.unique(mix(total))


def minwise(shingles: np.ndarray, positions: int) -> bytes:
    """16 bits of the smallest value of the set under each of ``positions`` orders."""
    lowest = np.full(positions, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 2048):
        part = shingles[start : start + 2048, None] * ODD[None, :positions]
        lowest = np.minimum(lowest, part.min(axis=0))
    return (mix(lowest) >> np.uint64(48)).astype(np.uint16).tobytes()


SKETCH = StructType([*[StructField(n, LongType()) for n in ("n_shingles", "sum_hash", "xor_hash")], StructField("minwise", BinaryType())])


def with_sketches(df: DataFrame, text: str, settings: JoinSettings) -> DataFrame:
    """``df`` with a struct ``sketch``: the size of the set, two hashes of the whole set and its minwise values."""

    def start():
        hashes = held(WordHashes)

        def sketch(texts: list[str | None]) -> dict:
            out = {name: [] for name in SKETCH.names}
            for text in texts:
                own = shingle_set(text, settings.shingle, hashes)
                out["n_shingles"].append(len(own))
                out["sum_hash"].append(int(mix(own).sum(dtype=np.uint64).astype(np.int64)))
                out["xor_hash"].append(int(np.bitwise_xor.reduce(own, initial=np.uint64(0)).astype(np.int64)))
                out["minwise"].append(minwise(own, settings.positions) if len(own) else None)
            if len(hashes) > 800_000:
                hashes.clear()
            return out

        return sketch

    return with_text_fields(df, text, "sketch", SKETCH, start)


def branch(nodes: np.ndarray, values: np.ndarray, level: int, branches: int) -> np.ndarray:
    """Child nodes of each row's node: one column for each position that the node selects."""
    out = []
    for b in range(branches):
        salt = np.uint64(int(ODD[100 + b]) * (level + 1) % 2**64)
        position = mix(nodes + salt) % np.uint64(values.shape[1])
        chosen = values[np.arange(len(nodes)), position.astype(np.int64)].astype(np.uint64)
        out.append(mix(nodes * ODD[120] + position * ODD[121] + chosen * ODD[122]))
    return np.stack(out, axis=1)


def tree_nodes(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """(node, id) of each set at the first depth of every tree; only the root has several branches."""
    schema = StructType([StructField("node", LongType()), sets.schema["id"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
            for tree in range(settings.trees):
                roots = np.full(len(values), ODD[200 + tree])
                for nodes in branch(roots, values, 0, settings.branches).T:
                    for level in range(1, settings.levels):
                        nodes = branch(nodes, values, level, 1)[:, 0]
                    yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), batch.column(0)], names=["node", "id"])

    return sets.select("id", "minwise").mapInArrow(run, schema)


def deeper_nodes(rows: DataFrame, level: int, settings: JoinSettings) -> DataFrame:
    """(node, id) two levels below, for rows (node, id, minwise) of nodes that are still large."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
            for nodes in branch(batch.column(0).to_numpy().view(np.uint64), values, level, 2).T:
                nodes = branch(np.ascontiguousarray(nodes), values, level + 1, 1)[:, 0]
                yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), batch.column(1)], names=["node", "id"])

    return rows.select("node", "id", "minwise").mapInArrow(run, StructType([rows.schema["node"], rows.schema["id"]]))


def similar_in_nodes(rows: DataFrame, settings: JoinSettings) -> DataFrame:
    """Links (a, b) that join the rows of each node whose minwise values and set sizes allow the threshold."""
    keys = ["node", "_low", "_high"]
    schema = StructType([StructField("a", rows.schema["id"].dataType), StructField("b", rows.schema["id"].dataType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, firsts in whole_groups(batches, keys):
            group = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
            values = np.frombuffer(b"".join(table.column("minwise").to_pylist()), np.uint16).reshape(len(group), -1)
            size = table.column("n_shingles").to_numpy()
            left, right, step = [], [], 1
            rest = np.arange(len(group))
            while len(rest := rest[rest + step < len(group)]) and len(rest := rest[group[rest] == group[rest + step]]):
                for own in np.array_split(rest, len(rest) // 100_000 + 1):
                    near = 100 * np.minimum(size[own], size[own + step]) >= settings.percent * np.maximum(size[own], size[own + step])
                    own = own[near]
                    own = own[(values[own] == values[own + step]).sum(axis=1) >= settings.least_agreement]
                    left.append(own)
                    right.append(own + step)
                step += 1
            if left:
                labels = forest(len(group), np.concatenate(left), np.concatenate(right))
                linked = np.flatnonzero(labels != np.arange(len(labels)))
                ids = table.column("id").combine_chunks()
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(labels[linked])), ids.take(pa.array(linked))], names=["a", "b"])

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def families(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """(id, component_id) of the sets that some tree finds similar to another by their minwise values."""
    nodes, level, links = tree_nodes(sets, settings), settings.levels, None
    while True:
        nodes = saved(nodes, "nodes")
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        rows = saved(nodes.join(sizes, "node").join(sets.select("id", "n_shingles", "minwise"), "id"), "members")
        last = level >= settings.most_levels
        ready = rows if last else rows.where(F.col("size") <= settings.node_rows)
        found = similar_in_nodes(tiled(ready, F.ceil(F.col("size") / settings.node_rows), F.col("id")), settings)
        links = found if links is None else links.unionByName(found)
        large = rows.where(F.col("size") > settings.node_rows)
        if last or not large.head(1):
            return components(links)
        nodes, level = deeper_nodes(large, level, settings), level + 2


def exact_links(rows: DataFrame, settings: JoinSettings) -> DataFrame:
    """Links (a, b) between sets of one family that reach the threshold on their full shingle sets.

    Pairs already joined through others are not compared again; all others are.
    """
    keys = ["family", "_low", "_high"]
    schema = StructType([StructField("a", rows.schema["id"].dataType), StructField("b", rows.schema["id"].dataType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = held(WordHashes)
        for table, firsts in whole_groups(batches, keys):
            ids, texts, parts = (table.column(c) for c in ("id", "text", "_part"))
            out = []
            for first, end in zip(firsts[:-1], firsts[1:], strict=True):
                count = end - first
                sets = [shingle_set(t.as_py(), settings.shingle, hashes) for t in texts.slice(first, count)]
                part, own = parts.slice(first, count).to_pylist(), ids.slice(first, count).to_pylist()
                parents = list(range(count))
                across = len(set(part)) > 1
                for i in range(count):
                    for j in range(i + 1, count):
                        if across and part[i] == part[j] or (a := root(parents, i)) == (b := root(parents, j)):
                            continue
                        x, y = sets[i], sets[j]
                        if 100 * min(len(x), len(y)) < settings.percent * max(len(x), len(y)):
                            continue
                        both = len(x) + len(y) - len(np.union1d(x, y))
                        if 100 * both >= settings.percent * (len(x) + len(y) - both):
                            parents[max(a, b)] = min(a, b)
                            out.append((own[i], own[j]))
            if len(hashes) > 800_000:
                hashes.clear()
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, ids.type) for c in zip(*out, strict=True)], names=["a", "b"])

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def near_groups(df: DataFrame, settings: JoinSettings | None = None, part_shingles: int = 2_000_000) -> DataFrame:
    """One row for each row (doc_id, text) of ``df``: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id reachable over links. NULL texts and texts
    without words have no shingles and link with nothing; a NULL id is never kept nor
    linked and has no component. Repeated rows of an id belong together.
    """
    settings = settings or JoinSettings()
    sketches = saved(with_sketches(df.select("doc_id", "text"), "text", settings).select("doc_id", "sketch.*"), "sketches")
    same = ["n_shingles", "sum_hash", "xor_hash"]
    full = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = saved(full.groupBy(*same).agg(F.min("doc_id").alias("id"), F.min("minwise").alias("minwise")), "sets")
    family = families(sets, settings).withColumnRenamed("component_id", "family")
    weights = sets.select("id", "n_shingles").join(family, "id").groupBy("family").agg(F.sum("n_shingles").alias("weight"))
    members = family.join(weights, "family")
    # The saved ids alone are small enough to be sent to the texts more often than not, so the other texts stay where they are.
    texts = df.select(F.col("doc_id").alias("id"), "text").join(family.select("id"), "id", "left_semi").join(members, "id")
    rows = tiled(texts, F.ceil(F.col("weight") / part_shingles), F.col("id"))
    linked = components(exact_links(rows, settings))
    groups = sets.join(linked, "id", "left").select(*same, F.coalesce("component_id", "id").alias("component_id"))
    placed = sketches.join(groups, same, "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    return placed.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of ``docs`` of each group that shares four fifths of its shingles, directly or through others.

    The row of the smallest id stays, one without an id only if no other has one. Rows are
    told apart by a key of their own, so repeated rows leave one, and different texts under
    one id are judged each by itself. Rows without words are in no group and all stay.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "rows")
    groups = near_groups(rows.select(F.col("key").alias("doc_id"), "row.text"), JoinSettings(percent=80))
    groups = saved(groups.select(F.col("doc_id").alias("key"), "component_id", "kept"), "groups")
    shared = groups.join(groups.where("NOT kept").select("component_id").distinct(), "component_id").select("key", "component_id")
    members = saved(shared.join(rows.select("key", "row.doc_id"), "key"), "members")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = members.groupBy("component_id").agg(F.min(order)["key"].alias("first"))
    # Saved, so that its true size decides whether the rows have to move for the join.
    gone = saved(members.join(first, "component_id").where("key <> first").select("key"), "gone")
    return rows.join(gone, "key", "left_anti").select("row.*")
