"""Streaming catalog jobs: walks of the file share arrive as a stream of listing rows.

Rows may arrive in any order and batch split, late, or more than once. For
each path key only the rows of the greatest ``load_date`` seen so far count;
exact repeats count once. Two different rows of one key at one load date are a
conflict. The distinct rows of all walks are the *staging state*, kept in the
job's store and folded with each micro-batch, so a conflict is found in whatever
order its rows arrive.

State and outputs are dealt into the same hash buckets by path key. A batch reads
and writes only the buckets of its own paths, so its cost follows the batch and
not the catalog. Each applied batch writes its outputs as versions named by the
batch id, so a replayed batch is recognised and changes nothing, and progress is
kept in the stream's checkpoint so a stopped job resumes where it left off.
"""

from __future__ import annotations

import datetime as dt
import os
import posixpath
import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scan_catalog.defaults import SHARE_ROOT
from scan_catalog.functions import share_path, text_key
from scan_catalog.operators.catalog import LISTING_COLUMNS, merge_catalog, stamp_inventory
from scan_catalog.plans._sql import key
from scan_catalog.sources.buckets import BucketedTable
from scan_catalog.sources.files import scan_files
from scan_catalog.sources.storage import fresh_dir
from scan_catalog.sources.tables import SCHEMAS, Tables
from scan_catalog.sources.tree import resolve
from scan_catalog.streaming._runner import batch_version, run_until_caught_up, table_stream


KEYED_LISTING = T.StructType([T.StructField("path_key", T.StringType()), *SCHEMAS["file_listing"].fields])
STATE = T.StructType([*KEYED_LISTING.fields, T.StructField("current", T.BooleanType()), T.StructField("conflicts", T.LongType())])


class ConflictingWalkRows(ValueError):
    """One walk (load date) lists two different rows for one path key."""


def fold_walk_rows(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Combine the staging state with new listing rows: the distinct rows of every walk.

    Exact repeats collapse in a map-side ``distinct`` before anything is
    grouped by key. ``conflicts`` counts the distinct rows of the key at the
    row's load date (more than one is a conflict); ``current`` marks rows at
    the key's greatest load date.
    """
    rows = batch.select(*LISTING_COLUMNS).withColumn("path_key", text_key("full_name"))
    if state is not None:
        rows = rows.unionByName(state.select("path_key", *LISTING_COLUMNS))
    rows = rows.distinct()
    per_key = Window.partitionBy("path_key")
    per_walk = Window.partitionBy("path_key", "load_date")
    return rows.withColumn("current", F.col("load_date").eqNullSafe(F.max("load_date").over(per_key))).withColumn(
        "conflicts", F.count(F.lit(1)).over(per_walk)
    )


def check_conflicts(state: DataFrame) -> None:
    bad = state.where(F.col("conflicts") > 1).select("path_key", "load_date").limit(5).collect()
    if bad:
        keys = ", ".join(f"{r['path_key']!r} at {r['load_date']}" for r in bad)
        raise ConflictingWalkRows(f"a walk lists different rows for one path: {keys}")


class _StagingFold:
    """``foreachBatch`` body shared by the streaming jobs: fold, check, then write outputs."""

    def __init__(self, spark: SparkSession, store_root: str, outputs):
        self.state = BucketedTable(spark, os.path.join(store_root, "staging_state"), STATE, F.col("path_key"))
        self.outputs = outputs

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        if self.outputs.already_applied(version):
            return
        # At most as many numbers as there are buckets.
        touched = [r[0] for r in batch.select(self.state.bucket_of(text_key("full_name"))).distinct().collect()]
        folded = fold_walk_rows(self.state.read(buckets=touched), batch)
        written = self.state.read(self.state.write(folded, version, touched), touched)
        if self.outputs.every_walk_counts:
            check_conflicts(written)
        self.outputs.write(written.where("current").drop("conflicts", "current"), version, touched)


class _CatalogOutput:
    """Writes the merged catalog as a new version per applied batch; a conflict in any walk stops it.

    The version ``start`` is the catalog before the stream, which every merge begins from.
    """

    every_walk_counts = True

    def __init__(self, spark: SparkSession, store_root: str, base_catalog: DataFrame):
        self.catalog = BucketedTable(spark, os.path.join(store_root, "catalog"), SCHEMAS["image_catalog"], text_key("image"))
        if not self.catalog.versions():
            self.catalog.write(base_catalog, "start")

    def already_applied(self, version: str) -> bool:
        return version in self.catalog.versions()

    def write(self, staging: DataFrame, version: str, buckets: list[int]) -> None:
        merged = merge_catalog(self.catalog.read("start", buckets), staging.select(*LISTING_COLUMNS))
        self.catalog.write(merged, version, buckets)


class _NewFilesOutput:
    """Writes the feed of surviving paths that the catalog does not know, per applied batch.

    A later walk may still settle a conflict, so the job looks for one when it has caught up.
    """

    every_walk_counts = False

    def __init__(self, spark: SparkSession, store_root: str, catalog: DataFrame):
        self.feed = BucketedTable(spark, os.path.join(store_root, "new_files"), KEYED_LISTING, F.col("path_key"))
        self.catalog_keys = catalog.where(F.col("image").isNotNull()).select(text_key("image").alias("path_key")).distinct()

    def already_applied(self, version: str) -> bool:
        return version in self.feed.versions()

    def write(self, staging: DataFrame, version: str, buckets: list[int]) -> None:
        self.feed.write(staging.join(self.catalog_keys, "path_key", "left_anti"), version, buckets)


def record_walk(
    spark: SparkSession,
    tree_root: str,
    inbox: str,
    share_root: str = SHARE_ROOT,
    load_date: dt.datetime | None = None,
) -> dt.datetime:
    """Walk the share and add the walk, stamped with one load time, to ``inbox`` for the streaming sync.

    The walk is written as Parquet into a hidden folder inside ``inbox``
    (which file streams do not list), then each finished file is renamed
    into ``inbox`` itself, so a stream never reads a half-written file. Paths
    are ``share_root`` plus the relative path with backslashes, as the
    catalog stores them. Returns the load time used.
    """
    stamp = load_date or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    files = scan_files(spark, tree_root).select(
        share_path("rel_path", share_root).alias("path"), "modified", "size"
    )
    token = uuid.uuid4().hex[:12]
    hidden = os.path.join(inbox, f".walk-{token}")
    stamp_inventory(files, stamp).write.mode("errorifexists").parquet(hidden)
    filesystem, base = resolve(hidden)
    for info in filesystem.get_file_info(pafs.FileSelector(base, recursive=False)):
        if info.type == pafs.FileType.File and info.base_name.endswith(".parquet") and not info.base_name.startswith(("_", ".")):
            filesystem.move(info.path, posixpath.join(posixpath.dirname(base), f"walk-{token}-{info.base_name}"))
    # Only the folder this call made, now holding just Spark's marker files, is removed.
    filesystem.delete_dir(base)
    return stamp


def sync_stream_job(
    spark: SparkSession,
    listing_stream: DataFrame,
    base_catalog: DataFrame,
    store_root: str,
) -> DataFrame:
    """Apply a stream of walk rows to ``base_catalog``; returns the newest catalog version.

    Every applied batch writes the catalog merged with the current staging
    state as a new version under ``store_root/catalog``.
    """
    fold = _StagingFold(spark, store_root, _CatalogOutput(spark, store_root, base_catalog))
    run_until_caught_up(listing_stream, store_root, fold)
    return fold.outputs.catalog.read()


def sync_stream(spark: SparkSession, tables_dir: str, store_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the walks in ``file_listing``, read as a stream, to the image catalog."""
    t = Tables(spark, tables_dir)
    store = store_root or fresh_dir(spark, "sync-stream")
    stream = table_stream(spark, tables_dir, "file_listing", SCHEMAS["file_listing"], max_files_per_trigger)
    return sync_stream_job(spark, stream, t.image_catalog, store)


_SURVIVING_SQL = f"""
rows AS (SELECT DISTINCT *, {key('full_name')} AS path_key FROM file_listing),
surviving AS (SELECT * FROM rows r WHERE load_date IS NOT DISTINCT FROM
              (SELECT max(load_date) FROM rows x WHERE x.path_key IS NOT DISTINCT FROM r.path_key))"""

SYNC_STREAM_SQL = f"""
WITH {_SURVIVING_SQL},
staging AS (SELECT full_name, file_name, last_write_time, load_date, length FROM surviving)
SELECT c.image, c.file_name,
       CASE WHEN c.date_modified IS NOT NULL AND s.last_write_time IS NOT NULL AND c.date_modified <> s.last_write_time
            THEN s.last_write_time ELSE c.date_modified END AS date_modified,
       c.document_name
FROM image_catalog c LEFT JOIN staging s ON {key('c.image')} = {key('s.full_name')}
UNION ALL
SELECT s.full_name, s.file_name, s.last_write_time, CAST(NULL AS VARCHAR) FROM staging s
WHERE NOT EXISTS (SELECT 1 FROM image_catalog c WHERE c.image IS NOT NULL AND {key('c.image')} = {key('s.full_name')})
"""


def stream_new_files_job(spark: SparkSession, listing_stream: DataFrame, catalog: DataFrame, store_root: str) -> DataFrame:
    """Keep a feed of paths from streamed walks that the catalog does not know; returns the newest feed."""
    fold = _StagingFold(spark, store_root, _NewFilesOutput(spark, store_root, catalog))
    run_until_caught_up(listing_stream, store_root, fold)
    state = fold.state.read()
    if state is not None:
        check_conflicts(state.where("current"))
    latest = fold.outputs.feed.read()
    return latest if latest is not None else spark.createDataFrame([], KEYED_LISTING)


def stream_new_files(spark: SparkSession, tables_dir: str, store_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A live feed of files in streamed walks that are not yet in the catalog."""
    t = Tables(spark, tables_dir)
    store = store_root or fresh_dir(spark, "new-files-stream")
    stream = table_stream(spark, tables_dir, "file_listing", SCHEMAS["file_listing"], max_files_per_trigger)
    return stream_new_files_job(spark, stream, t.image_catalog, store)


STREAM_NEW_FILES_SQL = f"""
WITH {_SURVIVING_SQL}
SELECT path_key, full_name, file_name, last_write_time, load_date, length FROM surviving s
WHERE NOT EXISTS (SELECT 1 FROM image_catalog c WHERE c.image IS NOT NULL AND {key('c.image')} = s.path_key)
"""
