"""The catalog through time: one version after every walk of the share, and syncs that follow moved files.

Each version stores only the buckets that its walk changed, next to a list of the changes
themselves, so keeping every state of a large catalog costs what changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scan_catalog.functions import text_key
from scan_catalog.operators import catalog as C
from scan_catalog.operators.moves import moved_files, repath_catalog
from scan_catalog.plans._sql import key
from scan_catalog.sources.buckets import BucketedTable
from scan_catalog.sources.storage import fresh_dir, save
from scan_catalog.sources.tables import SCHEMAS, Tables
from scan_catalog.sources.versions import VersionedTable

CHANGES = T.StructType(
    [
        T.StructField("load_date", T.TimestampNTZType()),
        *[T.StructField(c, T.StringType()) for c in ("change", "image", "file_name", "document_name")],
        *[T.StructField(c, T.TimestampNTZType()) for c in ("date_before", "date_after")],
    ]
)


def bucketed_catalog(spark: SparkSession, store_root: str, n_buckets: int = 32) -> BucketedTable:
    """The catalog store whose versions share unchanged buckets of path keys. Rows without a path go by file name."""
    by_path = F.coalesce(text_key("image"), F.col("file_name"))
    return BucketedTable(spark, os.path.join(store_root, "catalog_by_path"), SCHEMAS["image_catalog"], by_path, n_buckets)


def apply_walk(table: BucketedTable, walk: DataFrame, version: str) -> str:
    """Merge one walk into the newest version and write the next, rewriting only buckets with a change.

    The merge follows ``merge_catalog``, except that exact repeats within the walk count
    once. The changes are saved first; the manifest entry names them. A walk that was
    applied under this version name before changes nothing.
    """
    if version in table.versions():
        return version
    walk = walk.select(*C.LISTING_COLUMNS).distinct()
    by_path = F.coalesce(text_key("full_name"), F.col("file_name"))
    changes_path = f"{table.root}_changes/{os.path.basename(fresh_dir(table.spark, 'walk'))}"
    load_date = walk.select(F.max("load_date")).scalar()
    changes = C.catalog_changes(table.read(), walk).select(load_date.alias("load_date"), *CHANGES.names[1:])
    changes = save(changes, changes_path)
    # At most as many numbers as there are buckets.
    touched = [r[0] for r in changes.select(table.bucket_of(F.coalesce(text_key("image"), F.col("file_name")))).distinct().collect()]
    merged = C.merge_catalog(table.read(buckets=touched), walk.where(table.bucket_of(by_path).isin(touched)))
    return table.write(merged, version, touched, changes=changes_path)


def recorded_changes(table: BucketedTable) -> DataFrame:
    """The changes of all walks applied to the table, each with its walk's ``load_date``."""
    paths = [e["changes"] for e in table.entries() if "changes" in e]
    if not paths:
        return table.spark.createDataFrame([], CHANGES)
    return table.spark.read.schema(CHANGES).parquet(*paths)


def catalog_history(spark: SparkSession, tables_dir: str, store_root: str | None = None, n_buckets: int = 32) -> DataFrame:
    """Apply all walks of ``file_listing``, oldest first, each as a catalog version; returns what each one changed.

    The first version, ``start``, is the ``image_catalog`` table; the others are named by
    the load date of their walk. With the store of an earlier run only new walks are applied.
    """
    t = Tables(spark, tables_dir)
    table = bucketed_catalog(spark, store_root or fresh_dir(spark, "catalog-history"), n_buckets)
    if not table.versions():
        table.write(t.image_catalog, "start")
    for (walked,) in t.file_listing.select("load_date").distinct().sort("load_date").collect():
        apply_walk(table, t.file_listing.where(F.col("load_date") == F.lit(walked).cast("timestamp_ntz")), walked.isoformat())
    return recorded_changes(table)


CATALOG_HISTORY_SQL = f"""
WITH w AS (SELECT DISTINCT full_name, file_name, last_write_time AS t, load_date, {key('full_name')} AS k FROM file_listing),
c AS (SELECT row_number() OVER () AS row_id, *, {key('image')} AS k FROM image_catalog WHERE image IS NOT NULL),
fresh AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY load_date) AS n FROM w WHERE k NOT IN (SELECT k FROM c)),
stored AS (SELECT row_id, k, image, file_name, document_name, date_modified, CAST('0001-01-01' AS TIMESTAMP) AS since FROM c
           UNION ALL SELECT -row_number() OVER (), k, full_name, file_name, NULL, t, load_date FROM fresh WHERE n = 1),
seen AS (SELECT s.*, w.load_date, w.t,
                coalesce(last_value(w.t IGNORE NULLS) OVER (PARTITION BY row_id ORDER BY w.load_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), date_modified) AS before
         FROM stored s JOIN w ON s.k = w.k AND w.load_date > s.since WHERE date_modified IS NOT NULL)
SELECT load_date, 'update' AS change, image, file_name, document_name, before AS date_before, t AS date_after FROM seen WHERE t <> before
UNION ALL
SELECT load_date, 'insert', full_name, file_name, NULL, NULL, t FROM fresh WHERE n = 1
"""


def sync_moved_files(spark: SparkSession, catalog: DataFrame, old_walk: DataFrame, new_walk: DataFrame, store_root: str) -> DataFrame:
    """Sync the catalog after files moved: they keep their document names under their new paths.

    Saves the moves found between both walks under ``store_root/moves``, merges the new walk
    into the repathed catalog, and writes the result as a new version under
    ``store_root/catalog``; its column ``moved_from`` has the former path of moved rows.
    A path listed twice in a walk fails the job before a version is written.
    """
    for walk in (old_walk, new_walk):
        C.check_unique_staging(walk)
    moves = moved_files(old_walk, new_walk, checked=True, work_dir=fresh_dir(spark, "files-apart"))
    moves = save(moves, os.path.join(store_root, "moves", os.path.basename(fresh_dir(spark, "run"))))
    merged = C.merge_catalog(repath_catalog(catalog, moves), new_walk, carried=("moved_from",), checked=True)
    versions = VersionedTable(spark, os.path.join(store_root, "catalog"))
    return versions.read(versions.write(merged))
