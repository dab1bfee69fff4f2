"""Catalog jobs over the tables in one folder: sync, its reports and catalog checks.

Staging for a sync is the newest walk in ``file_listing`` (the rows with the
greatest ``load_date``); rows of earlier walks that arrive late are ignored.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scan_catalog.defaults import BASE_URL, DOCUMENT_NAME_PATTERN, LINKS_PER_SURVEY, SHARE_ROOT
from scan_catalog.functions import cast_oid, extension, file_name, folder, rewrite_extension, share_path, stem
from scan_catalog.functions.fields import calculate_field
from scan_catalog.operators import catalog as C
from scan_catalog.operators.links import hyperlinked_surveys as _hyperlinked_surveys
from scan_catalog.operators.links import link_changes
from scan_catalog.operators.suggestions import suggest_document_names as _suggest_document_names
from scan_catalog.plans._sql import ext, key, name, url
from scan_catalog.sources.files import scan_files
from scan_catalog.sources.storage import fresh_dir
from scan_catalog.sources.tables import SCHEMAS, Tables
from scan_catalog.sources.versions import VersionedTable, ensure_table, publish_table, truncate_load

LATEST_WALK_SQL = "staging AS (SELECT * FROM file_listing WHERE load_date = (SELECT max(load_date) FROM file_listing))"


def _staging(t: Tables) -> DataFrame:
    return C.latest_walk(t.file_listing)


def changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known files whose time on the share differs from the catalog's, in either direction."""
    t = Tables(spark, tables_dir)
    return C.changed_files(t.image_catalog, _staging(t))


CHANGED_FILES_SQL = f"""
WITH {LATEST_WALK_SQL}
SELECT c.image, s.full_name, c.date_modified, s.last_write_time, s.last_write_time > c.date_modified AS newer
FROM image_catalog c JOIN staging s ON {key('c.image')} = {key('s.full_name')}
WHERE c.date_modified IS NOT NULL AND s.last_write_time IS NOT NULL AND c.date_modified <> s.last_write_time
"""


def new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files in the latest walk that the catalog does not know yet."""
    t = Tables(spark, tables_dir)
    return C.new_files(t.image_catalog, _staging(t))


NEW_FILES_SQL = f"""
WITH {LATEST_WALK_SQL}
SELECT full_name, file_name, last_write_time, length FROM staging s
WHERE NOT EXISTS (SELECT 1 FROM image_catalog c WHERE c.image IS NOT NULL AND {key('c.image')} = {key('s.full_name')})
"""


def vanished_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows whose file no longer appears in the latest walk."""
    t = Tables(spark, tables_dir)
    return C.vanished_rows(t.image_catalog, _staging(t))


VANISHED_CATALOG_ROWS_SQL = f"""
WITH {LATEST_WALK_SQL}
SELECT image, file_name, date_modified, document_name FROM image_catalog c
WHERE c.image IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staging s WHERE {key('s.full_name')} = {key('c.image')})
"""


def duplicate_inventory_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths listed more than once within one walk, which would make a merge ambiguous."""
    return C.duplicate_inventory_keys(Tables(spark, tables_dir).file_listing)


DUPLICATE_INVENTORY_KEYS_SQL = f"""
SELECT load_date, {key('full_name')} AS path_key, count(*) AS n_rows,
       count(DISTINCT (full_name, file_name, last_write_time, load_date, length)) AS n_distinct
FROM file_listing GROUP BY 1, 2 HAVING count(*) > 1
"""


def catalog_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog paths stored more than once under case or trailing-space variants, or repeated."""
    return C.key_collisions(Tables(spark, tables_dir).image_catalog)


CATALOG_KEY_COLLISIONS_SQL = f"""
SELECT {key('image')} AS image_key, count(*) AS n_rows, count(DISTINCT image) AS n_spellings,
       count(DISTINCT {key('document_name')}) AS n_documents
FROM image_catalog WHERE image IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def stale_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows whose stored file name no longer matches the name in their path."""
    return C.stale_file_names(Tables(spark, tables_dir).image_catalog)


STALE_FILE_NAMES_SQL = f"""
SELECT image, file_name, {name('image')} AS actual_name FROM image_catalog
WHERE image IS NOT NULL AND file_name IS DISTINCT FROM {name('image')}
"""


def unlinked_images_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff work queue: per folder, catalog images still without a document name."""
    return C.unlinked_by_folder(Tables(spark, tables_dir).image_catalog)


UNLINKED_IMAGES_BY_FOLDER_SQL = f"""
SELECT CASE WHEN length({name('image')}) < length(image) THEN left(image, length(image) - length({name('image')}) - 1) ELSE '' END AS folder,
       count(*) AS n_images, min(date_modified) AS oldest, max(date_modified) AS newest
FROM image_catalog WHERE image IS NOT NULL AND document_name IS NULL GROUP BY 1
"""


def catalog_extension_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog images counted by lower-cased file extension, to plan conversion and repointing."""
    catalog = Tables(spark, tables_dir).image_catalog.where(F.col("image").isNotNull())
    return catalog.groupBy(F.lower(extension(file_name("image"))).alias("extension")).agg(F.count(F.lit(1)).alias("n_images"))


CATALOG_EXTENSION_HISTOGRAM_SQL = f"""
SELECT lower({ext(name('image'))}) AS extension, count(*) AS n_images FROM image_catalog WHERE image IS NOT NULL GROUP BY 1
"""


def parse_catalog_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog paths split into folder, file name, stem and extension."""
    catalog = Tables(spark, tables_dir).image_catalog.where(F.col("image").isNotNull())
    named = catalog.select("image", folder("image").alias("folder"), file_name("image").alias("name"))
    return named.select("image", "folder", "name", stem("name").alias("stem"), extension("name").alias("extension"))


PARSE_CATALOG_PATHS_SQL = f"""
WITH p AS (SELECT image, {name('image')} AS name FROM image_catalog WHERE image IS NOT NULL)
SELECT image, CASE WHEN length(name) < length(image) THEN left(image, length(image) - length(name) - 1) END AS folder,
       name, left(name, length(name) - length({ext('name')})) AS stem, {ext('name')} AS extension
FROM p
"""


def repoint_catalog_pdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog paths and names pointed at the converted PDFs instead of the original scans."""
    catalog = Tables(spark, tables_dir).image_catalog
    repointed = calculate_field(calculate_field(catalog, "image", rewrite_extension), "file_name", rewrite_extension)
    return repointed.select("image", "file_name", "date_modified", "document_name")


def _repoint_sql(expr: str) -> str:
    low = f"lower({expr})"
    return (
        f"CASE WHEN {low} LIKE '%.tiff' THEN left({expr}, length({expr}) - 5) || '.pdf' "
        f"WHEN {low} LIKE '%.tif' OR {low} LIKE '%.jpg' THEN left({expr}, length({expr}) - 4) || '.pdf' ELSE {expr} END"
    )


REPOINT_CATALOG_PDF_SQL = f"""
SELECT {_repoint_sql('image')} AS image, {_repoint_sql('file_name')} AS file_name, date_modified, document_name FROM image_catalog
"""


def sync_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a sync of the latest walk does: inserted, updated, unchanged and kept-but-missing rows."""
    t = Tables(spark, tables_dir)
    return C.sync_report(t.image_catalog, _staging(t))


SYNC_REPORT_SQL = f"""
WITH {LATEST_WALK_SQL},
m AS (SELECT c.image, c.date_modified, s.last_write_time, s.full_name IS NOT NULL AS matched
      FROM image_catalog c LEFT JOIN staging s ON {key('c.image')} = {key('s.full_name')}),
ins AS (SELECT count(*) AS n FROM staging s
        WHERE NOT EXISTS (SELECT 1 FROM image_catalog c WHERE c.image IS NOT NULL AND {key('c.image')} = {key('s.full_name')}))
SELECT (SELECT count(*) FROM staging) AS n_staged,
       (SELECT n FROM ins) AS n_inserted,
       count(*) FILTER (WHERE matched AND date_modified IS NOT NULL AND last_write_time IS NOT NULL AND date_modified <> last_write_time) AS n_updated,
       count(*) FILTER (WHERE matched AND NOT (date_modified IS NOT NULL AND last_write_time IS NOT NULL AND date_modified <> last_write_time)) AS n_unchanged,
       count(*) FILTER (WHERE image IS NOT NULL AND NOT matched) AS n_missing,
       count(*) + (SELECT n FROM ins) AS n_after
FROM m
"""

MERGED_SQL = f"""
merged AS (
  SELECT c.image, c.file_name,
         CASE WHEN c.date_modified IS NOT NULL AND s.last_write_time IS NOT NULL AND c.date_modified <> s.last_write_time
              THEN s.last_write_time ELSE c.date_modified END AS date_modified,
         c.document_name
  FROM image_catalog c LEFT JOIN staging s ON {key('c.image')} = {key('s.full_name')}
  UNION ALL
  SELECT s.full_name, s.file_name, s.last_write_time, CAST(NULL AS VARCHAR) FROM staging s
  WHERE NOT EXISTS (SELECT 1 FROM image_catalog c WHERE c.image IS NOT NULL AND {key('c.image')} = {key('s.full_name')})
)"""


def sync_catalog_job(
    spark: SparkSession,
    walk: DataFrame,
    catalog: DataFrame,
    store_root: str,
    load_date=None,
) -> DataFrame:
    """Sync ``catalog`` with one walk and write the result as a new catalog version.

    Steps: create the staging table if absent; stamp the walk with the run's
    single load time (``load_date``, or the walk's own when ``None``); replace
    all staging rows with it; reject duplicate staging keys before merging;
    merge; write the merged catalog as a new version under
    ``store_root/catalog``. Returns the new version as read back.
    """
    staging_path = os.path.join(store_root, "staging")
    ensure_table(spark, staging_path, SCHEMAS["file_listing"])
    stamped = walk.select(*C.LISTING_COLUMNS)
    if load_date is not None:
        stamped = stamped.withColumn("load_date", F.lit(load_date).cast("timestamp_ntz"))
    staging = truncate_load(stamped, staging_path)
    C.check_unique_staging(staging)
    merged = C.merge_catalog(catalog, staging, checked=True)
    versions = VersionedTable(spark, os.path.join(store_root, "catalog"))
    return versions.read(versions.write(merged))


def sync_catalog_from_tree(
    spark: SparkSession,
    tree_root: str,
    catalog: DataFrame,
    store_root: str,
    share_root: str = SHARE_ROOT,
    load_date: dt.datetime | None = None,
) -> DataFrame:
    """The whole on-demand sync: walk the share, stamp the walk, stage it, merge, write a version.

    ``tree_root`` is the share as this cluster mounts it; each file's catalog
    path is ``share_root`` plus its relative path with backslashes, as the
    catalog stores it. The walk is stamped with one load time for the run
    (``load_date``, default now in UTC). Returns the new catalog version.
    """
    stamp = load_date or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    files = scan_files(spark, tree_root).select(
        share_path("rel_path", share_root).alias("path"), "modified", "size"
    )
    return sync_catalog_job(spark, C.stamp_inventory(files, stamp), catalog, store_root)


def sync_catalog(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Bring the image catalog up to date with the latest walk; returns the new catalog version.

    The base catalog is the newest version already in ``store_root``, or the
    ``image_catalog`` table when the store is new. Without ``store_root`` a
    fresh store is made under the session's shared checkpoint folder.
    """
    t = Tables(spark, tables_dir)
    store = store_root or fresh_dir(spark, "catalog-store")
    base = VersionedTable(spark, os.path.join(store, "catalog")).read()
    catalog = base if base is not None else t.image_catalog
    return sync_catalog_job(spark, _staging(t), catalog, store)


SYNC_CATALOG_SQL = f"WITH {LATEST_WALK_SQL}, {MERGED_SQL} SELECT * FROM merged"


def refresh_and_publish(
    spark: SparkSession,
    tables_dir: str,
    store_root: str | None = None,
    root: str = SHARE_ROOT,
    base_url: str = BASE_URL,
    n: int = LINKS_PER_SURVEY,
    pattern: str = DOCUMENT_NAME_PATTERN,
) -> DataFrame:
    """The on-demand update: sync, link new images by name, rebuild and publish the survey links.

    The linked catalog is written as a further catalog version, and the
    hyperlinked surveys are published under ``hyperlinked_surveys`` in the
    store; the previous publication is replaced only once the new one is
    complete. A duplicate path key in the walk or an object id beyond 32 bits
    fails the job before anything is published.
    """
    t = Tables(spark, tables_dir)
    store = store_root or fresh_dir(spark, "catalog-store")
    synced = sync_catalog(spark, tables_dir, store)
    linked = C.link_by_name(synced, t.survey_polygons, pattern).drop("filled")
    versions = VersionedTable(spark, os.path.join(store, "catalog"))
    catalog = versions.read(versions.write(linked))
    published = _hyperlinked_surveys(t.survey_polygons, catalog, root, base_url, n)
    return publish_table(published, os.path.join(store, "published"), "hyperlinked_surveys")


def suggest_document_names(spark: SparkSession, tables_dir: str, pattern: str = DOCUMENT_NAME_PATTERN) -> DataFrame:
    """For misspelled document names of images, the survey names that they were probably meant to be."""
    t = Tables(spark, tables_dir)
    return _suggest_document_names(t.image_catalog, t.survey_polygons, pattern)


SUGGEST_DOCUMENT_NAMES_SQL = f"""
WITH named AS (SELECT coalesce(document_name, nullif(regexp_extract({name('image')}, '^(CS [0-9]+)', 1), '')) AS n FROM image_catalog),
i AS (SELECT {key('n')} AS k, count(*) AS c FROM named WHERE n IS NOT NULL GROUP BY 1),
s AS (SELECT {key('document_name')} AS k, count(*) AS c FROM survey_polygons WHERE document_name IS NOT NULL GROUP BY 1)
SELECT a.k AS image_key, b.k AS survey_key, a.c AS n_images, b.c AS n_surveys
FROM (SELECT * FROM i WHERE k NOT IN (SELECT k FROM s)) a JOIN (SELECT * FROM s WHERE k NOT IN (SELECT k FROM i)) b
  ON damerau_levenshtein(a.k, b.k) = 1
"""


_SLOTS = [f"hyperlink{i}" for i in range(1, LINKS_PER_SURVEY + 1)]


def _wide_sql(catalog: str) -> str:
    """Each document's first links in a catalog that the statement holds under this name."""
    links = ", ".join(f"max(CASE WHEN rn = {i} THEN {url('image')} END) AS {slot}" for i, slot in enumerate(_SLOTS, start=1))
    return f"""(
  SELECT document_key, {links}
  FROM (SELECT {key('document_name')} AS document_key, image,
               row_number() OVER (PARTITION BY {key('document_name')} ORDER BY {key('image')} NULLS FIRST, image NULLS FIRST) AS rn
        FROM {catalog} WHERE document_name IS NOT NULL)
  WHERE rn <= {LINKS_PER_SURVEY} GROUP BY document_key)"""


_LINKED_SQL = f"""
k AS (SELECT DISTINCT {key('document_name')} AS k FROM survey_polygons WHERE document_name IS NOT NULL),
cand AS (SELECT *, regexp_extract({name('image')}, '^(CS [0-9]+)', 1) AS cand FROM merged),
linked AS (SELECT c.image,
                  CASE WHEN c.document_name IS NULL AND c.image IS NOT NULL AND c.cand <> '' AND k.k IS NOT NULL
                       THEN c.cand ELSE c.document_name END AS document_name
           FROM cand c LEFT JOIN k ON lower(c.cand) = k.k)"""

REFRESH_AND_PUBLISH_SQL = f"""
WITH {LATEST_WALK_SQL}, {MERGED_SQL}, {_LINKED_SQL}, wide AS {_wide_sql('linked')}
SELECT CAST(s.object_id AS INTEGER) AS oid, s.survey_id, s.shape, s.client, s.survey_date, s.survey_year, s.firm,
       s.surveyor_key, s.book_page, {", ".join(_SLOTS)}
FROM survey_polygons s LEFT JOIN wide w ON {key('s.document_name')} = w.document_key
"""


def publish_changes(
    spark: SparkSession,
    tables_dir: str,
    root: str = SHARE_ROOT,
    base_url: str = BASE_URL,
    n: int = LINKS_PER_SURVEY,
    pattern: str = DOCUMENT_NAME_PATTERN,
) -> DataFrame:
    """Surveys that the next refresh would publish with other links, with their links before and after.

    Nothing is published and no catalog version is written. What would fail the
    refresh, a path listed twice in the walk or an object id beyond 32 bits in
    any survey, fails this preview too.
    """
    t = Tables(spark, tables_dir)
    staging = _staging(t)
    C.check_unique_staging(staging)
    t.survey_polygons.agg(F.max(cast_oid("object_id"))).collect()
    refreshed = C.link_by_name(C.merge_catalog(t.image_catalog, staging, checked=True), t.survey_polygons, pattern)
    return link_changes(t.survey_polygons, t.image_catalog, refreshed, root, base_url, n)


PUBLISH_CHANGES_SQL = f"""
WITH {LATEST_WALK_SQL}, {MERGED_SQL}, {_LINKED_SQL},
old AS {_wide_sql('image_catalog')}, new AS {_wide_sql('linked')},
both_sides AS (
  SELECT s.object_id, [{", ".join(f"o.{c}" for c in _SLOTS)}] AS a, [{", ".join(f"n.{c}" for c in _SLOTS)}] AS b
  FROM survey_polygons s LEFT JOIN old o ON {key('s.document_name')} = o.document_key
                         LEFT JOIN new n ON {key('s.document_name')} = n.document_key)
SELECT CAST(object_id AS INTEGER) AS oid, list_filter(a, lambda x: x IS NOT NULL) AS links_before,
       list_filter(b, lambda x: x IS NOT NULL) AS links_after
FROM both_sides WHERE a IS DISTINCT FROM b
"""


def walk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per walk of the share: rows, paths and bytes listed, and paths added or lost since the walk before."""
    return C.walk_summary(Tables(spark, tables_dir).file_listing)


WALK_SUMMARY_SQL = f"""
WITH keyed AS (SELECT load_date, {key('full_name')} AS k, length FROM file_listing),
totals AS (SELECT load_date, count(*) AS n_rows, count(DISTINCT k) AS n_paths, sum(length) AS n_bytes
           FROM keyed GROUP BY load_date),
walks AS (SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous_load_date FROM totals),
pairs AS (SELECT DISTINCT load_date, k FROM keyed WHERE k IS NOT NULL),
added AS (SELECT w.load_date, count(*) AS n FROM walks w JOIN pairs c ON c.load_date = w.load_date
          WHERE w.previous_load_date IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.load_date = w.previous_load_date AND p.k = c.k)
          GROUP BY w.load_date),
lost AS (SELECT w.load_date, count(*) AS n FROM walks w JOIN pairs p ON p.load_date = w.previous_load_date
         WHERE NOT EXISTS (SELECT 1 FROM pairs c WHERE c.load_date = w.load_date AND c.k = p.k)
         GROUP BY w.load_date)
SELECT t.load_date, t.n_rows, t.n_paths, t.n_bytes, w.previous_load_date,
       CASE WHEN w.previous_load_date IS NOT NULL THEN coalesce(a.n, 0) END AS n_added,
       CASE WHEN w.previous_load_date IS NOT NULL THEN coalesce(l.n, 0) END AS n_lost
FROM totals t JOIN walks w USING (load_date) LEFT JOIN added a USING (load_date) LEFT JOIN lost l USING (load_date)
"""
