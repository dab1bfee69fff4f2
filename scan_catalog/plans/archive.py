"""Conversion planning and conversion-log jobs over the tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scan_catalog.defaults import PDF_TARGET
from scan_catalog.operators import archive as A
from scan_catalog.operators import conversion_log as G
from scan_catalog.operators import similar_scans as N
from scan_catalog.operators.batches import equal_byte_batches
from scan_catalog.sources.storage import fresh_dir, save
from scan_catalog.sources.tables import Tables

_FILES_SQL = """
f0 AS (SELECT *, regexp_extract(rel_path, '([^/]*)$', 1) AS name FROM archive_files),
f1 AS (SELECT *, regexp_extract(name, '(?s)^\\.*[^.].*(\\.[^.]*)$', 1) AS ext,
              CASE WHEN length(name) < length(rel_path) THEN left(rel_path, length(rel_path) - length(name) - 1) ELSE '' END AS folder
       FROM f0),
files AS (SELECT *, lower(ext) IN ('.tif', '.tiff', '.jpg', '.jpeg', '.pdf') AS matched, lower(ext) = '.pdf' AS is_pdf,
                 'pdf/' || CASE WHEN folder = '' THEN '' ELSE folder || '/' END || left(name, length(name) - length(ext)) || '.pdf' AS output_path
          FROM f1),
scans AS (SELECT *, count(*) OVER (PARTITION BY output_path) AS n_sharing,
                 CASE WHEN row_number() OVER (PARTITION BY output_path ORDER BY NOT is_pdf, rel_path) = 1
                      THEN 'winner' ELSE 'shadowed' END AS role
          FROM files WHERE matched),
done AS (SELECT DISTINCT output_path FROM pdf_outputs WHERE size > 0),
planned AS (SELECT s.*, d.output_path IS NOT NULL AS done,
                   CASE WHEN d.output_path IS NOT NULL THEN 'skip' WHEN s.is_pdf THEN 'copy' ELSE 'convert' END AS route
            FROM scans s LEFT JOIN done d USING (output_path))"""


def output_collisions(spark: SparkSession, tables_dir: str, target: str = PDF_TARGET) -> DataFrame:
    """Scans that map to the same PDF name, and which one of them the mirror keeps."""
    return A.output_collisions(Tables(spark, tables_dir).archive_files, target)


OUTPUT_COLLISIONS_SQL = f"WITH {_FILES_SQL} SELECT output_path, rel_path, role FROM scans WHERE n_sharing > 1"


def route_conversion(spark: SparkSession, tables_dir: str, target: str = PDF_TARGET) -> DataFrame:
    """For each scan, whether conversion skips, copies or converts it, before any bytes are read."""
    t = Tables(spark, tables_dir)
    return A.route_conversion(t.archive_files, t.pdf_outputs, target)


ROUTE_CONVERSION_SQL = f"WITH {_FILES_SQL} SELECT rel_path, output_path, route FROM planned"


def pending_conversions(spark: SparkSession, tables_dir: str, target: str = PDF_TARGET) -> DataFrame:
    """Scans that still lack a usable PDF, so an interrupted conversion can resume."""
    t = Tables(spark, tables_dir)
    return A.pending_conversions(t.archive_files, t.pdf_outputs, target)


PENDING_CONVERSIONS_SQL = f"WITH {_FILES_SQL} SELECT rel_path, output_path, size FROM planned WHERE NOT done"


def empty_outputs(spark: SparkSession, tables_dir: str, target: str = PDF_TARGET) -> DataFrame:
    """Zero-byte PDFs left by failed conversions, with the scan that will replace them."""
    t = Tables(spark, tables_dir)
    return A.empty_outputs(t.archive_files, t.pdf_outputs, target)


EMPTY_OUTPUTS_SQL = f"""
WITH {_FILES_SQL}
SELECT o.output_path, s.rel_path FROM pdf_outputs o LEFT JOIN (SELECT * FROM scans WHERE role = 'winner') s USING (output_path)
WHERE o.size = 0
"""


def orphan_outputs(spark: SparkSession, tables_dir: str, target: str = PDF_TARGET) -> DataFrame:
    """PDFs in the mirror that no current scan produces."""
    t = Tables(spark, tables_dir)
    return A.orphan_outputs(t.archive_files, t.pdf_outputs, target)


ORPHAN_OUTPUTS_SQL = f"""
WITH {_FILES_SQL}
SELECT output_path, size FROM pdf_outputs o WHERE NOT EXISTS (SELECT 1 FROM scans s WHERE s.output_path = o.output_path)
"""


def extension_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive files that conversion ignores, counted by extension."""
    return A.extension_histogram(Tables(spark, tables_dir).archive_files)


EXTENSION_HISTOGRAM_SQL = f"WITH {_FILES_SQL} SELECT lower(ext) AS extension, count(*) AS n_files FROM files WHERE NOT matched GROUP BY 1"


def folder_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive folder: files, bytes, and scans to convert."""
    return A.folder_file_counts(Tables(spark, tables_dir).archive_files)


FOLDER_FILE_COUNTS_SQL = f"""
WITH {_FILES_SQL}
SELECT folder, count(*) AS n_files, count(*) FILTER (WHERE matched) AS n_matched, sum(size) AS total_bytes FROM files GROUP BY folder
"""


def conversion_progress_by_folder(spark: SparkSession, tables_dir: str, target: str = PDF_TARGET) -> DataFrame:
    """Per archive folder, how many scans already have a usable PDF and how many are pending."""
    t = Tables(spark, tables_dir)
    return A.progress_by_folder(t.archive_files, t.pdf_outputs, target)


CONVERSION_PROGRESS_BY_FOLDER_SQL = f"""
WITH {_FILES_SQL}
SELECT folder, count(*) AS n_matched, count(*) FILTER (WHERE done) AS n_done, count(*) FILTER (WHERE NOT done) AS n_pending
FROM planned GROUP BY folder
"""


def service_definition_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service definition files at the archive root, flagging those published with a tile cache."""
    return A.service_definition_files(Tables(spark, tables_dir).archive_files)


SERVICE_DEFINITION_FILES_SQL = """
SELECT rel_path, contains(rel_path, 'BuildCache') AS build_cache FROM archive_files
WHERE NOT contains(rel_path, '/') AND suffix(rel_path, '.sd')
"""


def conversion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion outcomes counted per run, action and status."""
    return G.conversion_summary(Tables(spark, tables_dir).conversion_log)


CONVERSION_SUMMARY_SQL = """
SELECT run_id, action, status, count(*) AS n_files FROM (SELECT DISTINCT * FROM conversion_log) GROUP BY 1, 2, 3
"""


def error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed conversion once, with the quoted two-field message line."""
    return G.error_report(Tables(spark, tables_dir).conversion_log)


ERROR_REPORT_SQL = """
SELECT run_id, rel_path, output_path, converter, error, '"' || output_path || '" "' || coalesce(error, '') || '"' AS line
FROM (SELECT DISTINCT * FROM conversion_log) WHERE status = 'failed'
"""


def latest_conversion_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last recorded outcome of each file across runs, and whether it needs another try."""
    return G.latest_status(Tables(spark, tables_dir).conversion_log)


LATEST_CONVERSION_STATUS_SQL = """
SELECT rel_path, run_id, logged_at, action, status, converter, error, status = 'failed' AS needs_retry
FROM (SELECT *, row_number() OVER (PARTITION BY rel_path ORDER BY logged_at DESC, run_id DESC,
             action ASC NULLS FIRST, status ASC NULLS FIRST, converter ASC NULLS FIRST, error ASC NULLS FIRST) AS rn
      FROM conversion_log)
WHERE rn = 1
"""


def missing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files named in conversion logs that no longer exist in the archive."""
    t = Tables(spark, tables_dir)
    return G.missing_sources(t.conversion_log, t.archive_files)


MISSING_SOURCES_SQL = """
SELECT rel_path, count(*) AS n_log_rows, max(logged_at) AS last_logged_at FROM conversion_log l
WHERE NOT EXISTS (SELECT 1 FROM archive_files a WHERE a.rel_path = l.rel_path) GROUP BY rel_path
"""


def conversion_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversion run, action and status: files, archive bytes and pace, to size conversion clusters."""
    t = Tables(spark, tables_dir)
    return G.conversion_throughput(t.conversion_log, t.archive_files)


CONVERSION_THROUGHPUT_SQL = """
WITH handled AS (SELECT DISTINCT run_id, action, status, rel_path FROM conversion_log),
per_group AS (SELECT h.run_id, h.action, h.status, count(*) AS n_files, coalesce(sum(a.size), 0) AS n_bytes,
                     count(*) FILTER (WHERE a.size IS NULL) AS n_unlisted
              FROM handled h LEFT JOIN archive_files a USING (rel_path) GROUP BY 1, 2, 3),
spans AS (SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS finished_at FROM conversion_log GROUP BY run_id),
timed AS (SELECT p.*, s.started_at, s.finished_at,
                 (epoch_us(s.finished_at) - epoch_us(s.started_at)) / 1000000.0 AS seconds
          FROM per_group p JOIN spans s USING (run_id))
SELECT *, CASE WHEN seconds > 0 THEN n_files / seconds END AS files_per_second FROM timed
"""


def duplicate_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans that the archive stores more than once, judged by their bytes. The archive's bytes are read once."""
    digests = A.content_digests(Tables(spark, tables_dir).archive_files)
    return A.duplicate_scans(save(digests, fresh_dir(spark, "scan-digests")))


DUPLICATE_SCANS_SQL = f"""
WITH {_FILES_SQL},
held AS (SELECT rel_path, min(rel_path) OVER same AS first_path, count(*) OVER same AS n_files, octet_length(content) AS n_bytes
         FROM files WHERE matched AND octet_length(content) > 0 WINDOW same AS (PARTITION BY content))
SELECT * FROM held WHERE n_files > 1
"""


def near_duplicate_scans(spark: SparkSession, tables_dir: str, percent: int = 90) -> DataFrame:
    """Pairs of different scans that share one run of at least ``percent`` of the longer one's bytes.

    Such scans were usually saved again with other metadata. Files of equal content count as one.
    ``percent`` must be 82 or more. The archive's bytes are read once and each different content is saved.
    """
    if percent < 82:
        raise ValueError("scans can be compared from a common share of 82 percent on")
    contents = save(N.different_contents(Tables(spark, tables_dir).archive_files), fresh_dir(spark, "scan-contents"))
    keyed = save(N.keyed_contents(contents, percent), fresh_dir(spark, "scan-keys"))
    pairs = save(N.candidate_pairs(keyed, percent), fresh_dir(spark, "scan-pairs"))
    return N.near_duplicate_scans(contents, pairs, percent)


def conversion_batches(spark: SparkSession, tables_dir: str, machines: int = 8, lists_root: str | None = None) -> DataFrame:
    """The scans still to be converted, split into work lists of about equal bytes for several machines.

    Of scans with one PDF name only the one that the mirror keeps is listed, so no two machines write
    the same file. Each machine's list is a folder ``batch=<number>`` under ``lists_root``.
    """
    t = Tables(spark, tables_dir)
    planned = A.plan_files(t.archive_files.drop("content"), t.pdf_outputs)
    pending = planned.where("not done and role = 'winner'").select("rel_path", "output_path", "size")
    lists = equal_byte_batches(pending, machines)
    root = lists_root or fresh_dir(spark, "conversion-batches")
    lists.write.partitionBy("batch").parquet(root)
    return spark.read.schema(lists.schema).parquet(root)
