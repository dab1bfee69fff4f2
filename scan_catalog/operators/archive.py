"""Conversion planning on listings alone: what each archive file becomes, before any bytes are read.

An archive file is a *scan* when its extension is one of ``SCAN_EXTENSIONS``
(any case); everything else is ignored and only counted. A scan's mirror path
is ``pdf/<folder>/<stem>.pdf``. Several scans can map to one mirror path
(``a.tif`` and ``a.jpg``); the mirror keeps the smallest PDF source, else the
smallest path, and the others are *shadowed*. A mirror file is *done* when it
exists with a non-zero size, so a stopped run resumes by redoing only files
without a usable output.

Every step is a projection, an equi-join or a window over one mirror path;
collision groups are bounded by the handful of extension spellings, so no
task ever holds a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scan_catalog.defaults import PDF_TARGET
from scan_catalog.functions import SCAN_EXTENSIONS, archive_folder, extension, is_scan, pdf_output_path


def classify_files(files: DataFrame, target: str = PDF_TARGET, extensions=SCAN_EXTENSIONS) -> DataFrame:
    """Add ``name, folder, extension, matched, is_pdf, output_path`` to an archive listing."""
    name = F.substring_index(F.col("rel_path"), "/", -1)
    ext = extension(name)
    return files.select(
        "*",
        name.alias("name"),
        archive_folder("rel_path").alias("folder"),
        ext.alias("extension"),
        is_scan(ext, extensions).alias("matched"),
        (F.lower(ext) == ".pdf").alias("is_pdf"),
        pdf_output_path("rel_path", target).alias("output_path"),
    )


def split_by_extension(files: DataFrame, extensions=SCAN_EXTENSIONS) -> tuple[DataFrame, DataFrame]:
    """(matched scans, ignored files) of a listing."""
    classified = classify_files(files, extensions=extensions)
    return classified.where(F.col("matched")), classified.where(~F.col("matched"))


def with_roles(scans: DataFrame) -> DataFrame:
    """Add ``n_sharing`` (scans on the same mirror path) and ``role`` (``winner`` or ``shadowed``)."""
    per_output = Window.partitionBy("output_path")
    best = F.min(F.struct((~F.col("is_pdf")).alias("not_pdf"), F.col("rel_path"))).over(per_output)
    return scans.withColumn("n_sharing", F.count(F.lit(1)).over(per_output)).withColumn(
        "role", F.when(best["rel_path"] == F.col("rel_path"), F.lit("winner")).otherwise(F.lit("shadowed"))
    )


def done_outputs(outputs: DataFrame) -> DataFrame:
    """Mirror paths that hold a usable (non-empty) PDF, one row each, with ``done = true``."""
    return outputs.where(F.col("size") > 0).select("output_path").distinct().withColumn("done", F.lit(True))


def plan_files(files: DataFrame, outputs: DataFrame, target: str = PDF_TARGET) -> DataFrame:
    """Every scan with its mirror path, role, done flag and route (``skip``, ``copy``, ``convert``)."""
    scans = with_roles(classify_files(files, target).where(F.col("matched")))
    planned = scans.join(done_outputs(outputs), "output_path", "left").withColumn("done", F.coalesce("done", F.lit(False)))
    route = F.when(F.col("done"), "skip").when(F.col("is_pdf"), "copy").otherwise("convert")
    return planned.withColumn("route", route)


def output_collisions(files: DataFrame, target: str = PDF_TARGET) -> DataFrame:
    """Scans that share a mirror path with another scan, and which one the mirror keeps."""
    scans = with_roles(classify_files(files, target).where(F.col("matched")))
    return scans.where(F.col("n_sharing") > 1).select("output_path", "rel_path", "role")


def route_conversion(files: DataFrame, outputs: DataFrame, target: str = PDF_TARGET) -> DataFrame:
    """For each scan: skip when done, else copy a PDF, else convert."""
    return plan_files(files, outputs, target).select("rel_path", "output_path", "route")


def pending_conversions(files: DataFrame, outputs: DataFrame, target: str = PDF_TARGET) -> DataFrame:
    """Scans whose mirror path is absent or empty, so an interrupted run can resume."""
    return plan_files(files, outputs, target).where(~F.col("done")).select("rel_path", "output_path", "size")


def empty_outputs(files: DataFrame, outputs: DataFrame, target: str = PDF_TARGET) -> DataFrame:
    """Zero-byte mirror files, with the winning scan that will replace them (or NULL)."""
    winners = with_roles(classify_files(files, target).where(F.col("matched"))).where(F.col("role") == "winner")
    empty = outputs.where(F.col("size") == 0).select("output_path")
    return empty.join(winners.select("output_path", "rel_path"), "output_path", "left")


def orphan_outputs(files: DataFrame, outputs: DataFrame, target: str = PDF_TARGET) -> DataFrame:
    """Mirror files that no current scan produces."""
    produced = classify_files(files, target).where(F.col("matched")).select("output_path")
    return outputs.join(produced, "output_path", "left_anti").select("output_path", "size")


def extension_histogram(files: DataFrame) -> DataFrame:
    """Ignored (non-scan) files counted by lower-cased extension; ``''`` for none."""
    ignored = classify_files(files).where(~F.col("matched"))
    return ignored.groupBy(F.lower("extension").alias("extension")).agg(F.count(F.lit(1)).alias("n_files"))


def count_files(files: DataFrame, extensions=SCAN_EXTENSIONS) -> DataFrame:
    """The whole listing as one row: ``n_files, n_matched, n_ignored, total_bytes``.

    A global aggregate: each task counts its part and only those partial
    counts are combined.
    """
    classified = classify_files(files, extensions=extensions)
    return classified.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("matched")).alias("n_matched"),
        F.count_if(~F.col("matched")).alias("n_ignored"),
        F.sum("size").alias("total_bytes"),
    )


def folder_file_counts(files: DataFrame) -> DataFrame:
    """Per folder (not counting subfolders): files, scans and bytes."""
    classified = classify_files(files)
    return classified.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("matched")).alias("n_matched"),
        F.sum("size").alias("total_bytes"),
    )


def progress_by_folder(files: DataFrame, outputs: DataFrame, target: str = PDF_TARGET) -> DataFrame:
    """Per folder with scans: how many are done and how many are pending."""
    planned = plan_files(files, outputs, target)
    return (
        planned.groupBy("folder")
        .agg(F.count(F.lit(1)).alias("n_matched"), F.count_if(F.col("done")).alias("n_done"))
        .withColumn("n_pending", F.col("n_matched") - F.col("n_done"))
    )


def service_definition_files(files: DataFrame, suffix: str = ".sd", marker: str = "BuildCache") -> DataFrame:
    """Files at the archive root ending with ``suffix`` (case counts); flags names containing ``marker``."""
    at_root = files.where(~F.col("rel_path").contains("/") & F.col("rel_path").endswith(suffix))
    return at_root.select("rel_path", F.col("rel_path").contains(marker).alias("build_cache"))


def content_digests(files: DataFrame) -> DataFrame:
    """Scans with content as ``rel_path, n_bytes, digest`` (SHA-256), so that bytes need not be compared."""
    scans = classify_files(files).where(F.col("matched") & (F.length("content") > 0))
    return scans.select("rel_path", F.length("content").cast("long").alias("n_bytes"), F.sha2("content", 256).alias("digest"))


def duplicate_scans(digests: DataFrame) -> DataFrame:
    """Files whose content another file holds too: ``rel_path, first_path, n_files, n_bytes``.

    ``digests`` comes from ``content_digests``; save it first, as it is read
    twice. Counts are combined map-side and joined back to the files, so a
    content that a large share of the files holds is never one task's group.
    """
    shared = (
        digests.groupBy("digest", "n_bytes")
        .agg(F.min("rel_path").alias("first_path"), F.count(F.lit(1)).alias("n_files"))
        .where(F.col("n_files") > 1)
    )
    return digests.join(shared, ["digest", "n_bytes"]).select("rel_path", "first_path", "n_files", "n_bytes")
