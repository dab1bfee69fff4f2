"""Run one job over a tables folder and write its result: ``python -m scan_catalog``.

    python -m scan_catalog list
    python -m scan_catalog run hyperlinked_surveys /data/tables /data/out/surveys
    python -m scan_catalog sync-tree /mnt/scans /data/tables /data/catalog_store
    python -m scan_catalog convert-tree /mnt/scans /data/mirror
    python -m scan_catalog migrate /mnt/scans /data/mirror /data/tables /data/migration
    spark-submit --py-files scan_catalog.zip scan_catalog/__main__.py run sync_report /data/tables /data/out/report

The session comes from ``SparkSession.builder.getOrCreate()``, so the
cluster, memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` or
the environment sets. The result is written as Parquet to the output folder.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scan_catalog.plans import archive, catalog, conversion, migration, publishing
from scan_catalog.sources.tables import Tables
from scan_catalog.streaming import catalog_stream, conversion_stream

# Jobs that take (spark, tables_dir), by name.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "hyperlinked_surveys": publishing.hyperlinked_surveys,
    "hyperlinked_surveys_pdf": publishing.hyperlinked_surveys_pdf,
    "document_links_wide": publishing.document_links_wide,
    "rank_images": publishing.rank_images,
    "survey_image_urls": publishing.survey_image_urls,
    "survey_popups": publishing.survey_popups,
    "join_documents": publishing.join_documents,
    "document_link_lists": publishing.document_link_lists,
    "linked_surveys": publishing.linked_surveys,
    "audit_links": publishing.audit_links,
    "truncated_documents": publishing.truncated_documents,
    "link_coverage_by_year": publishing.link_coverage_by_year,
    "survey_image_counts": publishing.survey_image_counts,
    "surveys_without_images": publishing.surveys_without_images,
    "orphan_document_names": publishing.orphan_document_names,
    "name_mismatches": publishing.name_mismatches,
    "document_copy_counts": publishing.document_copy_counts,
    "image_urls": publishing.image_urls,
    "foreign_root_images": publishing.foreign_root_images,
    "link_by_name": publishing.link_by_name,
    "survey_shapes_web_mercator": publishing.survey_shapes_web_mercator,
    "shared_documents": publishing.shared_documents,
    "dead_links": publishing.dead_links,
    "sync_catalog": catalog.sync_catalog,
    "sync_report": catalog.sync_report,
    "refresh_and_publish": catalog.refresh_and_publish,
    "changed_files": catalog.changed_files,
    "new_files": catalog.new_files,
    "vanished_catalog_rows": catalog.vanished_catalog_rows,
    "duplicate_inventory_keys": catalog.duplicate_inventory_keys,
    "catalog_key_collisions": catalog.catalog_key_collisions,
    "stale_file_names": catalog.stale_file_names,
    "unlinked_images_by_folder": catalog.unlinked_images_by_folder,
    "catalog_extension_histogram": catalog.catalog_extension_histogram,
    "parse_catalog_paths": catalog.parse_catalog_paths,
    "repoint_catalog_pdf": catalog.repoint_catalog_pdf,
    "walk_summary": catalog.walk_summary,
    "publish_changes": catalog.publish_changes,
    "output_collisions": archive.output_collisions,
    "route_conversion": archive.route_conversion,
    "pending_conversions": archive.pending_conversions,
    "empty_outputs": archive.empty_outputs,
    "orphan_outputs": archive.orphan_outputs,
    "extension_histogram": archive.extension_histogram,
    "folder_file_counts": archive.folder_file_counts,
    "conversion_progress_by_folder": archive.conversion_progress_by_folder,
    "service_definition_files": archive.service_definition_files,
    "conversion_summary": archive.conversion_summary,
    "error_report": archive.error_report,
    "latest_conversion_status": archive.latest_conversion_status,
    "missing_sources": archive.missing_sources,
    "conversion_throughput": archive.conversion_throughput,
    "duplicate_scans": archive.duplicate_scans,
    "near_duplicate_scans": archive.near_duplicate_scans,
    "copy_pdfs": conversion.copy_pdfs,
    "convert_to_pdf": conversion.convert_to_pdf,
    "convert_archive": conversion.convert_archive,
    "convert_with_fallback": conversion.convert_with_fallback,
    "stamp_metadata": conversion.stamp_metadata,
    "sync_stream": catalog_stream.sync_stream,
    "stream_new_files": catalog_stream.stream_new_files,
    "stream_conversion_summary": conversion_stream.stream_conversion_summary,
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m scan_catalog", description="Run a scan catalog job.")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="print the job names")
    run = commands.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder with one Parquet file per table")
    run.add_argument("output", help="folder to write the result to")
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    sync = commands.add_parser("sync-tree", help="walk a share and merge it into a catalog table as a new version")
    sync.add_argument("tree_root", help="mounted root of the share")
    sync.add_argument("tables_dir", help="folder whose image_catalog is the catalog so far")
    sync.add_argument("store_root", help="folder that keeps the catalog versions")
    convert = commands.add_parser("convert-tree", help="build or continue the PDF mirror of an archive folder")
    convert.add_argument("source_root")
    convert.add_argument("mirror_root")
    migrate = commands.add_parser("migrate", help="convert a folder of scans, retry failures, and publish links to the PDFs")
    migrate.add_argument("source_root")
    migrate.add_argument("mirror_root")
    migrate.add_argument("tables_dir", help="folder with the image_catalog and survey_polygons tables")
    migrate.add_argument("store_root", help="folder that keeps the conversion log, reports and published surveys")
    walk = commands.add_parser("record-walk", help="walk a share into the inbox that the streaming sync reads")
    walk.add_argument("tree_root")
    walk.add_argument("inbox")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"scan-catalog-{getattr(args, 'job', args.command)}").getOrCreate()
    if args.command == "sync-tree":
        catalog_now = Tables(spark, args.tables_dir).image_catalog
        print(catalog.sync_catalog_from_tree(spark, args.tree_root, catalog_now, args.store_root).count(), "catalog rows")
        return 0
    if args.command == "convert-tree":
        conversion.convert_tree(spark, args.source_root, args.mirror_root).groupBy("action", "status").count().show()
        return 0
    if args.command == "migrate":
        t = Tables(spark, args.tables_dir)
        links = migration.migrate_archive(spark, args.source_root, args.mirror_root, t.image_catalog, t.survey_polygons, args.store_root)
        links.groupBy("pdf_ready").count().show()
        return 0
    if args.command == "record-walk":
        print(catalog_stream.record_walk(spark, args.tree_root, args.inbox))
        return 0
    JOBS[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
