"""Jobs over tiny made-up tables, with every expected row written by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from scan_catalog import __main__ as cli
from scan_catalog.operators.ranking import number_rows_within
from scan_catalog.plans import archive, catalog, publishing
from scan_catalog.sources.tables import SCHEMAS
from scan_catalog.streaming import catalog_stream, conversion_stream

D1, D2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
ROOT = "\\\\files.example\\Scanned Surveys\\"


def put(spark, folder, name, rows, parts=1):
    """Write made-up rows, given as dicts, as one table of a tables folder."""
    schema = SCHEMAS[name]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).repartition(parts).write.parquet(f"{folder}/{name}.parquet")


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def survey(number, document, **more):
    return {"object_id": number, "survey_id": f"S{number}", "document_name": document, "survey_year": 1990} | more


def image(name, document=None, modified=D1):
    return {"image": ROOT + name, "file_name": name, "date_modified": modified, "document_name": document}


@pytest.fixture
def surveys(spark, tmp_dir):
    put(spark, tmp_dir, "survey_polygons", [survey(1, "CS 1"), survey(2, "cs 1 "), survey(3, "CS 2"), survey(4, None)])
    put(spark, tmp_dir, "image_catalog", [image("a.tif", "CS 1"), image("b.tif", "CS 1"), image("CS 2 x.tif"), image("z.tif", "CS 9")])
    return tmp_dir


def test_reports_on_links(spark, surveys):
    assert rows_of(publishing.surveys_without_images(spark, surveys), "object_id") == [(3,), (4,)]
    assert [r[0] for r in rows_of(publishing.orphan_document_names(spark, surveys), "document_key")] == ["cs 9"]
    filled = publishing.link_by_name(spark, surveys)
    assert rows_of(filled, "file_name", "document_name", "filled") == [
        ("CS 2 x.tif", "CS 2", True), ("a.tif", "CS 1", False), ("b.tif", "CS 1", False), ("z.tif", "CS 9", False)]
    counts = {r["object_id"]: r["n_images"] for r in publishing.survey_image_counts(spark, surveys).collect()}
    assert counts == {1: 2, 2: 2, 3: 0, 4: 0}


def test_reports_on_the_catalog(spark, tmp_dir):
    put(spark, tmp_dir, "image_catalog", [image("a.tif"), image("gone.tif")])
    listed = [{"full_name": ROOT + n, "file_name": n, "last_write_time": D2, "load_date": D2, "length": 1} for n in ("A.tif", "new.tif")]
    put(spark, tmp_dir, "file_listing", listed)
    assert rows_of(catalog.new_files(spark, tmp_dir), "full_name") == [(ROOT + "new.tif",)]
    assert rows_of(catalog.vanished_catalog_rows(spark, tmp_dir), "image") == [(ROOT + "gone.tif",)]
    changed = catalog.changed_files(spark, tmp_dir)
    assert changed.count() == 1


def test_dead_links_and_the_preview_of_a_refresh(spark, surveys):
    listed = [{"full_name": ROOT + n, "file_name": n, "last_write_time": D1, "load_date": D2, "length": 1} for n in ("A.TIF ", "CS 2 x.tif", "CS 2 y.tif")]
    old = [{"full_name": ROOT + "b.tif", "file_name": "b.tif", "last_write_time": D1, "load_date": D1, "length": 1}]
    put(spark, surveys, "file_listing", listed + old)
    url = "https://maps.example/surveys/"
    gone = [(n, 2, ROOT + "b.tif", url + "b.tif") for n in (1, 2)]
    assert rows_of(publishing.dead_links(spark, surveys), "object_id", "place", "image", "url") == gone
    changes = catalog.publish_changes(spark, surveys)
    assert rows_of(changes, "oid", "links_before", "links_after") == [(3, [], [url + "CS 2 x.tif", url + "CS 2 y.tif"])]


def test_duplicate_scans_are_judged_by_bytes(spark, tmp_dir):
    held = {"b/x.tif": b"II", "a.JPG": b"II", "a copy.tif": b"MM", "n.txt": b"II", "e1.tif": b"", "e2.tif": b"", "u.tif": None}
    put(spark, tmp_dir, "archive_files", [{"rel_path": k, "size": 2, "modified": D1, "content": v} for k, v in held.items()])
    found = archive.duplicate_scans(spark, tmp_dir)
    assert rows_of(found, "rel_path", "first_path", "n_files", "n_bytes") == [("a.JPG", "a.JPG", 2, 2), ("b/x.tif", "a.JPG", 2, 2)]


def log_row(path, run, status, at=D1, error=None):
    return {"run_id": run, "logged_at": at, "rel_path": path, "output_path": f"pdf/{path}.pdf", "action": "convert", "status": status, "error": error}


def test_reports_on_conversions(spark, tmp_dir):
    put(spark, tmp_dir, "conversion_log", [log_row("a", 1, "failed", D1, "bad"), log_row("a", 2, "ok", D2), log_row("b", 2, "failed", D2, "worse")])
    put(spark, tmp_dir, "pdf_outputs", [{"output_path": "pdf/x.pdf", "size": 0, "modified": D1}, {"output_path": "pdf/y.pdf", "size": 5, "modified": D1}])
    put(spark, tmp_dir, "archive_files", [{"rel_path": n, "size": 1, "modified": D1, "content": b"x"} for n in "ab"])
    latest = archive.latest_conversion_status(spark, tmp_dir)
    assert rows_of(latest, "rel_path", "status") == [("a", "ok"), ("b", "failed")]
    assert rows_of(archive.empty_outputs(spark, tmp_dir), "output_path") == [("pdf/x.pdf",)]
    assert rows_of(archive.conversion_summary(spark, tmp_dir), "run_id", "status", "n_files") == [(1, "failed", 1), (2, "failed", 1), (2, "ok", 1)]


def test_numbering_does_not_need_shuffle_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("g"), "id")
        numbered = number_rows_within(df, ["g"], [F.col("id").asc()], num_partitions=13)
        hot = [r[0] for r in numbered.where("g = 'hot'").orderBy("id").select("rn").collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert hot == list(range(1, len(hot) + 1))


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_of_one_file_or_many(spark, tmp_dir, parts):
    put(spark, tmp_dir, "image_catalog", [image("a.tif")])
    put(spark, tmp_dir, "file_listing", [{"full_name": f"{ROOT}{n}.tif", "file_name": f"{n}.tif", "load_date": D1} for n in "abcdef"], parts)
    put(spark, tmp_dir, "conversion_log", [log_row(n, 1, "ok") for n in "abcdef"], parts)
    assert catalog_stream.sync_stream(spark, tmp_dir).count() == 6
    assert catalog_stream.stream_new_files(spark, tmp_dir).count() == 5
    assert rows_of(conversion_stream.stream_conversion_summary(spark, tmp_dir), "n_files") == [(6,)]


@pytest.mark.parametrize("order", ["older first", "newer first", "together"])
def test_conflicts_do_not_depend_on_the_order_of_walks(spark, tmp_dir, order):
    schema = SCHEMAS["file_listing"]
    old = [(ROOT + "a.tif", "a.tif", D1, D1, 1), (ROOT + "a.tif", "a.tif", D2, D1, 2)]  # one walk, two rows of one path
    new = [(ROOT + "a.tif", "a.tif", D2, D2, 3)]
    inbox = os.path.join(tmp_dir, "inbox")
    for rows in {"older first": [old, new], "newer first": [new, old], "together": [old + new]}[order]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
    known = spark.createDataFrame([], SCHEMAS["image_catalog"])

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)

    assert catalog_stream.stream_new_files_job(spark, stream(), known, f"{tmp_dir}/feed").select("length").collect()[0][0] == 3
    with pytest.raises(Exception, match="different rows"):
        catalog_stream.sync_stream_job(spark, stream(), known, f"{tmp_dir}/sync")


def test_sync_and_convert_from_the_command_line(spark, tmp_dir, capsys):
    put(spark, tmp_dir, "image_catalog", [image("a.tif")])
    os.makedirs(f"{tmp_dir}/share/sub")
    for name in ("a.tif", "sub/b.pdf"):
        with open(f"{tmp_dir}/share/{name}", "wb") as file:
            file.write(b"%PDF-1.4 made up for the test")
    assert cli.main(["sync-tree", f"{tmp_dir}/share", tmp_dir, f"{tmp_dir}/store"]) == 0
    assert "2 catalog rows" in capsys.readouterr().out
    assert cli.main(["convert-tree", f"{tmp_dir}/share", f"{tmp_dir}/mirror"]) == 0
    assert os.path.getsize(f"{tmp_dir}/mirror/pdf/sub/b.pdf") > 0
