"""Streaming jobs give the batch result whatever the batch split, order or replays, and resume."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from scan_catalog.operators import catalog as C
from scan_catalog.sources.tables import SCHEMAS, read_table
from scan_catalog.streaming import catalog_stream as CS
from scan_catalog.streaming._runner import file_stream
from tests.conftest import as_bag


def _split(src: str, dest: str, parts: int, replay: int = 1, reverse: bool = True) -> list[str]:
    """Write the table at ``src`` as ``parts`` files in reverse order, plus ``replay`` repeated files."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    chunks = [table.slice(i, step) for i in range(0, table.num_rows, step)]
    if reverse:
        chunks = chunks[::-1]
    chunks += chunks[:replay]
    names = []
    for i, chunk in enumerate(chunks):
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, name)
        names.append(name)
    return names


def test_stream_new_files_matches_batch_new_files(spark, small_dir, tmp_dir):
    listing_dir = os.path.join(tmp_dir, "listing")
    _split(os.path.join(small_dir, "file_listing.parquet"), listing_dir, parts=3, replay=1)
    catalog = read_table(spark, small_dir, "image_catalog")
    stream = file_stream(spark, listing_dir, SCHEMAS["file_listing"], max_files_per_trigger=1)
    feed = CS.stream_new_files_job(spark, stream, catalog, os.path.join(tmp_dir, "store")).collect()
    walk = C.latest_walk(read_table(spark, small_dir, "file_listing"))
    expected = C.new_files(catalog, walk).collect()
    assert as_bag((r["full_name"], r["file_name"], r["last_write_time"], r["length"]) for r in feed) == as_bag(
        (r["full_name"], r["file_name"], r["last_write_time"], r["length"]) for r in expected
    )


def test_conflicting_rows_in_one_walk_fail(spark, tmp_dir):
    rows = [("S\\a.tif", "a.tif", None, "2026-12-01 00:00:00", 1), ("s\\A.tif", "A.tif", None, "2026-12-01 00:00:00", 1)]
    df = spark.createDataFrame(rows, "full_name string, file_name string, last_write_time timestamp_ntz, load_date string, length bigint")
    src = os.path.join(tmp_dir, "listing")
    df.selectExpr("full_name", "file_name", "last_write_time", "CAST(load_date AS TIMESTAMP_NTZ) AS load_date", "length").write.parquet(src)
    catalog = spark.createDataFrame([], SCHEMAS["image_catalog"])
    stream = file_stream(spark, src, SCHEMAS["file_listing"])
    try:
        CS.sync_stream_job(spark, stream, catalog, os.path.join(tmp_dir, "store"))
    except Exception as exc:
        assert "different rows" in str(exc)
    else:
        raise AssertionError("conflicting walk rows were accepted")


def test_recorded_walks_stream_into_the_catalog(spark, tmp_dir):
    import datetime as dt

    share = os.path.join(tmp_dir, "share")
    inbox = os.path.join(tmp_dir, "inbox")
    os.makedirs(inbox)
    root = "\\\\srv\\Scans\\"

    def put(rel, stamp):
        path = os.path.join(share, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(b"scan")
        os.utime(path, (stamp, stamp))

    put("T1/a.tif", 1_600_000_000)
    put("T1/b.tif", 1_600_000_000)
    first = CS.record_walk(spark, share, inbox, root, dt.datetime(2026, 1, 1))
    put("T1/a.tif", 1_700_000_000)  # rescanned
    put("T2/c.jpg", 1_700_000_000)  # new
    os.remove(os.path.join(share, "T1/b.tif"))
    latest = CS.record_walk(spark, share, inbox, root, dt.datetime(2026, 2, 1))
    assert first < latest
    assert not [n for n in os.listdir(inbox) if n.startswith(".walk-")]

    catalog = spark.createDataFrame(
        [(root + "t1\\A.tif", "A.tif", dt.datetime(2020, 1, 1), "CS 1"), (root + "old.tif", "old.tif", None, None)],
        "image string, file_name string, date_modified timestamp_ntz, document_name string",
    )
    store = os.path.join(tmp_dir, "store")
    stream = file_stream(spark, inbox, SCHEMAS["file_listing"], "*.parquet", max_files_per_trigger=1)
    streamed = CS.sync_stream_job(spark, stream, catalog, store)
    # Brute force: per path key, the rows of the greatest load date that lists the key.
    rows = spark.read.schema(SCHEMAS["file_listing"]).parquet(inbox).collect()
    newest = {}
    for r in rows:
        k = r["full_name"].rstrip(" ").lower()
        newest[k] = max(newest.get(k, r["load_date"]), r["load_date"])
    staged = [tuple(r) for r in rows if r["load_date"] == newest[r["full_name"].rstrip(" ").lower()]]
    expected = C.merge_catalog(catalog, spark.createDataFrame(staged, SCHEMAS["file_listing"]))
    assert as_bag(streamed.collect()) == as_bag(expected.collect())
    got = {r["image"]: r["date_modified"] for r in streamed.collect()}
    assert got[root + "t1\\A.tif"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert {root + "T2\\c.jpg", root + "T1\\b.tif", root + "old.tif"} <= set(got)

    resumed = CS.sync_stream_job(spark, file_stream(spark, inbox, SCHEMAS["file_listing"], "*.parquet"), catalog, store)
    assert as_bag(resumed.collect()) == as_bag(streamed.collect())
