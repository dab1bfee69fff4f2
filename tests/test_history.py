"""Catalog versions that share buckets, changes by walk, and files that moved; all paths and names are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from scan_catalog.operators import catalog as C
from scan_catalog.operators.moves import moved_files, repath_catalog
from scan_catalog.plans import history
from scan_catalog.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, duck

DAY = dt.datetime(2024, 5, 1)


def walk(spark, *files, day=0):
    """A walk of (path, hour or NULL, length) rows."""
    stamp = DAY + dt.timedelta(days=day)
    rows = [(p, p.rsplit("\\", 1)[-1], None if h is None else DAY + dt.timedelta(hours=h), stamp, n) for p, h, n in files]
    return spark.createDataFrame(rows, SCHEMAS["file_listing"])


@pytest.fixture
def catalog(spark):
    rows = [(f"S:\\{i}.tif", f"{i}.tif", DAY, f"CS {i}") for i in range(60)]
    rows += [rows[1], ("s:\\1.TIF ", "1.tif", None, "CS 1"), (None, "lost.tif", DAY, None)]
    return spark.createDataFrame(rows, SCHEMAS["image_catalog"])


def folders(table, version):
    return table.entry(version)["buckets"]


def test_a_walk_rewrites_only_the_buckets_it_changes(spark, tmp_dir, catalog):
    table = history.bucketed_catalog(spark, tmp_dir, n_buckets=16)
    table.write(catalog, "start")
    same = [(f"s:\\{i}.tif", 0, 1) for i in range(60) if i != 1]
    history.apply_walk(table, walk(spark, *same, ("S:\\1.tif", 5, 1)), "first")
    history.apply_walk(table, walk(spark, *same, ("S:\\1.tif", 5, 1), day=1), "second")
    start, first, second = (folders(table, v) for v in ("start", "first", "second"))
    assert sum(first[b] != start[b] for b in start) == 1
    assert first == second
    assert_same_rows(table.read("start").collect(), catalog.collect())
    changed = [(c, i, b, a) for _, c, i, _, _, b, a in history.recorded_changes(table).collect()]
    assert changed == [("update", "S:\\1.tif", DAY, DAY + dt.timedelta(hours=5))] * 2


def test_an_interrupted_write_is_not_seen_and_a_known_walk_changes_nothing(spark, tmp_dir, catalog):
    table = history.bucketed_catalog(spark, tmp_dir, n_buckets=4)
    table.write(catalog, "start")
    twice = walk(spark, ("S:\\new.tif", 1, 1), ("s:\\NEW.tif", 2, 1))
    with pytest.raises(SparkRuntimeException, match="duplicate"):
        history.apply_walk(table, twice, "broken")
    assert table.versions() == ["start"]
    new = walk(spark, ("S:\\new.tif", 1, 1), ("S:\\new.tif", 1, 1))
    for _ in range(2):
        history.apply_walk(table, new, "new")
    assert table.versions() == ["start", "new"]
    assert table.read().count() == catalog.count() + 1


def test_rows_of_other_buckets_are_refused(spark, tmp_dir, catalog):
    table = history.bucketed_catalog(spark, tmp_dir, n_buckets=8)
    table.write(catalog, "start")
    with pytest.raises(ValueError, match="leave as they are"):
        table.write(catalog, "partly", buckets=[0])
    assert table.versions() == ["start"]


def test_history_equals_its_statement_and_replays_to_every_version(spark, small_dir, tmp_dir):
    changes = history.catalog_history(spark, small_dir, tmp_dir, n_buckets=8)
    assert_same_rows(changes.collect(), duck(small_dir).execute(history.CATALOG_HISTORY_SQL).fetchall())
    table = history.bucketed_catalog(spark, tmp_dir)
    assert table.n_buckets == 8
    before = table.read("start").count()
    for version in table.versions()[1:]:
        inserted = changes.where((F.col("load_date") == F.lit(version).cast("timestamp_ntz")) & (F.col("change") == "insert")).count()
        assert table.read(version).count() == before + inserted
        before += inserted
    again = history.catalog_history(spark, small_dir, tmp_dir)
    assert len(table.versions()) == len(set(table.versions())) and again.count() == changes.count()


OLD = [("S:\\a\\1.tif", 1, 10), ("S:\\a\\2.tif", 2, 10), ("S:\\a\\3.tif", 3, 10), ("S:\\a\\4.tif", 3, 10), ("S:\\a\\5.tif", None, 7), ("S:\\keep.tif", 9, 9)]
NEW = [("S:\\b\\1.TIF", 1, 10), ("S:\\b\\two.tif", 2, 10), ("S:\\b\\3.tif", 3, 10), ("S:\\b\\x.tif", 3, 10), ("S:\\b\\5.tif", None, 7), ("s:\\KEEP.tif", 9, 9)]


def test_moved_files_pair_up_by_name_then_by_time_and_length(spark):
    found = {(r.old_name[-5:], r.new_name, r.same_name) for r in moved_files(walk(spark, *OLD), walk(spark, *NEW)).collect()}
    assert found == {
        ("1.tif", "S:\\b\\1.TIF", True),
        ("2.tif", "S:\\b\\two.tif", False),
        ("3.tif", "S:\\b\\3.tif", True),
        ("4.tif", "S:\\b\\x.tif", False),  # the only ones left once 3.tif is known
    }


def test_copies_that_cannot_be_told_apart_stay_unpaired(spark):
    old = walk(spark, ("S:\\a\\1.tif", 1, 10), ("S:\\b\\1.tif", 1, 10))
    assert moved_files(old, walk(spark, ("S:\\c\\1.tif", 1, 10))).count() == 0
    assert moved_files(old, old.limit(0)).count() == 0


def test_moved_images_keep_their_documents(spark, tmp_dir):
    rows = [("s:\\A\\1.tif", "1.tif", DAY, "CS 1"), ("S:\\a\\5.tif", "5.tif", DAY, "CS 5"), (None, "x", DAY, None)]
    catalog = spark.createDataFrame(rows, SCHEMAS["image_catalog"])
    synced = history.sync_moved_files(spark, catalog, walk(spark, *OLD), walk(spark, *NEW, day=1), tmp_dir)
    by_image = {r.image: (r.document_name, r.moved_from, r.date_modified) for r in synced.collect()}
    assert by_image["S:\\b\\1.TIF"] == ("CS 1", "s:\\A\\1.tif", DAY + dt.timedelta(hours=1))
    assert by_image["S:\\a\\5.tif"] == ("CS 5", None, DAY)
    assert by_image["S:\\b\\5.tif"] == (None, None, None)
    assert len(by_image) == 8 and os.path.isdir(f"{tmp_dir}/moves")


def test_a_catalog_without_moves_stays_as_it_is(spark, catalog):
    same = walk(spark, ("S:\\1.tif", 0, 1))
    assert_same_rows(repath_catalog(catalog, moved_files(same, same)).drop("moved_from").collect(), catalog.collect())


def test_a_checked_sync_joins_the_catalog_twice_and_groups_no_walk(spark):
    catalog = spark.createDataFrame([("S:\\a\\1.tif", "1.tif", None, "CS 1"), (None, "lost.tif", None, None)], SCHEMAS["image_catalog"])
    old, new = walk(spark, *OLD), walk(spark, *NEW, day=1)
    repathed = repath_catalog(catalog, moved_files(old, new).localCheckpoint())
    merged = C.merge_catalog(repathed, new, carried=("moved_from",), checked=True)
    assert_same_rows(merged.collect(), C.merge_catalog(repathed, new, carried=("moved_from",)).collect())
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2 and "Aggregate" not in plan
