"""Catalog merge rules, its laws, and the versioned store it writes to."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scan_catalog.operators import catalog as C

CATALOG = "image string, file_name string, date_modified timestamp_ntz, document_name string"
LISTING = "full_name string, file_name string, last_write_time timestamp_ntz, load_date timestamp_ntz, length bigint"
T0 = dt.datetime(2020, 1, 1, 12, 0, 0)
DAY = dt.timedelta(days=1)
LOAD = dt.datetime(2026, 12, 1)


def _catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG)


def _staging(spark, rows, load=LOAD):
    return spark.createDataFrame([(p, p.rsplit("\\", 1)[-1] if p else None, t, load, 1) for p, t in rows], LISTING)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_rules(spark):
    catalog = _catalog(
        spark,
        [
            ("S\\equal.tif", "equal.tif", T0, "CS 1"),
            ("S\\newer.tif", "newer.tif", T0, "CS 1"),
            ("S\\older.tif", "older.tif", T0, None),
            ("S\\nulltime.tif", "nulltime.tif", None, "CS 2"),
            ("S\\nullstage.tif", "nullstage.tif", T0, "CS 2"),
            ("S\\Case.TIF", "Case.TIF", T0, "CS 3"),
            ("S\\gone.tif", "gone.tif", T0, "CS 4"),
            (None, "lost.tif", T0, None),
        ],
    )
    staging = _staging(
        spark,
        [
            ("S\\equal.tif", T0),
            ("S\\newer.tif", T0 + DAY),
            ("S\\older.tif", T0 - DAY),
            ("S\\nulltime.tif", T0),
            ("S\\nullstage.tif", None),
            ("s\\case.tif  ", T0 + DAY),
            ("S\\new.tif", T0),
        ],
    )
    merged = {r["image"]: r for r in C.merge_catalog(catalog, staging).collect()}
    assert merged["S\\equal.tif"]["date_modified"] == T0
    assert merged["S\\newer.tif"]["date_modified"] == T0 + DAY
    assert merged["S\\older.tif"]["date_modified"] == T0 - DAY
    assert merged["S\\nulltime.tif"]["date_modified"] is None
    assert merged["S\\nullstage.tif"]["date_modified"] == T0
    assert merged["S\\Case.TIF"]["date_modified"] == T0 + DAY and "s\\case.tif  " not in merged
    assert merged["S\\gone.tif"]["document_name"] == "CS 4"
    assert merged["S\\new.tif"]["document_name"] is None and merged["S\\new.tif"]["file_name"] == "new.tif"
    assert merged[None]["file_name"] == "lost.tif"
    assert len(merged) == 9


def test_duplicate_staging_keys_fail(spark):
    catalog = _catalog(spark, [("S\\a.tif", "a.tif", T0, None)])
    staging = _staging(spark, [("S\\b.tif", T0), ("s\\B.tif ", T0 + DAY)])
    with pytest.raises(C.DuplicateStagingKeys):
        C.check_unique_staging(staging)
    with pytest.raises(Exception, match="duplicate staging path key"):
        C.merge_catalog(catalog, staging).collect()


paths = st.sampled_from(["S\\a.tif", "s\\A.TIF", "S\\b.tif", "S\\b.tif ", "S\\c.jpg", "D:\\x.tif", None])
times = st.one_of(st.none(), st.integers(0, 3).map(lambda d: T0 + d * DAY))


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.tuples(paths, times, st.sampled_from(["CS 1", None])), max_size=8),
    st.lists(st.tuples(paths.filter(lambda p: p is not None), times), max_size=6, unique_by=lambda r: r[0].rstrip(" ").lower()),
)
def test_merge_laws(spark, catalog_rows, staging_rows):
    catalog = _catalog(spark, [(p, None, t, d) for p, t, d in catalog_rows])
    staging = _staging(spark, staging_rows)
    once = C.merge_catalog(catalog, staging)
    rows_once = _bag(once)
    assert len(rows_once) >= len(catalog_rows)
    kept_images = sorted(repr(r["image"]) for r in once.collect())
    for p, _, _ in catalog_rows:
        assert repr(p) in kept_images
    twice = C.merge_catalog(spark.createDataFrame(rows_once, CATALOG), staging)
    assert _bag(twice) == rows_once
    reversed_inputs = C.merge_catalog(_catalog(spark, [(p, None, t, d) for p, t, d in reversed(catalog_rows)]), staging)
    assert _bag(reversed_inputs) == rows_once


def test_link_by_name_fills_only_missing_names(spark):
    catalog = _catalog(
        spark,
        [
            ("S\\CS 12 p2.tif", None, None, None),
            ("S\\CS 12 p3.tif", None, None, "CS 99"),
            ("S\\cs 12.tif", None, None, None),
            ("S\\CS 77.tif", None, None, None),
            (None, None, None, None),
        ],
    )
    surveys = spark.createDataFrame([("cs 12 ",), ("CS 99",)], "document_name string")
    got = [(r["image"], r["document_name"], r["filled"]) for r in C.link_by_name(catalog, surveys).collect()]
    assert sorted(got, key=repr) == sorted(
        [
            ("S\\CS 12 p2.tif", "CS 12", True),
            ("S\\CS 12 p3.tif", "CS 99", False),
            ("S\\cs 12.tif", None, False),
            ("S\\CS 77.tif", None, False),
            (None, None, False),
        ],
        key=repr,
    )


def test_walk_summary_matches_brute_force_over_four_walks(spark):
    walks = [LOAD + i * DAY for i in range(4)]
    base = [f"\\\\s\\d\\f{i}.tif" for i in range(12)]
    listed = {
        walks[0]: base[:8],
        walks[1]: base[2:10] + [base[3].upper(), base[4] + "  "],
        walks[2]: [],
        walks[3]: base[5:12] + [None],
    }
    rows = []
    for when, paths in listed.items():
        for n, p in enumerate(paths):
            rows.append((p, None, None, when, n))
    rows += [(base[6], None, None, walks[3], 7)] * 2  # exact repeats
    rows.append((None, None, None, walks[2], 5))  # a walk that lists only a nameless row
    df = spark.createDataFrame(rows, LISTING)

    def keys(when):
        return {p.rstrip(" ").lower() for p, _, _, w, _ in rows if w == when and p is not None}

    expected = []
    for i, when in enumerate(walks):
        mine = [r for r in rows if r[3] == when]
        prev = walks[i - 1] if i else None
        added = len(keys(when) - keys(prev)) if prev else None
        lost = len(keys(prev) - keys(when)) if prev else None
        expected.append((when, len(mine), len(keys(when)), sum(r[4] for r in mine), prev, added, lost))
    assert sorted(tuple(r) for r in C.walk_summary(df).collect()) == sorted(expected)


def test_sync_report_counts_rows_without_paths_and_repeats(spark):
    catalog = _catalog(
        spark,
        [
            ("\\\\s\\a.tif", "a.tif", T0, "CS 1"),  # time changes
            ("\\\\S\\A.TIF ", "A.TIF", T0, "CS 1"),  # same key, repeat spelling: also changes
            ("\\\\s\\b.tif", "b.tif", T0, None),  # unchanged
            ("\\\\s\\c.tif", "c.tif", None, None),  # NULL time blocks the update
            ("\\\\s\\gone.tif", "gone.tif", T0, None),  # missing from the walk
            (None, "x.tif", T0, None),  # no path: kept, never matched
            (None, None, None, None),
        ],
    )
    staging = _staging(
        spark,
        [("\\\\s\\a.tif", T0 + DAY), ("\\\\s\\b.tif", T0), ("\\\\s\\c.tif", T0), ("\\\\s\\new.tif", T0), (None, T0)],
    )
    row = C.sync_report(catalog, staging).collect()[0].asDict()
    assert row == {"n_staged": 5, "n_inserted": 2, "n_updated": 2, "n_unchanged": 2, "n_missing": 1, "n_after": 9}
    assert C.merge_catalog(catalog, staging).count() == row["n_after"]


def test_sync_from_a_walked_tree_updates_inserts_and_keeps(spark, tmp_dir):
    from scan_catalog.plans.catalog import sync_catalog_from_tree

    share = os.path.join(tmp_dir, "share")
    for rel in ("T1/CS 1.tif", "T1/new.jpg", "_x/CS 2.TIF"):
        path = os.path.join(share, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(b"scan")
    os.utime(os.path.join(share, "T1/CS 1.tif"), (1_600_000_000, 1_600_000_000))
    root = "\\\\srv\\Scans\\"
    catalog = _catalog(
        spark,
        [
            (root + "t1\\cs 1.TIF ", "cs 1.TIF", T0, "CS 1"),  # same file, other spelling: time refreshed
            (root + "gone.tif", "gone.tif", T0, "CS 9"),  # vanished: kept
        ],
    )
    store = os.path.join(tmp_dir, "store")
    result = sync_catalog_from_tree(spark, share, catalog, store, share_root=root, load_date=LOAD)
    rows = {r["image"]: (r["file_name"], r["date_modified"], r["document_name"]) for r in result.collect()}
    assert rows == {
        root + "t1\\cs 1.TIF ": ("cs 1.TIF", dt.datetime(2020, 9, 13, 12, 26, 40), "CS 1"),
        root + "gone.tif": ("gone.tif", T0, "CS 9"),
        root + "T1\\new.jpg": ("new.jpg", rows[root + "T1\\new.jpg"][1], None),
        root + "_x\\CS 2.TIF": ("CS 2.TIF", rows[root + "_x\\CS 2.TIF"][1], None),
    }
    staged = spark.read.parquet(os.path.join(store, "staging")).collect()
    assert len(staged) == 3 and {r["load_date"] for r in staged} == {LOAD}
