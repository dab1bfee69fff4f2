"""Scans that share long runs of bytes, against plain substring search. All contents are made up for the tests."""

from __future__ import annotations

import random

from scan_catalog.operators import similar_scans
from scan_catalog.plans import archive
from scan_catalog.sources.tables import SCHEMAS


def plain_run(a, b, least):
    for length in range(min(len(a), len(b)), least - 1, -1):
        if any(a[i : i + length] in b for i in range(len(a) - length + 1)):
            return length
    return 0


def test_window_hashes_are_equal_where_the_bytes_are():
    part = random.Random(1).randbytes(150_000)
    one, other = similar_scans.window_hashes(b"ab" + part, 100_000), similar_scans.window_hashes(part + b"xyz", 100_000)
    assert (one[2:] == other[: len(one) - 2]).all() and len(set(one.tolist())) == len(one)


def test_near_duplicates_are_all_pairs_with_a_long_common_run(spark, tmp_dir):
    pick, contents = random.Random(2), [b"", None, b"x", b"y", b"xx", bytes(300), bytes(320), bytes(2000), bytes(1900) + b"end"]
    for _ in range(40):
        image = bytes(pick.choices(range(pick.choice([1, 2, 256])), k=pick.randrange(8, 90)))
        contents += [pick.randbytes(pick.randrange(6)) + image + pick.randbytes(pick.randrange(6)) for _ in range(4)]
    large = pick.randbytes(200_000)
    contents += [b"II*" + large, b"MM" + large[:-9000] + b"tail", large[50_000:]]
    rows = [(f"f/{i:04}.tif", None if c is None else len(c), None, c) for i, c in enumerate(contents)]
    rows += [("f/a copy.tif", 320, None, bytes(320)), ("f/notes.txt", 310, None, bytes(310))]
    names = [f.name for f in SCHEMAS["archive_files"]]
    assert names == ["rel_path", "size", "modified", "content"]
    spark.createDataFrame(rows, SCHEMAS["archive_files"]).write.parquet(f"{tmp_dir}/archive_files.parquet")
    first = {}
    for path, _, _, content in sorted(rows[:-1]):
        if content:
            first.setdefault(content, path)
    small = [c for c in first if len(c) < 3000]
    wanted = set()
    for a in small:
        for b in small:
            longer = max(len(a), len(b))
            if first[a] < first[b] and 10 * min(len(a), len(b)) >= 9 * longer and (n := plain_run(a, b, -(-longer * 9 // 10))):
                wanted.add((first[a], first[b], n, longer))
    wanted.add((first[contents[-3]], first[contents[-2]], 191_000, 200_003))
    found = [tuple(r) for r in archive.near_duplicate_scans(spark, tmp_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted
    assert len(wanted) > 100
