"""Suggested names, equal shares of bytes and checks of PDF files, on data made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import product

from scan_catalog.operators.batches import equal_byte_batches
from scan_catalog.operators.suggestions import suggest_document_names
from scan_catalog.sources.tables import SCHEMAS


def one_edit(a):
    letters = "abé 1"
    for i in range(len(a) + 1):
        yield a[:i] + a[i + 1 :]
        yield a[:i] + a[i + 1 : i + 2] + a[i : i + 1] + a[i + 2 :]
        for c in letters:
            yield a[:i] + c + a[i:]
            yield a[:i] + c + a[i + 1 :]


def test_suggestions_are_all_pairs_one_edit_apart(spark):
    pick = random.Random(3)
    names = ["".join(p) for n in range(5) for p in product("abé1", repeat=n)]
    images, surveys = pick.sample(names, 120), pick.sample(names, 120)
    catalog = [("S:\\x.tif", "x.tif", None, n.upper() + "  ") for n in images + images[:9]] + [("S:\\CS 12 p1.tif", "", None, None), (None, None, None, None)]
    polygons = spark.createDataFrame([(n,) for n in [*surveys, None, "cs 21", "CS 21"]], "document_name string")
    found = suggest_document_names(spark.createDataFrame(catalog, SCHEMAS["image_catalog"]), polygons).collect()
    stray, bare = set(images) - set(surveys), set(surveys) - set(images)
    expected = {(a, b, images.index(a) < 9 and 2 or 1, 1) for a in stray for b in bare & set(one_edit(a)) if a != b}
    assert {tuple(r) for r in found} == expected | {("cs 12", "cs 21", 1, 2)}
    assert len(found) == len(expected) + 1


def test_no_machine_gets_more_than_its_share_and_the_largest_file(spark):
    pick = random.Random(5)
    sizes = [0, 0, 7, 90_000] + [int(pick.paretovariate(0.8)) for _ in range(2000)]
    files = spark.createDataFrame(list(enumerate(sizes)), "rel_path long, size long").repartition(7)
    placed = equal_byte_batches(files, 8).collect()
    assert sorted((r.rel_path, r["size"]) for r in placed) == list(enumerate(sizes))
    loads = Counter()
    for r in placed:
        loads[r.batch] += r["size"]
    assert set(loads) <= set(range(1, 9)) and max(loads.values()) <= sum(sizes) / 8 + max(sizes)
    assert {r.batch for r in equal_byte_batches(files.where("size = 0"), 8).collect()} == {1}
