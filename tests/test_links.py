"""Ranking, pivoting and joining links, on small hand-made catalogs."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scan_catalog.operators import links as L
from scan_catalog.operators.ranking import number_rows_within

CATALOG = "image string, file_name string, date_modified timestamp_ntz, document_name string"
SURVEYS = (
    "object_id bigint, survey_id string, shape array<array<struct<x:double,y:double>>>, client string, "
    "survey_date timestamp_ntz, survey_year int, firm string, surveyor_key string, book_page string, document_name string"
)
ROOT = "\\\\share\\Scans\\"
BASE = "https://web/s/"


def _catalog(spark, rows):
    return spark.createDataFrame([(img, None, None, doc) for img, doc in rows], CATALOG)


def _surveys(spark, rows):
    return spark.createDataFrame([(oid, f"S{oid}", None, None, None, None, None, None, None, doc) for oid, doc in rows], SURVEYS)


def _links(row, n=10):
    return [row[f"hyperlink{i}"] for i in range(1, n + 1)]


def test_textual_order_nulls_first_and_repeats_keep_places(spark):
    catalog = _catalog(
        spark,
        [("a10.tif", "CS 1"), ("B.tif", "cs 1 "), ("a2.tif", "CS 1"), (None, "CS 2"), ("a.tif", "CS 2"), ("x.tif", "CS 3"), ("x.tif", "CS 3")],
    )
    surveys = _surveys(spark, [(1, "CS 1"), (2, "CS 2"), (3, "CS 3"), (4, "CS 4"), (5, None)])
    out = {r["oid"]: _links(r) for r in L.hyperlinked_surveys(surveys, catalog, ROOT, BASE).collect()}
    assert out[1][:4] == ["a10.tif", "a2.tif", "B.tif", None]
    assert out[2][:2] == [None, "a.tif"]
    assert out[3][:3] == ["x.tif", "x.tif", None]
    assert out[4] == [None] * 10 and out[5] == [None] * 10
    assert len(out) == 5


def test_only_first_ten_are_published(spark):
    catalog = _catalog(spark, [(f"{ROOT}p{i:02d}.tif", "CS 9") for i in range(12)])
    row = L.hyperlinked_surveys(_surveys(spark, [(9, "CS 9")]), catalog, ROOT, BASE).collect()[0]
    assert _links(row) == [f"{BASE}p{i:02d}.tif" for i in range(10)]


def test_exact_name_join_and_null_matching(spark):
    catalog = _catalog(spark, [("a.tif", "CS 1"), ("b.tif", "cs 1 "), ("c.tif", None), ("d.tif", "CS 1"), ("e.tif", "CS 1")])
    surveys = _surveys(spark, [(1, "CS 1"), (2, "CS 1"), (3, None)])
    assert L.join_documents(surveys, catalog).count() == 6
    assert L.join_documents(surveys, catalog, match_nulls=True).count() == 7


def test_linked_surveys_drop_unlinked(spark):
    catalog = _catalog(spark, [("b.tif", "CS 1"), ("a.tif", "CS 1"), ("a.tif", "CS 1"), (None, "CS 2")])
    surveys = _surveys(spark, [(1, "CS 1"), (2, "CS 2"), (3, "CS 3")])
    lists = {r["document_name"]: (r["links"], r["n_links"]) for r in L.collect_links(surveys, catalog).collect()}
    assert lists == {"CS 1": (["a.tif", "b.tif"], 2), "CS 2": ([], 0)}
    linked = L.linked_surveys(surveys, catalog).collect()
    assert [(r["object_id"], r["link1"], r["link2"], r["link3"]) for r in linked] == [(1, "a.tif", "b.tif", None)]


def test_split_copies_keeps_order(spark):
    df = spark.createDataFrame([(["//r/t/x copy.tif", "//r/t/photocopy.jpg", "//r/t/x Copy", "//r/t/y.tif"],)], "links array<string>")
    originals, copies = L.split_copies(F.col("links"), len("//r/"))
    row = df.select(originals.alias("o"), copies.alias("c")).collect()[0]
    assert row["c"] == ["t/x copy", "t/photocopy", "t/x copy"]
    assert row["o"] == ["t/y"]


def test_popup_escapes_and_skips_nulls(spark):
    df = spark.createDataFrame([("https://w/a&b/<x>.pdf", None, "D:\\q'\".tif")], "h1 string, h2 string, h3 string")
    html = df.select(L.popup_html([F.col("h1"), F.col("h2"), F.col("h3")])).collect()[0][0]
    assert html == (
        '<a href="https://w/a&amp;b/&lt;x&gt;.pdf">&lt;x&gt;.pdf</a><br />'
        '<a href="D:\\q&#x27;&quot;.tif">q&#x27;&quot;.tif</a><br />'
    )


def test_distributed_numbering_matches_brute_force_on_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else f"g{i % 17}"
        stem = rng.choice(["a", "B", "c", None, "a "])
        value = stem + str(rng.randint(0, 40)) if stem is not None and i % 11 else None
        rows.append((group, value))
    rows += [("hot", "same")] * 400 + [(None, "n1"), (None, None)]
    df = spark.createDataFrame(rows, "g string, v string")
    order = [F.lower(F.rtrim("v")).asc_nulls_first(), F.col("v").asc_nulls_first()]
    ranked = number_rows_within(df, ["g"], order, num_partitions=16).collect()

    def sort_key(v):
        return (v is not None, (v.rstrip(" ").lower(), v) if v is not None else ("", ""))

    expected = {}
    for g in {r[0] for r in rows}:
        values = sorted((v for gg, v in rows if gg == g), key=sort_key)
        expected[g] = values
    got = {}
    for r in ranked:
        got.setdefault(r["g"], {})[r["rn"]] = r["v"]
    for g, values in expected.items():
        assert sorted(got[g]) == list(range(1, len(values) + 1))
        assert [got[g][i] for i in range(1, len(values) + 1)] == values


def test_flagship_plan_limits_before_shuffle_and_stays_in_the_jvm(spark):
    catalog = _catalog(spark, [(f"p{i}.tif", "CS 1") for i in range(30)])
    plan = L.hyperlinked_surveys(_surveys(spark, [(1, "CS 1")]), catalog, ROOT, BASE)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    for python_stage in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "FlatMapGroupsInPandas"):
        assert python_stage not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_linked_surveys_keep_the_first_ten_of_a_hot_document_and_limit_before_shuffle(spark):
    rows = [(f"P{i:03d}.tif", "CS 1") for i in range(60, 0, -1)] + [("p005.tif", "CS 1")] * 20 + [("x.tif", "cs 1")]
    catalog = _catalog(spark, rows)
    surveys = _surveys(spark, [(1, "CS 1"), (2, "CS 1")])
    linked = L.linked_surveys(surveys, catalog)
    expected = sorted({p for p, d in rows if d == "CS 1"}, key=lambda p: (p.rstrip(" ").lower(), p))[:10]
    got = sorted(linked.collect(), key=lambda r: r["object_id"])
    assert [r["object_id"] for r in got] == [1, 2]
    assert all([r[f"link{i}"] for i in range(1, 11)] == expected for r in got)
    plan = linked._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


_DOCS = st.sampled_from(["CS 1", "cs 1 ", "CS 2", "CS 3", None])
_IMAGES = st.one_of(
    st.none(),
    st.sampled_from(["a.tif", "A.TIF", "b.jpg", "b.jpg ", "c.pdf", "é.tif", "é.tif", "10.tif", "2.tif"]).map(
        lambda n: "\\\\share\\Scans\\" + n
    ),
)


def _expected_links(surveys, catalog, n=3):
    """Brute force: each survey's document images ordered by key, then raw path (NULL first), first ``n`` as URLs."""

    def key(v):
        return None if v is None else v.rstrip(" ").lower()

    out = {}
    for oid, doc in surveys:
        images = [img for img, d in catalog if d is not None and doc is not None and key(d) == key(doc)]
        images.sort(key=lambda v: (v is not None, key(v) or "", v or ""))
        urls = [None if v is None else v.replace(ROOT, BASE) for v in images[:n]]
        out[oid] = urls + [None] * (n - len(urls))
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(_DOCS, min_size=1, max_size=6),
    st.lists(st.tuples(_IMAGES, _DOCS), max_size=14),
    st.randoms(use_true_random=False),
)
def test_flagship_keeps_every_survey_and_ignores_input_order(spark, survey_docs, catalog_rows, rng):
    surveys = list(enumerate(survey_docs, start=1))
    expected = _expected_links(surveys, catalog_rows)
    shuffled = list(catalog_rows)
    rng.shuffle(shuffled)
    for rows, parts in ((catalog_rows, 1), (shuffled, 5)):
        catalog = _catalog(spark, rows).repartition(parts)
        result = L.hyperlinked_surveys(_surveys(spark, surveys), catalog, ROOT, BASE, n=3).collect()
        assert sorted(r["oid"] for r in result) == [oid for oid, _ in surveys]
        assert {r["oid"]: _links(r, 3) for r in result} == expected


def test_flagship_reads_two_catalog_columns_and_pushes_the_null_filter(spark, small_dir):
    from scan_catalog.plans.publishing import hyperlinked_surveys

    plan = hyperlinked_surveys(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    catalog_scans = [line for line in plan.split("\n") if "image_catalog.parquet" in line]
    assert catalog_scans
    for scan in catalog_scans:
        assert "ReadSchema: struct<image:string,document_name:string>" in scan
        assert "PushedFilters: [IsNotNull(document_name)]" in scan


def test_numbering_with_two_group_columns_and_partial_nulls(spark):
    rng = random.Random(11)
    rows = []
    for i in range(2500):
        a = rng.choice(["x", "y", None])
        b = None if i % 5 == 0 else rng.choice(["p", "q"])
        rows.append((a, b, rng.randint(0, 30)))
    rows += [("x", "p", 7)] * 300  # a hot group with exact repeats
    df = spark.createDataFrame(rows, "a string, b string, v int")
    ranked = number_rows_within(df, ["a", "b"], [F.col("v").asc_nulls_first()], num_partitions=13).collect()
    expected = {}
    for a, b, v in rows:
        expected.setdefault((a, b), []).append(v)
    got = {}
    for r in ranked:
        got.setdefault((r["a"], r["b"]), {})[r["rn"]] = r["v"]
    for key, values in expected.items():
        assert sorted(got[key]) == list(range(1, len(values) + 1)), key
        assert [got[key][i] for i in range(1, len(values) + 1)] == sorted(values), key
