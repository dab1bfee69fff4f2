"""Edge cases of the Column functions, checked against Python's own rules where one exists."""

from __future__ import annotations

import math
import os.path
import urllib.parse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from scan_catalog.functions import (
    calculate_field,
    extension,
    file_name,
    folder,
    is_copy_name,
    normalize_link,
    pdf_output_path,
    rewrite_extension,
    stem,
    text_key,
    to_web_mercator,
)


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_text_key_ignores_case_and_trailing_spaces_only(spark):
    got = _one_column(spark, ["CS 1", "cs 1  ", " CS 1", "Café", "CAFÉ ", None], text_key)
    assert got == ["cs 1", "cs 1", " cs 1", "café", "café", None]


def test_extension_cases(spark):
    names = ["a.b.TIF", ".hidden", "noext", "a.", "..a.b", "a..", "x copy .tif"]
    assert _one_column(spark, names, extension) == [".TIF", "", "", ".", ".b", ".", ".tif"]
    assert _one_column(spark, names, stem) == ["a.b", ".hidden", "noext", "a", "..a", "a.", "x copy "]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab.c_ -", min_size=0, max_size=8), min_size=1, max_size=12))
def test_extension_agrees_with_splitext(spark, names):
    got = _one_column(spark, names, extension)
    assert got == [os.path.splitext(n)[1] for n in names]


def test_file_name_and_folder(spark):
    paths = ["\\\\share\\T8\\CS 1.tif", "T8/deep/x.jpg", "mixed\\a/b.pdf", "plain"]
    assert _one_column(spark, paths, file_name) == ["CS 1.tif", "x.jpg", "b.pdf", "plain"]
    assert _one_column(spark, paths, folder) == ["\\\\share\\T8", "T8/deep", "mixed\\a", None]


def test_output_path_keeps_trailing_spaces(spark):
    got = _one_column(spark, ["T8/CS 1 .tif", "zero.pdf", "T2/deep/CS 4.tif"], pdf_output_path)
    assert got == ["pdf/T8/CS 1 .pdf", "pdf/zero.pdf", "pdf/T2/deep/CS 4.pdf"]


def test_rewrite_extension(spark):
    got = _one_column(spark, ["a.TIF", "a.tiff", "a.jpg", "a.jpeg", "mastiff", "a.pdf", None], rewrite_extension)
    assert got == ["a.pdf", "a.pdf", "a.pdf", "a.jpeg", "mastiff", "a.pdf", None]


def test_copy_names(spark):
    got = _one_column(spark, ["x copy", "photocopy", "x Copy", "x copy.tif", "x copy .tif"], is_copy_name)
    assert got == [True, True, True, True, False]


def test_normalize_link(spark):
    got = _one_column(spark, ["\\\\Files.Example\\Scanned Surveys\\T1\\CS 1 Copy.TIF"], normalize_link)
    assert got == ["//files.example/scanned surveys/t1/cs 1 copy"]


def test_web_mercator_example_and_nulls(spark):
    df = spark.createDataFrame(
        [([[{"x": -123.83, "y": 46.19}, {"x": 0.0, "y": 90.0}, {"x": None, "y": 10.0}]],), (None,)],
        "shape array<array<struct<x:double,y:double>>>",
    )
    rows = df.select(to_web_mercator("shape").alias("s")).collect()
    first = rows[0]["s"][0]
    assert first[0]["x"] == pytest.approx(-13784692.545, abs=1e-3)
    assert first[0]["y"] == pytest.approx(5810849.307, abs=1e-3)
    assert first[1]["y"] == pytest.approx(20037508.627, abs=1e-2)
    assert first[2]["x"] is None and first[2]["y"] is not None
    assert rows[1]["s"] is None
    with pytest.raises(ValueError):
        to_web_mercator("shape", source_srid=2913)


def test_calculate_field_expression_and_python_rule_agree(spark):
    names = ["a.jpg", "B.TIF", "c.tiff", "d.jpeg", "e.tif.bak", "f.Tif", "", None, "g.pdf"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(names)], "id int, name string")

    def python_rule(value):
        if value is None:
            return None
        for ending in (".jpg", ".tif", ".tiff"):
            if value.lower().endswith(ending):
                return value[: -len(ending)] + ".pdf"
        return value

    by_expression = calculate_field(df, "name", rewrite_extension)
    by_python = calculate_field(df, "name", python_rule, python=True)
    assert by_expression.columns == ["id", "name"]
    assert sorted(by_expression.collect()) == sorted(by_python.collect())
    assert dict(by_expression.collect())[1] == "B.pdf"


def test_calculate_field_rejects_a_plain_function_without_the_flag(spark):
    df = spark.createDataFrame([("x",)], "name string")
    with pytest.raises(TypeError):
        calculate_field(df, "name", lambda v: 1)


def test_command_line_runs_a_job_and_lists_them(spark, small_dir, tmp_dir, capsys):
    import duckdb

    from scan_catalog.__main__ import JOBS, main
    from scan_catalog.plans.archive import EXTENSION_HISTOGRAM_SQL
    from tests.conftest import duck

    assert main(["list"]) == 0
    assert "hyperlinked_surveys" in capsys.readouterr().out.split()
    out = os.path.join(tmp_dir, "hist")
    assert main(["run", "extension_histogram", small_dir, out]) == 0
    got = sorted(duckdb.sql(f"SELECT * FROM '{out}/*.parquet'").fetchall())
    assert got == sorted(duck(small_dir).execute(EXTENSION_HISTOGRAM_SQL).fetchall())
    assert len(JOBS) >= 58


def test_query_layer_filters_selects_and_projects(spark, small_dir):
    from scan_catalog.operators.layers import query_layer
    from scan_catalog.sources.tables import read_table

    surveys = read_table(spark, small_dir, "survey_polygons")
    layer = query_layer(surveys, "survey_year >= 1990", ["object_id", "shape"])
    assert layer.columns == ["object_id", "shape"]
    plan = layer._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(survey_year,1990)" in plan
    expected_ids = {r["object_id"] for r in surveys.where("survey_year >= 1990").select("object_id").collect()}
    rows = layer.collect()
    assert {r["object_id"] for r in rows} == expected_ids
    projected = next(r for r in rows if r["shape"])
    source = surveys.where(F.col("object_id") == projected["object_id"]).collect()[0]["shape"]
    x0, y0 = source[0][0]["x"], source[0][0]["y"]
    assert projected["shape"][0][0]["x"] == pytest.approx(6378137.0 * math.radians(x0), rel=1e-9)
    assert projected["shape"][0][0]["y"] == pytest.approx(
        6378137.0 * math.log(math.tan(math.pi / 4 + math.radians(max(min(y0, 85.051129), -85.051129)) / 2)), rel=1e-9
    )
    same = query_layer(surveys, "1=1", "*", out_srid=4326)
    assert same.columns == surveys.columns
    with pytest.raises(ValueError):
        query_layer(surveys, "1=1", "*", out_srid=2056)
