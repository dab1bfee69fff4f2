"""Declared schemas of the archive's tables and a reader that applies them.

Tables are read with their declared ``StructType`` rather than by inference, so
a job fails early on a changed layout and Catalyst sees exact types for column
pruning and filter pushdown into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(POINT))

SCHEMAS: dict[str, T.StructType] = {
    # The survey image catalog: one row per image path seen by past syncs.
    "image_catalog": T.StructType(
        [
            T.StructField("image", T.StringType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("date_modified", T.TimestampNTZType()),
            T.StructField("document_name", T.StringType()),
        ]
    ),
    # File-share inventory: one row per file found by a walk, stamped with the walk's start.
    "file_listing": T.StructType(
        [
            T.StructField("full_name", T.StringType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("last_write_time", T.TimestampNTZType()),
            T.StructField("load_date", T.TimestampNTZType()),
            T.StructField("length", T.LongType()),
        ]
    ),
    # Survey polygons with their attributes.
    "survey_polygons": T.StructType(
        [
            T.StructField("object_id", T.LongType()),
            T.StructField("survey_id", T.StringType()),
            T.StructField("shape", RINGS),
            T.StructField("client", T.StringType()),
            T.StructField("survey_date", T.TimestampNTZType()),
            T.StructField("survey_year", T.IntegerType()),
            T.StructField("firm", T.StringType()),
            T.StructField("surveyor_key", T.StringType()),
            T.StructField("book_page", T.StringType()),
            T.StructField("document_name", T.StringType()),
        ]
    ),
    # The scan archive as listed for conversion, with file bytes.
    "archive_files": T.StructType(
        [
            T.StructField("rel_path", T.StringType()),
            T.StructField("size", T.LongType()),
            T.StructField("modified", T.TimestampNTZType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
    # Listing of the PDF mirror.
    "pdf_outputs": T.StructType(
        [
            T.StructField("output_path", T.StringType()),
            T.StructField("size", T.LongType()),
            T.StructField("modified", T.TimestampNTZType()),
        ]
    ),
    # One row per file handled by a conversion run.
    "conversion_log": T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("logged_at", T.TimestampNTZType()),
            T.StructField("rel_path", T.StringType()),
            T.StructField("output_path", T.StringType()),
            T.StructField("action", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("converter", T.StringType()),
            T.StructField("error", T.StringType()),
        ]
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (one Parquet dataset per table)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the archive's tables from ``tables_dir`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {', '.join(TABLE_NAMES)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the archive's tables in one folder: ``Tables(spark, d).image_catalog``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
