"""Jobs for the survey map: what a click finds, and which cached tiles a refresh makes out of date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scan_catalog.operators import map as M
from scan_catalog.plans.catalog import PUBLISH_CHANGES_SQL, publish_changes
from scan_catalog.plans.publishing import _MERC_POINT, survey_popups
from scan_catalog.sources.tables import Tables

TILE_ZOOMS = range(10, 17)


def surveys_at_points(spark: SparkSession, tables_dir: str, points: DataFrame) -> DataFrame:
    """The surveys under each point of ``points`` (``x, y`` in degrees, any other columns), with their popup content."""
    found = M.surveys_at_points(points, Tables(spark, tables_dir).survey_polygons)
    return found.join(survey_popups(spark, tables_dir), "object_id").select(*points.columns, "object_id", "popup_html")


def stale_tiles(spark: SparkSession, tables_dir: str, zooms: range = TILE_ZOOMS) -> DataFrame:
    """Map tiles with surveys whose links the next refresh changes, so that only these are drawn again."""
    changed = publish_changes(spark, tables_dir).selectExpr("oid AS object_id")
    surveys = Tables(spark, tables_dir).survey_polygons.select("object_id", "shape").join(changed, "object_id", "left_semi")
    return M.touched_tiles(surveys, zooms)


def _tile_sql(metres: str) -> str:
    return f"greatest(0, least(floor(({metres}) / {2 * M.HALF_WORLD} * power(2, z)), power(2, z) - 1))::INT"


STALE_TILES_SQL = f"""
WITH changed AS ({PUBLISH_CHANGES_SQL}),
rings AS (SELECT object_id, unnest(shape) AS ring FROM survey_polygons WHERE object_id IN (SELECT oid FROM changed)),
points AS (SELECT object_id, list_filter(list_transform(ring, lambda p: {_MERC_POINT}), lambda q: isfinite(q.x) AND isfinite(q.y)) AS points FROM rings),
ends AS (SELECT object_id, list_min(list_transform(points, lambda p: p.x)) AS west, list_max(list_transform(points, lambda p: p.x)) AS east,
                list_min(list_transform(points, lambda p: p.y)) AS south, list_max(list_transform(points, lambda p: p.y)) AS north FROM points),
zoomed AS (SELECT *, unnest(range({TILE_ZOOMS.start}, {TILE_ZOOMS.stop})) AS z FROM ends WHERE west IS NOT NULL),
columns_of AS (SELECT *, unnest(range({_tile_sql(f'west + {M.HALF_WORLD}')}, {_tile_sql(f'east + {M.HALF_WORLD}')} + 1)) AS tile_x FROM zoomed),
tiles AS (SELECT *, unnest(range({_tile_sql(f'{M.HALF_WORLD} - north')}, {_tile_sql(f'{M.HALF_WORLD} - south')} + 1)) AS tile_y FROM columns_of)
SELECT z, tile_x, tile_y, count(DISTINCT object_id) FROM tiles GROUP BY ALL
"""
