"""Reprojection of survey polygons held as ring arrays.

Polygons are ``array<array<struct<x, y>>>``: rings of (longitude, latitude)
points in degrees (EPSG:4326). Web maps want spherical Web Mercator
(EPSG:3857); the formula is closed-form, so it runs as nested ``transform``
expressions inside whole-stage code generation, with no Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from scan_catalog.functions._col import as_col

# Earth radius of the Web Mercator sphere, in metres.
WEB_MERCATOR_RADIUS = 6378137.0
# Latitude limit of Web Mercator, in degrees.
WEB_MERCATOR_MAX_LAT = 85.051129

SUPPORTED_SOURCE_SRIDS = (4326, 3857)


def _clamp(c: Column, limit: float) -> Column:
    # least/greatest skip NULLs, so keep a NULL coordinate NULL explicitly.
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.least(c, F.lit(limit)), F.lit(-limit)))


def lonlat_to_web_mercator(point: Column) -> Column:
    """Project one ``struct<x: lon, y: lat>`` point to Web Mercator metres."""
    lon = point["x"].cast("double")
    lat = _clamp(point["y"].cast("double"), WEB_MERCATOR_MAX_LAT)
    x = F.lit(WEB_MERCATOR_RADIUS) * F.radians(lon)
    y = F.lit(WEB_MERCATOR_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / F.lit(2.0)))
    return F.struct(x.alias("x"), y.alias("y"))


def to_web_mercator(rings: Column | str, source_srid: int = 4326) -> Column:
    """Reproject ring arrays to EPSG:3857, keeping ring and point order and counts.

    ``source_srid`` 3857 returns the rings unchanged; other systems are
    rejected rather than silently mis-projected.
    """
    r = as_col(rings)
    if source_srid == 3857:
        return r
    if source_srid != 4326:
        raise ValueError(f"unsupported source SRID {source_srid}; supported: {SUPPORTED_SOURCE_SRIDS}")
    return F.transform(r, lambda ring: F.transform(ring, lonlat_to_web_mercator))
