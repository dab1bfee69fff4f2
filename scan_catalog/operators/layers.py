"""Reading survey features as a map layer: filter, field list and output projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scan_catalog.functions import to_web_mercator


def query_layer(
    features: DataFrame,
    where: str = "1=1",
    out_fields: Sequence[str] | str = "*",
    out_srid: int = 3857,
    source_srid: int = 4326,
    geometry: str = "shape",
) -> DataFrame:
    """Features matching ``where`` with the requested fields, geometry projected to ``out_srid``.

    ``where`` is a SQL predicate kept as a Catalyst expression, so it reaches
    the Parquet scan as a pushed filter; the field list prunes the scan.
    """
    rows = features.where(F.expr(where))
    fields = list(features.columns) if out_fields == "*" else list(out_fields)
    if out_srid == source_srid:
        return rows.select(*fields)
    if out_srid != 3857:
        raise ValueError(f"unsupported output SRID {out_srid}; supported: 3857 or the source SRID")
    return rows.select(*[to_web_mercator(geometry, source_srid).alias(c) if c == geometry else F.col(c) for c in fields])
