"""What lies where on the survey map: surveys under a point, and map tiles under a survey."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scan_catalog.functions.geometry import WEB_MERCATOR_RADIUS, to_web_mercator

#: Half the width of the square world that web maps cut into tiles, in metres.
HALF_WORLD = math.pi * WEB_MERCATOR_RADIUS


def _finite(c: Column) -> Column:
    return F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(math.inf)), F.lit(False))


def _complete(point: Column) -> Column:
    return _finite(point["x"]) & _finite(point["y"])


def _extent(points: Column) -> list[Column]:
    """``west, east, south, north`` of an array of points; NULL where it has none."""
    x, y = F.transform(points, lambda p: p["x"]), F.transform(points, lambda p: p["y"])
    ends = (F.array_min(x), F.array_max(x), F.array_min(y), F.array_max(y))
    return [c.alias(name) for c, name in zip(ends, ("west", "east", "south", "north"), strict=True)]


def _edges(ring: Column) -> Column:
    """The lines between a ring's points, the last one joined to the first; level lines pass no latitude and are left out."""

    def edge(start: Column, place: Column) -> Column:
        end = F.get(ring, (place + 1) % F.size(ring))
        return F.struct(start["x"].alias("x1"), start["y"].alias("y1"), end["x"].alias("x2"), end["y"].alias("y2"))

    return F.filter(F.transform(ring, edge), lambda e: e["y1"] != e["y2"])


def surveys_at_points(points: DataFrame, surveys: DataFrame, finer: int = 2) -> DataFrame:
    """Every point with each survey that contains it: the columns of ``points`` (with ``x, y``) and ``object_id``.

    A survey contains a point if an odd number of its edges pass east of it, over all
    rings together, so holes are outside. Shapes that are NULL or hold a NULL or a
    coordinate that is no number contain nothing; nor does any survey such a point.

    Surveys are listed under the cells of a grid that their extent touches. The grid's
    cells are as large as the extent, halved ``finer`` times, so a survey of any size has a
    few dozen of them at most; a point looks up one cell in each grid in use.
    """
    whole = F.forall("shape", lambda ring: F.coalesce(F.forall(ring, _complete), F.lit(False)))
    shaped = surveys.where(whole).select("object_id", F.flatten(F.transform("shape", _edges)).alias("edges"), *_extent(F.flatten("shape"))).where("size(edges) > 0")
    extent = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"), F.lit(1e-9))
    shaped = shaped.withColumn("grid", F.ceil(F.log2(extent)).cast("int") - finer)

    def cell(c: Column | str, grid: Column) -> Column:
        return F.floor((F.col(c) if isinstance(c, str) else c) / F.pow(F.lit(2.0), grid))

    own = F.col("grid")
    listed = shaped.withColumn("cell_x", F.explode(F.sequence(cell("west", own), cell("east", own)))).withColumn(
        "cell_y", F.explode(F.sequence(cell("south", own), cell("north", own)))
    )
    grids = shaped.select(F.collect_set("grid")).scalar()  # extents differ by powers of two, so there are few
    asked = points.where(_finite(F.col("x")) & _finite(F.col("y"))).withColumn("grid", F.explode(grids))
    asked = asked.withColumn("cell_x", cell("x", own)).withColumn("cell_y", cell("y", own))
    near = asked.join(listed, ["grid", "cell_x", "cell_y"]).where("x between west and east and y between south and north")
    x, y = F.col("x"), F.col("y")

    def passes_east(e: Column) -> Column:
        return ((e["y1"] > y) != (e["y2"] > y)) & (e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"]) > x)

    return near.where(F.size(F.filter("edges", passes_east)) % 2 == 1).select(*points.columns, "object_id")


def touched_tiles(surveys: DataFrame, zooms: range) -> DataFrame:
    """How many of the surveys touch each map tile: ``zoom, tile_x, tile_y, n_surveys``.

    A ring touches the tiles of its extent. Points without two proper coordinates are
    ignored. Tiles are counted from the west and the north; the map ends at the first and
    last tile.
    """
    rings = surveys.select("object_id", F.explode(to_web_mercator("shape")).alias("ring"))
    extents = rings.select("object_id", *_extent(F.filter("ring", _complete)))
    zoomed = extents.where("west is not null").withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
    count = F.pow(F.lit(2.0), F.col("zoom"))

    def tile(metres: Column) -> Column:
        place = F.floor(metres / (2 * HALF_WORLD) * count)
        return F.greatest(F.lit(0), F.least(place, count.cast("long") - 1)).cast("int")

    columns = F.sequence(tile(F.col("west") + HALF_WORLD), tile(F.col("east") + HALF_WORLD))
    rows = F.sequence(tile(HALF_WORLD - F.col("north")), tile(HALF_WORLD - F.col("south")))
    tiles = zoomed.withColumn("tile_x", F.explode(columns)).withColumn("tile_y", F.explode(rows))
    return tiles.select("object_id", "zoom", "tile_x", "tile_y").distinct().groupBy("zoom", "tile_x", "tile_y").agg(F.count("*").alias("n_surveys"))
