"""Surveys under points against a plain test of every pair; shapes and points are made up."""

from __future__ import annotations

import math
import random

import pytest

from scan_catalog.operators.map import surveys_at_points, touched_tiles
from scan_catalog.sources.tables import RINGS


def ring(pick, x, y, size, corners=7):
    turns = sorted(pick.random() * 2 * math.pi for _ in range(corners))
    points = [(x + size * pick.uniform(0.3, 1) * math.cos(a), y + size * pick.uniform(0.3, 1) * math.sin(a)) for a in turns]
    return [*points, points[0]]


def contains(shape, x, y):
    points = [p for r in shape or [] for p in (r or [None])]
    if not points or any(p is None or None in p or not all(map(math.isfinite, p)) for p in points):
        return False
    east = 0
    for r in shape:
        for (x1, y1), (x2, y2) in zip(r, r[1:] + r[:1], strict=True):
            east += (y1 > y) != (y2 > y) and x1 + (y - y1) * (x2 - x1) / (y2 - y1) > x
    return east % 2 == 1


@pytest.fixture(scope="module")
def shapes():
    """Surveys from a few metres to whole counties, with holes, second parts and broken shapes."""
    pick = random.Random(7)
    made = [[ring(pick, pick.uniform(-2, 2), pick.uniform(-2, 2), pick.choice([0.001, 0.05, 0.4, 3]))] for _ in range(60)]
    for shape in made[::3]:
        x, y = shape[0][0]
        shape.append(ring(pick, x, y, 0.2))
    square = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]  # not closed
    hole = [(0.25, 0.25), (0.75, 0.25), (0.75, 0.75), (0.25, 0.75), (0.25, 0.25)]
    broken = [None, [], [[]], [square, None], [[*square, None]], [[*square, (None, 1.0)]], [[*square, (math.nan, 1.0)]], [[*square, (math.inf, 1.0)]]]
    return dict(enumerate([[square, hole], [[(1.0, 1.0)]], *broken, *made]))


def test_points_find_the_surveys_that_contain_them(spark, shapes):
    surveys = spark.createDataFrame(list(shapes.items()), f"object_id long, shape {RINGS.simpleString()}")
    pick = random.Random(8)
    points = [(i, pick.uniform(-3, 3), pick.uniform(-3, 3)) for i in range(300)] + [(300, 0.5, 0.5), (301, 0.1, 0.5), (302, 0.1, 0.5)]
    points += [(303, 0.0, 0.0), (304, 1.0, 1.0), (305, None, 1.0), (306, math.nan, 1.0)]
    found = surveys_at_points(spark.createDataFrame(points, "click int, x double, y double"), surveys).select("click", "object_id").collect()
    proper = [p for p in points if p[1] is not None]
    assert sorted(map(tuple, found)) == sorted((i, o) for i, x, y in proper for o, shape in shapes.items() if contains(shape, x, y))
    assert surveys_at_points(spark.createDataFrame(points, "click int, x double, y double"), surveys.limit(0)).count() == 0


def test_a_survey_counts_once_in_each_tile_it_touches(spark):
    near = [(-0.001, -0.001), (0.001, 0.001), (None, 5.0)]
    surveys = spark.createDataFrame([(1, [near, near]), (2, [[(0.001, 0.001)]]), (3, None)], f"object_id long, shape {RINGS.simpleString()}")
    tiles = sorted(map(tuple, touched_tiles(surveys, range(1, 3)).collect()))
    assert tiles == [(1, 0, 0, 1), (1, 0, 1, 1), (1, 1, 0, 2), (1, 1, 1, 1), (2, 1, 1, 1), (2, 1, 2, 1), (2, 2, 1, 2), (2, 2, 2, 1)]
