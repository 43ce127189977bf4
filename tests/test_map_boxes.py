"""Map boxes across the date line, and paths clipped at a box, on invented routes."""

from __future__ import annotations

import pytest

from aerolog.operators import paths
from tests.helpers import airports


def boxes(spark, *flights, pad=5.0):
    rows = spark.createDataFrame([("Anna", *f) for f in flights], "person string, trip int, dep string, arr string")
    return {r["trip"]: tuple(round(r[c], 6) for c in ("west", "south", "east", "north"))
            for r in paths.trip_map_box(rows, airports(spark), pad).collect()}


def test_a_pacific_trip_gets_a_narrow_box_across_the_date_line(spark):
    found = boxes(spark, (1, "KIW", "ISL"), (1, "ISL", "KIW"), (2, "HOM", "NEA"), (3, "KIW", "ISL"), (3, "SUN", "KIW"))
    west, south, east, north = found[1]
    assert (west, east) == (169.8, -144.6) and south <= -42 and north == -12.5
    assert found[2][0::2] == (10.0, 21.0)
    assert found[3][0::2] == (146.0, -144.6)


def test_a_trip_round_the_world_gets_the_whole_circle(spark):
    found = boxes(spark, (1, "HOM", "FAR"), (1, "FAR", "KIW"), (1, "KIW", "WES"), (1, "WES", "HOM"), (2, "HOM", "HOM"))
    assert found[1][0::2] == (-180.0, 180.0)
    assert found[2] == (11.0, 43.0, 21.0, 53.0)


def clipped(spark, box, *points):
    rows = [("A", "B", i, float(lat), float(lon)) for i, (lat, lon) in enumerate(points)]
    df = spark.createDataFrame(rows, "dep string, arr string, point_no int, lat double, lon double")
    return sorted(tuple(r)[2:] for r in paths.clip_paths(df, box=box).collect())


def test_a_path_through_the_box_appears_without_a_vertex_inside(spark):
    box = (0, 10, 0, 10)
    assert clipped(spark, box, (5, -10), (5, 30)) == [(0, 5.0, 0.0, 5.0, 10.0)]
    assert clipped(spark, box, (-5, 0), (15, 20)) == [(0, 0.0, 5.0, 5.0, 10.0)]
    assert clipped(spark, box, (11, -5), (11, 15)) == clipped(spark, box, (-5, 11), (20, 11)) == []
    assert clipped(spark, box, (5, 5), (5, 20), (20, 20)) == [(0, 5.0, 5.0, 5.0, 10.0)]
    assert clipped(spark, box, (5, 5), (5, 5)) == [(0, 5.0, 5.0, 5.0, 5.0)]


@pytest.mark.parametrize("box, piece", [((170, 180, -5, 5), (0.0, 175.0, 0.0, 180.0)),
                                        ((-180, -170, -5, 5), (0.0, -180.0, 0.0, -175.0))])
def test_lines_across_the_date_line_are_clipped_on_both_sides(spark, box, piece):
    assert clipped(spark, box, (0, 175), (0, -175)) == [(0, *piece)]
    back = clipped(spark, box, (0, -175), (0, 175))
    assert back == [(0, *piece[2:], *piece[:2])]
