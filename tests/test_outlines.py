"""Outline documents made up for the test: nested collections and text that is not quite JSON."""

from __future__ import annotations

import json
import math
import random

import pytest

from gridimpact.operators.outlines import locate_nodes, regions_of_points
from gridimpact.sources.geojson import region_features

RING = [[0, 0], [1.5, 0], [1, -1], [0, 0]]


def _collection(depth: int) -> dict:
    inner = {"type": "Polygon", "coordinates": [RING]} if depth == 0 else _collection(depth - 1)
    return {"type": "GeometryCollection", "bbox": [0, 0, 1, 1], "geometries": [inner, {"type": "Point", "coordinates": [5, 6]}]}


def _feature(geometry) -> str:
    return json.dumps({"type": "Feature", "properties": {"note": '"coordinates": [[1, 2]]'}, "geometry": geometry})


@pytest.mark.parametrize("document, positions", [
    (_feature(_collection(0)), [5]), (_feature(_collection(4)), [9]), (_feature(None), [0]), (_feature({"type": "Point", "coordinates": []}), [0]),
    (_feature({"type": "Point", "coordinates": [-1e-3, .5]}) + " \n", [1]), (_feature(None) + " extra", []), (_feature(None) + _feature(None), []),
    (_feature(None) + "," + _feature(None), []), ("{'type': 'Feature', 'properties': {}}", []), ("", []), (None, []),
])
def test_positions_of_nested_outlines(spark, document, positions):
    found = region_features(spark.createDataFrame([("x", document)], "name string, document string")).collect()
    assert [r.n_positions for r in found] == positions


def _holds(rings, x, y) -> bool:
    def inside(ring):
        return sum((a[1] > y) != (b[1] > y) and x < a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in zip(ring, ring[1:])) % 2 == 1

    return inside(rings[0]) and not any(map(inside, rings[1:]))


def test_points_in_outlines_match_a_plain_scan(spark):
    rng = random.Random(3)

    def ring(x, y, size, n=40):
        turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
        points = [[round(x + size * rng.uniform(0.5, 1) * math.cos(t), 5), round(y + size * rng.uniform(0.5, 1) * math.sin(t), 5)] for t in turns]
        return [*points, points[0]]

    first, second, third = [ring(0, 0, 3), ring(0, 0, 1)], [ring(4, 4, 2)], [ring(1, 3, 2)]
    open_ring = {"type": "Polygon", "coordinates": [[[-9, -9], [9, -9], [9, 9], [-9, 9]]]}
    geometries = [("a", {"type": "Polygon", "crs": {"id": 1}, "coordinates": first}), ("b", {"type": "GeometryCollection", "geometries": [{"type": "GeometryCollection", "geometries": [{"type": "MultiPolygon", "coordinates": [second, third]}, open_ring]}]}),
                  ("b", None), ("c", {"type": "MultiLineString", "coordinates": second}), ("c", {"type": "Polygon", "coordinates": [[[1, None], ["x"]]]}), ("c", {"type": "Polygon", "coordinates": []})]
    features = spark.createDataFrame([(name, json.dumps(g) if g else None) for name, g in geometries], "name string, geometry string")
    points = [(round(rng.uniform(-5, 7), 4), round(rng.uniform(-5, 7), 4)) for _ in range(600)]
    expected = {(y, x, name) for x, y in points for name, polygons in (("a", [first]), ("b", [second, third])) if any(_holds(p, x, y) for p in polygons)}
    found = regions_of_points(spark.createDataFrame(points, "longitude double, latitude double"), features).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 50


def test_nodes_are_located_once_for_each_place(spark):
    square = json.dumps({"type": "Polygon", "coordinates": [[[-121, 34], [-119, 34], [-119, 36], [-121, 36], [-121, 34]]]})
    features = spark.createDataFrame([("California", square)], "name string, geometry string")
    registry = spark.createDataFrame([("n", "CA", 35.0, -120.0), ("n", "California", 35.0, -120.0), ("n", "TX", 30.0, -99.0), ("m", None, 35.0, -120.0), ("z", "CA", 0.0, -120.0), ("q", "CA", float("nan"), 1.0)],
                                     "node_id string, us_state string, latitude double, longitude double")
    places = spark.createDataFrame([("p", "City, TX", "Texas", 35.5, -120.5)], "location string, city string, us_state string, latitude double, longitude double")
    found = {(r.node_id, r.latitude): (r.listed_states, r.regions, r.state_agrees) for r in locate_nodes(registry, places, features).collect()}
    assert found == {("n", 35.0): (["California"], ["California"], True), ("n", 30.0): (["Texas"], [], False), ("m", 35.0): ([], ["California"], None), ("p", 35.5): (["Texas"], ["California"], False)}
