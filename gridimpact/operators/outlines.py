"""Which regions points lie in, by the outlines of the regions.

A point is inside a ring if a line from it to the east crosses the ring an odd number of times. Only
edges at the point's latitude can be crossed, so points and edges meet by bands of latitude, and no
point is compared with a whole outline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridimpact.operators.views import STATE_NAMES
from gridimpact.session import bounded_broadcast

BAND_DEGREES = 0.1
EDGES_BROADCAST_ROWS = 2_000_000

# The innermost JSON objects of a geometry: its polygons, however deep the collections around them.
_INNERMOST = r"\{[^{}]*\}"
_POLYGON = "array<array<array<double>>>"


def outline_edges(features: DataFrame) -> DataFrame:
    """One row per edge: name, polygon (an id), ring (0 for the outer one) and its ends x1, y1, x2, y2.

    ``features`` need ``name`` and ``geometry`` (JSON text). Only polygons and multipolygons count. A
    polygon whose rings are not closed lists of positions is left out.
    """
    objects = F.array_distinct(F.concat(F.array("geometry"), F.regexp_extract_all("geometry", F.lit(_INNERMOST), F.lit(0))))
    parts = features.select("name", F.explode(objects).alias("part"))
    kind, coordinates = F.get_json_object("part", "$.type"), F.get_json_object("part", "$.coordinates")
    polygons = F.when(kind == "Polygon", F.array(F.from_json(coordinates, _POLYGON))).when(kind == "MultiPolygon", F.from_json(coordinates, f"array<{_POLYGON}>"))

    def is_position(p: Column) -> Column:
        return F.coalesce((F.size(p) >= 2) & F.get(p, F.lit(0)).isNotNull() & F.get(p, F.lit(1)).isNotNull(), F.lit(False))

    def is_ring(ring: Column) -> Column:
        closed = F.slice(F.get(ring, F.lit(0)), 1, 2) == F.slice(F.element_at(ring, -1), 1, 2)
        return F.coalesce((F.size(ring) >= 4) & F.forall(ring, is_position) & closed, F.lit(False))

    whole = parts.select("name", F.posexplode(polygons).alias("number", "rings"), F.xxhash64("part").alias("part")).where(
        (F.size("rings") > 0) & F.forall("rings", is_ring)).distinct()
    rings = whole.select("name", F.struct("part", "number").alias("polygon"), F.posexplode("rings").alias("ring", "points"))
    edges = F.zip_with(F.slice("points", F.lit(1), F.size("points") - 1), F.slice("points", F.lit(2), F.size("points") - 1), lambda a, b: F.struct(
        a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")))
    return rings.select("name", "polygon", "ring", F.inline(edges))


def regions_of_points(points: DataFrame, features: DataFrame) -> DataFrame:
    """Distinct ``latitude`` and ``longitude`` of ``points`` with the ``name`` of every region that holds them."""

    def band(latitude: str) -> Column:
        return F.floor(F.col(latitude) / BAND_DEGREES)

    # An edge along a line of latitude is never crossed.
    edges = outline_edges(features).where("y1 != y2")
    edges = edges.withColumn("band", F.explode(F.sequence(F.least(band("y1"), band("y2")), F.greatest(band("y1"), band("y2")))))
    places = points.select("latitude", "longitude").distinct().withColumn("band", band("latitude"))
    met = places.join(bounded_broadcast(edges, EDGES_BROADCAST_ROWS), "band").where((F.col("y1") > F.col("latitude")) != (F.col("y2") > F.col("latitude")))
    crossing = F.col("x1") + (F.col("latitude") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    point = ["latitude", "longitude"]
    inside = met.where(F.col("longitude") < crossing).groupBy(*point, "name", "polygon", "ring").count().where("count % 2 = 1")
    return inside.groupBy(*point, "name", "polygon").agg(F.max("ring").alias("innermost"), F.min("ring").alias("outermost")).where(
        "outermost = 0 and innermost = 0").select(*point, "name").distinct()


def locate_nodes(registry: DataFrame, places: DataFrame, features: DataFrame) -> DataFrame:
    """Nodes by their coordinates: node_id, latitude, longitude, listed_states, regions, state_agrees.

    Nodes of both tables with usable coordinates (numbers other than 0), one row for each place a node
    is listed at. ``listed_states`` are the states it has there, ``regions`` those whose outline holds
    the place; ``state_agrees`` tells whether they share one, and is null without a listed state.
    """
    columns = ["node_id", "us_state", "latitude", "longitude"]
    nodes = registry.select(*columns).unionByName(places.select(F.col("location").alias("node_id"), *columns[1:]))
    for c in ("latitude", "longitude"):
        nodes = nodes.where(F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) != 0))
    listed = nodes.replace(STATE_NAMES, subset=["us_state"]).groupBy("node_id", "latitude", "longitude").agg(F.array_sort(F.collect_set("us_state")).alias("listed_states"))
    held = regions_of_points(listed, features).groupBy("latitude", "longitude").agg(F.array_sort(F.collect_set("name")).alias("regions"))
    located = listed.join(held, ["latitude", "longitude"], "left").withColumn("regions", F.coalesce("regions", F.array().cast("array<string>")))
    return located.select("node_id", "latitude", "longitude", "listed_states", "regions",
                          F.when(F.size("listed_states") > 0, F.arrays_overlap("listed_states", "regions")).alias("state_agrees"))
