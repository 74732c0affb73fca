"""Price shifts by distance from an event's venue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridimpact.functions.exact import exact_mean, sum_aggregates
from gridimpact.operators.geography import PLACES_BROADCAST_ROWS
from gridimpact.session import bounded_broadcast

EARTH_RADIUS_KM = 6371.0
BAND_KM = 100

# Largest event table shipped to every task instead of shuffled.
VENUES_BROADCAST_ROWS = 100_000


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance along a sphere between two points given in degrees."""
    half = F.lit(0.5)
    north, east = F.sin(F.radians(lat_b - lat_a) * half), F.sin(F.radians(lon_b - lon_a) * half)
    chord = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def on_earth(latitude: Column, longitude: Column) -> Column:
    """Whether both are numbers within their ranges; NaN, the largest of all doubles in Spark, is not."""
    return F.coalesce(latitude.between(-90.0, 90.0) & longitude.between(-180.0, 180.0), F.lit(False))


def node_points(registry: DataFrame, places: DataFrame) -> DataFrame:
    """One usable pair of coordinates per node: location, latitude, longitude.

    Registry rows have their missing values filled from the places table, which also gives nodes
    that are not registered. A pair with a zero is unusable; of several usable pairs the smallest
    latitude, then longitude, is taken.
    """
    known = places.groupBy("location").agg(F.min(F.struct("latitude", "longitude")).alias("place"))
    known = bounded_broadcast(known, PLACES_BROADCAST_ROWS)
    registered = registry.select(F.col("node_id").alias("location"), "latitude", "longitude").join(known, "location", "left").select(
        "location", F.coalesce("latitude", "place.latitude").alias("latitude"), F.coalesce("longitude", "place.longitude").alias("longitude"))
    unregistered = known.join(registry.select(F.col("node_id").alias("location")), "location", "left_anti").select("location", "place.*")
    lat, lon = F.col("latitude"), F.col("longitude")
    usable = registered.unionByName(unregistered).where(on_earth(lat, lon) & (lat != 0) & (lon != 0))
    return usable.groupBy("location").agg(F.min(F.struct("latitude", "longitude")).alias("point")).select("location", "point.*")


def shift_by_distance(impact: DataFrame, events: DataFrame, registry: DataFrame, places: DataFrame, band_km: int = BAND_KM) -> DataFrame:
    """Per event and band of ``band_km``: n_nodes and mean_price_delta over the nodes with a price shift.

    Nodes without a usable pair of coordinates and events without a venue on earth are left out.
    """
    venues = events.where(on_earth(F.col("venue_latitude"), F.col("venue_longitude"))).select("event_id", "venue_latitude", "venue_longitude").distinct()
    shifts = impact.where(F.col("price_delta").isNotNull()).select("event_id", "location", "price_delta")
    placed = shifts.join(node_points(registry, places), "location").join(bounded_broadcast(venues, VENUES_BROADCAST_ROWS), "event_id")
    away = great_circle_km(F.col("venue_latitude"), F.col("venue_longitude"), F.col("latitude"), F.col("longitude"))
    bands = placed.withColumn("band_km", (F.floor(away / band_km) * band_km).cast("int")).groupBy("event_id", "band_km").agg(
        *sum_aggregates(F.col("price_delta"), "delta"))
    return bands.select("event_id", "band_km", F.col("delta_n").alias("n_nodes"), exact_mean("delta").alias("mean_price_delta"))
