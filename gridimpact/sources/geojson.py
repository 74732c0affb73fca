"""Stored region outline documents flattened into one row per GeoJSON feature.

Documents are parsed with Spark's JSON functions; nested objects are kept as JSON text so a
document is parsed once and only the parts that are needed are parsed further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DOCUMENT = "struct<type:string, features:array<string>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FEATURE = "struct<properties:string, geometry:string>"
# Coordinate arrays of a geometry, also of those inside collections of any depth.
_COORDINATES = r'"coordinates"\s*:\s*(\[[^"{}]*)'
# A position starts with '[' directly followed by a number.
_POSITION_START = r"\[\s*[-+]?(?:\d|\.\d)"


def _count_positions(geometry: Column) -> Column:
    """Positions of a geometry and of all geometries inside it."""
    coordinates = F.array_join(F.regexp_extract_all(geometry, F.lit(_COORDINATES), 1), " ")
    return F.coalesce(F.size(F.regexp_extract_all(coordinates, F.lit(_POSITION_START), 0)), F.lit(0))


def feature_documents(shapes: DataFrame, name_col: str = "name", document_col: str = "document") -> DataFrame:
    """name, feature_no, geometry_type, properties and geometry (JSON text) of every feature.

    A ``Feature`` document gives itself (feature 0); a ``FeatureCollection`` gives each element
    of ``features`` in order. Other types, text that is not one JSON value and null give nothing,
    and so does a feature whose properties is not a JSON object.
    """
    # As the only element of an array, a document with anything after it is no longer JSON.
    alone = F.from_json(F.concat(F.lit("["), F.col(document_col), F.lit("]")), f"array<{_DOCUMENT}>", _STRICT)
    doc = F.when(F.size(alone) == 1, F.element_at(alone, 1))
    features = (
        F.when(doc["type"] == "Feature", F.array(F.col(document_col)))
        .when(doc["type"] == "FeatureCollection", F.coalesce(doc["features"], F.array().cast("array<string>")))
        .otherwise(F.array().cast("array<string>"))
    )
    exploded = shapes.select(F.col(name_col).alias("name"), F.posexplode(features).alias("feature_no", "feature"))
    feat = F.from_json(F.col("feature"), _FEATURE)
    return exploded.select(
        "name",
        F.col("feature_no").cast("int").alias("feature_no"),
        feat["properties"].alias("properties"),
        feat["geometry"].alias("geometry"),
    ).where(F.json_object_keys("properties").isNotNull()).withColumn(
        "geometry_type", F.get_json_object("geometry", "$.type"))


def region_features(shapes: DataFrame, name_col: str = "name", document_col: str = "document") -> DataFrame:
    """One row per feature: name, feature_no, geometry_type, n_positions, property_keys.

    Features are those of ``feature_documents``. ``name`` is set as a property, so property_keys
    always contains it. Positions count in geometry collections of any depth.
    """
    keys = F.array_union(F.json_object_keys("properties"), F.array(F.lit("name")))
    return feature_documents(shapes, name_col, document_col).select(
        "name", "feature_no", "geometry_type", _count_positions(F.col("geometry")).cast("bigint").alias("n_positions"),
        F.array_sort(F.array_distinct(keys)).alias("property_keys"))


_PROPERTIES_MAP = "map<string,variant>"


def to_variant(value: Column) -> Column:
    """Any JSON-representable column as a VARIANT, keeping its JSON type."""
    return F.variant_get(F.parse_json(F.to_json(F.array(value))), "$[0]", "variant")


def set_properties(properties_json: Column, values: dict[str, Column]) -> Column:
    """Feature properties JSON with ``values`` set or overwritten; other keys keep their types."""
    current = F.from_json(properties_json, _PROPERTIES_MAP)
    kept = F.map_filter(current, lambda k, v: ~k.isin(*values))
    added = F.create_map(*[part for k, c in values.items() for part in (F.lit(k), to_variant(c))])
    return F.to_json(F.map_concat(F.coalesce(kept, F.create_map().cast(_PROPERTIES_MAP)), added))


def feature_json(properties_json: Column, geometry_json: Column) -> Column:
    """A GeoJSON Feature document from properties and geometry JSON text."""
    return F.concat(F.lit('{"type":"Feature","properties":'), properties_json, F.lit(',"geometry":'),
                    F.coalesce(geometry_json, F.lit("null")), F.lit("}"))
