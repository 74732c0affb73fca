"""Region jobs, the load-price joint view and late restatement against reference SQL."""

from __future__ import annotations

import json
import os

import pytest

from gridimpact.plans import impact, regions
from gridimpact.sources.geojson import region_features
from tests.frames import assert_same_rows, reference_sql, run_duckdb

CASES = [
    (regions, "region_features", ["name", "feature_no"]),
    (regions, "region_load_comparison", ["us_state"]),
    (regions, "region_layer", ["name", "feature_no"]),
    (regions, "load_summary_from_combined", None),
    (regions, "region_match", None),
    (impact, "late_arrival_restatement", ["location"]),
    (impact, "market_load_price_joint", ["market_region"]),
]


def test_feature_shapes_and_junk_documents(spark):
    polygon = {"type": "Feature", "properties": {"fips": "06"},
               "geometry": {"type": "Polygon", "coordinates": [[[-120, 35], [-119, 35], [-119, 36], [-120, 35]]]}}
    multi = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[1, 2], [3, 4], [1, 2]]], [[[5, 6], [7, 8], [5, 6]]]]}},
        {"type": "Feature", "properties": None, "geometry": None},
        {"type": "Feature", "properties": {"a": 1}, "geometry": None},
    ]}
    docs = [("A", json.dumps(polygon)), ("B", json.dumps(multi)), ("C", "not json"), ("D", None),
            ("E", json.dumps({"type": "GeometryCollection", "geometries": []}))]
    df = spark.createDataFrame(docs, "name string, document string")
    got = sorted((r.name, r.feature_no, r.geometry_type, r.n_positions, tuple(r.property_keys))
                 for r in region_features(df).collect())
    assert got == [("A", 0, "Polygon", 4, ("fips", "name")), ("B", 0, "MultiPolygon", 6, ("name",)),
                   ("B", 2, None, 0, ("a", "name"))]


def test_layer_documents_set_properties_and_keep_others(spark, data_root):
    got = regions.region_layer_documents(spark, os.path.join(data_root, "sf0.01")).collect()
    layer = {(r.name, r.feature_no): r for r in regions.region_layer(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert len(got) == len(layer) > 0
    for r in got:
        doc = json.loads(r.document)
        props = doc["properties"]
        assert doc["type"] == "Feature" and props["name"] == r.name
        expected = layer[(r.name, r.feature_no)]
        if expected.fill_color is not None:
            assert props["fill_color"] == list(expected.fill_color)
            assert props["elevation"] == pytest.approx(expected.elevation)
        assert (doc["geometry"] or {}).get("type") == expected.geometry_type


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_shift_components_match_reference_sql(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    got = impact.price_shift_components(spark, base).toPandas()
    want = run_duckdb(base, reference_sql(impact.__name__, "price_shift_components"))
    assert_same_rows(got, want, key=["location"], rel=1e-7)
