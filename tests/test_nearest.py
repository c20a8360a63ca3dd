"""Nearest points against comparing all pairs."""

import numpy as np

from tidemill.operators.nearest import EARTH_RADIUS_KM, nearest_points


def distances(points):
    """All pairwise distances in km, by the angle between the points as seen from the centre."""
    lat, lon = np.radians(np.array([p[1:3] for p in points], dtype=float)).T
    xyz = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    chord = np.sqrt(((xyz[:, None] - xyz[None]) ** 2).sum(axis=2))
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1))


def check(points, rows):
    """Every point once, with a neighbour that no other point is closer than."""
    found = {r.key: r for r in rows}
    assert len(found) == len(rows) == len(points)
    names = [p[0] for p in points]
    away = distances(points)
    np.fill_diagonal(away, np.inf)
    for i, name in enumerate(names):
        best = away[i].min()
        assert abs(found[name].distance_km - best) < 1e-6
        assert abs(away[i][names.index(found[name].nearest_key)] - best) < 1e-6


def test_points_in_clusters_at_the_poles_and_on_the_date_line(spark):
    rng = np.random.default_rng(5)
    centres = [(13.7, 100.5), (-89.99, 40.0), (89.999, -170.0), (0.0, 180.0), (0.001, -179.999), (51.0, 0.0)]
    points = [
        (f"p{i:04d}", float(np.clip(centres[i % 6][0] + y, -90, 90)), float((centres[i % 6][1] + x + 180) % 360 - 180))
        for i, (y, x) in enumerate(rng.normal(0, 0.01, (600, 2)) * rng.choice([0.001, 1, 100], (600, 1)))
    ]
    points += [("alone", -40.0, -120.0)]
    table = spark.createDataFrame(points, "key string, latitude double, longitude double").repartition(5)
    check(points, nearest_points(table).collect())


def test_equal_coordinates_ties_and_places_off_the_map(spark):
    points = [
        ("c", 10.0, 20.0), ("a", 10.0, 20.0), ("b", 10.0, 20.0), ("west", 0.0, -180.0), ("east", 0.0, 180.0), ("pole", 90.0, 5.0),
        ("same pole", 90.0, -70.0), ("left", -30.0, -1.0), ("mid", -30.0, 0.0), ("right", -30.0, 1.0),
        ("off", 91.0, 0.0), ("off too", 0.0, -180.5), ("none", None, 1.0), ("odd", float("nan"), 1.0),
    ]
    table = spark.createDataFrame(points, "key string, latitude double, longitude double")
    found = {r.key: (r.nearest_key, r.distance_km) for r in nearest_points(table).collect()}
    assert {k: found[k][0] for k in ("a", "b", "c", "west", "east", "pole", "same pole", "left", "mid", "right")} == {
        "a": "b", "b": "a", "c": "a", "west": "east", "east": "west", "pole": "same pole", "same pole": "pole",
        "left": "mid", "mid": "left", "right": "mid",
    }
    assert len(found) == 10 and found["a"][1] == found["west"][1] == found["pole"][1] == 0.0
    assert [tuple(r) for r in nearest_points(table.where("key = 'mid' or key = 'off'")).collect()] == [("mid", None, None)]
    assert nearest_points(table.where("key = 'off'")).collect() == []
