"""Nearest neighbours on the sphere equal a comparison of all pairs."""

import math
import random

import pytest

from countylens.operators.neighbours import EARTH_RADIUS_KM, nearest_neighbours
from countylens.plans.regions import beside_neighbours


def km(a, b):
    (la, oa), (lb, ob) = [tuple(map(math.radians, p)) for p in (a, b)]
    half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(half)))


def places(kind):
    rng = random.Random(7)
    if kind == "crowded":  # one dense region, a few far points, many in one place
        return [(40 + rng.random(), -90 + rng.random()) for _ in range(80)] + [(-60.0, 10.0), (0.0, 0.0)] + [(10.0, 10.0)] * 20
    if kind == "date line and poles":
        return [(rng.uniform(-90, 90), rng.choice([-180.0, 180.0, -179.5, 179.5])) for _ in range(50)] + [(90.0, 0.0), (90.0, 77.0), (-90.0, 5.0)]
    return [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range({"few": 3, "one": 1, "none": 0}.get(kind, 60))]


@pytest.mark.parametrize("kind", ["spread", "crowded", "date line and poles", "few", "one", "none"])
def test_neighbours_equal_all_pairs(spark, kind):
    points = places(kind)
    rows = [(i, *p) for i, p in enumerate(points)]
    found = nearest_neighbours(spark.createDataFrame(rows, "id long, latitude double, longitude double"), "id", 4).collect()
    got = {i: [] for i in range(len(points))}
    for r in sorted(found, key=lambda r: (r.id, r["rank"])):
        got[r.id].append((r.neighbour, r.km))
    for i, p in enumerate(points):
        expected = sorted((km(p, q), j) for j, q in enumerate(points) if j != i)[:4]
        assert [d for _, d in got[i]] == pytest.approx([d for d, _ in expected], abs=1e-6)
        if kind == "crowded":
            assert [j for j, _ in got[i]] == [j for _, j in expected]


def test_a_county_is_compared_with_its_surroundings(spark):
    rows = [(1, 10.0, 0.0, 0.0), (2, 2.0, 0.0, 1.0), (3, 4.0, 0.0, 2.0), (4, 50.0, 40.0, 100.0)]
    found = {r.county_fips: r for r in beside_neighbours(
        spark.createDataFrame(rows, "county_fips long, change double, latitude double, longitude double"), 2).collect()}
    assert (found[1].neighbours, found[1].neighbour_change, found[1].difference) == (2, 3.0, 7.0)
    alone = beside_neighbours(spark.createDataFrame(rows[:1], "county_fips long, change double, latitude double, longitude double")).first()
    assert (alone.neighbours, alone.farthest_km, alone.difference) == (0, None, None)
