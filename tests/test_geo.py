"""Nearest-airport matching against a brute-force scan."""

from __future__ import annotations

import math
import random

from tarmac.functions.geo import airports_within, with_nearest_airport


def haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_and_within_match_brute_force(spark):
    random.seed(5)
    airports = [(f"A{i:02d}", random.uniform(25, 48), random.uniform(-120, -70)) for i in range(40)]
    airports.append(("B00", 60.0, 179.9))
    airports.append(("B01", 60.0, -179.95))
    points = [(i, a[1] + random.uniform(-0.4, 0.4), a[2] + random.uniform(-0.4, 0.4))
              for i, a in enumerate(random.choices(airports, k=400))]
    points += [(1000, None, None), (1001, 60.0, -179.99), (1002, 0.0, 0.0)]
    adf = spark.createDataFrame(airports, "airport_code string, latitude double, longitude double")
    pdf = spark.createDataFrame(points, "id int, lat double, lon double")
    got = {r["id"]: r["airport_code"] for r in with_nearest_airport(pdf, adf, "lat", "lon", 30.0).collect()}
    pairs = {(r["id"], r["airport_code"]) for r in airports_within(pdf, adf, "lat", "lon", 30.0).collect()}
    for pid, lat, lon in points:
        if lat is None:
            assert got[pid] is None
            continue
        d = sorted((haversine(lat, lon, a, b), code) for code, a, b in airports)
        near = [(x, code) for x, code in d if x <= 30.0]
        assert got[pid] == (near[0][1] if near else None)
        assert {code for _, code in near} == {code for p, code in pairs if p == pid}
