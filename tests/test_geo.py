"""Ellipsoidal distances: a published reference pair, symmetry, zero and a sphere-based bound."""

from __future__ import annotations

import math

import numpy as np
import pytest

from matchform.functions.geo import vincenty_miles


def dms(d: float, m: float, s: float) -> float:
    sign = -1.0 if d < 0 else 1.0
    return sign * (abs(d) + m / 60 + s / 3600)


def test_flinders_peak_to_buninyong():
    # The classic test pair of Vincenty's inverse formula: 54,972.271 m on WGS-84.
    lat1, lon1 = dms(-37, 57, 3.72030), dms(144, 25, 29.52440)
    lat2, lon2 = dms(-37, 39, 10.15610), dms(143, 55, 35.38390)
    miles = vincenty_miles(np.array([lat1]), np.array([lon1]), np.array([lat2]), np.array([lon2]))[0]
    assert miles == pytest.approx(54972.271 / 1609.344, abs=1e-5)


def haversine_miles(lat1, lon1, lat2, lon2, radius=3958.7613):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * radius * math.asin(math.sqrt(a))


def test_symmetric_zero_and_close_to_sphere():
    rng = np.random.default_rng(7)
    lat1, lat2 = rng.uniform(25, 49, 200), rng.uniform(25, 49, 200)
    lon1, lon2 = rng.uniform(-124, -67, 200), rng.uniform(-124, -67, 200)
    there = vincenty_miles(lat1, lon1, lat2, lon2)
    back = vincenty_miles(lat2, lon2, lat1, lon1)
    assert np.allclose(there, back, rtol=1e-12, atol=1e-9)
    assert vincenty_miles(lat1[:1], lon1[:1], lat1[:1], lon1[:1])[0] == 0.0
    for i in range(200):
        sphere = haversine_miles(lat1[i], lon1[i], lat2[i], lon2[i])
        assert abs(there[i] - sphere) <= 0.006 * sphere + 1e-6
