"""Map tiles of made-up voyages: parts lie in their tiles and join up to the thinned line."""

import datetime as dt
import math
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np

from wakeline.operators.simplify import douglas_peucker, line_detail
from wakeline.operators.tiles import TOLERANCE, thin_voyages, track_tiles
from wakeline.sources.sinks import read_map_tile, write_map_tiles

T0 = dt.datetime(2021, 12, 1, 22)
PINGS = "mmsi long, voyage_no int, timestamp timestamp, latitude double, longitude double"


def _place(lat, lon, zoom):
    n = 2 ** zoom
    return n * (lon + 180) / 360, n * (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2


def _length(points, zoom):
    places = [_place(*p, zoom) for p in points]
    return sum(math.dist(p, q) for p, q in zip(places, places[1:]))


def _off(p, line):
    """Distance of a place from a line."""
    best = math.inf
    for a, b in zip(line, line[1:]):
        dx, dy = b[0] - a[0], b[1] - a[1]
        long = dx * dx + dy * dy
        t = max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / long)) if long else 0.0
        best = min(best, math.dist(p, (a[0] + t * dx, a[1] + t * dy)))
    return best


def _voyages():
    rng = random.Random(8)
    rows = []
    for mmsi in range(1, 5):
        lat, lon, course = 55.2, 14.2, rng.uniform(0, 6)
        for i in range(300):
            rows.append((mmsi, 1, T0 + dt.timedelta(minutes=i), lat, lon))
            course += rng.uniform(-0.3, 0.3)
            if i % 50 > 5:  # else at rest, with repeated positions
                lat, lon = lat + 0.003 * math.cos(course), lon + 0.005 * math.sin(course)
    return rows


def test_parts_join_up_to_the_thinned_line(spark):
    rows = _voyages() + [(9, 1, T0, 55.0, 14.0)]
    lines = thin_voyages(spark.createDataFrame(rows, PINGS)).cache()
    kept = defaultdict(list)
    for r in sorted(lines.collect(), key=lambda r: r.timestamp):
        kept[r.mmsi, r.zoom].append((r.latitude, r.longitude))
    parts = defaultdict(list)
    for r in track_tiles(lines).collect():
        points = [tuple(p) for p in r.points]
        for lat, lon in points:
            x, y = _place(lat, lon, r.zoom)
            assert -1e-7 <= x - r.tile_x <= 1 + 1e-7 and -1e-7 <= y - r.tile_y <= 1 + 1e-7
        assert _length(points, r.zoom) > 0
        parts[r.mmsi, r.zoom].append((r.tile_x, r.tile_y, r.part_no, points))
    assert set(parts) == {(m, z) for m in range(1, 5) for z in range(6, 13)}
    for key, found in parts.items():
        assert math.isclose(sum(_length(p[3], key[1]) for p in found), _length(kept[key], key[1]), rel_tol=1e-9)
        ends = Counter(p[3][0] for p in found)
        ends.subtract(p[3][-1] for p in found)
        assert {e: n for e, n in ends.items() if n} == {kept[key][0]: 1, kept[key][-1]: -1}
        numbers = defaultdict(list)
        for x, y, no, _ in found:
            numbers[x, y].append(no)
        assert all(sorted(n) == list(range(1, len(n) + 1)) for n in numbers.values())
        line = [_place(*p, key[1]) for p in kept[key]]
        assert all(_off(_place(r[3], r[4], key[1]), line) <= TOLERANCE + 1e-9 for r in rows if r[0] == key[0])
    assert len(kept[1, 6]) < len(kept[1, 12]) < 300


def test_line_that_returns_to_a_tile_and_one_tile_read_alone(spark):
    def lon(x):
        return x / 64 * 360 - 180

    track = [lon(34.5), lon(35.5), lon(34.25)]  # east over a tile's edge and back
    rows = [(1, 1, T0 + dt.timedelta(minutes=i), 55.0, x) for i, x in enumerate(track)]
    tiles = track_tiles(thin_voyages(spark.createDataFrame(rows, PINGS), zooms=[6]))
    got = {(r.tile_x, r.part_no): [round(_place(*p, 6)[0], 6) for p in r.points] for r in tiles.collect()}
    assert got == {(34, 1): [34.5, 35.0], (35, 1): [35.0, 35.5, 35.0], (34, 2): [35.0, 34.25]}
    out = tempfile.mkdtemp(prefix="wakeline-tiles-") + "/tiles"
    write_map_tiles(tiles, out)
    y = tiles.first().tile_y
    assert sorted(r.part_no for r in read_map_tile(spark, out, 6, 34, y).collect()) == [1, 2]
    assert len(read_map_tile(spark, out, 6, 34, y).inputFiles()) >= 1 and not read_map_tile(spark, out, 6, 35, y + 1).collect()


def test_one_pass_over_many_lines_serves_every_tolerance():
    rng = np.random.default_rng(4)
    lines = [rng.normal(size=(2, n)).cumsum(axis=1).round(1) for n in (1, 2, 3, 40, 200)]
    starts = np.cumsum([0, *(line.shape[1] for line in lines[:-1])])
    detail = line_detail(*np.concatenate(lines, axis=1), starts, 0.2)
    assert np.isinf(detail[starts]).all()
    for tolerance in (0.2, 1.0, 5.0):
        alone = np.concatenate([douglas_peucker(*line, tolerance) for line in lines])
        assert ((detail > tolerance) == alone).all() and 0 < alone.sum() < len(alone)
