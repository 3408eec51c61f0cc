"""Kinds of meeting and right of way on made-up courses, and passing distances against every second."""

import datetime as dt

import pytest

from tests.test_motion import EPOCH, PINGS, T0, _at, _nm, _ping, _tracks
from wakeline.operators.approach import track_legs
from wakeline.operators.courses import collision_courses, projected_courses
from wakeline.operators.situations import encounter_situations, meeting_starts, passing_distances

KNOT = 1 / 3600 / 60.0405  # degrees of latitude a second


def _sail(mmsi, lat, lon, course, sog):
    """A vessel that sails north, east, south or west for twenty minutes."""
    north, east = {0: (1, 0), 90: (0, 1), 180: (-1, 0), 270: (0, -1)}[course]
    return [_ping(s, mmsi, lat + north * s * sog * KNOT, lon + east * s * sog * KNOT / 0.5735764, sog, float(course)) for s in range(0, 1201, 30)]


def test_kinds_of_meeting(spark):
    rows = [
        *_sail(1, 55.0, 14.0, 0, 10.0), *_sail(2, 55.04, 14.0, 180, 10.0),  # head-on
        *_sail(3, 55.0, 15.0, 0, 15.0), *_sail(4, 55.01, 15.0, 0, 8.0),  # 3 overtakes 4
        *_sail(5, 55.0, 16.0, 0, 10.0), *_sail(6, 55.02, 16.0 + 0.02 / 0.5735764, 270, 10.0),  # 6 comes from starboard of 5
    ]
    pings = spark.createDataFrame(rows, PINGS)
    found = encounter_situations(collision_courses(pings), projected_courses(pings), track_legs(pings)).collect()
    assert {(r.mmsi_1, r.mmsi_2): (r.situation, r.give_way_mmsi) for r in found} == {
        (1, 2): ("head-on", None), (3, 4): ("overtaking", 3), (5, 6): ("crossing", 5)}
    assert len(found) == 3 and all(r.minute == T0 and r.passed_nm < 0.1 for r in found)


def test_meeting_starts_anew_after_a_pause(spark):
    rows = [(1, 2, T0 + dt.timedelta(minutes=m)) for m in (0, 1, 6, 12, 13)] + [(1, 3, T0)]
    starts = meeting_starts(spark.createDataFrame(rows, "mmsi_1 long, mmsi_2 long, minute timestamp")).collect()
    assert sorted((r.mmsi_2, (r.minute - EPOCH) // 60) for r in starts) == [(2, 0), (2, 12), (3, 0)]


def test_passing_distance_equals_every_second(spark):
    tracks = _tracks(6)
    pings = spark.createDataFrame([_ping(p[0], m, *p[1:]) for m, track in tracks.items() for p in track], PINGS)
    wanted = {(a, b, m): [_nm(*p, *q) for s in range(m, m + 901) if (p := _at(tracks[a], s)) and (q := _at(tracks[b], s))]
              for a in tracks for b in range(a + 1, 7) for m in (0, 1200, 2400, 3600)}
    meetings = spark.createDataFrame([(a, b, EPOCH + m) for a, b, m in wanted], "mmsi_1 long, mmsi_2 long, minute long")
    got = {(r.mmsi_1, r.mmsi_2, r.minute - EPOCH): r.passed_nm for r in passing_distances(meetings, track_legs(pings)).collect()}
    assert got == {k: pytest.approx(min(d), abs=1e-9) for k, d in wanted.items() if d}
