"""The ranking kept over many runs against one analysis of everything, and redelivered days."""

import datetime as dt

from tests.oracle import assert_same, duck, rows_of
from wakeline.plans import ranking
from wakeline.plans.ranking_oracle import ENCOUNTER_RANKING_UPKEEP_SQL

HEADER = "# Timestamp,MMSI,Latitude,Longitude,Navigational status,SOG,Name,Ship type"


def test_ranking_matches_sql(spark, sf001):
    assert_same(ranking.encounter_ranking_upkeep(spark, sf001), duck(sf001), ENCOUNTER_RANKING_UPKEEP_SQL)


def day(number, apart):
    """Two made-up vessels sailing side by side for six minutes, ``apart`` degrees of latitude."""
    return [HEADER] + [
        f"{number:02}/12/2021 10:0{minute}:00,{mmsi},{55.2201 + apart * (mmsi - 1)},{14.2401 + minute * 1e-4},Under way,5.0,V{mmsi},Cargo"
        for minute in range(6) for mmsi in (1, 2)
    ]


def test_a_redelivered_day_takes_back_its_encounters(spark, tmp_path):
    def run(files, arrivals, folder="kept"):
        lines = spark.createDataFrame(
            [(name, i, line) for name, own in files.items() for i, line in enumerate(own)], "file_name string, line_no long, line string"
        )
        deliveries = spark.createDataFrame(
            [(name, dt.date(2021, 12, d), dt.datetime(2022, 1, hour)) for name, d, hour in arrivals],
            "file_name string, file_day date, arrived_at timestamp",
        )
        said = []
        found = ranking.update_ranking(lines, deliveries, str(tmp_path / folder / "p"), str(tmp_path / folder / "r"), report=said.append)
        return rows_of(found), [line for line in said if "analysed" in line]

    first = {"a.csv": day(1, 0.0005), "b.csv": day(2, 0.0008)}
    arrivals = [("a.csv", 1, 1), ("b.csv", 2, 1)]
    rows, said = run(first, arrivals)
    assert [(r[4], r[6]) for r in rows] == [(12, dt.date(2021, 12, 2))] and said == ["analysed 2 days"]
    assert run(first, arrivals) == (rows, [])
    again = first | {"b.csv": day(2, 0.5)}
    rows, said = run(again, [*arrivals, ("b.csv", 2, 2)])
    assert [(r[4], r[6]) for r in rows] == [(6, dt.date(2021, 12, 1))] and said == ["analysed 1 days"]
    moved = [*arrivals, ("b.csv", 2, 2), ("a.csv", 3, 3)]
    rows, said = run(again, moved)
    assert [(r[4], r[6]) for r in rows] == [(6, dt.date(2021, 12, 3))] and said == ["analysed 2 days"]
    assert run(again, moved, "anew")[0] == rows
