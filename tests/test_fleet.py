from datetime import date, datetime

import pytest
from helpers import assert_matches_sql

from tessellate.operators import fleet
from tessellate.plans import fleet as jobs

READINGS = "station_id long, ts timestamp, bikes_available long, docks_available long"
TRIPS = "trip_id long, bike_id long, start_terminal long, end_terminal long, start_date string, end_date string"


def at(hour, minute=0, day=1):
    return datetime(2021, 3, day, hour, minute)


def test_spells_across_days_ties_and_open_ends(spark):
    rows = [(1, at(8), 2, 5), (1, at(9), 0, 5), (1, at(10), 0, None), (1, at(11), 3, 0), (1, at(11), 4, 7),
            # A spell over three days; readings of one moment count once, with the smallest numbers.
            (2, at(20), 1, 1), (2, at(22), 0, 1), (2, at(1, day=2), 0, 1), (2, at(1, day=2), 5, 1), (2, at(1, day=3), 0, 1), (2, at(2, day=3), 1, 1),
            (2, at(3, day=3), 0, 1), (2, at(3, day=4), 0, 1)]
    got = sorted(map(tuple, fleet.outage_spells(spark.createDataFrame(rows + rows[:3], READINGS)).select(
        "station_id", "state", "start_ts", "end_ts", "n_moments").collect()), key=str)
    assert got == [(1, "empty", at(9), at(11), 2), (1, "full", at(11), None, 1), (2, "empty", at(22), at(2, day=3), 3), (2, "empty", at(3, day=3), None, 2)]


def test_relocated_bikes(spark):
    rows = [(1, 7, 1, 5, "3/1/2021 8:00", "3/1/2021 9:00"), (2, 7, 8, 8, "3/1/2021 9:30", "3/1/2021 10:00"), (3, 7, 8, 2, "3/1/2021 10:00", "3/1/2021 11:00"),
            (4, 7, 3, 3, "3/1/2021 10:59", "3/1/2021 11:10"),  # starts before the last trip ends
            (6, 7, 9, 9, "3/1/2021 12:00", "3/1/2021 12:00"), (5, 7, 9, 4, "3/1/2021 12:00", "3/1/2021 12:00"),  # a tie goes by trip
            (7, 8, 1, 2, "NA", "3/1/2021 9:00"), (8, 8, 1, 2, "3/1/2021 7:00", "3/1/2021 8:00"), (9, 8, 3, 2, "3/1/2021 9:30", "")]
    got = sorted(map(tuple, fleet.bike_relocations(spark.createDataFrame(rows, TRIPS)).collect()))
    assert got == [(7, 1, 2, 5, 8, at(9), at(9, 30)), (7, 4, 5, 3, 9, at(11, 10), at(12)), (7, 5, 6, 4, 9, at(12), at(12))]


def test_stock_changes_without_trips(spark):
    readings = [(3, at(8), 5, 1), (3, at(9), 9, 1), (3, at(9), 10, 1), (3, at(9, day=3), 9, 1), (4, at(9), 1, 1)]
    trips = [(1, 1, 3, 9, "3/1/2021 8:01", "3/1/2021 8:30"), (2, 1, 3, 3, "3/1/2021 9:00", "3/1/2021 9:00"),
             (3, 1, 3, 9, "3/1/2021 8:00", "x"), (4, 1, 3, 3, "3/2/2021 8:00", "3/9/2021 8:00"), (5, 1, 4, 3, "", "3/3/2021 9:00")]
    got = fleet.stock_check(spark.createDataFrame(readings, READINGS), spark.createDataFrame(trips, TRIPS)).collect()
    assert sorted(map(tuple, got)) == [(3, at(8), at(9), 4, 2, 1, 5), (3, at(9), at(9, day=3), 0, 1, 1, 0)]


def test_correlation_with_weather(spark):
    rows = [("94041", 50 + 10 * i, 7, 60, None if i else 30.0, 10, 1, rain, "Fog", n) for i, (rain, n) in enumerate([("T", 10), (" 0.2 ", 30), ("?", 20)])]
    demand = spark.createDataFrame(rows, "zipcode string, temp long, dewpoint long, humidity long, sealevel double, visibility long, windspeed long, "
                                         "precipitation string, event string, count long")
    got = {r["measure"]: tuple(r)[2:] for r in fleet.weather_demand_correlation(demand).collect()}
    assert len(got) == 8 and got["temp"] == (3, pytest.approx(0.5)) and got["precipitation"] == (2, pytest.approx(1.0))
    assert got["dewpoint"] == (3, None) and got["sealevel"] == (1, None)


@pytest.mark.parametrize("job", ["station_outage_spells", "bike_relocations", "station_stock_check", "weather_demand_correlation"])
def test_jobs_match_sql(spark, sf001, job):
    assert_matches_sql(getattr(jobs, job)(spark, sf001), sf001, getattr(jobs, f"{job.upper()}_SQL"))


def error(rows, column):
    return sum(abs(r[column] - r["actual"]) for r in rows) / len(rows)


def test_forecast_beats_the_mean_and_never_sees_the_future(spark, sf001, tmp_path):
    rows = jobs.trip_forecast_job(spark, sf001, str(tmp_path / "a")).collect()
    dates = sorted({r["date"] for r in rows})
    assert len({r["city"] for r in rows}) * len(dates) == len(rows) and all(r["predicted"] >= 0 for r in rows)
    assert error(rows, "predicted") < error(rows, "baseline")
    # More trips on the test dates change what happened, not what was forecast.
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    late = trips.where(f"to_date(substring_index(start_date, ' ', 1), 'M/d/yyyy') >= date'{dates[0]}'")
    trips.union(late).union(late).write.parquet(str(tmp_path / "b/trips.parquet"))
    spark.read.parquet(f"{sf001}/stations.parquet").write.parquet(str(tmp_path / "b/stations.parquet"))
    more = {(r["city"], r["date"]): r for r in jobs.trip_forecast_job(spark, str(tmp_path / "b"), str(tmp_path / "c")).collect()}
    assert len(more) == len(rows) and all(more[r["city"], r["date"]]["predicted"] == r["predicted"] for r in rows)
    assert all(more[r["city"], r["date"]]["actual"] == 3 * r["actual"] for r in rows)


def test_last_fifth_of_the_dates_is_forecast(spark):
    counts = spark.createDataFrame([(2021, 3, d, "A", d) for d in range(1, 12)] + [(2021, 3, 2, "B", 1)], "year int, month int, day int, city string, n_trips long")
    past, future = jobs.daily_trips(counts)
    assert {r["date"] for r in future.collect()} == {date(2021, 3, 10), date(2021, 3, 11)}
    assert past.count() == 18 and past.where("city = 'B' and actual = 0").count() == 8
