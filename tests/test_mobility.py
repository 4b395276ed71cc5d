import pytest
from pyspark.sql import Row

from tessellate.operators import docks, mobility
from tessellate.plans import mobility as jobs
from tessellate.sources.csv import drop_header_rows
from tessellate.sources.tables import STATIONS, STATION_STATUS, TRIPS

from helpers import assert_matches_sql


def stations(spark, rows):
    full = [(sid, name, lat, 0.0, dock, city, None) for sid, name, lat, dock, city in rows]
    return spark.createDataFrame(full, STATIONS)


def trips(spark, rows):
    """rows: (trip_id, start_date, start_station, subscriber_type, zip_code, export_file)."""
    full = [(tid, 60, d, st, 1, d, "End", 2, 9, sub, z, f) for tid, d, st, sub, z, f in rows]
    return spark.createDataFrame(full, TRIPS)


def test_drop_header_rows(spark):
    df = spark.createDataFrame([("a", "b"), ("1", "2"), ("a", "b"), ("3", "4"), ("a", "x")], "a string, b string")
    assert sorted(tuple(r) for r in drop_header_rows(df).collect()) == [("1", "2"), ("3", "4"), ("a", "x")]


def test_station_match_by_exact_name(spark):
    s = stations(spark, [(1, "Main St", 37.0, 10, "San Jose"), (2, "Main St", 37.5, 12, "Palo Alto"),
                         (3, "Oak Ave", 37.2, 8, None)])
    t = trips(spark, [(10, "3/1/2021 6:04", "Main St", "Subscriber", "95113", "e1"),
                      (11, "3/1/2021 7:04", "Nowhere", "Customer", None, "e1"),
                      (12, "3/2/2021 7:04", "main st", "Customer", None, "e1"),
                      (13, "bad date", "Oak Ave", "Customer", None, "e1")])
    joined = mobility.trips_with_stations(t, s)
    assert sorted(r.trip_id for r in joined.collect()) == [10, 10, 13]
    monthly = {(r.city, r.month): r.n_trips for r in mobility.trips_by_city_month(t, s).collect()}
    assert monthly == {("San Jose", 3): 1, ("Palo Alto", 3): 1}


def test_merge_counts_numerically(spark):
    counts = spark.createDataFrame([(2021, 3, 1, "San Jose", 12), (2021, 3, 1, "San Jose", 3),
                                    (2021, 3, 1, None, 1), (2021, 3, 1, None, 2)],
                                   "year int, month int, day int, city string, n_trips bigint")
    got = {r.city: r.n_trips for r in mobility.merge_partial_counts(counts).collect()}
    assert got == {"San Jose": 15, None: 3}


def test_distinct_and_plain_counts_of_a_repeated_row(spark):
    s = stations(spark, [(1, "Main St", 37.0, 10, "San Jose")])
    row = (10, "3/7/2021 6:04", "Main St", "Subscriber", "95113", "e1")
    t = trips(spark, [row, row])
    assert [r.n_trips for r in mobility.trips_by_weekday(t, s).collect()] == [1]
    assert [r.n_trips for r in mobility.trips_by_day_of_month(t, s).collect()] == [2]
    assert mobility.trips_by_weekday(t, s).first().weekday == 1  # 2021-03-07 is a Sunday


def test_one_average_line(spark):
    s = stations(spark, [(1, "Main St", 37.0, 10, "San Jose")])
    rows = [(i, "3/1/2021 6:00", "Main St", "Subscriber", None, "e") for i in range(10)]
    rows += [(100 + i, "3/2/2021 6:00", "Main St", "Subscriber", None, "e") for i in range(20)]
    rows += [(200 + i, "3/1/2021 6:00", "Main St", "Customer", None, "e") for i in range(3)]
    got = mobility.daily_trips_vs_average(trips(spark, rows), s).collect()
    assert sorted(r.n_trips for r in got) == [3, 10, 20]
    assert {r.avg_trips for r in got} == {11.0}


def test_floor_first_then_sum(spark):
    s = stations(spark, [(1, "A", 37.0, 20, "San Jose"), (2, "B", 37.0, 20, "San Jose")])
    status = spark.createDataFrame([(1, 0, 1, "2021/03/01 10:00:00"), (1, 0, 2, "2021/03/01 11:00:00"),
                                    (2, 0, 3, "2021/03/01 10:00:00"), (2, 0, 4, "2021/03/01 11:00:00"),
                                    (2, 0, 9, "NA")], STATION_STATUS)
    daily = {r.station_id: r.docks for r in docks.station_day_docks(status).collect()}
    assert daily == {1: 1, 2: 3}
    assert [r.docks for r in docks.zip_day_docks(status, s).collect()] == [4]


def test_dock_utilisation_example(spark):
    s = stations(spark, [(1, "A", 37.0, 20, "San Jose"), (2, "B", 37.0, 0, "San Jose")])
    status = spark.createDataFrame([(1, 0, 7, "x"), (1, 0, 8, "x"), (2, 0, 5, "x"), (3, 0, 5, "x")],
                                   STATION_STATUS)
    got = {r.station_id: (r.mean_docks, r.pct_used) for r in docks.dock_utilisation(status, s).collect()}
    assert got == {1: (7, 35.0), 2: (5, None)}


def test_export_upsert_is_idempotent_and_order_free(spark):
    from tessellate.operators.upkeep import upsert_exports

    a = trips(spark, [(1, "3/1/2021 6:04", "A", "Subscriber", "1", "trip_export_2021-03.csv"),
                      (2, "3/1/2021 6:04", "A", "Subscriber", "1", "trip_export_2021-03.csv")])
    b = trips(spark, [(1, "3/1/2021 6:05", "B", "Customer", "2", "trip_export_2021-04.csv")])
    empty = spark.createDataFrame([], TRIPS)
    one = upsert_exports(upsert_exports(empty, a), b)
    other = upsert_exports(upsert_exports(upsert_exports(empty, b), a), b)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))
    assert {r.trip_id: r.start_station for r in one.collect()} == {1: "B", 2: "A"}


ORACLE_JOBS = [
    "trips_by_city_month", "trips_by_city_day", "trips_with_stations", "trips_by_zip_day",
    "trips_by_rider_city", "trips_by_location", "od_matrix", "od_axis_order", "trips_by_weekday",
    "trips_by_day_of_month", "dock_share_by_city", "station_share_by_city", "trip_share_by_city",
    "daily_trips_vs_average", "weather_typed", "trips_weather_daily", "status_typed", "station_day_docks",
    "zip_day_docks", "docks_weather_daily", "training_preview", "dock_utilisation", "trip_export_upsert",
    "trip_validation", "station_rebalancing_need",
]


@pytest.mark.parametrize("name", ORACLE_JOBS)
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_sql(df, sf001, getattr(jobs, name.upper() + "_SQL"))


def test_approximate_summaries(spark, sf001):
    import duckdb
    q = jobs.trip_duration_quantiles_approx(spark, sf001).collect()
    assert all(r.p50 <= r.p90 <= r.p99 for r in q)
    con = duckdb.connect()
    exact = dict(con.execute(f"""
        SELECT try_strptime(split_part(start_date, ' ', 1), '%m/%d/%Y')::date, count(DISTINCT bike_id)
        FROM '{sf001}/trips.parquet' GROUP BY 1""").fetchall())
    got = jobs.distinct_bikes_per_day_approx(spark, sf001).collect()
    within5 = 0
    for r in got:
        assert r.n_bikes <= r.n_trips
        assert abs(r.n_bikes - exact[r.date]) <= 0.1 * exact[r.date]
        within5 += abs(r.n_bikes - exact[r.date]) <= 0.05 * exact[r.date]
    assert within5 >= 0.99 * len(got)


def test_rebalancing_need_running_deficit(spark):
    s = stations(spark, [(1, "A", 37.0, 20, "San Jose"), (2, "B", 37.0, 0, "San Jose")])
    rows = [(1, 60, "3/1/2021 8:05", "A", 1, "3/1/2021 8:30", "B", 2, 9, "Subscriber", None, "e"),
            (2, 60, "3/1/2021 8:10", "A", 1, "3/1/2021 8:40", "B", 2, 9, "Subscriber", None, "e"),
            (3, 60, "3/1/2021 8:50", "B", 2, "3/1/2021 9:10", "A", 1, 9, "Subscriber", None, "e"),
            (4, 60, "3/1/2021 10:00", "A", 1, "bad", "B", 2, 9, "Subscriber", None, "e"),
            (5, 60, "3/1/2021 10:01", "A", 1, "3/2/2021 0:10", "B", 2, 9, "Subscriber", None, "e"),
            (6, 60, "3/1/2021 10:02", "A", 1, "3/1/2021 10:30", "B", 2, 9, "Subscriber", None, "e")]
    t = spark.createDataFrame(rows, TRIPS)
    got = {(r.station_id, str(r.date)): (r.max_drain, r.drain_pct)
           for r in mobility.rebalancing_need(t, s).collect()}
    assert got[(1, "2021-03-01")] == (4, 20.0)
    assert got[(2, "2021-03-01")] == (0, None)


def test_upsert_job_reapplied_changes_nothing(spark, sf001):
    import tempfile

    out = tempfile.mkdtemp()
    first = sorted(map(tuple, jobs.trip_export_upsert(spark, sf001, out).collect()))
    again = sorted(map(tuple, jobs.trip_export_upsert(spark, sf001, out).collect()))
    assert first == again
    assert len(first) == len({r[0] for r in first})


def test_duration_quantiles_within_rank_error(spark, sf001):
    import bisect

    import duckdb

    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT s.landmark, t.duration FROM '{sf001}/trips.parquet' t
        JOIN '{sf001}/stations.parquet' s ON t.start_station = s.name""").fetchall()
    groups = {}
    for city, d in rows:
        groups.setdefault(city, []).append(d)
    for r in jobs.trip_duration_quantiles_approx(spark, sf001).collect():
        values = sorted(groups[r.city])
        n = len(values)
        assert r.n_trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi  # the value occurs in the group
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_typed_plus_quarantined_is_everything(spark, sf001):
    import tempfile

    out = tempfile.mkdtemp()
    typed = jobs.status_typed(spark, sf001, out).count()
    quarantined = spark.read.parquet(out + "/quarantine").count()
    assert typed + quarantined == spark.read.parquet(sf001 + "/station_status.parquet").count()
    out = tempfile.mkdtemp()
    checked = jobs.trip_validation(spark, sf001, out)
    assert checked.count() == spark.read.parquet(sf001 + "/trips.parquet").count()
    clean = spark.read.parquet(out + "/table=clean").count()
    assert clean == checked.where("problem IS NULL").count()
