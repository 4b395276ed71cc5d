"""Plan checks: no Cartesian products or nested-loop joins, no Python evaluation
outside the two executor-side helpers, and column pruning at the scans."""

import pytest

from tessellate.plans import essays, mobility, triples, vision

PURE_JOBS = [
    mobility.trips_with_stations, mobility.trips_by_zip_day, mobility.trips_by_rider_city,
    mobility.trips_by_location, mobility.od_matrix, mobility.od_axis_order, mobility.trips_by_weekday,
    mobility.trips_by_day_of_month, mobility.trip_share_by_city, mobility.daily_trips_vs_average,
    mobility.trip_duration_quantiles_approx, mobility.distinct_bikes_per_day_approx,
    mobility.station_day_docks, mobility.zip_day_docks, mobility.docks_weather_table,
    triples.triple_match, triples.topic_average, triples.location_average, triples.question_drilldown,
    triples.compare_by_state, triples.health_rank_listing, vision.face_regions, vision.wink_verdict,
    vision.silence_verdict, essays.tokenize, essays.word_stats, essays.lemmatise, essays.shingles,
    essays.split_sentences, essays.essay_exact_duplicates,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PURE_JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_flagship_prunes_columns(spark, sf001):
    from tessellate.operators import mobility as ops

    df = ops.trips_by_city_month(mobility._trips(spark, sf001), mobility._stations(spark, sf001))
    plan = plan_text(df)
    assert "ReadSchema: struct<start_date:string,start_station:string>" in plan or \
        "struct<start_date:string,start_station:string>" in plan
