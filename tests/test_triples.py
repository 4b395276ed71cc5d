import pytest

from tessellate.operators import triples as T
from tessellate.plans import triples as jobs

from helpers import assert_matches_sql

Y, C = T.YOUTH, T.CHRONIC


def tri(spark, rows):
    return spark.createDataFrame(rows, "subject string, predicate string, object string")


def youth(i, state, value, topic="Cigarette Use (Youth)", gender="Male"):
    s = f"{Y}row={i}"
    return [(s, "topicdesc", topic), (s, "data_value", value), (s, "locationdesc", state), (s, "gender", gender)]


def chronic(i, state, value, vtype="Number", unit="%", abbr="TX", question="Q1"):
    s = f"{C}row={i}"
    rows = [(s, "DataValue", value), (s, "LocationDesc", state), (s, "DataValueType", vtype),
            (s, "LocationAbbr", abbr), (s, "Question", question)]
    return rows + ([(s, "DataValueUnit", unit)] if unit else [])


def test_compare_by_state_example(spark):
    rows = youth(1, "Texas", "10") + youth(2, "Texas", "20") + chronic(1, "Texas", "1") \
        + chronic(2, "Texas", "2") + chronic(3, "Texas", "6") + chronic(4, "Ohio", "5")
    got = [tuple(r) for r in T.compare_by_state(tri(spark, rows)).collect()]
    assert got == [("Texas", 15.0, 3.0)]


def test_bad_value_nulls_the_mean(spark):
    rows = youth(1, "Texas", "10") + youth(2, "Texas", "20") + youth(3, "Texas", "n/a")
    got = T.topic_average(tri(spark, rows)).collect()
    assert [(r.cohort, r.n_values, r.avg_value) for r in got] == [("Male", 3, None)]
    skipped = T.topic_average(tri(spark, rows), skip_bad=True).collect()
    assert [r.avg_value for r in skipped] == [15.0]


def test_drilldown_halves_the_mean(spark):
    rows = chronic(1, "Texas", "10", "Crude Prevalence") + chronic(2, "Texas", "30", "Crude Prevalence") \
        + chronic(3, "Texas", "99", "Crude Prevalence", unit=None)
    got = T.question_drilldown(tri(spark, rows))
    assert [(r.location_abbr, r.n_values, r.half_avg) for r in got.collect()] == [("TX", 2, 10.0)]
    assert T.drilldown_for_region(got, "US-TX").count() == 1


def test_repeated_values_bind_once_per_combination(spark):
    s = f"{C}row=1"
    rows = chronic(1, "Texas", "10") + [(s, "DataValue", "20"), (s, "Question", "Q2")] + chronic(1, "Texas", "10")
    got = T.location_average(tri(spark, rows)).collect()
    # two values x two questions = four bindings; exact repeats count once
    assert [(r.n_values, r.avg_value) for r in got] == [(4, 15.0)]


ORACLE_JOBS = ["table_to_triples", "triple_filter", "triple_match", "topic_average", "location_average",
               "question_drilldown", "compare_by_state", "health_rank_listing", "triple_literal_audit"]


@pytest.mark.parametrize("name", ORACLE_JOBS)
def test_job_matches_sql(spark, sf001, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, name.upper() + "_SQL"))


def test_odd_tables(spark, data_root):
    import os
    odd = os.path.join(data_root, "odd")
    for name in ORACLE_JOBS:
        assert_matches_sql(getattr(jobs, name)(spark, odd), odd, getattr(jobs, name.upper() + "_SQL"))
