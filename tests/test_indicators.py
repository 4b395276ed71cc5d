import random

import numpy as np
import pytest
from helpers import assert_matches_sql

from tessellate.operators.indicators import indicator_correlation, indicator_trends
from tessellate.operators.triples import CHRONIC, HEALTH_RANK, YOUTH
from tessellate.plans import triples as jobs

SCHEMA = "subject string, predicate string, object string"


def records(prefix, rows, *predicates):
    return [(f"{prefix}row={i}", p, v) for i, row in enumerate(rows) for p, v in zip(predicates, row) if v is not None]


def test_correlations_equal_numpy(spark):
    rng = random.Random(4)
    places = [f"Place {i}" for i in range(9)]
    youth = [(t, str(rng.randint(1, 9)), p) for t in ("A", "B") for p in places for _ in range(3)] + [("A", "~", places[0]), ("flat", "2", places[1])]
    youth += [("same", "0.1", p) for p in places]
    rank = [(p, str(i * 7 % 10)) for i, p in enumerate(places)]
    chronic = [("Q", "Mean", str(rng.random()), p) for p in places[:3]] + [("R", "Mean", "1", p) for p in places[:2]]
    triples = records(YOUTH, youth, "topicdesc", "data_value", "locationdesc") + records(HEALTH_RANK, rank, "State_Name", "Rank")
    triples += records(CHRONIC, chronic, "Question", "DataValueType", "DataValue", "LocationDesc")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in indicator_correlation(spark.createDataFrame(triples + triples[:50], SCHEMA)).collect()}

    def means(rows):
        return {p: np.mean([float(v) for q, v in rows if q == p and v != "~"]) for p in {p for p, _ in rows}}

    series = {("youth", t): means([(p, v) for u, v, p in youth if u == t]) for t in ("A", "B", "same")}
    series |= {("chronic", "Q | Mean"): means([(p, v) for q, _, v, p in chronic if q == "Q"]), ("healthrank", "Rank"): means(rank)}
    want = {}
    for a, x in series.items():
        for b, y in series.items():
            if ("youth", "chronic", "healthrank").index(a[0]) < ("youth", "chronic", "healthrank").index(b[0]):
                both = sorted(x.keys() & y.keys())
                value = None if "same" in a else np.corrcoef([x[p] for p in both], [y[p] for p in both])[0, 1]
                want[*a, *b] = (len(both), value if value is None else pytest.approx(value))
    assert got == want


def test_trends(spark):
    youth = [("T", v, "Here", y) for v, y in [("10", "2016"), ("11", " 2018 "), ("13", "2018"), ("18", "2020"), ("99", "20x0"), ("?", "2021")]]
    youth += [("T", "5", "There", "2016"), ("U", "0.3", "Here", "2016"), ("U", "0.3", "Here", "2017")]
    df = spark.createDataFrame(records(YOUTH, youth, "topicdesc", "data_value", "locationdesc", "yearstart"), SCHEMA)
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in indicator_trends(df).collect()}
    assert got == {("T", "Here"): (2016, 2020, 3, pytest.approx(2.0)), ("U", "Here"): (2016, 2017, 2, 0.0)}


@pytest.mark.parametrize("job", ["indicator_correlation", "indicator_trends"])
def test_jobs_match_sql(spark, sf001, job):
    assert_matches_sql(getattr(jobs, job)(spark, sf001), sf001, getattr(jobs, f"{job.upper()}_SQL"))
