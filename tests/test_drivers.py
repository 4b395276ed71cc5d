import math
import random

import pytest
from helpers import assert_matches_sql

from tessellate.operators import drivers
from tessellate.operators.drivers import column_separation
from tessellate.plans import models as jobs


@pytest.mark.parametrize("ranges", [64, 3])
def test_equals_comparing_all_pairs(spark, monkeypatch, ranges):
    monkeypatch.setattr(drivers, "RANGES", ranges)
    rng = random.Random(2)
    pick = lambda: rng.choice([None, math.nan, -999999.0, 0.0, -0.0, 1.0, 2.5, rng.random()])
    rows = [(rng.choice([0, 0, 1, None]), pick(), rng.randint(0, 3), None, 5.0 if i else None) for i in range(300)]
    df = spark.createDataFrame(rows, "target int, `a b` double, b int, none double, flat double")
    got = {r["name"]: tuple(r)[1:] for r in column_separation(df, df.columns[1:]).collect()}
    for at, name in enumerate(df.columns[1:], 1):
        high, low = ([r[at] for r in rows if r[0] == side and r[at] is not None and r[at] == r[at]] for side in (1, 0))
        wins = sum((a > b) + (a == b) / 2 for a in high for b in low)
        assert got[name] == (len(high), len(low), pytest.approx(wins / len(high) / len(low)) if high and low else None)


def test_job_matches_sql(spark, sf001):
    assert_matches_sql(jobs.satisfaction_drivers(spark, sf001), sf001, jobs.SATISFACTION_DRIVERS_SQL)
