import numpy as np
import pytest
from pyspark.sql import functions as F


def test_survey_components_laws(spark, sf001):
    from tessellate.plans import models as jobs

    rows = jobs.satisfaction_pca(spark, sf001).orderBy("id").collect()
    x = np.array([[r[f"pc_{j:02d}"] for j in range(1, 11)] for r in rows])
    assert np.allclose(x.mean(0), 0, atol=1e-9)
    cov = np.cov(x, rowvar=False)
    assert np.allclose(cov - np.diag(np.diag(cov)), 0, atol=1e-6)
    assert all(np.diff(np.diag(cov)) <= 1e-9)


def test_demand_tree_job_checks(spark, sf001):
    import tempfile

    from tessellate.plans import models as jobs

    r = jobs.demand_tree_job(spark, sf001, tempfile.mkdtemp()).first()
    n = jobs.demand_features(spark, sf001).where(F.col("preset") == "tree").count()
    assert r.n_train + r.n_test == n
    assert r.accuracy >= r.baseline - 5


def test_feature_jobs_match_sql(spark, sf001):
    from helpers import assert_matches_sql
    from tessellate.plans import models as jobs

    assert_matches_sql(jobs.demand_features(spark, sf001), sf001, jobs.DEMAND_FEATURES_SQL)
    assert_matches_sql(jobs.demand_naive_bayes(spark, sf001), sf001, jobs.DEMAND_NAIVE_BAYES_SQL)


def test_cross_validation_folds(spark, sf001):
    from tessellate.plans import models as jobs

    folds = jobs.satisfaction_cross_validate(spark, sf001).collect()
    n_train = jobs.satisfaction_split(spark, sf001).where(F.col("split") == "train").count()
    sizes = [r.n_rows for r in folds]
    assert sorted(r.fold for r in folds) == list(range(1, 11))
    assert sum(sizes) == n_train
    assert max(sizes) - min(sizes) <= 3 * np.sqrt(n_train / 10)
    assert np.mean([r.accuracy for r in folds]) >= np.mean([r.baseline for r in folds]) - 1
SURVEY_JOBS = {"satisfaction_neural_net": ["neural_net"], "satisfaction_boosting": ["boosting"], "satisfaction_forest": ["forest"],
               "satisfaction_models_job": ["neural_net", "boosting", "forest"]}


def written_accuracy(spark, out, name, label):
    from tessellate.sources.storage import exists

    assert exists(spark, f"{out}/model_{name}")
    rows = spark.read.parquet(f"{out}/predictions_{name}").collect()
    return len(rows), 100 * sum(r[label] == r["prediction"] for r in rows) / len(rows)


@pytest.mark.parametrize("job", SURVEY_JOBS)
def test_survey_models_reach_their_bound(spark, sf001, tmp_path, job):
    from tessellate.plans import models as jobs

    rows = getattr(jobs, job)(spark, sf001, str(tmp_path)).collect()
    assert [r.model for r in rows] == SURVEY_JOBS[job] and len({r.n_test for r in rows}) == 1
    for r in rows:
        assert written_accuracy(spark, tmp_path, r.model, "target") == (r.n_test, pytest.approx(r.accuracy))
        assert r.accuracy >= r.baseline - 1 and r.auc > 0.55
