"""Model jobs: demand classifiers on the training table and the survey classifiers.

Every job writes its test predictions and saves its fitted model under ``out``
and returns a summary.  Model sizes in the defaults are the published ones;
``queries`` in the entry module passes the same settings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.operators import models as M
from tessellate.operators.drivers import column_separation
from tessellate.plans.common import load, output_dir
from tessellate.plans.mobility import docks_weather_table
from tessellate.session import reliable_checkpoint
from tessellate.sources.tables import SATISFACTION_FEATURES, satisfaction_schema

# ------------------------------------------------------------------ demand


def _features(spark: SparkSession, root: str, preset: str) -> DataFrame:
    return M.demand_features(docks_weather_table(spark, root), M.PRESETS[preset])


def demand_features(spark: SparkSession, root: str) -> DataFrame:
    """Features and binned label of every training row for each of the four presets."""
    training = reliable_checkpoint(docks_weather_table(spark, root))
    parts = [M.demand_features(training, p) for p in M.PRESETS.values()]
    return reduce(DataFrame.unionByName, parts)


def split_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable train/test split of each preset's feature rows."""
    training = reliable_checkpoint(docks_weather_table(spark, root))
    parts = [M.demand_split(M.demand_features(training, p), p).select("preset", "date", "zipcode", "split")
             for p in M.PRESETS.values()]
    return reduce(DataFrame.unionByName, parts)


def _split_vectors(spark: SparkSession, root: str, preset: str) -> tuple[DataFrame, DataFrame]:
    rows = M.demand_split(_features(spark, root, preset), M.PRESETS[preset])
    rows = reliable_checkpoint(M.assemble(rows, M.FEATURES).withColumn("label_d", F.col("label").cast("double")))
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _fit_score(spark: SparkSession, estimator, train: DataFrame, test: DataFrame, base: str, name: str,
               name_col: str) -> DataFrame:
    model = estimator.fit(train)
    model.write().overwrite().save(f"{base}/model_{name}")
    preds = model.transform(test).select("date", "zipcode", "label", F.col("prediction").cast("int").alias("prediction"))
    preds.write.mode("overwrite").parquet(f"{base}/predictions_{name}")
    written = spark.read.parquet(f"{base}/predictions_{name}")
    return M.classification_summary(spark, train, written, name_col, name)


def _tree(max_depth: int, max_bins: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="features", labelCol="label_d", impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, seed=42)


def demand_tree_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decision tree (Gini, depth 6, 100 bins) on the tree preset: test accuracy against the baseline."""
    base = output_dir(spark, "demand_tree_job", out)
    train, test = _split_vectors(spark, root, "tree")
    return _fit_score(spark, _tree(6, 100), train, test, base, "tree", "preset")


def demand_forest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Three-tree random forest (depth 6, 100 bins, automatic feature subsets) on the forest preset."""
    base = output_dir(spark, "demand_forest_job", out)
    train, test = _split_vectors(spark, root, "forest")
    rf = RandomForestClassifier(featuresCol="features", labelCol="label_d", numTrees=3, maxDepth=6, maxBins=100,
                                impurity="gini", featureSubsetStrategy="auto", seed=42)
    return _fit_score(spark, rf, train, test, base, "forest", "preset")


def demand_boosting_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One-vs-rest boosted trees (8 rounds, depth 3) for the many-valued boosting preset label."""
    base = output_dir(spark, "demand_boosting_job", out)
    train, test = _split_vectors(spark, root, "boosting")
    gbt = GBTClassifier(maxIter=8, maxDepth=3, seed=42)
    ovr = OneVsRest(classifier=gbt, featuresCol="features", labelCol="label_d", parallelism=4)
    return _fit_score(spark, ovr, train, test, base, "boosting", "preset")


def demand_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial naive Bayes parameters (smoothing 0.5) over all tree_bayes feature rows."""
    return M.naive_bayes_parameters(_features(spark, root, "tree_bayes"), 0.5)


def demand_tree_bayes_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tree (depth 5, 30 bins) and naive Bayes on the same 90/10 split, scored on the same test rows."""
    base = output_dir(spark, "demand_tree_bayes_job", out)
    train, test = _split_vectors(spark, root, "tree_bayes")
    train.select("date", "zipcode", *M.FEATURES, "label").orderBy("date", "zipcode").show(5)
    nb = NaiveBayes(featuresCol="features", labelCol="label_d", smoothing=0.5, modelType="multinomial")
    tree = _fit_score(spark, _tree(5, 30), train, test, base, "tree", "model")
    bayes = _fit_score(spark, nb, train, test, base, "bayes", "model")
    return tree.unionByName(bayes)


def predict_demand(spark: SparkSession, root: str, scenarios: DataFrame, out: str | None = None) -> DataFrame:
    """Score a table of weather scenarios with the demand tree trained on ``root``'s data.

    ``scenarios`` holds ``scenario_id, zipcode, temp, dewpoint, humidity, event``
    with raw values; each is binned exactly like the tree preset's training rows
    and the predicted class is scaled back to a dock count with the preset's
    label width.
    """
    base = output_dir(spark, "predict_demand", out)
    preset = M.PRESETS["tree"]
    train, _ = _split_vectors(spark, root, "tree")
    model = _tree(6, 100).fit(train)
    model.write().overwrite().save(f"{base}/model_tree")
    scored = model.transform(M.assemble(M.scenario_features(scenarios, preset), M.FEATURES))
    cls = F.col("prediction").cast("int")
    return scored.select("scenario_id", "zipcode", "temp", "dewpoint", "humidity", "event",
                         cls.alias("predicted_class"),
                         (cls.cast("bigint") * F.lit(preset.label_width)).alias("predicted_count"))


# ------------------------------------------------------------- satisfaction


def _survey(spark: SparkSession, root: str) -> DataFrame:
    schema = satisfaction_schema(spark, root)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/satisfaction.parquet")


def satisfaction_split(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 60/20/20 train/valid/test split of survey rows (seed 1234)."""
    return M.satisfaction_split(_survey(spark, root).select("id")).select("id", "split")


def satisfaction_pca(spark: SparkSession, root: str) -> DataFrame:
    """Ten principal components of the standardised survey features over all rows."""
    rows = _survey(spark, root)
    std = M.Standardiser(SATISFACTION_FEATURES).fit(rows)
    z = reliable_checkpoint(std.transform(rows, ["id", "target"]))
    comps = M.Components(10).fit(z)
    return comps.transform(z, ["id", F.col("target").cast("int").alias("target")]) \
        .select("id", *M.PC_COLUMNS, "target")


def _components(spark: SparkSession, root: str) -> DataFrame:
    """pc columns fitted on train rows only and applied to all rows, with split and target."""
    rows = M.satisfaction_split(_survey(spark, root))
    train = rows.where(F.col("split") == "train")
    std = M.Standardiser(SATISFACTION_FEATURES).fit(train)
    z = reliable_checkpoint(std.transform(rows, ["id", "split", "target"]))
    comps = M.Components(10).fit(z.where(F.col("split") == "train"))
    pcs = comps.transform(z, ["id", "split", "target"])
    pcs = M.index_label(M.assemble(pcs, M.PC_COLUMNS), "target")
    return reliable_checkpoint(pcs)


def _neural_net(max_iter: int = 100, hidden: int = 500) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(layers=[10, hidden, hidden, 2], maxIter=max_iter, tol=1e-6,
                                          seed=1234, blockSize=128)


def _boosting(max_iter: int = 200, depth: int = 10) -> GBTClassifier:
    return GBTClassifier(maxIter=max_iter, stepSize=0.3, maxDepth=depth, subsamplingRate=0.7,
                         featureSubsetStrategy="0.7", validationIndicatorCol="is_valid", validationTol=0.01,
                         seed=2000000)


def _forest(trees: int = 200) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=trees, seed=1000000)


def _validation_mse(model, valid: DataFrame) -> float:
    scored = model.transform(valid)
    err = M.positive_score(scored) - F.col("label")
    return scored.agg(F.avg(err * err).alias("mse")).first()["mse"]


def _fit_network_early_stopping(estimator: MultilayerPerceptronClassifier, train: DataFrame, valid: DataFrame,
                                epochs: int = 100, chunk: int = 10, tol: float = 0.01, patience: int = 2):
    """Train in chunks of ``chunk`` iterations, warm-starting from the previous weights,
    and stop once validation mean squared error has improved by less than ``tol``
    for ``patience`` chunks in a row (at most ``epochs`` iterations)."""
    best_model, best_mse, weights, stalls = None, None, None, 0
    for _ in range(max(1, epochs // chunk)):
        est = estimator.copy().setMaxIter(chunk)
        if weights is not None:
            est = est.setInitialWeights(weights)
        model = est.fit(train)
        weights = model.weights
        mse = _validation_mse(model, valid)
        if best_mse is None or mse < best_mse:
            best_model = model
        stalls = stalls + 1 if best_mse is not None and best_mse - mse < tol else 0
        best_mse = mse if best_mse is None else min(best_mse, mse)
        if stalls >= patience:
            break
    return best_model


def _train_model(spark: SparkSession, pcs: DataFrame, name: str, estimator, base: str) -> DataFrame:
    train = pcs.where(F.col("split") == "train")
    fit_rows = train
    if name == "boosting":
        fit_rows = pcs.where(F.col("split").isin("train", "valid")).withColumn(
            "is_valid", F.col("split") == "valid")
    if name == "neural_net":
        model = _fit_network_early_stopping(estimator, train, pcs.where(F.col("split") == "valid"))
    else:
        model = estimator.fit(fit_rows)
    model.write().overwrite().save(f"{base}/model_{name}")
    # The decision threshold is chosen on the validation rows; the classes are
    # unbalanced, so 0.5 is rarely the most accurate cut.
    threshold = M.tune_threshold(model.transform(pcs.where(F.col("split") == "valid")))
    test = pcs.where(F.col("split") == "test")
    preds = M.apply_threshold(model.transform(test), threshold).select("id", "target", "prediction", "probability")
    preds.write.mode("overwrite").parquet(f"{base}/predictions_{name}")
    written = spark.read.parquet(f"{base}/predictions_{name}")
    return M.binary_summary(spark, name, train.count(), written)


def satisfaction_neural_net(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Two hidden layers of 500 sigmoid units on the ten components, stopped early on validation error."""
    base = output_dir(spark, "satisfaction_neural_net", out)
    return _train_model(spark, _components(spark, root), "neural_net", _neural_net(), base)


def satisfaction_boosting(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Boosted trees (up to 200, rate 0.3, depth 10, sampling 0.7) stopped early on the validation rows."""
    base = output_dir(spark, "satisfaction_boosting", out)
    return _train_model(spark, _components(spark, root), "boosting", _boosting(), base)


def satisfaction_forest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A 200-tree random forest on the ten components."""
    base = output_dir(spark, "satisfaction_forest", out)
    return _train_model(spark, _components(spark, root), "forest", _forest(), base)


def satisfaction_models_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole survey job: the three classifiers on the same components and test rows."""
    base = output_dir(spark, "satisfaction_models_job", out)
    pcs = _components(spark, root)
    parts = [_train_model(spark, pcs, "neural_net", _neural_net(), base),
             _train_model(spark, pcs, "boosting", _boosting(), base),
             _train_model(spark, pcs, "forest", _forest(), base)]
    return reduce(DataFrame.unionByName, parts)


def satisfaction_cross_validate(spark: SparkSession, root: str, folds: int = 10) -> DataFrame:
    """Per-fold accuracy of the forest configuration over the survey training rows.

    A row's fold depends only on its id.  Each fold is scored by a forest trained
    on the other nine.
    """
    pcs = _components(spark, root).where(F.col("split") == "train")
    pcs = reliable_checkpoint(
        pcs.withColumn("fold", (F.pmod(F.xxhash64(F.lit(77), F.col("id")), F.lit(folds)) + 1).cast("int")))
    rows = []
    for k in range(1, folds + 1):
        model = _forest().fit(pcs.where(F.col("fold") != k))
        scored = model.transform(pcs.where(F.col("fold") == k))
        rows.append(scored.agg(
            F.lit(k).cast("int").alias("fold"), F.count(F.lit(1)).alias("n_rows"),
            (F.avg((F.col("prediction") == F.col("label")).cast("double")) * 100).alias("accuracy"),
            (F.avg((F.col("label") == 0).cast("double")) * 100).alias("baseline")))
    return reduce(DataFrame.unionByName, rows)


DEMAND_NAIVE_BAYES_SQL = """
WITH st AS (
  SELECT try_strptime(date, '%m/%d/%Y')::date AS date, zip_code AS zipcode,
         CASE WHEN regexp_full_match(trim(mean_temperature_f), '[+-]?[0-9]+') THEN TRY_CAST(trim(mean_temperature_f) AS BIGINT) END AS temp,
         CASE WHEN regexp_full_match(trim(mean_dew_point_f), '[+-]?[0-9]+') THEN TRY_CAST(trim(mean_dew_point_f) AS BIGINT) END AS dewpoint,
         CASE WHEN regexp_full_match(trim(mean_humidity), '[+-]?[0-9]+') THEN TRY_CAST(trim(mean_humidity) AS BIGINT) END AS humidity,
         events AS event
  FROM (SELECT DISTINCT * FROM weather) WHERE date <> 'date'),
r AS (SELECT station_id, docks_available,
             coalesce(try_strptime(time, '%Y/%m/%d %H:%M:%S.%f'), try_strptime(time, '%Y/%m/%d %H:%M:%S')) AS ts
      FROM station_status),
sd AS (SELECT station_id, CAST(ts AS DATE) AS date, floor(sum(docks_available) / count(*)) AS docks
       FROM r WHERE ts IS NOT NULL AND docks_available IS NOT NULL GROUP BY 1, 2),
zd AS (SELECT sd.date, CASE s.landmark WHEN 'Mountain View' THEN '94041' WHEN 'Palo Alto' THEN '94301'
              WHEN 'Redwood City' THEN '94063' WHEN 'San Jose' THEN '95113' WHEN 'San Francisco' THEN '94107' END AS zipcode,
              sum(sd.docks) AS count
       FROM sd JOIN stations s ON sd.station_id = s.station_id GROUP BY 1, 2),
f AS (SELECT CAST(zd.zipcode AS INTEGER) AS f0, coalesce(floor(st.temp / 10), 0) AS f1,
             coalesce(floor(st.dewpoint / 10), 0) AS f2,
             CASE st.event WHEN 'Fog' THEN 1 WHEN 'Fog-Rain' THEN 1 WHEN 'Rain' THEN 2
                           WHEN 'Rain-Thunderstorm' THEN 2 ELSE 0 END AS f3,
             CAST(floor(zd.count / 100) AS INTEGER) AS label
      FROM zd JOIN st ON zd.date = st.date AND zd.zipcode = st.zipcode WHERE st.humidity IS NOT NULL),
per AS (SELECT label, count(*) AS n_c, sum(f0) AS s0, sum(f1) AS s1, sum(f2) AS s2, sum(f3) AS s3 FROM f GROUP BY 1),
tot AS (SELECT sum(n_c) AS n, count(*) AS k FROM per)
SELECT label, CAST(j AS INTEGER) AS feature, ln((n_c + 0.5) / (n + k * 0.5)) AS log_prior,
       ln(([s0, s1, s2, s3][j + 1] + 0.5) / (s0 + s1 + s2 + s3 + 4 * 0.5)) AS log_theta
FROM per, tot, (SELECT unnest([0, 1, 2, 3]) AS j)
"""


def _demand_features_sql() -> str:
    from tessellate.plans.mobility import DOCKS_WEATHER_DAILY_SQL

    parts = []
    for p in M.PRESETS.values():
        fine = "WHEN 'Fog' THEN 1 WHEN 'Fog-Rain' THEN 2 WHEN 'Rain' THEN 3 WHEN 'Rain-Thunderstorm' THEN 4"
        coarse = "WHEN 'Fog' THEN 1 WHEN 'Fog-Rain' THEN 1 WHEN 'Rain' THEN 2 WHEN 'Rain-Thunderstorm' THEN 2"
        parts.append(f"""
SELECT '{p.name}' AS preset, date, zipcode, TRY_CAST(zipcode AS INTEGER) AS zip,
       CAST(coalesce(floor(temp / {p.temp_width}), 0) AS INTEGER) AS temp_bin,
       CAST(coalesce(floor({p.moisture} / {p.moisture_width}), 0) AS INTEGER) AS moisture_bin,
       CAST(CASE event {coarse if p.coarse_events else fine} ELSE 0 END AS INTEGER) AS event_code,
       CAST(floor(count / {p.label_width}) AS INTEGER) AS label
FROM t WHERE humidity IS NOT NULL""")
    return f"WITH t AS ({DOCKS_WEATHER_DAILY_SQL})" + " UNION ALL ".join(parts)


DEMAND_FEATURES_SQL = _demand_features_sql()


def satisfaction_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Which survey columns tell unsatisfied customers from satisfied ones, and in which direction."""
    found = column_separation(load(spark, root, "satisfaction"), SATISFACTION_FEATURES)
    return found.withColumnsRenamed({"n_positive": "n_unsatisfied", "n_negative": "n_satisfied"})


SATISFACTION_DRIVERS_SQL = """
WITH c AS (UNPIVOT (SELECT target, COLUMNS('var_.*')::DOUBLE + 0.0 FROM satisfaction) ON COLUMNS('var_.*') INTO NAME name VALUE value),
n AS (SELECT name, value, count(*) FILTER (target = 1) AS high, count(*) FILTER (target = 0) AS low FROM c WHERE NOT isnan(value) GROUP BY 1, 2),
b AS (SELECT *, high * (sum(low) OVER (PARTITION BY name ORDER BY value) - low / 2) AS larger FROM n)
SELECT name, CAST(sum(high) AS BIGINT) AS n_unsatisfied, CAST(sum(low) AS BIGINT) AS n_satisfied,
       sum(larger) / nullif(sum(high)::DOUBLE * sum(low), 0) AS separation
FROM b GROUP BY 1
"""
