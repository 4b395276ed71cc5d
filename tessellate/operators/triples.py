"""Aggregate queries over subject-predicate-object tables.

A record is a subject; its fields are triples.  Binding several predicates of a
subject is done with one shuffle on ``subject``: each subject's triples are
gathered into one small set per predicate (``collect_set``, which also ignores
exact repeated triples), and a subject binds once per combination of values -
the join semantics of a basic graph pattern - without self-joining the table
once per predicate.  A subject's fields are few, so every group is small.

Means follow the dashboard's SPARQL semantics: a group's mean is null when any
of its values is not a number, unless ``skip_bad=True``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellate.functions import is_decimal_literal, numeric_literal, region_state_code

YOUTH = "http://data.example.org/youth.csv#"
CHRONIC = "http://data.example.org/chronic.csv#"
HEALTH_RANK = "http://data.example.org/healthrank.csv#"

# Cohorts of the youth survey dashboard: (cohort name, predicate, object).
YOUTH_COHORTS = [
    ("Male", "gender", "Male"),
    ("Female", "gender", "Female"),
    ("Middle School", "education", "Middle School"),
    ("High School", "education", "High School"),
]


def distinct_triples(triples: DataFrame) -> DataFrame:
    """Each triple once; exact repeats are ignored."""
    return triples.dropDuplicates(["subject", "predicate", "object"])


def triple_filter(triples: DataFrame, predicate: str, values: list[str] | str) -> DataFrame:
    """Distinct triples of ``predicate`` whose object equals the literal or one of the list."""
    vals = [values] if isinstance(values, str) else list(values)
    return distinct_triples(
        triples.where((F.col("predicate") == predicate) & F.col("object").isin(vals)))


def _value_sets(triples: DataFrame, prefix: str, predicates: list[str],
                conditions: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per subject of ``prefix`` with the set of objects of each predicate.

    ``conditions`` keeps only objects equal to one of the given literals for that
    predicate.  Subjects missing any predicate (after conditions) drop out.
    """
    conditions = conditions or {}
    scoped = triples.where(F.col("subject").startswith(prefix) & F.col("predicate").isin(predicates))
    aggs = []
    for p in predicates:
        cond = F.col("predicate") == p
        if p in conditions:
            cond = cond & F.col("object").isin(conditions[p])
        aggs.append(F.collect_set(F.when(cond, F.col("object"))).alias(p))
    sets = scoped.groupBy("subject").agg(*aggs)
    present = reduce(lambda a, b: a & b, [F.size(F.col(p)) > 0 for p in predicates])
    return sets.where(present)


def triple_match(triples: DataFrame, prefix: str, patterns: dict[str, str],
                 conditions: dict[str, list[str]] | None = None) -> DataFrame:
    """Bind the predicates of ``patterns`` (predicate -> output column) per subject.

    One output row per binding: a subject with two values of one predicate binds
    once per combination; a subject missing a predicate drops out.
    """
    preds = list(patterns)
    rows = _value_sets(triples, prefix, preds, conditions)
    for p in preds:
        rows = rows.withColumn(p, F.explode(p))
    return rows.select("subject", *[F.col(p).alias(out) for p, out in patterns.items()])


CHRONIC_RECORD = {
    "Question": "question",
    "LocationDesc": "location",
    "LocationAbbr": "location_abbr",
    "DataValue": "value",
    "DataValueUnit": "unit",
    "DataValueType": "value_type",
}


def chronic_records(triples: DataFrame) -> DataFrame:
    """The chronic indicator records as a table of stored text."""
    return triple_match(triples, CHRONIC, CHRONIC_RECORD)


def _weighted_mean(values: DataFrame, keys: list[str], skip_bad: bool) -> DataFrame:
    """Group mean of text values with a binding weight ``_w``.

    ``n_values`` counts bindings; the mean is null when any binding's value is not
    a decimal number (or, with ``skip_bad``, the mean of the numeric ones).
    """
    num = numeric_literal("_v")
    good = is_decimal_literal("_v")
    w = F.col("_w")
    agg = values.groupBy(*keys).agg(
        F.sum(w).alias("n_values"),
        F.sum(F.when(~good, w).otherwise(F.lit(0))).alias("_bad"),
        F.sum(F.when(good, w * num)).alias("_sum"),
        F.sum(F.when(good, w)).alias("_n_good"),
    )
    mean = F.col("_sum") / F.col("_n_good")
    avg = mean if skip_bad else F.when(F.col("_bad") == 0, mean)
    return agg.select(*keys, "n_values", avg.alias("avg_value"))


def _bindings(sets: DataFrame, explode_cols: list[str], weight_cols: list[str]) -> DataFrame:
    """Explode grouping predicates; other predicates only multiply the binding weight."""
    rows = sets
    for c in explode_cols:
        rows = rows.withColumn(c, F.explode(c))
    weight: Column = reduce(lambda a, b: a * b, [F.size(c).cast("bigint") for c in weight_cols],
                            F.lit(1).cast("bigint"))
    return rows.withColumn("_w", weight)


def topic_average(triples: DataFrame, cohorts: list[tuple[str, str, str]] | None = None,
                  skip_bad: bool = False) -> DataFrame:
    """Mean youth survey value per cohort and topic."""
    cohorts = cohorts or YOUTH_COHORTS
    cohort_preds = sorted({p for _, p, _ in cohorts})
    preds = cohort_preds + ["topicdesc", "data_value"]
    scoped = triples.where(F.col("subject").startswith(YOUTH) & F.col("predicate").isin(preds))
    aggs = [F.collect_set(F.when(F.col("predicate") == p, F.col("object"))).alias(p) for p in preds]
    sets = scoped.groupBy("subject").agg(*aggs).where(
        (F.size("topicdesc") > 0) & (F.size("data_value") > 0))
    cohort_of = F.array_compact(F.array(*[
        F.when(F.array_contains(F.col(p), o), F.lit(name)) for name, p, o in cohorts]))
    rows = (sets.withColumn("cohort", F.explode(cohort_of))
            .withColumn("topic", F.explode("topicdesc"))
            .withColumn("_v", F.explode("data_value"))
            .withColumn("_w", F.lit(1).cast("bigint")))
    return _weighted_mean(rows, ["cohort", "topic"], skip_bad)


def location_average(triples: DataFrame, value_type: str = "Number", skip_bad: bool = False) -> DataFrame:
    """Mean chronic value per location over records of one value type with a question and unit."""
    preds = ["Question", "LocationDesc", "DataValue", "DataValueUnit", "DataValueType"]
    sets = _value_sets(triples, CHRONIC, preds, {"DataValueType": [value_type]})
    rows = _bindings(sets, ["LocationDesc", "DataValue"], ["Question", "DataValueUnit", "DataValueType"])
    rows = rows.select(F.col("LocationDesc").alias("location"), F.col("DataValue").alias("_v"), "_w")
    return _weighted_mean(rows, ["location"], skip_bad)


def question_drilldown(triples: DataFrame, value_type: str = "Crude Prevalence",
                       skip_bad: bool = False) -> DataFrame:
    """Half the mean value per location code and question, for one value type."""
    preds = ["Question", "LocationAbbr", "DataValue", "DataValueUnit", "DataValueType"]
    sets = _value_sets(triples, CHRONIC, preds, {"DataValueType": [value_type]})
    rows = _bindings(sets, ["LocationAbbr", "Question", "DataValue"], ["DataValueUnit", "DataValueType"])
    rows = rows.select(F.col("LocationAbbr").alias("location_abbr"), F.col("Question").alias("question"),
                       F.col("DataValue").alias("_v"), "_w")
    means = _weighted_mean(rows, ["location_abbr", "question"], skip_bad)
    return means.select("location_abbr", "question", "n_values",
                        (F.col("avg_value") / F.lit(2.0)).alias("half_avg"))


def drilldown_for_region(drilldown: DataFrame, region_code: str) -> DataFrame:
    """Rows of :func:`question_drilldown` for a region code such as ``US-TX``."""
    code = region_state_code(F.lit(region_code))
    return drilldown.where(F.col("location_abbr") == code)


def compare_by_state(triples: DataFrame, topic: str = "Cigarette Use (Youth)",
                     value_type: str = "Number", skip_bad: bool = False) -> DataFrame:
    """Per state on both sides: mean youth value for ``topic`` and mean chronic value.

    Each side is averaged per state before the join, so the join meets one row
    per state instead of the fan-out of every youth record with every chronic one
    (the means are the same).
    """
    youth_sets = _value_sets(triples, YOUTH, ["topicdesc", "data_value", "locationdesc"],
                             {"topicdesc": [topic]})
    youth = _bindings(youth_sets, ["locationdesc", "data_value"], ["topicdesc"]).select(
        F.col("locationdesc").alias("state"), F.col("data_value").alias("_v"), "_w")
    youth_avg = _weighted_mean(youth, ["state"], skip_bad).select(
        "state", F.col("avg_value").alias("youth_avg"))
    chronic_sets = _value_sets(triples, CHRONIC, ["DataValueType", "DataValue", "LocationDesc"],
                               {"DataValueType": [value_type]})
    chronic = _bindings(chronic_sets, ["LocationDesc", "DataValue"], ["DataValueType"]).select(
        F.col("LocationDesc").alias("state"), F.col("DataValue").alias("_v"), "_w")
    chronic_avg = _weighted_mean(chronic, ["state"], skip_bad).select(
        "state", F.col("avg_value").alias("chronic_avg"))
    return youth_avg.join(chronic_avg, "state", "inner")


def health_rank_listing(triples: DataFrame) -> DataFrame:
    """Distinct (state, stored rank) pairs numbered by state, then rank."""
    pairs = triple_match(triples, HEALTH_RANK, {"State_Name": "state", "Rank": "rank"}) \
        .select("state", "rank").distinct()
    w = Window.orderBy("state", "rank")
    return pairs.select(F.row_number().over(w).cast("int").alias("position"), "state", "rank")


AUDITED_PREDICATES = ["data_value", "yearstart", "DataValue", "YearStart", "Rank"]


def _audited(triples: DataFrame, predicates: list[str]) -> DataFrame:
    return (distinct_triples(triples.where(F.col("predicate").isin(predicates)))
            .withColumn("dataset", F.substring_index("subject", "#", 1))
            .withColumn("numeric", is_decimal_literal("object")))


def triple_literal_audit(triples: DataFrame, predicates: list[str] | None = None) -> DataFrame:
    """Per dataset and numeric predicate: literals that are and are not numbers."""
    rows = _audited(triples, predicates or AUDITED_PREDICATES)
    agg = rows.groupBy("dataset", "predicate").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count(F.when(F.col("numeric"), F.lit(1))).alias("n_numeric"))
    return agg.withColumn("n_bad", F.col("n_values") - F.col("n_numeric"))


def non_numeric_literals(triples: DataFrame, predicates: list[str] | None = None) -> DataFrame:
    """The literals of audited predicates that are not numbers, with their subjects."""
    rows = _audited(triples, predicates or AUDITED_PREDICATES)
    return rows.where(~F.col("numeric")).select("dataset", "subject", "predicate", "object")


def table_to_triples(df: DataFrame, id_col: str) -> DataFrame:
    """Expose a table as triples: subject = id text, one predicate per other column.

    Values become text (dates ``yyyy-MM-dd``, numbers in decimal); null values
    give no triple.
    """
    cols = [c for c in df.columns if c != id_col]
    wide = df.select(F.col(id_col).cast("string").alias("subject"),
                     *[F.col(c).cast("string").alias(c) for c in cols])
    long = wide.unpivot("subject", cols, "predicate", "object")
    return long.where(F.col("object").isNotNull())
