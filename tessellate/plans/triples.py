"""Health-statistics jobs over the subject-predicate-object table.

``*_SQL`` constants state the same results in SQL over the raw ``triples`` view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.operators import indicators
from tessellate.operators import triples as T
from tessellate.plans.common import load, output_dir
from tessellate.plans.common import typed as _typed
from tessellate.plans.mobility import _stations


def _triples(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "triples")


def table_to_triples(spark: SparkSession, root: str) -> DataFrame:
    """The station table as triples, one predicate per column."""
    return T.table_to_triples(_stations(spark, root), "station_id")


TABLE_TO_TRIPLES_SQL = """
SELECT * FROM (
  SELECT CAST(station_id AS VARCHAR) AS subject, 'name' AS predicate, name AS object FROM stations
  UNION ALL SELECT CAST(station_id AS VARCHAR), 'lat', CAST(lat AS VARCHAR) FROM stations
  UNION ALL SELECT CAST(station_id AS VARCHAR), 'lon', CAST(lon AS VARCHAR) FROM stations
  UNION ALL SELECT CAST(station_id AS VARCHAR), 'dockcount', CAST(dockcount AS VARCHAR) FROM stations
  UNION ALL SELECT CAST(station_id AS VARCHAR), 'landmark', landmark FROM stations
  UNION ALL SELECT CAST(station_id AS VARCHAR), 'installation', strftime(installation, '%Y-%m-%d') FROM stations
) WHERE object IS NOT NULL
"""


def triple_filter(spark: SparkSession, root: str) -> DataFrame:
    """Distinct value-type triples equal to Number or Crude Prevalence."""
    return T.triple_filter(_triples(spark, root), "DataValueType", ["Number", "Crude Prevalence"])


TRIPLE_FILTER_SQL = """
SELECT DISTINCT subject, predicate, object FROM triples
WHERE predicate = 'DataValueType' AND object IN ('Number', 'Crude Prevalence')
"""


def triple_match(spark: SparkSession, root: str) -> DataFrame:
    """The chronic indicator records as a table (one row per binding)."""
    return T.chronic_records(_triples(spark, root))


def _binding_sql(prefix: str, preds: list[str], where: dict[str, str] | None = None) -> str:
    """Basic-graph-pattern join of distinct triples: one column per predicate."""
    where = where or {}
    parts = []
    for i, p in enumerate(preds):
        cond = f" AND object = '{where[p]}'" if p in where else ""
        parts.append(f"(SELECT subject, object AS \"{p}\" FROM d WHERE predicate = '{p}'{cond}) t{i}")
    sql = f"WITH d AS (SELECT DISTINCT * FROM triples WHERE starts_with(subject, '{prefix}')) SELECT t0.subject"
    sql += "".join(f", t{i}.\"{p}\"" for i, p in enumerate(preds)) + " FROM " + parts[0]
    for i in range(1, len(parts)):
        sql += f" JOIN {parts[i]} ON t{i}.subject = t0.subject"
    return sql


TRIPLE_MATCH_SQL = f"""
SELECT subject, "Question" AS question, "LocationDesc" AS location, "LocationAbbr" AS location_abbr,
       "DataValue" AS value, "DataValueUnit" AS unit, "DataValueType" AS value_type
FROM ({_binding_sql(T.CHRONIC, list(T.CHRONIC_RECORD))})
"""

_NUMERIC_SQL = "regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"
_MEAN_SQL = (f"CASE WHEN bool_and(coalesce({_NUMERIC_SQL.format(c='v')}, false)) "
             "THEN avg(TRY_CAST(trim(v) AS DOUBLE)) END")


def topic_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean youth value per cohort and topic (null when a value is not a number)."""
    return _typed(T.topic_average(_triples(spark, root)),
                  "cohort string, topic string, n_values bigint, avg_value double")


TOPIC_AVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS cohort, topicdesc AS topic, CAST(count(*) AS BIGINT) AS n_values,
       {_MEAN_SQL} AS avg_value
FROM (SELECT topicdesc, data_value AS v FROM ({_binding_sql(T.YOUTH, [p, 'topicdesc', 'data_value'], {p: o})}))
GROUP BY 2""" for name, p, o in T.YOUTH_COHORTS)


def location_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean chronic Number value per location."""
    return _typed(T.location_average(_triples(spark, root)),
                  "location string, n_values bigint, avg_value double")


LOCATION_AVERAGE_SQL = f"""
SELECT "LocationDesc" AS location, CAST(count(*) AS BIGINT) AS n_values, {_MEAN_SQL} AS avg_value
FROM (SELECT "LocationDesc", "DataValue" AS v FROM ({_binding_sql(
    T.CHRONIC, ['Question', 'LocationDesc', 'DataValue', 'DataValueUnit', 'DataValueType'],
    {'DataValueType': 'Number'})}))
GROUP BY 1
"""


def question_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Half the mean crude prevalence per location code and question."""
    return _typed(T.question_drilldown(_triples(spark, root)),
                  "location_abbr string, question string, n_values bigint, half_avg double")


QUESTION_DRILLDOWN_SQL = f"""
SELECT "LocationAbbr" AS location_abbr, "Question" AS question, CAST(count(*) AS BIGINT) AS n_values,
       ({_MEAN_SQL}) / 2 AS half_avg
FROM (SELECT "LocationAbbr", "Question", "DataValue" AS v FROM ({_binding_sql(
    T.CHRONIC, ['Question', 'LocationAbbr', 'DataValue', 'DataValueUnit', 'DataValueType'],
    {'DataValueType': 'Crude Prevalence'})}))
GROUP BY 1, 2
"""


def compare_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state on both sides: youth cigarette-use mean beside the chronic Number mean."""
    return _typed(T.compare_by_state(_triples(spark, root)), "state string, youth_avg double, chronic_avg double")


COMPARE_BY_STATE_SQL = f"""
WITH y AS (
  SELECT locationdesc AS state, {_MEAN_SQL} AS youth_avg
  FROM (SELECT locationdesc, data_value AS v FROM ({_binding_sql(
      T.YOUTH, ['topicdesc', 'data_value', 'locationdesc'], {'topicdesc': 'Cigarette Use (Youth)'})}))
  GROUP BY 1),
c AS (
  SELECT "LocationDesc" AS state, {_MEAN_SQL} AS chronic_avg
  FROM (SELECT "LocationDesc", "DataValue" AS v FROM ({_binding_sql(
      T.CHRONIC, ['DataValueType', 'DataValue', 'LocationDesc'], {'DataValueType': 'Number'})}))
  GROUP BY 1)
SELECT y.state, y.youth_avg, c.chronic_avg FROM y JOIN c ON y.state = c.state
"""


def health_rank_listing(spark: SparkSession, root: str) -> DataFrame:
    """Distinct states and stored ranks, numbered by state name."""
    return T.health_rank_listing(_triples(spark, root))


HEALTH_RANK_LISTING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY state COLLATE "C", rank COLLATE "C") AS INTEGER) AS position, state, rank
FROM (SELECT DISTINCT "State_Name" AS state, "Rank" AS rank
      FROM ({_binding_sql(T.HEALTH_RANK, ['State_Name', 'Rank'])}))
"""


def triple_literal_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Numeric and non-numeric literal counts per dataset and predicate.

    The non-numeric literals are written with their subjects to a quarantine folder.
    """
    triples = _triples(spark, root)
    T.non_numeric_literals(triples).write.mode("overwrite").parquet(
        output_dir(spark, "triple_literal_audit", out) + "/quarantine")
    return _typed(T.triple_literal_audit(triples),
                  "dataset string, predicate string, n_values bigint, n_numeric bigint, n_bad bigint")


TRIPLE_LITERAL_AUDIT_SQL = f"""
SELECT split_part(subject, '#', 1) AS dataset, predicate, CAST(count(*) AS BIGINT) AS n_values,
       CAST(count(*) FILTER (WHERE coalesce({_NUMERIC_SQL.format(c='object')}, false)) AS BIGINT) AS n_numeric,
       CAST(count(*) FILTER (WHERE NOT coalesce({_NUMERIC_SQL.format(c='object')}, false)) AS BIGINT) AS n_bad
FROM (SELECT DISTINCT * FROM triples
      WHERE predicate IN ('data_value', 'yearstart', 'DataValue', 'YearStart', 'Rank'))
GROUP BY 1, 2
"""


def indicator_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How the indicators of different health datasets move together across locations."""
    return indicators.indicator_correlation(_triples(spark, root))


def indicator_trends(spark: SparkSession, root: str) -> DataFrame:
    """Where each health indicator rises or falls over the years."""
    return indicators.indicator_trends(_triples(spark, root))


_VALUES_SQL = """
SELECT 0 AS pos, 'youth' AS dataset, topicdesc AS indicator, locationdesc AS location, {youth_year} AS year, data_value AS v
FROM ({youth})
UNION ALL
SELECT 1, 'chronic', "Question" || ' | ' || "DataValueType", "LocationDesc", {chronic_year}, "DataValue" FROM ({chronic})
"""
_YOUTH, _CHRONIC = ["topicdesc", "data_value", "locationdesc"], ["Question", "DataValueType", "DataValue", "LocationDesc"]
_EQUAL_SQL = "max({c}) - min({c}) <= 1e-9 * greatest(abs(max({c})), abs(min({c})))"

INDICATOR_CORRELATION_SQL = f"""
WITH v AS ({_VALUES_SQL.format(youth_year="''", chronic_year="''", youth=_binding_sql(T.YOUTH, _YOUTH), chronic=_binding_sql(T.CHRONIC, _CHRONIC))}
           UNION ALL SELECT 2, 'healthrank', 'Rank', "State_Name", '', "Rank" FROM ({_binding_sql(T.HEALTH_RANK, ['State_Name', 'Rank'])})),
m AS (SELECT pos, dataset, indicator, location, avg(trim(v)::DOUBLE) AS mean FROM v WHERE {_NUMERIC_SQL.format(c='v')} GROUP BY 1, 2, 3, 4)
SELECT a.dataset AS dataset_a, a.indicator AS indicator_a, b.dataset AS dataset_b, b.indicator AS indicator_b, count(*) AS n_locations,
       CASE WHEN NOT ({_EQUAL_SQL.format(c='a.mean')} OR {_EQUAL_SQL.format(c='b.mean')}) THEN corr(a.mean, b.mean) END AS correlation
FROM m a JOIN m b ON a.location = b.location AND a.pos < b.pos GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3
"""

INDICATOR_TRENDS_SQL = f"""
WITH v AS ({_VALUES_SQL.format(youth_year='yearstart', chronic_year='"YearStart"', youth=_binding_sql(T.YOUTH, [*_YOUTH, 'yearstart']),
                               chronic=_binding_sql(T.CHRONIC, [*_CHRONIC, 'YearStart']))}),
m AS (SELECT dataset, indicator, location, trim(year)::INT AS year, avg(trim(v)::DOUBLE) AS mean FROM v
      WHERE {_NUMERIC_SQL.format(c='v')} AND regexp_full_match(trim(year), '[0-9]{{4}}') GROUP BY 1, 2, 3, 4)
SELECT dataset, indicator, location, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years,
       CASE WHEN {_EQUAL_SQL.format(c='mean')} THEN 0 ELSE regr_slope(mean, year) END AS change_per_year
FROM m GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""
