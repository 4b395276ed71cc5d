"""Column expressions shared by the jobs; all are built-in Spark SQL expressions."""
from tessellate.functions.dates import (
    date_parts,
    normalise_date,
    parse_feed_time,
    parse_status_time,
    parse_trip_time,
    trip_date,
)
from tessellate.functions.literals import geo_point, is_decimal_literal, numeric_literal, whole_number
from tessellate.functions.statistics import correlation, slope

__all__ = [
    
    "date_parts", "normalise_date", "parse_feed_time", "parse_status_time", "parse_trip_time",
    "trip_date", "geo_point", "is_decimal_literal", "numeric_literal", "whole_number",
    "correlation", "slope",
]
