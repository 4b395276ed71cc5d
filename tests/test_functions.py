from pyspark.sql import functions as F

from tessellate.functions import (
    is_decimal_literal,
    normalise_date,
    parse_status_time,
    trip_date,
    whole_number,
)


def one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("r")).first()["r"]


def test_dates(spark):
    assert str(one(spark, trip_date("v"), "8/29/2013 9:08")) == "2013-08-29"
    assert one(spark, trip_date("v"), "13/41/2013 9:08") is None
    assert str(one(spark, normalise_date("v"), "2013/8/29")) == "2013-08-29"
    assert str(one(spark, normalise_date("v"), "8/29/2013")) == "2013-08-29"
    assert one(spark, parse_status_time("v"), "NA") is None
    assert one(spark, parse_status_time("v"), "2022/13/41 25:61:00") is None
    assert one(spark, parse_status_time("v"), "2021/03/01 00:00:53.000000") is not None
    assert one(spark, parse_status_time("v"), "2021/03/01 00:00:53") is not None


def test_literals(spark):
    for good in ["12", " 12.5 ", "-3", "1e5", "+2.0E-3"]:
        assert one(spark, is_decimal_literal("v"), good) is True
    for bad in ["", "~", "No data", "12,345", None, "1.", ".5"]:
        assert one(spark, is_decimal_literal("v"), bad) is False
    assert one(spark, whole_number("v"), " 12 ") == 12
    assert one(spark, whole_number("v"), "") is None
    assert one(spark, whole_number("v"), "1.5") is None
