"""CSV exports: scans with fixed or inferred types, header-line removal and the CSV sink."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read all CSV files under ``path``, plain or with every field quoted, with a fixed schema.

    Lines equal to the header drop out wherever they stand, so files may be joined or cut
    between records.  Text is kept as it is, with blanks, quotes and line breaks; an empty field
    is null, quoted or not, and so is a value that does not fit its column's type.  As a record
    may span lines, each file is read by one task.
    """
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.schema(text).csv(path, header=False, quote='"', escape='"', multiLine=True, lineSep="\n", recursiveFileLookup=True)
    return drop_header_rows(raw).select(*[F.nullif(F.col(f"`{f.name}`"), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide CSV export, inferring column types (one extra pass over the data)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop every row whose values all equal their column names.

    Concatenated exports repeat the header line inside the data; a row is a header
    only when *all* of its fields equal their column names.  A frame with a
    non-text column cannot hold such a row (a typed read turns the header's text
    into null), so it is returned unchanged and keeps its column pruning.
    """
    if any(not isinstance(f.dataType, T.StringType) for f in df.schema.fields):
        return df
    is_header: Column = reduce(
        lambda acc, c: acc & c,
        [F.col(f"`{name}`").eqNullSafe(F.lit(name)) for name in df.columns],
    )
    return df.where(~is_header)


def csv_sink(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV with a header; files are written in parallel unless asked."""
    out = df.coalesce(1) if single_file else df
    # Blanks are data (a city name may end in one): never trim on write.  Nulls are
    # written as empty fields and empty strings as "" so both survive a re-read.
    (out.write.mode(mode).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_back_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`csv_sink` with its known schema."""
    return (spark.read.schema(schema).option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            # Only an unquoted empty field is null; a quoted "" stays an empty string.
            .option("nullValue", "\u0001")
            .csv(path))
