"""Headed CSV staging files: typed reads and lossless exports.

Format: comma separated, fields quoted with double quotes when needed and
inner quotes doubled, NULL as an empty unquoted field, the empty string as a
quoted empty field, timestamps as ISO text.  Fields may hold line breaks, so
files are read in multi-line mode; surrounding spaces are kept both ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

COMMON_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV file or folder with the declared schema; a malformed row fails the read.

    Booleans are written as ``t``/``f``; they are read as text and converted.
    """
    text_schema = StructType([f if not isinstance(f.dataType, BooleanType)
                              else StructField(f.name, StringType(), True) for f in schema.fields])
    df = (spark.read.options(**COMMON_OPTIONS)
          .option("multiLine", "true").option("mode", "FAILFAST").option("enforceSchema", "false")
          .option("emptyValue", "").option("nullValue", None)
          .schema(text_schema).csv(path))
    for f in schema.fields:
        if isinstance(f.dataType, BooleanType):
            df = df.withColumn(f.name, F.when(F.col(f.name) == "t", True).when(F.col(f.name) == "f", False))
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed CSV files (booleans as ``t``/``f``)."""
    out = df.select(*[
        F.when(F.col(f.name), F.lit("t")).when(~F.col(f.name), F.lit("f")).alias(f.name)
        if isinstance(f.dataType, BooleanType) else F.col(f.name)
        for f in df.schema.fields])
    (out.write.mode("errorifexists").options(**COMMON_OPTIONS)
     .option("nullValue", "").option("emptyValue", '""').option("quoteAll", "false").csv(path))
