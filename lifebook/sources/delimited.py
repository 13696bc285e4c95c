"""Delimited text: headerless tab-separated tables and header CSV extracts.

Tab-separated tables round-trip nulls, empty strings, tabs, newlines, quotes
line ends and any script: nulls are written as ``\\N`` and a text equal to ``\\N``
with one more backslash, empty strings as ``""``,
text is quoted where needed, and surrounding white space is never trimmed.  Decimals are written in plain
notation with all their places.  Reading back needs ``multiLine`` when values
may hold newlines; that makes each file one split, so writers produce many
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifebook.sources.landing import schema_of

NULL_TOKEN = "\\N"
# A null token no field can hold: empty unquoted fields still read as null,
# while a quoted empty field ("") reads as the empty string.
_NEVER = "\u0000"

_TSV = {
    "sep": "\t",
    "header": "false",
    "lineSep": "\n",
    "nullValue": NULL_TOKEN,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _plain(df: DataFrame) -> DataFrame:
    """Decimals as plain text (no exponent), texts that look like the null token with one more backslash."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DecimalType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.regexp_replace(f.name, r"\A(\\+N)\z", r"\\$1").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_tsv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with a folder of headerless tab-delimited files."""
    _plain(df).write.mode("overwrite").options(**_TSV).option("quoteAll", "false").csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | str,
             multiline: bool = True) -> DataFrame:
    """Read a headerless tab-delimited folder with a declared schema."""
    if isinstance(schema, str):
        schema = schema_of(schema)
    reader = spark.read.options(**_TSV).option("multiLine", str(multiline).lower()).option(
        "mode", "FAILFAST")
    found = reader.schema(schema).csv(path)
    return found.select(*[
        F.regexp_replace(f.name, r"\A\\(\\+N)\z", "$1").alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in found.schema.fields])


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",",
                      sampling_ratio: float = 1.0, multiline: bool = False) -> DataFrame:
    """Read delimited text with a header line, inferring column types.

    With ``multiline`` values may hold line ends, but each file is then read by one task.
    """
    return (
        spark.read.option("header", "true").option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio)).option("sep", sep)
        .option("nullValue", _NEVER)
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", str(multiline).lower()).option("escape", '"')
        .csv(path)
    )


def write_csv_with_header(df: DataFrame, path: str, sep: str = ",") -> None:
    """Comma-separated text with a header; nulls as empty fields, quoting as needed."""
    (df.write.mode("overwrite").option("header", "true").option("sep", sep)
     .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
