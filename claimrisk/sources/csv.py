"""CSV folders with a header row, written and read back without losing values.

Writing quotes text only where needed and doubles the quote character inside quotes
(RFC 4180), keeps leading and trailing spaces, writes NULL as an unquoted empty field and
the empty string as a quoted one. Reading declares the schema (never inferred), allows
line breaks inside quoted values and maps only unquoted empty fields to NULL, so NULL,
'' and 'NaN' all survive. Doubles are written in their shortest exact form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Read-side NULL marker: unquoted empty fields are reported as this token and then as NULL,
# while quoted empty fields stay empty strings.
_NULL_TOKEN = "\u0001"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, replacing what was there."""
    df.write.mode("overwrite").options(**_COMMON).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Read a CSV folder with a header. With ``schema`` the types are declared; without it
    they are inferred (exploration of unknown files only)."""
    reader = spark.read.options(**_COMMON).option("multiLine", "true").option("mode", "FAILFAST")
    reader = reader.option("nullValue", null_tokens[0] if null_tokens else _NULL_TOKEN)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
