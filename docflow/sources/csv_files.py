"""CSV sources with the loader's type inference.

Spark's own ``inferSchema`` differs from the loader's rules (it reads
``NA`` as text, turns dates into timestamps and infers 32-bit integers), so
columns are read as text and typed in one aggregation pass:

* every non-empty field an integer that fits 64 bits: ``BIGINT``
  (leading zeros are dropped: ``0012345`` reads as 12345);
* every non-empty field a number (``NaN`` and infinities included): ``DOUBLE``;
* otherwise ``STRING``.

Empty fields, quoted or not, and the configured null tokens are null. A
declared schema skips all of this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.sinks.files import CSV_READ_OPTIONS
from docflow.sources.csv_records import parse_records, read_records, spans_lines

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"


def csv_columns(spark: SparkSession, path: str) -> list[str]:
    """The names in a CSV file's header."""
    return spark.read.options(**CSV_READ_OPTIONS).option("header", True).option("multiLine", True).csv(path).columns


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, with the header's names. A malformed record fails the job.

    Files whose fields hold line breaks are read by many tasks like all others, see ``csv_records``.
    """
    if spans_lines(spark, path):
        return parse_records(read_records(spark, path), csv_columns(spark, path), strict=True)[0]
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("header", True)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """The loader's type for each text column, decided in one aggregation."""
    checks = []
    for c in df.columns:
        v = F.col(c)
        checks.append(F.bool_and(v.isNull() | (v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull())).alias(f"i{len(checks)}"))
        checks.append(F.bool_and(v.isNull() | v.rlike(_NUMBER)).alias(f"d{len(checks)}"))
    row = df.agg(*checks).first() if checks else None
    types = {}
    for k, c in enumerate(df.columns):
        is_int, is_num = row[2 * k], row[2 * k + 1]
        types[c] = "bigint" if is_int else ("double" if is_num else "string")
    return types


def typed_columns(texts: DataFrame, null_tokens: Sequence[str] = ("",)) -> DataFrame:
    """Give each text column the loader's type; null tokens are null."""
    cleaned = texts.select(*[F.when(~F.col(c).isin(list(null_tokens)), F.col(c)).alias(c) for c in texts.columns])
    types = infer_column_types(cleaned)
    return cleaned.select(*[F.col(c).cast(types[c]).alias(c) for c in cleaned.columns])


def read_csv_typed(spark: SparkSession, path: str, null_tokens: Sequence[str] = ("",)) -> DataFrame:
    """Read a CSV file with a header and type each column as the loader does."""
    return typed_columns(read_csv_text(spark, path), null_tokens)
