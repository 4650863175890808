"""Keep one document per airport ident, in the version that arrived last.

The collection holds versions: each load adds those that are newer than what is stored,
and reading takes the latest of each ident. So files can be loaded in any order and any
number of times, and a load costs what it brings, not the size of the collection.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.functions.text import strip_space
from docflow.operators import collection as coll
from docflow.plans.airports import AIRPORT_FIELDS
from docflow.session import path_exists, run_dir
from docflow.sources.json_lines import bad_lines, documents_from_lines

VERSION = ["arrived_at", "file_name", "line_no"]
SYNC_COLUMNS = [*AIRPORT_FIELDS, "file_name", "line_no"]


def _has_ident():
    """Whether the document's ident is a string that isn't blank, or an integer."""
    kind = F.schema_of_variant(F.variant_get(F.try_parse_json(strip_space(F.col("value"))), "$.ident", "variant"))
    text = (kind == "STRING") & (strip_space(F.col("ident")) != "")
    number = ((kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")) & F.col("ident").rlike(r"^-?\d+$")
    return F.coalesce(text | number, F.lit(False))


def _latest(versions: DataFrame) -> DataFrame:
    return coll.latest_per_key(versions.select(*AIRPORT_FIELDS, *VERSION), "ident", [F.col(c) for c in VERSION])


def synced_airports(spark: SparkSession, collection: str) -> DataFrame:
    """The latest version of each ident, with its source line."""
    return _latest(coll.read_collection(spark, collection)).select(*SYNC_COLUMNS)


def sync_airports(lines: DataFrame, collection: str, quarantine: str) -> dict[str, int]:
    """Load delivered lines (``file_name, line_no, value, arrived_at``); count inserted and replaced documents.

    Lines that aren't one JSON object, and documents without an ident, are added to the
    Parquet folder ``quarantine`` with a reason. A later version replaces a document as a
    whole: fields it lacks become null.
    """
    spark = lines.sparkSession
    staged = run_dir(spark, "airport-versions")
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        documents = documents_from_lines(lines, keep=(*VERSION, "value")).withColumn("has_ident", _has_ident())
        nameless = documents.where("NOT has_ident").select("file_name", "line_no", "value", F.lit("no_ident").alias("reason"))
        rejected = bad_lines(lines).unionByName(nameless)
        if path_exists(spark, quarantine):
            # Lines that an earlier load of the same file has put there.
            rejected = rejected.join(spark.read.parquet(quarantine).select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        rejected.select("file_name", "line_no", "value", "reason").write.mode("append").parquet(quarantine)
        newest = _latest(documents.where("has_ident"))
        if path_exists(spark, collection):
            stored = _latest(coll.read_collection(spark, collection)).select("ident", F.struct(*VERSION).alias("stored"))
            newest = newest.join(stored, "ident", "left").where(F.col("stored").isNull() | (F.struct(*VERSION) > F.col("stored")))
        else:
            newest = newest.withColumn("stored", F.lit(None).cast("string"))
        newest.withColumn("replaces", F.col("stored").isNotNull()).drop("stored").write.parquet(staged)
    finally:
        lines.unpersist()
    versions = spark.read.parquet(staged)
    counts = versions.agg(F.count_if(~F.col("replaces")).alias("inserted"), F.count_if("replaces").alias("replaced")).first()
    coll.append_documents(versions.drop("replaces"), collection)
    return counts.asDict()
