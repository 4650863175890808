"""From raw documents to training sequences.

Toxic documents go, then those of low quality, then all but one of each group of near
duplicates; the rest is packed. Each stage gets what its predecessor kept, reread from
Parquet. The stages keep every column of the documents but the last, which returns the
packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.near_duplicates import near_duplicates
from docflow.llm.packing import default_tokenizer, pack_documents
from docflow.llm.quality import judge_quality
from docflow.llm.storage import if_small, saved
from docflow.llm.toxicity import judge_toxicity
from docflow.tables import read_table


def without(documents: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The documents whose id isn't among the rejected ones; those without an id stay."""
    return documents.join(if_small(saved(rejected.select("doc_id").distinct(), name)), "doc_id", "left_anti").select(*documents.columns)


def drop_toxic(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    return without(documents, judge_toxicity(documents, read_table(spark, root, "labels")).where("toxic"), "toxic")


def drop_low_quality(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    return without(documents, judge_quality(documents, read_table(spark, root, "labels")).where(~F.col("kept")), "low-quality")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    return without(documents, near_duplicates(documents).where(~F.col("kept")), "near-duplicates")


def pack(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    return pack_documents(documents, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents and return the training sequences."""
    documents = read_table(spark, root, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, root), f"stage-{name.replace(' ', '-')}")
    return documents
