"""Token totals by source, language and tokenizer version, kept up to date by changes.

Totals are never recounted. Each batch of changes is tokenized and summed into signed
deltas: an inserted text adds its tokens, a deleted one takes them away, a revised one
does both. A ledger, a folder of Parquet files, keeps the deltas of each batch. A batch
that is committed again replaces its earlier attempt, so a retry counts once.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.textbytes import slices
from docflow.llm.token_ids import TokenIds, stretches
from docflow.session import path_exists

LEDGER = "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"


def deltas(changes: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """Sum changes into signed totals per source, lang and tokenizer version.

    Needs sign (1: the text comes, -1: it goes), source, lang and text. `tokenizers` maps
    a version's name to its byte-level BPE file. A null text counts as a document without
    tokens; null sources and languages are groups of their own; a null sign counts as 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = {name: TokenIds(path) for name, path in tokenizers.items()}
        for batch in batches:
            for part in slices(batch, "text"):
                cut = stretches(part.column("text"))
                for name, encoder in encoders.items():
                    yield pa.RecordBatch.from_pydict({
                        "sign": part.column("sign"), "source": part.column("source"), "lang": part.column("lang"),
                        "tokenizer": pa.array([name] * part.num_rows, pa.string()), "tokens": pa.array(encoder.count(cut), pa.int64()),
                    })

    counted = changes.select(F.coalesce(F.col("sign").cast("long"), F.lit(0)).alias("sign"), "source", "lang", "text").mapInArrow(
        count, "sign long, source string, lang string, tokenizer string, tokens long"
    )
    return counted.groupBy("source", "lang", "tokenizer").agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
    )


def commit(ledger: str, batch: str, summed: DataFrame) -> None:
    """Add one batch's deltas to the ledger. The latest attempt of a batch is the one that counts.

    An attempt takes effect as a whole: Spark publishes its files when all are written.
    An empty batch leaves a row of zeros, so it too replaces an earlier attempt.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    spark = summed.sparkSession
    mark = spark.createDataFrame([(None, None, None, 0, 0)], "source string, lang string, tokenizer string, documents long, tokens long")
    rows = summed.select(*mark.columns).unionByName(mark)
    rows.select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *mark.columns).coalesce(1).write.mode("append").parquet(ledger)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Current documents and tokens per source, lang and tokenizer; groups that came to nothing are left out."""
    entries = spark.read.schema(LEDGER).parquet(ledger) if path_exists(spark, ledger) else spark.createDataFrame([], LEDGER)
    latest = entries.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return (
        entries.join(latest, ["batch", "attempt"], "left_semi")
        .groupBy("source", "lang", "tokenizer")
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 or tokens != 0")
    )


def default_tokenizers() -> dict[str, str]:
    """The two byte-level BPE versions in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return {name: os.path.join(folder, file) for name, file in (("bpe-50k", "byte_bpe_50k.json"), ("bpe-multi-50k", "byte_bpe_multi_50k.tiktoken"))}
