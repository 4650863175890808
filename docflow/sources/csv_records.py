"""CSV records whose quoted fields hold line breaks, read by many tasks.

Spark can split a CSV file only if every line is a record. Here the lines of each input split
are read as text, and the quotes in them are counted. A line starts a record if the number of
quotes before it in the file is even. One short row per split tells how many there are before
the split, so each task finds its records by itself. The few records that cross into another
split are put together afterwards.

Quotes inside a field must be doubled and the field quoted, as the CSV standard asks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docflow.session import run_dir
from docflow.sources.text_lines import MOST_BROADCAST_SPLITS, scan_lines

#: One field after its comma: quoted, with doubled quotes inside, or bare.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_QUOTES = "length(value) - length(replace(value, '\"', ''))"


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether any record goes on over a line break. One pass in the JVM, which ends at the first such line."""
    return not spark.read.option("lineSep", "\n").text(path).where(f"({_QUOTES}) % 2 = 1").isEmpty()


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each record, and leave out each file's header. A record that its split begins or ends inside of comes out as pieces."""
    split, odd, held, piece, at_header = None, False, None, False, False

    def rows(file: str, block: int, texts: pa.Array, head: np.ndarray, tail: np.ndarray) -> pa.RecordBatch:
        n = len(texts)
        return pa.RecordBatch.from_pydict({
            "file_path": pa.array([file] * n, pa.string()), "block_start": pa.array([block] * n, pa.int64()),
            "text": texts, "head": pa.array(head, pa.bool_()), "tail": pa.array(tail, pa.bool_()),
        })

    for batch in batches:
        blocks = batch.column("block_start").to_numpy()
        files = batch.column("file_path").dictionary_encode()
        codes = files.indices.to_numpy()
        cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(codes) != 0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if start == end:
                continue
            here = files.dictionary[codes[start]].as_py(), int(blocks[start])
            part = batch.slice(start, end - start)
            if here != split:
                if held is not None:
                    yield rows(*split, pa.array([held]), [piece], [True])
                # Inside a record from the start on: its first lines are a piece.
                split, odd, held = here, bool(part.column("odd")[0].as_py()), None
                piece, at_header = odd, here[1] == 0
            lines = part.column("value")
            after = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + odd) % 2 == 1
            before = np.append(odd, after[:-1])
            begins = ~before
            begins[0] = True
            starts = np.flatnonzero(begins)
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(lines)), pa.int32()), lines), "\n").to_pylist()
            if before[0] and held is not None:
                texts[0] = f"{held}\n{texts[0]}"
            heads = np.zeros(len(texts), bool)
            heads[0] = piece and before[0]
            odd, held = bool(after[-1]), None
            if odd:
                held, piece = texts.pop(), bool(heads[-1])
                heads = heads[:-1]
            else:
                piece = False
            if at_header and texts:
                texts, heads, at_header = texts[1:], heads[1:], False
            yield rows(*here, pa.array(texts, pa.string()), heads, np.zeros(len(texts), bool))
    if held is not None:
        yield rows(*split, pa.array([held]), [piece], [True])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Each record of the files under ``path`` as ``text``, but for the header that each file starts with. Empty lines between records are left out."""
    lines = scan_lines(spark, path)
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    saved = run_dir(spark, "quote-counts")
    (
        lines.groupBy("file_path", "block_start").agg(F.sum(F.expr(_QUOTES)).alias("quotes"))
        .select(F.xxhash64("file_path").alias("file_key"), "block_start", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("odd"))
        .write.parquet(saved)
    )
    splits = spark.read.schema("file_key BIGINT, block_start BIGINT, odd BOOLEAN").parquet(saved)
    if splits.count() > MOST_BROADCAST_SPLITS:
        raise ValueError(f"more than {MOST_BROADCAST_SPLITS} input splits; read the files in several calls or with a larger spark.sql.files.maxPartitionBytes")
    marked = lines.withColumn("file_key", F.xxhash64("file_path")).join(F.broadcast(splits), ["file_key", "block_start"])
    found = marked.select("file_path", "block_start", "value", "odd").mapInArrow(_assemble, "file_path string, block_start long, text string, head boolean, tail boolean")
    whole = found.where("NOT head AND NOT tail").select("text")
    # At most two pieces a split. Each piece that isn't the head of its split begins a record.
    order = Window.partitionBy("file_path").orderBy("block_start", F.col("head").desc())
    pieces = found.where("head OR tail").withColumn("record", F.sum(F.when(F.col("head"), 0).otherwise(1)).over(order))
    joined = pieces.groupBy("file_path", "record").agg(F.array_sort(F.collect_list(F.struct("block_start", "text"))).alias("pieces"))
    crossing = joined.select(F.array_join("pieces.text", "\n").alias("text"))
    return whole.unionByName(crossing).where("text != ''")


def fields(record: Column) -> Column:
    """The fields of a record as written, quotes included; null if quotes stand where none may."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))
    covered = F.aggregate(found, F.lit(0), lambda total, f: total + F.length(f) + 1)
    return F.when(covered == F.length(record) + 1, found)


def value(field: Column) -> Column:
    """A field's text: without its quotes; null if it is bare and empty, or missing."""
    quoted = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), quoted).when(field != "", field)


def parse_records(records: DataFrame, columns: list[str], strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split records (``text``) into the given columns of text, and set malformed ones aside.

    A record with more fields than there are columns, or with misplaced quotes, is malformed: it
    comes back whole as ``text`` with a ``reason``, or with ``strict`` fails the job. In a record
    with fewer fields the missing ones are null.
    """
    split = records.withColumn("fields", fields(F.col("text")))
    reason = F.when(F.col("fields").isNull(), "misplaced_quote").when(F.size("fields") > len(columns), "too_many_fields")
    bad = split.select("text", reason.alias("reason")).where("reason IS NOT NULL")
    if strict:
        message = F.concat(F.lit("malformed CSV record ("), reason, F.lit("): "), F.substring("text", 1, 200))
        good = split.withColumn("fields", F.when(reason.isNotNull(), F.raise_error(message).cast("array<string>")).otherwise(F.col("fields")))
    else:
        good = split.where(reason.isNull())
    return good.select(*(value(F.try_element_at("fields", F.lit(i + 1))).alias(c) for i, c in enumerate(columns))), bad
