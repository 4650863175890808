"""Training sequences without padding, by power-of-two decomposition.

A document's tokens are cut into the longest pieces first: as many of `longest` tokens
as fit, then one piece for each bit of what is left. Every piece is a sequence of its
own, so no sequence crosses documents and none is padded. A trainer draws each batch
from sequences of one length, so sequences of equal length are put into the same buckets.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.textbytes import slices
from docflow.llm.token_ids import TokenIds
from docflow.tables import read_table

LONGEST = 2048
#: The id that ends each document.
END_ID = 1


def pieces(sizes: np.ndarray, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of each piece; `longest` is a power of two."""
    bits = longest.bit_length() - 1
    lengths = 1 << np.arange(bits - 1, -1, -1, dtype=np.int64)
    counts = np.column_stack([sizes // longest, (sizes[:, None] & lengths) > 0]).astype(np.int64)
    length = np.repeat(np.tile(np.append(longest, lengths), len(sizes)), counts.ravel())
    document = np.repeat(np.arange(len(sizes)), counts.sum(axis=1))
    before = np.concatenate([[0], np.cumsum(length)])[:-1]
    return document, before - np.concatenate([[0], np.cumsum(sizes)])[document], length


def _packer(tokenizer: str, longest: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(tokenizer, special=True)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, cuts = encoder.encode(part.column("text"))
                # The end id follows the last token of each document.
                ids = np.insert(ids, cuts[1:], END_ID)
                sizes = np.diff(cuts) + 1
                document, start, length = pieces(sizes, longest)
                ends = np.concatenate([[0], np.cumsum(length)])
                columns = {
                    "doc_id": part.column("doc_id").take(pa.array(document)),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "doc_tokens": pa.array(sizes[document]),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
                else:
                    raw = memoryview(ids.astype("<u4")).cast("B")
                    ends = (ends * 4).tolist()
                    columns["ids_crc32"] = pa.array([zlib.crc32(raw[s:e]) for s, e in zip(ends[:-1], ends[1:])], pa.int64())
                yield pa.RecordBatch.from_pydict(columns)

    return pack


def pack_documents(documents: DataFrame, tokenizer: str, longest: int = LONGEST, with_ids: bool = True) -> DataFrame:
    """Cut every document into sequences whose lengths are powers of two.

    Needs doc_id (long) and text; other columns are ignored. `tokenizer` is the path of a
    byte-level BPE file for the `tokenizers` library, readable on every executor. A null
    text counts as empty and gives one sequence, the end id. The string of a special token in a
    text becomes that token. Sequences of equal length stand together in each partition. Returns per sequence doc_id,
    start (the document's tokens before it), length, doc_tokens, sequence_id (unique) and
    offset (always 0), with the token ids in `ids`, or only their checksum in `ids_crc32`.
    """
    last = "ids array<int>" if with_ids else "ids_crc32 long"
    packed = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _packer(tokenizer, longest, with_ids), f"doc_id long, start long, length long, doc_tokens long, {last}"
    )
    # One bucket for each length. Most tokens are in those of full length, so Spark splits large buckets into several partitions.
    packed = packed.hint("rebalance", "length").sortWithinPartitions("length", "doc_id", "start")
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of every stored document, each with its place and the checksum of its ids."""
    return pack_documents(read_table(spark, root, "documents"), default_tokenizer(), with_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
