"""Document fingerprints from content-defined chunks.

A gear hash runs over the text's bytes; the bits used depend on the last twelve only. A chunk
ends where its bits match a mask: a strict one before the normal length, a loose one
after it, which keeps lengths close to normal. Since the text itself sets the ends, an
insertion or a cut changes only the chunks around it. The fingerprint is the set of
chunk digests with their lengths. A text contains another as far as the other's bytes
lie in chunks of both; two texts are as alike as the smaller of both containments.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docflow.llm.textbytes import slices, span_hashes, utf8

#: Chunk lengths in bytes.
LEAST, NORMAL, MOST = 12, 32, 128
#: Match one position in 64 and one in 16. Bit i depends on the last i + 1 bytes, all within the chunk.
STRICT, LOOSE = np.uint16(0xFC0), np.uint16(0xF00)
_GEAR = np.random.default_rng(11).integers(0, 1 << 16, 256, dtype=np.uint16)
_DIGEST_BITS = np.uint64(40)


def gear(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: the sum of the last 16 bytes' values, each shifted left by its age."""
    rolled = _GEAR[data]
    for age in (1, 2, 4, 8):
        rolled[age:] += rolled[:-age] << np.uint16(age)
    return rolled


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks end, row by row; each row is cut as if it stood alone."""
    rolled = gear(data)
    loose = np.flatnonzero((rolled & LOOSE) == 0) + 1
    strict = np.flatnonzero((rolled & STRICT) == 0) + 1
    # Where to start looking for the next match, for every 64th position.
    steps = np.arange(0, len(data) + 128, 64)
    strict_at, loose_at = np.searchsorted(strict, steps).tolist(), np.searchsorted(loose, steps).tolist()
    strict, loose = [*strict.tolist(), len(data) + MOST], [*loose.tolist(), len(data) + MOST]
    ends = []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        while stop - start > LEAST:
            i = strict_at[(start + LEAST) >> 6]
            while strict[i] < start + LEAST:
                i += 1
            end = strict[i]
            if end > start + NORMAL:
                i = loose_at[min(start + NORMAL, stop) >> 6]
                while loose[i] <= start + NORMAL:
                    i += 1
                end = min(loose[i], start + MOST)
            if end >= stop:
                break
            ends.append(end)
            start = end
        if stop > start:
            ends.append(stop)
    return np.array(ends, np.int64)


def chunk_sets(column: pa.Array) -> list[np.ndarray]:
    """Per row the distinct chunks in order: the length above 40 bits of digest."""
    data, offsets = utf8(column)
    if not len(data):
        return [np.zeros(0, np.uint64)] * (len(offsets) - 1)
    ends = chunk_ends(data, offsets)
    starts = np.concatenate([[0], ends[:-1]])
    digests = span_hashes(data, starts, ends) >> (np.uint64(64) - _DIGEST_BITS)
    chunks = ((ends - starts).astype(np.uint64) << _DIGEST_BITS) | digests
    cuts = np.searchsorted(ends, offsets, "right").tolist()
    return [np.unique(chunks[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def written(chunks: np.ndarray) -> str:
    """A fingerprint as text: six bytes a chunk in Base64."""
    return base64.b64encode(chunks.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()).decode()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The smaller of both containments, by length; two empty texts are alike."""
    total = max(int((one >> _DIGEST_BITS).sum()), int((other >> _DIGEST_BITS).sum()))
    shared = int((np.intersect1d(one, other, assume_unique=True) >> _DIGEST_BITS).sum())
    return shared / total if total else 1.0


def fingerprints(texts: DataFrame, text: str = "text", others: dict[str, str] | None = None) -> DataFrame:
    """Fingerprint a text column and compare it with other text columns of the same row.

    `others` maps a column to the prefix of its results. Returns all columns but those
    texts, and: fingerprint; for each other column `<prefix>_fingerprint` and
    `near_<prefix>`, its likeness to the text from 0 to 1. Null counts as empty; an empty
    text has an empty fingerprint. Columns of these names are replaced.
    """
    others = others or {}
    made = {"fingerprint": "string"}
    for prefix in others.values():
        made |= {f"{prefix}_fingerprint": "string", f"near_{prefix}": "double"}
    kept = [c for c in texts.columns if c not in {text, *others, *made}]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                own = chunk_sets(part.column(text))
                columns = {c: part.column(c) for c in kept} | {"fingerprint": pa.array(map(written, own), pa.string())}
                for column, prefix in others.items():
                    theirs = chunk_sets(part.column(column))
                    columns[f"{prefix}_fingerprint"] = pa.array(map(written, theirs), pa.string())
                    columns[f"near_{prefix}"] = pa.array(map(likeness, own, theirs), pa.float64())
                yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join([*(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in kept), *(f"`{c}` {t}" for c, t in made.items())])
    return texts.select(*(f"`{c}`" for c in [*kept, text, *others])).mapInArrow(compute, schema)
