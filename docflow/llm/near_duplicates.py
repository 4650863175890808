"""Near-duplicate documents by one-permutation MinHash.

A document's set is its distinct five-word shingles (a shorter text is one shingle).
One hash per shingle both picks a bin and is the value there; a document's sketch is
the smallest value of each bin. Empty bins borrow from a full one, in an order fixed
per bin (optimal densification). Six neighbouring bins make a band; documents that
agree in a band share a bucket. Each bucket gives a star of candidate edges, from one
member to all others, so a bucket of n documents gives n - 1 pairs. Every candidate is
confirmed on the whole sets.

A star can miss a pair whose centres were all others. So documents in buckets that still
hold several groups are joined exactly: with every set in one order, rare shingles first,
two similar sets share one near their starts. What a crowd has in common comes last there,
so that a passage in many documents doesn't make them all candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.storage import if_small, saved
from docflow.llm.textbytes import LOWER, mixed, slices, span_hashes, utf8, words
from docflow.operators.components import connected_components
from docflow.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: 64 bands of 6 bins: a pair at similarity 0.75 shares no band in 4 of a million cases.
BANDS, BAND_BINS = 64, 6
BINS = BANDS * BAND_BINS
#: Shingles are counted by so many upper bits of their hash, to tell rare ones from common ones.
CELL_BITS = 20

#: For each bin the order in which it looks at the others when it is empty.
_ORDER = np.random.default_rng(7).permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1).argsort(axis=1).astype(np.int16)


def shingles(batch: pa.RecordBatch, column: str = "text") -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its shingles; none without words."""
    for part in slices(batch, column):
        data, offsets = utf8(part.column(column))
        data = LOWER[data]
        starts, ends, rows = words(data, offsets)
        hashes = span_hashes(data, starts, ends)
        cuts = np.searchsorted(rows, np.arange(part.num_rows + 1))
        joined = np.zeros(max(0, len(hashes) - SHINGLE_WORDS + 1), np.uint64)
        for i in range(SHINGLE_WORDS):
            joined = mixed(joined + hashes[i : i + len(joined)])
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(joined[start : end - SHINGLE_WORDS + 1])
            elif end > start:
                whole = np.full(1, end - start, np.uint64)
                for word in hashes[start:end]:
                    whole = mixed(whole + word)
                yield whole
            else:
                yield np.zeros(0, np.uint64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; an empty bin takes that of the first full one in its order."""
    bins = (((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)).astype(np.int64)
    first = np.concatenate([[True], bins[1:] != bins[:-1]])
    full, least = bins[first], hashes[first]
    made = np.empty(BINS, np.uint64)
    made[full] = least
    if len(full) < BINS:
        empty = np.ones(BINS, bool)
        empty[full] = False
        empty = np.flatnonzero(empty)
        made[empty] = least[_ORDER[np.ix_(empty, full)].argmin(axis=1)]
    return made


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key per band."""
    bins = sketch(hashes).reshape(BANDS, BAND_BINS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_BINS):
        keys = mixed(keys + bins[:, i])
    return keys


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, keys = [], [], []
        for hashes in shingles(batch):
            sizes.append(len(hashes))
            digests.append((hashes.sum(dtype=np.uint64), mixed(hashes).sum(dtype=np.uint64)))
            keys.append(band_keys(hashes) if len(hashes) else np.zeros(0, np.uint64))
        low, high = np.array(digests, np.uint64).reshape(-1, 2).T
        ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        keys = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(low.view(np.int64)),
                pa.array(high.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys)),
            ],
            ["doc_id", "n_shingles", "low", "high", "keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingles(batch))
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["doc_id", "shingles"]
        )


def _stars(buckets: DataFrame) -> DataFrame:
    """Of (key, doc, component): the rows of buckets with several components, each with the bucket's centre.

    The centre is the document whose id, scrambled by the key, is smallest: another one in each bucket.
    """
    scrambled = F.col("doc").bitwiseXOR(F.col("key"))
    centres = (
        buckets.groupBy("key")
        .agg(F.min(scrambled).alias("least"), F.min_by("component", scrambled).alias("own"), F.min("component").alias("x"), F.max("component").alias("y"))
        .where("x != y")
        .select("key", F.col("least").bitwiseXOR(F.col("key")).alias("centre"), "own")
    )
    return buckets.join(centres, "key")


def _edges(stars: DataFrame) -> DataFrame:
    """From each centre to the documents that aren't in its component yet."""
    return stars.where("component != own").select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct()


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for batch in batches:
        hashes = batch.column("shingles").flatten().to_numpy().view(np.uint64)
        cells, seen = np.unique(hashes >> np.uint64(64 - CELL_BITS), return_counts=True)
        counts[cells.astype(np.int64)] += seen
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "count"])


def _starts(frequency: Callable[[], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The start of each set, rare shingles first: as far as the first one shared with a similar set can stand."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequency()
        for batch in batches:
            found = []
            for row, shingles in enumerate(batch.column("shingles")):
                hashes = shingles.values.to_numpy().view(np.uint64)
                seen = counts[(hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
                order = np.lexsort((hashes, seen))[: len(hashes) * (100 - SIMILARITY_PERCENT) // 100 + 1]
                # What occurs once is in no other set.
                at = np.flatnonzero(seen[order] > 1)
                found.append((np.full(len(at), row), hashes[order[at]], at, np.full(len(at), len(hashes))))
            if found:
                rows, hashes, at, sizes = map(np.concatenate, zip(*found))
                rows = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch.column("doc_id").take(rows), batch.column("component").take(rows), pa.array(sizes), pa.array(at)],
                    ["shingle", "doc", "component", "size", "at"],
                )

    return run


def _all_candidates(sets: DataFrame) -> DataFrame:
    """All pairs of different components that can be similar enough, from doc_id, component and shingles."""
    cells = sets.mapInArrow(_cell_counts, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).where("count > 1").toArrow()
    # Four megabytes, whatever the corpus.
    counts = np.ones(1 << CELL_BITS, np.uint32)
    counts[cells.column("cell").to_numpy()] = cells.column("count").to_numpy().clip(max=0xFFFFFFFF)
    shared = sets.sparkSession.sparkContext.broadcast(counts)
    starts = saved(sets.mapInArrow(_starts(lambda: shared.value), "shingle long, doc long, component long, size long, at long"), "near-starts")
    several = starts.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("shingle")
    starts = starts.join(several, "shingle", "left_semi")
    # In the smaller set of a pair the first shared shingle stands even nearer to the start.
    smaller = starts.where(f"(size - at) * {100 + SIMILARITY_PERCENT} >= size * {2 * SIMILARITY_PERCENT}")
    fits = f"""
        s.component != l.component and (s.size < l.size or s.size = l.size and s.doc < l.doc)
        and s.size * 100 >= l.size * {SIMILARITY_PERCENT}
        and least(s.size - s.at, l.size - l.at) * {100 + SIMILARITY_PERCENT} >= (s.size + l.size) * {SIMILARITY_PERCENT}
    """
    pairs = smaller.alias("s").join(starts.alias("l"), F.expr(f"s.shingle = l.shingle and {fits}"))
    return pairs.select(F.least("s.doc", "l.doc").alias("a"), F.greatest("s.doc", "l.doc").alias("b")).distinct()


def _confirmed(edges: DataFrame, sets: DataFrame) -> DataFrame:
    """The edges whose whole sets are similar enough."""
    of = lambda end: sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(f"of_{end}"))
    shared, total = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    near = F.least(F.size("of_a"), F.size("of_b")) * 100 >= F.greatest(F.size("of_a"), F.size("of_b")) * SIMILARITY_PERCENT
    return (
        edges.join(of("a"), "a").join(of("b"), "b").where(near)
        .where(shared * 100 >= (total - shared) * SIMILARITY_PERCENT).select("a", "b")
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a similarity of 0.75 or more, directly or through others.

    Needs doc_id (long) and text; other columns are ignored. Returns per row doc_id,
    n_shingles, component_id (the smallest doc_id of the group) and kept (true for that
    document). Null or wordless texts have no shingles and stand alone. Rows with a null
    doc_id come back with a null component and are kept. Rows that share a doc_id and a
    text come back as often as they went in.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    marks = saved(
        texts.mapInArrow(_marks, "doc_id long, n_shingles long, low long, high long, keys array<long>"), "near-marks"
    )
    usable = marks.where("n_shingles > 0 and doc_id is not null")
    first = saved(usable.groupBy("low", "high").agg(F.min("doc_id").alias("doc")), "near-first")
    distinct = usable.join(first.withColumnRenamed("doc", "doc_id"), ["low", "high", "doc_id"], "left_semi")
    stars = saved(_stars(distinct.select(F.explode("keys").alias("key"), F.col("doc_id").alias("doc"), F.col("doc_id").alias("component"))), "near-stars")
    edges = saved(_edges(stars), "near-edges")
    ends = saved(edges.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-ends")
    sets = saved(texts.join(if_small(ends), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>"), "near-sets")
    links = saved(_confirmed(edges, sets), "near-links")

    groups = connected_components(links, "a", "b")
    labelled = stars.select("key", "doc").join(groups, F.col("doc") == groups.node, "left").select("key", "doc", F.coalesce("component", "doc").alias("component"))
    mixed_keys = labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    unsettled = saved(labelled.join(mixed_keys, "key", "left_semi").select(F.col("doc").alias("doc_id"), "component").distinct(), "near-unsettled")
    unlinked = _all_candidates(sets.join(if_small(unsettled), "doc_id")).join(edges, ["a", "b"], "left_anti")
    more = saved(_confirmed(unlinked, sets), "near-more-links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), "a", "b")
    component = F.coalesce("component", "doc", "doc_id")
    return (
        marks.select("doc_id", "n_shingles", "low", "high")
        .join(first.join(groups, first.doc == groups.node, "left").select("low", "high", "doc", "component"), ["low", "high"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicates(read_table(spark, root, "documents"))
