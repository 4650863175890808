"""Ranked lexical search: for each query text, the documents that score highest on its terms.

One pass over the texts keeps of each document only the terms that some query has. These
short vectors are saved; document frequencies and lengths are counted on them. Each task
then puts its vectors into FP-trees: terms ordered from the most frequent to the rarest, so
that documents share the start of their paths. Every subtree knows the highest count of each
term and the lowest length factor below it. Both together bound the scores in there. For each
query a depth-first search follows the most promising subtree first and leaves out those
whose bound can't reach the query's best documents so far.

The score of a term that occurs tf times is `w * ((1000000000 * tf) div (1000 * tf + 20 * m))`;
w falls with the term's document frequency, and m grows with the document's length.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docflow.llm.storage import saved
from docflow.llm.textbytes import LOWER, slices, span_hashes, spans, utf8
from docflow.tables import read_table

TOP = 50
#: Documents in a leaf of a tree.
LEAF = 32
#: Entries (terms times documents) of a tree's tables.
TREE_CELLS = 8_000_000
#: Tasks whose best documents are compared before the last comparison.
MERGED_TASKS = 64
#: Stands for a missing id while a task compares ids; like null, it comes first.
NO_ID = np.iinfo(np.int64).min

#: Terms are runs of ASCII letters, digits and everything beyond ASCII.
_TERM = np.zeros(256, bool)
_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all rows' terms in lower case (A-Z only), and where each row's start."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends = spans(_TERM[data], offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


class Query(NamedTuple):
    item_id: int | None
    #: Numbers of its distinct terms.
    terms: np.ndarray


def read_queries(items: DataFrame) -> tuple[np.ndarray, list[Query]]:
    """All terms of the queries as sorted hashes, and the queries. Rows with the same item_id make one query."""
    rows = items.select(F.col("item_id").cast("long"), "text").toArrow().combine_chunks()
    hashes, cuts = term_hashes(rows.column("text"))
    vocabulary = np.unique(hashes)
    own: dict = {}
    for i, item_id in enumerate(rows.column("item_id").to_pylist()):
        own.setdefault(item_id, []).append(hashes[cuts[i] : cuts[i + 1]])
    return vocabulary, [Query(i, np.searchsorted(vocabulary, np.unique(np.concatenate(parts)))) for i, parts in own.items()]


def _restrict(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, cuts = term_hashes(part.column("text"))
                rows = np.repeat(np.arange(part.num_rows), np.diff(cuts))
                at = np.searchsorted(vocabulary, hashes).clip(max=max(len(vocabulary) - 1, 0))
                hit = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
                keys, counts = np.unique(rows[hit] * len(vocabulary) + at[hit], return_counts=True)
                ends = np.searchsorted(keys, np.arange(part.num_rows + 1) * max(len(vocabulary), 1)).astype(np.int32)
                lists = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_terms": pa.array(np.diff(cuts)),
                    "terms": lists(keys % max(len(vocabulary), 1)), "counts": lists(counts),
                })

    return run


class Tree:
    """An FP-tree of a few thousand documents.

    Documents are sorted by their paths, so a subtree is a range of them. Ranges of up to
    LEAF documents are leaves; small neighbouring branches share one.
    """

    def __init__(self, ids: np.ndarray, factors: np.ndarray, cuts: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int):
        """Terms are numbered by falling document frequency and rise within each document; `size` is how many there are."""
        # Big-endian bytes compare like the sequences of numbers.
        raw = terms.astype(">u4").tobytes()
        paths = [raw[4 * s : 4 * e] for s, e in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        self.ids, factors = ids[order], factors[order]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        column = np.repeat(place, np.diff(cuts))
        held = np.zeros((size, len(order)), np.int32)
        held[terms, column] = counts
        #: What each term adds to each document's score, but for the term's weight.
        self.gains = np.zeros((size, len(order)), np.int32)
        self.gains[terms, column] = gain(counts, factors[column])
        self._branch(self._shared([paths[i] for i in order]))
        starts = np.array([self.start[i] for i in self.leaves])
        in_order = np.argsort(starts)
        leaves = np.array(self.leaves)[in_order]
        most = np.zeros((size, len(self.start)), np.int64)
        least = np.full(len(self.start), np.iinfo(np.int64).max)
        most[:, leaves] = np.maximum.reduceat(held, starts[in_order], axis=1)
        least[leaves] = np.minimum.reduceat(factors, starts[in_order])
        for node in range(len(self.start) - 1, 0, -1):
            above = self.parent[node]
            np.maximum(most[:, above], most[:, node], out=most[:, above])
            least[above] = min(least[above], least[node])
        #: The same for the best document that a subtree could hold.
        self.bounds = gain(most, least)

    @staticmethod
    def _shared(paths: list[bytes]) -> np.ndarray:
        """How many terms each path shares with the one before it."""
        shared = np.zeros(len(paths), np.int64)
        for i in range(1, len(paths)):
            a, b = (np.frombuffer(p, np.uint32) for p in paths[i - 1 : i + 1])
            n = min(len(a), len(b))
            differs = a[:n] != b[:n]
            shared[i] = differs.argmax() if differs.any() else n
        return shared

    def _branch(self, shared: np.ndarray) -> None:
        self.start, self.end, self.parent, self.children, self.leaves = [], [], [], [], []
        waiting = [(0, len(shared), -1)]
        while waiting:
            start, end, above = waiting.pop()
            node = len(self.start)
            self.start.append(start)
            self.end.append(end)
            self.parent.append(above)
            self.children.append([])
            if above >= 0:
                self.children[above].append(node)
            if end - start <= LEAF:
                self.leaves.append(node)
                continue
            inside = shared[start + 1 : end]
            cuts = [*(np.flatnonzero(inside == inside.min()) + start + 1).tolist(), end]
            at = before = start
            for cut in cuts:
                if cut - at > LEAF and before > at:
                    waiting.append((at, before, node))
                    at = before
                before = cut
            waiting.append((at, end, node))

    def search(self, query: Query, weights: np.ndarray, best: list[tuple[int, int]], top: int) -> None:
        """Bring a query's best documents up to date: a heap of (score, -id), the worst first."""
        bounds = (weights @ self.bounds[query.terms]).tolist()
        waiting = [0]
        while waiting:
            node = waiting.pop()
            bound = bounds[node]
            if bound <= 0 or len(best) == top and bound < best[0][0]:
                continue
            if self.children[node]:
                waiting.extend(sorted(self.children[node], key=bounds.__getitem__))
                continue
            start, end = self.start[node], self.end[node]
            scores = weights @ self.gains[query.terms, start:end]
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == top else 1)).tolist():
                # Negated in Python, where the smallest number has a counterpart.
                found = (int(scores[i]), -int(self.ids[start + i]))
                if len(best) < top:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def gain(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Rises with a term's count and falls with the length factor; 0 for a count of 0."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 20 * factors)


def _search(queries: list[Query], order: np.ndarray, weights: np.ndarray, documents: int, length: int, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """`order` gives each term's number by falling document frequency; queries and weights use it already."""
    most = max(LEAF, TREE_CELLS // max(len(order), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in queries]
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                lists = part.column("terms")
                cuts = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))).astype(np.int64)
                terms, counts = order[lists.flatten().to_numpy()], part.column("counts").flatten().to_numpy()
                sorted_ = np.argsort(np.repeat(np.arange(part.num_rows), np.diff(cuts)) * len(order) + terms)
                ids = pc.fill_null(part.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False)
                factors = 50 + 50 * part.column("n_terms").to_numpy() * documents // length
                tree = Tree(ids, factors, cuts, terms[sorted_], counts[sorted_], len(order))
                for query, found in zip(queries, best):
                    if len(query.terms):
                        tree.search(query, weights[query.terms], found, top)
        rows = [(q.item_id, None if -i == NO_ID else -i, score) for q, found in zip(queries, best) for score, i in found]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return run


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` highest-scoring documents of each item.

    `documents` has doc_id (long) and text, `items` item_id (long) and text; other columns are
    ignored. The items are queries: all tasks hold their terms, so they must be few beside the
    documents (hundreds of thousands of terms are fine). Returns item_id, rank (from 1), doc_id and
    score, for scores above 0 only. Equal scores go by ascending doc_id, null first. Repeated
    documents are ranked each for itself. Null and empty texts have no terms, so they find
    nothing and aren't found.
    """
    spark = documents.sparkSession
    vocabulary, queries = read_queries(items)
    vectors = saved(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_restrict(vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<int>").where("n_terms > 0"),
        "term-vectors",
    )
    count, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    # A row for each term of the queries at most.
    for term, held in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = held
    order = np.empty(len(vocabulary), np.int64)
    order[np.argsort(-frequency, kind="stable")] = np.arange(len(vocabulary))
    weights = np.empty(len(vocabulary), np.int64)
    weights[order] = [math.floor(1000 * math.log((2 * count + 2) / (2 * held + 1))) for held in frequency.tolist()]
    queries = [q._replace(terms=np.sort(order[q.terms])) for q in queries]
    found = vectors.select("doc_id", "n_terms", "terms", "counts").mapInArrow(
        _search(queries, order, weights, count, max(length, 1), top), "item_id long, doc_id long, score long"
    )
    # Tasks hand on `top` documents an item; groups of tasks are compared first, so no task gets those of all.
    highest = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    groups = found.withColumn("tasks", F.floor(F.spark_partition_id() / MERGED_TASKS))
    for keys in (["item_id", "tasks"], ["item_id"]):
        groups = groups.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*highest))).where(F.col("rank") <= top)
    return groups.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents that match each benchmark item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
