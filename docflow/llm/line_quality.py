"""Quality of documents from the quality of their lines, by a conditional random field.

A linear-chain CRF labels every line of a document good or bad. It sees features of the
line and of the lines before and after it, and learns how likely a label is to go on. A
forward and a backward pass give each line's probability of being good; a document's score
is their mean, weighted by the lines' lengths.

Labels are known for whole documents only, so in training each line has its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.textbytes import code_points, mixed, rows_of, slices, span_hashes, spans, utf8, words
from docflow.tables import read_table

#: Labelled documents to train on, and the most lines that one of them may have.
MOST_TRAINING, MOST_LINES = 6_000, 500
PASSES, BATCH, RATE, DECAY = 12, 64, 0.1, 2e-3
GOOD_FROM = 0.5

#: Per line a measure, and the values that it is compared with.
MEASURES = {
    "symbols a word": (0.02, 0.1, 0.3, 0.6, 0.9),
    "exclamations a word": (0.02, 0.1, 0.3, 0.6, 0.9),
    "capitals a character": (0.1, 0.25, 0.5, 0.8),
    "digits a character": (0.05, 0.2, 0.5),
    "words repeated in the document": (0.02, 0.1, 0.3, 0.6),
    "words like the one before": (0.02, 0.1, 0.4),
    "characters a word": (3, 5, 7, 9, 12, 20),
    "words": (1, 4, 10, 30, 100),
    "equal to an earlier line": (0.5,),
    "ends like a sentence": (0.5,),
}
OWN = sum(map(len, MEASURES.values()))
#: A line's own features, those of both neighbours, whether it has them, and one that always holds.
SIZE = 3 * OWN + 3


def _marks(characters: bytes) -> np.ndarray:
    marks = np.zeros(256, bool)
    marks[list(characters)] = True
    return marks


_SYMBOL, _EXCLAMATION, _CAPITAL, _DIGIT, _STOP = map(_marks, (b"#*$%&|<>~^=_\\{}@", b"!", bytes(range(65, 91)), bytes(range(48, 58)), b".!?:;\""))


class Lines(NamedTuple):
    """The lines of several texts that have a word, end to end."""

    #: Each line's own features, 0 or 1.
    features: np.ndarray
    #: Code points of each line, and where each text's lines start.
    lengths: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Lines:
        data, offsets = utf8(column)
        texts = len(offsets) - 1
        starts, ends, rows = words(data, offsets)
        lines, line_ends = spans(data != 10, offsets)
        first = np.searchsorted(starts, lines)
        counts = np.searchsorted(starts, line_ends) - first
        lines, line_ends, first, counts = (x[counts > 0] for x in (lines, line_ends, first, counts))
        if not len(lines):
            return cls(np.zeros((0, OWN), np.float32), np.zeros(0, np.int64), np.zeros(texts + 1, np.int64))
        # A salt for each text keeps equal words and lines of different texts apart.
        salts = mixed(np.arange(1, texts + 1, dtype=np.uint64))
        hashes = span_hashes(data, starts, ends)
        windows = np.zeros(len(hashes), np.uint64)
        for i in range(3):
            windows[: len(hashes) - i] = mixed(windows[: len(hashes) - i] + hashes[i:])
        _, inverse, seen = np.unique(windows + salts[rows], return_inverse=True, return_counts=True)
        _, earliest, line_inverse = np.unique(span_hashes(data, lines, line_ends) + salts[rows_of(lines, offsets)], return_index=True, return_inverse=True)
        total = lambda flags: np.append(0, np.cumsum(flags))
        in_bytes = lambda marks: np.subtract(*(total(marks[data])[at] for at in (line_ends, lines)))
        in_words = lambda flags: np.subtract(*(total(flags)[at] for at in (first + counts, first)))
        points = code_points(data)
        lengths = points[line_ends] - points[lines]
        like_before = np.append(False, (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
        last = data[ends[first + counts - 1] - 1]
        measured = (
            in_bytes(_SYMBOL) / counts, in_bytes(_EXCLAMATION) / counts, in_bytes(_CAPITAL) / lengths, in_bytes(_DIGIT) / lengths,
            in_words(seen[inverse] > 1) / counts, in_words(like_before) / counts, lengths / counts, counts,
            earliest[line_inverse] != np.arange(len(lines)), _STOP[last],
        )
        own = np.column_stack([value > limit for value, limits in zip(measured, MEASURES.values()) for limit in limits]).astype(np.float32)
        return cls(own, lengths, np.searchsorted(lines, offsets))

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Which lines are the first and the last of their text."""
        heads = np.zeros(len(self.features) + 1, bool)
        heads[self.cuts] = True
        return heads[:-1], heads[1:]

    def with_neighbours(self) -> np.ndarray:
        """All features of each line: its own, those of both neighbours and its place."""
        heads, tails = self.edges()
        before, after = (np.roll(self.features, by, axis=0) * ~none[:, None] for by, none in ((1, heads), (-1, tails)))
        return np.column_stack([self.features, before, after, heads, tails, np.ones(len(heads))])

    def weighed(self, weights: np.ndarray) -> np.ndarray:
        """The sum of each line's weighted features, without laying them all out."""
        heads, tails = self.edges()
        own, before, after = (self.features @ weights[: 3 * OWN].reshape(3, OWN).T.astype(np.float32)).astype(np.float64).T
        return own + np.roll(before, 1) * ~heads + np.roll(after, -1) * ~tails + np.column_stack([heads, tails]) @ weights[3 * OWN : -1] + weights[-1]


class Chain(NamedTuple):
    """Weights of the features for the label good, and of each pair of neighbouring labels (0: bad, 1: good)."""

    features: np.ndarray
    pairs: np.ndarray

    def passes(self, lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Log scores of each line's labels, of all that comes before and after it, and of each text as a whole.

        All texts take a step at once; those with fewer lines drop out earlier.
        """
        scores = np.zeros((len(lines.features), 2))
        scores[:, 1] = lines.weighed(self.features)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        counts = np.diff(lines.cuts)
        order = np.argsort(-counts, kind="stable")
        starts, sizes = lines.cuts[:-1][order], counts[order]
        left = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0)) + 1), "left")
        for k in range(1, len(left) - 1):
            at = starts[: left[k]] + k
            # left[k] texts have more than k lines.
            ahead[at] += np.logaddexp(ahead[at - 1, 0, None] + self.pairs[0], ahead[at - 1, 1, None] + self.pairs[1])
        for k in range(1, len(left) - 1):
            at = starts[: left[k]] + sizes[: left[k]] - 1 - k
            next_ = scores[at + 1] + behind[at + 1]
            behind[at] = np.logaddexp(self.pairs[:, 0] + next_[:, :1], self.pairs[:, 1] + next_[:, 1:])
        whole = np.full(len(counts), np.nan)
        full = counts > 0
        whole[full] = np.logaddexp(*ahead[lines.cuts[1:][full] - 1].T)
        return scores, ahead, behind, whole

    def good(self, lines: Lines) -> np.ndarray:
        """The score of each text. One without words is as good as nothing tells: 0.5, less a little, so it isn't called good."""
        _, ahead, behind, whole = self.passes(lines)
        counts = np.diff(lines.cuts)
        chance = np.exp(np.minimum(ahead[:, 1] + behind[:, 1] - np.repeat(whole, counts), 0))
        rows = np.repeat(np.arange(len(counts)), counts)
        length = np.bincount(rows, lines.lengths, len(counts))
        # Rounded, so that equal chances give the same score in every text.
        return np.where(length > 0, np.bincount(rows, lines.lengths * chance, len(counts)) / np.maximum(length, 1), 0.49).clip(0, 1).round(12)


def fit(lines: Lines, labels: np.ndarray, seed: int = 7) -> Chain:
    """Fit a chain by AdaGrad on the likelihood of each text's labels, all lines of a text having the same one."""
    chain = Chain(np.zeros(SIZE), np.zeros((2, 2)))
    squares = [np.full(w.shape, 1e-3) for w in chain]
    counts, rng = np.diff(lines.cuts), np.random.default_rng(seed)
    # Texts of about equal length share a batch.
    batches = np.array_split(np.argsort(counts, kind="stable"), max(1, len(counts) // BATCH))
    for _ in range(PASSES):
        for b in rng.permutation(len(batches)):
            texts = batches[b][counts[batches[b]] > 0]
            if not len(texts):
                continue
            at = np.concatenate([np.arange(lines.cuts[t], lines.cuts[t + 1]) for t in texts])
            own = Lines(lines.features[at], lines.lengths[at], np.append(0, np.cumsum(counts[texts])))
            scores, ahead, behind, whole = chain.passes(own)
            sizes = counts[texts]
            total, truth = np.repeat(whole, sizes), np.repeat(labels[texts], sizes)
            # Long texts count no more than short ones.
            share = np.repeat(1 / sizes, sizes) / len(texts)
            error = (np.exp(ahead[:, 1] + behind[:, 1] - total) - truth) * share
            inner = np.ones(len(at), bool)
            inner[own.cuts[:-1]] = False
            k = np.flatnonzero(inner)
            both = np.exp(ahead[k - 1][:, :, None] + chain.pairs + (scores + behind)[k][:, None, :] - total[k][:, None, None])
            both[np.arange(len(k)), truth[k], truth[k]] -= 1
            gradients = own.with_neighbours().T @ error + DECAY * chain.features, np.tensordot(share[k], both, 1) + DECAY * chain.pairs
            for weights, square, gradient in zip(chain, squares, gradients):
                square += gradient**2
                weights -= RATE * gradient / np.sqrt(square)
    return chain


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            lines = Lines.of(part.column("text"))
            own = [slice(*cut) for cut in zip(lines.cuts[:-1], lines.cuts[1:])]
            fit_ = np.array([0 < cut.stop - cut.start <= MOST_LINES for cut in own], bool)
            chosen = part.filter(pa.array(fit_))
            own = [cut for cut, fits in zip(own, fit_) if fits]
            yield pa.RecordBatch.from_pydict({
                "doc_id": chosen.column("doc_id"), "quality": chosen.column("quality"),
                "features": pa.array([np.packbits(lines.features[cut].astype(bool)).tobytes() for cut in own], pa.binary()),
                "lengths": pa.array([lines.lengths[cut].tobytes() for cut in own], pa.binary()),
            })


def train(documents: DataFrame, labels: DataFrame, most: int = MOST_TRAINING) -> Chain:
    """Fit a chain to documents with a label (quality: 1 good, 0 bad), at most `most`, chosen by a hash of their ids."""
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).cast("int").alias("quality"))
    chosen = known.join(documents.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(_listed, "doc_id long, quality int, features binary, lengths binary").toPandas()
    rows = rows.sort_values(["doc_id", "features"]).drop_duplicates("doc_id")
    if rows.empty:
        return Chain(np.zeros(SIZE), np.zeros((2, 2)))
    lengths = [np.frombuffer(v, np.int64) for v in rows.lengths]
    features = [np.unpackbits(np.frombuffer(v, np.uint8), count=len(n) * OWN).reshape(-1, OWN) for v, n in zip(rows.features, lengths)]
    return fit(Lines(np.concatenate(features).astype(np.float32), np.concatenate(lengths), np.append(0, np.cumsum(list(map(len, lengths))))), rows.quality.to_numpy())


def score(documents: DataFrame, chain: Chain) -> DataFrame:
    """The score of each document. Needs doc_id and text; rows stay as often as they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": pa.array(chain.good(Lines.of(part.column("text"))))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def judge_lines(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from labelled documents, then score all.

    `documents` has doc_id and text, `labels` doc_id and quality (1 or 0); other columns are
    ignored. Returns doc_id, score (0 to 1) and good: whether the score reaches GOOD_FROM. A text
    without words gets 0.49 and isn't good. Without any label all other texts get 0.5.
    """
    return score(documents, train(documents, labels)).withColumn("good", F.col("score") >= GOOD_FROM)


def held_out() -> Column:
    """A fixed third of the documents, whose labels are for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every stored document with a field that has not seen the held-out labels."""
    labels = read_table(spark, root, "labels").where(~held_out())
    return judge_lines(read_table(spark, root, "documents"), labels).select("doc_id", held_out().alias("held_out"), "score", F.col("good").cast("int").alias("predicted"))
