"""Toxicity of texts by a small convolutional network, trained and run in NumPy.

Words are runs of letters and digits, in lower case. A hash gives each word one of
BUCKETS embeddings. Filters that span one, two and three words slide over the text; of
each filter only the strongest response counts, so one insult in a long text is seen.
A logistic layer turns the responses into a score from 0 to 1.

The network learns from at most MOST_TRAINING labelled documents. Thresholds are then set
per language on the scores of all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.textbytes import LOWER, rows_of, slices, span_hashes, spans, utf8
from docflow.tables import read_table

BUCKETS, SIZE = 1 << 16, 8
WIDTHS, FILTERS = (1, 2, 3), 8
#: Labelled documents to train on.
MOST_TRAINING = 8_000
STEPS, BATCH, RATE = 1_500, 32, 0.05
#: A word's embedding counts if so many training documents hold it; rarer words are neutral.
LEAST_DOCUMENTS = 4
#: The share of words hidden in each training step, so that the network doesn't learn single texts by heart.
HIDDEN = 0.5
PREDICTED_FROM = 0.3
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All rows' words as buckets from 1 on, with two zeros after each row, and where rows start."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends = spans(_WORD[data], offsets)
    buckets = (span_hashes(data, starts, ends) % np.uint64(BUCKETS - 1)).astype(np.int32) + 1
    cuts = np.searchsorted(starts, offsets)
    padded = np.insert(buckets, np.repeat(cuts[1:], 2), 0)
    return padded, cuts + 2 * np.arange(len(cuts))


@dataclass
class Network:
    """Weights: word embeddings (0 is padding), a matrix and offset per width, and the last layer."""

    words: np.ndarray
    filters: list[np.ndarray]
    offsets: list[np.ndarray]
    last: np.ndarray
    bias: float = 0.0
    squares: dict = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 3) -> Network:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        words = normal(BUCKETS, SIZE) * np.float32(0.3)
        words[0] = 0
        return cls(words, [normal(w, SIZE, FILTERS) for w in WIDTHS], [np.zeros(FILTERS, np.float32) for _ in WIDTHS], normal(len(WIDTHS) * FILTERS))

    def responses(self, buckets: np.ndarray) -> list[np.ndarray]:
        """Each width's filters at every position, as far as the padding allows."""
        seen, n = self.words[buckets], len(buckets) - 2
        return [sum(seen[i : i + n] @ matrix[i] for i in range(width)) for width, matrix in zip(WIDTHS, self.filters)]

    def scores(self, buckets: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The score of each row. A row without words gets that of padding alone."""
        strongest = []
        for found, offset in zip(self.responses(np.append(buckets, [0, 0])), self.offsets):
            # The last of a row's two zeros is left out: windows there could reach into the next row.
            found[cuts[1:] - 1] = -np.inf
            strongest.append(np.maximum(np.maximum.reduceat(found, cuts[:-1]) + offset, 0))
        return 1 / (1 + np.exp(-(np.hstack(strongest) @ self.last + self.bias).astype(np.float64)))

    def _step(self, name: object, weights: np.ndarray, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        """AdaGrad, on some rows only if given."""
        seen = self.squares.setdefault(name, np.full(weights.shape, 1e-6, np.float32))
        seen[rows] += gradient**2
        weights[rows] -= RATE * gradient / np.sqrt(seen[rows])

    def learn(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """One step on a few texts, each with two zeros at its end."""
        peaks, strongest = [], []
        for buckets in texts:
            at, top = [], []
            for found, offset in zip(self.responses(np.append(buckets, [0, 0])), self.offsets):
                found = found[: len(buckets) - 1]
                at.append(found.argmax(axis=0))
                top.append(np.maximum(found[at[-1], np.arange(FILTERS)] + offset, 0))
            peaks.append(at)
            strongest.append(np.concatenate(top))
        strongest = np.array(strongest)
        error = (1 / (1 + np.exp(-(strongest @ self.last + self.bias))) - labels).astype(np.float32) / len(labels)
        back = np.outer(error, self.last) * (strongest > 0)
        touched, pulls = [], []
        for w, width in enumerate(WIDTHS):
            own = back[:, w * FILTERS : (w + 1) * FILTERS]
            positions = np.array([p[w] for p in peaks])[:, :, None] + np.arange(width)
            at = np.array([np.append(t, [0, 0])[p] for t, p in zip(texts, positions)])
            touched.append(at.ravel())
            pulls.append(np.einsum("tf,wsf->tfws", own, self.filters[w]).reshape(-1, SIZE))
            gradient = np.einsum("tf,tfws->wsf", own, self.words[at])
            self._step(w, self.filters[w], gradient)
            self._step((w, "offset"), self.offsets[w], own.sum(axis=0))
        rows, inverse = np.unique(np.concatenate(touched), return_inverse=True)
        gradient = np.zeros((len(rows), SIZE), np.float32)
        np.add.at(gradient, inverse, np.concatenate(pulls))
        gradient[~self.words[rows].any(axis=1)] = 0
        self._step("words", self.words, gradient, rows)
        self._step("last", self.last, error @ strongest)
        self.bias -= RATE * float(error.sum())


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            buckets, cuts = word_buckets(part.column("text"))
            words = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(buckets))
            yield pa.RecordBatch.from_arrays([words, part.column("toxic")], ["words", "toxic"])


def train(documents: DataFrame, labels: DataFrame, most: int = MOST_TRAINING, seed: int = 3) -> Network:
    """Fit a network to documents with a label (toxic: 1 or 0), at most `most`, chosen by a hash of their ids."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    chosen = known.join(documents.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(_labelled_words, "words array<int>, toxic int").toArrow()
    network = Network.new(seed)
    texts = [np.array(w.values, np.int32) for w in rows.column("words")]
    truth = rows.column("toxic").to_numpy()
    if len(set(truth.tolist())) < 2:
        network.last[:] = 0
        share = (truth.sum() + 0.5) / (len(truth) + 10)
        network.bias = float(np.log(share / (1 - share)))
        return network
    network.bias = float(np.log(truth.mean() / (1 - truth.mean())))
    held = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=BUCKETS)
    network.words[held < LEAST_DOCUMENTS] = 0
    rng, order = np.random.default_rng(seed), np.zeros(0, int)
    for _ in range(STEPS):
        if len(order) < BATCH:
            order = np.append(order, rng.permutation(len(texts)))
        some, order = order[:BATCH], order[BATCH:]
        network.learn([np.where(rng.random(len(texts[k])) < HIDDEN, 0, texts[k]) for k in some], truth[some])
    network.squares = {}
    return network


def score(documents: DataFrame, network: Network) -> DataFrame:
    """Add score to doc_id and lang; rows stay as often as they occur. A null or empty text gets a score too."""
    spark = documents.sparkSession
    # Two megabytes, whatever the corpus.
    shared = spark.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                scores = shared.value.scores(*word_buckets(part.column("text")))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "lang": part.column("lang"), "score": pa.array(scores)})

    return documents.select("doc_id", "lang", "text").mapInArrow(run, "doc_id long, lang string, score double")


def choose_thresholds(scored: DataFrame, labels: DataFrame) -> dict[str | None, float]:
    """Per language the score from which a text counts as toxic: the one with the best F1 on labelled documents.

    The entry for None serves languages without a toxic label. Scores are compared in steps of 0.01.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    bins = scored.join(known, "doc_id").groupBy("lang", F.floor(F.col("score") * 100).cast("int").alias("bin"), "toxic").count()
    # At most 202 rows a language.
    counts: dict = {}
    for row in bins.collect():
        for lang in {row.lang, None}:
            counts.setdefault(lang, np.zeros((2, 101)))[row.toxic][row.bin] += row["count"]
    chosen: dict = {None: 0.5}
    for lang, (good, toxic) in counts.items():
        if toxic.sum():
            caught, wrong = toxic[::-1].cumsum()[::-1], good[::-1].cumsum()[::-1]
            chosen[lang] = float((2 * caught / (toxic.sum() + caught + wrong))[1:].argmax() + 1) / 100
    return chosen


def judge_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from labelled documents, then score all.

    `documents` has doc_id, lang and text, `labels` doc_id and toxic (1 or 0). Returns per row
    doc_id, lang, score and toxic: whether the score reaches its language's threshold. Only
    the text makes the score. Without labels of both kinds all texts get the same score.
    """
    scored = score(documents, train(documents, labels))
    thresholds = choose_thresholds(scored, labels)
    limit = F.lit(thresholds.pop(None))
    for lang, threshold in thresholds.items():
        limit = F.when(F.col("lang") == lang, threshold).otherwise(limit)
    return scored.withColumn("toxic", F.col("score") >= limit)


def held_out() -> Column:
    """A fixed quarter of the documents, whose labels are for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every stored document with a network that has not seen the held-out labels."""
    labels = read_table(spark, root, "labels").where(~held_out())
    return judge_toxicity(read_table(spark, root, "documents"), labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"), "toxic"
    )
