"""Quality rules whose cutoffs come with a guarantee.

Each rule compares one measure of a text with a cutoff. Cutoffs are chosen per stratum
(a language) on labelled documents. For each rule they are tried from the most lenient
on; a cutoff is safe while the exact binomial upper bound of the share of good documents
it rejects stays within the rule's part of the allowed share. The first unsafe cutoff
ends the search, so trying several costs no confidence; the allowed error is divided
among rules and strata. With confidence 1 - ERROR, no stratum loses more than
MAX_FALSE_REJECTION of its good documents to all rules together. A stratum with too few
labels to show that gets no rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.textbytes import code_points, mixed, rows_of, slices, span_hashes, spans, utf8, words
from docflow.tables import read_table

MAX_FALSE_REJECTION = 0.03
ERROR = 0.1
#: Among safe cutoffs, a lost good document weighs as much as so many bad ones caught.
COST = 10
#: Languages with rules of their own; all others share the rest.
STRATA = ("en", "de", "fr", "es")
SYMBOLS = b"#*$%&|<>"
#: Documents fail at once with fewer words, or with a larger percentage of words in repeated windows.
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW_WORDS = 50, 50, 3

#: Per rule a measure of the counts below and its cutoffs, most lenient first; larger values are rejected.
#: Spark may work out a measure that several strata share before it looks at the conditions, so for empty texts too.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", (3.0, 2.0, 1.5, 1.0, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1)),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1)),
    "capitals": ("try_divide(n_capitals, word_chars)", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2)),
    "exclamations": ("try_divide(n_exclamations, n_words)", (2.0, 1.5, 1.0, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1)),
    "long_words": ("try_divide(word_chars, n_words)", (40.0, 30.0, 20.0, 16.0, 14.0, 12.0, 11.0, 10.0)),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations")


def _flags(characters: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(characters)] = True
    return flags


_IS_SYMBOL, _IS_CAPITAL, _IS_EXCLAMATION = _flags(SYMBOLS), _flags(bytes(range(65, 91))), _flags(b"!")


def _copies(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether an equal one stands before it, and whether it occurs twice or more."""
    _, first, inverse, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first[inverse] != np.arange(len(keys)), count[inverse] > 1


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text."""
    data, offsets = utf8(column)
    n = len(offsets) - 1
    per_row = lambda rows, weights=None: np.bincount(rows, weights, minlength=n).astype(np.int64)
    marked = lambda flags: per_row(rows_of(np.flatnonzero(flags[data]), offsets))
    starts, ends, rows = words(data, offsets)
    chars = code_points(data)
    salt = mixed(np.arange(1, n + 1, dtype=np.uint64))

    lines, line_ends = spans(data != 10, offsets)
    before = np.searchsorted(starts, lines)
    has_word = before < np.searchsorted(starts, line_ends)
    # A word that holds the line's first byte starts there too, as the byte before it is a line break.
    lines, line_ends = lines[has_word], line_ends[has_word]
    line_rows = rows_of(lines, offsets)
    again, _ = _copies(span_hashes(data, lines, line_ends) + salt[line_rows])

    hashes = span_hashes(data, starts, ends)
    windows = np.zeros(max(0, len(hashes) - WINDOW_WORDS + 1), np.uint64)
    for i in range(WINDOW_WORDS):
        windows = mixed(windows + hashes[i : i + len(windows)])
    whole = np.flatnonzero(rows[: len(windows)] == rows[WINDOW_WORDS - 1 :]) if len(windows) else np.zeros(0, np.int64)
    _, twice = _copies(windows[whole] + salt[rows[whole]])
    repeated = np.zeros(len(hashes), bool)
    for i in range(WINDOW_WORDS):
        repeated[whole[twice] + i] = True

    return {
        "n_words": per_row(rows),
        "word_chars": per_row(rows, chars[ends] - chars[starts]),
        "n_symbols": marked(_IS_SYMBOL),
        "n_dup_lines": per_row(line_rows[again]),
        "n_repeat_words": per_row(rows[repeated]),
        "n_lines": per_row(line_rows),
        "n_capitals": marked(_IS_CAPITAL),
        "n_exclamations": marked(_IS_EXCLAMATION),
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.RecordBatch.from_pydict({c: part.column(c) for c in ("doc_id", "lang")} | {c: pa.array(v) for c, v in measure(part.column("text")).items()})


def upper_bound(rejected: int, total: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper bound of a share: the largest one under which so few rejections still have probability `error`."""
    if rejected >= total:
        return 1.0
    terms = np.arange(rejected + 1)
    ways = np.array([math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1) for k in terms])
    low, high = rejected / total, 1.0
    for _ in range(50):
        share = (low + high) / 2
        logs = ways + terms * math.log(share) + (total - terms) * math.log1p(-share)
        low, high = (share, high) if np.exp(logs).sum() > error else (low, share)
    return high


def _steps(rule: str) -> Column:
    """How many of the rule's cutoffs reject a document."""
    measured, cutoffs = RULES[rule]
    return sum(F.when(F.expr(measured) > c, 1).otherwise(0) for c in cutoffs)


def _stratum() -> Column:
    return F.when(F.col("lang").isin(*STRATA), F.col("lang")).otherwise("other")


def choose_cutoffs(measured: DataFrame, labels: DataFrame) -> dict[str, dict[str, float]]:
    """Per stratum the cutoff of each rule that has a safe one. `labels` has doc_id and quality (1: good, 0: bad).

    Of the safe cutoffs, the most lenient one with the best balance of bad documents caught and good ones lost.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    held = passed(measured, {}).where("not base_failed").join(known, "doc_id").select(
        _stratum().alias("stratum"), F.col("quality") > 0, F.explode(F.create_map(*(x for r in RULES for x in (F.lit(r), _steps(r))))).alias("rule", "steps")
    ).toDF("stratum", "good", "rule", "steps")
    # At most a row for each stratum, rule, cutoff and label.
    counts: dict = {}
    for row in held.groupBy("stratum", "good", "rule", "steps").count().collect():
        counts.setdefault((row.stratum, row.rule), {True: np.zeros(99, int), False: np.zeros(99, int)})[row.good][row.steps] += row["count"]
    chosen: dict = {}
    for (stratum, rule), by_label in counts.items():
        cutoffs, most = RULES[rule][1], 0
        for i, cutoff in enumerate(cutoffs, 1):
            # A cutoff rejects what all stricter ones reject too.
            at = len(cutoffs) + 1 - i
            lost, caught = int(by_label[True][at:].sum()), int(by_label[False][at:].sum())
            if upper_bound(lost, int(by_label[True].sum()), ERROR / len(RULES) / (len(STRATA) + 1)) > MAX_FALSE_REJECTION / len(RULES):
                break
            if (gain := caught - COST * lost) > most:
                most = gain
                chosen.setdefault(stratum, {})[rule] = cutoff
    return chosen


def passed(measured: DataFrame, cutoffs: dict[str, dict[str, float]]) -> DataFrame:
    """Add base_failed and kept."""
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    rejected = F.lit(False)
    for stratum, rules in cutoffs.items():
        for rule, cutoff in rules.items():
            rejected = rejected | ((_stratum() == stratum) & F.coalesce(F.expr(RULES[rule][0]) > cutoff, F.lit(False)))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~(failed | rejected))


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Needs doc_id, lang and text; other columns are ignored. Returns per row doc_id, lang, the
    counts, base_failed and kept. A null text has no words and fails. Rows stay as often as
    they occur. Labels of documents that aren't there are ignored; without labels only the
    base rules decide.
    """
    counts = ", ".join(f"{c} long" for c in COUNTS)
    # Measured twice, once for the labelled documents: cheaper than writing the counts of all.
    measured = documents.select("doc_id", "lang", "text").mapInArrow(_measured, f"doc_id long, lang string, {counts}")
    return passed(measured, choose_cutoffs(measured, labels))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every stored document."""
    return judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels")).drop("lang")
