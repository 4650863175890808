"""How the tokens of two tokenizers line up in the same texts.

The first tokenizer is a byte-level BPE, the second a SentencePiece model. Both tokenize a
text as if a space stood before it. Where a token of each ends at the same byte, the two
are linked, and the text falls into groups of tokens that cover the same bytes. Counting the
links over a corpus tells which token of one vocabulary stands for which of the other.

Many documents are copies. Rows are shuffled by their full text, so each distinct text is
tokenized and aligned once; its links count as often as the text occurs. The measures then
go back to every document that holds the text.

Linked tokens end together, so one is a suffix of the other. Hence the vocabularies alone
bound how many different pairs can occur (a few hundred thousand), however large the corpus.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.storage import saved
from docflow.llm.textbytes import SPACE, slices, span_hashes, utf8
from docflow.llm.token_ids import WIDE_SPACE, encoder
from docflow.tables import read_table

#: A task forgets its stretches once it holds so many.
MOST_KNOWN = 200_000
#: Bytes of text that are aligned at once; the arrays and strings for it take many times as much memory.
ALIGNED = 1 << 20
#: Texts that make up more than one in so many rows; there are fewer of them than this.
HOT_SHARE = 1000
PIECE_SPACE = "▁"


class Vocabularies:
    """Both tokenizers, the bytes of their tokens and all pairs that can be linked."""

    def __init__(self, bytes_file: str, pieces_file: str):
        import sentencepiece

        self.encoder = encoder(bytes_file)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        self.space = self.pieces.piece_to_id(PIECE_SPACE)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.second = [bytes([int(p[1:-1], 16)]) if self.pieces.is_byte(i) else p.replace(PIECE_SPACE, " ").encode() for i, p in enumerate(names)]
        ids = {i: token for token, i in self.encoder._mergeable_ranks.items()}
        self.first = [ids.get(i, b"") for i in range(max(ids) + 1)]
        if any(PIECE_SPACE in p.lstrip(PIECE_SPACE) for p in names):
            raise ValueError("the model has pieces that go on after a space")
        #: White space before which a text can be cut: no piece joins it to what comes before.
        self.cuts = np.zeros(256, bool)
        self.cuts[[ord(c) for c in " \t\n\v\f\r" if not any(c in p and len(p) > 1 for p in names)]] = True
        codes = array("q")
        first, second = self._by_text(self.first), self._by_text(self.second)
        for text, own in first.items():
            for start in range(len(text)):
                codes.extend(a * len(names) + b for b in second.get(text[start:], ()) for a in own)
        for text, own in second.items():
            for start in range(1, len(text)):
                codes.extend(a * len(names) + b for a in first.get(text[start:], ()) for b in own)
        #: All pairs in ascending order, packed and as (a, b); links are places in this list.
        self.codes = np.unique(np.frombuffer(codes, np.int64))
        self.pairs = np.column_stack(np.divmod(self.codes, len(names)))
        self.first_sizes = np.array([len(t) for t in self.first])
        self.second_sizes = np.array([len(t) for t in self.second])

    @staticmethod
    def _by_text(tokens: list[bytes]) -> dict[bytes, list[int]]:
        found: dict[bytes, list[int]] = {}
        for i, text in enumerate(tokens):
            if text:
                found.setdefault(text, []).append(i)
        return found

    def align(self, stretches: list[bytes]) -> Aligned:
        """Align stretches that start with white space. One whose bytes the tokens don't give back fails."""
        texts = [stretch.decode() for stretch in stretches]
        a = [self.encoder.encode_ordinary(text) for text in texts]
        # The model puts a space before each text it is given.
        b = self.pieces.encode([text[1:] if text[0] == " " else text for text in texts])
        b = [ids if text[0] == " " else ids[1:] for ids, text in zip(b, texts)]
        # But none before an empty one.
        b = [[self.space] if text == " " else ids for ids, text in zip(b, texts)]
        failed = np.array([b"".join([self.second[i] for i in ids]) != stretch for ids, stretch in zip(b, stretches)], bool)
        for i in np.flatnonzero(failed):
            a[i], b[i] = [], []
        sizes = np.array([list(map(len, a)), list(map(len, b)), failed]).T
        first, second = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        # The stretches lie end to end, and both kinds of tokens end where a stretch does.
        end_a, end_b = np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])
        at = np.searchsorted(end_b, end_a)
        last_a = np.flatnonzero(end_b[at] == end_a)
        last_b = at[last_a]
        links = np.searchsorted(self.codes, first[last_a] * len(self.second) + second[last_b])
        listed = lambda ids, last: pc.binary_join(_lists(np.append(0, last + 1), pa.array(ids).cast(pa.string())), ",")
        groups = pc.binary_join_element_wise(listed(first, last_a), listed(second, last_b), "|")
        ends = np.searchsorted(last_a, np.append(0, np.cumsum(sizes[:, 0])))
        return Aligned(sizes, ends, links.astype(np.int32), pc.binary_join(_lists(ends, groups), ";"))


class Aligned(NamedTuple):
    """Stretches or texts: the numbers of both kinds of tokens and whether it failed; where each one's links start; links; groups."""

    sizes: np.ndarray
    ends: np.ndarray
    links: np.ndarray
    groups: pa.Array

    def take(self, chosen: np.ndarray, ends: np.ndarray) -> Aligned:
        """Put chosen stretches together to texts; `ends` tells where each text's start among them."""
        counts = np.diff(self.ends)[chosen]
        after = np.append(0, np.cumsum(counts))
        links = self.links[np.arange(after[-1]) + np.repeat(self.ends[chosen] - after[:-1], counts)]
        return Aligned(np.add.reduceat(self.sizes[chosen], ends[:-1], axis=0), after[ends], links, pc.binary_join(_lists(ends, self.groups.take(pa.array(chosen))), ";"))

    def and_(self, more: Aligned) -> Aligned:
        return Aligned(np.concatenate([self.sizes, more.sizes]), np.concatenate([self.ends, more.ends[1:] + self.ends[-1]]), np.concatenate([self.links, more.links]), pa.concat_arrays([self.groups, more.groups]))


def _lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


@lru_cache(maxsize=2)
def vocabularies(bytes_file: str, pieces_file: str) -> Vocabularies:
    return Vocabularies(bytes_file, pieces_file)


class Aligner:
    """Aligns batches of texts; keeps each stretch it has aligned for the batches that follow."""

    def __init__(self, known: Vocabularies):
        self.vocabularies = known
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.known = Aligned(np.zeros((0, 3), np.int64), np.zeros(1, np.int64), np.zeros(0, np.int32), pa.array([], pa.string()))

    def align(self, column: pa.Array) -> Aligned:
        """Align whole texts, none of them null or empty. One that fails has no tokens."""
        if len(self.slots) > MOST_KNOWN:
            self._forget()
        data, offsets = utf8(pc.binary_join_element_wise("", column, " "))
        space = SPACE[data]
        heads = space & self.vocabularies.cuts[data]
        heads[1:] &= ~space[:-1]
        # White space beyond ASCII can join what stands around it, so such a text stays whole.
        wide = pc.match_substring_regex(column, WIDE_SPACE).to_numpy(zero_copy_only=False)
        heads &= ~np.repeat(wide, np.diff(offsets))
        heads[offsets[:-1]] = True
        starts = np.flatnonzero(heads)
        ends = np.append(starts[1:], len(data))
        keys, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = [i for i, key in enumerate(keys.tolist()) if key not in self.slots]
        if new:
            raw, own = data.tobytes(), first[new]
            self.slots.update(zip(keys[new].tolist(), range(len(self.slots), len(self.slots) + len(new))))
            self.known = self.known.and_(self.vocabularies.align([raw[s:e] for s, e in zip(starts[own].tolist(), ends[own].tolist())]))
        slots = np.array([self.slots[key] for key in keys.tolist()])[inverse]
        cuts = np.searchsorted(starts, offsets)
        texts = self.known.take(slots, cuts)
        if not texts.sizes[:, 2].any():
            return texts
        fine = np.repeat(texts.sizes[:, 2] == 0, np.diff(cuts))
        nothing = Aligned(np.zeros((1, 3), np.int64), np.zeros(2, np.int64), texts.links[:0], pa.array([""], pa.string()))
        # Each failed text becomes one empty stretch.
        slots = np.where(fine, slots, len(self.slots))
        keep = fine.copy()
        keep[cuts[:-1]] = True
        return self.known.and_(nothing).take(slots[keep], np.append(0, np.cumsum(keep))[cuts])


def _align(files: tuple[str, str], with_groups: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabularies(*files))
        for batch in batches:
            for part in slices(batch, "text", ALIGNED):
                found = aligner.align(part.column("text"))
                groups = found.groups if with_groups else [hashlib.sha256(g.as_buffer()).hexdigest() if g.as_py() else "" for g in found.groups]
                yield pa.RecordBatch.from_pydict({
                    "key": part.column("key"), "copies": part.column("copies"), "n_a": pa.array(found.sizes[:, 0]), "n_b": pa.array(found.sizes[:, 1]),
                    "links": pa.ListArray.from_arrays(pa.array(found.ends, pa.int32()), pa.array(found.links)),
                    "groups": pa.array(groups).cast(pa.string()),
                })

    return run


def _link_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        lists = batch.column("links")
        links = lists.flatten().to_numpy()
        copies = np.repeat(batch.column("copies").to_numpy(), pc.list_value_length(lists).to_numpy())
        # Whole numbers up to 2**53 are exact in the sums of a batch.
        own = np.bincount(links, copies, minlength=len(counts)).astype(np.int64)
        own[: len(counts)] += counts
        counts = own
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["link", "count"])


def _measures(counts: np.ndarray, best: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("links")
            links, sizes = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            summed = lambda values: np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)])
            own = {c: batch.column(c) for c in ("key", "copies", "n_a", "n_b", "groups")}
            yield pa.RecordBatch.from_pydict(own | {"n_links": pa.array(sizes), "n_best": pa.array(summed(best[links].astype(np.int64))), "count_sum": pa.array(summed(counts[links]))})

    return run


MEASURES = ("n_a", "n_b", "n_links", "n_best", "count_sum")


def align_tokens(documents: DataFrame, bytes_file: str, pieces_file: str, with_groups: bool = True) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every document, and count which tokens stand for each other.

    Needs doc_id (long) and text; other columns are ignored. `bytes_file` is a byte-level BPE,
    `pieces_file` a SentencePiece model; every executor must have both.

    Returns two tables. The first has per document doc_id, n_a and n_b (its tokens of both
    kinds), n_links, n_best (links whose pair is the most frequent one of its second token),
    count_sum (the corpus-wide counts of its links) and groups, like `a1,a2|b1;a3|b2,b3`, or
    only their SHA-256 digest. The second has a_id, b_id and count for each linked pair. A text
    that is null or empty, or that the tokens don't give back byte by byte, has zeros and no
    groups. Repeated rows stay and count each.
    """
    spark = documents.sparkSession
    texts = documents.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    key = F.unhex(F.sha2("text", 256))
    aligned = saved(
        texts.select(key.alias("key"), "copies", "text").mapInArrow(
            _align((bytes_file, pieces_file), with_groups), "key binary, copies long, n_a long, n_b long, links array<int>, groups string"
        ),
        "aligned-texts",
    )
    pairs = vocabularies(bytes_file, pieces_file).pairs
    found = aligned.select("links", "copies").mapInArrow(_link_counts, "link long, count long").groupBy("link").agg(F.sum("count").alias("count")).toArrow()
    # One number for each pair that the vocabularies allow.
    counts, highest = np.zeros(len(pairs), np.int64), np.zeros(int(pairs[:, 1].max(initial=0)) + 1, np.int64)
    counts[found.column("link").to_numpy()] = found.column("count").to_numpy()
    np.maximum.at(highest, pairs[:, 1], counts)
    seen = np.flatnonzero(counts)
    counted = spark.createDataFrame(pa.table({"a_id": pairs[seen, 0], "b_id": pairs[seen, 1], "count": counts[seen]}))
    measured = aligned.mapInArrow(
        _measures(counts, counts == highest[pairs[:, 1]]),
        "key binary, copies long, n_a long, n_b long, groups string, n_links long, n_best long, count_sum long",
    )
    return _to_documents(documents.select(F.col("doc_id").cast("long"), key.alias("key"), (F.col("text") != "").alias("full")), saved(measured, "text-measures")), counted


def _to_documents(documents: DataFrame, measured: DataFrame) -> DataFrame:
    """Join the measures of each text to the documents that hold it.

    Frequent texts are few, so they are broadcast; only the others' documents are shuffled by text.
    """
    total = measured.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    values = F.struct(*MEASURES, "groups")
    hot = F.col("copies") * HOT_SHARE > total
    known = documents.join(F.broadcast(measured.where(hot).select("key", values.alias("hot"))), "key", "left")
    # Documents that need no partner any more are dealt out evenly, under keys that no text has.
    spread = F.monotonically_increasing_id().cast("string").cast("binary")
    open_ = F.col("full") & F.col("hot").isNull()
    joined = known.withColumn("key", F.when(open_, F.col("key")).otherwise(spread)).join(measured.where(~hot).select("key", values.alias("other")), "key", "left")
    found = F.coalesce("hot", "other")
    return joined.select("doc_id", *(F.coalesce(found[m], F.lit(0)).alias(m) for m in MEASURES), F.coalesce(found["groups"], F.lit("")).alias("groups"))


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Alignment measures of every stored document, for the two tokenizers in the folder that TOKENIZER_DIR names."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    measures, _ = align_tokens(read_table(spark, root, "documents"), *files, with_groups=False)
    # Each group ends with the one link it has.
    return measures.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
