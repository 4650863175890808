"""SentencePiece ids of texts: the N best segmentations, and back to text.

A text's pieces form a lattice, and a segmentation is a path through it. A forward Viterbi
pass finds the best score from the start to every position. An A* search then walks back
from the end: the forward scores are the exact cost of what is still open, so paths come
out best first. No piece joins a visible character to the space after it, so the lattice
falls apart before each run of spaces. Each distinct stretch is searched once per task; the
N best of a text follow from the few stretches whose second choice costs least.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from docflow.llm.textbytes import growing_hashes, rows_of, slices, span_hashes, utf8
from docflow.tables import read_table

BEST = 3
SPACE = "▁"
#: A character without a piece costs this much more than the rarest piece.
UNKNOWN = 10.0
MOST_KNOWN = 600_000


class PieceModel:
    """The pieces of a SentencePiece model with log probabilities.

    A unigram model has them. A BPE model has merge ranks instead; Zipf's law turns a rank
    into a log probability. Characters without a piece are spelled in bytes.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in plain}
        if all(s == int(s) for s in scores.values()):
            scores = {i: -math.log(2 - s) for i, s in scores.items()}
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): s for i, s in scores.items()}
        self.longest = max(map(len, self.ids), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.unknown_id = model.unk_id()
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces that go on after a space")
        texts = [b""] * size
        for piece, i in self.ids.items():
            texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            texts[i] = bytes([byte])
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])[:-1]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        # Pieces by the hash of their bytes, and a bitmap that rules out most other strings.
        known = np.sort(np.array(list(self.ids.values()), np.int64))
        hashes = span_hashes(self.text, self.starts[known], self.starts[known] + self.lengths[known])
        order = np.argsort(hashes)
        self.hashes, self.by_hash = hashes[order], known[order].astype(np.int32)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes & np.uint64(len(self.maybe) - 1)] = True
        self.score_of = np.zeros(size)
        for piece, i in self.ids.items():
            self.score_of[i] = self.scores[piece]
        self.most_bytes = int(self.lengths[known].max(initial=1))
        self.byte_ids = np.array([self.bytes.get(b, self.unknown_id) for b in range(256)], np.int32)

    def _spelled(self, character: str) -> list[int]:
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown_id]

    def n_best(self, stretch: str, n: int) -> list[tuple[float, list[int]]]:
        """Up to n segmentations of a stretch with their scores, best first."""
        # Spaces become the piece sign; a piece sign in the text itself matches no piece.
        text = stretch.replace(SPACE, "\ud800").replace(" ", SPACE)
        size, scores = len(text), self.scores
        best = [0.0] + [-math.inf] * size
        arriving: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            here = best[start]
            for end in range(start + 1, min(size, start + self.longest) + 1):
                score = scores.get(text[start:end])
                if score is None:
                    if end > start + 1:
                        continue
                    score = self.unknown
                arriving[end].append((start, score))
                if here + score > best[end]:
                    best[end] = here + score
        # Each entry: cost in all, a number to break ties, where the path has got to, its own score, the pieces after it.
        queue, found, count = [(-best[size], 0, size, 0.0, None)], [], 0
        while queue and len(found) < n:
            _, _, at, done, path = heapq.heappop(queue)
            if at == 0:
                pieces = []
                start = 0
                while path:
                    end, path = path
                    pieces.extend([self.ids[text[start:end]]] if text[start:end] in self.ids else self._spelled(stretch[start:end]))
                    start = end
                found.append((done, pieces))
                continue
            for start, score in arriving[at]:
                count += 1
                heapq.heappush(queue, (-(best[start] + done + score), count, start, done + score, (at, path)))
        return found

    def edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length in bytes and id of every piece in the lattices of stretches that lie end to end; id -1: a character without a piece."""
        left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data))
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        starts, lengths, ids = [], [], []
        for length, at, hashes in growing_hashes(data, heads, left[heads], self.most_bytes):
            likely = self.maybe[hashes & np.uint64(len(self.maybe) - 1)]
            some, hashes = at[likely], hashes[likely]
            place = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
            real = self.hashes[place] == hashes
            starts.append(some[real])
            lengths.append(np.full(int(real.sum()), length))
            ids.append(self.by_hash[place[real]])
        sizes = np.diff(np.append(heads, len(data)))
        starts, lengths, ids = map(np.concatenate, (starts, lengths, ids))
        bare = np.ones(len(data) + 1, bool)
        whole = np.zeros(len(data) + 1, np.int64)
        whole[heads] = sizes
        bare[starts[lengths == whole[starts]]] = False
        bare = heads[bare[heads]]
        return np.append(starts, bare), np.append(lengths, whole[bare]), np.append(ids, np.full(len(bare), -1, np.int32))

    def best(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Viterbi over many stretches at once: ids, where each stretch's end, scores, and how much worse the second choice is.

        The second-best path leaves the best one somewhere, so it is the best of all paths
        through a piece off the best path. Backward scores give those.
        """
        first = np.concatenate([[0], ends[:-1]])
        start, length, piece = self.edges(data, ends)
        stretch = np.searchsorted(ends, start, "right")
        # A node's number is its position plus its stretch's number, so ends don't meet the next start.
        low, high = start + stretch, start + stretch + length
        score = np.where(piece < 0, self.unknown, self.score_of[piece])
        size = len(data) + len(ends)

        def sweep(source: np.ndarray, target: np.ndarray, depth: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Best scores and last edges of all nodes, from the roots outward; edges go in order of their targets' depth."""
            total, last = np.full(size, -np.inf), np.full(size, -1)
            total[roots] = 0
            order = np.lexsort((target, depth))
            for some in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
                found, to = total[source[some]] + score[some], target[some]
                cuts = np.flatnonzero(np.append(True, to[1:] != to[:-1]))
                top = np.maximum.reduceat(found, cuts)
                total[to[cuts]] = top
                hit = np.flatnonzero(found == np.repeat(top, np.diff(np.append(cuts, len(to)))))[::-1]
                last[to[hit]] = some[hit]
            return total, last

        lasts = ends + np.arange(len(ends))
        ahead, arrived = sweep(low, high, start + length - first[stretch], first + np.arange(len(ends)))
        behind, _ = sweep(high, low, ends[stretch] - start, lasts)
        on_path, at = [], lasts[ends > first]
        while len(at):
            edge = arrived[at]
            on_path.append(edge)
            at = low[edge]
            at = at[at > (first + np.arange(len(ends)))[stretch[edge]]]
        on_path = np.sort(np.concatenate(on_path))
        on_path = on_path[np.argsort(low[on_path])]
        through = ahead[low] + score + behind[high]
        through[on_path] = -np.inf
        second = np.full(len(ends), -np.inf)
        np.maximum.at(second, stretch, through)
        scores = ahead[lasts]
        # A character without a piece becomes its bytes.
        many = np.where(piece[on_path] < 0, length[on_path], 1)
        before = np.cumsum(many) - many
        ids = np.repeat(piece[on_path], many)
        spelled = np.flatnonzero(ids < 0)
        ids[spelled] = self.byte_ids[data[(np.repeat(start[on_path] - before, many) + np.arange(len(ids)))[spelled]]]
        counts = np.bincount(stretch[on_path], weights=many, minlength=len(ends)).astype(np.int64)
        return ids, np.cumsum(counts), scores, scores - second

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that pieces stand for, end to end."""
        lengths = self.lengths[ids]
        return self.text[np.arange(int(lengths.sum())) + np.repeat(self.starts[ids] - np.cumsum(lengths) + lengths, lengths)]


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


class PieceIds:
    """Encodes batches of texts; keeps the stretches it has searched for the batches that follow."""

    def __init__(self, path: str, n: int):
        self.model, self.n = piece_model(path), n
        self._forget()

    def _forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.scores, self.gaps = np.zeros(0), np.zeros(0)
        self.others: dict[int, list[tuple[float, list[int]]]] = {}

    def _others(self, slot: int, stretch: bytes) -> list[tuple[float, list[int]]]:
        """What each next choice for a stretch costs, and its ids."""
        if slot not in self.others:
            found = self.model.n_best(stretch.decode(), self.n)
            self.others[slot] = [(found[0][0] - score, ids) for score, ids in found[1:]]
        return self.others[slot]

    def _slots_of(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > MOST_KNOWN:
            self._forget()
        new = first[~np.isin(distinct, self.keys, assume_unique=True)]
        if len(new):
            sizes = ends[new] - starts[new]
            stops = np.cumsum(sizes)
            together = data[np.repeat(starts[new] - stops + sizes, sizes) + np.arange(stops[-1])]
            ids, id_ends, scores, gaps = self.model.best(together, stops)
            both = np.concatenate([self.keys, keys[new]])
            slots = np.concatenate([self.slots, len(self.scores) + np.arange(len(new))])
            order = np.argsort(both)
            self.keys, self.slots = both[order], slots[order]
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + id_ends])
            self.scores, self.gaps = np.append(self.scores, scores), np.append(self.gaps, gaps)
        return self.slots[np.searchsorted(self.keys, distinct)][inverse]

    def _alternatives(self, slots: np.ndarray, at: np.ndarray, score: float, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> list[dict]:
        """The next best segmentations of one text, from its stretches, where their pieces begin, and their bytes."""
        gaps = self.gaps[slots]
        near = np.flatnonzero(np.isfinite(gaps))
        if self.n < 2 or not len(near):
            return []
        if len(near) >= self.n:
            near = near[np.argpartition(gaps[near], self.n - 2)[: self.n - 1]]
        # Combine the choices of these stretches, keeping the cheapest n at each.
        choices: list[tuple[float, tuple]] = [(0.0, ())]
        for k in np.sort(near).tolist():
            slot = int(slots[k])
            change = lambda ids: ({"start": int(at[k]), "length": int(self.ends[slot + 1] - self.ends[slot]), "ids": ids},)
            more = [(cost + gap, made + change(ids)) for cost, made in choices for gap, ids in self._others(slot, raw[starts[k] : ends[k]])]
            choices = heapq.nsmallest(self.n, choices + more, key=lambda c: c[0])
        return [{"score": score - cost, "changes": list(made)} for cost, made in choices if made][: self.n - 1]

    def encode(self, column: pa.Array) -> dict[str, pa.Array]:
        # As SentencePiece does, start each text with a space.
        texts = pc.fill_null(column, "")
        led = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = utf8(led)
        n = len(offsets) - 1
        first = data == 32
        first[1:] &= data[:-1] != 32
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        rows = rows_of(starts, offsets)
        slots = self._slots_of(span_hashes(data, starts, ends), data, starts, ends)
        sizes = np.diff(self.ends)[slots]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.ends[slots] - before[:-1], sizes)]
        stretches = np.searchsorted(rows, np.arange(n + 1))
        cuts = before[stretches]
        sums = np.concatenate([[0.0], np.cumsum(self.scores[slots])])
        scores = sums[stretches[1:]] - sums[stretches[:-1]]
        was = data.tobytes()
        others = [
            self._alternatives(slots[a:b], before[a:b] - before[a], float(s), was, starts[a:b], ends[a:b])
            for a, b, s in zip(stretches[:-1].tolist(), stretches[1:].tolist(), scores)
        ]
        back = self.model.decode(ids)
        pieces = np.concatenate([[0], np.cumsum(self.model.lengths[ids])])[cuts]
        raw = back.tobytes()
        exact = [raw[a:b] == was[c:d] for a, b, c, d in zip(pieces[:-1].tolist(), pieces[1:].tolist(), offsets[:-1].tolist(), offsets[1:].tolist())]
        return {
            "ids": pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids)),
            "score": pa.array(scores),
            "alternatives": pa.array(others, ALTERNATIVES),
            "exact": pa.array(exact, pa.bool_()),
        }


ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
_ENCODED = "ids array<int>, score double, alternatives array<struct<score: double, changes: array<struct<start: int, length: int, ids: array<int>>>>>, exact boolean"


def encode_pieces(documents: DataFrame, model: str, n: int = BEST) -> DataFrame:
    """The n best segmentations of each text.

    Needs doc_id (long) and text; other columns are ignored. `model` is the path of a
    SentencePiece model on every executor. Returns doc_id; ids and score of the best
    segmentation; alternatives, the next best ones, as their score and the stretches of ids
    to replace (start and length in `ids`); and exact: whether decoding ids gives back the text.
    Null and empty texts have no ids. Repeated rows stay.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceIds(model, n)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | encoder.encode(part.column("text")))

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id long, {_ENCODED}")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Texts from ids: doc_id and text. Null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            raw = (pieces.decode(np.array(ids.values if ids.is_valid else [], np.int64)).tobytes() for ids in batch.column("ids"))
            texts = pa.array([r.decode(errors="replace").removeprefix(" ") for r in raw], pa.string())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": texts})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The best segmentations of every stored document, with the model in the folder that TOKENIZER_DIR names."""
    return encode_pieces(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
