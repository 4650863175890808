"""Byte-level BPE token ids of whole text columns.

The split rule of such tokenizers never joins a visible character to the white space
after it. So a text falls apart before each white-space run into stretches that can be
encoded alone. Most stretches repeat: each distinct one is encoded once per task and
its ids are copied to wherever it stands.
"""

from __future__ import annotations

import base64
import json
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docflow.llm.textbytes import SPACE, rows_of, span_hashes, utf8

#: How text splits before merging: contractions, letters, digits, other symbols, white space. Possessive, so it never backtracks.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: White space beyond ASCII; a text that holds any is encoded as a whole.
WIDE_SPACE = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
#: A task forgets its stretches once it holds so many.
MOST_KNOWN = 500_000


def _ranks(path: str) -> dict[bytes, int]:
    """Each token's bytes and id, from a `tokenizers` JSON file or a list of Base64 tokens with their ids."""
    if not path.endswith(".json"):
        with open(path, "rb") as file:
            return {base64.b64decode(token): int(i) for token, i in map(bytes.split, file)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Such files write each byte as a visible character: its own if it has one, else the next from code point 256 on.
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


def special_tokens(path: str) -> dict[str, int]:
    """The tokens that a `tokenizers` JSON file adds to the vocabulary, such as an end of text."""
    if not path.endswith(".json"):
        return {}
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


@lru_cache(maxsize=4)
def encoder(path: str):
    """The tokenizer in a file. To `encode_ordinary`, strings of special tokens are text too."""
    import tiktoken

    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=_ranks(path), special_tokens=special_tokens(path))


class Stretches(NamedTuple):
    """A text column cut before each white-space run; every tokenizer can encode it from here."""

    column: pa.Array
    #: Whether each row is encoded as a whole, as for white space beyond ASCII; such rows have no stretches.
    wide: np.ndarray
    #: Row, first byte and end of each stretch.
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    #: Hashes of the distinct stretches, where each stands first, and which one each stretch is.
    distinct: np.ndarray
    first: np.ndarray
    inverse: np.ndarray


def stretches(column: pa.Array, whole: str = WIDE_SPACE) -> Stretches:
    """Cut a text column. Rows that match `whole` aren't cut."""
    data, offsets = utf8(column)
    wide = pc.fill_null(pc.match_substring_regex(column, whole), False).to_numpy(zero_copy_only=False)
    space = SPACE[data]
    heads = space.copy()
    heads[1:] &= ~space[:-1]
    heads[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(heads)
    rows = rows_of(starts, offsets)
    keep = ~wide[rows]
    ends = np.append(starts[1:], len(data))[keep]
    starts, rows = starts[keep], rows[keep]
    return Stretches(column, wide, rows, starts, ends, data, *np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True))


class TokenIds:
    """Encodes batches of texts; keeps what it has encoded for the batches that follow.

    With `special`, the string of a special token in a text becomes that token, as the `tokenizers`
    library has it; else it is plain text.
    """

    def __init__(self, path: str, special: bool = False):
        self.encoder = encoder(path)
        self.special = set(special_tokens(path)) if special else set()
        self.whole = "|".join([WIDE_SPACE, *map(re.escape, sorted(self.special))])
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, texts: list[bytes]) -> None:
        if len(self.keys) > MOST_KNOWN:
            self._forget()
        made = [self.encoder.encode_ordinary(t.decode()) for t in texts]
        sizes = np.fromiter(map(len, made), np.int64, len(made))
        flat = np.fromiter((i for ids in made for i in ids), np.uint32, int(sizes.sum()))
        slots = np.concatenate([self.slots, np.arange(len(keys)) + len(self.ends) - 1])
        both = np.concatenate([self.keys, keys])
        order = np.argsort(both, kind="stable")
        self.keys, self.slots = both[order], slots[order]
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, flat])

    def _slots_of(self, cut: Stretches) -> np.ndarray:
        distinct = cut.distinct
        for _ in range(2):
            at = np.searchsorted(self.keys, distinct)
            known = at < len(self.keys)
            known[known] = self.keys[at[known]] == distinct[known]
            if known.all():
                break
            if len(self.keys) > MOST_KNOWN:
                self._forget()
                known[:] = False
            raw, new = cut.data.tobytes(), cut.first[~known]
            self._learn(distinct[~known], [raw[s:e] for s, e in zip(cut.starts[new].tolist(), cut.ends[new].tolist())])
        return self.slots[np.searchsorted(self.keys, distinct)][cut.inverse]

    def _wide_rows(self, cut: Stretches) -> dict[int, np.ndarray]:
        return {int(r): np.array(self.encoder.encode(cut.column[int(r)].as_py(), allowed_special=self.special, disallowed_special=()), np.uint32) for r in np.flatnonzero(cut.wide)}

    def count(self, cut: Stretches) -> np.ndarray:
        """Each row's number of ids. Null: none."""
        slots = self._slots_of(cut)
        totals = np.bincount(cut.rows, weights=np.diff(self.ends)[slots], minlength=len(cut.wide)).astype(np.int64)
        for r, ids in self._wide_rows(cut).items():
            totals[r] = len(ids)
        return totals

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids end to end, and the offset at which each row's start. Null: none."""
        cut = stretches(column, self.whole)
        wide, slots = cut.wide, self._slots_of(cut)
        sizes = np.diff(self.ends)[slots]
        whole = self._wide_rows(cut)
        totals = np.bincount(cut.rows, weights=sizes, minlength=len(wide)).astype(np.int64)
        for r, ids in whole.items():
            totals[r] = len(ids)
        cuts = np.concatenate([[0], np.cumsum(totals)])
        from_ends = self.ends[slots] - np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(sizes) else sizes
        narrow = self.ids[np.arange(int(sizes.sum())) + np.repeat(from_ends, sizes)]
        if not whole:
            return narrow, cuts
        ids = np.empty(int(cuts[-1]), np.uint32)
        is_wide = np.repeat(wide, totals)
        ids[~is_wide] = narrow
        for r, own in whole.items():
            ids[cuts[r] : cuts[r + 1]] = own
        return ids, cuts
