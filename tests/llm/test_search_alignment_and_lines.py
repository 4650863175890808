"""Lexical search, token alignment and line quality on made-up rows, against plain versions."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from docflow.llm import lexical_search, line_quality
from docflow.llm.token_alignment import align_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
LONG = " ".join(f"w{i % 700}x{i // 700}" for i in range(3000))
SCHEMA = "doc_id long, text string, score string, rank int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def _plain_search(documents: list[tuple], items: list[tuple], top: int) -> dict:
    """Every document scored for every item."""
    held = [(i, _terms(t)) for i, t in documents if _terms(t)]
    count, length = len(held), sum(sum(c.values()) for _, c in held)
    found = {}
    for item, text in items:
        scores = []
        for doc_id, counts in held:
            m = 50 + 50 * sum(counts.values()) * count // length
            score = 0
            for term in _terms(text):
                frequency = sum(term in c for _, c in held)
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * frequency + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        found |= {(item, rank): (doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return found


def test_search_finds_the_best_of_all_documents(spark):
    rng = random.Random(3)
    words = [f"Wort{i}" for i in range(40)] + ["É", "é", "x-y", "10"]
    texts = [" ".join(rng.choices(words, weights=range(1, 45), k=rng.randrange(1, 60))) for _ in range(400)]
    # A crowd of copies, which all have equal scores, and odd texts.
    documents = list(enumerate(texts + [texts[0]] * 200 + ["", "...", LONG + " wort1", None])) + [(None, texts[1]), (7000, texts[1])]
    items = [(0, "wort1 WORT2 wort39"), (1, " ".join(words)), (2, None), (3, "absent"), (None, "É wort0"), (5, texts[0])]
    frame = spark.createDataFrame([(*d, "x", 1) for d in documents], SCHEMA).repartition(5)
    found = lexical_search.search(frame, spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id int"), top=20).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == _plain_search(documents, items, 20)
    assert lexical_search.search(frame.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert lexical_search.search(frame, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_tree_leaves_hold_each_document_once():
    rng = np.random.default_rng(2)
    sizes = rng.integers(0, 6, 500)
    terms = np.concatenate([np.sort(rng.choice(9, n, replace=False)) for n in sizes]).astype(np.int64)
    tree = lexical_search.Tree(np.arange(500), np.full(500, 100), np.append(0, np.cumsum(sizes)), terms, np.ones(len(terms), np.int64), 9)
    covered = sorted((tree.start[n], tree.end[n]) for n in tree.leaves)
    assert covered[0][0] == 0 and covered[-1][1] == 500 and all(a[1] == b[0] for a, b in zip(covered, covered[1:]))
    assert max(end - start for start, end in covered) <= lexical_search.LEAF


@needs_tokenizers
def test_alignment_equals_that_of_whole_texts(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    files = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    spelled = lambda piece: bytes([int(piece[1:-1], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()
    texts = [None, "", " ", "one", " two  three ", LONG, "a\r\nb();\r\n\r x", "tab\t\vé🎉   wide", "a▁b", "<|endoftext|></s><s>", "\n\n", "naïve\x00nul", "one", "one"]
    plain, counts = [], Counter()
    for text in texts:
        whole = f" {text}".encode() if text else b""
        ids = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        parts = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in ids[0]], [spelled(second.id_to_piece(i)) for i in ids[1]]
        if any(b"".join(p) != whole for p in parts):
            ids, parts = ([], []), ([], [])
        ends = [{sum(map(len, p[: i + 1])): i for i in range(len(p))} for p in parts]
        common, before, groups, links = sorted(ends[0].keys() & ends[1].keys()), (0, 0), [], []
        for end in common:
            at = ends[0][end] + 1, ends[1][end] + 1
            groups.append("|".join(",".join(map(str, own[b:a])) for own, b, a in zip(ids, before, at)))
            links.append((ids[0][at[0] - 1], ids[1][at[1] - 1]))
            before = at
        counts.update(links)
        plain.append((len(ids[0]), len(ids[1]), links, ";".join(groups)))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    measures, pairs = align_tokens(frame, *files)
    expected = {i: (a, b, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups) for i, (a, b, links, groups) in enumerate(plain)}
    assert {r.doc_id: (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups) for r in measures.collect()} == expected
    assert expected[8][0] == 0 < expected[9][0]
    assert {(r.a_id, r.b_id): r["count"] for r in pairs.collect()} == counts
    measures, pairs = align_tokens(frame.limit(0), *files)
    assert measures.count() == pairs.count() == 0


def test_line_marginals_equal_those_over_all_labellings():
    lines = line_quality.Lines.of(pa.array(["One two.\n### !!\n\nThree four five", None, "x", "a b\n" * 4]))
    assert np.diff(lines.cuts).tolist() == [3, 0, 1, 4]
    rng = np.random.default_rng(5)
    chain = line_quality.Chain(rng.normal(size=line_quality.SIZE), rng.normal(size=(2, 2)))
    weights, scores = lines.with_neighbours() @ chain.features, chain.good(lines)
    for text, (start, end) in enumerate(zip(lines.cuts[:-1], lines.cuts[1:])):
        n, total, good = end - start, 0.0, 0.0
        for labels in np.ndindex(*[2] * n):
            chance = math.exp(sum(weights[start + i] * label for i, label in enumerate(labels)) + sum(chain.pairs[a, b] for a, b in zip(labels, labels[1:])))
            total += chance
            good += chance * sum(lines.lengths[start + i] * label for i, label in enumerate(labels))
        assert scores[text] == pytest.approx(good / total / lines.lengths[start:end].sum() if n else 0.49, abs=1e-5)


def test_line_quality_learns_from_labels(spark):
    rng = random.Random(8)
    # Made-up pages: good ones have sentences, bad ones symbols and shouting.
    good = lambda: "\n".join(" ".join(rng.choices(["the", "house", "was", "green", "and", "old"], k=9)) + "." for _ in range(rng.randrange(1, 6)))
    bad = lambda: "\n".join(" ".join(rng.choices(["BUY!!", "$$$", "now|", "###"], k=7)) for _ in range(rng.randrange(1, 6)))
    rows = [(i, good() if i % 3 else bad(), "x", 1) for i in range(300)] + [(900, None, "x", 1), (901, "", None, 1), (902, LONG, "x", 1), (None, "a", "x", 1), (1, "the house.", "x", 1)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), "x") for i in range(200)] + [(5, None, "x"), (5000, 1, "x")], "doc_id long, quality int, text string")
    documents = spark.createDataFrame(rows, SCHEMA)
    found = line_quality.judge_lines(documents, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert all(r.good == (r.doc_id % 3 > 0) for r in found if r.doc_id is not None and r.doc_id < 300)
    assert {r.doc_id: r.score for r in found if r.doc_id in (900, 901)} == {900: 0.49, 901: 0.49}
    assert {r.score for r in line_quality.judge_lines(documents, labels.limit(0)).collect()} == {0.49, 0.5}
    assert line_quality.judge_lines(documents.limit(0), labels).count() == 0
