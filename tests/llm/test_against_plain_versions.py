"""Corpus operators compared with plain versions on made-up rows, and the pipeline on a small folder."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from docflow.llm.html_text import blocks
from docflow.llm.near_duplicates import near_duplicates
from docflow.llm.packing import END_ID, pack_documents
from docflow.llm.quality import judge_quality
from docflow.llm.token_counts import deltas
from docflow.tables import read_table

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BPE = os.path.join(FOLDER, "byte_bpe_50k.json")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
WORD = re.compile("[^\x20\x09-\x0d]+")


def test_near_duplicate_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(300)}"
    texts = [" ".join(word() for _ in range(rng.choice([3, 12, 40]))) for _ in range(60)]
    for _ in range(120):
        words = rng.choice(texts).split(" ")
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words).upper() if rng.random() < 0.2 else " ".join(words))
    sets = []
    for text in texts:
        words = WORD.findall(text.lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))})
    group = list(range(len(texts)))

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: top(i) for i in range(len(texts))}
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}


def test_quality_counts_equal_plain_ones(spark):
    rng = random.Random(7)
    parts = ["a", "bé", "c d e", "\n", " ", "\t\n", "a b c", "###", "x|y", "\x0b", " ", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)] + [None]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = judge_quality(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string"), labels).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


@needs_tokenizers
def test_token_totals_and_sequences_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BPE)
    encode = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    texts = ["hello <|endoftext|> world", "<|endoftext|>", "It's  two  words", None, "x " * 5000, "a\n\n\tb"]
    documents = spark.createDataFrame([(i, t, f"s{i % 2}", "en", 1 - 2 * (i % 3 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string, sign int")
    ids = defaultdict(list)
    packed = pack_documents(documents, BPE)
    for r in packed.orderBy("doc_id", "start").collect():
        ids[r.doc_id] += r.ids
    assert ids == {i: [*encode(t), END_ID] for i, t in enumerate(texts)}
    plain = texts[2:]
    sums = Counter()
    for i, text in enumerate(plain):
        sums[f"s{i % 2}"] += (1 - 2 * (i % 3 == 0)) * len(encode(text))
    signed = spark.createDataFrame([(1 - 2 * (i % 3 == 0), f"s{i % 2}", "en", t) for i, t in enumerate(plain)], "sign int, source string, lang string, text string")
    assert {r.source: r.tokens for r in deltas(signed, {"v": BPE}).collect()} == sums


def test_malformed_tags_do_not_reach_the_text():
    # Made-up markup with stray quotes and elements that close themselves.
    page = """<p class="a"">One "quoted" text.</p><svg/><p title='x > y' id=b"c>Two.</p><svg width="1"/>Three<svg><text>no</text></svg><p a = "</p>">Four.</p>"""
    assert [b.text for b in blocks(page)] == ['One "quoted" text.', "Two.", "Three", "Four."]


@needs_tokenizers
def test_pipeline_keeps_clean_documents_and_all_their_tokens(spark, small_dir):
    documents = read_table(spark, small_dir, "documents")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["toxicity", "quality rules", "near duplicates", "packing"]
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, small_dir)
        assert kept.columns == documents.columns and before // 2 < kept.count() <= before
    sequences = corpus_pipeline.run(spark, small_dir)
    assert {r.doc_id for r in sequences.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.collect()}
    sums = sequences.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert all(r["sum(length)"] == r["max(doc_tokens)"] for r in sums)
    # Nothing to work on gives nothing.
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), small_dir).count() == 0
