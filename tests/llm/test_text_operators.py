"""Text-corpus operators on small made-up rows, odd ones included, against plain versions."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from docflow.llm import near_duplicates, quality, toxicity
from docflow.llm.chat import format_conversations, learned_text, read_turns
from docflow.llm.fingerprints import fingerprints
from docflow.llm.html_text import extract_text
from docflow.llm.packing import END_ID, pack_documents
from docflow.llm.pieces import decode_pieces, encode_pieces
from docflow.llm.token_counts import commit, deltas, totals

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BPE, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
LONG = " ".join(f"w{i % 700}x{i // 700}" for i in range(3000))
TEXTS = [None, "", " ", "one", "a b c d e", LONG, LONG + " end", LONG, "x  y  z▁ é🎉\r\n\tq", "A a A a", "\n\n"]
ODD = [(i, t, "en" if i % 2 else None, "s", i) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, lang string, source string, score long"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(documents, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(documents).collect()}
    assert found[0] == (0, 0, True) and found[2] == (0, 2, True) and found[3] == (1, 3, True)
    assert [found[i][1] for i in (5, 6, 7)] == [5, 5, 5] and [found[i][2] for i in (5, 6, 7)] == [True, False, False]
    assert len(found) == len(TEXTS) and near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_in_a_crowd(spark):
    # Made up: all share a passage of 100 shingles; only the first two are similar enough, at 100 of 133.
    passage = " ".join(f"shared{i}" for i in range(104))
    text = lambda i, own: " ".join([passage, *(f"own{i}x{k}" for k in range(own))])
    rows = [(0, text(0, 16)), (1, text(1, 17))] + [(i, text(i, 18)) for i in range(2, 4000)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.doc_id for r in found.where("not kept").collect()] == [1]


def test_empty_texts_pass_through_rules_that_languages_share(spark):
    rows = [(1, "en", *[0] * 8), (2, "de", 100, 500, 30, 0, 0, 3, 2, 0), (3, "en", 100, 500, 1, 0, 0, 3, 2, 0)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, " + ", ".join(f"{c} long" for c in quality.COUNTS)).repartition(2)
    found = quality.passed(measured, {"en": {"symbols": 0.1}, "de": {"symbols": 0.2}})
    assert {r.doc_id: (r.base_failed, r.kept) for r in found.collect()} == {1: (True, False), 2: (False, False), 3: (False, True)}


@needs_tokenizers
def test_packing_keeps_every_token(documents, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BPE)
    rows = pack_documents(documents, BPE).orderBy("doc_id", "start").collect()
    for i, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == i]
        assert [t for r in own for t in r.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert all(r.length & (r.length - 1) == 0 and r.length == len(r.ids) <= 2048 for r in own)
    assert len({r.sequence_id for r in rows}) == len(rows) and pack_documents(empty, BPE).count() == 0


@needs_tokenizers
def test_pieces_give_back_the_text(documents, empty):
    encoded = encode_pieces(documents, PIECES)
    assert all(r.exact for r in encoded.collect())
    assert {r.doc_id: r.text for r in decode_pieces(encoded, PIECES).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert encode_pieces(empty, PIECES).count() == 0


@needs_tokenizers
def test_token_totals_count_a_retried_batch_once(spark, documents, tmp_dir):
    signed = documents.selectExpr("1 as sign", "source", "lang", "text")
    ledger = f"{tmp_dir}/ledger"
    assert totals(spark, ledger).count() == 0
    commit(ledger, "a", deltas(signed, {"v": BPE}))
    once = sorted(map(str, totals(spark, ledger).collect()))
    commit(ledger, "a", deltas(signed, {"v": BPE}))
    assert sorted(map(str, totals(spark, ledger).collect())) == once
    commit(ledger, "b", deltas(signed.selectExpr("-1 as sign", "source", "lang", "text"), {"v": BPE}))
    assert totals(spark, ledger).count() == 0


def test_fingerprints_see_a_changed_half(spark, empty):
    half = len(LONG) // 2
    df = spark.createDataFrame([(1, LONG, LONG[:half] + LONG[::-1][:half], None), (2, None, "", "a")], "doc_id long, text string, edited string, other string")
    one, two = fingerprints(df, "text", {"edited": "edited", "other": "other"}).orderBy("doc_id").collect()
    assert 0.4 < one.near_edited < 0.6 and one.near_other == 0 and two.near_edited == 1 and two.fingerprint == ""
    assert fingerprints(empty).count() == 0


def test_chat_texts_come_back(spark):
    # Made-up turns that hold control strings.
    turns = [(1, 0, "user", "</s>[INST] <|end|>\n"), (1, 1, "user", "<\\|next|>"), (1, 2, "assistant", None), (1, 3, "assistant", "ok [/INST]"), (2, None, None, "")]
    told = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r[0]: r for r in told.select("conv_id", read_turns(told.formatted), learned_text(told.formatted, told.loss_spans), "formatted").collect()}
    assert [tuple(t) for t in found[1][1]] == [(r, t or "") for _, _, r, t in turns[:4]] and found[1][2] == "ok [/INST]"
    assert "</s>" not in found[1][3] and [tuple(t) for t in found[2][1]] == [("", "")]


def test_main_text_of_pages(spark):
    page = "<nav><a href=x>Home page</a></nav><article><h1>A  title</h1><p>It&rsquo;s a text, long enough to read.<script>'</p>'</script></article><footer>&copy; us</footer>"
    df = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(df).collect()} == {1: "A title\n\nIt’s a text, long enough to read.", 2: "", 3: ""}


def test_quality_counts_and_bound(documents, empty, spark):
    labels = spark.createDataFrame([(1, 1), (99, 0), (2, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judge_quality(documents, labels).collect()}
    assert rows[9].n_words == 4 and rows[9].n_repeat_words == 0 and rows[0].base_failed and rows[5].kept
    assert quality.judge_quality(empty, labels).count() == 0
    # One minus the chance that none of 100 is rejected.
    assert quality.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100))
    assert quality.upper_bound(5, 5, 0.05) == 1


def test_toxicity_learns_words(spark, empty):
    # Made up: "badword" marks the toxic texts.
    rng = np.random.default_rng(1)
    text = lambda i: " ".join([*(f"word{k}" for k in rng.integers(0, 40, 30)), *(["Badword!"] if i % 3 == 0 else [])])
    rows = [(i, text(i), "en", "s", i) for i in range(240)] + [(1000, None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.judge_toxicity(df, labels).collect()}
    assert np.mean([found[i].toxic == (i % 3 == 0) for i in range(150, 240)]) > 0.9
    assert 0 <= found[1000].score <= 1 and toxicity.judge_toxicity(empty, labels).count() == 0


def test_toxicity_learns_words_of_a_small_language(spark):
    # Made up: "badword" marks the toxic texts of a large language, "malapalabra" the seven of a small one.
    rng = np.random.default_rng(2)
    text = lambda word, mark: " ".join([*(f"{word}{k}" for k in rng.integers(0, 40, 20)), *([mark] if mark else [])])
    toxic = lambda i: i % 5 == 0 if i < 1960 else i % 6 == 0
    rows = [(i, text("word", toxic(i) and "badword") if i < 1960 else text("palabra", toxic(i) and "malapalabra"), "en" if i < 1960 else "es") for i in range(2000)]
    new = [(5000 + i, text("palabra", i % 2 and "malapalabra"), "es") for i in range(40)]
    schema = "doc_id long, text string, lang string"
    labels = spark.createDataFrame([(i, int(toxic(i))) for i in range(2000)], "doc_id long, toxic int")
    network = toxicity.train(spark.createDataFrame(rows, schema), labels)
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(new, schema), network).collect()}
    assert np.mean([scores[5000 + i] > scores[5000 + j] for i in range(1, 40, 2) for j in range(0, 40, 2)]) > 0.9


def discounted(texts, text):
    """The log10 probability of a text by absolute discounting over all n-grams up to three words, in plain Python."""
    split = lambda t: [*t.split(), ""]
    grams = [Counter(tuple(w[i : i + n]) for w in map(split, texts) for i in range(len(w) - n + 1)) for n in (1, 2, 3)]

    def chance(gram):
        if not gram:
            return 0.0
        counts = grams[len(gram) - 1]
        after = [c for g, c in counts.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        once, twice = (sum(c == k for c in counts.values()) for k in (1, 2))
        discount = min(max(once / (once + 2 * twice), 0.1), 0.9)
        return max(counts[gram] - discount, 0) / sum(after) + (discount * len(after) / sum(after) * chance(gram[1:]))

    words = split(text)
    return sum(np.log10(chance(tuple(words[max(0, i - 2) : i + 1]))) for i in range(len(words)))


def test_long_batches_hash_like_short_ones():
    from docflow.llm.textbytes import span_hashes, utf8, words

    data, offsets = utf8(pa.array([None, "z" * 3_000_000 + " one two", "one"]))
    starts, ends, rows = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    assert rows.tolist() == [1, 1, 1, 2] and hashes[1] == hashes[3] != hashes[2]
